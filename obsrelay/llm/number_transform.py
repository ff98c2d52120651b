"""Exact convolutions of whole numbers with the number-theoretic transform, in numpy.

Arrays hold one sequence per column.  Values are residues of a prime below
2**31 whose multiplicative group has order 15 * 2**27, so products fit 64 bits
and lengths up to 2**27 have roots of unity.
"""

from __future__ import annotations

from functools import cache

import numpy as np

PRIME = 15 * 2**27 + 1
_GENERATOR = 31
_P = np.uint64(PRIME)


@cache
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    """The first powers of a root of unity of order 2 * half, as a column."""
    root = pow(_GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    return powers(pow(root, -1, PRIME) if inverse else root, half, PRIME)[:, None]


def powers(base: int, n: int, prime: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo prime."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = out[: min(done, n - done)]
        out[done : done + len(more)] = more * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done += len(more)
    return out


def _halves(values: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    pairs = values.reshape(-1, 2, half, values.shape[1])
    return pairs[:, 0], pairs[:, 1]


def _reduced(values: np.ndarray) -> np.ndarray:
    """values below twice the prime, modulo the prime: the subtraction wraps round where it isn't due."""
    return np.minimum(values, values - _P)


def _forward(values: np.ndarray) -> None:
    """Transform columns in place; the results stand in bit-reversed order."""
    half = len(values) // 2
    while half:
        low, high = _halves(values, half)
        difference = (low + (_P - high)) * _twiddles(half, False) % _P
        low[:] = _reduced(low + high)
        high[:] = difference
        half //= 2


def _backward(values: np.ndarray) -> None:
    """Undo _forward, but for the factor of the length."""
    half = 1
    while half < len(values):
        low, high = _halves(values, half)
        turned = high * _twiddles(half, True) % _P
        high[:] = _reduced(low + (_P - turned))
        low[:] = _reduced(low + turned)
        half *= 2


def correlate(blocks: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """Sum over t of blocks[t] * windows[at + t] for every place a block fits, modulo the prime.

    ``length`` is a power of two of at least the windows' length.
    """
    count = blocks.shape[1]
    turned, padded = np.zeros((2, length, count), np.uint64)
    turned[0] = blocks[0]
    turned[length - len(blocks) + 1 :] = blocks[:0:-1]
    padded[: len(windows)] = windows
    _forward(turned)
    _forward(padded)
    turned *= padded
    turned %= _P
    _backward(turned)
    places = len(windows) - len(blocks) + 1
    return turned[:places] * np.uint64(pow(length, -1, PRIME)) % _P
