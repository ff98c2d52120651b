"""Transports that tests watch or break."""

import os
import tempfile

from obsrelay.sinks.transport import DigestTransport


class CountedTransport(DigestTransport):
    """Notes every request in a folder; breaks its task at one key as long as a file stands there (made up for the test)."""

    def __init__(self, folder, breaks_at=None):
        self.folder, self.breaks_at = folder, breaks_at

    def post(self, url, body, kind, key):
        if key == self.breaks_at and os.path.exists(f"{self.folder}/broken"):
            raise RuntimeError("the worker goes down")
        with open(f"{self.folder}/sent-{os.getpid()}", "a") as file:
            file.write(key + "\n")
        return super().post(url, body, kind, key)


def broken(breaks_at):
    folder = tempfile.mkdtemp(prefix="obsrelay-sent-")
    open(f"{folder}/broken", "w").close()
    return CountedTransport(folder, breaks_at)


def sent(transport):
    keys = []
    for name in os.listdir(transport.folder):
        if name.startswith("sent-"):
            with open(f"{transport.folder}/{name}") as file:
                keys += file.read().split()
    return keys
