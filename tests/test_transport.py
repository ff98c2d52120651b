"""Transports: the offline digest answers and what an HTTP transport carries to executors."""

import hashlib
import json
import pickle
import socket

from obsrelay.config import Connector
from obsrelay.plans.delivery import transport_for
from obsrelay.sinks.transport import DigestTransport, HttpTransport


def test_digest_answers_follow_the_last_hex_digit():
    transport = DigestTransport()
    for key in (f"{b}:{p}" for b in range(3) for p in range(40)):
        digest = hashlib.md5(f"observation:{key}".encode()).hexdigest()
        answer = transport.post("https://s.invalid/Observations", "{}", "observation", key)
        last = digest[-1]
        if last in "01234567":
            assert (answer.status, json.loads(answer.text)) == (201, {"@iot.id": digest[:16]})
        elif last in "89":
            assert (answer.status, json.loads(answer.text)) == (201, {"id": digest[:16]})
        elif last in "abcde":
            assert answer.status == 201 and answer.text == ""
            assert answer.location == f"https://s.invalid/Observations('{digest[:16]}')"
        else:
            assert answer.status == 500 and answer.text == "x" * 600


def test_http_transport_ships_settings_without_connections():
    # A made-up token for the test.
    transport = HttpTransport(token="test-token-not-real", timeout=3.0)
    transport._connections[("https", "example.invalid")] = object()
    copy = pickle.loads(pickle.dumps(transport))
    assert copy.token == "test-token-not-real" and copy.timeout == 3.0 and copy._connections == {}


def test_idle_connection_that_the_server_closed_is_opened_anew():
    transport = HttpTransport()
    conn = transport._connection("http", "example.invalid")
    conn.sock, far_end = socket.socketpair()
    assert transport._connection("http", "example.invalid").sock is not None
    far_end.close()
    assert transport._connection("http", "example.invalid").sock is None


def test_transport_choice_by_server():
    assert isinstance(transport_for(Connector(base_url="https://rehearsal.invalid/v1.1")), DigestTransport)
    assert isinstance(transport_for(Connector(base_url="https://sta.example.org/v1.1")), HttpTransport)
    assert Connector(base_url="https://x.org/v1.1///").observations_endpoint == "https://x.org/v1.1/Observations"
    assert Connector().observations_endpoint is None and Connector().mode == "preview"
