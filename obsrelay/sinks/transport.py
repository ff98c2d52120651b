"""How a request reaches the observation server.

A transport turns one POST into an :class:`Answer`.  It runs inside Python
workers, one instance per task, so it must pickle; it never raises for a
failed request, it reports the failure in the answer instead.

* :class:`HttpTransport` talks to a real server over HTTP(S), keeping one
  connection per task.  The bearer token lives in the transport object and
  never enters a DataFrame column.
* :class:`DigestTransport` is an offline stand-in for rehearsals and tests.
  It answers every request from the MD5 digest of ``"{kind}:{key}"``, so its
  answers are reproducible and can be recomputed in SQL.
"""

from __future__ import annotations

import hashlib
import http.client
import json
import select
import urllib.parse
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Answer:
    status: int | None
    location: str | None
    text: str | None
    error: str | None = None


class Transport:
    def post(self, url: str, body: str, kind: str, key: str) -> Answer:
        raise NotImplementedError

    def close(self) -> None:
        """Release connections at the end of a task."""


@dataclass
class HttpTransport(Transport):
    token: str | None = None
    timeout: float = 15.0
    _connections: dict = field(default_factory=dict, repr=False, compare=False)

    def __getstate__(self):
        return {"token": self.token, "timeout": self.timeout}

    def __setstate__(self, state):
        self.token = state["token"]
        self.timeout = state["timeout"]
        self._connections = {}

    def _connection(self, scheme: str, netloc: str):
        key = (scheme, netloc)
        if key not in self._connections:
            cls = http.client.HTTPSConnection if scheme == "https" else http.client.HTTPConnection
            self._connections[key] = cls(netloc, timeout=self.timeout)
        conn = self._connections[key]
        if conn.sock is not None and select.select([conn.sock], [], [], 0)[0]:
            # Readable without a request: the server has closed the idle connection.  The next request opens it anew.
            conn.close()
        return conn

    def post(self, url: str, body: str, kind: str, key: str) -> Answer:
        parts = urllib.parse.urlsplit(url)
        path = parts.path or "/"
        if parts.query:
            path += "?" + parts.query
        headers = {"Content-Type": "application/json"}
        if self.token:
            headers["Authorization"] = f"Bearer {self.token}"
        try:
            conn = self._connection(parts.scheme, parts.netloc)
            conn.request("POST", path, body=body.encode("utf-8"), headers=headers)
            response = conn.getresponse()
            text = response.read().decode("utf-8", errors="replace")
            return Answer(response.status, response.getheader("Location"), text)
        except Exception as exc:
            self._connections.pop((parts.scheme, parts.netloc), None)
            return Answer(None, None, None, f"{type(exc).__name__}: {exc}")

    def close(self) -> None:
        for conn in self._connections.values():
            conn.close()
        self._connections = {}


class DigestTransport(Transport):
    """Deterministic offline server.

    With ``h = md5("{kind}:{key}")`` in hex and ``id`` its first 16 digits,
    the last digit of ``h`` decides the answer:

    * ``0``-``7``: 201 with body ``{"@iot.id":"<id>"}``;
    * ``8``-``9``: 201 with body ``{"id":"<id>"}``;
    * ``a``-``e``: 201 with an empty body and ``Location: <url>('<id>')``;
    * ``f``: 500 with a body of 600 ``x``.
    """

    def post(self, url: str, body: str, kind: str, key: str) -> Answer:
        digest = hashlib.md5(f"{kind}:{key}".encode("utf-8")).hexdigest()
        ident = digest[:16]
        last = digest[-1]
        if last in "01234567":
            return Answer(201, None, json.dumps({"@iot.id": ident}, separators=(",", ":")))
        if last in "89":
            return Answer(201, None, json.dumps({"id": ident}, separators=(",", ":")))
        if last in "abcde":
            return Answer(201, f"{url}('{ident}')", "")
        return Answer(500, None, "x" * 600)
