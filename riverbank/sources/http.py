"""Fetching JSON over HTTP for a table of requests.

Each request row is fetched by an executor; a partition opens one
transport session and reuses it for all its rows.  The transport is an
argument, so tests and replays can use an in-process one, and the results
should be landed (persisted or written) before reuse, because every Spark
action over the lazy frame would fetch again.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

FETCH_RESULT_COLUMNS = "status int, body string, error string"
#: Requests whose replies are held at a time.
REPLIES = 200


class UrllibTransport:
    """GET requests with the standard library; one object per partition."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout

    def open(self) -> "UrllibTransport":
        return self

    def get(self, request: dict) -> tuple[int | None, str | None, str | None]:
        url = request["url"]
        params = request.get("params")
        if params:
            url = f"{url}{'&' if '?' in url else '?'}{params if isinstance(params, str) else urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), f"HTTP {exc.code}"
        except Exception as exc:
            # Any transport failure becomes a row with the error text.
            return None, None, f"{type(exc).__name__}: {exc}"

    def close(self) -> None:
        return None


def fetch_json(requests: DataFrame, transport=None, keep_non_200_body: bool = False) -> DataFrame:
    """Fetch every request row and add ``status, body, error``.

    A 200 reply gives its body; any other status gives no body (unless
    ``keep_non_200_body``); a failed request gives a NULL status and the
    error text.  Arrow batches go in and out, so request columns keep their
    values exactly; there is one transport session per partition.
    """
    transport = transport or UrllibTransport()
    out_schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in requests.schema.fields)}, {FETCH_RESULT_COLUMNS}"

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        session = transport.open() if hasattr(transport, "open") else transport
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, REPLIES):
                    part = batch.slice(at, REPLIES)
                    replies = [session.get(request) for request in part.to_pylist()]
                    status = [reply[0] for reply in replies]
                    body = [reply[1] if reply[0] == 200 or keep_non_200_body else None for reply in replies]
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(status, pa.int32()), pa.array(body, pa.string()),
                         pa.array([reply[2] for reply in replies], pa.string())],
                        [*part.schema.names, "status", "body", "error"])
        finally:
            if hasattr(session, "close"):
                session.close()

    return requests.mapInArrow(fetch, out_schema)
