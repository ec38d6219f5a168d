"""Posting rows to an HTTP insert endpoint from the executors."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def post_json_rows(df: DataFrame, transport, table: str, chunk_rows: int = 1000) -> int:
    """Send ``df`` to ``table`` through ``transport.insert(table, body)`` and
    return the number of rows posted.

    Each task opens the transport once and posts its rows (Arrow batches
    turned into JSON Lines) in chunks of at most ``chunk_rows``; nothing is
    posted for an empty partition.  The transport must raise on a failed
    request, which fails the task and so the job; a retried task posts its
    chunks again (at least once).  ``transport`` is pickled to the executors.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # JSON Lines, NULL as null; the encoder escapes quotes and other
        # special characters.  Kept inside the closure so executors need
        # only the standard library and pyarrow, not this package.
        def body(rows: list[dict]) -> str:
            return "\n".join(json.dumps(r, default=str, ensure_ascii=False) for r in rows)

        session = transport.open() if hasattr(transport, "open") else transport
        posted, chunk = 0, []
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    chunk.append(row)
                    if len(chunk) >= chunk_rows:
                        session.insert(table, body(chunk))
                        posted, chunk = posted + len(chunk), []
            if chunk:
                session.insert(table, body(chunk))
                posted += len(chunk)
        finally:
            if hasattr(session, "close") and session is not transport:
                session.close()
        yield pa.RecordBatch.from_pylist([{"posted": posted}], schema=pa.schema([("posted", pa.int64())]))

    total = df.mapInArrow(send, "posted bigint").agg(F.sum("posted").alias("posted")).first()["posted"]
    return int(total or 0)
