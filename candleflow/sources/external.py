"""Writers for an external document database and time-series database.

Both run on the executors with ``foreachPartition``: every task opens its own
client from a factory, so no row passes through the driver. The factories are
injected, which keeps this module free of database client libraries; a
deployment passes a function that builds, for example, a MongoDB collection
wrapper or an HTTP session for the time-series store.

A document client needs ``upsert_many(ops)`` where each op is
``(key, document)`` and replaces the document with that key or inserts it;
writes are unordered. A point sender needs ``ensure_database(name)`` and
``post(db, body, timeout)``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from candleflow.config import BAR_MEASURES

log = logging.getLogger(__name__)

KEY_FIELDS = ("symbol", "window_start")
DOC_FIELDS = ("symbol", "window_start", "window_end") + BAR_MEASURES


def upsert_documents(docs: DataFrame, client_factory: Callable, bulk_size: int = 500) -> None:
    """Replace-or-insert every document by (symbol, window_start), in unordered bulks.

    A failing bulk raises, which fails the task; Spark retries it and, in a
    streaming job, replays the micro-batch, and replacing by key makes that
    harmless.
    """

    def write_partition(rows):
        client = client_factory()
        try:
            ops = []
            for r in rows:
                d = {f: r[f] for f in DOC_FIELDS}
                ops.append(({k: d[k] for k in KEY_FIELDS}, d))
                if len(ops) >= bulk_size:
                    client.upsert_many(ops)
                    ops = []
            if ops:
                client.upsert_many(ops)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    docs.select(*DOC_FIELDS).foreachPartition(write_partition)


def post_points(lines: DataFrame, sender_factory: Callable, database: str = "metrics",
                chunk_lines: int = 5000, timeout: float = 5.0) -> None:
    """Post newline-joined points per task, best effort: failures are logged, not raised."""

    def write_partition(rows):
        sender = sender_factory()
        try:
            try:
                sender.ensure_database(database)
            except Exception:
                log.warning("could not create database %s", database)
            chunk = []
            for r in rows:
                chunk.append(r["line"])
                if len(chunk) >= chunk_lines:
                    _send(sender, database, chunk, timeout)
                    chunk = []
            if chunk:
                _send(sender, database, chunk, timeout)
        finally:
            close = getattr(sender, "close", None)
            if close:
                close()

    lines.select("line").foreachPartition(write_partition)


def _send(sender, database, chunk, timeout):
    try:
        sender.post(database, "\n".join(chunk).encode("utf-8"), timeout)
    except Exception:
        log.exception("point post of %d lines failed", len(chunk))
