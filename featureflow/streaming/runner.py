"""Running streaming queries to the end of their input.

``run_available`` processes everything available now (in as many micro-batches as the
source's per-trigger caps allow) and stops, which is how scheduled incremental jobs and
backfills run a stream.  Restarting on the same checkpoint resumes from the committed
offsets and state.

Runners wait for as long as a backlog needs; a caller that wants a limit gives one, and
reaching it raises ``TimeoutError``.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# State kept by windowed and stateful queries grows with the number of live keys and
# windows.  RocksDB keeps it on local disk instead of the executor heap, and changelog
# checkpointing uploads only the changes of each micro-batch.  A query that restarts
# keeps the provider recorded in its checkpoint, so choosing one here never breaks a
# running job.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose a provider."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(provider, None):
        return
    for key, value in STATE_STORE_CONF.items():
        spark.conf.set(key, value)


def _deadline(timeout_s: float | None) -> float:
    return math.inf if timeout_s is None else time.monotonic() + timeout_s


def _ended(query: StreamingQuery, timeout_s: float | None) -> bool:
    if timeout_s is None:
        query.awaitTermination()
        return True
    return bool(query.awaitTermination(timeout_s))


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` on an available-now trigger and wait until it has finished."""
    query = writer.trigger(availableNow=True).start()
    try:
        if not _ended(query, timeout_s):
            raise TimeoutError(f"streaming query {query.name or query.id} still running after {timeout_s}s")
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    finally:
        if query.isActive:
            query.stop()
    return query


def run_available_together(
    writers: list[DataStreamWriter], timeout_s: float | None = None
) -> list[StreamingQuery]:
    """Start several available-now queries at once and wait until all have finished."""
    queries = [w.trigger(availableNow=True).start() for w in writers]
    deadline = _deadline(timeout_s)
    try:
        for query in queries:
            left = None if timeout_s is None else max(0.0, deadline - time.monotonic())
            if not _ended(query, left):
                raise TimeoutError(f"streaming query {query.id} still running after {timeout_s}s")
            error = query.exception()
            if error is not None:
                raise RuntimeError(f"streaming query failed: {error}")
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    return queries


def run_until_idle(
    writer: DataStreamWriter, interval: str = "1 second", timeout_s: float | None = None
) -> StreamingQuery:
    """Run ``writer`` on a processing-time trigger until its input is used up, then stop.

    For queries whose state times out on the wall clock: an available-now run of such a
    query keeps scheduling empty batches for pending timeouts and never ends.  This
    stops at the first completed batch that took no rows when no more input is
    available (with pending timeouts, Spark runs such empty batches back to back).
    """
    query = writer.trigger(processingTime=interval).start()
    deadline = _deadline(timeout_s)
    try:
        while query.isActive and time.monotonic() < deadline:
            progress = query.lastProgress
            status = query.status
            if (
                progress is not None
                and progress.get("numInputRows", 1) == 0
                and not status.get("isDataAvailable", True)
            ):
                break
            time.sleep(0.2)
        else:
            if query.isActive:
                raise TimeoutError(f"streaming query {query.id} still running after {timeout_s}s")
        error = query.exception() if not query.isActive else None
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    finally:
        if query.isActive:
            query.stop()
    return query


def run_batches(writer: DataStreamWriter, batches: int, timeout_s: float | None = None) -> StreamingQuery:
    """Start ``writer`` and stop it once ``batches`` micro-batches have committed.

    The stop is what an operator or a lost driver does to a running job; a restart on
    the same checkpoint must continue without loss or duplicates.
    """
    query = writer.trigger(availableNow=True).start()
    deadline = _deadline(timeout_s)
    try:
        while query.isActive and time.monotonic() < deadline:
            done = [p for p in query.recentProgress if p.get("batchId") is not None]
            if len(done) >= batches:
                break
            time.sleep(0.2)
        else:
            if query.isActive:
                raise TimeoutError(f"streaming query {query.id} has not committed {batches} batches after {timeout_s}s")
        error = query.exception() if not query.isActive else None
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    finally:
        if query.isActive:
            query.stop()
    return query


def batch_sizes(query: StreamingQuery) -> list[int]:
    """Rows read by each micro-batch that the query reported."""
    return [int(p.get("numInputRows", 0)) for p in query.recentProgress]
