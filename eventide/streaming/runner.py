"""Run a streaming query over what has landed, then stop it."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish and re-raise a failure.

    A backlog takes as long as it takes; give ``timeout_s`` to stop an overrun.
    """
    try:
        finished = query.awaitTermination(timeout_s)
        if finished is False:
            raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    finally:
        if query.isActive:
            query.stop()
    err = query.exception()
    if err is not None:
        raise err
