"""Feed a stored log to a stream in arrival order, whatever the order of its files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.streaming.runner import run_available


PART_ROWS = 20_000_000


def replay(log: DataFrame, landing: str, start: Callable[[DataFrame], StreamingQuery], order: str = "seq",
           slices: int = 3) -> None:
    """Land ``log`` in ``slices`` parts that follow each other in ``order``; after each, run the stream.

    ``start`` takes the stream of landed rows and starts the query. It resumes from its
    checkpoint for every part, so a part is at least one micro-batch. A stream's working set
    is one part, so a log of more than ``slices`` times ``PART_ROWS`` gets more parts. Rows equal in ``order``
    share a part; rows without it come first.
    """
    replay_together([log], landing, start, order, slices)


def replay_together(logs: Sequence[DataFrame], landing: str, start: Callable[..., StreamingQuery], order: str = "ts", slices: int = 3) -> None:
    """``replay`` for several logs at once: parts are cut at the same places of ``order``, and ``start`` takes one stream for each log."""
    spark, at = logs[0].sparkSession, F.col(order)
    slices = slices if slices == 1 else max(slices, -(-sum(log.count() for log in logs) // PART_ROWS))
    places = reduce(DataFrame.unionAll, [log.select(at) for log in logs])
    cuts = places.approxQuantile(order, [i / slices for i in range(1, slices)], 0.01) if slices > 1 else []
    bounds = [None, *sorted({int(c) for c in cuts}), None]
    for low, high in zip(bounds, bounds[1:]):
        streams = []
        for number, log in enumerate(logs):
            part, path = log, f"{landing}/{number}"
            if low is not None:
                part = part.where(at > low)
            if high is not None:
                part = part.where((at <= high) | at.isNull() if low is None else at <= high)
            part.write.mode("append").parquet(path)
            streams.append(spark.readStream.schema(log.schema).parquet(path))
        run_available(start(*streams))
