"""Record to JSON text, as messages, store values and documents carry it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reading_json(sensor_id: str = "sensor_id", ts: str = "ts", vc: str = "vc") -> Column:
    """JSON object ``{"id", "ts", "vc"}`` in that order; a null level is left out."""
    return F.to_json(F.struct(F.col(sensor_id).alias("id"), F.col(ts).alias("ts"), F.col(vc).alias("vc")))
