"""Column expressions (JVM-side, codegen-friendly) used by the operators."""
from eventide.functions.records import reading_json
from eventide.functions.time import arrival_ms, epoch, event_time, tumble_start

__all__ = [
    "arrival_ms",
    "epoch",
    "event_time",
    "reading_json",
    "tumble_start",
]
