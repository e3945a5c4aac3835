"""eventide: event-stream analytics as composable Spark DataFrame operators.

Traffic, marketing and ad-click metrics, payment reconciliation, running
per-key aggregates, time/session/count windows, watermarks and late data,
timer-driven alerts and event-sequence pattern matching, all expressed with
the DataFrame API so that Catalyst plans them and they scale out.
"""

__version__ = "0.1.0"
