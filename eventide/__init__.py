"""eventide: event-stream analytics as Spark DataFrame jobs.

Windowed aggregates, top-N rankings, page-view and unique-visitor counts,
interval and window joins, payment reconciliation, late-data handling,
timer alerts and event-sequence detection, written against the public
PySpark DataFrame, SQL and Structured Streaming APIs.  Every operator takes
and returns DataFrames; nothing routes event rows through the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
