"""shopflow: e-commerce activity analytics on Spark.

App logs and a database change feed become daily actives, hourly revenue,
coupon-abuse alerts and a searchable sale-detail table.  Every operator is a
DataFrame -> DataFrame function; ``shopflow.plans`` composes them into the
named reports, and ``shopflow.streaming`` runs the same operators as
Structured Streaming jobs with keyed, idempotent sinks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
