"""orderlens: order analytics for multi-store restaurant groups on Apache Spark.

The package turns raw order feeds (a web ordering platform and a point-of-sale
platform) into one order model and offers composable DataFrame operators for
sales, customers, service times, menu engineering, delivery areas, finance,
demand planning and anomaly monitoring.

Layout:

- ``functions``: column helpers (local business time, text folding, rounding,
  pattern rules, percentiles).
- ``sources``: table loading with declared schemas, feed payload parsing, sinks.
- ``operators``: pure, lazy DataFrame -> DataFrame operators by domain.
- ``plans``: ready report jobs of the form ``job(spark, tables_dir)``.
- ``streaming``: Structured Streaming jobs that keep orders and alerts current.
"""

__version__ = "0.1.0"
