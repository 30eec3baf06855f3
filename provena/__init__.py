"""provena: a Spark-native warehouse and metric layer for a grocery distributor's feeds.

Raw point-of-sale, telemetry, warehouse-scan and change-log feeds are staged (schema drift,
time zones, units, repeats), replayed into history and current-state tables, joined into marts
as of each event's time, and summarised into metrics, reconciliations and data-quality checks.
Every step is a DataFrame-to-DataFrame function, so Catalyst plans and Spark distributes it.
"""

__version__ = "0.1.0"
