"""Ad-hoc read-only SQL over the clean and marts tables, with bound parameters."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.session import shared_dir

# Names under which the clean and marts models are visible to ad-hoc SQL.
MART_VIEWS = {
    "dim_outlet": "outlet_history",
    "dim_product": "product_history",
    "orders_current": "orders_current",
    "dim_date": "dim_date",
    "dim_warehouse": "dim_warehouse",
    "dim_carrier": "dim_carrier",
    "fact_sales": "fact_sales",
    "fact_cold_chain_reading": "fact_cold_chain_readings",
    "fact_wms_scan_event": "fact_warehouse_scans",
}

EXAMPLE_SQL = (
    "SELECT channel_master AS channel, trunc(business_date, 'month') AS month, "
    "count(*) AS line_count, count(DISTINCT basket_id) AS baskets "
    "FROM fact_sales WHERE business_date BETWEEN :start_date AND :end_date "
    "GROUP BY channel_master, trunc(business_date, 'month')"
)


def register_mart_views(warehouse) -> list[str]:
    """Expose the models of a :class:`Warehouse` as temporary views; returns their names."""
    for view, attr in MART_VIEWS.items():
        getattr(warehouse, attr).createOrReplaceTempView(view)
    return list(MART_VIEWS)


def query_marts(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a caller's SELECT with named parameters; return its rows, or one row with the error.

    The text is wrapped as a subquery, so statements other than queries fail to parse rather
    than run. This guards against mistakes, not against a hostile caller. The query runs here, into a
    checkpoint, so that an error in its data (a division by zero) is returned as well.
    """
    try:
        shared_dir(spark)
        return spark.sql(f"SELECT * FROM (\n{sql}\n) AS adhoc", args=args or {}).checkpoint()
    except (PySparkException, Py4JJavaError) as err:
        message = next((line.strip() for line in str(err).splitlines() if line.strip()), type(err).__name__)
        return spark.range(1).select(F.lit(sql).alias("sql"), F.lit(message).alias("error"))
