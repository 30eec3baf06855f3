"""Continuous cold-chain excursion counts from telemetry landing over time.

Conformed readings are appended as they land, in folders by the month of their corrected time. Exact repeats are equal in every
column, so copies from different batches meet in one month and are counted once when the counts are
read. A late reading is counted in its own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import timebase
from provena.functions.exact import pct
from provena.functions.units import above_band, below_band
from provena.operators.aggregates import count_where
from provena.operators.dedup import distinct_rows
from provena.plans.staging import STAGED_REEFER_COLUMNS, conform_reefer_readings
from provena.sources.schemas import REEFER_READINGS
from provena.streaming.landed import append_landed


def _by_month(raw: DataFrame) -> DataFrame:
    return conform_reefer_readings(raw).select(*STAGED_REEFER_COLUMNS, timebase.month_start("reading_ts_utc").alias("month"))


def monthly_counts(readings: DataFrame) -> DataFrame:
    """Readings, above- and below-band counts per warehouse, vendor and UTC month; exact repeats count once."""
    return distinct_rows(readings).groupBy("warehouse_code", "telemetry_vendor", "month").agg(
        F.count("temp_c").alias("readings"),
        count_where(above_band("temp_c")).alias("excursion_readings"),
        count_where(below_band("temp_c")).alias("below_band_readings"),
    )


def monthly_excursion_rates(counts: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Excursion rates per warehouse name, vendor and UTC month from the monthly counts."""
    named = counts.join(warehouses.select("warehouse_code", "warehouse_name"), "warehouse_code", "left")
    totals = named.groupBy("warehouse_name", "telemetry_vendor", "month").agg(
        *[F.sum(c).alias(c) for c in ("readings", "excursion_readings", "below_band_readings")]
    )
    return totals.select(
        "warehouse_name", "telemetry_vendor", "month", "readings", "excursion_readings",
        pct("excursion_readings", "readings", 2).alias("excursion_pct"),
        pct("below_band_readings", "readings", 2).alias("below_band_pct"),
    )


def run_excursion_stream(
    spark: SparkSession, landing_dir: str, readings_path: str, checkpoint_dir: str, files_per_trigger: int = 256
) -> DataFrame:
    """Append the readings of every file landed since the last run and return the monthly counts."""
    return monthly_counts(append_landed(spark, REEFER_READINGS, landing_dir, _by_month, readings_path, checkpoint_dir, files_per_trigger, ["month"]))
