"""Continuous POS staging: landed files are read as a stream, and conformed lines are appended as they land.

Spark's checkpoint and the log that its file sink keeps beside the rows make a restart exact: nothing is lost or
stored twice. A line sent again on a later day is one more stored row, and readers keep one row per line key. The pick is
the staging rule (earliest sale time, landing day, landing file), which is order-free, so the
result equals staging the whole feed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provena.plans.staging import STAGED_POS_COLUMNS, conform_pos_lines, dedup_pos_lines
from provena.sources.schemas import POS_LINES
from provena.streaming.landed import append_landed


def ingest_pos_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str, files_per_trigger: int = 256) -> DataFrame:
    """Append the lines of every file landed since the last run and return the staged lines.

    Files of either layout are read with the superset schema, aligned by name.
    """
    conform = lambda raw: conform_pos_lines(raw).select(*STAGED_POS_COLUMNS)
    return dedup_pos_lines(append_landed(spark, POS_LINES, landing_dir, conform, table_path, checkpoint_dir, files_per_trigger))
