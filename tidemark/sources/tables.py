"""Readers for the monitoring service's tables, and the cleaning every check starts from.

A tables folder holds one Parquet dataset per table (``<root>/<name>.parquet``). Readers
stay lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null

TABLES = (
    "observations",
    "demand_series",
    "forecast_points",
    "quality_rules",
    "check_runs",
    "run_findings",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy reader of table ``name`` under folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def clean_observations(raw: DataFrame) -> DataFrame:
    """One row per ``obs_id`` with NaN in ``y`` and ``price`` read as NULL.

    A resent feed record repeats its row whole, so any copy stands for all of them. The
    deduplication aggregates map-side first, so even a record resent a billion times costs
    one row per map task in the shuffle.
    """
    return raw.withColumn("y", nan_to_null("y")).withColumn(
        "price", nan_to_null("price")
    ).dropDuplicates(["obs_id"])


def observations(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned observations of a tables folder (see ``clean_observations``)."""
    return clean_observations(table(spark, root, "observations"))


def latest_actuals(obs: DataFrame) -> DataFrame:
    """The current value of each ``(series_id, ds)``: the row loaded last, ties to the greater id.

    ``obs`` is raw or cleaned observations; rows without ``ds`` are dropped. A ``max_by`` over a
    struct aggregates map-side, so a day resent many times never gathers in one task.
    """
    keyed = obs.where(F.col("ds").isNotNull()).withColumn("y", nan_to_null("y")).withColumn(
        "price", nan_to_null("price")
    )
    rank = F.struct(F.col("loaded_at"), F.col("obs_id"))
    payload = F.struct(
        "obs_id", "y", "price", "promotion", "loaded_at"
    )
    best = keyed.groupBy("series_id", "ds").agg(F.max_by(payload, rank).alias("_tm_best"))
    return best.select("series_id", "ds", "_tm_best.*")
