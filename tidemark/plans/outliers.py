"""Queries that find outliers of demand and price in the current period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import outliers as ol
from tidemark.operators.timeline import current_rows
from tidemark.plans.common import SPLIT_OBSERVATIONS_SQL, split_observations
from tidemark.sources.tables import observations

COLUMNS = ("y", "price")


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(split_observations(spark, root, ["ds", "y", "price"]))


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Interquartile fences of y and price per series, from current values."""
    return ol.iqr_fences(_current(spark, root), COLUMNS)


_FENCES_CTE = """,
long AS (
  SELECT series_id, obs_id, 'y' AS column_name, y AS value FROM cur
  UNION ALL SELECT series_id, obs_id, 'price', price FROM cur
),
q AS (
  SELECT series_id, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY series_id, column_name
),
fences AS (SELECT series_id, column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q),
outl AS (
  SELECT l.obs_id, l.series_id, l.column_name, l.value FROM long l JOIN fences f USING (series_id, column_name)
  WHERE l.value < f.lower OR l.value > f.upper
)
"""

IQR_FENCES_SQL = SPLIT_OBSERVATIONS_SQL + _FENCES_CTE + "SELECT series_id, column_name, q1, q3, lower, upper FROM fences"


def iqr_outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows whose y or price lies strictly outside the series' fences."""
    cur = _current(spark, root)
    fences = ol.iqr_fences(cur, COLUMNS)
    return ol.iqr_outlier_rows(cur, fences, COLUMNS)


IQR_OUTLIER_ROWS_SQL = SPLIT_OBSERVATIONS_SQL + _FENCES_CTE + "SELECT obs_id, series_id, column_name, value FROM outl"


def iqr_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of current outliers of y and of price per series."""
    cur = _current(spark, root)
    fences = ol.iqr_fences(cur, COLUMNS)
    return ol.iqr_outlier_counts(ol.iqr_outlier_rows(cur, fences, COLUMNS), fences)


IQR_OUTLIER_COUNTS_SQL = SPLIT_OBSERVATIONS_SQL + _FENCES_CTE + """
SELECT f.series_id, f.column_name, count(o.obs_id)::BIGINT AS outliers
FROM fences f LEFT JOIN outl o USING (series_id, column_name) GROUP BY f.series_id, f.column_name
"""


def approx_iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Fences from approximate quartiles: one pass, mergeable sketches, no sort."""
    return ol.approx_iqr_fences(_current(spark, root), COLUMNS)


def approx_distinct_days(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct calendar days and distinct readings per series (HyperLogLog++)."""
    # Two sketches of a series take 26 KB. Every task gets few series, and a long one is shared by several tasks.
    obs = observations(spark, root).select("series_id", "ds").repartitionByRange("series_id", "ds")
    return obs.groupBy("series_id").agg(
        F.approx_count_distinct(F.to_date("ds"), 0.01).alias("days"),
        F.approx_count_distinct("ds", 0.01).alias("readings"),
    )


def isolation_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Current rows whose isolation-forest score on y exceeds the 99.5th percentile of baseline scores."""
    from tidemark.operators.isolation import isolation_outliers as forest_outliers

    split = split_observations(spark, root, ["ds", "y"])
    return forest_outliers(split)
