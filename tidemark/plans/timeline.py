"""Queries about time order and the baseline/current split of each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import timeline as tl
from tidemark.operators.ordering import sequence_rows
from tidemark.plans.common import SPLIT_OBSERVATIONS_SQL, split_observations
from tidemark.sources.tables import observations


def row_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stable 0-based position of every observation within its series, in time order."""
    obs = observations(spark, root).select("obs_id", "series_id", "ds")
    return tl.row_index(obs).select("obs_id", "series_id", "ds", "row_pos")


ROW_POSITIONS_SQL = SPLIT_OBSERVATIONS_SQL + "SELECT obs_id, series_id, ds, row_pos FROM split"


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Baseline or current period of every observation (80/20 by rows in time order)."""
    return split_observations(spark, root, ["ds"]).select("obs_id", "series_id", "row_pos", "period")


TIME_SPLIT_SQL = SPLIT_OBSERVATIONS_SQL + "SELECT obs_id, series_id, row_pos, period FROM split"


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row counts, shares and time range of each period, per series."""
    return tl.split_summary(split_observations(spark, root, ["ds"]))


SPLIT_SUMMARY_SQL = SPLIT_OBSERVATIONS_SQL + """
SELECT series_id,
       count(*)::BIGINT AS total_rows,
       count_if(coalesce(period = 'baseline', false))::BIGINT AS baseline_rows,
       count_if(coalesce(period = 'current', false))::BIGINT AS current_rows,
       100.0 * count_if(coalesce(period = 'baseline', false)) / count(*) AS baseline_percent,
       100.0 * count_if(coalesce(period = 'current', false)) / count(*) AS current_percent,
       min(CASE WHEN period = 'baseline' THEN ds END) AS baseline_start,
       max(CASE WHEN period = 'baseline' THEN ds END) AS baseline_end,
       min(CASE WHEN period = 'current' THEN ds END) AS current_start,
       max(CASE WHEN period = 'current' THEN ds END) AS current_end
FROM split GROUP BY series_id
"""


def split_gap(spark: SparkSession, root: str) -> DataFrame:
    """Whole days between the last baseline and first current row, per series."""
    return tl.split_gap(split_observations(spark, root, ["ds"]))


SPLIT_GAP_SQL = SPLIT_OBSERVATIONS_SQL + """,
edge AS (
  SELECT series_id,
         max(CASE WHEN row_pos = baseline_rows - 1 THEN ds END) AS a,
         max(CASE WHEN row_pos = baseline_rows THEN ds END) AS b
  FROM split GROUP BY series_id
),
g AS (SELECT series_id, (datediff('microsecond', a, b) // 86400000000)::BIGINT AS gap_days FROM edge)
SELECT series_id, gap_days,
       CASE WHEN gap_days IS NULL THEN NULL WHEN gap_days > 1 THEN gap_days - 1 ELSE 0 END::BIGINT AS missing_days,
       gap_days <= 1 AS gap_ok
FROM g
"""


def split_edges(spark: SparkSession, root: str) -> DataFrame:
    """The last five baseline and first five current rows of each series."""
    split = split_observations(spark, root, ["ds", "y"])
    return tl.split_edges(split, 5).select("series_id", "row_pos", "obs_id", "period", "ds", "y")


SPLIT_EDGES_SQL = SPLIT_OBSERVATIONS_SQL + """
SELECT series_id, row_pos, obs_id, period, ds, y FROM split
WHERE row_pos >= baseline_rows - 5 AND row_pos <= baseline_rows + 4
"""


def recent_window(spark: SparkSession, root: str) -> DataFrame:
    """The latest 5,000 baseline rows per series: the forecast's training window."""
    return tl.recent_window(split_observations(spark, root, ["ds"]), 5000).select("obs_id", "series_id", "row_pos")


RECENT_WINDOW_SQL = SPLIT_OBSERVATIONS_SQL + """
SELECT obs_id, series_id, row_pos FROM split
WHERE period = 'baseline' AND row_pos >= baseline_rows - 5000
"""


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing y, price and promotion filled from the last, then the next known value."""
    split = split_observations(spark, root, ["ds", "y", "price", "promotion"])
    filled = tl.fill_gaps(split, ["y", "price", "promotion"])
    return filled.select(
        "obs_id", "series_id", "period", "y", "y_filled", "price", "price_filled", "promotion",
        F.col("promotion_filled").cast("int").alias("promotion_filled"),
    )


FILL_GAPS_SQL = SPLIT_OBSERVATIONS_SQL + """
SELECT obs_id, series_id, period,
  y, coalesce(y,
     last_value(y IGNORE NULLS) OVER (PARTITION BY series_id, period ORDER BY period_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
     first_value(y IGNORE NULLS) OVER (PARTITION BY series_id, period ORDER BY period_pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS y_filled,
  price, coalesce(price,
     last_value(price IGNORE NULLS) OVER (PARTITION BY series_id, period ORDER BY period_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
     first_value(price IGNORE NULLS) OVER (PARTITION BY series_id, period ORDER BY period_pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS price_filled,
  promotion, coalesce(promotion,
     last_value(promotion IGNORE NULLS) OVER (PARTITION BY series_id, period ORDER BY period_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
     first_value(promotion IGNORE NULLS) OVER (PARTITION BY series_id, period ORDER BY period_pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))::INTEGER AS promotion_filled
FROM split
"""


def chunk_rows(spark: SparkSession, root: str) -> DataFrame:
    """Chunk of every row within its series and period, for chunked monitoring."""
    chunked = tl.chunk_rows(split_observations(spark, root, ["ds"]))
    return chunked.select("obs_id", "series_id", "period", "chunk", "chunk_size")


CHUNK_ROWS_SQL = SPLIT_OBSERVATIONS_SQL + """,
c AS (SELECT *, greatest(1, (series_rows - baseline_rows) // 5)::BIGINT AS chunk_size FROM split)
SELECT obs_id, series_id, period, (period_pos // chunk_size)::BIGINT AS chunk, chunk_size FROM c
"""


def trend_features(spark: SparkSession, root: str) -> DataFrame:
    """Piecewise-linear trend terms with 15 changepoints, time scaled by the baseline span."""
    from tidemark.operators.forecast import trend_terms

    split = split_observations(spark, root, ["ds"])
    return trend_terms(split).select("obs_id", "series_id", "t", "terms")


TREND_FEATURES_SQL = SPLIT_OBSERVATIONS_SQL + """,
span AS (
  SELECT series_id, min(ds) AS lo, max(ds) AS hi FROM split
  WHERE period = 'baseline' AND ds IS NOT NULL GROUP BY series_id
),
t AS (
  SELECT s.obs_id, s.series_id, s.ds,
         CASE WHEN s.ds IS NULL THEN NULL
              WHEN sp.hi = sp.lo THEN 0.0
              ELSE datediff('microsecond', sp.lo, s.ds)::DOUBLE / datediff('microsecond', sp.lo, sp.hi)::DOUBLE END AS t
  FROM split s LEFT JOIN span sp USING (series_id)
)
SELECT obs_id, series_id, t,
       CASE WHEN t IS NULL THEN NULL ELSE
         list_concat([t], list_transform(range(1, 16), lambda j: greatest(t - 0.8 * j / 16.0, 0.0))) END AS terms
FROM t
"""


def global_positions(obs: DataFrame) -> DataFrame:
    """Position of every row in the order (series_id, ds nulls last, obs_id) over the whole table."""
    return sequence_rows(obs, [], [F.col("series_id"), *tl.time_order()], pos_col="global_pos")
