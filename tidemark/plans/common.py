"""Shared building blocks of the query plans: the cleaned, split observations.

Each query projects only the columns it needs before the split, so the Parquet scan reads
just those columns. The SQL constants are the same definitions in DuckDB's dialect; the
tests run them over the same tables and compare.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.timeline import time_split
from tidemark.sources.tables import observations


def split_observations(
    spark: SparkSession, root: str, cols: Sequence[str] = ("ds", "y", "price", "promotion"),
    global_col: str | None = None,
) -> DataFrame:
    """Cleaned observations with ``period``, ``row_pos`` and the split counts per series.

    ``global_col`` adds the position in the order (series_id, ds, obs_id) over the whole table.
    """
    # Callers may name a column twice, which a stored table can't hold.
    needed = list(dict.fromkeys(["obs_id", "series_id", *cols, "ds"]))
    return time_split(observations(spark, root).select(*needed), global_col=global_col)


# One row per obs_id, NaN read as NULL (DuckDB's any_value skips NULLs; copies are identical).
CLEAN_OBSERVATIONS_SQL = """
obs AS (
  SELECT obs_id,
         any_value(series_id) AS series_id,
         any_value(ds) AS ds,
         any_value(CASE WHEN isnan(y) THEN NULL ELSE y END) AS y,
         any_value(CASE WHEN isnan(price) THEN NULL ELSE price END) AS price,
         any_value(promotion) AS promotion,
         any_value(source) AS source,
         any_value(loaded_at) AS loaded_at
  FROM observations
  GROUP BY obs_id
)"""

# Positions in time order and the 80/20 split per series.
SPLIT_OBSERVATIONS_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """,
pos AS (
  SELECT *,
         (row_number() OVER (PARTITION BY series_id ORDER BY ds ASC NULLS LAST, obs_id) - 1)::BIGINT AS row_pos,
         (count(*) OVER (PARTITION BY series_id))::BIGINT AS series_rows
  FROM obs
),
split AS (
  SELECT *,
         floor(0.8::DOUBLE * series_rows)::BIGINT AS baseline_rows,
         CASE WHEN row_pos < floor(0.8::DOUBLE * series_rows) THEN 'baseline' ELSE 'current' END AS period,
         CASE WHEN row_pos < floor(0.8::DOUBLE * series_rows) THEN row_pos
              ELSE row_pos - floor(0.8::DOUBLE * series_rows)::BIGINT END AS period_pos
  FROM pos
),
cur AS (SELECT * FROM split WHERE period = 'current')
"""

# The latest row per (series_id, ds) and the forecasts aligned with it.
ALIGNED_FORECASTS_SQL = """
WITH actuals AS (
  SELECT series_id, ds,
         arg_max_null(CASE WHEN isnan(y) THEN NULL ELSE y END, (loaded_at, obs_id)) AS y,
         arg_max_null(CASE WHEN isnan(price) THEN NULL ELSE price END, (loaded_at, obs_id)) AS price
  FROM observations WHERE ds IS NOT NULL
  GROUP BY series_id, ds
),
aligned AS (
  SELECT f.fc_id, f.series_id, f.model_version, f.ds, f.horizon_days, a.y, f.yhat,
         f.yhat_lower, f.yhat_upper, a.y - f.yhat AS error
  FROM forecast_points f JOIN actuals a ON f.series_id = a.series_id AND f.ds = a.ds
  WHERE a.y IS NOT NULL AND f.yhat IS NOT NULL
)
"""
