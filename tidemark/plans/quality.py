"""Queries that check current-period rows against quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import rules as rl
from tidemark.operators.outliers import long_values
from tidemark.operators.ordering import exact_quantiles
from tidemark.operators.timeline import current_rows
from tidemark.plans.common import SPLIT_OBSERVATIONS_SQL, split_observations
from tidemark.sources.tables import table


def _current(spark: SparkSession, root: str, cols=("ds", "y", "price", "promotion")) -> DataFrame:
    return current_rows(split_observations(spark, root, cols))


def missing_value_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows missing ``ds``, ``y`` or ``price``, one row per missing cell."""
    cur = _current(spark, root, ["ds", "y", "price"])
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("ds", "y", "price")]))
    return cur.select("obs_id", "series_id", F.explode(names).alias("column_name"))


MISSING_VALUE_ROWS_SQL = SPLIT_OBSERVATIONS_SQL + """
SELECT obs_id, series_id, 'ds' AS column_name FROM cur WHERE ds IS NULL
UNION ALL SELECT obs_id, series_id, 'y' FROM cur WHERE y IS NULL
UNION ALL SELECT obs_id, series_id, 'price' FROM cur WHERE price IS NULL
"""


def negative_demand_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows whose demand is below zero."""
    return _current(spark, root, ["ds", "y"]).where(rl.rule_at_least("y", 0.0)).select("obs_id", "series_id", "y")


NEGATIVE_DEMAND_ROWS_SQL = SPLIT_OBSERVATIONS_SQL + "SELECT obs_id, series_id, y FROM cur WHERE y < 0"


def price_range_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows whose price lies outside 80 to 120 (both ends pass)."""
    return _current(spark, root, ["ds", "price"]).where(rl.rule_between("price")).select("obs_id", "series_id", "price")


PRICE_RANGE_ROWS_SQL = SPLIT_OBSERVATIONS_SQL + """
SELECT obs_id, series_id, price FROM cur WHERE price IS NOT NULL AND (price < 80 OR price > 120)
"""


def promotion_set_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows whose promotion flag is neither 0 nor 1."""
    return (
        _current(spark, root, ["ds", "promotion"]).where(rl.rule_in_set("promotion")).select("obs_id", "series_id", "promotion")
    )


PROMOTION_SET_ROWS_SQL = SPLIT_OBSERVATIONS_SQL + """
SELECT obs_id, series_id, promotion FROM cur WHERE promotion IS NOT NULL AND promotion NOT IN (0, 1)
"""


def repeated_ds_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows whose time repeats within their series, every copy included."""
    cur = _current(spark, root, ["ds"]).select("obs_id", "series_id", "ds")
    return rl.repeated_keys(cur, ["series_id"], "ds", "copies").select("obs_id", "series_id", "ds", "copies")


REPEATED_DS_ROWS_SQL = SPLIT_OBSERVATIONS_SQL + """,
c AS (SELECT series_id, ds, count(*)::BIGINT AS copies FROM cur WHERE ds IS NOT NULL GROUP BY series_id, ds HAVING count(*) >= 2)
SELECT cur.obs_id, cur.series_id, cur.ds, c.copies FROM cur JOIN c USING (series_id, ds)
"""


def violation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every current row with each defect type it carries."""
    return rl.violation_rows(_current(spark, root)).select("obs_id", "series_id", "row_pos", "problem_type")


VIOLATION_ROWS_SQL = SPLIT_OBSERVATIONS_SQL + """,
dup AS (SELECT series_id, ds FROM cur WHERE ds IS NOT NULL GROUP BY series_id, ds HAVING count(*) >= 2)
SELECT obs_id, series_id, row_pos, 'missing_y' AS problem_type FROM cur WHERE y IS NULL
UNION ALL SELECT obs_id, series_id, row_pos, 'missing_price' FROM cur WHERE price IS NULL
UNION ALL SELECT obs_id, series_id, row_pos, 'price_range' FROM cur WHERE price < 80 OR price > 120
UNION ALL SELECT obs_id, series_id, row_pos, 'negative_y' FROM cur WHERE y < 0
UNION ALL SELECT obs_id, series_id, row_pos, 'promotion_set' FROM cur WHERE promotion NOT IN (0, 1)
UNION ALL SELECT cur.obs_id, cur.series_id, cur.row_pos, 'duplicate_ds' FROM cur JOIN dup USING (series_id, ds)
"""


def bad_cell_count(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells plus negative targets of the current period, over two column sets."""
    return rl.bad_cell_count(_current(spark, root, ["ds", "y", "price"]))


BAD_CELL_COUNT_SQL = SPLIT_OBSERVATIONS_SQL + """
SELECT series_id,
  (count_if(coalesce(ds IS NULL, false)) + count_if(coalesce(y IS NULL, false)) + count_if(coalesce(price IS NULL, false)) + count_if(coalesce(y < 0, false)))::BIGINT AS bad_cells_3,
  (count_if(coalesce(ds IS NULL, false)) + count_if(coalesce(y IS NULL, false)) + count_if(coalesce(y < 0, false)))::BIGINT AS bad_cells_2
FROM cur GROUP BY series_id
"""


def rule_flags_for(spark: SparkSession, root: str, suite: str = "default") -> DataFrame:
    """Every enabled rule of ``suite`` evaluated on every current row."""
    rules = rl.enabled_rules(table(spark, root, "quality_rules"), suite)
    cur = current_rows(split_observations(spark, root, ["ds", *rl.rule_columns(rules)]))
    return rl.rule_flags(cur, rules)


def validate_rules(spark: SparkSession, root: str, suite: str = "default") -> DataFrame:
    """Counts per series and rule of a catalogue suite on the current period."""
    return rl.validate(rule_flags_for(spark, root, suite))


def suite_summary(spark: SparkSession, root: str, suite: str = "default") -> DataFrame:
    """Rules evaluated, passed and failed per series for a catalogue suite."""
    return rl.suite_summary(rl.validate(rule_flags_for(spark, root, suite)))


def violation_samples(spark: SparkSession, root: str, suite: str = "default") -> DataFrame:
    """The twenty earliest offending current rows per series and rule."""
    return rl.violation_samples(rule_flags_for(spark, root, suite), n=20)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, missing, distinct, quartiles, mean and deviation of y, price, promotion per period."""
    split = split_observations(spark, root, ["ds", "y", "price", "promotion"])
    keys = ["series_id", "period"]
    long = long_values(split, keys, ["y", "price", "promotion"])
    basic = long.groupBy(*keys, "column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_distinct("value").alias("distinct"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )
    q = exact_quantiles(long, [*keys, "column_name"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    out = basic.join(q.drop("k"), [*keys, "column_name"], "left")
    return out.select(
        *keys, "column_name", "count", "missing", "distinct", "min", "q1", "median", "q3", "max", "mean", "stddev"
    )


COLUMN_PROFILE_SQL = SPLIT_OBSERVATIONS_SQL + """,
long AS (
  SELECT series_id, period, 'y' AS column_name, y::DOUBLE AS value FROM split
  UNION ALL SELECT series_id, period, 'price', price::DOUBLE FROM split
  UNION ALL SELECT series_id, period, 'promotion', promotion::DOUBLE FROM split
)
SELECT series_id, period, column_name,
       count(*)::BIGINT AS count, count_if(coalesce(value IS NULL, false))::BIGINT AS missing,
       count(DISTINCT value)::BIGINT AS distinct, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max, avg(value) AS mean, stddev_samp(value) AS stddev
FROM long GROUP BY series_id, period, column_name
"""

def _rules_cte(suites: str) -> str:
    """Rule flags and per-rule results in DuckDB for the enabled rules matching ``suites``."""
    return """,
rules AS (
  SELECT rule_id, lower(trim(rule_kind)) AS kind, lower(trim(column_name)) AS col, low, high,
         list_filter(allowed, lambda a: a IS NOT NULL) AS allowed
  FROM quality_rules WHERE """ + suites + """ AND coalesce(enabled, true)
),
cells AS (
  SELECT series_id, obs_id, row_pos, 'ds' AS col, ds::VARCHAR AS txt, NULL::DOUBLE AS num FROM cur
  UNION ALL SELECT series_id, obs_id, row_pos, 'y', y::VARCHAR, y FROM cur
  UNION ALL SELECT series_id, obs_id, row_pos, 'price', price::VARCHAR, price FROM cur
  UNION ALL SELECT series_id, obs_id, row_pos, 'promotion', promotion::VARCHAR, promotion::DOUBLE FROM cur
  UNION ALL SELECT series_id, obs_id, row_pos, 'source', source, NULL FROM cur
  UNION ALL SELECT series_id, obs_id, row_pos, 'obs_id', obs_id::VARCHAR, obs_id::DOUBLE FROM cur
  UNION ALL SELECT series_id, obs_id, row_pos, 'series_id', series_id::VARCHAR, series_id::DOUBLE FROM cur
),
rc AS (SELECT c.*, r.rule_id, r.kind, r.low, r.high, r.allowed FROM cells c JOIN rules r USING (col)),
rep AS (SELECT series_id, rule_id, txt FROM rc WHERE kind = 'unique' AND txt IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
flags AS (
  SELECT rc.series_id, rc.rule_id, rc.obs_id, rc.row_pos, rc.txt, rc.txt IS NULL AS is_null,
    CASE WHEN rc.kind = 'not_null' THEN rc.txt IS NULL
         WHEN rc.txt IS NULL THEN false
         WHEN rc.kind = 'at_least' THEN coalesce(rc.num < rc.low, false)
         WHEN rc.kind = 'between' THEN coalesce(rc.num < rc.low, false) OR coalesce(rc.num > rc.high, false)
         WHEN rc.kind = 'in_set' THEN NOT coalesce(list_contains(rc.allowed, rc.txt), false)
         WHEN rc.kind = 'unique' THEN rep.txt IS NOT NULL
         ELSE false END AS flagged
  FROM rc LEFT JOIN rep ON rc.kind = 'unique' AND rc.series_id = rep.series_id AND rc.rule_id = rep.rule_id AND rc.txt = rep.txt
),
results AS (
  SELECT series_id, rule_id, count(*)::BIGINT AS element_count, count_if(coalesce(is_null, false))::BIGINT AS missing_count,
         count_if(coalesce(flagged, false))::BIGINT AS unexpected_count
  FROM flags GROUP BY series_id, rule_id
)
"""


_RULES_CTE = _rules_cte("suite = 'default'")

VALIDATE_RULES_SQL = SPLIT_OBSERVATIONS_SQL + _RULES_CTE + """
SELECT series_id, rule_id, element_count, missing_count, unexpected_count,
       100.0 * unexpected_count / element_count AS unexpected_percent, unexpected_count = 0 AS success
FROM results
"""

SUITE_SUMMARY_SQL = SPLIT_OBSERVATIONS_SQL + _RULES_CTE + """
SELECT series_id, count(*)::BIGINT AS evaluated, count_if(coalesce(unexpected_count = 0, false))::BIGINT AS passed,
       (count(*) - count_if(coalesce(unexpected_count = 0, false)))::BIGINT AS failed,
       100.0 * count_if(coalesce(unexpected_count = 0, false)) / count(*) AS success_percent,
       count(*) = count_if(coalesce(unexpected_count = 0, false)) AS success
FROM results GROUP BY series_id
"""

VIOLATION_SAMPLES_SQL = SPLIT_OBSERVATIONS_SQL + _RULES_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, rule_id ORDER BY row_pos) AS rk FROM flags WHERE flagged
)
SELECT series_id, rule_id, obs_id, row_pos, txt AS value_text FROM ranked WHERE rk <= 20
"""


def rule_suite_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Failed rules of every catalogue suite per series, to see what a stricter suite adds."""
    rules = rl.enabled_rules(table(spark, root, "quality_rules"), None)
    cur = current_rows(split_observations(spark, root, ["ds", *rl.rule_columns(rules)]))
    return rl.suite_comparison(rl.validate(rl.rule_flags(cur, rules)), rules)


RULE_SUITE_COMPARISON_SQL = SPLIT_OBSERVATIONS_SQL + _rules_cte("true") + """
SELECT r.series_id, q.suite, count(*)::BIGINT AS evaluated,
       count_if(r.unexpected_count = 0)::BIGINT AS passed, count_if(r.unexpected_count > 0)::BIGINT AS failed,
       coalesce(list_sort(list(r.rule_id) FILTER (WHERE r.unexpected_count > 0)), []::BIGINT[]) AS failed_rules
FROM results r JOIN quality_rules q USING (rule_id)
GROUP BY r.series_id, q.suite
"""
