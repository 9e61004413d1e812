"""Quality rules: row flags, rule-suite validation, summaries and samples.

Simple rules are boolean column expressions. A rule catalogue is data: it is joined to an
unpivoted view of the rows on the column it names, so one plan evaluates any number of
rules and the catalogue never has to pass through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import safe_ratio

PRICE_LOW = 80.0
PRICE_HIGH = 120.0
PROMOTION_VALUES = (0, 1)

# The defect types a row can carry in the current period.
ROW_DEFECTS = ("missing_y", "missing_price", "duplicate_ds", "price_range", "negative_y", "promotion_set")


def rule_not_null(c: str) -> Column:
    return F.col(c).isNull()


def rule_at_least(c: str, low: float = 0.0) -> Column:
    return F.coalesce(F.col(c) < F.lit(low), F.lit(False))


def rule_between(c: str, low: float = PRICE_LOW, high: float = PRICE_HIGH) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).between(F.lit(low), F.lit(high))


def rule_in_set(c: str, values: Sequence = PROMOTION_VALUES) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(*values)


def repeated_keys(df: DataFrame, keys: Sequence[str], value: str, out: str = "copies") -> DataFrame:
    """Rows of ``df`` whose non-null ``value`` occurs at least twice within ``keys``.

    Counts per value aggregate map-side; the join back is a plain equi-join, which adaptive
    execution splits when one value is hot.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias(out))
        .where(F.col(out) >= 2)
    )
    return df.join(counts, [*keys, value], "inner")


def violation_rows(current: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """One row per (row, defect type) for the six row defects of the current period."""
    dup = repeated_keys(current.select(*keys, "obs_id", "row_pos", "ds"), keys, "ds").select(
        *keys, "obs_id", "row_pos", F.lit("duplicate_ds").alias("problem_type")
    )
    flags = F.array_compact(
        F.array(
            F.when(F.col("y").isNull(), F.lit("missing_y")),
            F.when(F.col("price").isNull(), F.lit("missing_price")),
            F.when(rule_between("price"), F.lit("price_range")),
            F.when(rule_at_least("y", 0.0), F.lit("negative_y")),
            F.when(rule_in_set("promotion"), F.lit("promotion_set")),
        )
    )
    simple = current.select(*keys, "obs_id", "row_pos", F.explode(flags).alias("problem_type"))
    return simple.unionByName(dup)


def bad_cell_count(current: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Missing cells plus negative targets: over ``ds, y, price`` and over ``ds, y``."""
    two = F.count_if(F.col("ds").isNull()) + F.count_if(F.col("y").isNull()) + F.count_if(F.col("y") < 0)
    three = two + F.count_if(F.col("price").isNull())
    return current.groupBy(*keys).agg(three.alias("bad_cells_3"), two.alias("bad_cells_2"))


# ---------------------------------------------------------------------------------------
# Rule catalogue

OBSERVATION_COLUMNS = ("obs_id", "series_id", "ds", "y", "price", "promotion", "source", "loaded_at", "comment")


# The default suite: not-null ds, y and price; y at least 0; price within 80..120;
# promotion in {0, 1}; ds unique within the series.
DEFAULT_SUITE = (
    (101, "not_null", "ds", None, None, None),
    (102, "not_null", "y", None, None, None),
    (103, "not_null", "price", None, None, None),
    (104, "at_least", "y", 0.0, None, None),
    (105, "between", "price", PRICE_LOW, PRICE_HIGH, None),
    (106, "in_set", "promotion", None, None, ["0", "1"]),
    (107, "unique", "ds", None, None, None),
)


def default_rules(spark) -> DataFrame:
    """The default suite as a rule table (the shape ``enabled_rules`` returns)."""
    return spark.createDataFrame(
        list(DEFAULT_SUITE),
        "rule_id bigint, rule_kind string, column_name string, low double, high double, allowed array<string>",
    )


def enabled_rules(rules: DataFrame, suite: str | None = "default") -> DataFrame:
    """Rules of ``suite`` (of every suite when None) not switched off, with the column name
    trimmed and lower-cased."""
    wanted = F.coalesce(F.col("enabled"), F.lit(True))
    if suite is not None:
        wanted = wanted & (F.col("suite") == F.lit(suite))
    return rules.where(wanted).select(
        "rule_id",
        "suite",
        F.lower(F.trim(F.col("rule_kind"))).alias("rule_kind"),
        F.lower(F.trim(F.col("column_name"))).alias("column_name"),
        F.col("low").cast("double").alias("low"),
        F.col("high").cast("double").alias("high"),
        F.array_compact(F.col("allowed")).alias("allowed"),
    )


def rule_columns(rules: DataFrame, available: Sequence[str] = OBSERVATION_COLUMNS) -> list[str]:
    """The columns among ``available`` that some rule of ``rules`` (from ``enabled_rules``) tests.

    A rule catalogue is configuration, one row per rule, so its distinct column names are
    read on the driver; the rows are then projected to those columns before anything is
    shuffled, and a long text column no rule tests is never read.
    """
    named = {row[0] for row in rules.select("column_name").distinct().collect()}
    return [c for c in available if c in named]


def cells(rows: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` of ``rows`` into ``(keep..., column_name, value_text, value_num)``."""
    numeric = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType)}
    entries = []
    for c in columns:
        text = F.col(c).cast("string")
        num = F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")
        entries.append(F.struct(F.lit(c).alias("column_name"), text.alias("value_text"), num.alias("value_num")))
    return rows.select(*keep, F.inline(F.array(*entries)))


def rule_flags(current: DataFrame, rules: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Evaluate every rule on every current row: ``(keys, rule_id, obs_id, row_pos, value_text, is_null, flagged)``.

    ``rules`` is the output of ``enabled_rules``. A catalogue is small, so it is broadcast;
    a rule naming a column the rows lack matches nothing.
    """
    keys = list(keys)
    columns = [c for c in OBSERVATION_COLUMNS if c in current.columns]
    unpivoted = cells(current, columns, [*keys, "obs_id", "row_pos"])
    joined = unpivoted.join(F.broadcast(rules), "column_name")
    is_null = F.col("value_text").isNull()
    kind = F.col("rule_kind")
    value_flag = (
        F.when(kind == "at_least", F.coalesce(F.col("value_num") < F.col("low"), F.lit(False)))
        .when(
            kind == "between",
            F.coalesce(F.col("value_num") < F.col("low"), F.lit(False))
            | F.coalesce(F.col("value_num") > F.col("high"), F.lit(False)),
        )
        .when(kind == "in_set", ~F.coalesce(F.array_contains(F.col("allowed"), F.col("value_text")), F.lit(False)))
        .otherwise(F.lit(False))
    )
    flagged = F.when(kind == "not_null", is_null).when(is_null, F.lit(False)).otherwise(value_flag)
    base = joined.select(
        *keys, "rule_id", "rule_kind", "obs_id", "row_pos", "value_text", is_null.alias("is_null"),
        flagged.alias("flagged"),
    )
    # unique: every row of a repeated non-null value within the series is flagged.
    uniq = base.where((F.col("rule_kind") == "unique") & ~F.col("is_null"))
    repeated = (
        uniq.groupBy(*keys, "rule_id", "value_text")
        .agg(F.count(F.lit(1)).alias("_tm_copies"))
        .where(F.col("_tm_copies") >= 2)
        .select(*keys, "rule_id", "value_text", F.lit(True).alias("_tm_rep"))
    )
    checked = (
        base.where(F.col("rule_kind") == "unique")
        .join(repeated, [*keys, "rule_id", "value_text"], "left")
        .withColumn("flagged", F.coalesce(F.col("_tm_rep"), F.lit(False)))
        .drop("_tm_rep")
    )
    return base.where(F.col("rule_kind") != "unique").unionByName(checked)


def validate(flags: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Per series and rule: element, missing and unexpected counts, percent and success."""
    agg = flags.groupBy(*keys, "rule_id").agg(
        F.count(F.lit(1)).alias("element_count"),
        F.count_if(F.col("is_null")).alias("missing_count"),
        F.count_if(F.col("flagged")).alias("unexpected_count"),
    )
    return agg.select(
        *keys,
        "rule_id",
        "element_count",
        "missing_count",
        "unexpected_count",
        (F.lit(100.0) * safe_ratio(F.col("unexpected_count"), F.col("element_count"))).alias("unexpected_percent"),
        (F.col("unexpected_count") == 0).alias("success"),
    )


def suite_summary(results: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Rules evaluated, passed and failed per series, with the success percent."""
    agg = results.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("evaluated"), F.count_if(F.col("success")).alias("passed")
    )
    return agg.select(
        *keys,
        "evaluated",
        "passed",
        (F.col("evaluated") - F.col("passed")).alias("failed"),
        (F.lit(100.0) * safe_ratio(F.col("passed"), F.col("evaluated"))).alias("success_percent"),
        (F.col("evaluated") == F.col("passed")).alias("success"),
    )


def violation_samples(flags: DataFrame, keys: Sequence[str] = ("series_id",), n: int = 20) -> DataFrame:
    """The ``n`` earliest flagged rows per series and rule.

    A ranking filter over a window lets Spark plan a partial top-k before the shuffle, so
    a rule failing on billions of rows still ships at most ``n`` rows per task.
    """
    w = Window.partitionBy(*keys, "rule_id").orderBy(F.col("row_pos").asc())
    ranked = flags.where(F.col("flagged")).withColumn("_tm_rank", F.row_number().over(w))
    return ranked.where(F.col("_tm_rank") <= n).select(*keys, "rule_id", "obs_id", "row_pos", "value_text")


def suite_comparison(results: DataFrame, rules: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Per series and suite: rules evaluated, passed and failed, and the sorted failed rule ids.

    ``results`` is ``validate`` over the rules of several suites, ``rules`` those rules
    (``enabled_rules(..., suite=None)``). The catalogue is small, so it is broadcast, and the
    failed-rule lists are bounded by the number of rules in a suite.
    """
    keys = list(keys)
    tagged = results.join(F.broadcast(rules.select("rule_id", "suite")), "rule_id")
    return tagged.groupBy(*keys, "suite").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(F.col("success")).alias("passed"),
        F.count_if(~F.col("success")).alias("failed"),
        F.sort_array(F.collect_list(F.when(~F.col("success"), F.col("rule_id")))).alias("failed_rules"),
    )
