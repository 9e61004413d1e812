"""Operators on the raw feed: quarantine reasons, the current-state merge, exports, carry-over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import nan_to_null
from tidemark.operators.rules import rule_at_least, rule_between, rule_in_set
from tidemark.sources.versions import read_parts, replace_parts

STATE_COLUMNS = ("series_id", "ds", "obs_id", "y", "price", "promotion", "loaded_at")

STATE_SCHEMA = (
    "series_id bigint, ds timestamp_ntz, obs_id bigint, y double, price double, promotion int, loaded_at timestamp"
)

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("ds", T.StringType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("promotion", T.IntegerType()),
    ]
)


def quarantine_reasons() -> F.Column:
    """Sorted names of the rules a row breaks (empty when it breaks none)."""
    return F.array_sort(
        F.array_compact(
            F.array(
                F.when(F.col("ds").isNull(), F.lit("missing_ds")),
                F.when(F.col("y").isNull(), F.lit("missing_y")),
                F.when(F.col("price").isNull(), F.lit("missing_price")),
                F.when(rule_at_least("y", 0.0), F.lit("negative_y")),
                F.when(rule_between("price"), F.lit("price_range")),
                F.when(rule_in_set("promotion"), F.lit("promotion_set")),
            )
        )
    )


def quarantine(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, quarantined)``: rows breaking no rule, and the others with ``reasons``."""
    tagged = obs.withColumn("reasons", quarantine_reasons())
    accepted = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return accepted, quarantined


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per ``(series_id, ds)``: the greatest ``loaded_at``, ties to the greater ``obs_id``."""
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS if c not in ("series_id", "ds")])
    best = rows.groupBy("series_id", "ds").agg(F.max_by(payload, F.struct("loaded_at", "obs_id")).alias("_tm_b"))
    return best.select("series_id", "ds", "_tm_b.*")


def _state_rows(feed: DataFrame) -> DataFrame:
    return (
        feed.where(F.col("ds").isNotNull())
        .select(*STATE_COLUMNS)
        .withColumn("y", nan_to_null("y"))
        .withColumn("price", nan_to_null("price"))
        .withColumn("ds_month", F.date_format("ds", "yyyy-MM"))
    )


def read_current(spark: SparkSession, target: str) -> DataFrame:
    return read_parts(spark, target, STATE_SCHEMA, by="ds_month")


def upsert(spark: SparkSession, target: str, feed: DataFrame) -> None:
    """Merge ``feed`` into the current-state table at ``target`` (created when absent).

    Only the months that ``feed`` touches are read, merged and written anew, and all of them change
    in one step. The merge keeps the latest row per key, so replaying a delivery, or delivering rows
    in any order, gives the same table.
    """
    updates = _state_rows(feed)
    months = {row["ds_month"] for row in updates.select("ds_month").distinct().collect()}
    touched = read_parts(spark, target, STATE_SCHEMA, months, by="ds_month")
    merged = latest_per_key(updates.drop("ds_month").unionByName(touched))
    replace_parts(merged.withColumn("ds_month", F.date_format("ds", "yyyy-MM")), target, "ds_month")


def export_rows(obs: DataFrame) -> DataFrame:
    """Rows for downstream tools: ISO date text, numbers as numbers, NULL kept."""
    return obs.select(
        "obs_id", "series_id", F.date_format("ds", "yyyy-MM-dd").alias("ds"), "y", "price", "promotion"
    )


def adstock(ordered: DataFrame, col: str = "promotion", decay: float = 0.7, keys: tuple[str, ...] = ("series_id",)) -> DataFrame:
    """Carry-over ``a[i] = x[i] + decay * a[i-1]``, ``a[0] = x[0]``, NULL ``x`` read as 0.

    ``ordered`` carries ``row_pos``. Each value is summed over its last ``horizon`` rows,
    where ``decay ** horizon`` is below 1e-16 of the value, inside windows of fixed position
    buckets; the rows a bucket needs from the one before it are copied in, so no series is
    ever one window partition.
    """
    horizon = 1
    while decay ** horizon > 1e-17:
        horizon += 1
    bucket_rows = 1 << 16
    base = ordered.withColumn("_tm_x", F.coalesce(F.col(col).cast("double"), F.lit(0.0))).withColumn(
        "_tm_b", F.floor(F.col("row_pos") / F.lit(bucket_rows)).cast("bigint")
    )
    own = base.withColumn("_tm_own", F.lit(True))
    tail = base.where(F.col("row_pos") % bucket_rows >= bucket_rows - horizon).withColumn(
        "_tm_b", F.col("_tm_b") + 1
    ).withColumn("_tm_own", F.lit(False))
    both = own.unionByName(tail)
    w = Window.partitionBy(*keys, "_tm_b").orderBy("row_pos").rowsBetween(-(horizon - 1), 0)
    values = F.collect_list("_tm_x").over(w)
    carried = F.aggregate(values, F.lit(0.0), lambda acc, v: acc * F.lit(decay) + v)
    return both.withColumn("adstock", carried).where(F.col("_tm_own")).drop("_tm_x", "_tm_b", "_tm_own")


def freshness(obs: DataFrame, series: DataFrame, stale_days: int = 7) -> DataFrame:
    """Per catalogued series, how far its latest observed time lags the feed's latest load.

    ``days_behind`` is whole days from the series' latest ``ds`` to the latest ``loaded_at``
    of the whole feed; a series is ``stale`` when it lags more than ``stale_days`` or has no
    dated row at all. Both maxima aggregate map-side; the feed's latest load is a scalar
    subquery, computed once.
    """
    dated = obs.where(F.col("ds").isNotNull())
    last = dated.groupBy("series_id").agg(F.max("ds").alias("last_ds"), F.count(F.lit(1)).alias("dated_rows"))
    feed_latest = obs.agg(F.max("loaded_at")).scalar()
    ds_micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("last_ds"))
    behind = F.floor((F.unix_micros("feed_latest") - ds_micros) / F.lit(86_400_000_000)).cast("bigint")
    out = series.select("series_id").join(last, "series_id", "left").withColumn("feed_latest", feed_latest)
    return out.select(
        "series_id",
        "last_ds",
        F.coalesce(F.col("dated_rows"), F.lit(0)).cast("bigint").alias("dated_rows"),
        "feed_latest",
        behind.alias("days_behind"),
        F.coalesce(behind > F.lit(stale_days), F.lit(True)).alias("stale"),
    )
