"""Structured Streaming jobs over the observation feed.

The feed is a folder that loaders drop files into. Each job reads it with a declared schema,
keeps its progress in a checkpoint folder, and can be stopped and restarted at any time:
``run_until_caught_up`` processes what is there and returns, and the next call resumes
where the checkpoint left off.

Exactly-once results come from idempotent sinks: every micro-batch either merges into a
table keyed so that replaying it changes nothing (the current-state upsert), or replaces
its own ``batch_id`` partition of a table of per-batch deltas, which readers sum.
Resent records (same ``obs_id``, identical row) are dropped by id, whenever they come, and no
first delivery is ever dropped for being late. The state holds one id per record, so it is kept
on disk (RocksDB) and not in memory; progress begun with another store goes on with that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null
from tidemark.operators import feed as fd
from tidemark.operators.rules import rule_at_least, rule_between, rule_in_set
from tidemark.sources.files import OBSERVATION_SCHEMA, write_partitioned

_STORE = "spark.sql.streaming.stateStore.providerClass"
_STORE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

QUALITY_KEYS = ("series_id", "window_start")
ROLLUP_KEYS = ("series_id", "day")


def feed_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """The feed folder as a stream of observation rows, NaN read as NULL."""
    raw = (
        spark.readStream.schema(OBSERVATION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    return raw.withColumn("y", nan_to_null("y")).withColumn("price", nan_to_null("price"))


def deduplicated(stream: DataFrame) -> DataFrame:
    """Drop resent records across batches; files may come in any order."""
    return stream.dropDuplicates(["obs_id"])


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process everything in the feed now, batch by batch, then stop (resumable)."""
    conf = stream.sparkSession.conf
    before = conf.get(_STORE)
    conf.set(_STORE, _STORE_ON_DISK)
    try:
        # A query keeps the settings that it starts with.
        query = (
            stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(_STORE, before)
    query.awaitTermination()


# ---------------------------------------------------------------------------------------
# Current-state upsert

def stream_upsert(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Merge each micro-batch into the current-state table (latest row per series and day)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        fd.upsert(batch.sparkSession, target, batch)

    run_until_caught_up(feed_stream(spark, source, files_per_batch).select(*fd.STATE_COLUMNS), sink, checkpoint)


# ---------------------------------------------------------------------------------------
# Per-batch deltas, summed by readers

def _delta_sink(target: str, aggregate):
    def sink(batch: DataFrame, batch_id: int) -> None:
        deltas = aggregate(batch).withColumn("batch_id", F.lit(batch_id))
        write_partitioned(deltas, target, ["batch_id"])

    return sink


def quality_deltas(batch: DataFrame) -> DataFrame:
    """Rule counts of one batch per series and UTC arrival day."""
    micros = F.unix_micros("loaded_at")
    window = F.timestamp_micros(micros - F.pmod(micros, F.lit(86_400_000_000)))
    return batch.groupBy("series_id", window.alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("y").isNull()).alias("missing_y"),
        F.count_if(F.col("price").isNull()).alias("missing_price"),
        F.count_if(rule_at_least("y", 0.0)).alias("negative_y"),
        F.count_if(rule_between("price")).alias("price_range"),
        F.count_if(rule_in_set("promotion")).alias("bad_promotion"),
    )


def rollup_deltas(batch: DataFrame) -> DataFrame:
    """Daily demand sums of one batch per series and event day."""
    return batch.where(F.col("ds").isNotNull()).groupBy("series_id", F.to_date("ds").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("y").alias("y_sum"),
        F.count("y").alias("y_count"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
        F.count_if(F.col("promotion") == 1).alias("promo_rows"),
    )


def stream_quality_counts(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Streaming rule checks: per series and arrival day, rows and rule violations."""
    # Batches carry all columns of their stream, so those that nothing counts, such as comments, are left out first.
    rows = feed_stream(spark, source, files_per_batch)
    stream = deduplicated(rows.select("obs_id", "series_id", "loaded_at", "y", "price", "promotion"))
    run_until_caught_up(stream, _delta_sink(target, quality_deltas), checkpoint)


def stream_daily_rollup(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Daily demand per series by event day; a late row updates its day's totals."""
    rows = feed_stream(spark, source, files_per_batch)
    stream = deduplicated(rows.select("obs_id", "series_id", "ds", "y", "price", "promotion"))
    run_until_caught_up(stream, _delta_sink(target, rollup_deltas), checkpoint)


# ---------------------------------------------------------------------------------------
# Forecast accuracy, corrected as actual demand changes

_EPOCH = "1970-01-01 00:00:00"


def _micros(ds: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(ds))


def accuracy_of_batch(batch: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The errors that the batch's latest demand of each series and time gives, per model version and day.

    The row loaded last counts, ties to the greater ``obs_id``. One without demand has no errors, but still replaces
    earlier demand.
    """
    latest = batch.where(F.col("ds").isNotNull()).groupBy("series_id", _micros("ds").alias("at")).agg(
        F.max(F.struct(F.unix_micros("loaded_at").alias("loaded"), "obs_id", "y")).alias("last")
    )
    known = forecasts.where(F.col("yhat").isNotNull() & ~F.isnan("yhat")).select(
        "series_id", _micros("ds").alias("at"), "model_version", F.to_date("ds").alias("day"), "yhat"
    )
    error = F.col("last.y") - F.col("yhat")
    return latest.join(known, ["series_id", "at"]).groupBy("series_id", "at", "model_version", "day").agg(
        F.max(F.struct("last.loaded", "last.obs_id")).alias("version"),
        F.count(error).alias("n"), F.sum(F.abs(error)).alias("absolute"), F.sum(error).alias("signed"),
    )


def stream_forecast_accuracy(
    spark: SparkSession, source: str, forecasts: DataFrame, target: str, checkpoint: str, files_per_batch: int = 1
) -> None:
    """Keep the accuracy of stored forecasts up to date while demand arrives, late and corrected values included.

    Each batch stores the errors that its own rows give; readers take the latest of each series and time. So there is
    no state to keep, and batches may come in any order.
    """
    rows = feed_stream(spark, source, files_per_batch)
    run_until_caught_up(rows, _delta_sink(target, lambda batch: accuracy_of_batch(batch, forecasts)), checkpoint)


def read_forecast_accuracy(spark: SparkSession, target: str) -> DataFrame:
    """``n``, ``mae`` and ``bias`` per model version and day, by the demand known so far."""
    schema = (
        "series_id bigint, at bigint, model_version string, day date, version struct<loaded: bigint, obs_id: bigint>, "
        "n bigint, absolute double, signed double, batch_id bigint"
    )
    latest = spark.read.schema(schema).parquet(target).groupBy("series_id", "at", "model_version", "day").agg(
        F.max_by(F.struct("n", "absolute", "signed"), "version").alias("last")
    )
    sums = latest.groupBy("model_version", "day").agg(*[F.sum(f"last.{name}").alias(name) for name in ("n", "absolute", "signed")])
    return sums.where("n > 0").select(
        "model_version", "day", "n", (F.col("absolute") / F.col("n")).alias("mae"), (F.col("signed") / F.col("n")).alias("bias")
    )


def read_quality_counts(spark: SparkSession, target: str) -> DataFrame:
    """The quality counts so far: per-batch deltas summed per series and window."""
    d = spark.read.parquet(target)
    cols = ("rows", "missing_y", "missing_price", "negative_y", "price_range", "bad_promotion")
    return d.groupBy(*QUALITY_KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def read_daily_rollup(spark: SparkSession, target: str) -> DataFrame:
    """The daily rollup so far: per-batch deltas summed per series and day."""
    d = spark.read.parquet(target)
    agg = d.groupBy(*ROLLUP_KEYS).agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum("y_sum").alias("y_sum"),
        F.sum("y_count").alias("y_count"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
        F.sum("promo_rows").cast("bigint").alias("promo_rows"),
    )
    return agg.select(
        *ROLLUP_KEYS,
        "readings",
        F.when(F.col("y_count") > 0, F.col("y_sum")).alias("y_sum"),
        F.try_divide(F.col("price_sum"), F.col("price_count").cast("double")).alias("price_mean"),
        "promo_rows",
    )
