"""Queries over the raw feed: quarantine, upserts, exports, lateness, resends and regressors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import normalized_text

from tidemark.functions.columns import calendar_effect as calendar_effect_col
from tidemark.functions.columns import fourier_terms
from tidemark.operators import feed as fd
from tidemark.operators import timeline as tl
from tidemark.operators.ordering import exact_quantiles
from tidemark.plans.common import CLEAN_OBSERVATIONS_SQL
from tidemark.session import stored
from tidemark.sources import files
from tidemark.sources.tables import observations, table


def quarantine_invalid_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the feed into accepted and quarantined rows; returns the stored quarantine."""
    out = out or files.scratch_folder(spark, "quarantine")
    obs = observations(spark, root)
    accepted, quarantined = fd.quarantine(obs)
    accepted.write.mode("errorifexists").parquet(f"{out}/accepted")
    quarantined.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("obs_id", "series_id", "reasons")


QUARANTINE_INVALID_OBSERVATIONS_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """,
r AS (
  SELECT obs_id, series_id, list_sort(list_filter([
    CASE WHEN ds IS NULL THEN 'missing_ds' END,
    CASE WHEN y IS NULL THEN 'missing_y' END,
    CASE WHEN price IS NULL THEN 'missing_price' END,
    CASE WHEN y < 0 THEN 'negative_y' END,
    CASE WHEN price < 80 OR price > 120 THEN 'price_range' END,
    CASE WHEN promotion NOT IN (0, 1) THEN 'promotion_set' END], lambda x: x IS NOT NULL)) AS reasons
  FROM obs
)
SELECT obs_id, series_id, reasons FROM r WHERE len(reasons) > 0
"""


def upsert_observations(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the feed into a current-state table, in two deliveries and once more in full.

    The second full merge shows the merge is idempotent: the table does not change.
    """
    target = target or files.scratch_folder(spark, "current_state")
    feed = table(spark, root, "observations")
    cut = feed.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5).alias("m"))
    early = feed.join(F.broadcast(cut), F.unix_micros("loaded_at") <= F.col("m"), "left_semi")
    late = feed.join(F.broadcast(cut), F.unix_micros("loaded_at") > F.col("m"), "left_semi")
    fd.upsert(spark, target, late)
    fd.upsert(spark, target, early)
    fd.upsert(spark, target, feed)
    return fd.read_current(spark, target)


UPSERT_OBSERVATIONS_SQL = """
SELECT series_id, ds,
       arg_max(obs_id, (loaded_at, obs_id)) AS obs_id,
       arg_max_null(CASE WHEN isnan(y) THEN NULL ELSE y END, (loaded_at, obs_id)) AS y,
       arg_max_null(CASE WHEN isnan(price) THEN NULL ELSE price END, (loaded_at, obs_id)) AS price,
       arg_max_null(promotion, (loaded_at, obs_id)) AS promotion,
       max(loaded_at) AS loaded_at
FROM observations WHERE ds IS NOT NULL GROUP BY series_id, ds
"""


def export_observations_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export cleaned rows as CSV (header) and JSON records with ISO dates; returns the CSV read back.

    The JSON copy is checked to read back to the same rows.
    """
    out = out or files.scratch_folder(spark, "export")
    rows = stored(fd.export_rows(observations(spark, root)))
    files.write_csv(rows, f"{out}/csv")
    files.write_json(rows, f"{out}/json")
    back_csv = spark.read.schema(fd.EXPORT_SCHEMA).option("header", True).option("nullValue", "").csv(f"{out}/csv")
    back_json = spark.read.schema(fd.EXPORT_SCHEMA).json(f"{out}/json")
    # Every row as often in one as in the other; both directions take one shuffle.
    both = back_csv.withColumn("side", F.lit(1)).unionByName(back_json.withColumn("side", F.lit(-1)))
    if not both.groupBy(*back_csv.columns).agg(F.sum("side").alias("more")).where("more != 0").isEmpty():
        raise RuntimeError("CSV and JSON exports disagree")
    return back_csv


EXPORT_OBSERVATIONS_CSV_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """
SELECT obs_id, series_id, strftime(ds, '%Y-%m-%d') AS ds, y, price, promotion FROM obs
"""


def _delay_hours() -> F.Column:
    ds_micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ds"))
    return (F.unix_micros("loaded_at") - ds_micros).cast("double") / F.lit(3.6e9)


def late_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows that arrived more than seven days after their time, routed to a late-data table."""
    out = out or files.scratch_folder(spark, "late_rows")
    obs = observations(spark, root).select("obs_id", "series_id", "ds", "loaded_at")
    late = obs.withColumn("delay_hours", _delay_hours()).where(F.col("delay_hours") > 7 * 24)
    late.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


LATE_ROWS_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """,
d AS (SELECT obs_id, series_id, ds, loaded_at,
             (epoch_us(loaded_at) - epoch_us(ds))::DOUBLE / 3.6e9 AS delay_hours FROM obs)
SELECT * FROM d WHERE delay_hours > 168
"""


def arrival_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late feed rows arrive, per series and normalised source."""
    obs = observations(spark, root).select("obs_id", "series_id", "ds", "loaded_at", "source")
    d = obs.where(F.col("ds").isNotNull()).select(
        "obs_id", "series_id", normalized_text("source").alias("source"), _delay_hours().alias("delay")
    )
    keys = ["series_id", "source"]
    basic = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") < 0).alias("early_rows"),
        F.count_if(F.col("delay") > 48).alias("late_rows"),
        F.max("delay").alias("max_hours"),
    )
    q = exact_quantiles(d, keys, "delay", {"p50_hours": 0.5, "p95_hours": 0.95}).drop("k")
    return basic.join(q, keys, "left").select(
        *keys, "rows", "early_rows", "late_rows", "p50_hours", "p95_hours", "max_hours"
    )


ARRIVAL_DELAY_PROFILE_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """,
d AS (SELECT series_id, lower(trim(source)) AS source, (epoch_us(loaded_at) - epoch_us(ds))::DOUBLE / 3.6e9 AS delay
      FROM obs WHERE ds IS NOT NULL)
SELECT series_id, source, count(*)::BIGINT AS rows, count_if(coalesce(delay < 0, false))::BIGINT AS early_rows,
       count_if(coalesce(delay > 48, false))::BIGINT AS late_rows, quantile_cont(delay, 0.5) AS p50_hours,
       quantile_cont(delay, 0.95) AS p95_hours, max(delay) AS max_hours
FROM d GROUP BY series_id, source
"""


def resend_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed records delivered more than once, and how often."""
    raw = table(spark, root, "observations").select("obs_id", "series_id", "loaded_at")
    return (
        raw.groupBy("obs_id")
        .agg(F.first("series_id").alias("series_id"), F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded"))
        .where(F.col("copies") >= 2)
    )


RESEND_REPORT_SQL = """
SELECT obs_id, any_value(series_id) AS series_id, count(*)::BIGINT AS copies, min(loaded_at) AS first_loaded
FROM observations GROUP BY obs_id HAVING count(*) >= 2
"""


def correction_history(spark: SparkSession, root: str) -> DataFrame:
    """Days of a series sent under several records: first and last value by arrival."""
    obs = observations(spark, root).select("obs_id", "series_id", "ds", "y", "loaded_at").where(F.col("ds").isNotNull())
    order = F.struct("loaded_at", "obs_id")
    g = obs.groupBy("series_id", "ds").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("y"), order).alias("_tm_first"),
        F.max_by(F.struct("y"), order).alias("_tm_last"),
    )
    return g.where(F.col("versions") >= 2).select(
        "series_id", "ds", "versions",
        F.col("_tm_first.y").alias("first_y"), F.col("_tm_last.y").alias("last_y"),
        (~F.col("_tm_first.y").eqNullSafe(F.col("_tm_last.y"))).alias("changed"),
    )


CORRECTION_HISTORY_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """,
g AS (
  SELECT series_id, ds, count(*)::BIGINT AS versions,
         arg_min_null(y, (loaded_at, obs_id)) AS first_y, arg_max_null(y, (loaded_at, obs_id)) AS last_y
  FROM obs WHERE ds IS NOT NULL GROUP BY series_id, ds HAVING count(*) >= 2
)
SELECT series_id, ds, versions, first_y, last_y, first_y IS DISTINCT FROM last_y AS changed FROM g
"""


def monthly_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rows and defect shares per calendar month of event time, across all series."""
    obs = observations(spark, root).select("series_id", "ds", "y", "price")
    n = F.count(F.lit(1)).cast("double")
    return obs.groupBy(F.to_date(F.date_trunc("month", "ds")).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("y").isNull()) / n).alias("missing_y_share"),
        (F.count_if(F.col("price").isNull()) / n).alias("missing_price_share"),
        (F.count_if(F.col("y") < 0) / n).alias("negative_y_share"),
        (F.count_if((F.col("price") < 80) | (F.col("price") > 120)) / n).alias("price_range_share"),
        F.count_distinct("series_id").alias("distinct_series"),
    )


MONTHLY_QUALITY_TREND_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """
SELECT date_trunc('month', ds)::DATE AS month, count(*)::BIGINT AS rows,
       count_if(coalesce(y IS NULL, false))::DOUBLE / count(*) AS missing_y_share,
       count_if(coalesce(price IS NULL, false))::DOUBLE / count(*) AS missing_price_share,
       count_if(coalesce(y < 0, false))::DOUBLE / count(*) AS negative_y_share,
       count_if(coalesce(price < 80 OR price > 120, false))::DOUBLE / count(*) AS price_range_share,
       count(DISTINCT series_id)::BIGINT AS distinct_series
FROM obs GROUP BY 1
"""


def series_price_range_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows priced outside their own series' accepted range from the catalogue."""
    obs = observations(spark, root).select("obs_id", "series_id", "price")
    ranges = table(spark, root, "demand_series").select(
        "series_id",
        F.coalesce(F.col("price_low"), F.lit(80.0)).alias("low"),
        F.col("price_high").cast("double").alias("high"),
    )
    joined = obs.join(ranges, "series_id")
    return joined.where(
        F.col("price").isNotNull() & ((F.col("price") < F.col("low")) | (F.col("price") > F.col("high")))
    ).select("obs_id", "series_id", "price", "low", "high")


SERIES_PRICE_RANGE_ROWS_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """
SELECT o.obs_id, o.series_id, o.price, coalesce(d.price_low, 80.0) AS low, d.price_high AS high
FROM obs o JOIN demand_series d USING (series_id)
WHERE o.price IS NOT NULL AND (o.price < coalesce(d.price_low, 80.0) OR o.price > d.price_high)
"""


def series_freshness(spark: SparkSession, root: str, stale_days: int = 7) -> DataFrame:
    """Per catalogued series, days its latest observation lags the feed's latest load."""
    obs = observations(spark, root).select("obs_id", "series_id", "ds", "loaded_at")
    return fd.freshness(obs, table(spark, root, "demand_series"), stale_days)


SERIES_FRESHNESS_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """,
last AS (SELECT series_id, max(ds) AS last_ds, count(*) AS dated_rows FROM obs WHERE ds IS NOT NULL GROUP BY series_id),
latest AS (SELECT max(loaded_at) AS feed_latest FROM observations),
j AS (
  SELECT d.series_id, l.last_ds, coalesce(l.dated_rows, 0)::BIGINT AS dated_rows, latest.feed_latest,
         floor((epoch_us(latest.feed_latest) - epoch_us(l.last_ds)) / 86400000000)::BIGINT AS days_behind
  FROM demand_series d LEFT JOIN last l USING (series_id), latest
)
SELECT *, coalesce(days_behind > 7, true) AS stale FROM j
"""


def calendar_effect(spark: SparkSession, root: str) -> DataFrame:
    """Holiday effect regressor of every observation day."""
    return observations(spark, root).select("obs_id", "ds", calendar_effect_col("ds").alias("effect"))


CALENDAR_EFFECT_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """
SELECT obs_id, ds, CASE WHEN ds IS NULL THEN NULL
  WHEN month(ds) = 12 AND day(ds) >= 26 THEN 30.0
  WHEN month(ds) = 1 AND day(ds) <= 9 THEN -10.0
  WHEN month(ds) = 11 AND day(ds) BETWEEN 26 AND 29 THEN 40.0
  ELSE 0.0 END AS effect
FROM obs
"""


def seasonal_features(spark: SparkSession, root: str) -> DataFrame:
    """Yearly and weekly Fourier terms of every observation's time."""
    return observations(spark, root).select("obs_id", "ds", fourier_terms("ds").alias("terms"))


def price_effect(spark: SparkSession, root: str, elasticity: float = -1.5) -> DataFrame:
    """Demand response to price relative to the series' median price, elasticity -1.5."""
    obs = observations(spark, root).select("obs_id", "series_id", "price")
    positive = obs.where(F.col("price") > 0)
    ref = exact_quantiles(positive, ["series_id"], "price", {"ref": 0.5}).drop("k")
    joined = obs.join(ref, "series_id", "left")
    effect = F.when(
        (F.col("price") > 0) & F.col("ref").isNotNull(),
        F.lit(100.0) * F.pow(F.col("price") / F.col("ref"), F.lit(elasticity)) - F.lit(100.0),
    )
    return joined.select("obs_id", "series_id", effect.alias("effect"))


PRICE_EFFECT_SQL = "WITH " + CLEAN_OBSERVATIONS_SQL + """,
r AS (SELECT series_id, quantile_cont(price, 0.5) AS ref FROM obs WHERE price > 0 GROUP BY series_id)
SELECT o.obs_id, o.series_id,
       CASE WHEN o.price > 0 AND r.ref IS NOT NULL THEN 100.0 * pow(o.price / r.ref, -1.5) - 100.0 END AS effect
FROM obs o LEFT JOIN r USING (series_id)
"""


def promotion_adstock(spark: SparkSession, root: str, decay: float = 0.7) -> DataFrame:
    """Promotion carry-over per series: ``a[i] = x[i] + 0.7 * a[i-1]`` in time order."""
    ordered = tl.row_index(observations(spark, root).select("obs_id", "series_id", "ds", "promotion"))
    return fd.adstock(ordered, "promotion", decay).select("obs_id", "series_id", "row_pos", "adstock")
