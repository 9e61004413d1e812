"""Forecast error: aligning stored forecasts with actuals, and error metrics overall and by chunk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_ratio
from tidemark.operators.drift import limit_alerts
from tidemark.operators.ordering import exact_quantiles
from tidemark.operators.timeline import CURRENT, chunk_rows, time_split


def align_forecast(forecasts: DataFrame, actuals: DataFrame, on: Sequence[str] = ("series_id", "ds")) -> DataFrame:
    """Forecast rows joined to the actual of their series and day, both values present.

    ``actuals`` holds one row per ``on`` key (see ``sources.tables.latest_actuals``), so every
    forecast meets at most one actual and the join cannot multiply rows.
    """
    on = list(on)
    joined = forecasts.join(actuals.select(*on, "y"), on, "inner")
    return joined.where(F.col("y").isNotNull() & F.col("yhat").isNotNull()).withColumn(
        "error", F.col("y") - F.col("yhat")
    )


def regression_metrics(aligned: DataFrame, keys: Sequence[str], y: str = "y", yhat: str = "yhat") -> DataFrame:
    """``n``, MAE, RMSE and MAPE (``mean(|e| / (|y| + 1e-8))``, a fraction) per group."""
    e = F.col(y) - F.col(yhat)
    return aligned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e) / (F.abs(F.col(y)) + F.lit(1e-8))).alias("mape"),
    )


def chunk_metrics(
    aligned: DataFrame, keys: Sequence[str] = ("series_id", "model_version"), time: str = "ds", tie: str = "fc_id",
    fraction: float = 0.8,
) -> DataFrame:
    """MAE and RMSE of each chunk of aligned rows, both periods, chunks as ``timeline.chunk_rows``."""
    keys = list(keys)
    chunked = chunk_rows(time_split(aligned, keys, time, tie, fraction))
    e = F.col("y") - F.col("yhat")
    return chunked.groupBy(*keys, "period", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")
    )


def chunk_metric_alerts(metrics: DataFrame, keys: Sequence[str] = ("series_id", "model_version"), sigmas: float = 3.0) -> DataFrame:
    """Current chunks whose MAE or RMSE leaves ``mean +- sigmas * sd`` of the baseline chunks.

    The lower edge is floored at 0. One row per current chunk and metric.
    """
    keys = list(keys)
    long = metrics.select(
        *keys, "period", "chunk",
        F.inline(F.array(
            F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
            F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
        )),
    )
    alerts = limit_alerts(long, [*keys, "metric"], "value", sigmas, floor_at_zero=True, two_sided=True)
    return alerts.select(*keys, "chunk", "metric", "value", "lower", "upper", "alert")


def chunk_metric_means(metrics: DataFrame, keys: Sequence[str] = ("series_id", "model_version")) -> DataFrame:
    """Unweighted mean of the current chunks' MAE and RMSE: each chunk counts once."""
    return (
        metrics.where(F.col("period") == CURRENT)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("chunks"), F.avg("mae").alias("mean_mae"), F.avg("rmse").alias("mean_rmse"))
    )


def residual_band(aligned: DataFrame, keys: Sequence[str] = ("series_id",), low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Exact ``low`` and ``high`` quantiles of the error per group (``r10`` and ``r90`` by default)."""
    return exact_quantiles(aligned, keys, "error", {"r_low": low, "r_high": high}).drop("k")


def prediction_interval(aligned: DataFrame, keys: Sequence[str] = ("series_id",), low: float = 0.1, high: float = 0.9) -> DataFrame:
    """A band ``yhat + r_low`` to ``yhat + r_high`` around each aligned forecast."""
    keys = list(keys)
    band = residual_band(aligned, keys, low, high)
    return aligned.join(band, keys, "left").select(
        "fc_id", *keys, "yhat",
        (F.col("yhat") + F.col("r_low")).alias("lower"),
        (F.col("yhat") + F.col("r_high")).alias("upper"),
    )


def band_coverage(aligned: DataFrame, keys: Sequence[str] = ("series_id", "model_version")) -> DataFrame:
    """How often the actual falls inside the stored forecast band, per ``keys``.

    Rows whose band has a missing edge count as ``null_bands``, rows whose lower edge lies
    above the upper as ``inverted_bands``; coverage is the share of the remaining rows with
    ``yhat_lower <= y <= yhat_upper`` (NULL when none remain). A well-calibrated 80% band
    covers about 0.8.
    """
    lo, hi, y = F.col("yhat_lower"), F.col("yhat_upper"), F.col("y")
    missing = lo.isNull() | hi.isNull()
    usable = ~missing & (lo <= hi)
    inside = usable & (y >= lo) & (y <= hi)
    agg = aligned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(missing).alias("null_bands"),
        F.count_if(~missing & (lo > hi)).alias("inverted_bands"),
        F.count_if(usable).alias("usable"),
        F.count_if(inside).alias("inside"),
        F.count_if(usable & (y < lo)).alias("below"),
        F.count_if(usable & (y > hi)).alias("above"),
    )
    return agg.withColumn("coverage", safe_ratio(F.col("inside"), F.col("usable")))


def forecast_staleness(forecasts: DataFrame, obs: DataFrame, stale_days: int = 7) -> DataFrame:
    """Per series and model version, how long ago the latest forecast was made.

    ``days_since`` is whole days from the latest ``made_at`` to the latest ``loaded_at`` of
    the feed; ``stale`` when it exceeds ``stale_days``. Also reports the last forecast day
    and whether it lies before the feed's latest load, i.e. the model no longer looks ahead.
    The feed's latest load is a scalar subquery, computed once.
    """
    latest = forecasts.groupBy("series_id", "model_version").agg(
        F.max("made_at").alias("last_made_at"),
        F.max("ds").alias("last_forecast_ds"),
        F.count(F.lit(1)).alias("forecasts"),
    )
    out = latest.withColumn("feed_latest", obs.agg(F.max("loaded_at")).scalar())
    days = F.floor(
        (F.unix_micros("feed_latest") - F.unix_micros("last_made_at")) / F.lit(86_400_000_000)
    ).cast("bigint")
    ds_micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("last_forecast_ds")
    )
    return out.select(
        "series_id", "model_version", "forecasts", "last_made_at", "last_forecast_ds", "feed_latest",
        days.alias("days_since"),
        (days > F.lit(stale_days)).alias("stale"),
        (ds_micros < F.unix_micros("feed_latest")).alias("horizon_passed"),
    )
