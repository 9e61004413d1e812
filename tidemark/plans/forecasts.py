"""Queries over stored forecasts and actuals: alignment, error metrics, bands, leaderboards,
and fitting our own forecast per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import nan_to_null
from tidemark.operators import forecast as fc
from tidemark.operators import performance as pf
from tidemark.operators import timeline as tl
from tidemark.operators.naive import naive_forecasts
from tidemark.operators.ordering import exact_quantiles
from tidemark.plans.common import ALIGNED_FORECASTS_SQL, split_observations
from tidemark.session import ensure_checkpoint_dir, stored
from tidemark.sources.tables import latest_actuals, observations, table

FORECAST_COLUMNS = ("fc_id", "series_id", "model_version", "ds", "horizon_days", "yhat", "yhat_lower", "yhat_upper")


def actuals(spark: SparkSession, root: str) -> DataFrame:
    """The latest observation per series and day."""
    obs = table(spark, root, "observations").select("obs_id", "series_id", "ds", "y", "price", "promotion", "loaded_at")
    return latest_actuals(obs)


def aligned(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts with the actual demand of their series and day."""
    forecasts = table(spark, root, "forecast_points").select(*FORECAST_COLUMNS)
    return pf.align_forecast(forecasts, actuals(spark, root))


def align_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each stored forecast paired with the actual demand of its series and day."""
    return aligned(spark, root).select("fc_id", "series_id", "model_version", "ds", "y", "yhat", "error")


ALIGN_FORECAST_SQL = ALIGNED_FORECASTS_SQL + "SELECT fc_id, series_id, model_version, ds, y, yhat, error FROM aligned"


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and MAPE of stored forecasts per series and model version."""
    return pf.regression_metrics(aligned(spark, root), ["series_id", "model_version"])


REGRESSION_METRICS_SQL = ALIGNED_FORECASTS_SQL + """
SELECT series_id, model_version, count(*)::BIGINT AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       avg(abs(error) / (abs(y) + 1e-8)) AS mape
FROM aligned GROUP BY series_id, model_version
"""


def forecast_band_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of actuals inside the stored forecast band per series and model version."""
    return pf.band_coverage(aligned(spark, root), ["series_id", "model_version"])


FORECAST_BAND_COVERAGE_SQL = ALIGNED_FORECASTS_SQL + """
SELECT series_id, model_version, count(*)::BIGINT AS n,
       count_if(yhat_lower IS NULL OR yhat_upper IS NULL)::BIGINT AS null_bands,
       count_if(yhat_lower > yhat_upper)::BIGINT AS inverted_bands,
       count_if(yhat_lower <= yhat_upper)::BIGINT AS usable,
       count_if(yhat_lower <= yhat_upper AND y BETWEEN yhat_lower AND yhat_upper)::BIGINT AS inside,
       count_if(yhat_lower <= yhat_upper AND y < yhat_lower)::BIGINT AS below,
       count_if(yhat_lower <= yhat_upper AND y > yhat_upper)::BIGINT AS above,
       count_if(yhat_lower <= yhat_upper AND y BETWEEN yhat_lower AND yhat_upper)::DOUBLE
         / nullif(count_if(yhat_lower <= yhat_upper), 0) AS coverage
FROM aligned GROUP BY series_id, model_version
"""


def stale_forecasts(spark: SparkSession, root: str, stale_days: int = 7) -> DataFrame:
    """Per series and model version, days since the latest forecast against the feed's latest load."""
    forecasts = table(spark, root, "forecast_points").select("series_id", "model_version", "made_at", "ds")
    obs = table(spark, root, "observations").select("loaded_at")
    return pf.forecast_staleness(forecasts, obs, stale_days)


STALE_FORECASTS_SQL = """
WITH latest AS (
  SELECT series_id, model_version, max(made_at) AS last_made_at, max(ds) AS last_forecast_ds, count(*)::BIGINT AS forecasts
  FROM forecast_points GROUP BY series_id, model_version
),
feed AS (SELECT max(loaded_at) AS feed_latest FROM observations),
j AS (
  SELECT l.*, feed.feed_latest,
         floor((epoch_us(feed.feed_latest) - epoch_us(l.last_made_at)) / 86400000000)::BIGINT AS days_since
  FROM latest l, feed
)
SELECT series_id, model_version, forecasts, last_made_at, last_forecast_ds, feed_latest, days_since,
       days_since > 7 AS stale, epoch_us(last_forecast_ds) < epoch_us(feed_latest) AS horizon_passed
FROM j
"""


def forecast_skill(spark: SparkSession, root: str) -> DataFrame:
    """Per series and model version, stored forecasts against the latest same-weekday demand known when they were made."""
    keys = ["series_id", "ds", "made_at"]
    forecasts = table(spark, root, "forecast_points").select(*keys, "model_version", "yhat")
    rows = pf.align_forecast(forecasts, actuals(spark, root))
    obs = table(spark, root, "observations").select("obs_id", "series_id", "ds", "loaded_at", nan_to_null("y").alias("y"))
    compared = rows.join(naive_forecasts(rows.select(*keys).distinct(), obs), keys)
    return compared.groupBy("series_id", "model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg(F.abs(F.col("y") - F.col("naive"))).alias("naive_mae"),
    ).withColumn("skill", 1 - F.try_divide("mae", "naive_mae"))


FORECAST_SKILL_SQL = ALIGNED_FORECASTS_SQL + """,
naive AS (
  SELECT f.fc_id, arg_max(o.y, (o.ds, o.loaded_at, o.obs_id)) AS naive
  FROM forecast_points f JOIN observations o
    ON o.series_id = f.series_id AND o.loaded_at <= f.made_at AND o.ds < f.ds AND dayofweek(o.ds) = dayofweek(f.ds)
  WHERE o.y IS NOT NULL AND NOT isnan(o.y)
  GROUP BY f.fc_id
),
m AS (
  SELECT series_id, model_version, count(*)::BIGINT AS n, avg(abs(error)) AS mae, avg(abs(y - naive)) AS naive_mae
  FROM aligned JOIN naive USING (fc_id) GROUP BY ALL
)
SELECT *, CASE WHEN naive_mae > 0 THEN 1 - mae / naive_mae END AS skill FROM m
"""


def chunk_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE and RMSE per chunk of aligned forecasts, baseline and current."""
    return pf.chunk_metrics(aligned(spark, root))


_CHUNK_METRICS_CTE = """,
pos AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, model_version ORDER BY ds, fc_id) - 1 AS rp,
         count(*) OVER (PARTITION BY series_id, model_version) AS n
  FROM aligned
),
per AS (
  SELECT *, floor(0.8::DOUBLE * n)::BIGINT AS cut FROM pos
),
ch AS (
  SELECT *, CASE WHEN rp < cut THEN 'baseline' ELSE 'current' END AS period,
         (CASE WHEN rp < cut THEN rp ELSE rp - cut END) // greatest(1, (n - cut) // 5) AS chunk
  FROM per
),
cm AS (
  SELECT series_id, model_version, period, chunk::BIGINT AS chunk, count(*)::BIGINT AS n,
         avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
  FROM ch GROUP BY ALL
)
"""

CHUNK_METRICS_SQL = ALIGNED_FORECASTS_SQL + _CHUNK_METRICS_CTE + "SELECT * FROM cm"


def chunk_metric_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Current chunks whose MAE or RMSE leaves the band of the baseline chunks."""
    return pf.chunk_metric_alerts(pf.chunk_metrics(aligned(spark, root)))


CHUNK_METRIC_ALERTS_SQL = ALIGNED_FORECASTS_SQL + _CHUNK_METRICS_CTE + """,
long AS (
  SELECT series_id, model_version, period, chunk, 'mae' AS metric, mae AS value FROM cm
  UNION ALL SELECT series_id, model_version, period, chunk, 'rmse', rmse FROM cm
),
band AS (
  SELECT series_id, model_version, metric, avg(value) AS c, stddev_pop(value) AS sd
  FROM long WHERE period = 'baseline' AND value IS NOT NULL GROUP BY ALL
),
b AS (
  SELECT l.series_id, l.model_version, l.chunk, l.metric, l.value,
         greatest(band.c - 3 * band.sd, 0.0) AS lower, band.c + 3 * band.sd AS upper
  FROM long l LEFT JOIN band USING (series_id, model_version, metric) WHERE l.period = 'current'
)
SELECT series_id, model_version, chunk, metric, value, lower, upper, value < lower OR value > upper AS alert FROM b
"""


def chunk_metric_means(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of current chunks' MAE and RMSE per series and model version."""
    return pf.chunk_metric_means(pf.chunk_metrics(aligned(spark, root)))


CHUNK_METRIC_MEANS_SQL = ALIGNED_FORECASTS_SQL + _CHUNK_METRICS_CTE + """
SELECT series_id, model_version, count(*)::BIGINT AS chunks, avg(mae) AS mean_mae, avg(rmse) AS mean_rmse
FROM cm WHERE period = 'current' GROUP BY ALL
"""


def prediction_interval(spark: SparkSession, root: str) -> DataFrame:
    """An 80% band around each aligned forecast from the series' error quantiles."""
    return pf.prediction_interval(aligned(spark, root))


PREDICTION_INTERVAL_SQL = ALIGNED_FORECASTS_SQL + """,
r AS (SELECT series_id, quantile_cont(error, 0.1) AS r10, quantile_cont(error, 0.9) AS r90 FROM aligned GROUP BY series_id)
SELECT a.fc_id, a.series_id, a.yhat, a.yhat + r.r10 AS lower, a.yhat + r.r90 AS upper FROM aligned a JOIN r USING (series_id)
"""


def predicted_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Forecast revenue: forecast demand times the actual price of the day."""
    forecasts = table(spark, root, "forecast_points").select("fc_id", "series_id", "ds", "yhat")
    prices = actuals(spark, root).select("series_id", "ds", "price")
    joined = forecasts.join(prices, ["series_id", "ds"], "left")
    return joined.select("fc_id", "series_id", "yhat", "price", (F.col("yhat") * F.col("price")).alias("revenue"))


PREDICTED_REVENUE_SQL = ALIGNED_FORECASTS_SQL + """
SELECT f.fc_id, f.series_id, f.yhat, a.price, f.yhat * a.price AS revenue
FROM forecast_points f LEFT JOIN actuals a ON f.series_id = a.series_id AND f.ds = a.ds
"""


def forecast_error_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and band coverage of each model version by days ahead."""
    a = aligned(spark, root)
    e = F.col("error")
    valid_band = F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull() & (F.col("yhat_lower") <= F.col("yhat_upper"))
    inside = valid_band & (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    agg = a.groupBy("model_version", "horizon_days").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(e).alias("bias"),
        F.count_if(inside).alias("_tm_in"),
        F.count_if(valid_band).alias("_tm_valid"),
    )
    return agg.select(
        "model_version", "horizon_days", "n", "mae", "rmse", "bias",
        F.try_divide(F.col("_tm_in").cast("double"), F.col("_tm_valid").cast("double")).alias("coverage"),
    )


FORECAST_ERROR_BY_HORIZON_SQL = ALIGNED_FORECASTS_SQL + """
SELECT model_version, horizon_days, count(*)::BIGINT AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
       avg(error) AS bias,
       count_if(coalesce(yhat_lower <= y AND y <= yhat_upper AND yhat_lower <= yhat_upper, false))::DOUBLE
         / nullif(count_if(coalesce(yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL AND yhat_lower <= yhat_upper, false)), 0) AS coverage
FROM aligned GROUP BY model_version, horizon_days
"""


def model_version_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Model versions of each series ranked by MAE (equal MAE, equal rank)."""
    m = pf.regression_metrics(aligned(spark, root), ["series_id", "model_version"])
    w = Window.partitionBy("series_id").orderBy(F.col("mae").asc())
    return m.select("series_id", "model_version", "n", "mae", F.dense_rank().over(w).cast("int").alias("rank"))


MODEL_VERSION_LEADERBOARD_SQL = ALIGNED_FORECASTS_SQL + """,
m AS (SELECT series_id, model_version, count(*)::BIGINT AS n, avg(abs(error)) AS mae FROM aligned GROUP BY ALL)
SELECT series_id, model_version, n, mae, (dense_rank() OVER (PARTITION BY series_id ORDER BY mae))::INTEGER AS rank FROM m
"""


# ---------------------------------------------------------------------------------------
# Our own forecast

TRAINING_ROWS = 5000
FOLDS = 4


def _filled(spark: SparkSession, root: str) -> DataFrame:
    """Split observations with filled columns, stored because fitting and predicting read them several times."""
    return stored(tl.fill_gaps(split_observations(spark, root), ["y", "price", "promotion"]))


def forecast_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Split observations with filled model inputs and trend terms over the training window."""
    return fc.trend_terms(_filled(spark, root), trained=tl.in_recent_window(TRAINING_ROWS))


def fitted_model(inputs: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Coefficients per series fitted on the latest 5,000 filled baseline rows."""
    train = tl.recent_window(inputs, TRAINING_ROWS)
    return fc.fit_forecast(train, keys, target="y_filled", price="price_filled", promotion="promotion_filled")


def full_history_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One additive forecast per series, fitted on its whole baseline however long, for both periods."""
    inputs = fc.trend_terms(_filled(spark, root))
    filled = {"price": "price_filled", "promotion": "promotion_filled"}
    model = fc.fit_long_forecast(inputs.where(F.col("period") == tl.BASELINE), target="y_filled", **filled)
    return fc.predict(inputs, model, **filled).select("obs_id", "series_id", "period", "yhat")


def backtest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Error of the forecast refitted at four earlier cuts, on the stretch after each, against a constant forecast."""
    rows = tl.row_index(observations(spark, root).select("obs_id", "series_id", "ds", "y", "price", "promotion"))
    keys = ["series_id", "fold"]
    folds = stored(tl.expanding_folds(rows, FOLDS))
    inputs = fc.trend_terms(
        stored(tl.fill_gaps(folds, ["y", "price", "promotion"], keys)), keys, trained=tl.in_recent_window(TRAINING_ROWS)
    )
    model = fitted_model(inputs, keys)
    medians = exact_quantiles(folds.where(F.col("period") == tl.BASELINE), keys, "y", {"middle": 0.5}).drop("k")
    test = F.col("period") == tl.CURRENT
    dated = F.col("ds").isNotNull() & F.col("y").isNotNull()
    counts = folds.groupBy(*keys).agg(
        F.count_if(~test).alias("train_rows"), F.count_if(test).alias("test_rows"), F.count_if(test & dated).alias("scored"),
        F.count_if(~test & dated).alias("usable"),
    )
    # Rows before a cut are in several folds; only the stretch after it is predicted.
    predicted = fc.predict(inputs.where(test & dated), model, keys, price="price_filled", promotion="promotion_filled")
    errors = predicted.join(medians, keys, "left").groupBy(*keys).agg(
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"), F.avg(F.abs(F.col("y") - F.col("middle"))).alias("constant_mae")
    )
    # Very short series have folds without any row.
    grid = rows.select("series_id").distinct().withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(FOLDS))))
    full = grid.join(counts, keys, "left").join(errors, keys, "left").fillna(0, ["train_rows", "test_rows", "scored", "usable"])
    return full.select(
        *keys, "train_rows", "test_rows", "scored",
        *[F.when(F.col("usable") > 0, F.col(name)).alias(name) for name in ("mae", "constant_mae")],
    )


def fit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """One additive forecast per series, fitted on its recent baseline, scored on both periods.

    The model sees filled inputs; ``y`` and the error use the unfilled target.
    """
    inputs = forecast_inputs(spark, root)
    model = fitted_model(inputs)
    scored = fc.predict(inputs, model, price="price_filled", promotion="promotion_filled")
    return scored.select(
        "obs_id", "series_id", "ds", "period", "y", "yhat",
        (F.col("yhat") * F.col("price")).alias("predicted_revenue"),
    )


def predict_with_coefficients(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Apply stored per-series coefficients to every observation row.

    The coefficients are fitted and written to ``model_path`` (a folder under the checkpoint
    folder when not given), read back, and applied: a stored model is just a table.
    """
    inputs = forecast_inputs(spark, root)
    if model_path is None:
        import uuid

        model_path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tidemark-models/{uuid.uuid4().hex}"
    fitted_model(inputs).write.mode("overwrite").parquet(model_path)
    stored = spark.read.parquet(model_path)
    scored = fc.predict(inputs, stored, price="price_filled", promotion="promotion_filled")
    return scored.select("obs_id", "series_id", "ds", "yhat")
