"""Check profiles: presets that compose the operators into one result row per series.

A profile returns ``series_id`` plus its measures; what a profile does not measure is NULL.
Each profile reuses one split of the rows, so the position sort runs once per profile. Callers that run several
profiles over the same split can hand over what these share: ``ks`` (from ``ks_counts``), ``outliers`` (from
``outlier_counts``) and ``alerts`` (from ``chunk_alerts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import drift as dr
from tidemark.operators import outliers as ol
from tidemark.operators import performance as pf
from tidemark.operators import rules as rl
from tidemark.operators.timeline import chunk_rows, current_rows

PROFILE_COLUMNS = (
    "profile", "issues", "quality_issues", "drifted", "tested", "drift_alerts", "outliers", "outliers_price",
    "bad_cells", "mae", "rmse",
)


def series_of(split: DataFrame) -> DataFrame:
    return split.select("series_id").distinct()


def pooled_error(aligned: DataFrame) -> DataFrame:
    """MAE and RMSE per series over all aligned rows, every model version pooled."""
    return pf.regression_metrics(aligned, ["series_id"]).select("series_id", "mae", "rmse")


def outlier_counts(split: DataFrame) -> DataFrame:
    cur = current_rows(split)
    fences = ol.iqr_fences(cur, ("y", "price"))
    counts = ol.iqr_outlier_counts(ol.iqr_outlier_rows(cur, fences, ("y", "price")), fences)
    return counts.groupBy("series_id").agg(
        F.max(F.when(F.col("column_name") == "y", F.col("outliers"))).alias("outliers"),
        F.max(F.when(F.col("column_name") == "price", F.col("outliers"))).alias("outliers_price"),
    )


def ks_counts(split: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    return dr.drifted_features(verdicts or dr.ks_drift(dr.ks_statistic(split))).select("series_id", "drifted_count", "tested")


def chunk_alerts(split: DataFrame) -> DataFrame:
    return dr.chunk_drift_alerts(dr.chunk_drift(chunk_rows(split)))


def profile_rules(split: DataFrame, rules: DataFrame, aligned: DataFrame, ks: DataFrame | None = None) -> DataFrame:
    """Failed rules of the suite as issues; KS verdicts and error reported alongside."""
    summary = rl.suite_summary(rl.validate(rl.rule_flags(current_rows(split), rules)))
    base = series_of(split).join(summary.select("series_id", "failed"), "series_id", "left")
    base = base.join(ks or ks_counts(split), "series_id", "left").join(pooled_error(aligned), "series_id", "left")
    failed = F.coalesce(F.col("failed"), F.lit(0)).cast("bigint")
    return base.select(
        "series_id",
        failed.alias("issues"),
        failed.alias("quality_issues"),
        F.col("drifted_count").cast("bigint").alias("drifted"),
        F.col("tested").cast("bigint").alias("tested"),
        F.lit(None).cast("bigint").alias("outliers"),
        "mae", "rmse",
    )


def profile_report(split: DataFrame, aligned: DataFrame, outliers: DataFrame | None = None) -> DataFrame:
    """One issue on dataset drift; column drift counts, outlier counts and error alongside."""
    dd = dr.dataset_drift(dr.column_drift(split))
    base = series_of(split).join(dd, "series_id", "left").join(outliers or outlier_counts(split), "series_id", "left")
    base = base.join(pooled_error(aligned), "series_id", "left")
    return base.select(
        "series_id",
        F.when(F.col("dataset_drift"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("issues"),
        F.lit(None).cast("bigint").alias("quality_issues"),
        F.col("drifted_columns").cast("bigint").alias("drifted"),
        F.col("tested").cast("bigint").alias("tested"),
        F.col("outliers").cast("bigint").alias("outliers"),
        F.col("outliers_price").cast("bigint").alias("outliers_price"),
        "mae", "rmse",
    )


def profile_detectors(
    split: DataFrame, aligned: DataFrame, ks: DataFrame | None = None, outliers: DataFrame | None = None
) -> DataFrame:
    """Target outliers plus KS-drifted features as issues; bad cells and error alongside."""
    base = series_of(split).join(outliers or outlier_counts(split), "series_id", "left")
    base = base.join(ks or ks_counts(split), "series_id", "left")
    base = base.join(rl.bad_cell_count(current_rows(split)), "series_id", "left").join(pooled_error(aligned), "series_id", "left")
    outl = F.coalesce(F.col("outliers"), F.lit(0))
    drifted = F.coalesce(F.col("drifted_count"), F.lit(0))
    return base.select(
        "series_id",
        (outl + drifted).cast("bigint").alias("issues"),
        F.lit(None).cast("bigint").alias("quality_issues"),
        F.col("drifted_count").cast("bigint").alias("drifted"),
        F.col("tested").cast("bigint").alias("tested"),
        F.col("outliers").cast("bigint").alias("outliers"),
        F.col("outliers_price").cast("bigint").alias("outliers_price"),
        F.col("bad_cells_3").cast("bigint").alias("bad_cells"),
        "mae", "rmse",
    )


def profile_chunks(
    split: DataFrame, aligned: DataFrame, keys=("series_id", "model_version"), outliers: DataFrame | None = None,
    alerts: DataFrame | None = None,
) -> DataFrame:
    """Chunk error alerts plus chunk drift alerts as issues; bad cells, outliers, mean chunk errors."""
    drift = dr.drift_alert_summary(alerts or chunk_alerts(split))
    metrics = pf.chunk_metrics(aligned, list(keys))
    errors = pf.chunk_metric_alerts(metrics, list(keys)).groupBy("series_id").agg(
        F.count_if(F.col("alert")).alias("_tm_err")
    )
    means = metrics.where(F.col("period") == "current").groupBy("series_id").agg(
        F.avg("mae").alias("mean_mae"), F.avg("rmse").alias("mean_rmse")
    )
    base = series_of(split).join(drift, "series_id", "left").join(errors, "series_id", "left")
    base = base.join(rl.bad_cell_count(current_rows(split)), "series_id", "left")
    base = base.join(outliers or outlier_counts(split), "series_id", "left").join(means, "series_id", "left")
    drift_alerts = F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint")
    error_alerts = F.coalesce(F.col("_tm_err"), F.lit(0)).cast("bigint")
    return base.select(
        "series_id",
        (drift_alerts + error_alerts).alias("issues"),
        drift_alerts.alias("drift_alerts"),
        error_alerts.alias("error_alerts"),
        F.col("drifted_count").cast("bigint").alias("drifted"),
        F.col("bad_cells_2").cast("bigint").alias("bad_cells"),
        F.col("outliers").cast("bigint").alias("outliers"),
        F.col("outliers_price").cast("bigint").alias("outliers_price"),
        "mean_mae", "mean_rmse",
    )


def stack_profiles(results: dict[str, DataFrame]) -> DataFrame:
    """All profiles in one long table, one row per series and profile, absent measures NULL."""
    stacked = None
    for name, df in results.items():
        tagged = df.withColumn("profile", F.lit(name))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    return stacked
