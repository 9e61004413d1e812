"""Recording a monitoring run: what each check profile measured and flagged, or why it failed.

Results are stored in the form of the run history (one row per profile) and of its findings (one row per
flagged item), so a recorded run can be ranked, compared and scored like any other.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_SCHEMA = """run_key bigint, dataset string, run_id string, profile string, started_at timestamp, seconds double,
memory_mb double, issues bigint,
checks struct<data_quality: boolean, drift: boolean, outliers: boolean, model_performance: boolean>, error string"""
FINDING_SCHEMA = """finding_id bigint, run_key bigint, detector string, problem_type string, item string, score double,
series_id bigint"""

# A profile performed a family of checks if one of these measures has a value.
FAMILY_MEASURES = {
    "data_quality": ("quality_issues", "bad_cells"),
    "drift": ("tested", "drift_alerts"),
    "outliers": ("outliers",),
    "model_performance": ("mae", "mean_mae"),
}


def _summary(result: DataFrame) -> tuple[int, tuple[bool, ...]]:
    """A profile's issues over all series and the families of checks it performed."""
    families = []
    for measures in FAMILY_MEASURES.values():
        present = [F.count(name) for name in measures if name in result.columns]
        families.append(sum(present[1:], present[0]) > 0 if present else F.lit(False))
    row = result.agg(F.coalesce(F.sum("issues"), F.lit(0)), *families).first()
    return row[0], tuple(row[1:])


def record_profile(
    spark: SparkSession, out: str, run: dict, profile: str, result: Callable[[], DataFrame], findings: Callable[[], DataFrame]
) -> bool:
    """Run one profile and append its row to ``out/check_runs`` and its findings to ``out/run_findings``.

    ``run`` holds ``run_key``, ``dataset`` and ``run_id``. ``result`` gives the profile's rows with ``issues``,
    ``findings`` the flagged items (``problem_type, item, series_id, score``). Any error is stored in the profile's
    row, with -1 issues; nothing it flagged counts then. Returns whether the profile succeeded.
    """
    started, clock = datetime.now(UTC), time.perf_counter()
    issues, families, error = -1, (False,) * len(FAMILY_MEASURES), None
    try:
        total, performed = _summary(result())
        key = F.xxhash64(F.lit(run["run_key"]), "problem_type", "series_id", "item")
        findings().select(
            key.alias("finding_id"), F.lit(run["run_key"]).cast("bigint").alias("run_key"), F.lit(profile).alias("detector"),
            "problem_type", "item", F.col("score").cast("double").alias("score"), "series_id",
        ).write.mode("append").parquet(f"{out}/run_findings")
        issues, families = total, performed
    except Exception as failure:  # a profile may fail in any way; the others must still run
        error = str(failure) or type(failure).__name__
    row = (run["run_key"], run["dataset"], run["run_id"], profile, started, time.perf_counter() - clock, None, issues, families, error)
    spark.createDataFrame([row], RUN_SCHEMA).write.mode("append").parquet(f"{out}/check_runs")
    return error is None


def read_recorded(spark: SparkSession, out: str, run_keys: Iterable[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored run rows and the findings of profiles that succeeded, of all runs or of ``run_keys``."""
    runs = spark.read.schema(RUN_SCHEMA).parquet(f"{out}/check_runs")
    if run_keys is not None:
        runs = runs.where(F.col("run_key").isin(list(run_keys)))
    succeeded = runs.where("issues != -1")
    if succeeded.isEmpty():
        return runs, spark.createDataFrame([], FINDING_SCHEMA)
    findings = spark.read.schema(FINDING_SCHEMA).parquet(f"{out}/run_findings")
    return runs, findings.join(succeeded.select("run_key"), "run_key", "left_semi")
