"""Feed files with differing headers, late first deliveries, and drift on awkward values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import ks_limit_p_value
from tidemark.operators.drift import column_drift


def test_nearly_equal_samples_have_p_value_one(spark):
    row = spark.range(1).select(ks_limit_p_value(F.lit(0.0001), F.lit(4000), F.lit(1000)).alias("p")).first()
    assert row.p == 1.0


def test_column_drift_does_not_depend_on_the_level_of_values(spark):
    rows = [(1, "baseline" if i < 80 else "current", float(i % 7) + (i >= 80)) for i in range(100)]
    low = spark.createDataFrame(rows, "series_id long, period string, y double")
    scores = [
        column_drift(table, numeric=("y",), categorical=()).first().score
        for table in (low, low.withColumn("y", F.col("y") + 1e9))
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)
