"""Groups too long for one task, forests that are never written, and the files of stored tables."""

from __future__ import annotations

import datetime as dt
import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.exact_ks import exact_p_value, exact_p_value_of_each
from tidemark.operators import drift, isolation, ordering
from tidemark.plans import forecasts, outliers
from tidemark.streaming import feed


@pytest.fixture(scope="module")
def series(spark):
    draw = np.random.default_rng(3)
    rows = [(n, None if n % 11 == 0 else n % 3, float(draw.integers(40)), int(draw.integers(5))) for n in range(300)]
    return spark.createDataFrame(rows, "obs_id long, series_id long, y double, c long").repartition(5)


def _rows(df):
    return sorted(map(str, (r.asDict() for r in df.select(*sorted(df.columns)).collect())))


@pytest.mark.parametrize("limit", [0, 60])
def test_long_groups_are_ordered_like_short_ones(spark, series, monkeypatch, limit):
    def results():
        counts = series.groupBy("series_id", "y").agg(F.sum("c").alias("c"))
        return [
            _rows(ordering.sequence_rows(series, ["series_id"], [F.col("y").desc(), F.col("obs_id")], count_col="n", global_col="g").drop("g")),
            _rows(ordering.sequence_rows(series, ["series_id"], ["y", "obs_id"], global_col="g")),
            _rows(ordering.sequence_rows(series, [], ["obs_id"], count_col="n")),
            _rows(ordering.running_totals(counts, ["series_id"], ["y"], ["c"], next_of=["y"])),
        ]

    short = results()
    monkeypatch.setattr(ordering, "GROUP_ROWS", limit)
    assert results() == short


def test_forests_score_long_series_like_short_ones(spark, series, monkeypatch):
    split = series.where("series_id is not null").withColumn("period", F.when(F.col("obs_id") < 240, "baseline").otherwise("current"))

    def scores():
        return {r.obs_id: (r.score, r.threshold) for r in isolation.isolation_outliers(split, trees=20, sample=32).collect()}

    with monkeypatch.context() as patch:
        patch.setattr(isolation, "stored", lambda df: pytest.fail("a forest was written") if "point" in df.columns else df)
        short = scores()
    monkeypatch.setattr(ordering, "GROUP_ROWS", 0)
    long = scores()
    assert len(short) > 40 and short.keys() == long.keys()
    assert all(long[n] == pytest.approx(short[n]) for n in short)


def test_streamed_accuracy_keeps_no_state(spark, tmp_path):
    day = dt.datetime(2024, 5, 1)
    schema = "obs_id long, series_id long, ds timestamp_ntz, y double, price double, promotion int, source string, loaded_at timestamp, comment string"
    spark.createDataFrame([(1, 1, day, 12.0, 90.0, 0, "pos", day, None)], schema).write.parquet(str(tmp_path / "feed"))
    forecasts = spark.createDataFrame([(1, "a", day, 10.0)], "series_id long, model_version string, ds timestamp_ntz, yhat double")
    feed.stream_forecast_accuracy(spark, str(tmp_path / "feed"), forecasts, str(tmp_path / "out"), str(tmp_path / "progress"))
    assert [(r.n, r.mae) for r in feed.read_forecast_accuracy(spark, str(tmp_path / "out")).collect()] == [(1, 2.0)]
    assert not (tmp_path / "progress" / "state").exists()


def test_feeds_keep_known_ids_on_disk_and_leave_comments_out(spark, tmp_path, monkeypatch):
    day = dt.datetime(2024, 5, 1)
    schema = "obs_id long, series_id long, ds timestamp_ntz, y double, price double, promotion int, source string, loaded_at timestamp, comment string"
    rows = [(1, 1, day, 12.0, 90.0, 0, "pos", day, "made up"), (1, 1, day, 12.0, 90.0, 0, "pos", day, "made up")]
    seen = []
    aggregate = feed.rollup_deltas
    monkeypatch.setattr(feed, "rollup_deltas", lambda batch: seen.extend(batch.columns) or aggregate(batch))
    for _ in range(2):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / "feed"))
        feed.stream_daily_rollup(spark, str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "progress"))
    assert [(r.readings, r.y_sum) for r in feed.read_daily_rollup(spark, str(tmp_path / "out")).collect()] == [(1, 12.0)]
    assert "y" in seen and "comment" not in seen
    assert list((tmp_path / "progress" / "state").rglob("*.zip")) or list((tmp_path / "progress" / "state").rglob("*.changelog"))


def test_exact_p_values_are_shared_by_tasks(spark):
    sizes = [(n, m, round(0.2 * n * m) / (n * m)) for n in (3, 40, 200) for m in (1, 50, 90)]
    together = exact_p_value_of_each(*map(np.array, zip(*sizes, strict=True)))
    assert together.tolist() == pytest.approx([exact_p_value(*row) for row in sizes], rel=1e-12)
    stats = spark.createDataFrame(
        [(k, "y", *row) for k, row in enumerate(sizes)], "series_id long, feature string, n_baseline long, n_current long, statistic double"
    )
    result = drift.exact_ks_drift(stats)
    assert "REPARTITION_BY_NUM" in result._jdf.queryExecution().toString()
    assert {r.series_id: r.p_value for r in result.collect()} == pytest.approx(dict(enumerate(together)))


def test_distinct_days_are_counted_near_their_series(spark, small_root):
    assert "rangepartitioning(series_id" in outliers.approx_distinct_days(spark, small_root)._jdf.queryExecution().toString()


def _orderings(monkeypatch) -> list:
    """Gets an entry whenever rows are brought together to be numbered."""
    seen, by_length = [], ordering.by_length
    monkeypatch.setattr(ordering, "by_length", lambda rows, keys: seen.append(keys) or by_length(rows, keys))
    return seen


def _rows_to_damage(spark):
    return spark.range(2000).select(
        F.col("id").alias("obs_id"), (F.col("id") % 2).alias("series_id"), F.lit(dt.datetime(2024, 5, 1)).alias("ds"),
        F.lit(50.0).alias("y"), F.lit(100.0).alias("price"), F.lit(0).alias("promotion"), F.lit("current").alias("period"),
    )
