"""Recorded monitoring runs, planted defects, exact p-values, whole-history fits, backtests and the scorecard."""

from __future__ import annotations

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions.exact_ks import exact_p_value
from tidemark.operators import feed as fd
from tidemark.operators.naive import naive_forecasts
from tidemark.plans import forecasts
from tidemark.plans.scoring import expected_defects
from tidemark.sources import versions
from tidemark.streaming import feed


@pytest.mark.parametrize("n, m", [(1, 1), (3, 3), (4, 6), (5, 2), (6, 7)])
def test_exact_p_values_count_all_orders(n, m):
    distances = []
    for chosen in combinations(range(n + m), n):
        steps = np.isin(np.arange(n + m), chosen)
        distances.append(np.abs(np.cumsum(steps) / n - np.cumsum(~steps) / m).max())
    for distance in sorted(set(np.round(distances, 12))):
        expected = np.mean(np.array(distances) >= distance - 1e-9)
        assert exact_p_value(n, m, distance) == pytest.approx(expected) == exact_p_value(m, n, distance)


def test_exact_p_values_keep_digits_of_small_ones():
    assert exact_p_value(800, 200, 0.3025) == pytest.approx(2.107511115879e-13, rel=1e-11)
    assert exact_p_value(800, 200, 0.0) == 1.0


def _daily(spark, series, y, start=dt.datetime(2023, 1, 2)):
    rows = [(i + 1000 * series, series, start + dt.timedelta(days=i), float(v), None if i % 9 == 4 else 90.0 + i % 7, i % 5 == 0)
            for i, v in enumerate(y)]
    return spark.createDataFrame(rows, "obs_id long, series_id long, ds timestamp_ntz, y double, price double, promotion boolean").withColumn(
        "promotion", F.col("promotion").cast("int")
    )


def test_backtests_refit_on_earlier_rows_only(spark, tmp_path):
    days = np.arange(500)
    rising = 20 + 0.3 * days + 5 * (days % 7 == 5)
    changed = np.where(days >= 400, 9999.0, rising)
    rows = _daily(spark, 1, rising).unionByName(_daily(spark, 2, changed)).unionByName(_daily(spark, 3, [7.0]))
    rows.withColumns({"source": F.lit("pos"), "loaded_at": F.lit(dt.datetime(2024, 9, 1)), "comment": F.lit(None).cast("string")}).write.parquet(
        f"{tmp_path}/observations.parquet"
    )
    folds = {(r.series_id, r.fold): r for r in forecasts.backtest_forecast(spark, str(tmp_path)).collect()}
    assert len(folds) == 12
    assert [(folds[1, k].train_rows, folds[1, k].test_rows) for k in (1, 2, 3, 4)] == [(100, 100), (200, 100), (300, 100), (400, 100)]
    assert folds[1, 4].mae < folds[1, 4].constant_mae
    # The last fold's test rows of series 2 differ; its forecasts don't, so the errors differ by what was added.
    added = 9999.0 - rising[400:].mean()
    assert folds[2, 3].mae == pytest.approx(folds[1, 3].mae)
    assert folds[2, 4].constant_mae == pytest.approx(folds[1, 4].constant_mae + added)
    assert (folds[3, 4].train_rows, folds[3, 4].test_rows, folds[3, 4].mae) == (0, 1, None)
    assert (folds[3, 1].test_rows, folds[3, 1].constant_mae) == (0, None)


def test_upserts_go_on_after_a_delivery_without_dates(spark, tmp_path):
    day, loaded = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)
    rows = [(1, 1, None, 1.0, 90.0, 0, loaded), (2, 1, day, 2.0, 90.0, 0, loaded), (3, 1, day, 3.0, 90.0, 0, loaded)]
    for row in rows:
        delivery = spark.createDataFrame([row], "obs_id long, series_id long, ds timestamp_ntz, y double, price double, promotion int, loaded_at timestamp")
        fd.upsert(spark, str(tmp_path / "state"), delivery)
    assert [r.obs_id for r in fd.read_current(spark, str(tmp_path / "state")).collect()] == [3]


def test_an_upsert_that_dies_changes_nothing(spark, tmp_path, monkeypatch):
    state, loaded = str(tmp_path / "state"), dt.datetime(2024, 5, 2)
    schema = "obs_id long, series_id long, ds timestamp_ntz, y double, price double, promotion int, loaded_at timestamp"
    first, second = (
        spark.createDataFrame([(n + m, 1, dt.datetime(2024, m, 1), float(n), 90.0, 0, loaded) for m in months], schema)
        for n, months in ((0, (3, 4, 5)), (10, (4, 5, 6)))
    )

    def ids():
        return sorted(r.obs_id for r in fd.read_current(spark, state).collect())

    assert ids() == []
    fd.upsert(spark, state, first)
    with monkeypatch.context() as patch:
        patch.setattr(versions, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            fd.upsert(spark, state, second)
    assert ids() == [3, 4, 5]
    fd.upsert(spark, state, second)
    fd.upsert(spark, state, second.limit(0))
    assert ids() == [3, 14, 15, 16]


def test_naive_forecasts_match_a_scan_of_all_rows(spark):
    draw = np.random.default_rng(5)
    start = dt.datetime(2024, 1, 1)
    obs = [
        (n, int(draw.integers(2)), start + dt.timedelta(days=int(draw.integers(120)), hours=int(draw.integers(3))),
         None if draw.random() < 0.1 else float(n), start + dt.timedelta(days=int(draw.integers(20, 160))))
        for n in range(600)
    ]
    requests = {
        (int(draw.integers(3)), start + dt.timedelta(days=int(draw.integers(-10, 200))), start + dt.timedelta(days=20 * int(draw.integers(1, 8))))
        for _ in range(300)
    }
    found = naive_forecasts(
        spark.createDataFrame(sorted(requests), "series_id long, ds timestamp_ntz, made_at timestamp"),
        spark.createDataFrame(obs, "obs_id long, series_id long, ds timestamp_ntz, y double, loaded_at timestamp"),
    )
    expected = {}
    for series, day, made in requests:
        known = [(ds, at, n, y) for n, s, ds, y, at in obs
                 if s == series and y is not None and at <= made and ds < day and ds.weekday() == day.weekday()]
        if known:
            expected[series, day, made] = max(known)[3]
    assert len(expected) > 50
    assert {(r.series_id, r.ds, r.made_at): r.naive for r in found.collect()} == expected


def test_streamed_accuracy_takes_back_corrected_values(spark, tmp_path):
    day, loaded = dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2)
    schema = "obs_id long, series_id long, ds timestamp_ntz, y double, price double, promotion int, source string, loaded_at timestamp, comment string"

    def row(obs_id, ds, y, hours):
        return obs_id, 1, ds, y, 90.0, 0, "pos", loaded + dt.timedelta(hours=hours), None

    other = day + dt.timedelta(days=1)
    deliveries = [
        [row(2, day, 14.0, 5)], [row(1, day, 99.0, 0)], [row(2, day, 14.0, 5), row(3, other, 7.0, 6)],
        [row(4, other, float("nan"), 9), row(5, None, 3.0, 9)], [row(6, day, 8.0, 10)],
    ]
    forecasts = spark.createDataFrame([(1, "a", day, 10.0), (1, "b", day, None), (1, "a", other, 5.0)], "series_id long, model_version string, ds timestamp_ntz, yhat double")
    found = []
    for delivery in deliveries:
        spark.createDataFrame(delivery, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        feed.stream_forecast_accuracy(spark, str(tmp_path / "feed"), forecasts, str(tmp_path / "out"), str(tmp_path / "progress"))
        found.append(sorted((r.day.day, r.n, r.mae, r.bias) for r in feed.read_forecast_accuracy(spark, str(tmp_path / "out")).collect()))
    assert found == [[(1, 1, 4.0, 4.0)]] * 2 + [[(1, 1, 4.0, 4.0), (2, 1, 2.0, 2.0)], [(1, 1, 4.0, 4.0)], [(1, 1, 2.0, -2.0)]]
