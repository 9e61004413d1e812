"""Operators on small hand-made tables, including the edge cases: NULLs, ties, fences, one period."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import drift as dr
from tidemark.operators import performance as pf
from tidemark.operators import rules as rl
from tidemark.operators import timeline as tl
from tidemark.operators.ordering import exact_quantiles, sequence_rows

SCHEMA = "obs_id long, series_id long, ds timestamp_ntz, y double, price double, promotion int, yhat double"


def _day(d: int) -> dt.datetime:
    return dt.datetime(2024, 1, d)


# Ten rows with one defect or edge of each kind; row 3 repeats row 2's day.
EDGE_ROWS = [
    (0, 1, _day(1), 10.0, None, 0, 11.0),
    (1, 1, _day(2), 12.0, 100.0, 0, 11.0),
    (2, 1, _day(3), None, 80.0, 1, 11.0),
    (3, 1, _day(3), 11.0, 120.0, 0, 11.0),
    (4, 1, _day(4), 13.0, None, 0, 12.0),
    (5, 1, _day(5), 12.0, 121.0, 2, 12.0),
    (6, 1, _day(6), 50.0, 79.0, 0, 12.0),
    (7, 1, _day(7), -1.0, 100.0, 0, 12.0),
    (8, 1, _day(8), 11.0, 100.0, None, 12.0),
    (9, 1, _day(9), 12.0, 100.0, 1, 12.0),
]


@pytest.fixture(scope="module")
def edge(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    # One period holding every row: positions are the row ids.
    return df.withColumn("row_pos", F.col("obs_id")).withColumn("period", F.lit("current")).withColumn(
        "period_pos", F.col("obs_id")
    )


def _ids(df, col="obs_id"):
    return sorted(r[col] for r in df.select(col).collect())


def test_row_defects(edge):
    rows = rl.violation_rows(edge)
    by_type = {t: _ids(rows.where(F.col("problem_type") == t)) for t in rl.ROW_DEFECTS}
    assert by_type == {
        "missing_y": [2], "missing_price": [0, 4], "duplicate_ds": [2, 3],
        "price_range": [5, 6], "negative_y": [7], "promotion_set": [5],
    }


def test_rule_suite(spark, edge):
    flags = rl.rule_flags(edge, rl.default_rules(spark))
    summary = rl.suite_summary(rl.validate(flags)).collect()[0]
    assert (summary["evaluated"], summary["failed"]) == (7, 6)
    per_rule = {r["rule_id"]: r["unexpected_count"] for r in rl.validate(flags).collect()}
    assert per_rule == {101: 0, 102: 1, 103: 2, 104: 1, 105: 2, 106: 1, 107: 2}


def test_bad_cells(edge):
    row = rl.bad_cell_count(edge).collect()[0]
    assert (row["bad_cells_3"], row["bad_cells_2"]) == (4, 2)


def test_fill_forward_then_backward(edge):
    filled = {r["obs_id"]: r["price_filled"] for r in tl.fill_gaps(edge, ["price"]).collect()}
    assert filled[0] == 100.0 and filled[4] == 120.0 and filled[1] == 100.0


def test_regression_metrics(edge):
    m = pf.regression_metrics(edge.where(F.col("y").isNotNull()), ["series_id"]).collect()[0]
    assert m["n"] == 9
    assert m["mae"] == pytest.approx(55 / 9)
    assert m["rmse"] == pytest.approx(math.sqrt(1617 / 9))
    assert m["mape"] == pytest.approx(1.567907, rel=1e-6)


def test_chunk_errors_of_two_rows(edge):
    chunked = tl.chunk_rows(edge, F.lit(2))
    e = F.col("y") - F.col("yhat")
    per = chunked.where(F.col("y").isNotNull()).groupBy("chunk").agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")
    )
    maes = [r["mae"] for r in per.orderBy("chunk").collect()]
    assert maes == pytest.approx([1.0, 0.0, 0.5, 25.5, 0.5])
    means = per.agg(F.avg("mae"), F.avg("rmse")).collect()[0]
    assert means[0] == pytest.approx(5.5)
    assert means[1] == pytest.approx(6.162631, rel=1e-6)


@pytest.mark.parametrize("fraction, current, gap", [(0.8, [8, 9], 1), (0.3, list(range(3, 10)), 0)])
def test_split_and_gap(spark, fraction, current, gap):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    split = tl.time_split(df, fraction=fraction)
    assert _ids(tl.current_rows(split)) == current
    assert tl.split_gap(split).collect()[0]["gap_days"] == gap


def test_positions_do_not_depend_on_partitioning(spark):
    # A hot series (most rows) next to small ones, with repeated times broken by the id.
    rows = [(i, 7, _day(1 + i % 20), float(i)) for i in range(3000)]
    rows += [(10_000 + 100 * s + i, s, _day(1 + i % 5), 1.0) for s in range(1, 6) for i in range(40)]
    df = spark.createDataFrame(rows, "obs_id long, series_id long, ds timestamp_ntz, y double")
    order = [F.col("ds").asc_nulls_last(), F.col("obs_id")]
    a = sequence_rows(df.repartition(7), ["series_id"], order, count_col="n", global_col="g")
    b = sequence_rows(df.coalesce(1), ["series_id"], order, count_col="n", global_col="g")
    got = {r["obs_id"]: (r["row_pos"], r["n"], r["g"]) for r in a.collect()}
    assert got == {r["obs_id"]: (r["row_pos"], r["n"], r["g"]) for r in b.collect()}
    expected = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    positions: dict = {}
    for g, r in enumerate(expected):
        positions.setdefault(r[1], []).append(r[0])
        assert got[r[0]][2] == g
    for series, ids in positions.items():
        for p, i in enumerate(ids):
            assert got[i][:2] == (p, len(ids))


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "k long, id long, v double")
    q = exact_quantiles(df, ["k"], "v", {"q1": 0.25, "q3": 0.75}).collect()[0]
    assert (q["q1"], q["q3"]) == (1.75, 4.75)


def _two_periods(spark, base, cur):
    rows = [(i, 1, float(v), "baseline") for i, v in enumerate(base)]
    rows += [(1000 + i, 1, float(v), "current") for i, v in enumerate(cur)]
    return spark.createDataFrame(rows, "obs_id long, series_id long, y double, period string")


def test_ks_repeated_block_is_quiet(spark):
    block = [5, 1, 4, 1, 3, 9, 2, 6]
    stats = dr.ks_statistic(_two_periods(spark, block * 4, block), features=["y"]).collect()[0]
    assert stats["statistic"] == 0.0
    verdict = dr.ks_drift(dr.ks_statistic(_two_periods(spark, block * 4, block), features=["y"])).collect()[0]
    assert verdict["p_value"] == 1.0 and not verdict["drifted"]


def test_ks_disjoint_is_one(spark):
    stats = dr.ks_statistic(_two_periods(spark, range(50), range(100, 120)), features=["y"]).collect()[0]
    assert stats["statistic"] == 1.0
    assert dr.ks_drift(dr.ks_statistic(_two_periods(spark, range(50), range(100, 120)), features=["y"])).collect()[0]["drifted"]


def test_empty_period_gives_null_statistic(spark):
    stats = dr.ks_statistic(_two_periods(spark, [1, 2, 3], []), features=["y"]).collect()[0]
    assert stats["statistic"] is None and stats["n_current"] == 0


def test_band_coverage_counts_each_kind_of_band(spark):
    # Actuals on both edges, inside, below, above, plus a missing and an inverted band.
    rows = [
        (1, "m", 10.0, 8.0, 12.0),
        (1, "m", 8.0, 8.0, 12.0),
        (1, "m", 12.0, 8.0, 12.0),
        (1, "m", 7.0, 8.0, 12.0),
        (1, "m", 13.0, 8.0, 12.0),
        (1, "m", 10.0, None, 12.0),
        (1, "m", 10.0, 12.0, 8.0),
        (2, "m", 10.0, None, None),
    ]
    df = spark.createDataFrame(rows, "series_id long, model_version string, y double, yhat_lower double, yhat_upper double")
    got = {r["series_id"]: r for r in pf.band_coverage(df).collect()}
    one = got[1]
    assert (one["n"], one["null_bands"], one["inverted_bands"], one["usable"]) == (7, 1, 1, 5)
    assert (one["inside"], one["below"], one["above"]) == (3, 1, 1)
    assert one["coverage"] == pytest.approx(0.6)
    assert got[2]["usable"] == 0 and got[2]["coverage"] is None


def test_freshness_marks_lagging_and_silent_series(spark):
    from tidemark.operators.feed import freshness

    utc = dt.timezone.utc
    obs = spark.createDataFrame(
        [
            (1, 1, _day(20), dt.datetime(2024, 1, 21, 6, tzinfo=utc)),
            (2, 2, _day(2), dt.datetime(2024, 1, 3, 6, tzinfo=utc)),
            (3, 2, None, dt.datetime(2024, 1, 22, 6, tzinfo=utc)),
        ],
        "obs_id long, series_id long, ds timestamp_ntz, loaded_at timestamp",
    )
    series = spark.createDataFrame([(1,), (2,), (3,)], "series_id long")
    got = {r["series_id"]: r for r in freshness(obs, series, stale_days=7).collect()}
    assert (got[1]["days_behind"], got[1]["stale"]) == (2, False)
    assert (got[2]["days_behind"], got[2]["stale"], got[2]["dated_rows"]) == (20, True, 1)
    assert got[3]["last_ds"] is None and got[3]["stale"] is True and got[3]["dated_rows"] == 0


def test_drift_onset_on_hand_made_alerts(spark):
    rows = [
        (1, "y", 0, 0.1, 0.5, False),
        (1, "y", 1, 0.7, 0.5, True),
        (1, "y", 2, 0.9, 0.5, True),
        (1, "price", 0, None, None, None),
        (1, "price", 1, 0.2, 0.5, False),
    ]
    df = spark.createDataFrame(rows, "series_id long, feature string, chunk long, distance double, upper double, alert boolean")
    got = {r["feature"]: r for r in dr.drift_onset(df).collect()}
    assert (got["y"]["chunks"], got["y"]["alerts"], got["y"]["onset_chunk"]) == (3, 2, 1)
    assert got["y"]["onset_distance"] == pytest.approx(0.7)
    assert (got["price"]["chunks"], got["price"]["alerts"], got["price"]["onset_chunk"]) == (1, 0, None)


def test_forecast_staleness_flags_models_that_stopped(spark):
    utc = dt.timezone.utc
    forecasts = spark.createDataFrame(
        [
            (1, "a", dt.datetime(2024, 1, 20, 12, tzinfo=utc), _day(27)),
            (1, "a", dt.datetime(2024, 1, 10, tzinfo=utc), _day(15)),
            (1, "b", dt.datetime(2024, 1, 2, tzinfo=utc), _day(9)),
        ],
        "series_id long, model_version string, made_at timestamp, ds timestamp_ntz",
    )
    obs = spark.createDataFrame([(dt.datetime(2024, 1, 21, tzinfo=utc),), (None,)], "loaded_at timestamp")
    got = {r["model_version"]: r for r in pf.forecast_staleness(forecasts, obs, stale_days=7).collect()}
    assert (got["a"]["forecasts"], got["a"]["days_since"], got["a"]["stale"], got["a"]["horizon_passed"]) == (2, 0, False, False)
    assert (got["b"]["days_since"], got["b"]["stale"], got["b"]["horizon_passed"]) == (19, True, True)
