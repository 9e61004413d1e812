"""Time order, the baseline/current split and what is derived from it.

Every check compares a *baseline* (the first ``fraction`` of a series' rows in time order)
with the *current* rest. The split counts rows, not dates, so a repeated day may straddle
the cut; rows without a time sort last and fall in the current period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ds_nulls_last
from tidemark.operators.ordering import sequence_rows

BASELINE = "baseline"
CURRENT = "current"


def time_order(time: str = "ds", tie: str = "obs_id") -> list[Column]:
    return [ds_nulls_last(time), F.col(tie).asc()]


def row_index(
    df: DataFrame, keys: Sequence[str] = ("series_id",), time: str = "ds", tie: str = "obs_id",
    global_col: str | None = None,
) -> DataFrame:
    """Add ``row_pos`` (0-based, dense, per series in time order) and ``series_rows``.

    ``global_col`` also numbers all rows in the order (keys, time, tie), from the same sort.
    """
    return sequence_rows(
        df, keys, time_order(time, tie), pos_col="row_pos", count_col="series_rows", global_col=global_col
    )


def time_split(
    df: DataFrame,
    keys: Sequence[str] = ("series_id",),
    time: str = "ds",
    tie: str = "obs_id",
    fraction: float = 0.8,
    global_col: str | None = None,
) -> DataFrame:
    """Assign each row to the baseline or current period of its series.

    Adds ``row_pos``, ``series_rows``, ``baseline_rows`` (``floor(fraction * n)``),
    ``current_rows``, ``period`` and ``period_pos`` (0-based position within the period).
    """
    ordered = row_index(df, keys, time, tie, global_col)
    cut = F.floor(F.lit(float(fraction)) * F.col("series_rows").cast("double")).cast("bigint")
    return (
        ordered.withColumn("baseline_rows", cut)
        .withColumn("current_rows", F.col("series_rows") - F.col("baseline_rows"))
        .withColumn(
            "period", F.when(F.col("row_pos") < F.col("baseline_rows"), F.lit(BASELINE)).otherwise(F.lit(CURRENT))
        )
        .withColumn(
            "period_pos",
            F.when(F.col("period") == BASELINE, F.col("row_pos")).otherwise(
                F.col("row_pos") - F.col("baseline_rows")
            ),
        )
    )


def current_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("period") == CURRENT)


def split_summary(split: DataFrame, keys: Sequence[str] = ("series_id",), time: str = "ds") -> DataFrame:
    """Rows, shares and first/last time of each period, one row per series."""
    base = F.col("period") == BASELINE
    cur = F.col("period") == CURRENT
    agg = split.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(base).alias("baseline_rows"),
        F.count_if(cur).alias("current_rows"),
        F.min(F.when(base, F.col(time))).alias("baseline_start"),
        F.max(F.when(base, F.col(time))).alias("baseline_end"),
        F.min(F.when(cur, F.col(time))).alias("current_start"),
        F.max(F.when(cur, F.col(time))).alias("current_end"),
    )
    total = F.col("total_rows").cast("double")
    return agg.select(
        *keys,
        "total_rows",
        "baseline_rows",
        "current_rows",
        (F.lit(100.0) * F.col("baseline_rows") / total).alias("baseline_percent"),
        (F.lit(100.0) * F.col("current_rows") / total).alias("current_percent"),
        "baseline_start",
        "baseline_end",
        "current_start",
        "current_end",
    )


def split_gap(split: DataFrame, keys: Sequence[str] = ("series_id",), time: str = "ds") -> DataFrame:
    """Whole days from the last baseline row to the first current row of each series.

    ``gap_days`` truncates to whole days (23:00 to 01:00 is 0, unlike ``datediff``);
    ``missing_days`` is ``gap_days - 1`` above 1, else 0; ``gap_ok`` accepts any gap up to 1.
    """
    last_base = F.col("row_pos") == F.col("baseline_rows") - 1
    first_cur = F.col("row_pos") == F.col("baseline_rows")
    agg = split.groupBy(*keys).agg(
        F.max(F.when(last_base, F.col(time))).alias("_tm_a"),
        F.max(F.when(first_cur, F.col(time))).alias("_tm_b"),
    )
    gap = F.timestamp_diff("DAY", F.col("_tm_a"), F.col("_tm_b")).cast("bigint")
    return agg.select(
        *keys,
        gap.alias("gap_days"),
        F.when(gap.isNull(), F.lit(None).cast("bigint"))
        .when(gap > 1, gap - 1)
        .otherwise(F.lit(0).cast("bigint"))
        .alias("missing_days"),
        (gap <= 1).alias("gap_ok"),
    )


def split_edges(split: DataFrame, n: int = 5) -> DataFrame:
    """Rows within ``n`` positions of the cut: the last ``n`` baseline and first ``n`` current."""
    return split.where(
        (F.col("row_pos") >= F.col("baseline_rows") - n) & (F.col("row_pos") <= F.col("baseline_rows") + n - 1)
    )


def in_recent_window(n: int) -> Column:
    return (F.col("period") == BASELINE) & (F.col("row_pos") >= F.col("baseline_rows") - n)


def recent_window(split: DataFrame, n: int = 5000) -> DataFrame:
    """The latest ``n`` baseline rows of each series, the window a forecast trains on."""
    return split.where(in_recent_window(n))


def expanding_folds(ordered: DataFrame, folds: int) -> DataFrame:
    """Splits at ``folds`` growing cuts: fold ``k`` trains on the first ``k`` parts of ``folds + 1``, tests on the next.

    ``ordered`` is the output of ``row_index``. Each row appears once in every fold it belongs to, with ``fold`` and
    the columns ``baseline_rows``, ``period`` and ``period_pos`` of ``time_split``.
    """
    parts = F.lit(folds + 1)
    rows = ordered.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))

    def cut(fold: Column) -> Column:
        return F.floor(fold * F.col("series_rows") / parts)

    rows = rows.withColumn("baseline_rows", cut(F.col("fold"))).where(F.col("row_pos") < cut(F.col("fold") + 1))
    trained = F.col("row_pos") < F.col("baseline_rows")
    return rows.withColumn("period", F.when(trained, F.lit(BASELINE)).otherwise(F.lit(CURRENT))).withColumn(
        "period_pos", F.when(trained, F.col("row_pos")).otherwise(F.col("row_pos") - F.col("baseline_rows"))
    )


def chunk_rows(split: DataFrame, size: Column | None = None) -> DataFrame:
    """Cut both periods into chunks of ``max(1, current_rows // 5)`` rows; a short last chunk stays.

    Adds ``chunk_size`` and ``chunk``, computed from positions, so no extra shuffle is needed.
    """
    if size is None:
        size = F.greatest(F.lit(1).cast("bigint"), F.floor(F.col("current_rows") / F.lit(5)).cast("bigint"))
    return split.withColumn("chunk_size", size.cast("bigint")).withColumn(
        "chunk", F.floor(F.col("period_pos") / F.col("chunk_size")).cast("bigint")
    )


def fill_gaps(
    split: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ("series_id",),
    time: str = "ds",
    tie: str = "obs_id",
    suffix: str = "_filled",
) -> DataFrame:
    """Forward fill, then backward fill, each column within its series and period.

    The fill uses windows partitioned by series, period and a position bucket; the bucket
    carry (the last known value of earlier buckets) comes from a small per-bucket table, so a
    huge series never sits in one window partition.
    """
    bucket_rows = 1 << 16
    with_bucket = split.withColumn("_tm_b", F.floor(F.col("period_pos") / F.lit(bucket_rows)).cast("bigint"))
    part = [*keys, "period"]
    order = [F.col("period_pos").asc()]
    # Both fills are running frames (the backward one over descending positions), so each
    # window is one linear pass; a frame reaching to the partition's end would be quadratic.
    w_fwd = Window.partitionBy(*part, "_tm_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    w_bwd = (
        Window.partitionBy(*part, "_tm_b").orderBy(F.col("period_pos").desc()).rowsBetween(Window.unboundedPreceding, 0)
    )
    # All columns at once, so the rows are sorted once for each direction and not for every column.
    local = with_bucket.withColumns({f"_tm_f_{c}": F.last(c, ignorenulls=True).over(w_fwd) for c in cols})
    local = local.withColumns({f"_tm_r_{c}": F.last(c, ignorenulls=True).over(w_bwd) for c in cols})
    # Per bucket: last and first known value, to carry across bucket edges.
    edge_aggs = []
    for c in cols:
        last_known = F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("period_pos")))
        first_known = F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("period_pos")))
        edge_aggs += [last_known.alias(f"_tm_bl_{c}"), first_known.alias(f"_tm_bf_{c}")]
    edges = with_bucket.groupBy(*part, "_tm_b").agg(*edge_aggs)
    wb = Window.partitionBy(*part).orderBy("_tm_b")
    carry_cols = []
    for c in cols:
        carry_cols.append(
            F.last(f"_tm_bl_{c}", ignorenulls=True)
            .over(wb.rowsBetween(Window.unboundedPreceding, -1))
            .alias(f"_tm_cf_{c}")
        )
        carry_cols.append(
            F.last(f"_tm_bf_{c}", ignorenulls=True)
            .over(Window.partitionBy(*part).orderBy(F.col("_tm_b").desc()).rowsBetween(Window.unboundedPreceding, -1))
            .alias(f"_tm_cb_{c}")
        )
    carries = edges.select(*part, "_tm_b", *carry_cols)
    out = local.join(carries, [*part, "_tm_b"], "left")
    for c in cols:
        fwd = F.coalesce(F.col(f"_tm_f_{c}"), F.col(f"_tm_cf_{c}"))
        bwd = F.coalesce(F.col(f"_tm_r_{c}"), F.col(f"_tm_cb_{c}"))
        out = out.withColumn(f"{c}{suffix}", F.coalesce(fwd, bwd))
    drop = ["_tm_b"]
    for c in cols:
        drop += [f"_tm_f_{c}", f"_tm_r_{c}", f"_tm_cf_{c}", f"_tm_cb_{c}"]
    return out.drop(*drop)
