"""Positions and running totals in a total order, without putting a huge group in one task.

Most groups are short, so a window partitioned by their keys serves them best: one shuffle and one sort. A feed that
holds a tenth of a 100 TB table would be sorted by a single core that way. The rows of groups longer than
``GROUP_ROWS`` therefore go another way. These helpers

1. range-partition them on ``keys + order`` (Spark samples the key space, so a hot key is split
   across many partitions because ``order`` ends in a unique tie-breaker),
2. tag each row with its partition and store it, so the tags stay fixed even if a task
   is retried or adaptive execution coalesces partitions differently for two readers,
3. aggregate per (partition, key) into a table whose size is bounded by
   ``#partitions + #keys``, take running totals over that small table, and
4. join those offsets back on ``(partition, key)``, a join key that is never hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stored

# A group of up to so many rows is sorted by one task.
GROUP_ROWS = 1 << 21

_PART = "_tm_part"
_LIDX = "_tm_lidx"


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where NULL keys match each other; keeps ``left``'s key columns."""
    renamed = right
    for c in on:
        renamed = renamed.withColumnRenamed(c, f"_tm_r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"_tm_r_{c}"]) for c in on]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_tm_r_{c}" for c in on])


def by_length(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups of up to ``GROUP_ROWS`` rows, and those of longer groups (None if there are none).

    Reads ``rows`` more than once, so they should be stored.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tm_size"))
    # One row per GROUP_ROWS rows at most.
    long = stored(sizes.where(F.col("_tm_size") > GROUP_ROWS).select(*keys, F.lit(True).alias("_tm_long")))
    if long.isEmpty():
        return rows, None
    if not keys:
        return rows.limit(0), rows
    marked = _null_safe_join(rows, F.broadcast(long), keys, "left")
    return marked.where(F.col("_tm_long").isNull()).drop("_tm_long"), marked.where("_tm_long").drop("_tm_long")


def sequence_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    pos_col: str = "row_pos",
    count_col: str | None = None,
    global_col: str | None = None,
) -> DataFrame:
    """Add a dense 0-based ``pos_col`` per ``keys`` group in ``order``; optionally the group size.

    ``order`` must be a total order within each group (end it with a unique column), otherwise
    positions among equal sort keys are arbitrary. ``global_col`` adds the position in the
    order ``keys + order`` over the whole table.
    """
    keys = list(keys)
    rows = stored(df)
    out = number_rows(rows, keys, {pos_col: order}, count_col)
    if global_col:
        sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_tm_size"))
        earlier = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
        before = sizes.select(*keys, F.coalesce(F.sum("_tm_size").over(earlier), F.lit(0)).alias("_tm_before"))
        out = _null_safe_join(out, before, keys).withColumn(global_col, F.col("_tm_before") + F.col(pos_col)).drop("_tm_before")
    return out


def number_rows(
    rows: DataFrame, keys: Sequence[str], orders: dict[str, Sequence[str | Column]], count_col: str | None = None
) -> DataFrame:
    """Add the position of each row in its ``keys`` group by each of ``orders``, from one shuffle of the short groups.

    Reads ``rows`` more than once, so they should be stored.
    """
    keys = list(keys)
    short, long = by_length(rows, keys)
    group = Window.partitionBy(*keys)
    out = short.withColumns(
        {name: (F.row_number().over(group.orderBy(*_as_cols(order))) - 1).cast("bigint") for name, order in orders.items()}
    )
    if count_col:
        out = out.withColumn(count_col, F.count(F.lit(1)).over(group))
    if long is None:
        return out
    for number, (name, order) in enumerate(orders.items()):
        long = _sequence_long_groups(long, keys, order, name, None if number else count_col)
    return out.unionByName(long) if keys else long


def _sequence_long_groups(
    df: DataFrame, keys: list[str], order: Sequence[str | Column], pos_col: str, count_col: str | None
) -> DataFrame:
    sort = [F.col(k) for k in keys] + _as_cols(order)
    ranged = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    tagged = stored(ranged.withColumn(_PART, F.spark_partition_id()).withColumn(_LIDX, F.monotonically_increasing_id()))
    per_part = tagged.groupBy(_PART, *keys).agg(
        F.min(_LIDX).alias("_tm_first"), F.count(F.lit(1)).alias("_tm_cnt")
    )
    w = Window.partitionBy(*keys).orderBy(_PART)
    offsets = per_part.withColumn(
        "_tm_start",
        F.coalesce(F.sum("_tm_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if count_col:
        offsets = offsets.withColumn(count_col, F.sum("_tm_cnt").over(Window.partitionBy(*keys)).cast("bigint"))
    out = _null_safe_join(tagged, offsets, [_PART, *keys])
    out = out.withColumn(
        pos_col, (F.col(_LIDX) - F.col("_tm_first") + F.col("_tm_start")).cast("bigint")
    )
    return out.drop(_PART, _LIDX, "_tm_first", "_tm_cnt", "_tm_start")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    sums: Sequence[str],
    totals: bool = True,
    next_of: Sequence[str] = (),
) -> DataFrame:
    """Inclusive running sums ``cum_<s>`` of each column in ``sums`` per ``keys`` in ``order``.

    With ``totals`` also adds ``total_<s>``, the group's grand total. ``next_of`` columns get a
    ``next_<c>`` column: the value of the following row of the group (NULL on the last row).
    """
    keys = list(keys)
    if next_of and not all(isinstance(o, str) for o in order):
        raise ValueError("next_of needs the order given as column names")
    short, long = by_length(stored(df), keys)
    group = Window.partitionBy(*keys)
    ordered = group.orderBy(*_as_cols(order))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = short.select(
        "*",
        *[F.sum(s).over(so_far).alias(f"cum_{s}") for s in sums],
        *[F.sum(s).over(group).alias(f"total_{s}") for s in sums if totals],
        *[F.lead(c).over(ordered).alias(f"next_{c}") for c in next_of],
    )
    if long is None:
        return out
    summed = _total_long_groups(long, keys, order, sums, totals, next_of)
    return out.unionByName(summed) if keys else summed


def _total_long_groups(
    df: DataFrame, keys: list[str], order: Sequence[str | Column], sums: Sequence[str], totals: bool, next_of: Sequence[str]
) -> DataFrame:
    sort = [F.col(k) for k in keys] + _as_cols(order)
    tagged = stored(df.repartitionByRange(*sort).withColumn(_PART, F.spark_partition_id()))
    local_w = (
        Window.partitionBy(_PART, *keys)
        .orderBy(*_as_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lead_w = Window.partitionBy(_PART, *keys).orderBy(*_as_cols(order))
    local = tagged.select(
        "*",
        *[F.sum(s).over(local_w).alias(f"_tm_loc_{s}") for s in sums],
        *[F.lead(c).over(lead_w).alias(f"_tm_lead_{c}") for c in next_of],
    )
    order_key = F.struct(*[F.col(o) for o in order if isinstance(o, str)]) if next_of else None
    per_part = tagged.groupBy(_PART, *keys).agg(
        *[F.sum(s).alias(f"_tm_part_{s}") for s in sums],
        *[F.min_by(F.col(c), order_key).alias(f"_tm_pfirst_{c}") for c in next_of],
    )
    w = Window.partitionBy(*keys).orderBy(_PART)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    cols = []
    for s in sums:
        cols.append(F.coalesce(F.sum(f"_tm_part_{s}").over(before), F.lit(0)).alias(f"_tm_before_{s}"))
        if totals:
            cols.append(F.sum(f"_tm_part_{s}").over(whole).alias(f"total_{s}"))
    for c in next_of:
        cols.append(F.lead(f"_tm_pfirst_{c}").over(w).alias(f"_tm_pnext_{c}"))
    offsets = per_part.select(_PART, *keys, *cols)
    out = _null_safe_join(local, offsets, [_PART, *keys])
    for s in sums:
        out = out.withColumn(f"cum_{s}", F.col(f"_tm_before_{s}") + F.col(f"_tm_loc_{s}"))
    for c in next_of:
        out = out.withColumn(f"next_{c}", F.coalesce(F.col(f"_tm_lead_{c}"), F.col(f"_tm_pnext_{c}")))
    drop = [_PART] + [f"_tm_loc_{s}" for s in sums] + [f"_tm_before_{s}" for s in sums]
    drop += [f"_tm_lead_{c}" for c in next_of] + [f"_tm_pnext_{c}" for c in next_of]
    return out.drop(*drop)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
) -> DataFrame:
    """Exact quantiles with linear interpolation (position ``p * (k - 1)`` among ``k`` values).

    The values are first counted per distinct value (a map-side aggregation), and the counts
    are cumulated in value order with ``running_totals``; the copies of a value then hold the
    0-based ranks ``cum - count`` to ``cum - 1``. Each quantile interpolates between the values
    holding the two ranks around its position. Only distinct values are sorted and no group
    is held in one aggregate buffer. Rows with a NULL ``value`` are ignored. Returns one row
    per ``keys`` group with ``k`` and one column per entry of ``probs``.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_tm_c"))
    )
    cum = running_totals(counts, keys, [value], ["_tm_c"])
    first = F.col("cum__tm_c") - F.col("_tm_c")
    last = F.col("cum__tm_c") - F.lit(1)
    k = F.col("total__tm_c")

    def holds(rank: Column) -> Column:
        return (first <= rank) & (rank <= last)

    needed = F.lit(False)
    aggs = [F.max(k).alias("k")]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (k - 1)
        lo = F.floor(pos)
        needed = needed | holds(lo) | holds(lo + 1)
        v_lo = F.max(F.when(holds(lo), F.col(value)))
        v_hi = F.max(F.when(holds(lo + 1), F.col(value)))
        frac = F.max(pos - lo)
        aggs.append(F.when(frac == 0, v_lo).otherwise(v_lo + frac * (v_hi - v_lo)).alias(name))
    return cum.where(needed).groupBy(*keys).agg(*aggs)
