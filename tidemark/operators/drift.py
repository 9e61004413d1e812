"""Drift between the baseline and current periods, per series and feature.

Distribution statistics are computed from value counts: each distinct value becomes one row
with its baseline and current counts, and cumulative distributions are running totals over
that (much smaller) table. The running totals are split across range partitions
(``ordering.running_totals``), so a series with billions of distinct values still spreads
over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ks_limit_p_value, safe_ratio
from tidemark.functions.exact_ks import exact_p_values
from tidemark.operators.ordering import running_totals
from tidemark.operators.timeline import BASELINE, CURRENT
from tidemark.session import stored

FEATURES = ("y", "price", "promotion")


def value_counts(split: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """``(keys..., feature, value, cb, cc)``: baseline and current counts of each non-null value."""
    keys = list(keys)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features]
    long = split.select(*keys, "period", F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    return long.groupBy(*keys, "feature", "value").agg(
        F.count_if(F.col("period") == BASELINE).alias("cb"),
        F.count_if(F.col("period") == CURRENT).alias("cc"),
    )


def _feature_grid(split: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    base = split.select(*keys).distinct() if keys else split.sparkSession.range(1).select()
    return base.select(*keys, F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"))


def ks_statistic(split: DataFrame, features: Sequence[str] = FEATURES, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance per series and feature, ties grouped.

    ``statistic`` is NULL when either period has no values of the feature.
    """
    keys = list(keys)
    counts = value_counts(split, features, keys)
    cum = running_totals(counts, [*keys, "feature"], ["value"], ["cb", "cc"])
    gap = F.abs(
        F.col("cum_cb").cast("double") / F.col("total_cb").cast("double")
        - F.col("cum_cc").cast("double") / F.col("total_cc").cast("double")
    )
    per = cum.groupBy(*keys, "feature").agg(
        F.max("total_cb").alias("n_baseline"),
        F.max("total_cc").alias("n_current"),
        F.max(F.when((F.col("total_cb") > 0) & (F.col("total_cc") > 0), gap)).alias("statistic"),
    )
    full = _feature_grid(split, keys, features).join(per, [*keys, "feature"], "left")
    return full.select(
        *keys,
        "feature",
        F.coalesce(F.col("n_baseline"), F.lit(0)).cast("bigint").alias("n_baseline"),
        F.coalesce(F.col("n_current"), F.lit(0)).cast("bigint").alias("n_current"),
        F.when((F.col("n_baseline") > 0) & (F.col("n_current") > 0), F.col("statistic")).alias("statistic"),
    )


def ks_drift(stats: DataFrame, alpha: float = 0.05, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """p-value by the asymptotic Kolmogorov series; drifted when ``p < alpha``."""
    p = ks_limit_p_value(F.col("statistic"), F.col("n_baseline"), F.col("n_current"))
    return stats.select(
        *keys, "feature", "statistic", p.alias("p_value"), (p < F.lit(alpha)).alias("drifted")
    )


def exact_ks_drift(
    stats: DataFrame, alpha: float = 0.05, keys: Sequence[str] = ("series_id",), largest: int = 10_000
) -> DataFrame:
    """Exact p-value where neither sample has more than ``largest`` values, else that of ``ks_drift``.

    A p-value depends only on the two sizes and the distance, which many series share, so it is worked out once
    for each combination. The combinations take little space but long to work out, so they are dealt to a fixed
    number of tasks, which Spark doesn't merge as it would by their size.
    """
    sizes = ["n_baseline", "n_current", "statistic"]
    stats = stored(stats)
    tasks = 4 * stats.sparkSession.sparkContext.defaultParallelism
    short = F.col("statistic").isNotNull() & (F.greatest("n_baseline", "n_current") <= largest)
    known = stats.where(short).select(*sizes).distinct().repartition(tasks, *sizes)
    known = known.select(*sizes, exact_p_values(*sizes).alias("_tm_exact"))
    joined = stats.join(known, sizes, "left")
    exact = F.when(F.col("statistic").isNotNull(), F.col("_tm_exact").isNotNull())
    limit = ks_limit_p_value(F.col("statistic"), F.col("n_baseline"), F.col("n_current"))
    p = F.coalesce("_tm_exact", limit)
    return joined.select(
        *keys, "feature", "statistic", p.alias("p_value"), exact.alias("exact"), (p < F.lit(alpha)).alias("drifted")
    )


def drifted_features(verdicts: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Sorted names of drifted features, their count and the number tested (NULL verdicts count)."""
    return verdicts.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.col("drifted"), F.col("feature")))).alias("features"),
        F.count_if(F.col("drifted")).alias("drifted_count"),
        F.count(F.lit(1)).alias("tested"),
    )


def _js_term(p: Column, q: Column) -> Column:
    """One category's share of the base-2 Jensen-Shannon divergence, with 0 * log 0 = 0."""
    m = (p + q) / F.lit(2.0)
    left = F.when(p > 0, F.lit(0.5) * p * F.log2(p / m)).otherwise(F.lit(0.0))
    right = F.when(q > 0, F.lit(0.5) * q * F.log2(q / m)).otherwise(F.lit(0.0))
    return left + right


def column_drift(
    split: DataFrame,
    numeric: Sequence[str] = ("y", "price"),
    categorical: Sequence[str] = ("promotion",),
    keys: Sequence[str] = ("series_id",),
    threshold: float = 0.1,
    min_scale: float = 0.001,
) -> DataFrame:
    """A drift score per series and column.

    Numeric columns: Wasserstein-1 distance of the two periods, the sum over sorted distinct
    values of ``|F_b(v) - F_c(v)| * (next v - v)``, divided by the baseline sample standard
    deviation (at least ``min_scale``). Categorical columns: Jensen-Shannon distance (square
    root of the base-2 divergence) of the category shares. Drifted when the score is at
    least ``threshold``; NULL score when a period has no values.
    """
    keys = list(keys)
    parts = []
    if numeric:
        counts = value_counts(split, numeric, keys)
        cum = running_totals(counts, [*keys, "feature"], ["value"], ["cb", "cc"], next_of=["value"])
        diff = F.abs(
            F.col("cum_cb").cast("double") / F.col("total_cb").cast("double")
            - F.col("cum_cc").cast("double") / F.col("total_cc").cast("double")
        )
        term = F.when(F.col("next_value").isNull(), F.lit(0.0)).otherwise(diff * (F.col("next_value") - F.col("value")))
        area = cum.groupBy(*keys, "feature").agg(
            F.sum(term).alias("_tm_area"),
            F.max("total_cb").alias("_tm_nb"),
            F.max("total_cc").alias("_tm_nc"),
        )
        # Deviations are summed around the running mean: differences of large sums of squares would
        # lose the spread of large values.
        spread = (
            split.where(F.col("period") == "baseline")
            .groupBy(*keys)
            .agg(F.array(*[
                F.struct(F.lit(c).alias("feature"), F.stddev_samp(F.col(c).cast("double")).alias("_tm_sd")) for c in numeric
            ]).alias("_tm_spread"))
            .select(*keys, F.inline("_tm_spread"))
        )
        area = area.join(spread, [*keys, "feature"], "left")
        sd = F.col("_tm_sd")
        scored = area.select(
            *keys,
            "feature",
            F.when(
                (F.col("_tm_nb") > 0) & (F.col("_tm_nc") > 0),
                F.col("_tm_area") / F.greatest(sd, F.lit(min_scale)),
            ).alias("score"),
        )
        parts.append(scored)
    if categorical:
        counts = value_counts(split, categorical, keys)
        tot = counts.groupBy(*keys, "feature").agg(F.sum("cb").alias("_tm_nb"), F.sum("cc").alias("_tm_nc"))
        shares = counts.join(tot, [*keys, "feature"])
        p = safe_ratio(F.col("cb"), F.col("_tm_nb"))
        q = safe_ratio(F.col("cc"), F.col("_tm_nc"))
        js = shares.groupBy(*keys, "feature").agg(
            F.sum(_js_term(p, q)).alias("_tm_js"), F.max("_tm_nb").alias("_tm_nb"), F.max("_tm_nc").alias("_tm_nc")
        )
        scored = js.select(
            *keys,
            "feature",
            F.when(
                (F.col("_tm_nb") > 0) & (F.col("_tm_nc") > 0), F.sqrt(F.greatest(F.col("_tm_js"), F.lit(0.0)))
            ).alias("score"),
        )
        parts.append(scored)
    scores = parts[0]
    for extra in parts[1:]:
        scores = scores.unionByName(extra)
    full = _feature_grid(split, keys, [*numeric, *categorical]).join(scores, [*keys, "feature"], "left")
    return full.select(
        *keys,
        F.col("feature").alias("column_name"),
        "score",
        (F.col("score") >= F.lit(threshold)).alias("drifted"),
    )


def dataset_drift(verdicts: DataFrame, keys: Sequence[str] = ("series_id",), share: float = 0.5) -> DataFrame:
    """Share of drifted columns; the dataset drifted when the share is strictly above ``share``."""
    agg = verdicts.groupBy(*keys).agg(
        F.count_if(F.col("drifted")).alias("drifted_columns"), F.count(F.col("drifted")).alias("tested")
    )
    ratio = safe_ratio(F.col("drifted_columns"), F.col("tested"))
    return agg.select(*keys, "drifted_columns", "tested", ratio.alias("share"), (ratio > F.lit(share)).alias("dataset_drift"))


# ---------------------------------------------------------------------------------------
# Chunked drift

def chunk_bins(
    chunked: DataFrame,
    binned: Sequence[str] = ("y", "price"),
    categorical: Sequence[str] = ("promotion",),
    keys: Sequence[str] = ("series_id",),
    bins: int = 10,
) -> DataFrame:
    """``(keys..., feature, period, chunk, bin)`` for every row and feature.

    Binned features use ``bins`` equal-width bins over the series' baseline range, the
    maximum inside the last bin, plus bin -1 below and bin ``bins`` above. Categorical
    features use their values. ``bin`` is NULL for a missing value and for a binned feature
    whose baseline range is empty or a single point.
    """
    keys = list(keys)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in [*binned, *categorical]]
    long = chunked.select(*keys, "period", "chunk", F.inline(F.array(*entries)))
    ranges = (
        long.where((F.col("period") == BASELINE) & F.col("feature").isin(*binned) & F.col("value").isNotNull())
        .groupBy(*keys, "feature")
        .agg(F.min("value").alias("_tm_lo"), F.max("value").alias("_tm_hi"))
    )
    with_range = long.join(ranges, [*keys, "feature"], "left")
    width = F.col("_tm_hi") - F.col("_tm_lo")
    raw = F.floor((F.col("value") - F.col("_tm_lo")) / width * F.lit(float(bins)))
    numeric_bin = (
        F.when(~(width > 0), F.lit(None))
        .when(F.col("value") < F.col("_tm_lo"), F.lit(-1))
        .when(F.col("value") > F.col("_tm_hi"), F.lit(bins))
        .otherwise(F.least(raw, F.lit(bins - 1)))
        .cast("double")
    )
    is_binned = F.col("feature").isin(*binned) if binned else F.lit(False)
    bin_col = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(is_binned, numeric_bin).otherwise(
        F.col("value")
    )
    return with_range.select(*keys, "feature", "period", "chunk", bin_col.alias("bin"))


def chunk_drift(
    chunked: DataFrame,
    binned: Sequence[str] = ("y", "price"),
    categorical: Sequence[str] = ("promotion",),
    keys: Sequence[str] = ("series_id",),
    bins: int = 10,
) -> DataFrame:
    """Jensen-Shannon distance of each chunk's bin shares from the whole baseline's.

    One row per series, feature, period and chunk; NULL when the chunk or the baseline has
    no values, or a binned feature's baseline range is a single point.

    The rows are aggregated once, to counts per chunk and bin; everything else works on that
    table, whose size per series and feature is bounded by chunks times bins (chunks are a
    fixed fraction of a period, so their number does not grow with the data). The baseline
    share of a bin is a window sum over the chunks of that bin. Only the chunk's own bins
    are scored against the baseline; baseline bins the chunk lacks add half their share.
    """
    keys = list(keys)
    counts = (
        chunk_bins(chunked, binned, categorical, keys, bins)
        .groupBy(*keys, "feature", "period", "chunk", "bin")
        .agg(F.count(F.lit(1)).alias("_tm_cc"))
    )
    base_count = F.when(F.col("period") == BASELINE, F.col("_tm_cc")).otherwise(F.lit(0))
    valid = F.col("bin").isNotNull()
    per_bin = Window.partitionBy(*keys, "feature", "bin")
    per_feature = Window.partitionBy(*keys, "feature")
    per_chunk = Window.partitionBy(*keys, "feature", "period", "chunk")
    shares = counts.select(
        *keys, "feature", "period", "chunk", "bin", "_tm_cc",
        F.sum(base_count).over(per_bin).alias("_tm_bc"),
        F.sum(F.when(valid, base_count).otherwise(F.lit(0))).over(per_feature).alias("_tm_bn"),
        F.sum(F.when(valid, F.col("_tm_cc")).otherwise(F.lit(0))).over(per_chunk).alias("_tm_cn"),
    )
    p = safe_ratio(F.col("_tm_cc"), F.col("_tm_cn"))
    q = safe_ratio(F.col("_tm_bc"), F.col("_tm_bn"))
    js = shares.groupBy(*keys, "feature", "period", "chunk").agg(
        F.sum(F.when(valid, _js_term(p, q))).alias("_tm_inside"),
        F.sum(F.when(valid, q)).alias("_tm_q_inside"),
        F.max("_tm_bn").alias("_tm_bn"),
        F.max("_tm_cn").alias("_tm_cn"),
    )
    return js.select(
        *keys,
        "feature",
        "period",
        "chunk",
        F.when(
            (F.col("_tm_bn") > 0) & (F.col("_tm_cn") > 0),
            F.sqrt(F.greatest(F.col("_tm_inside") + F.lit(0.5) * (F.lit(1.0) - F.col("_tm_q_inside")), F.lit(0.0))),
        ).alias("distance"),
    )


def limit_alerts(
    scores: DataFrame,
    group: Sequence[str],
    value: str,
    sigmas: float = 3.0,
    floor_at_zero: bool = False,
    two_sided: bool = False,
) -> DataFrame:
    """Current-period rows whose ``value`` leaves the band learned from baseline rows.

    The band is ``mean +- sigmas * population stddev`` of the non-null baseline values of each
    ``group``; its lower edge is floored at 0 when ``floor_at_zero``. Adds ``lower``,
    ``upper`` and ``alert`` (NULL when the value or band is NULL).
    """
    group = list(group)
    band = (
        scores.where((F.col("period") == BASELINE) & F.col(value).isNotNull())
        .groupBy(*group)
        .agg(F.avg(value).alias("_tm_c"), F.stddev_pop(value).alias("_tm_sd"))
    )
    upper = F.col("_tm_c") + F.lit(sigmas) * F.col("_tm_sd")
    lower = F.col("_tm_c") - F.lit(sigmas) * F.col("_tm_sd")
    if floor_at_zero:
        lower = F.when(lower.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(lower, F.lit(0.0)))
    cur = scores.where(F.col("period") == CURRENT).join(band, group, "left")
    cur = cur.withColumn("lower", lower).withColumn("upper", upper)
    if two_sided:
        alert = (F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper"))
    else:
        alert = F.col(value) > F.col("upper")
    return cur.withColumn("alert", alert).drop("_tm_c", "_tm_sd")


def chunk_drift_alerts(distances: DataFrame, keys: Sequence[str] = ("series_id",), sigmas: float = 3.0) -> DataFrame:
    """Alert per current chunk and feature when the distance exceeds the baseline-learned limit."""
    keys = list(keys)
    alerts = limit_alerts(distances, [*keys, "feature"], "distance", sigmas)
    return alerts.select(*keys, "feature", "chunk", "distance", "upper", "alert")


def drift_alert_summary(alerts: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Total alerts per series and the sorted features that alerted in any chunk."""
    keys = list(keys)
    per_feature = alerts.groupBy(*keys, "feature").agg(F.count_if(F.col("alert")).alias("_tm_n"))
    return per_feature.groupBy(*keys).agg(
        F.sum("_tm_n").cast("bigint").alias("alerts"),
        F.sort_array(F.collect_list(F.when(F.col("_tm_n") > 0, F.col("feature")))).alias("drifted"),
        F.count_if(F.col("_tm_n") > 0).alias("drifted_count"),
    )


def drift_onset(alerts: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """When a shift began: per series and feature, the first current chunk that alerts.

    ``alerts`` is the output of ``chunk_drift_alerts``. Adds the number of current chunks
    scored, how many alerted, and the first alerting chunk with its distance and limit
    (all NULL when no chunk alerts). Chunks are a fixed fraction of a period, so each group
    holds a handful of rows.
    """
    keys = list(keys)
    onset_key = F.when(F.col("alert"), F.col("chunk"))
    return alerts.groupBy(*keys, "feature").agg(
        F.count(F.col("distance")).alias("chunks"),
        F.count_if(F.col("alert")).alias("alerts"),
        F.min(onset_key).alias("onset_chunk"),
        F.min_by(F.col("distance"), onset_key).alias("onset_distance"),
        F.min_by(F.col("upper"), onset_key).alias("onset_limit"),
    )
