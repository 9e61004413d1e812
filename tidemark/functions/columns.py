"""Column expressions shared by the operators. All are Spark built-ins, so they stay inside
whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN read as NULL (Spark treats NaN as a value greater than every number)."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def ds_nulls_last(c: str = "ds") -> Column:
    return F.col(c).asc_nulls_last()


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL (ANSI mode raises on division by zero)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def hash_uniform(seed: int, salt: str, key: str | Column) -> Column:
    """A draw in (0, 1) that depends only on ``seed``, ``salt`` and the row key.

    Uses the first 32 bits of an MD5 of ``seed:salt:key``, so it is the same under any
    partitioning and on every retry, unlike ``rand(seed)``.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), col(key).cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(4294967296.0)


def hash_normal(seed: int, salt: str, key: str | Column) -> Column:
    """A standard normal draw per row (Box-Muller on two independent hash draws)."""
    u1 = hash_uniform(seed, f"{salt}:u1", key)
    u2 = hash_uniform(seed, f"{salt}:u2", key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def ks_limit_p_value(statistic: Column, n_a: Column, n_b: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided Kolmogorov-Smirnov p-value.

    ``lambda = D * sqrt(n_a * n_b / (n_a + n_b))`` and
    ``p = 2 * sum_{k>=1} (-1)^(k-1) * exp(-2 k^2 lambda^2)``, clipped to [0, 1]. The series is summed
    to ``terms`` terms inside one SQL ``aggregate``; below a ``lambda`` of 0.2 it needs ever more
    terms while p differs from 1 by less than 1e-12, so 1 is returned.
    """
    na = n_a.cast("double")
    nb = n_b.cast("double")
    lam = statistic * F.sqrt(na * nb / (na + nb))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * k.cast("double") * k.cast("double") * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(statistic.isNull(), F.lit(None).cast("double")).when(lam < 0.2, F.lit(1.0)).otherwise(p)


def calendar_effect(ds: str | Column = "ds") -> Column:
    """Holiday regressor by date range; NULL for a NULL day.

    The ranges and effects: December 26 to 31 is +30, January 1 to 9 is -10,
    November 26 to 29 is +40, any other day is 0.
    """
    d = col(ds)
    m = F.month(d)
    day = F.dayofmonth(d)
    return (
        F.when(d.isNull(), F.lit(None).cast("double"))
        .when((m == 12) & (day >= 26), F.lit(30.0))
        .when((m == 1) & (day <= 9), F.lit(-10.0))
        .when((m == 11) & (day >= 26) & (day <= 29), F.lit(40.0))
        .otherwise(F.lit(0.0))
    )


def epoch_days(ds: str | Column = "ds") -> Column:
    """Fractional days since 1970-01-01 of a timestamp without zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, col(ds)).cast("double") / F.lit(86400.0 * 1e6)


def fourier_terms(ds: str | Column = "ds", yearly: int = 10, weekly: int = 3) -> Column:
    """Yearly (period 365.25 days) and weekly (7 days) Fourier terms as one array.

    Order: yearly k = 1..``yearly`` then weekly k = 1..``weekly``, each k as sin then cos.
    NULL when ``ds`` is NULL.
    """
    def terms(t: Column) -> Column:
        parts = []
        for period, order in ((365.25, yearly), (7.0, weekly)):
            for k in range(1, order + 1):
                angle = F.lit(2.0 * math.pi * k) * t / F.lit(period)
                parts.extend([F.sin(angle), F.cos(angle)])
        return F.array(*parts)

    # The days are worked out once for all terms: they take longer than a sine.
    return F.when(col(ds).isNull(), F.lit(None)).otherwise(F.transform(F.array(epoch_days(ds)), terms)[0])


def strip_text(c: str | Column) -> Column:
    """Text with leading and trailing whitespace removed, Unicode spaces (such as U+00A0) included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def normalized_text(c: str | Column) -> Column:
    """Whitespace-stripped, lower-cased text, for matching labels typed by hand."""
    return F.lower(strip_text(c))
