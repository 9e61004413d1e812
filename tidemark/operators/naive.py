"""The naive forecast a stored one has to beat: the latest demand on the same weekday, as known when it was made.

Two times matter, the day a value is for and the moment it arrived, so a plain as-of join doesn't do. Rows are
first reduced to the latest one per series, day and forecast run that could first know them. Weeks are then grouped
into blocks of 1, 2, 4, ... weeks. The weeks before any forecast are a few whole blocks, and within a block
the latest row known to a run is a running maximum. No group holds more than a row per run, week and request,
however many readings a series has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _runs_before(moment: str) -> Column:
    """How many of the series' forecast runs were made before ``moment``."""
    return F.size(F.filter("runs", lambda run: run < F.col(moment)))


def naive_forecasts(requests: DataFrame, obs: DataFrame) -> DataFrame:
    """``naive`` for each of ``requests(series_id, ds, made_at)``, which are distinct; without one the request is absent.

    It is the ``y`` of the row with the greatest ``ds``, then ``loaded_at``, then ``obs_id``, among rows of ``obs`` with
    a ``y`` that were loaded by ``made_at`` and are for the same weekday of an earlier week. ``ds`` of requests
    are days. The run times of a series, one per forecast run, are gathered in an array.
    """
    runs = requests.groupBy("series_id").agg(F.array_sort(F.collect_set("made_at")).alias("runs"))
    dated = obs.where(F.col("ds").isNotNull() & F.col("y").isNotNull())
    # Weeks count from the first day observed, which keeps the number of block sizes small.
    span = dated.agg(F.struct(F.min(F.unix_date(F.to_date("ds"))).alias("first"), F.max(F.unix_date(F.to_date("ds"))).alias("last"))).scalar()
    day = F.unix_date(F.to_date("ds")) - F.col("span.first")
    last_week = F.floor((F.col("span.last") - F.col("span.first")) / 7)
    sizes = F.sequence(F.lit(0), F.floor(F.log2(last_week + 1)).cast("int"))
    block = F.call_function("shiftright", F.col("week"), F.col("size"))
    group = ["series_id", "weekday", "size", "block"]

    known = (
        dated.join(runs, "series_id").withColumn("run", _runs_before("loaded_at")).where(F.col("run") < F.size("runs"))
        .groupBy("series_id", F.to_date("ds").alias("date"), "run")
        .agg(F.max(F.struct("ds", "loaded_at", "obs_id", "y")).alias("latest"))
        .withColumn("ds", F.col("date")).withColumn("span", span)
        .select("series_id", (day % 7).alias("weekday"), F.floor(day / 7).alias("week"), "run", "latest", F.explode(sizes).alias("size"))
        .withColumn("block", block)
        # Only blocks with an even number stand right before a boundary of the next larger size.
        .where(F.col("block") % 2 == 0)
        .groupBy(*group, "run").agg(F.max("latest").alias("latest"))
    )
    asked = (
        requests.join(runs, "series_id").withColumn("run", _runs_before("made_at")).withColumn("span", span)
        .where(day >= 0)
        .select(
            "series_id", F.struct("ds", "made_at").alias("request"), "run", (day % 7).alias("weekday"),
            F.least(F.floor(day / 7), last_week + 1).alias("week"), F.explode(sizes).alias("size"),
        )
        .withColumn("block", block).where(F.col("block") % 2 == 1).withColumn("block", F.col("block") - 1)
        .drop("week")
    )
    so_far = Window.partitionBy(*group).orderBy("run").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        known.unionByName(asked, allowMissingColumns=True).withColumn("latest", F.max("latest").over(so_far))
        .where(F.col("request").isNotNull())
        .groupBy("series_id", "request").agg(F.max("latest").alias("latest")).where(F.col("latest").isNotNull())
        .select("series_id", "request.*", F.col("latest.y").alias("naive"))
    )
