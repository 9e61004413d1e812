"""Mix the sources of a corpus to target weights, without repeating any source too often.

Every source gets a share of the mix by weight. A source can't give more than ``max_epochs``
times its own words: it is clamped there and the excess goes to the others by weight, until none is
above its limit. Within a source every document is taken the same whole number of times, and a
seeded order of the documents decides which ones are taken once more. The last of these is taken in
part, so each source meets its target to the word.

Defined results: a NULL text has size 0, a NULL source is a source of its own and comes last. Repeated
rows are documents of their own. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
SEED = 20_240

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def fill_to_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and ``weight``.

    Sources reach their limits in the order of limit over weight. Going through them in that order,
    ``level`` is the share of one unit of weight if all sources before are at their limit; the first
    source whose limit lies above its share sets the level for all that follow.
    """
    limit = max_epochs * F.col("source_size")
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    levelled = sources.select(
        "*",
        ((F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
         / F.sum("weight").over(onward)).alias("level"),
    )
    free = limit > F.col("level") * F.col("weight")
    level = F.max(F.when(free, F.col("level"))).over(everyone)
    return levelled.withColumn(
        "target", F.when(free, level * F.col("weight")).otherwise(limit).cast("double")
    ).drop("level")


def mix_sources(docs: DataFrame, source: str = "source", weights: tuple[int, ...] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` words of every document.

    Weights repeat over the sources in code point order. Running totals go over buckets of the
    seeded order, about as many as each bucket has documents, so no source is sorted in one task.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.size(F.array_remove(F.split(F.col("text").cast("string"), _WHITE_SPACE), "")), F.lit(0))
        .cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    ).checkpoint()
    bits = max(1, sized.count().bit_length() // 2)
    drawn = sized.withColumn("bucket", F.shiftright("draw", 64 - bits))

    buckets = drawn.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = fill_to_targets(
        buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))),
        max_epochs,
    ).withColumnRenamed("source", "of_source")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        buckets.withColumn("before_bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
        .join(sources, F.col("source").eqNullSafe(F.col("of_source")))
        .select("of_source", F.col("bucket").alias("of_bucket"), "before_bucket", "source_size", "target")
    )
    within = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    before = F.col("before_bucket") + F.col("before")
    return (
        drawn.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(placed, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
        .select(
            "doc_id", "size", "source_size", "target",
            (whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))).cast("long").alias("taken"),
        )
    )


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, the columns unchanged.

    Documents stay whole: the one that a source takes in part is taken if at least half of it is. An
    empty document has no words to weigh and stays once.
    """
    times = mix_sources(docs, **options).groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.max(F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1)).cast("int").alias("times")
    )
    # One column holds the whole row, so no name can clash.
    rows = docs.select(F.struct("*").alias("doc")).join(times, F.col("doc.doc_id").eqNullSafe(F.col("of_doc")))
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document of the corpus."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))
