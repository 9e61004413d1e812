"""Near copies found by SuperMinHash signatures.

A signature has one value per position. Every shingle of a document ranks all positions in an order of its own,
and a position keeps the smallest rank, with a random fraction, that any shingle gives it. As one shingle never
gives two positions the same rank, estimates vary less than with independent hashes. Ranks are dealt out in rounds,
and a document is left alone once every position holds a rank of the rounds so far: most need two or three.

Documents whose signatures agree in a whole band become candidates. Those whose signatures or bitmaps show that
their sets differ too much are dropped, the others compared by their full shingle sets. Every document of a band is
first compared with two of them. Where that leaves a band in several groups, the documents outside its largest group
are compared with the rest. The links make groups, each kept by its smallest ``doc_id``. Equal sets count as one.

With the default bands, two documents at the threshold miss each other once in 20,000 times, closer ones less.

Defined results: a NULL, empty or blank text has an empty set, links with nothing and is kept. A text shorter than a
shingle is one shingle. Repeated rows are copies of each other. A document without ``doc_id`` only links with its exact
copies. An empty table gives an empty table. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.near_duplicates import (
    BITMAP_WORDS, set_bitmaps, set_keys, shingle_sets, similar_bitmaps, verified_pairs,
)
from tidemark.llm.text_arrays import mix, slices
from tidemark.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
PERCENT = 80
BANDS = 25
BAND_ROWS = 5
# A prime, so that a step and a start give every shingle its own order of the positions. Two positions get each pair
# of ranks equally often, which is all that the variance depends on.
POSITIONS = 127
# Of two documents at the threshold, signatures differ in this many low bits less than once in 10**8 times.
MOST_DIFFERENT_BITS = 33

_RANK_BITS = np.uint64(57)


def signatures(shingles: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The signature of every row from its distinct shingles; rows without any keep the largest value."""
    values = np.full(n_rows * POSITIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    step = np.uint64(1) + mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(POSITIONS - 1)
    position = mix(shingles ^ np.uint64(0x14057B7EF767814F)) % np.uint64(POSITIONS)
    first = rows * POSITIONS
    for rank in range(POSITIONS):
        value = (np.uint64(rank) << _RANK_BITS) | (mix(shingles + np.uint64(rank)) >> np.uint64(7))
        np.minimum.at(values, first + position.astype(np.int64), value)
        # A later round can only bring larger ranks.
        highest = values.reshape(n_rows, POSITIONS).max(axis=1) >> _RANK_BITS
        going_on = (highest > rank)[first // POSITIONS]
        if not going_on.any():
            break
        shingles, step, position, first = (x[going_on] for x in (shingles, step, position, first))
        position = (position + step) % np.uint64(POSITIONS)
    return values.reshape(n_rows, POSITIONS)


def band_hashes(signed: np.ndarray) -> np.ndarray:
    """One hash per row and band; different bands never share one."""
    hashes = np.tile(np.arange(BANDS, dtype=np.uint64), (len(signed), 1))
    for row in range(BAND_ROWS):
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + signed[:, row : BANDS * BAND_ROWS : BAND_ROWS])
    return hashes


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", lower=True):
            n_rows = part.rows.num_rows
            shingles, rows = shingle_sets(part, words)
            size = np.bincount(rows, minlength=n_rows)
            signed = signatures(shingles, rows, n_rows)
            bits = np.packbits((signed & np.uint64(1)).astype(bool), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.rows.column("doc_id"),
                    pa.array(size, pa.int64()),
                    pa.array(set_keys(shingles, rows, n_rows).view(np.int64), mask=size == 0),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(n_rows + 1) * BANDS, pa.int32()), pa.array(band_hashes(signed).view(np.int64).ravel())
                    ),
                    pa.array(bits[:, 0]),
                    pa.array(bits[:, 1]),
                    set_bitmaps(shingles, rows, np.full(n_rows, BITMAP_WORDS)),
                ],
                ["doc_id", "size", "node", "bands", "low", "high", "bitmap"],
            )

    return sign


def _comparable(x: str, y: str, percent: int) -> Column:
    """Whether sizes, signatures and bitmaps of the sets leave a link possible."""
    one, other = (lambda name: F.col(f"{x}.{name}")), (lambda name: F.col(f"{y}.{name}"))
    different = sum((F.bit_count(one(half).bitwiseXOR(other(half))) for half in ("low", "high")), F.lit(0))
    return (100 * F.least(one("size"), other("size")) >= percent * F.greatest(one("size"), other("size"))) & (
        different <= MOST_DIFFERENT_BITS
    ) & similar_bitmaps(x, y, percent)


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets that reach the threshold."""
    path = f"{ensure_checkpoint_dir(pairs.sparkSession)}/candidates-{uuid4().hex}"
    (
        pairs.join(sets.alias("x"), F.col("a") == F.col("x.node")).join(sets.alias("y"), F.col("b") == F.col("y.node"))
        .where(_comparable("x", "y", percent))
        .select("a", "b", F.col("x.doc_id").alias("doc_a"), F.col("y.doc_id").alias("doc_b"))
        .write.parquet(path)
    )
    return verified_pairs(pairs.sparkSession.read.parquet(path), texts, words, percent)


def _in_order(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def group_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id`` reachable by links) and ``kept``."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(
        _sign(words), "doc_id long, size long, node long, bands array<long>, low long, high long, bitmap array<long>"
    ).checkpoint()
    sets = signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(name).alias(name) for name in ("size", "bands", "low", "high", "bitmap")]
    ).checkpoint()

    members = sets.select("node", F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min("node").alias("centre"), F.max("node").alias("other")).where("centre < other")
    shared = members.join(centres, "band").checkpoint()
    sets = sets.drop("bands")
    to_centres = (
        shared.select("node", F.explode(F.array("centre", "other")).alias("centre")).where("node != centre")
        .select(*_in_order("node", "centre")).distinct().checkpoint()
    )
    links = _links(to_centres, sets, texts, words, percent).checkpoint()

    labelled = (
        shared.select("band", "node").join(components(links), "node", "left").join(sets, "node")
        .select("band", "node", "size", "low", "high", "bitmap", F.coalesce("component", "node").alias("component"))
    )
    largest = (
        labelled.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
    )
    apart = labelled.join(largest, "band").checkpoint()
    others = apart.where("component != largest")
    rest = (
        apart.alias("x").join(
            others.alias("y"),
            (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
            & ((F.col("x.component") == F.col("x.largest")) | (F.col("x.node") < F.col("y.node"))) & _comparable("x", "y", percent),
        )
        .select(*_in_order("x.node", "y.node")).distinct().join(to_centres, ["a", "b"], "left_anti")
    )
    groups = components(links.union(_links(rest, sets, texts, words, percent)))

    placed = signed.select("doc_id", "size", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    keepers = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("keeper"))
    component_id = F.coalesce("keeper", "doc_id")
    return placed.join(keepers, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def near_copies_of_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of every document of the corpus, and whether the document stays."""
    return group_near_copies(spark.read.parquet(f"{root}/documents.parquet"))
