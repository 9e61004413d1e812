"""Exact Jaccard join of documents on word shingles, by token-combination prefixes.

Two documents link when the distinct word shingles they share reach a percentage of their union.
Shingles are ordered rare ones first. If two sets meet the threshold, few shingles may differ, so
the first one they share stands early in both: rare shingles of such a prefix are indexed one by
one. Shared passages and groups of near copies make some shingles frequent; an index entry of one
of those would gather thousands of unrelated documents. For them the prefix is extended until two
neighbouring frequent shingles must be shared, and the combination is indexed.

Documents that meet in the index pass an exact bound on how many shingles may differ, taken from
the positions of what they share, and another one taken from bitmaps of their sets: two bitmaps can't
differ in more bits than the sets differ in shingles. Index entries carry a short bitmap; the pairs left
are tested again with bitmaps as wide as the sets are large. What remains is verified on whole texts. Only
links between different sets are needed, so equal sets are one node of the graph, and pairs
already connected by earlier links are not verified again.

Defined results: a NULL, empty or blank text has an empty set and links with nothing. A text shorter
than a shingle is one shingle. Repeated rows are copies of each other. An empty table gives an empty
table. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.text_arrays import SLICE_BYTES, Slice, mix, slices, window_hashes
from tidemark.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
PERCENT = 85
# A shingle is frequent from this many documents on; at most so many are told apart, so the table
# that every task reads has a fixed size. Either value only changes the work, never a result.
FREQUENT_DOCUMENTS = 16
FREQUENT_SHINGLES = 1 << 18
# Words of 64 bits in the short bitmap of a set, which its index entries carry.
BITMAP_WORDS = 8
# Words of 64 bits, at most, in the table that tells most texts without a candidate pair before the join.
FILTER_WORDS = 1 << 20

_COUNT_AT_ONCE = 1 << 20


def shingle_sets(part: Slice, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every row as hashes, with their rows, sorted by row and hash."""
    hashes, rows = part.word_hashes()
    n_words = np.bincount(rows, minlength=part.rows.num_rows)
    first = np.cumsum(n_words) - n_words
    shingles, owners = window_hashes(hashes, words), rows[: max(0, len(rows) - words + 1)]
    whole = owners == rows[words - 1 :][: len(owners)]
    short = np.flatnonzero((n_words > 0) & (n_words < words))
    alone = np.array([mix(np.bitwise_xor.reduce(mix(hashes[first[i] : first[i] + n_words[i]]
                      + np.arange(n_words[i], dtype=np.uint64)), keepdims=True))[0] for i in short], dtype=np.uint64)
    shingles = np.concatenate([shingles[whole], alone])
    owners = np.concatenate([owners[whole], short])
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], owners[new]


def set_keys(shingles: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """One hash for the whole set of every row."""
    keys = np.zeros(n_rows, dtype=np.uint64)
    np.add.at(keys, rows, mix(shingles))
    return keys


def set_bitmaps(shingles: np.ndarray, rows: np.ndarray, widths: np.ndarray) -> pa.ListArray:
    """A bitmap of ``widths`` 64-bit words per row: a bit is set where an odd number of its shingles fall on it."""
    ends = np.concatenate([[0], np.cumsum(widths)])
    words = np.zeros(ends[-1], dtype=np.uint64)
    bits = shingles % (64 * widths[rows]).astype(np.uint64)
    np.bitwise_xor.at(words, ends[rows] + (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words.view(np.int64)))


def frequent_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The most frequent shingles, at most ``FREQUENT_SHINGLES`` of them, sorted.

    Every task counts all its shingles and passes on those it met more than once.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            again = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(values[again].view(np.int64)), pa.array(counts[again])], ["shingle", "n"]
            )

        for part in slices(batches, "text", lower=True):
            waiting.append(shingle_sets(part, words)[0])
            if sum(map(len, waiting)) >= _COUNT_AT_ONCE:
                yield flush()
        if waiting:
            yield flush()

    top = (
        texts.select("text").mapInArrow(repeated, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT_DOCUMENTS)
        .orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES)
    )
    return np.sort(top.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def _index_entries(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document its set's size and key, its rare shingles' number and its index entries."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_shingles(texts, words))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        for part in slices(batches, "text", lower=True):
            n_rows = part.rows.num_rows
            shingles, rows = shingle_sets(part, words)
            size = np.bincount(rows, minlength=n_rows)
            key = set_keys(shingles, rows, n_rows)
            short = np.full(n_rows, BITMAP_WORDS)
            wide = short << np.ceil(np.log2(np.maximum(1, size / (64 * BITMAP_WORDS)))).astype(np.int64)
            bitmaps = [set_bitmaps(shingles, rows, widths) for widths in (short, wide)]
            at = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
            is_frequent = common[at] == shingles if len(common) else np.zeros(len(shingles), dtype=bool)
            order = np.lexsort((shingles, is_frequent, rows))
            shingles, is_frequent = shingles[order], is_frequent[order]
            position = np.arange(len(shingles)) - (np.cumsum(size) - size)[rows]
            rare = size - np.bincount(rows[is_frequent], minlength=n_rows)
            own = size * (100 - percent) // 100
            both = size * (100 - percent) // percent
            single = ~is_frequent & (position <= own[rows])
            last = 2 + own + both - rare
            paired = is_frequent & (rare <= own)[rows] & (position > rare[rows]) & (position <= last[rows])
            entry = np.where(single, shingles, mix(np.roll(shingles, 1) * np.uint64(3) + shingles))
            chosen = single | paired
            ends = np.cumsum(np.bincount(rows[chosen], minlength=n_rows))
            yield pa.RecordBatch.from_arrays(
                [
                    part.rows.column("doc_id"),
                    pa.array(size, pa.int64()),
                    pa.array(key.view(np.int64), mask=size == 0),
                    pa.array(rare, pa.int32()),
                    pa.array(np.minimum(rare, own + 1), pa.int32()),
                    pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(entry[chosen].view(np.int64))
                    ),
                    *bitmaps,
                ],
                ["doc_id", "size", "node", "rare", "singles", "entries", "bitmap", "wide"],
            )

    return texts.mapInArrow(
        entries,
        "doc_id long, size long, node long, rare int, singles int, entries array<long>, bitmap array<long>, wide array<long>",
    )


def _most_different(total: Column, percent: int) -> Column:
    """How many shingles may differ between two linked sets of ``total`` shingles together."""
    return total - 2 * F.ceil(total * percent / F.lit(100 + percent))


def similar_bitmaps(a: str, b: str, percent: int) -> Column:
    """Whether the bitmaps of two sets leave a link possible."""
    bits = [F.bit_count(F.col(f"{a}.bitmap")[i].bitwiseXOR(F.col(f"{b}.bitmap")[i])) for i in range(BITMAP_WORDS)]
    return sum(bits[1:], bits[0]) <= _most_different(F.col(f"{a}.size") + F.col(f"{b}.size"), percent)


def _similar_wide_bitmaps(percent: int) -> Column:
    """The same for the wide bitmaps of a pair, the wider one folded to the width of the other."""
    words = F.least(F.size("wide_a"), F.size("wide_b"))

    def folded(side: str) -> Column:
        halves = F.zip_with(F.slice(side, F.lit(1), words), F.slice(side, words + 1, words), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(side) > words, halves).otherwise(F.col(side))

    bits = F.zip_with(folded("wide_a"), folded("wide_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    different = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return different <= _most_different(F.col("size_a") + F.col("size_b"), percent)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Exact bound for two documents that share an index entry.

    ``most`` shingles may differ in all. Before the first shared rare shingle everything differs.
    Before the first shared combination all rare shingles differ, and each frequent one that is
    shared is followed by one that isn't.
    """
    x, y = (lambda name: F.col(f"{a}.{name}")), (lambda name: F.col(f"{b}.{name}"))
    most = _most_different(x("size") + y("size"), percent)
    before = x("position") + y("position")
    rare = x("rare") + y("rare")
    return (
        (100 * F.least(x("size"), y("size")) >= percent * F.greatest(x("size"), y("size")))
        & F.when(x("combined"), (rare <= most) & (before <= 3 * most - 2 * rare)).otherwise(before <= most)
    )


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that their wide bitmaps leave possible, with a document of each side, as a stored table."""
    spark = pairs.sparkSession
    for side in ("a", "b"):
        pairs = pairs.join(
            sets.select(F.col("node").alias(side), F.col("doc_id").alias(f"doc_{side}"),
                        F.col("size").alias(f"size_{side}"), F.col("wide").alias(f"wide_{side}")), side
        )
    path = f"{ensure_checkpoint_dir(spark)}/pairs-{uuid4().hex}"
    pairs.where(_similar_wide_bitmaps(percent)).select("a", "b", "doc_a", "doc_b").write.parquet(path)
    return spark.read.parquet(path)


def _texts_in_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of documents in ``pairs`` and a few others, found without moving any text.

    Documents are looked up in a hashed bit table of fixed size, so it is safe to broadcast. It lets more
    of the others pass as it fills, from some ten million documents in pairs on; the join after it is exact.
    """

    def place(doc: str) -> tuple[Column, Column]:
        code = F.xxhash64(doc)
        return F.pmod(code, F.lit(FILTER_WORDS)), F.pmod(F.shiftrightunsigned(code, 32), F.lit(64)).cast("int")

    word, bit = place("doc_id")
    docs = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id"))
    table = docs.groupBy(word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")
    )
    return texts.join(F.broadcast(table), word == F.col("word")).where(F.getbit("bits", bit) == 1).select("doc_id", "text")


def verified_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose sets reach the threshold; ``pairs`` also has ``doc_a`` and ``doc_b``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(pc.binary_length(batch.column(side)).to_numpy() for side in ("text_a", "text_b"))
            # Cut where the texts so far pass another slice; long texts make slices of few pairs.
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
            for first, last in pairwise([0, *cuts.tolist(), batch.num_rows]):
                rows = batch.slice(first, last - first)
                sides = []
                for side in ("text_a", "text_b"):
                    one = pa.RecordBatch.from_arrays([rows.column(side)], ["text"])
                    (part,) = slices(iter([one]), "text", lower=True, limit=1 << 62)
                    sides.append(shingle_sets(part, words))
                n = [np.bincount(owners, minlength=rows.num_rows) for _, owners in sides]
                # Where several texts share a doc_id, only the one that the node stands for counts.
                meant = [set_keys(*side, rows.num_rows).view(np.int64) == rows.column(node).to_numpy()
                         for node, side in zip("ab", sides, strict=True)]
                owners = np.concatenate([owners for _, owners in sides])
                shingles = np.concatenate([shingles for shingles, _ in sides])
                order = np.lexsort((shingles, owners))
                shingles, owners = shingles[order], owners[order]
                shared = (shingles[1:] == shingles[:-1]) & (owners[1:] == owners[:-1])
                both = np.bincount(owners[1:][shared], minlength=rows.num_rows)
                linked = 100 * both >= percent * (n[0] + n[1] - both)
                yield rows.select(["a", "b"]).filter(pa.array(linked & meant[0] & meant[1]))

    texts = _texts_in_pairs(texts, pairs)
    left = texts.select(F.col("doc_id").alias("doc_a"), F.col("text").alias("text_a")).join(pairs, "doc_a")
    # An inner join, as Spark would move a semi join below the filter and shuffle every text for it.
    right = texts.select(F.col("doc_id").alias("doc_b"), F.col("text").alias("text_b")).join(
        pairs.select("doc_b").distinct(), "doc_b"
    )
    return left.join(right, "doc_b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def link_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest ``doc_id`` reachable by links)."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    indexed = _index_entries(texts, words, percent).checkpoint()

    spread = indexed.select("node", "size", "rare", "singles", F.posexplode("entries").alias("at", "entry"))
    combined = F.col("at") >= F.col("singles")
    shared = (
        spread.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("entry")))
        .where("holders > 1")
        .select("entry", "node", "size", "rare", combined.alias("combined"),
                F.when(combined, F.col("at") - F.col("singles") + F.col("rare")).otherwise(F.col("at")).alias("position"))
        .distinct()
        .checkpoint()
    )
    meets = (F.col("x.entry") == F.col("y.entry")) & (F.col("x.combined") == F.col("y.combined"))
    active = (
        shared.alias("x")
        .join(shared.alias("y"), meets & (F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent), "left_semi")
        .checkpoint()
    )
    sets = (
        indexed.join(active.select("node").distinct(), "node", "left_semi").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), *[F.first(name).alias(name) for name in ("size", "bitmap", "wide")])
        .checkpoint()
    )

    # First compare every document with the few of its index entry that differ least from the rest.
    centres = active.groupBy("entry").agg(
        F.array_distinct(
            F.array(*[F.min_by(F.struct("node", "size", "rare", "combined", "position"),
                               F.struct("position", F.xxhash64("node", F.lit(i)))) for i in range(4)])
        ).alias("centres")
    ).select("entry", F.explode("centres").alias("centre")).select("entry", "centre.*")
    ordered = [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")]
    near_centres = (
        active.alias("x")
        .join(centres.alias("y"), meets & (F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent))
        .select(*ordered).distinct().checkpoint()
    )
    links = verified_pairs(_similar_pairs(near_centres, sets, percent), texts, words, percent).checkpoint()

    # Then every other pair that those links leave unconnected.
    labels = components(links)
    labelled = (
        active.join(labels, "node", "left").join(sets.select("node", "bitmap"), "node")
        .withColumn("component", F.coalesce("component", "node"))
    )
    rest = (
        labelled.alias("x")
        .join(labelled.alias("y"), meets & (F.col("x.node") < F.col("y.node"))
              & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent)
              & similar_bitmaps("x", "y", percent))
        .select(*ordered).distinct()
        .join(near_centres, ["a", "b"], "left_anti")
    )
    labels = components(links.union(verified_pairs(_similar_pairs(rest, sets, percent), texts, words, percent)))

    placed = indexed.select("doc_id", "size", "node").join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document of the corpus."""
    return link_near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
