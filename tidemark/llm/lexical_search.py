"""Ranked lexical search without an index: every document is scanned once for the terms of all items.

The terms of a block of items form one Aho-Corasick automaton, which is broadcast. Each term stands in it
between guards, and so do the words of a text, so only whole terms match. One scan counts how many documents
hold each term; a second one counts the terms of each document again, maps them to the items that hold them
and keeps every item's best documents of a task. Nothing is stored per document, and a block's size doesn't
depend on the documents. More items than fit one block take another pair of scans.

Defined results: a NULL or empty text has no terms and is never found. Rows that repeat a document count as
documents of their own, each with its own rank. A document without ``doc_id`` counts in the statistics but
can't be returned. Rows with the same ``item_id`` are one item with the terms of all; an item without terms has no
results. Empty tables give an empty table. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import slices

BEST = 50
# Terms of items, repeats between items counted, that one automaton holds at most (a larger item has one to
# itself). It bounds what a document can contribute to, and with it the memory of a task.
BLOCK_TERMS = 1 << 14
_SLICE_BYTES = 1 << 18
# Rows that a task gathers before it drops those that can't be among an item's best.
_POOL_ROWS = 1 << 17

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Bytes of terms in lower case, every other byte as the guard.
_GUARDED = bytes(
    ord(chr(code).lower()) if chr(code).isalnum() else 0x20 for code in range(0x80)
) + bytes(range(0x80, 0x100))
_STARTS = bytes(0x20 if code == 0x20 else 0x61 for code in _GUARDED)


class TermCounter:
    """Counts the terms of a block of items in texts. Texts are read byte by byte, as Latin-1 characters."""

    def __init__(self, terms: list[str]):
        self.automaton = ahocorasick.Automaton()
        for number, term in enumerate(terms):
            self.automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
        self.automaton.make_automaton()

    def count(self, text: bytes) -> tuple[int, Counter]:
        """The number of all terms in ``text`` and how often each term of the block occurs."""
        n = (b" " + text.translate(_STARTS)).count(b" a")
        guarded = f" {text.translate(_GUARDED).decode('latin-1')} "
        return n, Counter(map(itemgetter(1), self.automaton.iter(guarded)))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for part in slices(batches, "text", limit=_SLICE_BYTES):
        raw = part.data.tobytes()
        yield part.rows, [raw[a:b] for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist(), strict=True)]


def _item_blocks(items: DataFrame, block_terms: int) -> Iterator[list]:
    """The items with their terms, as lists of at most ``block_terms`` terms in all."""
    terms = F.array_distinct(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_TERM), F.lit(0)))
    rows = (
        items.select("item_id", F.explode(terms).alias("term")).distinct()
        .groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
    )
    block, size = [], 0
    for row in rows.toLocalIterator():
        if block and size + len(row.terms) > block_terms:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.terms)
    if block:
        yield block


def _statistics(docs: DataFrame, counter, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each term of the block."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms + 2, dtype=np.int64)
        for _, texts in _texts(batches):
            for text in texts:
                n, found = counter.value.count(text)
                totals[list(found)] += 1
                totals[n_terms:] += (n > 0, n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_terms + 2)), pa.array(totals)], ["at", "n"])

    out = np.zeros(n_terms + 2, dtype=np.int64)
    for row in docs.select("text").mapInArrow(tally, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        out[row["at"]] = row["n"]
    return int(out[-2]), int(out[-1]), out[:-2]


def _best_rows(item: np.ndarray, doc: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """Which rows are among the ``best`` of their item: higher scores first, then smaller documents."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order], side="left")
    return order[np.arange(len(order)) - first < best]


def _ranked_block(docs: DataFrame, block: list, best: int) -> DataFrame:
    """``item`` (place in the block), ``doc_id`` and ``score`` of each task's best documents per item."""
    terms = sorted({term for row in block for term in row.terms})
    number = {term: at for at, term in enumerate(terms)}
    holders: list[list[int]] = [[] for _ in terms]
    for item, row in enumerate(block):
        for term in row.terms:
            holders[number[term]].append(item)
    counter = docs.sparkSession.sparkContext.broadcast(TermCounter(terms))
    n_docs, n_all, held_by = _statistics(docs, counter, len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held_by.tolist()], np.int64)
    n_holders = np.array([len(held) for held in holders])
    all_holders = np.array([item for held in holders for item in held])
    first_holder = np.cumsum(n_holders) - n_holders
    tables = docs.sparkSession.sparkContext.broadcast((weights, n_holders, all_holders, first_holder))
    n_items = len(block)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, n_holders, all_holders, first_holder = tables.value
        pool = [np.zeros(0, np.int64)] * 3
        least = np.ones(n_items, dtype=np.int64)
        for rows, texts in _texts(batches):
            named = rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            ids = rows.column("doc_id").fill_null(0).to_numpy()
            at, found, tf, m = [], [], [], []
            for row in np.flatnonzero(named).tolist():
                n, counts = counter.value.count(texts[row])
                if counts:
                    at += [row] * len(counts)
                    found += counts.keys()
                    tf += counts.values()
                    m += [50 + 50 * n * n_docs // n_all] * len(counts)
            if not at:
                continue
            found, tf, m = (np.array(x, dtype=np.int64) for x in (found, tf, m))
            part = weights[found] * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            # Each count goes to every item that holds its term.
            copies = n_holders[found]
            place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            items = all_holders[np.repeat(first_holder[found], copies) + place]
            scores = np.zeros((len(texts), n_items), dtype=np.int64)
            np.add.at(scores, (np.repeat(np.array(at), copies), items), np.repeat(part, copies))
            doc, item = np.nonzero(scores >= least)
            pool = [np.concatenate(pair) for pair in zip(pool, (item, ids[doc], scores[doc, item]), strict=True)]
            if len(pool[0]) > _POOL_ROWS:
                kept = _best_rows(*pool, best)
                pool = [column[kept] for column in pool]
                full = np.bincount(pool[0], minlength=n_items) == best
                lowest = np.full(n_items, np.iinfo(np.int64).max)
                np.minimum.at(lowest, pool[0], pool[2])
                least = np.where(full, lowest, 1)
        kept = _best_rows(*pool, best)
        yield pa.RecordBatch.from_arrays([pa.array(column[kept]) for column in pool], ["item", "doc_id", "score"])

    return docs.mapInArrow(score, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, best: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``best`` documents of every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A document scores the sum, over the item's terms it holds, of the term's weight, which falls with the
    documents that hold it, times a saturating function of how often it occurs and how long the document is.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {id_type}, block int, item long, doc_id long, score long")
    for number, block in enumerate(_item_blocks(items, block_terms)):
        names = spark.createDataFrame([(row.item_id, at) for at, row in enumerate(block)], f"item_id {id_type}, item long")
        ranked = _ranked_block(texts, block, best).join(F.broadcast(names), "item")
        found = found.unionByName(ranked.withColumn("block", F.lit(number)))
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        .select("item_id", "rank", "doc_id", "score")
    )


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the corpus that come closest to each benchmark item by the words they share."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
