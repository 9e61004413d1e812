"""Remove passages that repeat earlier text, found with suffix arrays.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document of
smaller ``doc_id``, or earlier in the same one. One suffix array over a whole corpus fits no
machine, so equal strings are first brought together:

1. Every string of ``LENGTH`` bytes names one landmark in it, the ``GRAM`` bytes with the smallest
   hash. Equal strings name the same landmark at the same place. Landmarks lie some 30 bytes apart,
   and only those that occur twice or more matter.
2. A landmark whose whole surroundings (all strings that can name it) occurred before is removed
   with them: copies are settled by counting.
3. The other surroundings are cut out and brought together by what stands left and right of the
   landmark. A suffix array over the pieces, in blocks of eight bytes counted from the landmark,
   puts strings with the same blocks side by side; their ragged ends are compared exactly.
4. A landmark with more than ``MAX_PLACES`` different surroundings would fill the memory with one
   array. Its strings are hashed one by one and sorted, which spills to disk.

Defined results: a NULL text is empty. Rows that repeat a ``doc_id`` with its text share one
result. Rows without ``doc_id`` are left whole and are nobody's source. Strings never cross
documents. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.suffixes import suffix_array
from tidemark.llm.text_arrays import Slice, slices, span_hashes

LENGTH = 100
GRAM = 36
_SLACK = LENGTH - GRAM
_BLOCK = 8
_CORE_BLOCKS = (LENGTH - _BLOCK + 1) // _BLOCK
_SYMBOLS_AT_ONCE = 1 << 17
MAX_PLACES = 1 << 16


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    n = len(values)
    filled = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max, dtype=np.uint64)
    filled[:n] = values
    rows = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _landmarks(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte position, row and hash of the landmarks of all long strings in a slice."""
    n = len(part.data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n - GRAM + 1)
    hashes = span_hashes(part.hash_sums(), at, at + GRAM)
    bits = np.uint64(max(21, int(n).bit_length()))
    smallest = _window_minima((hashes >> bits << bits) | at.astype(np.uint64), _SLACK + 1)
    ends = np.repeat(part.offsets[1:], np.diff(part.offsets))
    inside = np.arange(len(smallest)) + LENGTH <= ends[: len(smallest)]
    named = (smallest[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    named = np.unique(named[np.diff(named, prepend=-1) != 0])
    return named, np.searchsorted(part.offsets, named, side="right") - 1, hashes[named]


def _find_landmarks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        at, rows, hashes = _landmarks(part)
        left = np.maximum(part.offsets[rows], at - _SLACK)
        right = np.minimum(part.offsets[rows + 1], at + LENGTH)
        around = span_hashes(part.hash_sums(), left, right)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hashes.view(np.int64)),
                pa.array(around.view(np.int64)),
                part.rows.column("doc_id").take(pa.array(rows)),
                pa.array(at - part.offsets[rows], pa.int32()),
            ],
            ["landmark", "around", "doc_id", "at"],
        )


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per landmark up to two pieces: the strings reaching at least half the slack left, and right.

    Landmarks in ``crowded`` give a row without a piece for each of their strings instead.
    """
    half = _SLACK // 2
    for batch in batches:
        batch = batch.select(["doc_id", "text", "landmarks", "crowded"])
        yield from _hash_strings(batch)
        keys, docs, starts, marks, pieces = [], [], [], [], []
        for row in batch.to_pylist():
            text = row["text"].encode()
            for at in row["landmarks"]:
                if at >= half:
                    start = max(0, at - _SLACK)
                    keys.append(text[at - half : at + GRAM])
                    docs.append(row["doc_id"]), starts.append(start), marks.append(at - start)
                    pieces.append(text[start : at + GRAM + half])
                if at + GRAM + half <= len(text):
                    start = max(0, at - half)
                    keys.append(text[at : at + GRAM + half])
                    docs.append(row["doc_id"]), starts.append(start), marks.append(at - start)
                    pieces.append(text[start : at + LENGTH])
        if keys:
            data = np.frombuffer(b"".join(keys), dtype=np.uint8)
            offsets = np.arange(len(keys) + 1) * (half + GRAM)
            hashes = span_hashes(Slice(None, data, offsets).hash_sums(), offsets[:-1], offsets[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(docs, pa.int64()), pa.array(starts, pa.int32()),
                 pa.array(marks, pa.int32()), pa.array(pieces, pa.binary())],
                ["key", "doc_id", "start", "mark", "piece"],
            )


def _hash_strings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Hash and place of every long string around the landmarks in ``crowded``."""
    batch = batch.filter(pc.greater(pc.list_value_length(batch.column("crowded")), 0))
    for part in slices(iter([batch]), "text"):
        marks = part.rows.column("crowded")
        rows = np.repeat(np.arange(part.rows.num_rows), pc.list_value_length(marks).to_numpy())
        at = part.offsets[rows] + marks.flatten().to_numpy()
        begin = (at[:, None] + np.arange(-_SLACK, 1)).ravel()
        rows = np.repeat(rows, _SLACK + 1)
        whole = (begin >= part.offsets[rows]) & (begin + LENGTH <= part.offsets[rows + 1])
        # Strings between two landmarks can belong to both.
        begin, first = np.unique(begin[whole], return_index=True)
        rows = rows[whole][first]
        n = len(begin)
        yield pa.RecordBatch.from_arrays(
            [pa.array(span_hashes(part.hash_sums(), begin, begin + LENGTH).view(np.int64)),
             part.rows.column("doc_id").take(pa.array(rows)), pa.array(begin - part.offsets[rows], pa.int32()),
             pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
            ["key", "doc_id", "start", "mark", "piece"],
        )


def repeated_in_pieces(docs: np.ndarray, starts: np.ndarray, marks: np.ndarray, pieces: list[bytes]) -> tuple:
    """Documents and byte ranges of the long strings that also start earlier in another piece."""
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    offsets = np.zeros(len(pieces) + 1, dtype=np.int64)
    np.cumsum([len(piece) for piece in pieces], out=offsets[1:])
    first = offsets[:-1] + marks % _BLOCK
    blocks = (offsets[1:] - first) // _BLOCK
    # One separator after the blocks of every piece; all separators are smaller than any block.
    piece_of = np.repeat(np.arange(len(pieces)), blocks + 1)
    number = np.arange(len(piece_of)) - np.repeat(np.cumsum(blocks + 1) - blocks - 1, blocks + 1)
    is_block = number < blocks[piece_of]
    at = first[piece_of] + number * _BLOCK
    values = data[at[is_block][:, None] + np.arange(_BLOCK)].view(">u8").ravel()
    symbols = np.ones(len(at) + 1, dtype=np.int64)
    symbols[-1] = 0
    symbols[:-1][is_block] = np.unique(values, return_inverse=True)[1] + 2

    order = suffix_array(symbols)
    order = order[order < len(at)]
    order = order[number[order] + _CORE_BLOCKS <= blocks[piece_of[order]]]
    alike = np.ones(max(0, len(order) - 1), dtype=bool)
    for shift in range(_CORE_BLOCKS):
        alike &= symbols[order[1:] + shift] == symbols[order[:-1] + shift]
    group = np.concatenate([[0], np.cumsum(~alike)])[: len(order)]
    several = np.bincount(group, minlength=1)[group] > 1 if len(order) else np.zeros(0, dtype=bool)
    order, group = order[several], group[several]

    begin = (at[order][:, None] - np.arange(_BLOCK)).ravel()
    group, owner = np.repeat(group, _BLOCK), np.repeat(piece_of[order], _BLOCK)
    whole = (begin >= offsets[owner]) & (begin + LENGTH <= offsets[owner + 1])
    begin, group, owner = begin[whole], group[whole], owner[whole]
    strings = span_hashes(Slice(None, data, offsets).hash_sums(), begin, begin + LENGTH)
    document, position = docs[owner], starts[owner] + begin - offsets[owner]
    ranked = np.lexsort((position, document, strings, group))
    strings, group, document, position = strings[ranked], group[ranked], document[ranked], position[ranked]
    head = np.ones(len(ranked), dtype=bool)
    head[1:] = (strings[1:] != strings[:-1]) | (group[1:] != group[:-1])
    source = np.maximum.accumulate(np.where(head, np.arange(len(ranked)), 0))
    later = (document != document[source]) | (position != position[source])
    document, position = document[later], position[later]
    # Neighbouring starts make one range.
    ranked = np.lexsort((position, document))
    document, position = document[ranked], position[ranked]
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = (document[1:] != document[:-1]) | (position[1:] > position[:-1] + 1)
    last = np.append(np.flatnonzero(new)[1:], len(ranked)) - 1 if len(ranked) else np.zeros(0, dtype=np.int64)
    return document[new], position[new], position[last] + LENGTH


def _repeated_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays over pieces sorted by key; pieces of one key always meet in one array.

    Rows without a piece are strings. The first of a key is the source of the others, so only it is remembered.
    """
    waiting: list[pa.RecordBatch] = []
    symbols = 0
    source = np.zeros((3, 0), dtype=np.int64)

    def later_strings(rows: pa.RecordBatch) -> pa.RecordBatch:
        nonlocal source
        table = np.stack([rows.column(name).to_numpy().astype(np.int64) for name in ("key", "doc_id", "start")])
        table = np.concatenate([source, table], axis=1)
        head = np.ones(table.shape[1], dtype=bool)
        head[1:] = table[0, 1:] != table[0, :-1]
        sources = table[:, np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
        source = sources[:, -1:]
        _, document, start = table[:, (table != sources).any(axis=0)]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (document, start, start + LENGTH)], ["doc_id", "start", "end"]
        )

    def ranges(rows: pa.Table) -> pa.RecordBatch:
        keys = rows["key"].to_numpy()
        same = keys[1:] == keys[:-1]
        several = np.zeros(len(keys), dtype=bool)
        several[1:] |= same
        several[:-1] |= same
        rows = rows.filter(pa.array(several))
        found = (np.zeros(0, np.int64),) * 3
        if len(rows):
            found = repeated_in_pieces(
                rows["doc_id"].to_numpy(), rows["start"].to_numpy().astype(np.int64),
                rows["mark"].to_numpy().astype(np.int64), rows["piece"].to_pylist()
            )
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["doc_id", "start", "end"])

    for batch in batches:
        is_string = pc.is_null(batch.column("piece"))
        strings, batch = batch.filter(is_string), batch.filter(pc.invert(is_string))
        if strings.num_rows:
            yield later_strings(strings)
        if not batch.num_rows:
            continue
        waiting.append(batch)
        symbols += batch.num_rows * (LENGTH + GRAM) // _BLOCK
        if symbols >= _SYMBOLS_AT_ONCE:
            rows = pa.Table.from_batches(waiting)
            keys = rows["key"].to_numpy()
            open_key = int(np.searchsorted(keys, keys[-1]))
            if open_key:
                yield ranges(rows.slice(0, open_key))
                waiting = rows.slice(open_key).to_batches()
                symbols = sum(x.num_rows for x in waiting) * (LENGTH + GRAM) // _BLOCK
    if waiting:
        yield ranges(pa.Table.from_batches(waiting))


def _removed(ranges: list[dict], size: int) -> list[tuple[int, int]]:
    """The ranges of one text, merged where they touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((max(0, x["start"]), min(size, x["end"])) for x in ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _join_by_document(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with the columns of ``found``, which has no row without ``doc_id``.

    Whole rows are joined null-safely, so no join filters or narrows ``docs`` before its shuffle. All joins of a job
    then read the same shuffled texts, which are written once.
    """
    found = found.withColumnRenamed("doc_id", "_of_doc")
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_of_doc")), how).drop("_of_doc")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``ranges`` (array of ``start``, ``end`` in bytes) of text that repeats earlier text.

    Ranges may overlap and reach past the ends of the text. Other columns of ``docs`` have no effect.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    places = Window.partitionBy("landmark", "around").orderBy("doc_id", "at")
    everywhere = Window.partitionBy("landmark")
    found = (
        texts.mapInArrow(_find_landmarks, "landmark long, around long, doc_id long, at int")
        .repartition("landmark")  # serves both windows
        .withColumn("seen", F.rank().over(places))
        .select("doc_id", "at", "seen", F.min("around").over(everywhere).alias("low"),
                F.max("around").over(everywhere).alias("high"),
                F.sum((F.col("seen") == 1).cast("long")).over(everywhere).alias("places"))
        .where("seen > 1 or low != high")
        .select("doc_id", "at", (F.col("seen") > 1).alias("copied"), (F.col("places") > MAX_PLACES).alias("crowded"))
        .checkpoint()
    )
    open_places = found.where("not copied").groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("at"))).alias("landmarks"),
        F.collect_set(F.when(F.col("crowded"), F.col("at"))).alias("crowded"),
    )
    pieces = _join_by_document(docs, open_places, "inner").mapInArrow(
        _cut_surroundings, "key long, doc_id long, start int, mark int, piece binary"
    )
    compared = (
        pieces.repartition("key").sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(_repeated_ranges, "doc_id long, start long, end long")
    )
    copied = found.where("copied").select(
        "doc_id", (F.col("at") - _SLACK).cast("long").alias("start"), (F.col("at") + LENGTH).cast("long").alias("end")
    )
    return copied.union(compared).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def _with_ranges(docs: DataFrame) -> DataFrame:
    """``docs`` with the ranges of each row in ``_repeated``."""
    found = repeated_ranges(
        docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    )
    return _join_by_document(docs, found.withColumnRenamed("ranges", "_repeated"), "left")


def _kept_bytes(text: str | None, ranges: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, the size of the whole and the number of removed spans."""
    raw = (text or "").encode()
    cut = _removed(ranges or [], len(raw))
    edges = [0, *(edge for span in cut for edge in span), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), len(raw), len(cut)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` with repeated passages taken out of ``text``.

    A letter that a passage cuts in two goes with it. A column ``n_chars`` is counted anew.
    """

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([
            text if found is None or not len(found) else _kept_bytes(text, list(found))[0].decode("utf-8", "ignore")
            for text, found in zip(texts, ranges, strict=True)
        ], dtype=object)

    shortened = _with_ranges(docs).withColumn("text", shorten("text", "_repeated")).drop("_repeated")
    if "n_chars" in docs.columns:
        shortened = shortened.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shortened.select(*docs.columns)


def removal_report(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the remaining bytes."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("_repeated").to_pylist(), strict=True):
                kept, size, spans = _kept_bytes(text, ranges)
                rows.append((size, size - len(kept), spans, sha256(kept).hexdigest()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _with_ranges(plain).select("doc_id", "text", "_repeated").mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document of the corpus repeats earlier text, and the digest of the rest."""
    return removal_report(spark.read.parquet(f"{root}/documents.parquet"))
