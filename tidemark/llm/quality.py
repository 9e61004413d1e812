"""Quality rules for documents: per-text measures and lines shared across a host's documents.

A line that a good share of a host's texts carry is boilerplate: navigation, notices, footers. ``line_rules``
counts, for every normalised line, the distinct texts of its host and rejects documents of which too little is left
without the lines above the limit. ``clean_documents`` takes those lines out of every text but the first that
carries them. Exact copies of a text count once and share its fate, so copying a page never turns its own lines
into boilerplate.

Only line hashes are shuffled. The boilerplate lines are few, so a second pass over the texts looks them up in a
broadcast table; if there are more than ``MAX_TABLE_LINES``, they are joined to the texts instead.

Defined results: a NULL or empty text has no words and no lines, fails the base rules and is
never depleted. A NULL host is a host of its own. Repeated rows count as copies of one text.
An empty table gives an empty table. Columns other than the three named ones don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text_arrays import Slice, slices, value_hashes, window_hashes
from tidemark.session import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate when more texts of its host carry it than this percentage, and more than this number.
MAX_LINE_PERCENT = 5
MIN_LINE_TEXTS = 20
MIN_REMAINING_PERCENT = 20
MAX_TABLE_LINES = 1 << 20

_SYMBOLS = b"#*$%&|<>"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_boilerplate_words")


def _repeated_words(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Per row, the words inside 3-word windows that occur at least twice in the row."""
    windows = window_hashes(hashes, 3)
    if not len(windows):
        return np.zeros(n_rows, dtype=np.int64)
    inside = rows[2:] == rows[:-2]
    keys = windows ^ (rows[:-2].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    at = np.flatnonzero(inside)
    order = at[np.argsort(keys[at])]
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(ranked), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(hashes), dtype=bool)
    for shift in range(3):
        covered[order[twice] + shift] = True
    return np.bincount(rows[covered], minlength=n_rows)


def _lines(part: Slice) -> tuple[list[list[bytes]], np.ndarray, np.ndarray, np.ndarray]:
    """The lines of every row, and for all of them in a row the row, the words and the hash of the normalised line.

    Lines without a word have the hash 0.
    """
    raw = part.data.tobytes()
    lines = [raw[a:b].split(b"\n") for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist(), strict=True)]
    words = [line.lower().split() for row in lines for line in row]
    n_words = np.array([len(line) for line in words], dtype=np.int64)
    hashes = np.where(n_words > 0, value_hashes([b" ".join(line) for line in words]).view(np.int64), 0)
    return lines, np.repeat(np.arange(len(lines)), [len(row) for row in lines]), n_words, hashes


def _line_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        _, rows, n_words, hashes = _lines(part)
        rows, hashes = np.unique(np.stack([rows, hashes])[:, n_words > 0], axis=1)
        ends = np.cumsum(np.bincount(rows, minlength=part.rows.num_rows))
        found = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hashes))
        yield part.rows.drop_columns("text").append_column("lines", found)


def _judge(common: np.ndarray | None):
    """Measure every text and take its boilerplate lines out.

    ``common`` holds ``on_host``, ``line`` and ``first_text`` of boilerplate lines, in order; without it, the column
    ``boilerplate`` lists those of each text.
    """

    def boilerplate(part: Slice, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        if common is None:
            lists = part.rows.column("boilerplate").fill_null([]).to_pylist()
            return np.array([line in lists[row] for row, line in zip(rows.tolist(), hashes.tolist(), strict=True)], dtype=bool)
        wanted = np.zeros(len(rows), dtype=common.dtype)
        wanted["on_host"], wanted["line"] = part.rows.column("host_hash").to_numpy()[rows], hashes
        at = np.searchsorted(common[["on_host", "line"]], wanted[["on_host", "line"]])
        found = common[np.minimum(at, len(common) - 1)] if len(common) else wanted
        same = (found["on_host"] == wanted["on_host"]) & (found["line"] == hashes) & (hashes != 0) & (len(common) > 0)
        return same & (found["first_text"] != part.rows.column("copy_of").to_numpy()[rows])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            n_rows = part.rows.num_rows
            word_hashes, word_rows = part.word_hashes()
            repeated = _repeated_words(word_hashes, word_rows, n_rows)
            lines, rows, n_words, hashes = _lines(part)
            gone = boilerplate(part, rows, hashes)
            first = np.searchsorted(rows, np.arange(n_rows))
            texts = part.rows.column("text").to_pylist()
            chars, symbols, repeats = [], [], []
            for row, own in enumerate(lines):
                text = b"\n".join(own)
                chars.append(len(b"".join(text.split()).decode("utf-8", "replace")))
                symbols.append(len(text) - len(text.translate(None, _SYMBOLS)))
                full = [line for line in own if line and not line.isspace()]
                repeats.append(len(full) - len(set(full)))
            for row in np.unique(rows[gone]).tolist():
                left = zip(lines[row], gone[first[row] : first[row] + len(lines[row])].tolist(), strict=True)
                texts[row] = b"\n".join(line for line, out in left if not out).decode()
            measures = (np.bincount(word_rows, minlength=n_rows), chars, symbols, repeats, repeated,
                        np.bincount(rows[gone], n_words[gone], minlength=n_rows).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("others"), pa.array(texts, pa.string()), *(pa.array(x, pa.int64()) for x in measures)],
                ["others", "text", *_MEASURES],
            )

    return judge


def _common_lines(identified: DataFrame, max_line_percent: int, min_line_texts: int) -> tuple[DataFrame, DataFrame]:
    """The lines of every text, and the boilerplate lines with the text that carried each first."""
    texts = identified.select("doc_id", "host_hash", "copy_of", "text").mapInArrow(
        _line_lists, "doc_id long, host_hash long, copy_of long, lines array<long>"
    ).checkpoint()
    size = texts.groupBy("host_hash", "copy_of").agg(F.lit(1)).groupBy("host_hash").agg(F.count(F.lit(1)).alias("host_texts"))
    lines = texts.select("doc_id", "host_hash", "copy_of", F.explode("lines").alias("line"))
    common = (
        lines.groupBy("host_hash", "line", "copy_of").agg(F.min("doc_id").alias("doc_id"))
        .groupBy("host_hash", "line")
        .agg(F.count(F.lit(1)).alias("texts"), F.min_by("copy_of", F.struct(F.col("doc_id").isNull(), "doc_id", "copy_of")).alias("first_text"))
        .where(F.col("texts") > min_line_texts)
        .join(size, "host_hash").where(100 * F.col("texts") > max_line_percent * F.col("host_texts"))
        .select(F.col("host_hash").alias("on_host"), "line", "first_text")
    )
    return lines, common.checkpoint()


def _cleaned(
    docs: DataFrame, host: str, max_line_percent: int, min_line_texts: int, min_remaining_percent: int
) -> DataFrame:
    """``text`` without boilerplate lines, the other columns in ``others``, and the columns of ``line_rules``."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.col("text").cast("string")
    identified = docs.select(
        F.struct(*[name for name in docs.columns if name != "text"]).alias("others"),
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col(host).cast("string")).alias("host_hash"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("copy_of"), text.alias("text"),
    )
    lines, common = _common_lines(identified, max_line_percent, min_line_texts)
    table = None
    if common.count() <= MAX_TABLE_LINES:
        rows = common.orderBy("on_host", "line").toArrow()
        table = np.zeros(len(rows), dtype=[(name, np.int64) for name in rows.column_names])
        for name in rows.column_names:
            table[name] = rows[name].to_numpy()
    else:
        own = (F.col("host_hash") == F.col("on_host")) & (lines["line"] == common["line"]) & (F.col("copy_of") != F.col("first_text"))
        listed = lines.join(common, own).groupBy("host_hash", "copy_of").agg(F.collect_set(lines["line"]).alias("boilerplate"))
        identified = identified.join(listed, ["host_hash", "copy_of"], "left")
    schema = T.StructType([identified.schema["others"], T.StructField("text", T.StringType())])
    for name in _MEASURES:
        schema.add(name, T.LongType())
    judged = identified.drop("doc_id").mapInArrow(_judge(table), schema)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    depleted = (F.col("n_boilerplate_words") > 0) & (
        100 * (F.col("n_words") - F.col("n_boilerplate_words")) < min_remaining_percent * F.col("n_words")
    )
    return judged.withColumns({"base_failed": base_failed, "kept": ~base_failed & ~depleted})


def _verdict() -> list[Column | str]:
    return [F.col("others.doc_id").cast("long").alias("doc_id"), *_MEASURES[:-1], "base_failed", "kept", _MEASURES[-1]]


def line_rules(
    docs: DataFrame,
    host: str = "source",
    max_line_percent: int = MAX_LINE_PERCENT,
    min_line_texts: int = MIN_LINE_TEXTS,
    min_remaining_percent: int = MIN_REMAINING_PERCENT,
) -> DataFrame:
    """Measure every document and judge it by the base rules and by its boilerplate.

    Returns one row per input row: the measures, ``base_failed``, ``n_boilerplate_words`` (words in lines that more
    than ``max_line_percent`` of the host's texts and more than ``min_line_texts`` carry, unless this text was their
    first) and ``kept``: false if a base rule fails or less than ``min_remaining_percent`` of the words remain.
    """
    return _cleaned(docs, host, max_line_percent, min_line_texts, min_remaining_percent).select(*_verdict())


def clean_documents(
    docs: DataFrame,
    host: str = "source",
    max_line_percent: int = MAX_LINE_PERCENT,
    min_line_texts: int = MIN_LINE_TEXTS,
    min_remaining_percent: int = MIN_REMAINING_PERCENT,
) -> DataFrame:
    """The rows of ``docs`` that ``line_rules`` keeps, with their boilerplate lines taken out of ``text``.

    All columns stay; a column ``n_chars`` is counted anew.
    """
    kept = _cleaned(docs, host, max_line_percent, min_line_texts, min_remaining_percent).where("kept")
    columns = {name: F.col("others")[name] for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[column.alias(name) for name, column in columns.items()])


def quality_report(docs: DataFrame) -> DataFrame:
    """The columns of ``line_rules`` and ``clean_sha256``, the digest of the text without boilerplate lines."""
    cleaned = _cleaned(docs, "source", MAX_LINE_PERCENT, MIN_LINE_TEXTS, MIN_REMAINING_PERCENT)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return cleaned.select(*_verdict(), F.sha2(text, 256).alias("clean_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures, the verdict and the digest of the cleaned text of every document of the corpus."""
    return quality_report(spark.read.parquet(f"{root}/documents.parquet"))
