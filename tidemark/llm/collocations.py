"""Phrases whose words stand together more often than chance, from a weighted de Bruijn graph of word runs.

Pieces of text between punctuation marks are walks through a graph: its nodes are neighbouring words, its edges
are runs of three. Only edges are counted over the corpus. A pair occurs as often as edges leave its node, plus
the times it ends a piece; a word likewise from its pairs. Stretches of the graph without a fork are then compacted,
which gives the whole fixed expression that a phrase belongs to.

Each phrase is scored by its weakest cut: how often its two parts occur together, squared, against how often
they occur at all. A pair that mostly occurs inside one longer phrase is left to that phrase.

Defined results: a NULL or empty text has no phrases, a NULL language is ``und``. Repeated rows are counted each
time. An empty table gives an empty table. Columns other than ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import Slice, mix, slices, span_hashes, value_hashes
from tidemark.session import ensure_checkpoint_dir

MIN_COUNT = 10
# A pair is left out when a longer phrase holds this percentage of its occurrences.
ABSORBED_PERCENT = 50
BEST = 2000
LONGEST = 3
# Larger slices than elsewhere, as runs are counted within them before they are shuffled.
SLICE_BYTES = 1 << 20
# Share of the texts that shows which pairs start very many runs.
SAMPLE_SHARE = 0.01
# Runs that one task counts. Their table then fits in memory and needs no disk beside the shuffle.
RUNS_PER_TASK = 1 << 20

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_PARTS = 64


def _runs(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text with single spaces, and for the run that starts at each word its start, end, length and row."""
    starts, ends, rows = part.words(_GAP)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[part.data])])
    joined = (rows[1:] == rows[:-1]) & (breaks[ends[:-1]] == breaks[starts[1:]])
    lengths = ends - starts
    new_ends = np.cumsum(lengths + 1) - 1
    text = np.full(int((lengths + 1).sum()), 0x20, dtype=np.uint8)
    inside = np.ones(len(text), dtype=bool)
    inside[new_ends] = False
    text[inside] = part.data[~_GAP[part.data]]
    words = np.ones(len(starts), dtype=np.int64)
    follows = joined
    for _ in range(LONGEST - 1):
        words[: len(follows)] += follows
        follows = follows[:-1] & joined[len(joined) - len(follows) + 1 :]
    last = np.arange(len(starts)) + words - 1
    return text, new_ends - lengths, new_ends[last] if len(last) else last, words, rows


def _first_letters(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The second and the first eight bytes from each start, as numbers that sort like the text."""
    letters = text[np.minimum(starts[:, None] + np.arange(16), len(text) - 1)].view(">u8").astype(np.uint64)
    return letters[:, 1], letters[:, 0]


def _packed(n: np.ndarray, words: np.ndarray | int, alone: np.ndarray | bool) -> np.ndarray:
    """A run's count, its number of words and whether it is counted alone, in one number to keep shuffled rows short."""
    return np.asarray(n, dtype=np.int64) << 3 | np.asarray(words, dtype=np.int64) << 1 | np.asarray(alone, dtype=np.int64)


def _edges(crowded: np.ndarray):
    """Count, per slice, the run that starts at each word: up to three words, or to the end of its piece.

    A run whose first two words are in ``crowded`` is counted ``alone``, and the pair by a row of its own.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (piece for part in slices(batches, "text", lower=True, limit=SLICE_BYTES) for piece in part.pieces(_BREAK)):
            text, starts, ends, words, rows = _runs(part)
            if not len(starts):
                continue
            langs = part.rows.column("lang").dictionary_encode()
            codes = langs.indices.to_numpy()[rows].astype(np.uint64)
            sums = Slice(None, text, np.zeros(0)).hash_sums()
            keys = mix(span_hashes(sums, starts, ends) + codes)
            _, first, counts = np.unique(keys, return_index=True, return_counts=True)
            third = starts[np.minimum(first + 2, len(starts) - 1)]
            pair_ends = np.where(words[first] == LONGEST, third - 1, ends[first])
            pairs = span_hashes(sums, starts[first], pair_ends)
            # Runs of one length that begin alike stand together, which packs the shuffle tighter.
            order = np.lexsort((*_first_letters(text, starts[first]), ends[first] - starts[first]))
            first, counts, pairs, pair_ends = first[order], counts[order], pairs[order], pair_ends[order]
            alone = (words[first] == LONGEST) & np.isin(pairs, crowded)
            _, example, group = np.unique(mix(pairs + codes[first])[alone], return_index=True, return_inverse=True)
            example = np.flatnonzero(alone)[example]
            begin = np.concatenate([starts[first], starts[first[example]]])
            sizes = np.concatenate([ends[first], pair_ends[example]]) - begin
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            chosen = text[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], sizes)]
            n_pairs = len(example)
            pair_counts = np.bincount(group, counts[alone], minlength=n_pairs).astype(np.int64)
            codes = np.concatenate([_packed(counts, words[first], alone), _packed(pair_counts, 2, False)])
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(langs.indices.take(pa.array(np.concatenate([rows[first], rows[first[example]]])))),
                    pa.StringArray.from_buffers(len(begin), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chosen)),
                    pa.array(codes),
                ],
                ["lang", "phrase", "packed"],
            )

    return count


_RUNS = "lang string, phrase string, packed long"
_ALONE = "packed & 1 = 1"
_WORDS = "cast(shiftright(packed, 1) & 3 as int)"
_N = "shiftright(packed, 3)"


def crowded_pairs(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the pairs that start more than a thousandth of the runs in a sample, and about how many runs all texts have.

    Both only decide how runs are spread over tasks, never a result.
    """
    runs = texts.sample(SAMPLE_SHARE, seed=0).mapInArrow(_edges(np.zeros(0, np.uint64)), _RUNS)
    counts = runs.rollup(_first_words(2).alias("pair")).agg(F.sum(F.expr(_N)).alias("n"))
    # The row without a pair counts all runs; fewer than a thousand pairs can start more than a thousandth of them.
    most = counts.orderBy(F.desc("n")).limit(1001).collect()
    total = max((row.n for row in most), default=0)
    crowded = [row.pair.encode() for row in most if row.pair is not None and 1000 * row.n > total]
    return value_hashes(crowded), int(total / SAMPLE_SHARE) if total else 0


def _first_words(words: int) -> Column:
    return F.substring_index("phrase", " ", words)


def _last_words(words: int) -> Column:
    return F.substring_index("phrase", " ", -words)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, words, phrase, n``: all words, and the phrases of two or three that occur ``min_count`` times."""
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")
    )
    # All runs that leave a node meet in one task, which counts the edges and the node in one shuffle.
    home = F.when(F.expr(_ALONE), F.col("phrase")).otherwise(_first_words(2))
    crowded, runs = crowded_pairs(texts)
    tasks = max(runs // RUNS_PER_TASK + 1, docs.sparkSession.sparkContext.defaultParallelism)
    edges = (
        texts.mapInArrow(_edges(crowded), _RUNS).repartition(tasks, "lang", home)
        .groupBy("lang", home.alias("home"), F.expr(_WORDS).alias("words"), "phrase", F.expr(_ALONE).alias("alone"))
        .agg(F.sum(F.expr(_N)).alias("n"))
    )
    frequent = (F.col("words") == LONGEST) & (F.col("n") >= min_count)
    nodes = edges.groupBy("lang", "home").agg(
        F.coalesce(F.sum(F.when(~F.col("alone"), F.col("n"))), F.lit(0)).alias("n"),
        F.collect_list(F.when(frequent, F.struct("words", "phrase", "n"))).alias("edges"),
    )
    pair = F.struct(F.lit(2).alias("words"), F.col("home").alias("phrase"), F.col("n").alias("n"))
    word = F.struct(F.lit(1).alias("words"), F.substring_index("home", " ", 1).alias("phrase"), F.col("n").alias("n"))
    is_pair = F.contains("home", F.lit(" ")) & (F.col("n") >= min_count)
    return (
        nodes.select("lang", F.inline(F.concat("edges", F.when(is_pair, F.array(pair, word)).otherwise(F.array(word)))))
        .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where("n > 0")
        .checkpoint()
    )


def fixed_expressions(edges: DataFrame) -> DataFrame:
    """``lang, phrase, expression`` of edges on a stretch of several edges without a fork.

    Every edge looks twice as far ahead in each round, so the rounds grow with the logarithm of the longest stretch.
    Edges of a closed ring have no last one and are left out.
    """
    leaving = edges.groupBy("lang", _first_words(LONGEST - 1).alias("node")).agg(
        F.count(F.lit(1)).alias("leaving"), F.min("phrase").alias("next")
    )
    entering = edges.groupBy("lang", _last_words(LONGEST - 1).alias("node")).agg(
        F.count(F.lit(1)).alias("entering"), F.min("phrase").alias("phrase")
    )
    walk = (
        leaving.join(entering, ["lang", "node"]).where("leaving = 1 and entering = 1")
        .select("lang", "phrase", F.col("next").alias("end"), F.lit(1).cast("long").alias("steps")).checkpoint()
    )
    before, arrived = -1, 0
    while arrived > before:
        ahead = walk.select("lang", F.col("phrase").alias("end"), F.col("end").alias("further"), F.col("steps").alias("more"))
        walk = (
            walk.join(ahead, ["lang", "end"], "left")
            .select("lang", "phrase", F.coalesce("further", "end").alias("end"),
                    (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("more").isNull().alias("arrived"))
            .checkpoint()
        )
        before, arrived = arrived, walk.where("arrived").count()
    runs = walk.where("arrived").groupBy("lang", "end").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("steps")).alias("at"), "phrase"))).alias("run")
    ).select("lang", F.concat(F.transform("run", lambda edge: edge["phrase"]), F.array("end")).alias("run"))
    added = F.transform(F.slice("run", 2, F.size("run")), lambda phrase: F.substring_index(phrase, " ", -1))
    return runs.select("lang", F.explode("run").alias("phrase"), F.concat_ws(" ", F.col("run")[0], added).alias("expression"))


def _scored(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: ``score``, and ``l`` and ``r``, the counts of the two parts."""
    cuts = F.sequence(F.lit(1), F.col("words") - 1)
    parts = phrases.select("lang", "words", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("k")).withColumns({
        "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")
    })
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Products of three counts pass 64 bits.
    score = F.expr("1000000BD * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div "
                   "(cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return parts.groupBy("lang", "words", "phrase", "a").agg(lowest).select("lang", "words", "phrase", "a", "cut.*")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, absorbed_percent: int = ABSORBED_PERCENT, best: int = BEST
) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score, expression``.

    ``a`` counts the phrase, ``l`` and ``r`` the parts of its weakest cut, ``n`` all words of the language.
    ``expression`` is the fixed wording around a phrase of three words, or the phrase itself.
    """
    counts = phrase_counts(docs, min_count)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = counts.where(F.col("n") >= min_count)
    phrases = frequent.where("words > 1")
    inner = phrases.where("words > 2").select("lang", F.col("n").alias("longer"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    absorbed = 100 * F.coalesce("longer", F.lit(0)) >= absorbed_percent * F.col("n")
    own = phrases.join(inner, ["lang", "phrase"], "left").where(~absorbed)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language can hold most phrases: rank parts of it first, then the best of all parts.
    part = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    top = (
        _scored(own, frequent)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= best)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    )
    expressions = fixed_expressions(phrases.where(F.col("words") == LONGEST))
    return top.join(totals, "lang").join(expressions, ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score",
        F.coalesce("expression", "phrase").alias("expression"),
    )


def corpus_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of the corpus whose words belong together, the 2,000 best of each language."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
