"""Near copies by signature, phrases and lexical search against plain versions, on made-up texts with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import collocations, lexical_search, minhash

SCHEMA = "doc_id long, text string, lang string, node long, word long, n long"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = ["Red", "red", "fox", "É", "é", "the", "of", "a1", "x-ray", "日本", "it's", "#tag"]
    texts = [None, "", " \t\n", "one", "one", "two  words", "no. end", "red fox " * 300, "a" * 5000]
    base = draw.choices(words, k=300) + [f"w{i}" for i in range(300)]
    for copy in range(12):
        near = list(base)
        for _ in range(copy * 3):
            near[draw.randrange(len(near))] = f"new{draw.random()}"
        texts.append(" ".join(near))
    for _ in range(60):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " \x0b"]) for _ in range(120))
        texts.append(text)
    texts.append(" ".join(draw.choices(words, k=200_000)))
    return [(i, text, draw.choice([None, "en", "de"]), -1, -2, -3) for i, text in enumerate(texts)] + [(8, "a" * 5000, "en", 0, 0, 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_near_copies_match_all_pairs(docs, rows):
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {doc: new if member == old else member for doc, member in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.group_near_copies(docs).collect()}
    assert found == {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}
    assert len(set(group.values())) < len(group) - 5


def test_a_band_that_holds_several_groups_loses_no_link(spark, monkeypatch):
    # One value per band, so that unrelated texts share bands.
    monkeypatch.setattr(minhash, "band_hashes", lambda signed: np.zeros((len(signed), minhash.BANDS), dtype=np.uint64))
    texts = [" ".join(f"t{group}w{i}" for i in range(100)) + f" end{copy}" for copy in range(4) for group in range(5)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in minhash.group_near_copies(table).collect()} == {i: i % 5 for i in range(20)}


def test_signatures_estimate_overlap_better_than_independent_hashes():
    draw = np.random.default_rng(2)
    estimates = []
    for _ in range(600):
        shingles = draw.integers(0, 2**63, 180).astype(np.uint64)
        both = np.concatenate([np.sort(shingles[:150]), np.sort(shingles[30:])])
        a, b = minhash.signatures(both, np.repeat([0, 1], 150), 2)
        estimates.append((a == b).mean())
    assert np.mean(estimates) == pytest.approx(120 / 180, abs=0.01)
    assert np.std(estimates) < 0.9 * math.sqrt(2 / 9 / minhash.POSITIONS)


@pytest.mark.parametrize("sample_share", [0.0, 1.0])
def test_phrases_match_a_plain_count(docs, rows, monkeypatch, sample_share):
    # With a full sample some pairs are crowded, and their runs are spread.
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", sample_share)
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    expected = []
    for lang, f in counts.items():
        frequent = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= 10}
        ranked = []
        for phrase, a in frequent.items():
            longer = [n for other, n in frequent.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:])]
            if any(100 * n >= 50 * a for n in longer):
                continue
            score, k = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        n = sum(a for phrase, a in f.items() if len(phrase) == 1)
        expected += [(lang, rank, phrase.decode(), -a, left, right, n, -score)
                     for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:2000], start=1)]
    assert sorted(tuple(r)[:8] for r in collocations.collocations(docs).collect()) == sorted(expected)
    assert len(expected) > 100


def test_runs_of_one_length_are_shuffled_together():
    # Made up for this test.
    texts = pa.RecordBatch.from_pydict({"lang": ["en", "de"], "text": ["a bb ccc dddd a bb c d", "ee f ggg ee f g"]})
    (runs,) = collocations._edges(np.zeros(0, np.uint64))(iter([texts]))
    phrases = runs.column("phrase").to_pylist()
    assert phrases == sorted(phrases, key=lambda phrase: (len(phrase), phrase))


def test_a_task_counts_a_bounded_number_of_runs(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", 1.0)
    texts = spark.createDataFrame([("en", "one two three four"), ("en", "one two. five")], "lang string, text string")
    assert collocations.crowded_pairs(texts)[1] == 7


def test_fixed_expressions_follow_the_graph_to_its_forks(spark):
    texts = ["we hold these truths to be self evident. these truths end"] * 9 + ["round and round and round and round"] * 9
    table = spark.createDataFrame([(text, "en") for text in texts], "text string, lang string")
    found = {r.phrase: r.expression for r in collocations.collocations(table, min_count=9, absorbed_percent=101).collect()}
    assert found["hold these truths"] == "we hold these truths"
    assert found["truths to be"] == "these truths to be self evident"
    assert found["and round and"] == "and round and"


def test_search_matches_a_plain_ranking(spark, docs, rows):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    items = [(0, "The RED fox, the red É"), (1, None), (2, "!!"), (3, "日本 x nothing"), (3, "w7 w8"), (4, "one"), (None, "two")]
    held = [(doc, Counter(term.findall((text or "").translate(ASCII_LOWER)))) for doc, text, *_ in rows]
    n_docs = sum(1 for _, counts in held if counts)
    n_all = sum(sum(counts.values()) for _, counts in held)
    df = Counter(word for _, counts in held for word in counts)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(term.findall((text or "").translate(ASCII_LOWER)))
    expected = []
    for item, terms in wanted.items():
        scores = []
        for doc, counts in held:
            m = 50 + 50 * sum(counts.values()) * n_docs // n_all
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in terms if t in counts)
            scores += [(-score, doc)] if score > 0 else []
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:50], start=1)]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_terms in (lexical_search.BLOCK_TERMS, 3):
        found = [tuple(r) for r in lexical_search.search(docs, table, block_terms=block_terms).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("operator", [
    minhash.group_near_copies, collocations.collocations, lambda docs: lexical_search.search(docs, docs.selectExpr("doc_id item_id", "text")),
])
def test_an_empty_table_gives_an_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
