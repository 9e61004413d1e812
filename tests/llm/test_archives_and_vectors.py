"""Training order, URL lists, archive fixity and neighbours on small made-up tables."""

from __future__ import annotations

from datetime import datetime
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import bpe, fixity, neighbours, token_shards, url_lists
from tidemark.llm.bpe import byte_pairs, vocabulary_path


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_training_slots_are_a_permutation(count):
    slots = token_shards.training_slots(np.arange(count), count)
    assert sorted(slots.tolist()) == list(range(count))


def test_long_white_space_is_packed(spark):
    texts = ["a" + " " * 120_000 + "b", "a" + " " * 1_000_000 + "b", " \n" * 60_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    packed = b"".join(bytes(r.tokens)[: 2 * r.n_tokens] for r in token_shards.pack_sequences(docs).collect())
    pairs = byte_pairs(vocabulary_path())
    ids = np.frombuffer(packed, dtype="<u2").astype("<u4")
    ends = np.flatnonzero(ids == ids[-1])
    assert [pairs.decode(part[part != ids[-1]].tobytes()) for part in np.split(ids, ends[:-1] + 1)] == texts


def test_shards_hold_every_token_and_resume_anywhere(spark, tmp_path):
    texts = [None, "", "short", "a longer text " * 60, "\n\n\n" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    index = token_shards.write_training_order(docs, str(tmp_path / "out"), length=16, per_shard=4).collect()
    records = {r.slot: bytes(r.tokens) for r in token_shards.read_training_order(
        spark, str(tmp_path / "out"), length=16, per_shard=4).collect()}
    assert sorted(records) == sorted(r.slot for r in index) == list(range(len(index)))
    later = token_shards.read_training_order(spark, str(tmp_path / "out"), first_slot=6, length=16, per_shard=4)
    assert {r.slot: bytes(r.tokens) for r in later.collect()} == {s: t for s, t in records.items() if s >= 6}
    pairs = byte_pairs(vocabulary_path())
    packed = spark.read.parquet(str(tmp_path / "out" / "sequences")).collect()
    assert sorted(bytes(r.tokens) for r in packed) == sorted(records.values())
    stream = np.concatenate([np.frombuffer(bytes(r.tokens), "<u2")[: r.n_tokens] for r in packed])
    assert pairs.decode(stream.astype("<u4").tobytes()) == "".join(f"{text or ''}<|endoftext|>" for text in texts)


def test_stored_sequences_share_far_repeats(spark, tmp_path):
    # Made-up words: one text of some 1.5 MB of ids, alone and twice.
    letters = np.random.default_rng(5).integers(97, 123, (260_000, 5), dtype=np.uint8)
    text = " ".join(bytes(word).decode() for word in letters)

    def stored_bytes(copies):
        folder = tmp_path / str(copies)
        docs = spark.createDataFrame([(n, text) for n in range(copies)], "doc_id long, text string").coalesce(1)
        token_shards.write_training_order(docs, str(folder), length=1000)
        return sum(file.stat().st_size for file in (folder / "sequences").glob("*.parquet"))

    assert stored_bytes(2) < 1.6 * stored_bytes(1)


def test_no_pieces_are_kept_after_a_task():
    encode = bpe._per_text(vocabulary_path(), lambda pairs, text: (pairs.encode(text),), ["ids"], [pa.binary()])
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["some words, some twice"]})
    assert [len(out) for out in encode(iter([batch]))] == [1]
    pairs = byte_pairs(vocabulary_path())
    assert not pairs._known.recent and not pairs._known_words.recent


def test_captures_are_judged_by_entries_of_their_time(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = spark.createDataFrame(
        [("spam", "bad.org", day(5), True), ("spam", "bad.org", day(10), False), ("ads", "x.com/ads", day(1), True)],
        "list string, name string, dated timestamp, listed boolean",
    )
    rows = [(1, "http://www.BAD.org/a", day(4)), (2, "http://www.bad.org/a", day(5)), (3, "http://bad.org", day(10)),
            (4, "https://u:p@m.x.com:80/ads/1?q", day(2)), (5, "http://x.com/adsense", day(2)), (6, None, day(6)),
            (7, "http://bad.org", None), (2, "http://www.bad.org/a", day(5)), (None, "http://bad.org/", day(6))]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    found = sorted((r.page_id or 0, r.lists) for r in url_lists.judge_captures(captures, entries).collect())
    assert found == [(0, "spam"), (1, ""), (2, "spam"), (2, "spam"), (3, ""), (4, "ads"), (5, ""), (6, ""), (7, "")]
    assert not any(r.blocked for r in url_lists.judge_captures(captures, entries.limit(0)).collect())
    assert url_lists.judge_captures(captures.limit(0), entries).collect() == []


def test_captures_match_a_plain_look_at_every_entry(spark):
    day = lambda n: datetime(2024, 1, n)
    draw = np.random.default_rng(3)
    names = ["bad.org", "Bad.org.", "m.bad.org", "bad.org/ads/banner", "bad.org/ads/", "x.net/a/b/c", "x.net/a"]
    entries = sorted({(f"list{draw.integers(2)}", str(draw.choice(names)), day(int(draw.integers(1, 28)))) for _ in range(25)})
    entries = [(*entry, bool(draw.integers(2))) for entry in entries]
    hosts, paths = ["bad.org", "M.bad.org.", "notbad.org", "x.net"], ["", "/", "/ads", "/ads/banner/1?q=/a", "/adsense", "/a/b/c/d", "/a/bc"]
    captures = [(n, f"http://{host}{path}", day(at)) for n, (host, path, at) in enumerate(
        (host, path, at) for host in hosts for path in paths for at in (1, 9, 17, 28))]

    def listed(url, at):
        host, _, path = url.lower().removeprefix("http://").partition("?")[0].partition("/")
        lists, states = set(), {}
        for name, entry, dated, on in entries:
            key = name, entry.lower().rstrip("/").rstrip(".")
            if dated <= at and (dated, on) >= states.get(key, (day(1), False)):
                states[key] = dated, on
        for (name, entry), (_, on) in states.items():
            domain, _, start = entry.partition("/")
            under = f".{host.rstrip('.')}".endswith(f".{domain}") and f"{path}/".startswith(f"{start}/" if start else "")
            if on and under:
                lists.add(name)
        return ",".join(sorted(lists))

    found = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, name string, dated timestamp, listed boolean"),
    )
    expected = {n: listed(url, at) for n, url, at in captures}
    assert len(set(expected.values())) > 2
    assert {r.page_id: r.lists for r in found.collect()} == expected


def test_fixity_audit_finds_exactly_the_damage(spark):
    rows = [(i % 3 or None, i * 700_000, f"record {i}" if i % 11 else None) for i in range(120)]
    changed = [(a, o, "rotten" if i in (7, 80) else p) for i, (a, o, p) in enumerate(rows) if i != 33]
    schema = "archive long, offset long, payload string"
    original, replica = (spark.createDataFrame(x, schema) for x in (rows, changed))
    found = fixity.audit_replicas(original, replica).collect()
    assert sorted(r.offset // 700_000 for r in found) == [7, 33, 80]
    assert [r.replica_hash is None for r in sorted(found, key=lambda r: r.offset)] == [False, True, False]
    assert fixity.audit_replicas(original, original).count() == 0
    assert fixity.audit_replicas(original.limit(0), original.limit(0)).count() == 0


def test_fixity_audit_finds_damage_in_records_without_an_offset(spark):
    # Deliberately damaged records, made up for this test.
    rows = [(1, None, "a"), (1, None, "b"), (1, None, "b"), (1, 5, "c"), (2, None, "d"), (2, 3_000_000, "e")]
    changed = [(1, None, "a"), (1, None, "b"), (1, None, "rotten"), (1, 5, "c"), (2, None, "d"), (2, 3_000_000, "e")]
    schema = "archive long, offset long, payload string"
    found = fixity.audit_replicas(spark.createDataFrame(rows, schema), spark.createDataFrame(changed, schema)).collect()
    assert [tuple(r) for r in found] == [(1, None, sha256(b"b").hexdigest(), sha256(b"rotten").hexdigest())]


def test_neighbours_reach_the_recall_of_a_full_search(spark):
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((3000, 24)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3001, [0.0] * 24), (3002, [float("nan")] * 24), (3003, [None] * 24), (3004, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        hits += len(set(best.tolist()) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 300
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(100, 110))
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
