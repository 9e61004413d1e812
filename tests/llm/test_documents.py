"""Document operators against plain versions on small tables with odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tidemark.llm import bpe, licenses, mixture, near_duplicates, quality, repeated_passages
from tidemark.llm.suffixes import suffix_array

SCHEMA = "doc_id long, text string, source string, node long, row long"


def odd_texts() -> list[str | None]:
    """Nulls, blanks, short, long and repeated texts, near copies and shared passages."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mé", "Ü") for b in ("ri", "ton", "s,", "da.")]
    base = [" ".join(draw.choices(words, k=120)) for _ in range(4)]
    near = []
    for _ in range(25):
        copy = base[0].split(" ")
        for _ in range(draw.randint(0, 5)):
            copy[draw.randrange(len(copy))] = f"x{draw.random()}"
        near.append(" ".join(copy))
    passage = " ".join(draw.choices(words, k=40))
    mixed = [f"{base[i % 4][: 90 * i]} {passage}\n{base[(i + 1) % 4][40:300]}" for i in range(8)]
    return [
        None, "", "  \n\t", "one", "one", "two words", *base, base[1], *near, *mixed, "ab" * 400, "z" * 3000,
        "<|endoftext|> it's  <|endoftext|>", "日本語    x\r\n\r\n  y", " ".join(draw.choices(words, k=9000)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", -1, -2) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.mark.parametrize("operator", [
    quality.line_rules, quality.clean_documents, quality.quality_report, near_duplicates.link_near_duplicates, repeated_passages.removal_report,
    repeated_passages.remove_repeated, licenses.scan_licenses, mixture.mix_sources, mixture.mixed_texts,
    bpe.round_trip_digests,
])
def test_an_empty_table_gives_an_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for doc, text in texts.items():
        words = text.encode().lower().split()
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {doc: doc for doc in sets}

    def root(doc):
        return doc if component[doc] == doc else root(component[doc])

    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                component[max(root(a), root(b))] = min(root(a), root(b))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert found == {doc: (len(sets[doc]), root(doc)) for doc in sets}


def test_a_document_loaded_twice_is_kept_once(spark):
    text = " ".join(f"word{i}" for i in range(60))
    table = spark.createDataFrame([(1, text), (1, text), (2, text), (3, "another text")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, table, "")
    assert sorted(map(tuple, kept.collect())) == [(1, text), (3, "another text")]


def test_frequent_shingles_are_indexed_in_combination(docs, monkeypatch):
    expected = sorted(near_duplicates.link_near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "FREQUENT_DOCUMENTS", 2)
    assert len(near_duplicates.frequent_shingles(docs, 4)) > 100
    assert sorted(near_duplicates.link_near_duplicates(docs).collect()) == expected


def test_repeated_passages_match_a_scan_of_all_strings(docs, texts):
    seen, expected = set(), {}
    for doc in sorted(texts):
        raw = texts[doc].encode()
        gone = set()
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(raw[i : i + 100])
        kept = bytes(b for i, b in enumerate(raw) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        expected[doc] = len(raw), len(gone), spans, sha256(kept).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in repeated_passages.removal_report(docs).collect()}
    assert found == expected
    assert sum(x[1] for x in expected.values()) > 1000


@pytest.mark.parametrize("places", [0, 3])
def test_crowded_landmarks_give_the_same_passages_without_large_arrays(docs, monkeypatch, places):
    expected = sorted(repeated_passages.removal_report(docs).collect())
    monkeypatch.setattr(repeated_passages, "MAX_PLACES", places)
    assert sorted(repeated_passages.removal_report(docs).collect()) == expected


@pytest.mark.parametrize("operator", [repeated_passages.removal_report, repeated_passages.remove_repeated])
def test_repeated_passages_shuffle_the_texts_once(spark, docs, capsys, operator):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        operator(docs).explain()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "ReusedExchange" in capsys.readouterr().out


def test_suffix_arrays_match_sorting():
    draw = random.Random(3)
    for _ in range(500):
        text = [draw.randint(1, draw.choice((1, 2, 5))) for _ in range(draw.randint(0, 40))] + [0]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_encoding_matches_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    for row in bpe.round_trip_digests(docs).collect():
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha256(decoded.encode()).hexdigest()


def test_decoding_returns_the_texts(docs, texts):
    assert {r.doc_id: r.text for r in bpe.decode_ids(bpe.encode_texts(docs)).collect()} == texts


def test_quality_measures_match_plain_counts(docs, texts):
    for row in quality.line_rules(docs).collect():
        text = texts[row.doc_id]
        words = text.encode().split()
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)} if len(words) < 2000 else None
        lines = [line for line in text.encode().split(b"\n") if line.split()]
        assert (row.n_words, row.word_chars) == (len(words), len(b"".join(words).decode()))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        if repeated is not None:
            assert row.n_repeat_words == len(repeated)
            assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_boilerplate_empties_only_documents_made_of_it(spark):
    menu = "\n".join(" ".join(f"menu{i}{letter}" for letter in "abcdefg") for i in range(10))
    body = " ".join(f"word{i}" for i in range(200))
    rows = [(i, f"{menu}\nonly {i}", "host") for i in range(6)]
    rows += [(10 + i, f"{menu}\n{body} {i}", "host") for i in range(3)]
    rows += [(20 + i, f"{body} copied\nwith a second line", "host") for i in range(9)]
    rows += [(30 + i, f"{menu}\nonly {i}", None) for i in range(3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = quality.line_rules(table, max_line_percent=0, min_line_texts=4).collect()
    assert sorted(r.doc_id for r in judged if not r.kept) == [1, 2, 3, 4, 5]


def test_boilerplate_lines_are_taken_out_of_all_texts_but_the_first(spark):
    body = " ".join(f"word{i}" for i in range(80))
    rows = [(i, f"Home |  About\n{body} {i}\n\nhome | about\nlast {i}", "host", 0) for i in range(6)]
    rows += [(5, rows[5][1], "host", 0), (None, f"HOME | about\n{body}", "host", 0), (9, f"home | about\n{body}", None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    cleaned = quality.clean_documents(table, max_line_percent=0, min_line_texts=4)
    assert cleaned.columns == table.columns
    found = sorted(((r.doc_id, r.text, r.n_chars) for r in cleaned.collect()), key=str)
    expected = {i: f"{body} {i}\n\nlast {i}" for i in range(6)} | {0: rows[0][1], None: body, 9: rows[8][1]}
    assert found == sorted(((r[0], expected[r[0]], len(expected[r[0]])) for r in rows), key=str)


@pytest.mark.parametrize("table_lines", [quality.MAX_TABLE_LINES, -1])
def test_shared_lines_match_a_plain_count(spark, monkeypatch, table_lines):
    monkeypatch.setattr(quality, "MAX_TABLE_LINES", table_lines)
    draw = random.Random(9)
    lines = ["Home | About", "HOME  | about", "", "All rights reserved", "é É", "read more"]
    texts = dict(enumerate([*odd_texts(), *("\n".join(draw.choices([*lines, f"own {i}"], k=6)) for i in range(40))]))
    host = {doc: draw.choice([None, "a", "b"]) for doc in texts}
    docs = spark.createDataFrame([(doc, text, host[doc]) for doc, text in texts.items()], "doc_id long, text string, source string")
    texts = {doc: text or "" for doc, text in texts.items()}

    def normalised(text):
        return [b" ".join(line.lower().split()) for line in text.encode().split(b"\n")]

    expected = {}
    for doc, text in texts.items():
        peers = sorted({texts[other]: other for other in sorted(texts, reverse=True) if host[other] == host[doc]}.items(),
                       key=lambda item: item[1])
        gone = 0
        for line in normalised(text):
            holders = [other for other, _ in peers if line in normalised(other)]
            if line and len(holders) > 1 and 100 * len(holders) > 15 * len(peers) and holders[0] != text:
                gone += len(line.split())
        expected[doc] = gone
    found = quality.line_rules(docs, max_line_percent=15, min_line_texts=1).collect()
    assert {r.doc_id: r.n_boilerplate_words for r in found} == expected
    assert sum(expected.values()) > 0


def test_licence_phrases_and_notices(spark):
    texts = {
        1: "Released UNDER the MIT-License. Again: under the mit license",
        2: "Licensed under the Apache License, Version 2.0. CC BY-NC",
        3: "This is licensed under the GNU General Public License, version 3.",
        4: "under the mİt license, apache license of version 2",
        5: None,
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(table).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 1, 6, "mit")
    assert (found[2].base_labels, found[2].n_words, found[2].first_word, found[2].last_word) == ("apache-2,cc-by-nc", 11, 3, 8)
    assert (found[3].base_labels, found[3].labels, found[3].n_base) == ("", "gpl", 0)
    assert (found[4].n_base, found[4].first_word) == (0, None)
    assert (found[5].n_words, found[5].labels, found[5].score) == (0, "", 0.0)


def test_notices_match_a_scan_of_every_block(spark):
    draw = np.random.default_rng(11)
    texts = []
    for _ in range(150):
        words = draw.choice(["house", "rules", "the", "of", "and"], int(draw.integers(40))).tolist()
        for _ in range(2):
            notice = licenses.NOTICES[draw.integers(len(licenses.NOTICES))][1].split()
            words += [word for word in notice if draw.random() > 0.12] + ["the"] * int(draw.integers(5))
        texts.append(words)

    def labels(words):
        found = {label for label, text in licenses.PHRASES if f" {text} " in f" {' '.join(words)} "}
        for label, text in licenses.NOTICES:
            notice, length = set(text.split()), len(text.split())
            blocks = (set(words[start : start + 2 * length]) for start in range(0, len(words), length))
            if any(100 * len(notice & block) >= licenses.CONTAINED * len(notice) for block in blocks):
                found.add(label)
        return ",".join(sorted(found))

    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()}
    assert found == {i: labels(words) for i, words in enumerate(texts)}


def test_related_licences_are_told_apart(spark):
    cases = [
        ("", "This Source Code Form is subject to the terms of the Common Public License, v. 1.0."),
        ("", "You should have received a copy of the Eclipse Public License along with this program."),
        ("", "You may obtain a copy of the License at http://www.osedu.org/licenses/ECL-2.0"),
        ("gpl", "You must cause the modified files to carry prominent notices stating that you changed the files and the "
                "date of any change, under the terms of the GNU General Public License."),
        ("", 'The software is provided "as is", without warranty of any kind, express or implied, including but not limited '
             "to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event "
             "shall the authors or copyright holders be liable for any claim, damages or other liability."),
    ]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()}
    assert found == {i: labels for i, (labels, _) in enumerate(cases)}


def test_standard_notices_and_licence_texts_are_found(spark):
    cases = [
        ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
        ("gpl", "You may convey verbatim copies of the Program's source code as you receive it, in any medium, provided "
                "that you conspicuously and appropriately publish on each copy an appropriate copyright notice;"),
        ("apache-2", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a "
                     "perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to "
                     "reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
                     "distribute the Work and such Derivative Works in Source or Object form."),
        ("bsd", "1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
                "the following disclaimer."),
        ("mit", "to deal in the Software without restriction, including without limitation the rights to use, copy, "
                "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"),
        ("mpl-2", "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
        ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("cc-by,cc-by-nc,cc-by-sa", "This work is licensed under the Creative Commons "
                                    "Attribution-NonCommercial-ShareAlike 4.0 International License."),
        ("", "The general public may use the software of this library under the terms of the house rules."),
    ]
    before = "Some words of an article stand before the notice. " * 3
    table = spark.createDataFrame([(i, before + text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()}
    assert found == {i: labels for i, (labels, _) in enumerate(cases)}


def test_mixture_meets_targets_within_limits(docs):
    rows = mixture.mix_sources(docs).collect()
    assert sorted(rows) == sorted(mixture.mix_sources(docs.repartition(5)).collect())
    total = sum(r.size for r in rows)
    by_source = {(r.source_size, r.target) for r in rows}
    assert sum(target for _, target in by_source) == pytest.approx(total)
    for size, target in by_source:
        taken = sum(r.taken for r in rows if (r.source_size, r.target) == (size, target))
        assert abs(taken - target) <= 0.5 and target <= 3 * size
    assert all(0 <= r.taken <= 3 * r.size for r in rows)


def test_mixed_and_shortened_tables_keep_their_columns(docs):
    assert mixture.mixed_texts(docs).columns == docs.columns
    assert repeated_passages.remove_repeated(docs).columns == docs.columns
    assert repeated_passages.remove_repeated(docs).count() == docs.count()


def test_the_pipeline_takes_odd_tables_from_start_to_end(spark, tmp_path):
    body = [" ".join(f"w{i * j % 997}" for j in range(1, 200)) for i in range(1, 9)]
    texts = [None, "", *body, body[0], body[1] + " end", "Home\n" + body[2] + " more"]
    rows = [(i, text, None if i % 3 else "s", len(text or ""), -1, -2, -3) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, times long, of_doc long, host long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in encoded.collect()}
    assert kept == set(range(2, 10))
    docs = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns


def test_the_pipeline_hands_texts_to_python_in_small_batches(spark, tmp_path, monkeypatch):
    def batch_sizes(spark, docs, root):
        def sizes(batches):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

        return docs.mapInArrow(sizes, "size long")

    # Made up for this test: 10 MB in 1,000 texts.
    texts = spark.range(0, 1000, 1, 1).selectExpr("id as doc_id", "repeat(cast(id % 10 as string), 10000) as text")
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", batch_sizes)])
    sizes = [row.size for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(sizes) > 10_000_000 and max(sizes) < 2 * corpus_pipeline.BATCH_BYTES
    assert spark.conf.get(setting) == before


def test_a_very_long_text_is_read_in_pieces(spark):
    words = [f"w{i}" for i in range(1_500_000)]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:-9], "other"]))], "doc_id long, text string").repartition(2)
    found = near_duplicates.link_near_duplicates(table).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(1, 1), (2, 1)}
    assert found[0].n_shingles > 1_499_000
