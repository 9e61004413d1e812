"""Find licence notices in documents by an exact set-similarity join with notice templates.

A text block holds a notice if it contains at least ``CONTAINED`` percent of the template's distinct
words. Template words are ordered by how rare they are in the corpus. A block that misses few enough
words must hold one of the template's rarest, so only places of those words are looked at (the
prefix) and only blocks with enough words (their length). From the rarest word that a block holds, all others it holds
come later in the order, so each place is compared with the words from its own on (their position). Blocks are
twice as long as the template and start every template length, so every passage of its length lies in one whole.

Phrases are templates that must be contained fully and word for word.

Defined results: a NULL or empty text has no words, no places, empty labels and score 0. Repeated rows
are judged each for itself. An empty table gives an empty table.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTAINED = 80

# Phrases that name a licence by themselves.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Notices by which works state their licence, and passages of licence texts. Each is cut to a part of which related
# licences lack more words than may be missing; of up to four words none may be. "gpl" also stands for the Lesser and
# Affero licences. A Creative Commons notice has a label for each of its terms.
NOTICES = (
    ("all-rights-reserved", "all rights reserved"),
    ("gpl", "licensed under the gnu general public license version"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license as published by the "
            "free software foundation"),
    ("gpl", "under the terms of the gnu general public license"),
    ("gpl", "received a copy of the gnu general public license"),
    ("gpl", "designed to take away your freedom to share and change it by contrast the gnu general public license"),
    ("gpl", "verbatim copies of the program s source code as you receive it in any medium provided that you "
            "conspicuously and appropriately publish on each copy an appropriate copyright notice"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy modify "
            "merge publish distribute sublicense and or sell copies of the software"),
    ("apache-2", "apache license version 2"),
    ("apache-2", "www apache org licenses"),
    ("apache-2", "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2", "include a readable copy of the attribution notices contained within such notice file"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the "
            "following disclaimer"),
    ("bsd", "provided by the copyright holders and contributors as is and any express or implied warranties"),
    ("mpl-2", "mozilla public license 2"),
    ("mpl-2", "mozilla org mpl 2"),
    ("mpl-2", "under intellectual property rights other than patent or trademark licensable by such contributor to use "
              "reproduce make available modify display perform distribute and otherwise exploit its contributions"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-sa", "commons attribution share alike"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-nc", "commons attribution non commercial"),
)

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """The words of a text with A to Z lower-cased; every other letter stays as it is."""
    # Two letters outside ASCII have lower-case forms within it.
    turns_ascii = text.contains("K") | text.contains("İ")
    lowered = F.when(turns_ascii, F.translate(text, _CAPITALS, _SMALL)).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def prefix_index(texts: DataFrame, contained: int = CONTAINED) -> DataFrame:
    """One row per template and prefix word: what to look for where that word stands.

    The corpus counts come to the Spark driver, one per distinct template word.
    """
    templates = [(label, text.split(), phrase) for phrase, kind in ((True, PHRASES), (False, NOTICES)) for label, text in kind]
    vocabulary = sorted({word for _, words, _ in templates for word in words})
    counts = (
        texts.select(F.explode(_words(F.col("text"))).alias("word"))
        .where(F.col("word").isin(vocabulary)).groupBy("word").count()
    )
    frequency = {row["word"]: row["count"] for row in counts.collect()}
    rows = []
    for label, words, phrase in templates:
        distinct = sorted(set(words), key=lambda word: (frequency.get(word, 0), word))
        needed = len(distinct) if phrase else ceil(len(distinct) * contained / 100)
        for at, word in enumerate(distinct[: len(distinct) - needed + 1]):
            rows.append((word, label, words, distinct[at:], len(distinct), words.index(word), needed, phrase))
    return texts.sparkSession.createDataFrame(
        rows, "word string, label string, phrase array<string>, rest array<string>, size int, offset int, needed int, "
              "exact boolean"
    )


def scan_licenses(docs: DataFrame, contained: int = CONTAINED) -> DataFrame:
    """Per row the phrase places, the labels of phrases and notices, and the best containment."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = prefix_index(texts, contained)
    placed = texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words")
    ).select("row", "doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    # The index has a few rows per template, so it is small whatever the corpus.
    met = placed.join(F.broadcast(index), "word", "left")

    length = F.size("phrase")
    start = F.col("at") - F.col("offset")
    is_place = F.col("exact") & (start >= 0) & (
        F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("phrase")
    )
    block = F.floor(F.col("at") / length).cast("int")

    def containment(number: Column) -> Column:
        words = F.slice("words", F.greatest(number, F.lit(0)) * length + 1, 2 * length)
        held = F.size(F.array_intersect("rest", words))
        return F.when((F.size(words) >= F.col("needed")) & (held >= F.col("needed")), held / F.col("size"))

    checked = met.select(
        "row", "doc_id", "at", "label", "exact",
        F.when(is_place, start).alias("place"),
        F.when(F.col("exact"), F.when(is_place, 1.0))
        .when(F.col("label").isNotNull(), F.greatest(containment(block), containment(block - 1))).alias("score"),
    )
    labels = sorted({label for label, _ in (*PHRASES, *NOTICES)})

    def holds(label: str, found: Column) -> Column:
        return F.max(F.when(found & (F.col("label") == label), F.lit(label)))

    found = checked.groupBy("row", "doc_id").agg(
        F.coalesce(F.max("at") + 1, F.lit(0)).cast("long").alias("n_words"),
        F.count("place").alias("n_base"),
        F.min("place").cast("long").alias("first_word"),
        F.max("place").cast("long").alias("last_word"),
        F.array(*[holds(label, F.col("place").isNotNull()) for label, _ in PHRASES]).alias("base"),
        F.array(*[holds(label, F.col("score").isNotNull()) for label in labels]).alias("all"),
        F.coalesce(F.max("score"), F.lit(0.0)).alias("score"),
    )
    listed = [F.array_join(F.array_sort(F.array_compact(c)), ",") for c in ("base", "all")]
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        listed[0].alias("base_labels"), listed[1].alias("labels"), "score",
    )


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of every document of the corpus."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
