"""Byte-level BPE encoding and decoding with a published vocabulary file.

A text is split at special tokens and then by the vocabulary's word pattern. The pieces are
merged with a segment tree over the ranks of neighbouring pairs: the root names the leftmost pair
of lowest rank, and each merge updates at most three leaves, so a piece of n bytes costs
O(n log n) however long it is. Corpora repeat their words, so each task keeps the ids of recent
pieces in a table of bounded size; the table only saves work and never changes a result.

Defined results: a NULL text encodes as an empty one (no ids, empty decoded text). Rows are
independent, so ties, repeated rows and extra columns have no effect.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"

# The published split pattern of byte-level vocabularies of this family.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE_RUN = regex.compile(r"\s ")
_KNOWN_PIECES = 200_000
_LONGEST_KNOWN = 40
_NO_MERGE = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class Recent:
    """The ids of pieces seen lately: two tables, of which the older goes when the newer is full."""

    def __init__(self) -> None:
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def get(self, key: str) -> bytes | None:
        if found := self.recent.get(key):
            return found
        found = self.older.get(key)
        return found and self.keep(key, found)

    def keep(self, key: str, value: bytes) -> bytes:
        if len(key) <= _LONGEST_KNOWN:
            if len(self.recent) >= _KNOWN_PIECES:
                self.older = dict(self.recent)
                self.recent.clear()
            self.recent[key] = value
        return value


class BytePairs:
    """A vocabulary: token ids to bytes, and ranked merges of id pairs."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        vocabulary = spec["model"]["vocab"]
        self.token_bytes: dict[int, bytes] = {
            i: bytes(letters[letter] for letter in token)
            for token, i in vocabulary.items()
            if all(letter in letters for letter in token)
        }
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self._specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))
        self._pieces = regex.compile(WORD_PATTERN)
        self.forget()

    def forget(self) -> None:
        """Let go of the pieces seen so far."""
        self._known, self._known_words = Recent(), Recent()

    def merge(self, piece: bytes) -> list[int]:
        """Merge the bytes of one piece until no neighbouring pair has a rank.

        ``tree`` is a segment tree over the pairs: leaf ``size + i`` holds ``rank * size + i`` of the
        pair that starts at ``i``, and a parent holds the smaller of its children. So the root is the
        lowest rank and, among equal ranks, the pair furthest left.
        """
        ids = [self.byte_ids[byte] for byte in piece]
        n = len(ids)
        if n < 2:
            return ids
        rank_of = self.merges.get
        size = 1 << (n - 1).bit_length()
        tree = [_NO_MERGE] * (2 * size)
        for i in range(n - 1):
            if found := rank_of((ids[i], ids[i + 1])):
                tree[size + i] = found[0] * size + i
        for i in range(size - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left < right else right
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (root := tree[1]) < _NO_MERGE:
            left = root % size
            right = after[left]
            ids[left] = rank_of((ids[left], ids[right]))[1]
            ids[right] = -1
            follower = after[left] = after[right]
            changed = [(right, None), (left, None)]
            if follower < n:
                before[follower] = left
                changed[1] = left, rank_of((ids[left], ids[follower]))
            if (previous := before[left]) >= 0:
                changed.append((previous, rank_of((ids[previous], ids[left]))))
            for i, found in changed:
                value = found[0] * size + i if found else _NO_MERGE
                i += size
                while tree[i] != value:
                    tree[i] = value
                    if i == 1:
                        break
                    other = tree[i ^ 1]
                    value = value if value < other else other
                    i >>= 1
        return [i for i in ids if i >= 0]

    def _merged(self, piece: str) -> bytes:
        return np.array(self.merge(piece.encode("utf-8", "replace")), dtype="<u4").tobytes()

    def _known_or_merged(self, piece: str) -> bytes:
        return self._known.get(piece) or self._known.keep(piece, self._merged(piece))

    def _pieces_of(self, text: str) -> bytes:
        return b"".join(map(self._known_or_merged, self._pieces.findall(text)))

    def encode_plain(self, text: str) -> bytes:
        """Packed ids of a text in which special tokens count as ordinary text.

        A space after anything but white space always starts a piece, so texts without longer runs
        are cut there first, and most words are found whole.
        """
        if _SPACE_RUN.search(text):
            return self._pieces_of(text)
        head, *words = text.split(" ")
        known = self._known_words.recent.get
        return self._pieces_of(head) + b"".join([known(word) or self._word(word) for word in words])

    def _word(self, word: str) -> bytes:
        if packed := self._known_words.get(word):
            return packed
        pieces = self._pieces.findall(" " + word)
        if len(pieces) == 1:
            # Kept as a word only, not a second time as a piece.
            return self._known_words.keep(word, self._known.get(pieces[0]) or self._merged(pieces[0]))
        return self._known_words.keep(word, b"".join(map(self._known_or_merged, pieces)))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not self.special:
            return self.encode_plain(text)
        out, at = [], 0
        for found in self._specials.finditer(text):
            out += [self.encode_plain(text[at : found.start()]), self.special[found[0]].to_bytes(4, "little")]
            at = found.end()
        return b"".join([*out, self.encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that aren't UTF-8 become replacement characters."""
        tokens = self.token_bytes
        return b"".join([tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


@cache
def byte_pairs(path: str) -> BytePairs:
    """The vocabulary at ``path``, read once per process."""
    return BytePairs(path)


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _per_text(path: str, columns: Callable[[BytePairs, str], tuple], names: list[str], types: list[pa.DataType]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        try:
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    part = batch.slice(first, 256)
                    rows = [columns(pairs, text or "") for text in part.column("text").to_pylist()]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True))],
                        ["doc_id", *names],
                    )
        finally:
            # Spark keeps the process for later tasks, which may need the memory for other work.
            pairs.forget()

    return run


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (packed little-endian unsigned 32-bit) of every whole text."""
    return _keyed_texts(docs).mapInArrow(
        _per_text(vocabulary_path(tokenizer_dir), lambda pairs, text: (pairs.encode(text),), ["ids"], [pa.binary()]),
        "doc_id long, ids binary",
    )


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``encode_texts``."""
    path = vocabulary_path(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(path)
        for batch in batches:
            texts = [pairs.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text; per row the id count and the digests of ids and decoded text.

    Comparing ``decoded_sha256`` with the digest of the text proves the encoding lossless.
    """

    def digests(pairs: BytePairs, text: str) -> tuple[int, str, str]:
        ids = pairs.encode(text)
        return len(ids) // 4, sha256(ids).hexdigest(), sha256(pairs.decode(ids).encode()).hexdigest()

    return _keyed_texts(docs).mapInArrow(
        _per_text(vocabulary_path(tokenizer_dir), digests, ["n_tokens", "ids_sha256", "decoded_sha256"],
                  [pa.int64(), pa.string(), pa.string()]),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Id counts and round-trip digests of every document of the corpus."""
    return round_trip_digests(spark.read.parquet(f"{root}/documents.parquet"))
