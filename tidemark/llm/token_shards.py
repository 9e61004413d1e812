"""Write a corpus as token ids in training order: fixed-length sequences in shuffled slots.

Texts are encoded, ended by the end-of-text id and packed into sequences of equal length. A keyed
permutation gives every sequence its slot: a Feistel network over the next power of four, applied
again while the result lies outside the range, so it is a bijection for any number of sequences and
needs no table. Shards hold a fixed number of slots and every record has the same stride, so the
record of slot ``s`` starts at byte ``s % per_shard * stride`` of shard ``s // per_shard``. Training
reads shards in sequence and resumes at any slot.

Strings that look like special tokens are encoded as ordinary text, so no document can end another.

Defined results: a NULL or empty text adds just an end-of-text id. The last sequence of every task is
filled up with that id; ``n_tokens`` counts the ids before the filling. An empty table writes nothing.
"""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator
from functools import cache
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import WORD_PATTERN, byte_pairs, vocabulary_path
from tidemark.llm.text_arrays import mix
from tidemark.session import ensure_checkpoint_dir

SEQUENCE_TOKENS = 1024
SEQUENCES_PER_SHARD = 1 << 14
KEY = 20_240
RANKS = "byte_bpe_50k.tiktoken"
# The library's pattern matcher gives up on longer runs of white space.
_LONGEST_RUN = 100_000
_LONG_RUN = re.compile(rf"\s{{{_LONGEST_RUN}}}")
_ROUNDS = 4
# Ids of a whole text repeat far apart, so larger pages and a wider search store them in an eighth less space.
_SMALL_FILES = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9", "parquet.page.size": str(1 << 24)}


def training_slots(numbers: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """The slot of each sequence number: a permutation of ``0 .. count - 1`` chosen by ``key``."""
    half = np.uint64(max(1, -(-(max(count, 2) - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key))
    slots = numbers.astype(np.uint64)
    outside = np.ones(len(slots), dtype=bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for round_key in keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        slots[outside] = (left << half) | right
        outside = slots >= count
    return slots.astype(np.int64)


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a file of ranked tokens; the id after the last one ends a text."""
    with open(path, "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pack_sequences(docs: DataFrame, length: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """``first_doc``, ``n_tokens`` and ``tokens`` (unsigned 16-bit ids) of every packed sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(path)

        def encoded(text: str) -> bytes:
            if len(text) > _LONGEST_RUN and _LONG_RUN.search(text):
                # The same vocabulary, merged pair by pair.
                ids = np.frombuffer(byte_pairs(vocabulary_path(tokenizer_dir)).encode_plain(text), dtype="<u4")
            else:
                ids = np.array(encoding.encode_ordinary(text))
            return ids.astype("<u2").tobytes()

        end = np.array([encoding.n_vocab], dtype="<u2").tobytes()
        stride = 2 * length
        rest, rest_doc = b"", None

        def rows(docs_of: list, tokens: list[bytes], counts: list[int]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(docs_of, pa.int64()), pa.array(counts, pa.int32()), pa.array(tokens, pa.binary())],
                ["first_doc", "n_tokens", "tokens"],
            )

        for batch in batches:
            docs_of, tokens = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if not rest:
                    rest_doc = doc
                rest += encoded(text or "") + end
                whole = len(rest) // stride
                for i in range(whole):
                    docs_of.append(doc if i else rest_doc)
                    tokens.append(rest[i * stride : (i + 1) * stride])
                if whole:
                    rest, rest_doc = rest[whole * stride :], doc
            if tokens:
                yield rows(docs_of, tokens, [length] * len(tokens))
        if rest:
            yield rows([rest_doc], [rest + end * (length - len(rest) // 2)], [len(rest) // 2])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        pack, "first_doc long, n_tokens int, tokens binary"
    )


def write_training_order(docs: DataFrame, folder: str, length: int = SEQUENCE_TOKENS,
                         per_shard: int = SEQUENCES_PER_SHARD, key: int = KEY,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``folder``/sequences (as packed) and ``folder``/shards; return one row per slot.

    The packed sequences are stored once, so their numbers (rows of the files before, plus the row in
    the file) stay the same whatever task fails later.
    """
    spark = docs.sparkSession
    pack_sequences(docs, length, tokenizer_dir).write.options(**_SMALL_FILES).parquet(f"{folder}/sequences")
    packed = spark.read.parquet(f"{folder}/sequences").select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number")
    )
    # One row per file that a task wrote: small beside the sequences, which stay where they are.
    files = packed.groupBy("file").count()
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    count = packed.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(training_slots(numbers.to_numpy(), count, key))

    # Ids of one sequence are too mixed for the fast compression of shuffles, which would leave a sixth more.
    @F.pandas_udf("binary")
    def squeezed(tokens: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd")
        return tokens.map(lambda record: codec.compress(record, asbytes=True))

    @F.pandas_udf("binary")
    def restored(tokens: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd")
        return tokens.map(lambda record: codec.decompress(record, 2 * length, asbytes=True))

    placed = packed.join(F.broadcast(files), "file").select(
        slot(F.col("before") + F.col("number")).alias("slot"), "first_doc", "n_tokens", "tokens"
    ).withColumn("shard", F.floor(F.col("slot") / per_shard))
    if count:
        # Each record ends in a line feed, which belongs to its stride.
        (
            placed.select("shard", "slot", squeezed("tokens").alias("tokens"))
            .repartitionByRange(-(-count // per_shard), "shard").sortWithinPartitions("shard", "slot")
            .select("shard", restored("tokens").cast("string").alias("value"))
            .write.partitionBy("shard").text(f"{folder}/shards")
        )
    return placed.select(
        "slot", "shard", (F.col("slot") % per_shard * (2 * length + 1)).alias("byte_offset"),
        "first_doc", "n_tokens", F.xxhash64("tokens").alias("checksum"),
    )


def read_training_order(spark: SparkSession, folder: str, first_slot: int = 0, length: int = SEQUENCE_TOKENS,
                        per_shard: int = SEQUENCES_PER_SHARD) -> DataFrame:
    """``slot`` and ``tokens`` from ``first_slot`` on; earlier shards aren't opened."""
    stride = 2 * length + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content").to_pylist(), strict=True):
                records = range(max(0, first_slot - shard * per_shard), len(content) // stride)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard * per_shard + i for i in records], pa.int64()),
                     pa.array([content[i * stride : (i + 1) * stride - 1] for i in records], pa.binary())],
                    ["slot", "tokens"],
                )

    shards = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(
        f"{folder}/shards"
    )
    number = F.regexp_extract("path", r"shard=(\d+)", 1).cast("long")
    return shards.select(number.alias("shard"), "content").where(F.col("shard") >= first_slot // per_shard).mapInArrow(
        cut, "slot long, tokens binary"
    )


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents of the corpus in training order and return where every sequence went."""
    folder = f"{ensure_checkpoint_dir(spark)}/training-{uuid4().hex}"
    return write_training_order(spark.read.parquet(f"{root}/documents.parquet"), folder)
