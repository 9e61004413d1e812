"""Ingest raw feed files into the observations table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import OBSERVATION_SCHEMA, read_feed, write_feed_table


def ingest_feed(spark: SparkSession, inputs: Sequence[tuple[str, str]], out: str) -> DataFrame:
    """Read every ``(path, format)`` with the declared schema, refuse inputs lacking ``ds`` or
    ``y`` (before anything is written), store the rows partitioned by month of ``ds`` under
    ``out`` and return the stored table. Resends are kept; NaN becomes NULL."""
    frames = [read_feed(spark, path, fmt) for path, fmt in inputs]
    rows = frames[0]
    for other in frames[1:]:
        rows = rows.unionByName(other)
    write_feed_table(rows, out)
    return spark.read.parquet(out).select(*[f.name for f in OBSERVATION_SCHEMA.fields])
