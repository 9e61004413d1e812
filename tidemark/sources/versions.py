"""Tables that change in one step: readers see the version before a change or the one after it.

Rows are stored in parts, such as months. A change writes its parts into a new folder beside the old
ones and then adds one small file that names the folder of every part. That file appears whole or not
at all, so a job that is lost at any point leaves the last complete version. Folders of earlier versions
stay, as others may still be reading them; clear them with the storage's own expiry rules.

A table has one writer at a time. Part names are plain text without characters that paths escape.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_VERSION_SCHEMA = "version long, part string, folder string"


def _current(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The latest version's number and the folder of each of its parts; 0 and none before the first."""
    try:
        versions = spark.read.schema(_VERSION_SCHEMA).parquet(f"{path}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    latest = versions.where(F.col("version") == versions.agg(F.max("version")).scalar()).collect()
    return max((row["version"] for row in latest), default=0), {row["part"]: row["folder"] for row in latest if row["part"]}


def _publish(spark: SparkSession, path: str, version: int, folders: dict[str, str]) -> None:
    rows = [(version, part, folder) for part, folder in sorted(folders.items())] or [(version, None, None)]
    spark.createDataFrame(rows, _VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def read_parts(spark: SparkSession, path: str, schema: str, parts: Collection[str] | None = None, by: str = "part") -> DataFrame:
    """The current rows of the table at ``path``, or only those of ``parts``; none if it doesn't exist yet.

    ``schema`` leaves out the column ``by`` that the table is cut by.
    """
    _, folders = _current(spark, path)
    wanted = [f"{path}/data/{folder}/{by}={part}" for part, folder in folders.items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, path: str, by: str) -> None:
    """Replace the parts that ``rows`` fall into, all in one step, and keep the others.

    ``rows`` may be computed from the table itself, as no file is overwritten.
    """
    spark = rows.sparkSession
    folder = uuid.uuid4().hex
    rows.write.partitionBy(by).parquet(f"{path}/data/{folder}")
    written = spark.read.schema(f"{by} string").parquet(f"{path}/data/{folder}").select(by).distinct().collect()
    version, folders = _current(spark, path)
    _publish(spark, path, version + 1, folders | {row[by]: folder for row in written})
