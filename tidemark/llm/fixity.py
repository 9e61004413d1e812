"""Fixity audit of web archives: compare two replicas by Merkle trees and locate damaged records.

Every record is hashed with its offset. Ordered offset ranges hash their records, wider ranges hash the
ranges inside, and one root stands for an archive. Two replicas compare roots first and descend only
where hashes differ, so equal archives cost one comparison and damage is found in a few joins.

Defined results: a NULL payload hashes as missing content, unlike an empty one. Records stored twice at one
offset hash in the order of their content, and records without an offset count as stored at one. There,
records that both replicas hold are equal and the others are reported in the order of their hashes. A record that only one replica holds has a NULL hash on the
other side. Empty replicas are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

RANGE_BYTES = 1 << 20
FAN_OUT = 16


def warc_record(url: Column, fetched_at: Column, body: Column) -> Column:
    """A WARC/1.0 resource record with its header lines."""
    length = F.octet_length(body).cast("string")
    stamp = F.date_format(fetched_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"), F.lit("WARC-Type: resource"), F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Date: "), stamp), F.concat(F.lit("Content-Length: "), length),
    )
    return F.concat(header, F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def _joint_hash(order: str, value: str) -> Column:
    parts = F.array_sort(F.collect_list(F.struct(order, value)))
    return F.sha2(F.array_join(F.transform(parts, lambda x: F.concat_ws(":", *[x[c].cast("string") for c in (order, value)])), "|"), 256)


def merkle_tree(records: DataFrame, levels: int) -> tuple[DataFrame, list[DataFrame]]:
    """Record hashes of ``records(archive, offset, payload)`` and the ranges of each level, root last."""
    ensure_checkpoint_dir(records.sparkSession)
    leaves = records.select(
        "archive", "offset", F.coalesce(F.sha2(F.col("payload").cast("binary"), 256), F.lit("missing")).alias("hash")
    ).checkpoint()
    nodes = leaves.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(
        _joint_hash("offset", "hash").alias("hash")
    )
    tree = [nodes.checkpoint()]
    for _ in range(levels):
        nodes = tree[-1].groupBy("archive", F.floor(F.col("node") / FAN_OUT).alias("parent")).agg(
            _joint_hash("node", "hash").alias("hash")
        )
        tree.append(nodes.withColumnRenamed("parent", "node").checkpoint())
    return leaves, tree


def _differing(left: DataFrame, right: DataFrame, place: str) -> DataFrame:
    """Full comparison of two tables of hashes by archive and place."""
    a, b = left.alias("a"), right.alias("b")
    same_place = F.col("a.archive").eqNullSafe(F.col("b.archive")) & F.col(f"a.{place}").eqNullSafe(F.col(f"b.{place}"))
    # An equality that NULL archives meet too lets both sides be hashed.
    return a.join(b, same_place, "full").where(~F.col("a.hash").eqNullSafe(F.col("b.hash"))).select(
        F.coalesce("a.archive", "b.archive").alias("archive"), F.coalesce(f"a.{place}", f"b.{place}").alias(place),
        F.col("a.hash").alias("hash"), F.col("b.hash").alias("replica_hash"),
    )


def audit_replicas(records: DataFrame, replica: DataFrame) -> DataFrame:
    """``archive``, ``offset``, ``hash`` and ``replica_hash`` of every record that differs."""
    last = max(
        table.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for table in (records, replica)
    ) // RANGE_BYTES
    levels = 0
    while last:
        last //= FAN_OUT
        levels += 1
    (leaves, tree), (other_leaves, other_tree) = merkle_tree(records, levels), merkle_tree(replica, levels)
    suspect = _differing(tree[-1], other_tree[-1], "node")
    for nodes, other_nodes in zip(tree[-2::-1], other_tree[-2::-1], strict=True):
        below = [_inside(table, suspect, F.floor(F.col("node") / FAN_OUT)) for table in (nodes, other_nodes)]
        suspect = _differing(*below, "node")
    below = [_inside(table, suspect, F.floor(F.col("offset") / RANGE_BYTES)) for table in (leaves, other_leaves)]
    return _differing_records(*below)


def _differing_records(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records of either side that the other lacks, paired by archive and offset."""
    sides = [F.sum(F.when(F.col("side") == side, 1).otherwise(0)) for side in (0, 1)]
    surplus = (
        left.withColumn("side", F.lit(0)).unionByName(right.withColumn("side", F.lit(1)))
        .groupBy("archive", "offset", "hash").agg((sides[0] - sides[1]).alias("more"))
        .where("more != 0")
        .select("archive", "offset", "hash", "more", F.explode(F.sequence(F.lit(1), F.abs("more"))))
        .withColumn("number", F.row_number().over(
            Window.partitionBy("archive", "offset", F.col("more") > 0).orderBy("hash")
        ))
    )
    return surplus.groupBy("archive", "offset", "number").agg(
        F.max(F.when(F.col("more") > 0, F.col("hash"))).alias("hash"),
        F.max(F.when(F.col("more") < 0, F.col("hash"))).alias("replica_hash"),
    ).drop("number")


def _inside(table: DataFrame, suspect: DataFrame, parent: Column) -> DataFrame:
    ranges = suspect.select(F.col("archive").alias("of_archive"), F.col("node").alias("of_node"))
    return table.join(
        ranges, F.col("archive").eqNullSafe(F.col("of_archive")) & parent.eqNullSafe(F.col("of_node")), "left_semi"
    )
