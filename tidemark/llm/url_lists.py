"""Judge page captures by the URL lists that were in force when each page was fetched.

Lists change: a domain is listed, cleared and listed again. Dated entries become validity intervals, and
every capture is joined with the entries valid at its fetch time. An entry names a domain, which
covers its subdomains, or a domain with the start of a path (``example.org/ads/banner``), which covers what lies
below it. Case, a dot after the domain and slashes at the end make no difference.

Defined results: a NULL URL, one without a host and a capture without a time match nothing. Two entries of
one list and name with the same date count as listed if either is. Repeated rows get the same result.
Columns other than those named are ignored. Without entries nothing is blocked. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^[a-z][a-z0-9+.-]*://[^/?#]+(/[^?#]*)"
_ENTRY = r"^([^/]*?)\.?(/[^/].*?)?/*$"

# Tasks that share the captures of one name, as a single site can hold a third of them.
SPREAD = 32


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``name``, ``valid_from`` and ``valid_to`` (NULL: still valid) of dated ``entries``.

    ``entries`` has ``list``, ``name``, ``dated`` and ``listed``: true where the name joins the list,
    false where it leaves.
    """
    history = Window.partitionBy("list", "name").orderBy("dated")
    return (
        entries.where("name is not null and dated is not null")
        .groupBy("list", F.regexp_replace(F.lower("name"), _ENTRY, "$1$2").alias("name"), "dated").agg(F.max("listed").alias("listed"))
        .select("list", "name", "listed", F.col("dated").alias("valid_from"), F.lead("dated").over(history).alias("valid_to"))
        .where("listed").drop("listed")
    )


def lookup_names(url: Column, deepest: Column) -> Column:
    """Every name an entry could list ``url`` under: its host's domains, alone and with up to ``deepest`` parts of the path."""
    lowered = F.lower(url)
    labels = F.split(F.regexp_replace(F.regexp_extract(lowered, _HOST, 1), r"\.$", ""), r"\.")
    parts = F.array_remove(F.split(F.regexp_extract(lowered, _PATH, 1), "/"), "")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda first: F.array_join(F.slice(labels, first, F.size(labels)), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(parts), deepest)),
        lambda depth: F.array_join(F.concat(F.array(F.lit("")), F.slice(parts, 1, depth)), "/"),
    )
    names = F.flatten(F.transform(domains, lambda domain: F.transform(paths, lambda path: F.concat(domain, path))))
    return F.when(labels[0] != "", F.array_distinct(names))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``lists`` (sorted, comma-joined) to ``captures(page_id, url, fetched_at)``.

    The history of a name is one row. Histories of names that occur are copied to ``SPREAD`` tasks, so the
    captures of one site never gather in one.
    """
    row = ["page_id", "url", "fetched_at"]
    histories = validity_intervals(entries).groupBy("name").agg(
        F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("history")
    )
    deepest = entries.agg(F.coalesce(F.max(F.size(F.split("name", "/"))) - 1, F.lit(0))).scalar()
    asked = (
        captures.where("fetched_at is not null").select(*row).withColumn("deepest", deepest)
        .select(*row, F.explode(lookup_names(F.col("url"), F.col("deepest"))).alias("name"))
        .withColumn("share", F.pmod(F.xxhash64("page_id", "fetched_at"), F.lit(SPREAD)).cast("int"))
    )
    occurring = histories.join(asked.select("name").distinct(), "name", "left_semi").withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    )
    in_force = F.filter(
        "history",
        lambda span: (span["valid_from"] <= F.col("fetched_at"))
        & (span["valid_to"].isNull() | (F.col("fetched_at") < span["valid_to"])),
    )
    found = (
        asked.join(occurring, ["name", "share"]).select(*row, F.explode(in_force).alias("hit"))
        .groupBy(*[F.col(name).alias(f"of_{name}") for name in row])
        .agg(F.array_join(F.array_sort(F.collect_set("hit.list")), ",").alias("lists"))
    )
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in row]
    return captures.select(*row).join(found, same, "left").select(
        *row, F.col("lists").isNotNull().alias("blocked"), F.coalesce("lists", F.lit("")).alias("lists")
    )
