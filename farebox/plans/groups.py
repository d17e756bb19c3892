"""Agency ids that probably name the same operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.graph import connected_components
from farebox.plans.dimensions import agency_rows
from farebox.plans.master import Master


def name_key(c):
    """Trim outer white space, collapse inner runs to one space, upper-case."""
    return F.upper(F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))


def agency_duplicate_groups(raw: Master) -> DataFrame:
    """Ids linked, directly or through other ids, by a shared name key; one
    row per id in a group of two or more, with the group's smallest id."""
    rows = agency_rows(raw).filter(F.col("agency").isNotNull())
    edges = rows.select("agency_id", name_key(F.col("agency")).alias("name_key"))
    comp = connected_components(edges, "agency_id", "name_key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component").filter(F.col("group_size") >= 2)
            .select("agency_id", F.col("component").cast("int").alias("group_id"),
                    F.col("group_size").cast("bigint").alias("group_size")))
