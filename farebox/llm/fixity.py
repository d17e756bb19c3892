"""Fixity audit of replicated archives with hash trees.

Every record of an archive file is hashed. Ranges of offsets are hashed over what they
hold, wider ranges over narrower ones, up to one root for each file. Two replicas with
equal roots are equal. Where roots differ, only the ranges under a differing range are
compared, down to the damaged records.

All nodes come from grouped aggregates. Records at one offset are summed up first, so
even an index that repeats an offset very often makes no large group, and a range never
has more children than the fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.staging import stage

#: Bits of an offset under a range of the lowest level, and bits added by each level.
LEAF_BITS, LEVEL_BITS = 10, 5


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(F.transform(F.array_sort(parts), lambda p: F.concat_ws(":", p["at"], p["digest"])), ","), 256)


def record_hashes(records: DataFrame, file: str = "file", offset: str = "offset", payload: str = "payload") -> DataFrame:
    """``(file, at, digest)``: one row for each offset of each file. A null file or
    offset is a value of its own, a null payload differs from an empty one."""
    one = F.sha2(F.coalesce(F.concat(F.lit("+"), F.col(payload).cast("string")), F.lit("-")), 256)
    if dict(records.dtypes)[payload] == "binary":
        one = F.sha2(F.coalesce(F.concat(F.lit(b"+"), F.col(payload)), F.lit(b"-")), 256)
    hashed = records.select(F.coalesce(F.col(file).cast("string"), F.lit("")).alias("file"),
                            F.coalesce(F.col(offset).cast("long"), F.lit(-1)).alias("at"), one.alias("digest"))
    quarter = [F.sum(F.conv(F.substring("digest", 1 + 15 * k, 15), 16, 10).cast("decimal(38,0)")).alias(f"s{k}") for k in range(4)]
    sums = hashed.groupBy("file", "at").agg(F.count("*").alias("n"), F.min("digest").alias("one"), *quarter)
    many = F.sha2(F.concat_ws(":", "n", *(f"s{k}" for k in range(4))), 256)
    return sums.select("file", "at", F.when(F.col("n") == 1, F.col("one")).otherwise(many).alias("digest"))


def build_tree(records: DataFrame, levels: int, name: str) -> list[DataFrame]:
    """The nodes of the trees of all files by level: ``records`` first, roots last."""
    tree = [records]
    for level in range(levels):
        width = LEAF_BITS if level == 0 else LEVEL_BITS
        up = tree[-1].groupBy("file", F.shiftright("at", width).alias("up")).agg(
            _digest(F.collect_list(F.struct("at", "digest"))).alias("digest"))
        tree.append(stage(up.withColumnRenamed("up", "at"), f"{name}-{level}"))
    return tree


def audit_replicas(left: DataFrame, right: DataFrame, file: str = "file", offset: str = "offset",
                   payload: str = "payload") -> DataFrame:
    """``(file, offset, damage)`` for every offset where two replicas differ: ``changed``,
    or ``missing`` from one side (``missing_left``, ``missing_right``). Equal replicas, and
    two empty ones, give an empty result. Other columns are not compared."""
    names = {"file": file, "offset": offset, "payload": payload}
    records = [stage(record_hashes(side, **names), "records") for side in (left, right)]
    last = records[0].unionByName(records[1]).agg(F.max("at")).first()[0] or 0
    levels = 1 + max(0, -(-(last.bit_length() - LEAF_BITS) // LEVEL_BITS))
    trees = [build_tree(side, levels, "ranges") for side in records]
    suspects = None
    for level in range(levels, -1, -1):
        sides = [t[level] for t in trees]
        if suspects is not None:
            width = LEAF_BITS if level == 0 else LEVEL_BITS
            under = suspects.select("file", F.col("at").alias("up"))
            sides = [s.withColumn("up", F.shiftright("at", width)).join(under, ["file", "up"], "left_semi").drop("up") for s in sides]
        a, b = (s.withColumnRenamed("digest", d) for s, d in zip(sides, ("a", "b")))
        suspects = a.join(b, ["file", "at"], "full").filter(~F.col("a").eqNullSafe(F.col("b")))
        if level:
            suspects = stage(suspects, f"suspects-{level}")
            if suspects.isEmpty():
                break
    damage = F.when(F.col("a").isNull(), "missing_left").when(F.col("b").isNull(), "missing_right").otherwise("changed")
    return suspects.select("file", F.col("at").alias("offset"), damage.alias("damage"))
