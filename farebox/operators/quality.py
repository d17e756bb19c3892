"""Constraint checks. File tables do not enforce keys, so the rules of a set of tables are
counted in one report, and publication stops when any of them is violated."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    pass


class Rule(NamedTuple):
    """A rule for one column: ``not_null``, ``unique``, ``foreign_key`` into the column
    ``parent[1]`` of the table ``parent[0]``, or ``max_length`` of ``width`` characters."""

    table: str
    rule: str
    column: str
    parent: tuple[str, str] | None = None
    width: int | None = None


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null keys that occur more than once, with their ``occurrences``."""
    counts = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1)


def _row_rules(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> list[DataFrame]:
    """Null and width rules: one pass over each table for all of its rules."""
    parts = []
    for name in dict.fromkeys(r.table for r in rules):
        own = [r for r in rules if r.table == name]
        # trailing spaces do not count towards a width
        broken = [F.col(r.column).isNull() if r.rule == "not_null" else F.length(F.rtrim(r.column)) > r.width for r in own]
        counts = tables[name].agg(*[F.count_if(b).alias(f"n{k}") for k, b in enumerate(broken)])
        parts.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("product"), F.lit(r.rule).alias("rule"), F.lit(r.column).alias("column"), F.col(f"n{k}").alias("violations"))
            for k, r in enumerate(own)]))))
    return parts


def _unique_rules(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> list[DataFrame]:
    """All keys of all tables, grouped once."""
    every = [tables[r.table].select(F.lit(r.table).alias("product"), F.lit(r.column).alias("column"), F.col(r.column).cast("string").alias("key")) for r in rules]
    repeated = check_unique(reduce(DataFrame.unionByName, every), ["product", "column", "key"])
    return [repeated.groupBy("product", F.lit("unique").alias("rule"), "column").agg(F.sum("occurrences").alias("violations"))]


def _foreign_key(tables: dict[str, DataFrame], rule: Rule) -> DataFrame:
    """Rows whose key is missing from the parent, counted by key before the join."""
    children = tables[rule.table].dropna(subset=[rule.column]).groupBy(F.col(rule.column).alias("key")).count()
    parents = tables[rule.parent[0]].select(F.col(rule.parent[1]).alias("key")).distinct()
    return children.join(parents, "key", "left_anti").agg(F.sum("count").alias("violations")).select(
        F.lit(rule.table).alias("product"), F.lit(rule.rule).alias("rule"), F.lit(rule.column).alias("column"), "violations")


def count_violations(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """``product, rule, column, violations``: one row for each rule, zero where it holds.
    ``unique`` counts the rows whose value occurs more than once; null is no value."""
    parts = _row_rules(tables, [r for r in rules if r.rule in ("not_null", "max_length")])
    unique = [r for r in rules if r.rule == "unique"]
    parts += _unique_rules(tables, unique) if unique else []
    parts += [_foreign_key(tables, r) for r in rules if r.rule == "foreign_key"]
    found = reduce(DataFrame.unionByName, parts)
    every = found.sparkSession.createDataFrame([r[:3] for r in rules], "product string, rule string, column string")
    return every.join(found, ["product", "rule", "column"], "left").select(
        "product", "rule", "column", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
