"""Operators for building dimensions: best row per key, majority vote, dense
surrogate ids, rule labels, and merging a batch into a published table.

The per-key choices are aggregates over a struct that sorts by the priority
order (``min(struct(...))``). Unlike a window over each key, an aggregate gets
a partial (map-side) stage, so a key holding a third of all rows is reduced on
every partition before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sort_fields(order: Sequence[Column]) -> list[Column]:
    """Struct fields that sort ascending with nulls last for each order column."""
    fields = []
    for i, c in enumerate(order):
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(c.alias(f"_o{i}"))
    return fields


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                      columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the first under ``order`` (each column
    ascending, nulls last; negate a numeric column for descending). Rows
    equal in every order column must be interchangeable, or the order must be
    made total by adding columns."""
    columns = [c for c in (columns or df.columns) if c not in keys]
    best = F.min(F.struct(*_sort_fields(order),
                          F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row")))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col("_best._row").getField(c).alias(c) for c in columns]))


def pick_most_frequent(counts: DataFrame, keys: Sequence[str], value: str,
                       count_name: str) -> DataFrame:
    """From counted ``(keys, value, count)`` rows keep, per key, the value
    with the largest count, ties to the smallest value."""
    best = F.min(F.struct((-F.col(count_name)).alias("_neg"), F.col(value).alias("_v"),
                          F.col(count_name).alias("_c")))
    return (counts.groupBy(*keys).agg(best.alias("_b"))
            .select(*keys, F.col("_b._v").alias(value), F.col("_b._c").alias(count_name)))


def dense_ids_small(df: DataFrame, order: Sequence[Column], id_col: str,
                    id_type: T.DataType = T.IntegerType()) -> DataFrame:
    """Number rows 1..n in ``order`` with one global window. Only for inputs
    whose size is bounded (a catalogue of labels, a set of letters): the
    window runs in a single task."""
    w = Window.orderBy(*order)
    return df.withColumn(id_col, F.row_number().over(w).cast(id_type))


def dense_ids(df: DataFrame, order: Sequence[Column], id_col: str,
              id_type: T.DataType = T.IntegerType()) -> DataFrame:
    """Number rows 1..n in ``order`` without a single-task window.

    The rows are range-partitioned and sorted (a distributed sort), each row
    takes ``monotonically_increasing_id`` (partition index in the upper bits,
    position within the partition in the lower 33), and the sorted result is
    checkpointed so the ids cannot shift if a partition is recomputed. Each
    partition's row count then gives its offset; the offset table has one row
    per partition, so broadcasting it is bounded by the partition count.
    Rows that tie on every order column must be interchangeable.
    """
    from farebox.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    part = F.shiftright(F.col("_mid"), 33)
    tagged = ordered.withColumn("_part", part).withColumn("_local", local)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return (out.withColumn(id_col, (F.col("_offset") + F.col("_local") + 1).cast(id_type))
            .drop("_mid", "_part", "_local", "_offset"))


def label_by_rules(value: Column, rules: Sequence[tuple[Column, str | None]]) -> Column:
    """Apply ordered ``(predicate, label)`` rules where the last matching rule
    wins and unmatched rows stay null: one ``CASE`` in reverse rule order."""
    expr = None
    for predicate, label in reversed(rules):
        expr = F.when(predicate, F.lit(label)) if expr is None else expr.when(predicate, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append the ``batch`` rows whose key is not in ``target``; the batch must
    already hold one row per key. Target rows are never touched."""
    new = batch.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))
