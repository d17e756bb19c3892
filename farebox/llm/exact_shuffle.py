"""A uniform shuffle into shards of exact size.

How many rows each input partition sends to each shard is drawn first, from the
distribution that a uniform permutation of all rows would give (a matrix of
hypergeometric counts). Each partition then permutes its own rows and deals them
out by its counts, the rows are exchanged, and each shard permutes what it got.
Every permutation of the rows is equally likely, and shard sizes differ by one row
at most, whatever the data holds.

Rows only pass through DataFrame operations. The driver handles one count for each
input partition and shard.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from farebox.llm.staging import stage

#: Rows of a shard that are put in order together, on average.
_ROWS_PER_BIN = 250_000


def draw_hypergeometric(rng: np.random.Generator, wanted: int, other: int, drawn: int) -> int:
    """How many of ``drawn`` rows are among ``wanted`` if they come from ``wanted + other``.

    Exact for any population: the probabilities around the most likely count
    follow from their ratios, so only as many are computed as carry weight."""
    low, high = max(0, drawn - other), min(wanted, drawn)
    if low == high:
        return low
    total = wanted + other
    mode = min(high, max(low, (drawn + 1) * (wanted + 1) // (total + 2)))
    share = wanted / total
    width = 40 + int(12 * (drawn * share * (1 - share)) ** 0.5)
    low, high = max(low, mode - width), min(high, mode + width)
    up = np.arange(mode, high, dtype=float)
    down = np.arange(mode, low, -1, dtype=float)
    rising = np.cumprod((wanted - up) * (drawn - up) / ((up + 1) * (other - drawn + up + 1)))
    falling = np.cumprod(down * (other - drawn + down) / ((wanted - down + 1) * (drawn - down + 1)))
    weights = np.concatenate([falling[::-1], [1.0], rising])
    sums = np.cumsum(weights)
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], side="right").clip(0, len(sums) - 1))


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows from each partition to each shard. Its rows add up to ``counts``, its
    columns to shard sizes that differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(counts), shards), np.int64)
    for p, count in enumerate(counts):
        free = sum(room)
        for s in range(shards):
            free -= room[s]
            matrix[p, s] = draw_hypergeometric(rng, room[s], free, count)
            count -= int(matrix[p, s])
            room[s] -= int(matrix[p, s])
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int = 8, seed: int = 1) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard) to every row.

    Null, equal and repeated rows are dealt like any others. An empty table gives an
    empty result. Columns of ``df`` named like the two new ones are replaced."""
    spark = df.sparkSession
    row = df.drop("shard", "slot").select(F.struct("*").alias("_row"))
    mixed = row.withColumn("_at", F.xxhash64(F.lit(seed), F.monotonically_increasing_id()))
    # After this sort the generated id holds the partition above bit 33 and the permuted place below it.
    local = stage(mixed.sortWithinPartitions("_at").select("_row", F.monotonically_increasing_id().alias("_at")), "permuted")
    partition, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted(tuple(r) for r in local.groupBy(partition.alias("p")).agg(F.count("*").alias("n")).collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    limits = [{"p": p, "until": list(map(int, np.cumsum(m)))} for (p, _), m in zip(counts, matrix)]
    schema = T.ArrayType(T.StructType().add("p", T.LongType()).add("until", T.ArrayType(T.LongType())))
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(limits)), schema)))

    dealt = (local.withColumn("p", partition).join(F.broadcast(table), "p")
             .withColumn("shard", F.size(F.filter("until", lambda end: end <= place)))
             .select("_row", "shard", F.xxhash64(F.lit(seed + 1), "_at").alias("_order"), "_at"))
    bins = max(1, sum(n for _, n in counts) // shards // _ROWS_PER_BIN)
    dealt = dealt.withColumn("_bin", F.pmod(F.shiftright("_order", 20), F.lit(bins)).cast("int"))
    return _number(dealt).select("_row.*", "shard", "slot")


def _number(dealt: DataFrame) -> DataFrame:
    """Numbers the rows of each shard: by bin, then by order within the bin."""
    sizes = dealt.groupBy("shard", "_bin").agg(F.count("*").alias("n"))
    before: Column = F.sum("n").over(Window.partitionBy("shard").orderBy("_bin")) - F.col("n")
    starts = sizes.select("shard", "_bin", before.alias("_start"))
    rank = F.row_number().over(Window.partitionBy("shard", "_bin").orderBy("_order", "_at"))
    return (dealt.withColumn("_rank", rank).join(starts, ["shard", "_bin"])
            .withColumn("slot", F.col("_start") + F.col("_rank") - 1))
