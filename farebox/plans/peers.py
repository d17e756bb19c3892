"""Comparable agencies: for each agency the others most like it in size and mode mix.

The distance of two agencies is never less than the difference of their sizes alone. So
agencies are laid out by size in blocks, and each is compared with its neighbours first. The
nearest ones found bound how far away a nearer one can be. Agencies for which that is beyond
the neighbours are then sent to the other blocks within that distance, and to no others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.shipping import pickle_by_value
from farebox.operators.dimensions import dense_ids
from farebox.session import checkpoint_dir

pickle_by_value(__name__)

#: Agencies next to each other by size that make a block.
BLOCK = 500

#: Agencies of a block that are compared with the others at once.
AT_ONCE = 256

#: ``reach``: how far away a nearer agency may still be, null if there is none.
FOUND = pa.schema([("agency_id", pa.int32()), ("peer_id", pa.int32()), ("distance", pa.float64()), ("reach", pa.float64())])


def _shares(mix: pa.ListArray) -> np.ndarray:
    """The share of every mode, one column for each mode that occurs."""
    shares = mix.flatten()
    modes = shares.field("mode_id").dictionary_encode("encode")
    out = np.zeros((len(mix), len(modes.dictionary)))
    np.add.at(out, (pc.list_parent_indices(mix).to_numpy(), modes.indices.to_numpy()), shares.field("share").to_numpy())
    return out


def _nearest(rows: pa.Table, peers: int) -> pa.Table:
    """The nearest of the rows marked ``offered`` for every row marked ``open``."""
    rows = rows.combine_chunks().sort_by("agency_id")
    ids, size, asks, offered = (rows[c].to_numpy() for c in ("agency_id", "size", "open", "offered"))
    mix = _shares(rows["mix"].combine_chunks())
    asks, offered = np.flatnonzero(asks), np.flatnonzero(offered)
    first, last = rows["is_first"][0].as_py(), rows["is_last"][0].as_py()
    out = []
    for some in (asks[k : k + AT_ONCE] for k in range(0, len(asks), AT_ONCE)):
        distance = np.abs(size[some, None] - size[offered])
        for share in mix.T:
            distance += np.abs(share[some, None] - share[offered])
        distance = np.where(ids[some, None] == ids[offered], np.inf, np.round(distance, 9))
        # rows are in order of their ids, so ties go to the smaller one
        near = np.argsort(distance, axis=1, kind="stable")[:, :peers]
        distance = np.take_along_axis(distance, near, axis=1)
        reach = distance[:, -1] if near.shape[1] == peers else np.full(len(some), np.inf)
        # how much nearer an agency outside the stretch could be
        edge = np.minimum(np.inf if first else size[some] - size.min(), np.inf if last else size.max() - size[some])
        settled = (edge == np.inf) | (reach < edge - 1e-9)
        lone = np.isinf(distance)
        out.append(pa.table([
            np.repeat(ids[some], near.shape[1]), pa.array(ids[offered][near].ravel(), mask=lone.ravel()),
            pa.array(distance.ravel(), mask=lone.ravel()),
            pa.array(np.repeat(reach, near.shape[1]), mask=np.repeat(settled, near.shape[1]))], schema=FOUND))
    return pa.concat_tables(out) if out else FOUND.empty_table()


def nearest_agencies(agencies: DataFrame, peers: int = 5, block: int = BLOCK) -> DataFrame:
    """``agency_id, peer_rank, peer_id, distance`` of the nearest others of every agency.

    ``agencies`` holds ``agency_id``, ``size`` and ``mix``, an array of ``mode_id`` and
    ``share``. The distance is the difference of sizes plus all differences of shares,
    rounded to nine decimals; ties go to the smaller id. A lone agency has no peers."""
    checkpoint_dir(agencies.sparkSession)
    kind = "agency_id int, peer_id int, distance double, reach double"
    placed = dense_ids(agencies, [F.col("size"), F.col("agency_id")], "place")
    placed = placed.withColumn("home", F.floor((F.col("place") - 1) / block)).drop("place").checkpoint()
    spans = placed.groupBy(F.col("home").alias("block")).agg(F.min("size").alias("low"), F.max("size").alias("high"))
    last = F.broadcast(placed.agg(F.max("home").alias("last")))

    # each block is compared with itself and the blocks on both sides
    around = placed.select("*", F.explode(F.array(F.col("home") - 1, "home", F.col("home") + 1)).alias("block")).crossJoin(last)
    around = around.select("block", "agency_id", "size", "mix", (F.col("home") == F.col("block")).alias("open"), F.lit(True).alias("offered"),
                           (F.col("block") <= 1).alias("is_first"), (F.col("block") >= F.col("last") - 1).alias("is_last"))
    found = around.groupBy("block").applyInArrow(lambda rows: _nearest(rows, peers), kind).checkpoint()

    # the others that may be nearer are in blocks whose sizes are within reach
    waiting = placed.join(found.filter("reach is not null").select("agency_id", "reach").distinct(), "agency_id")
    within = (F.col("high") >= F.col("size") - F.col("reach") - 1e-8) & (F.col("low") <= F.col("size") + F.col("reach") + 1e-8)
    asking = waiting.join(F.broadcast(spans), within & (F.abs(F.col("block") - F.col("home")) > 1))
    sides = [rows.select("block", "agency_id", "size", "mix", F.lit(asks).alias("open"), F.lit(not asks).alias("offered"),
                         F.lit(True).alias("is_first"), F.lit(True).alias("is_last"))
             for rows, asks in ((asking, True), (placed.withColumnRenamed("home", "block"), False))]
    further = sides[0].unionByName(sides[1]).groupBy("block").applyInArrow(lambda rows: _nearest(rows, peers), kind)

    rank = F.row_number().over(Window.partitionBy("agency_id").orderBy("distance", "peer_id"))
    return (found.unionByName(further).filter("peer_id is not null").withColumn("peer_rank", rank)
            .filter(F.col("peer_rank") <= peers).select("agency_id", "peer_rank", "peer_id", "distance"))


def agency_peers(annual: DataFrame, mode_mix: DataFrame, costs: DataFrame, year: int) -> DataFrame:
    """The five agencies most like each one in ``year`` by boardings and mode mix, with the cost
    recovery of both. Agencies without boardings in that year have no peers and are none."""
    sizes = annual.filter((F.col("year") == year) & (F.col("riders") > 0)).select("agency_id", F.log("riders").alias("size"))
    shares = mode_mix.filter(F.col("year") == year).groupBy("agency_id").agg(
        F.collect_list(F.struct("mode_id", F.coalesce("share", F.lit(0.0)).alias("share"))).alias("mix"))
    empty = F.array().cast("array<struct<mode_id:string,share:double>>")
    agencies = sizes.join(shares, "agency_id", "left").withColumn("mix", F.coalesce("mix", empty))
    recovery = costs.select("agency_id", "recovery")
    peers = nearest_agencies(agencies).join(recovery, "agency_id", "left")
    theirs = recovery.select(F.col("agency_id").alias("peer_id"), F.col("recovery").alias("peer_recovery"))
    return peers.join(theirs, "peer_id", "left").select("agency_id", "peer_rank", "peer_id", "distance", "recovery", "peer_recovery")
