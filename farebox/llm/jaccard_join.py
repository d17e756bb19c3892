"""An exact join of near-duplicate texts in the metric space of shingle sets.

Two texts are linked if the Jaccard distance of their sets of five-word shingles is
at most a radius. The join works on classes: texts with equal sets are at distance
zero and count once.

**Cells.** Unrelated texts are all at distance one from each other, so cells around
pivot texts can only tell related texts apart. A first pass finds which texts can be
related at all: with every set in the same random order, two sets within the radius
share a known number of shingles in the first part of both. Texts that share fewer with
all others together are alone. For the rest, each of the rarest shingles of a text that
another text has as well makes a cell of the texts that hold it.

**Pivots.** The text of a cell with the greatest reach is its pivot. A text can have no
more in common with a partner than it shares with all others together, which bounds the
size of its partners: its reach. A text belongs to the pivot with which it shares most
cells (its Voronoi region), and its exact distance to that pivot is taken. Texts within
the radius are linked.

**Windows and recursion.** By the triangle inequality, two texts of one region can only
be linked if their distances to its pivot differ by no more than the radius. Cells that
are not yet one component are joined again with more pivots each time, over the pairs
that lie in that window and in reach of each other, until every cell is settled. Texts
that nothing left in their cell can reach drop out. No cell emits all its pairs while
components can settle it, and no pair within the radius is missed.

**Sketches.** Many texts made from one text can lie just outside the radius of each other.
A sketch marks a bit for every shingle of a text. A bit that only one of two texts has stands
for a shingle that the other lacks, which bounds what they have in common. So the
join gives out few pairs that are not linked, however many texts a cell holds.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.staging import stage
from farebox.llm.words import mix, run_hashes, slices, whole_hash, word_hashes, words
from farebox.operators.graph import components

#: Words of a shingle, and the least similarity of linked texts.
SHINGLE, SIMILARITY = 5, Fraction(4, 5)

#: Share of a set by which its first part is longer than one common shingle needs.
_SPARE = Fraction(1, 10)

#: Length of a sketch in 64-bit numbers.
_SKETCH = 16

#: Candidate classes or pairs up to which they are sent to all executors instead of shuffling texts or sets.
_BROADCAST_KEYS = 1_000_000


def shingle_sets(texts: pa.Array, n: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, with A-Z taken as a-z. A text
    of fewer words has its whole sequence as one shingle; one without words has none."""
    sets = []
    for a, b in slices(texts):
        w = words(texts.slice(a, b - a))
        hashes = word_hashes(w, lower=True)
        runs = run_hashes(hashes, n)
        for i, j in zip(w.first[:-1], w.first[1:]):
            if j - i >= n:
                found = np.sort(runs[i : j - n + 1])
                sets.append(found[np.append(True, found[1:] != found[:-1])])
            else:
                sets.append(np.array([whole_hash(hashes[i:j])] if j > i else [], np.uint64))
    return sets


def _part(size: int, similarity: Fraction) -> int:
    """Length of the first part of a set, of which a partner shares more than the spare share."""
    return min(size, size - -(-size * similarity.numerator // similarity.denominator) + 1 + int(size * _SPARE))


def _node(shingles: np.ndarray) -> int | None:
    """A hash of a whole set; equal sets are one class."""
    if not len(shingles):
        return None
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _sliced(batches):
    """Batches of ``(key, text)`` in parts of bounded size, as the sets of a text take more room than the text."""
    for batch in batches:
        for a, b in slices(batch.column(1)):
            yield batch.slice(a, b - a)


def _classes(docs: DataFrame, key: str, text: str, similarity: Fraction) -> DataFrame:
    """Every row with its set's size, a hash of the set, and the first part of the set."""
    kind = docs.schema[key].dataType.simpleString()

    def find(batches):
        for batch in _sliced(batches):
            sets = shingle_sets(batch.column(1))
            parts = [s[: _part(len(s), similarity)] for s in sets]
            nodes = [_node(s) if k.is_valid else None for k, s in zip(batch.column(0), sets)]
            offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            flat = np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["key", "size", "node", "part"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        find, f"key {kind}, size long, node long, part array<long>")


def _scaled(share: Fraction) -> Column:
    return F.floor(F.col("size") * share.numerator / share.denominator).cast("int")


def _shared(held: DataFrame) -> DataFrame:
    """Adds to ``(node, shingle)`` in how many classes a shingle is; those of one class go.

    The count and the join read the same exchange, which needs the same filter on both sides.
    A text holds a shingle once, so even a shingle of all texts is a small part of the rows."""
    dealt = held.filter("node is not null and shingle is not null").repartition("shingle")
    counts = dealt.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("lo"), F.max("node").alias("hi"))
    return dealt.join(counts.filter("lo <> hi").select("shingle", "n"), "shingle")


def _related(rows: DataFrame, classes: DataFrame, similarity: Fraction) -> DataFrame:
    """``(node, size, key)`` of the classes that share enough with others to have a partner.

    Two partners share more than the spare part of the smaller set; the smallest possible
    partner sets the bound. Every copy of a text brings the same shingles, so the number of
    copies divides out and the sets need no shuffle to take one of each."""
    least = _scaled(_SPARE * similarity) + 1
    held = _shared(rows.select("node", F.explode("part").alias("shingle"))).groupBy("node").agg(F.count("*").alias("n"))
    return held.join(classes, "node").filter(F.col("n") >= least * F.col("copies")).select("node", "size", "key")


def _cells(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """``(node, size, reach, shingle)``: the cells of every class, one for each shared shingle
    among its rarest, of which partners have at least one in common. ``reach`` is the size
    of its largest possible partner, times the numerator of ``similarity``."""
    shared = _shared(sets.select("node", F.explode("members").alias("shingle"))).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("s")).join(sets.select("node", "size"), "node")
    rarest = F.col("size") - F.ceil(F.col("size") * similarity.numerator / similarity.denominator).cast("int") + 1
    room = (rarest - (F.col("size") - F.size("s"))).cast("int")
    reach = F.size("s") * (similarity.numerator + similarity.denominator) - F.col("size") * similarity.numerator
    return (shared.filter(room > 0).select("node", "size", reach.alias("reach"), F.explode(F.slice("s", 1, room)).alias("s"))
            .select("node", "size", "reach", "s.shingle"))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for every shingle of a set; several shingles may have the same one."""
    marked = np.zeros(_SKETCH * 64, np.uint8)
    marked[(shingles % np.uint64(len(marked))).astype(np.int64)] = 1
    return np.packbits(marked).view(np.int64)


def _sets(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """``(node, size, members, sketch)``: the whole sets of the classes in ``wanted (key, node)``, once
    for each row with that key and set."""
    few = wanted.count() <= _BROADCAST_KEYS
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    chosen = rows.join(F.broadcast(wanted) if few else wanted, "key").select("node", "text")

    def packed(batches):
        for batch in _sliced(batches):
            sets = [(k, s) for k, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))) if _node(s) == k]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in sets], pa.int64()), pa.array([len(s) for _, s in sets], pa.int64()),
                 pa.array([s.view(np.int64) for _, s in sets], pa.list_(pa.int64())),
                 pa.array([_sketch(s) for _, s in sets], pa.list_(pa.int64()))], ["node", "size", "members", "sketch"])

    return chosen.mapInArrow(packed, "node long, size long, members array<long>, sketch array<long>")


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``common``, the size of the intersection, to pairs ``(a, b, size_a, size_b)``."""
    pairs = stage(pairs, "pairs")
    few = pairs.count() <= _BROADCAST_KEYS
    partners = pairs.select("b").distinct()
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("_left")).join(F.broadcast(pairs) if few else pairs, "a")
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("_right")).join(
        F.broadcast(partners) if few else partners, "b", "left_semi")
    return left.join(right, "b").select(*pairs.columns, F.size(F.array_intersect("_left", "_right")).cast("long").alias("common"))


def _links(measured: DataFrame, similarity: Fraction) -> DataFrame:
    union = F.col("size_a") + F.col("size_b") - F.col("common")
    return measured.filter(F.col("common") * similarity.denominator >= union * similarity.numerator).select("a", "b")


def _comparable(similarity: Fraction) -> Column:
    """Whether two sets are close enough in size and in reach of each other."""
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    near = small * similarity.denominator >= large * similarity.numerator
    return near & (F.col("reach_a") >= F.col("size_b") * similarity.numerator) & (F.col("reach_b") >= F.col("size_a") * similarity.numerator)


def _sketches(sets: DataFrame) -> DataFrame:
    """``(node, marks, w0, w1, ...)``: each class's sketch, one column for each number, and how many bits it has."""
    return sets.select("node", *[F.col("sketch")[k].alias(f"w{k}") for k in range(_SKETCH)]).withColumn(
        "marks", F.expr(" + ".join(f"bit_count(w{k})" for k in range(_SKETCH))))


def _alike(similarity: Fraction) -> Column:
    """Whether the sketches of two sets allow them to have enough shingles in common. Every
    bit that only one of them has is a shingle that the other lacks."""
    both = F.expr(" + ".join(f"bit_count(w{k} & w{k}_b)" for k in range(_SKETCH)))
    most = both + F.least(F.col("size_a") - F.col("marks"), F.col("size_b") - F.col("marks_b"))
    return most * (similarity.numerator + similarity.denominator) >= (F.col("size_a") + F.col("size_b")) * similarity.numerator


def _labels(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The component of every node; a node without links is its own."""
    found = components(links, "a", "b")
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after further links, which join whole components: only the labels at their ends are searched."""
    ends = links
    for end in ("a", "b"):
        ends = ends.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}")), end)
    found = components(ends.select("label_a", "label_b").distinct(), "label_a", "label_b").withColumnRenamed("node", "label")
    return labels.join(found, "label", "left").select("node", F.coalesce("component", "label").alias("label"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    similarity: Fraction = SIMILARITY) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row: the size of its shingle set and
    the smallest key among the texts reachable from it by links.

    A null text, or one without words, has no shingles and is linked to nothing, and
    neither is a row with a null key. Equal and repeated rows share a component. Columns other than the key are left out."""
    rows = stage(_classes(docs, key, text, similarity), "shingles")
    one_each = (rows.filter("node is not null").groupBy("node")
                .agg(F.min("key").alias("key"), F.first("size").alias("size"), F.count("*").alias("copies")))
    related = stage(_related(rows, one_each, similarity), "related")
    sets = stage(_sets(docs, related.select("key", "node"), key, text), "sets")
    if not sets.groupBy("node").count().filter("count > 1").isEmpty():
        sets = stage(sets.dropDuplicates(["node"]), "sets")
    cells = stage(_cells(sets, similarity), "cells")
    nodes = stage(cells.select("node").distinct(), "candidates")

    pivots = cells.groupBy("shingle").agg(F.max(F.struct("reach", "node", "size")).alias("pivot"))
    shared = (cells.join(pivots, "shingle").filter("node <> pivot.node")
              .select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("reach").alias("reach_a"),
                      F.col("pivot.node").alias("b"), F.col("pivot.size").alias("size_b"), F.col("pivot.reach").alias("reach_b"))
              .filter(_comparable(similarity)).groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("n")))
    home = shared.groupBy("a", "size_a").agg(F.max(F.struct("n", "b", "size_b")).alias("h")).select("a", "size_a", "h.b", "h.size_b")
    regions = stage(_measured(home, sets), "regions")
    links = _links(regions, similarity)
    distance = 1 - F.col("common") / (F.col("size_a") + F.col("size_b") - F.col("common"))
    placed = regions.select(F.col("a").alias("node"), F.col("b").alias("home"), distance.alias("far"))

    count = 16
    labels = stage(_labels(links, nodes.select("node")), "labels")
    open_cells = cells
    while True:
        known = open_cells.select("node", "size", "reach", "shingle").join(labels, "node")
        mixed = known.groupBy("shingle").agg(
            F.min("label").alias("lo"), F.max("label").alias("hi"), F.min("size").alias("least"), F.max("reach").alias("most")).filter("lo <> hi")
        within = (F.col("reach") >= F.col("least") * similarity.numerator) & (F.col("most") >= F.col("size") * similarity.numerator)
        open_cells = stage(known.join(mixed, "shingle").filter(within).select(*known.columns).join(_sketches(sets), "node"), "open")
        if open_cells.isEmpty():
            break
        rank = F.row_number().over(Window.partitionBy("shingle").orderBy(F.desc("reach"), F.desc("node")))
        ahead = open_cells.withColumn("rank", rank).filter(F.col("rank") <= count)
        pivots = ahead.select("shingle", F.col("node").alias("b"), F.col("size").alias("size_b"),
                              F.col("reach").alias("reach_b"), F.col("label").alias("label_b"),
                              *[F.col(c).alias(f"{c}_b") for c in ("marks", *(f"w{k}" for k in range(_SKETCH)))])
        pairs = (open_cells.withColumnsRenamed({"node": "a", "size": "size_a", "reach": "reach_a"}).join(pivots, "shingle")
                 .filter("(reach_a, a) < (reach_b, b) and label <> label_b").filter(_comparable(similarity)).filter(_alike(similarity))
                 .select("a", "b", "size_a", "size_b").distinct())
        pairs = _in_window(pairs, placed, similarity)
        links = stage(_links(_measured(pairs, sets), similarity), "links")
        if not links.isEmpty():
            labels = stage(_merged(labels, links), "labels")
        open_cells = open_cells.drop("label").join(ahead.select("shingle", "node"), ["shingle", "node"], "left_anti")
        count *= 16

    named = rows.select("key", "size", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = named.filter("label is not null").groupBy("label").agg(F.min("key").alias("component_id"))
    return named.join(least, "label", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def _in_window(pairs: DataFrame, placed: DataFrame, similarity: Fraction) -> DataFrame:
    """Drops pairs of one region whose distances to its pivot differ by more than the radius."""
    radius = float(1 - similarity) + 1e-9
    left = placed.select(F.col("node").alias("a"), F.col("home").alias("_home_a"), F.col("far").alias("_far_a"))
    right = placed.select(F.col("node").alias("b"), F.col("home").alias("_home_b"), F.col("far").alias("_far_b"))
    apart = (F.col("_home_a") == F.col("_home_b")) & (F.abs(F.col("_far_a") - F.col("_far_b")) > radius)
    return (pairs.join(left, "a", "left").join(right, "b", "left")
            .filter(~F.coalesce(apart, F.lit(False))).select(*pairs.columns))


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that have the smallest key of their component, with all columns."""
    found = near_duplicates(docs, key, text)
    first = found.filter(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_key")).distinct()
    return docs.join(first, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
