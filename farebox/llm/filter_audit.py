"""What each filter removes, for every order in which the filters could run.

Every text is judged once by all filters. The documents of a part of the corpus are then
counted by the set of filters they fail, and these few counts become a decision diagram:
each level asks one filter, each branch knows how many documents take it. Exchanging two
neighbouring levels changes only those levels, so the diagram passes through all orders
one exchange at a time. In each order the path of documents that pass every filter so far
tells what is kept after a step and what its filter removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.words import mix, slices, word_hashes, words

#: The filters by letter and the measurements that a text fails them with. ``E``, a copy of
#: an earlier text, depends on the other documents and comes last.
FAILS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "n_signs > 0",
}
COPY = "E"
FILTERS = "".join(FAILS) + COPY

MEASURES = ("n_words", "n_distinct", "n_chars", "n_capitals", "n_signs")

#: What is added up: documents, and those labelled as good and as toxic.
WEIGHTS = ("n", "good", "toxic")

RESULT = """filter_order string, step int, kept long, removed long, redundant long, unique_fails long,
    good_lost long, toxic_lost long, shapley long"""

_SIGN = np.zeros(256, bool)
_SIGN[list(b"#$%&*|")] = True


def _measure(texts: pa.Array) -> np.ndarray:
    w = words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(w.first))
    different = np.unique(mix(word_hashes(w) + mix(text.astype(np.uint64))), return_index=True)[1]

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(marks), w.offsets))

    return np.stack([np.diff(w.first), np.bincount(text[different], minlength=len(texts)),
                     per_text((w.data & 0xC0) != 0x80), per_text((w.data >= 65) & (w.data <= 90)), per_text(_SIGN[w.data])])


def _measures(texts: pa.Array) -> pa.Array:
    parts = [_measure(texts.slice(a, b - a)) for a, b in slices(texts)]
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), int)
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in table], list(MEASURES))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``key, part, failed, digest`` of every document: the bits of the filters that its own
    text fails, and what tells equal texts. A null text or part counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    measured = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                           F.unhex(F.sha2(whole, 256)).alias("digest"),
                           arrow_udf(_measures, ", ".join(f"{m} long" for m in MEASURES)).asNondeterministic()(F.col(text)).alias("m"))
    bits = " + ".join(f"if({rule}, {1 << k}, 0)" for k, rule in enumerate(FAILS.values()))
    return measured.select("key", "part", "digest", "m.*").select("key", "part", "digest", F.expr(bits).alias("failed"))


def count_failures(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by the set of filters they fail.

    The first document of each text is not a copy, the others are. Equal texts fail the same
    filters otherwise, so the copies are what remains of all documents when the first ones are
    taken off, and no document has to meet its copies. If rows repeat a key, one of them counts
    as first. ``labels`` holds ``doc_id``, ``quality`` and ``toxic``."""
    marks = labels.groupBy(F.col("doc_id").alias("key")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    rows = judged.join(marks, "key", "left").select(
        "digest", F.struct("key", "part", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")).alias("doc"))
    texts = rows.groupBy("digest", "doc.part", "doc.failed").agg(
        F.min("doc").alias("first"), F.count("*").alias("n"), F.sum("doc.good").alias("good"), F.sum("doc.toxic").alias("toxic"))
    is_first = F.when(F.col("first") == F.min("first").over(Window.partitionBy("digest")), 1).otherwise(0)
    texts = texts.withColumn("is_first", is_first)
    first = [F.col("is_first").cast("long"), *[(F.col("is_first") * F.col(f"first.{w}")).cast("long") for w in WEIGHTS[1:]]]
    moved = texts.select("part", F.inline(F.array(
        F.struct(F.col("failed"), *[x.alias(w) for w, x in zip(WEIGHTS, first)]),
        F.struct((F.col("failed") + (1 << len(FAILS))).alias("failed"), *[(F.col(w) - x).alias(w) for w, x in zip(WEIGHTS, first)]))))
    return moved.groupBy("part", "failed").agg(*[F.sum(w).alias(w) for w in WEIGHTS])


class Node(NamedTuple):
    """Documents that reach a question, and where those that pass and fail go on."""

    total: tuple[int, ...]
    passes: Node | None
    fails: Node | None


class Diagram:
    """Counts by failure mask, as a diagram whose levels can be exchanged. Equal branches are
    one node."""

    def __init__(self, counts: Mapping[int, Sequence[int]], filters: str = FILTERS):
        self.order = list(filters)
        self.nodes: dict[tuple, Node] = {}
        zero = (0,) * len(next(iter(counts.values()), WEIGHTS))

        def build(level: int, mask: int) -> Node:
            if level == len(filters):
                return self.node(tuple(counts.get(mask, zero)))
            return self.join(build(level + 1, mask), build(level + 1, mask | 1 << level))

        self.root = build(0, 0)

    def node(self, total: tuple[int, ...], passes: Node | None = None, fails: Node | None = None) -> Node:
        return self.nodes.setdefault((total, id(passes), id(fails)), Node(total, passes, fails))

    def join(self, passes: Node, fails: Node) -> Node:
        return self.node(tuple(a + b for a, b in zip(passes.total, fails.total)), passes, fails)

    def exchange(self, level: int) -> None:
        """Asks the filter of the next level first. Levels above and below keep their questions."""
        done: dict[int, Node] = {}

        def rebuild(node: Node, depth: int) -> Node:
            if id(node) not in done:
                if depth:
                    done[id(node)] = self.join(rebuild(node.passes, depth - 1), rebuild(node.fails, depth - 1))
                else:
                    a, b = node.passes, node.fails
                    done[id(node)] = self.join(self.join(a.passes, b.passes), self.join(a.fails, b.fails))
            return done[id(node)]

        self.root = rebuild(self.root, level)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Node, Node]]:
        """Each filter with the documents that remain after it and those that it removes."""
        node = self.root
        for name in self.order:
            yield name, node.passes, node.fails
            node = node.passes


def exchanges(n: int) -> Iterator[int]:
    """The levels to exchange, one after another, to pass through all orders of ``n`` once."""
    if n < 2:
        return
    down = True
    inner = exchanges(n - 1)
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        level = next(inner, None)
        if level is None:
            return
        yield level + down
        down = not down


def audit(counts: Mapping[int, Sequence[int]], filters: str = FILTERS) -> list[tuple]:
    """All orders and steps for one part, as rows of :data:`RESULT`."""
    diagram = Diagram(counts, filters)
    failing = {f: sum(c[0] for mask, c in counts.items() if mask >> k & 1) for k, f in enumerate(filters)}
    alone = {f: counts.get(1 << k, (0,))[0] for k, f in enumerate(filters)}
    orders = {}
    for level in (None, *exchanges(len(filters))):
        if level is not None:
            diagram.exchange(level)
        orders["".join(diagram.order)] = [(f, kept.total, lost.total) for f, kept, lost in diagram.steps()]
    shapley = dict.fromkeys(filters, 0)
    for steps in orders.values():
        for f, _, lost in steps:
            shapley[f] += lost[0]
    return [(order, k, kept[0], lost[0], failing[f] - lost[0], alone[f], lost[1], lost[2], shapley[f])
            for order, steps in orders.items() for k, (f, kept, lost) in enumerate(steps, 1)]


def audit_filters(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """One row for each part, order of the filters and step, zeros included.

    ``kept`` documents remain after the step, its filter ``removed`` some, others that fail it
    were gone before (``redundant``), and ``unique_fails`` fail no other filter. ``good_lost``
    and ``toxic_lost`` are labelled documents among the removed. ``shapley`` adds up what the
    filter removes over all orders. An empty table has no parts and gives no rows."""
    counts = count_failures(judge(docs, key, text, part), labels)

    def run(rows: pa.Table) -> pa.Table:
        columns = rows.to_pydict()
        masks = dict(zip(columns["failed"], zip(*(columns[w] for w in WEIGHTS))))
        found = list(zip(*audit(masks)))
        schema = pa.schema([("part", pa.string()), *((c.split()[0], {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}[c.split()[1]]) for c in RESULT.split(","))])
        return pa.table([[columns["part"][0]] * len(found[0]), *found], schema=schema)

    return counts.groupBy("part").applyInArrow(run, f"part string, {RESULT}")
