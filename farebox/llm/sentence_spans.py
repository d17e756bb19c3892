"""Removal of passages that documents share, in spans of sentences.

A passage is repeated if the same run of :data:`SPAN_WORDS` words or more stands
earlier in the corpus, wherever its sentences begin. The first place keeps it. At every
other one the whole sentences of the run are removed. A sentence that is cut by the
end of the run stays, unless its part of the run is a repeated passage by itself or the run
holds no whole sentence; then just the repeated words go.

Comparing every run of every text would be too much to shuffle. Of all shorter runs in a
passage the one with the smallest hash is its anchor, so equal passages have equal
anchors. Only passages whose anchor occurs more than once are compared by all their words.

A sentence ends with ``.``, ``!`` or ``?`` before white space, or with its line.
Runs are compared by their words, so differences in white space do not matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.staging import stage
from farebox.llm.words import Words, mix, slices, word_hashes, words

#: Words of the shortest passage that is removed.
SPAN_WORDS = 50

_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))


def _sentence_starts(w: Words) -> np.ndarray:
    """The number of the first word of every sentence, and of the end."""
    n = len(w.start)
    if not n:
        return np.zeros(1, np.int64)
    closed = np.isin(w.data[w.end - 1], np.frombuffer(b".!?", np.uint8))
    lines = np.flatnonzero(w.data == 10)
    broken = np.searchsorted(lines, w.end[:-1]) < np.searchsorted(lines, w.start[1:])
    starts = np.ones(n + 1, bool)
    starts[1:n] = closed[:-1] | broken
    starts[w.first] = True
    return np.flatnonzero(starts)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring words; one for each start, across texts too."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    powers = np.full((2, len(hashes) + 1), 1, np.uint64)
    powers[0, 1:], powers[1, 1:] = np.uint64(_STEP), _BACK
    powers = np.multiply.accumulate(powers, axis=1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[0, :-1])])
    return mix((sums[size:] - sums[:-size]) * powers[1][: len(sums) - size])


def _sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``size`` neighbours."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def _anchors(w: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and hash of every anchor; words count from the start of the text."""
    short = size - size * 5 // 8
    value, reach = _runs(word_hashes(w), short), size - short + 1
    if len(value) < reach:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = _sliding(np.minimum, value, reach)
    edge = np.zeros(reach - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, least, edge]), reach) == value)
    owner = np.searchsorted(w.first, at, side="right") - 1
    inside = (at + short <= w.first[owner + 1]) & (w.first[owner + 1] - w.first[owner] >= size)
    at, owner = at[inside], owner[inside]
    return owner, at - w.first[owner], value[at].view(np.int64)


def anchors(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SPAN_WORDS) -> DataFrame:
    """``(key, anchor, at)``: the hash and the first word of every anchor."""
    def find(batches):
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for a, b in slices(texts):
                owner, at, value = _anchors(words(texts.slice(a, b - a)), size)
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(owner + a)), pa.array(value), pa.array(at, pa.int32())], ["key", "anchor", "at"])

    return docs.select(key, text).mapInArrow(find, f"key {docs.schema[key].dataType.simpleString()}, anchor long, at int")


def _passages(docs: DataFrame, size: int) -> DataFrame:
    """``(key, span, begin)``: every run of ``size`` words around the anchors ``at`` in ``docs (key, text, at)``."""
    before = size * 5 // 8

    def find(batches):
        for batch in batches:
            keys, texts, places = batch.columns
            for a, b in slices(texts):
                w = words(texts.slice(a, b - a))
                value, some = _runs(word_hashes(w), size), places.slice(a, b - a)
                owner = np.repeat(np.arange(b - a), some.value_lengths().to_numpy(zero_copy_only=False))
                at = w.first[owner] + some.flatten().to_numpy(zero_copy_only=False)
                low, high = np.maximum(at - before, w.first[owner]), np.minimum(at, w.first[owner + 1] - size)
                good = high >= low
                change = np.zeros(len(value) + 1, np.int64)
                np.add.at(change, low[good], 1)
                np.add.at(change, high[good] + 1, -1)
                begin = np.flatnonzero(np.cumsum(change)[:-1])
                owner = np.searchsorted(w.first, begin, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(owner + a)), pa.array(value[begin].view(np.int64)), pa.array(begin - w.first[owner], pa.int32())],
                    ["key", "span", "begin"])

    return docs.mapInArrow(find, f"key {docs.schema['key'].dataType.simpleString()}, span long, begin int")


def _cuts(w: Words, begins: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The word ranges to remove from one text whose repeated runs start at ``begins``."""
    begins = np.unique(begins[begins + size <= len(w.start)])
    if not len(begins):
        return []
    new = np.flatnonzero(np.diff(begins, prepend=-size - 1) > size)
    sentences, out = _sentence_starts(w), []
    for a, b in zip(begins[new].tolist(), (begins[np.append(new[1:], len(begins)) - 1] + size).tolist()):
        first = int(sentences[np.searchsorted(sentences, a)])
        last = int(sentences[np.searchsorted(sentences, b, side="right") - 1])
        if first >= last:
            out.append((a, b))
        else:
            out.append((a if first - a >= size else first, b if b - last >= size else last))
    return out


def _without(texts: pa.Array, begins: pa.Array, size: int) -> pa.Array:
    """The texts without their repeated passages, and the number of passages removed."""
    out, removed = [], []
    for text, found in zip(texts, begins):
        if not found.is_valid or not text.is_valid:
            out.append(text.as_py())
            removed.append(0)
            continue
        w = words(pa.array([text.as_py()]))
        raw, at, kept = w.data.tobytes(), 0, []
        starts = np.append(w.start, len(raw))
        cuts = _cuts(w, found.values.to_numpy(), size)
        for begin, end in cuts:
            kept.append(raw[at : starts[begin]])
            at = starts[end]
        out.append(b"".join([*kept, raw[at:]]).decode())
        removed.append(len(cuts))
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(removed, pa.int32())], ["text", "n"])


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SPAN_WORDS) -> DataFrame:
    """``(key, begin)`` of every run of ``size`` words that occurred before, in the order of key and place."""
    found = anchors(docs, key, text, size)
    common = stage(found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor"), "anchors")
    places = found.join(common, "anchor").groupBy("key").agg(F.collect_set("at").alias("at")).withColumnRenamed("key", "_key")
    near = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(places, F.col("key").eqNullSafe(F.col("_key")))
    runs = stage(_passages(near.select("key", "text", "at"), size), "runs")
    firsts = stage(runs.groupBy("span").agg(F.min(F.struct("key", "begin")).alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").select("span", "first"), "firsts")
    return (runs.join(firsts, "span").filter(~F.struct("key", "begin").eqNullSafe(F.col("first")))
            .select("key", "begin"))


def remove_repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SPAN_WORDS) -> DataFrame:
    """``docs`` with the text left after removing repeated passages, and ``n_removed``,
    the number of passages removed from it.

    The key orders documents: the smallest keeps a shared passage. Rows that repeat a key
    with another text are documents of their own; equal rows count as one and are treated alike. A null or short text has no
    passages and stays as it is; a text of repeated passages only becomes empty. A column
    of ``docs`` named ``n_removed`` is replaced."""
    own = F.struct(F.col(f"`{key}`").alias("key"), F.hash(F.col(f"`{text}`")).alias("text"))
    named = docs.select(own.alias("document"), F.col(f"`{text}`").alias("text"))
    cuts = (repeated_spans(named, "document", "text", size).groupBy("key")
            .agg(F.collect_set("begin").alias("_cut")).withColumnRenamed("key", "_key"))
    rows = docs.drop("n_removed").select(F.struct("*").alias("_row"), own.alias("_own"))
    joined = rows.join(cuts, F.col("_own").eqNullSafe(F.col("_key")), "left")

    def without(texts: pa.Array, begins: pa.Array) -> pa.Array:
        return _without(texts, begins, size)

    left = arrow_udf(without, "text string, n int").asNondeterministic()(F.col(f"_row.{text}"), F.col("_cut"))
    names = [c for c in docs.columns if c != "n_removed"]
    return joined.select("_row", left.alias("_left")).select(
        *[F.col("_left.text").alias(c) if c == text else F.col(f"_row.`{c}`").alias(c) for c in names],
        F.col("_left.n").alias("n_removed"))
