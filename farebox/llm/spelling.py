"""Spelling variants: words that differ in one letter, grouped under the usual form.

Words are counted over the whole corpus. Two words can only be one letter apart if the
numbers of each letter in them differ by two at most, so words are laid out as rows of
letter counts and blocks of them are multiplied: the product of two blocks gives all their
squared distances at once. Few pairs are that close, and those are compared letter by letter.

Only blocks of equal or neighbouring length meet. Each length is divided further by how
many letters a word has of each class of letters: one edit changes these numbers by one, so
a block has few neighbours, and the work grows much slower than the square of the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.staging import stage
from farebox.llm.words import CHUNK_BYTES, Words, slices, utf8, word_hashes

MIN_LETTERS, MIN_COUNT = 6, 5

#: How many times more frequent the usual form of a word must be.
RATIO = 5

#: Classes of letters that divide the words of one length.
CLASSES = 5

#: Words of one block that are compared in one task, and at once.
BLOCK_WORDS, GRAM_WORDS = 10_000, 1_024

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[0xC3] = True


def letter_runs(texts: pa.Array) -> Words:
    """The maximal runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased. In UTF-8
    these accented letters are the pairs that begin with the byte C3."""
    data, offsets = utf8(texts)
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == 0xC3
    begins, ends = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    lowered = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    return Words(lowered, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def _take(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The strings at the given places."""
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data[at])).cast(pa.string())


def _counted(texts: pa.Array) -> pa.RecordBatch:
    """The different long words of some texts with their counts."""
    runs = letter_runs(texts)
    letters = np.concatenate([[0], np.cumsum((runs.data & 0xC0) != 0x80)])
    long = letters[runs.end] - letters[runs.start] >= MIN_LETTERS
    start, end = runs.start[long], runs.end[long]
    # equal words get equal hashes only if nothing but words has a value
    edges = np.zeros(len(runs.data) + 1, np.int8)
    edges[start] += 1
    edges[end] -= 1
    blanked = np.where(np.cumsum(edges[:-1], dtype=np.int8), runs.data, np.uint8(32))
    hashes = word_hashes(Words(blanked, runs.offsets, start, end, runs.first))
    _, first, n = np.unique(hashes, return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([_take(runs.data, start[first], end[first] - start[first]), pa.array(n)], ["word", "n"])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: the words of at least six letters that occur five times or more, with
    A-Z lower-cased, and how often they do. A null text has no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(0), 2 * CHUNK_BYTES):
                yield _counted(batch.column(0).slice(a, b - a))

    parts = docs.select(F.col(text)).mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT)


def _steps(classes: int) -> list[list[int]]:
    """How the letters of each class can differ between two neighbours, each pair of
    neighbours in one direction only: not at all, one letter more, or one exchanged."""
    one = np.eye(classes, dtype=int).tolist()
    swaps = [[a - b for a, b in zip(one[i], one[j])] for i in range(classes) for j in range(i)]
    return [[0] * classes, *one, *swaps]


def _letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of each word as a padded table, their counts, and the lengths."""
    size = np.array(list(map(len, words)))
    codes = np.zeros((len(words), int(size.max())), np.uint8)
    codes[np.arange(codes.shape[1]) < size[:, None]] = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    used = np.unique(codes[codes > 0])
    return codes, np.stack([(codes == c).sum(axis=1) for c in used], axis=1).astype(np.float32), size


def _one_edit(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one inserted, deleted or replaced letter."""
    swap = size_a > size_b
    a, b = np.where(swap[:, None], b, a), np.where(swap[:, None], a, b)
    short, long = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    width = a.shape[1]
    same = a == b
    head = np.where(same.all(axis=1), width, same.argmin(axis=1))
    shifted = np.pad(b[:, 1:], ((0, 0), (0, 1)))
    beyond = np.arange(width) >= short[:, None]
    unlike = (a != shifted) & ~beyond
    tail_from = np.where(unlike.any(axis=1), width - unlike[:, ::-1].argmax(axis=1), 0)
    return np.where(short == long, (~same).sum(axis=1) == 1, (long - short == 1) & (head >= tail_from))


def close_pairs(words: list[str], own: np.ndarray, other: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``words``, one from ``own`` and one from ``other``, that are one edit
    apart. If both are the same, each pair comes once."""
    codes, counts, size = _letter_codes(words)
    norms = (counts**2).sum(axis=1)
    same = own is other
    for a in range(0, len(own), GRAM_WORDS):
        left = own[a : a + GRAM_WORDS]
        for b in range(a if same else 0, len(other), 4 * GRAM_WORDS):
            right = other[b : b + 4 * GRAM_WORDS]
            squared = norms[left, None] + norms[right] - 2 * (counts[left] @ counts[right].T)
            i, j = np.divmod(np.flatnonzero(squared < 2.5), len(right))
            i, j = left[i], right[j]
            if same:
                i, j = i[i < j], j[i < j]
            near = _one_edit(codes[i], codes[j], size[i], size[j])
            yield i[near], j[near]


def near_words(words: DataFrame, classes: int = CLASSES) -> DataFrame:
    """For every word with a near one: ``word, n_near`` and ``best``, its most frequent near
    word as a struct of ``rank`` (minus its count) and ``form``. Takes different words with
    their count ``n``."""
    def letters(k: int) -> str:
        return "".join(chr(c) for c in (*range(97, 123), *range(0xC0, 0x100)) if c % classes == k)

    shape = F.array(*[F.length("word") - F.length(F.translate("word", letters(k), "")) for k in range(classes)])
    shaped = words.select("word", "n", shape.alias("shape"))
    largest = shaped.groupBy("shape").count().agg(F.max("count")).first()[0] or 0
    parts = 1 + largest // BLOCK_WORDS
    part = F.pmod(F.xxhash64("word"), F.lit(parts)).alias("part")
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    steps = F.array(*[F.array(*map(F.lit, s)) for s in _steps(classes)])
    own = shaped.select("word", "n", "shape", part, every.alias("with"), F.lit(-1).alias("step"))
    met = shaped.select("word", "n", part, F.posexplode(steps).alias("step", "by"), "shape").select(
        "word", "n", F.zip_with("shape", "by", lambda a, b: a - b).alias("shape"), every.alias("part"), F.col("part").alias("with"), "step")
    # words of one shape meet across parts once, in the block of the lower part
    needed = F.forall("shape", lambda x: x >= 0) & ((F.col("step") > 0) | (F.col("part") < F.col("with")))
    blocks = own.unionByName(met.filter(needed))

    def compare(block: pa.Table) -> pa.Table:
        names, n, step = block["word"].to_pylist(), block["n"].to_numpy(), block["step"].to_numpy()
        own = np.flatnonzero(step < 0)
        found = []
        if len(own):
            part, against = block["part"][0].as_py(), block["with"][0].as_py()
            if part == against:
                found += close_pairs(names, own, own)
            found += close_pairs(names, own, np.flatnonzero(step >= 0))
        i, j = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, int) for k in (0, 1))
        i, j = np.concatenate([i, j]), np.concatenate([j, i])
        used, nth = np.unique(j, return_inverse=True)
        alphabetic = np.empty(len(used), int)
        alphabetic[np.argsort(np.array([names[k] for k in used], object))] = np.arange(len(used))
        order = np.lexsort([alphabetic[nth], -n[j], i])
        i, j = i[order], j[order]
        at, first, count = np.unique(i, return_index=True, return_counts=True)
        best = j[first]
        return pa.table({"word": pa.array([names[k] for k in at], pa.string()), "n_near": pa.array(count, pa.int64()),
                         "rank": pa.array(-n[best], pa.int64()), "form": pa.array([names[k] for k in best], pa.string())})

    compared = blocks.groupBy("shape", "part", "with").applyInArrow(compare, "word string, n_near long, rank long, form string")
    return compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("rank", "form")).alias("best"))


def group_variants(counted: DataFrame) -> DataFrame:
    """The usual form of every word: ``word, n, form, form_n, n_near, root``.

    Takes different words with their count ``n``. Near words differ by exactly one inserted,
    deleted or replaced letter. The form is the most frequent near word, the first in
    code-point order among equals, if it occurs five times as often as the word or more;
    else it is null. ``root`` follows the forms to the last one, and is the word itself
    where it has none. An empty table gives an empty table."""
    words = stage(counted.select("word", "n"), "words")
    usual = F.when(-F.col("best.rank") >= RATIO * F.col("n"), F.col("best"))
    joined = words.join(near_words(words), "word", "left").withColumn("usual", usual)
    formed = stage(joined.select("word", "n", F.col("usual.form").alias("form"), (-F.col("usual.rank")).alias("form_n"),
                                 F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near")), "forms")
    # every step to a form multiplies the count, so chains are short; each round doubles the steps taken
    links = formed.filter(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    steps, count = 1, (formed.agg(F.max("n")).first()[0] or 0) // MIN_COUNT
    while RATIO ** (steps + 1) <= count:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stage(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        steps *= 2
    return formed.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
