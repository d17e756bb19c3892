"""Packing token pieces of documents into as few training sequences as possible.

Only the lengths of the pieces decide how they fit together, and there are never more
different lengths than a sequence has places. So the lengths are counted on the cluster,
the packing is planned once for these counts, and every piece finds its own place in the
plan by its rank among the pieces of its length. The plan is as good for the whole corpus
as for a few documents, and no group of equal lengths has to fit into one task.

The plan comes from bin completion: the longest piece left is joined by a filling of the
room beside it, fullest fillings first, leaving out fillings that are dominated by another.
A branch ends when the room it wastes rules out an improvement on the best plan so far,
which at the start is that of best-fit decreasing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.bpe import PATTERN
from farebox.llm.staging import stage

#: Fillings that the search for a better plan may try. It bounds the driver's time, not the input.
TRIES = 2_000

#: Pieces of one length that are ranked together.
BLOCK_ROWS = 2_000


class Filling(NamedTuple):
    """``times`` sequences that each hold the same lengths: pairs of length and number."""

    times: int
    lengths: tuple[tuple[int, int], ...]


def load_encoding(path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The vocabulary of a rank file, without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_bytes(text: str, encoding: tiktoken.Encoding, end: int) -> Column:
    """The ids of a text column and the id ``end`` after them, as little-endian unsigned
    32-bit integers. A null text has no ids but the last."""
    last = np.array([end], "<u4").tobytes()

    def encode(texts: pa.Array) -> pa.Array:
        ids = (encoding.encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in texts)
        return pa.array([x.astype("<u4").tobytes() + last for x in ids], pa.binary())

    return arrow_udf(encode, "binary").asNondeterministic()(F.col(text))


def cut_pieces(docs: DataFrame, encoding: tiktoken.Encoding, capacity: int = 2048, end: int = 0,
               key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of every document in pieces of at most ``capacity``: key, ``piece``, ``start``
    (tokens of the document before it), ``length`` and ``tokens``. All pieces of a longer
    document are full, but for the first. Other columns are left out."""
    tokens = docs.select(F.col(key), token_bytes(text, encoding, end).alias("tokens"))
    sized = tokens.withColumn("n", F.expr("octet_length(tokens) div 4"))
    first = f"((n - 1) % {capacity} + 1)"
    pieces = sized.select(F.col(key), F.expr(
        f"""transform(sequence(0, cast((n - 1) div {capacity} as int)), k -> struct(
                k as piece,
                if(k = 0, 0L, {first} + (k - 1) * {capacity}L) as start,
                if(k = 0, {first}, {capacity}L) as length,
                substring(tokens, cast(if(k = 0, 0L, {first} + (k - 1) * {capacity}L) * 4 + 1 as int),
                          cast(if(k = 0, {first}, {capacity}L) * 4 as int)) as tokens))""").alias("pieces"))
    return pieces.select(F.col(key), F.inline("pieces"))


def fewest_sequences(counts: Mapping[int, int], capacity: int) -> int:
    """A number of sequences that no packing can go below. For every limit up to half a
    sequence: pieces over half a sequence need one each, and what pieces from the limit on
    exceed the room beside them needs more. Beside a piece that leaves less than the limit
    there is no room for them."""
    n = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        n[length] = count
    tokens = np.cumsum(n * np.arange(capacity + 1))
    pieces = np.cumsum(n)
    half = capacity // 2
    limit = np.arange(half + 1)
    large = pieces[-1] - pieces[half]
    below = np.maximum(limit - 1, 0)
    small = tokens[half] - tokens[below]
    room = (pieces[capacity - limit] - pieces[half]) * capacity - (tokens[capacity - limit] - tokens[half])
    return int(large + np.maximum(0, -((room - small) // capacity)).max())


def best_fit(counts: Mapping[int, int], capacity: int) -> list[Filling]:
    """Best-fit decreasing: every piece, longest first, goes where it leaves the least room.
    Equal sequences are filled together, so the work depends on the number of lengths."""
    by_room: dict[int, list[Filling]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in by_room if r >= length), default=capacity)
            same = by_room.get(room)
            times, held = same.pop() if same else (left, ())
            if same is not None and not same:
                del by_room[room]
            each = min(room // length, left)
            used = min(times, left // each)
            if held and times > used:
                by_room.setdefault(room, []).append(Filling(times - used, held))
            by_room.setdefault(room - each * length, []).append(Filling(used, (*held, (length, each))))
            left -= used * each
    return [f for same in by_room.values() for f in same]


def _dominated(held: tuple[tuple[int, int], ...], waste: int, free: list[int]) -> bool:
    """Whether a longer free piece fits in the place of one or two held ones."""
    at = np.array(free)
    lengths = [length for length, _ in held]
    pairs = [a + b for k, a in enumerate(lengths) for b in lengths[k + 1 :]] + [2 * a for a, n in held if n > 1]
    ones = np.array(lengths, int)
    twos = np.array(pairs, int)
    return bool((np.searchsorted(at, ones + waste, "right") > np.searchsorted(at, ones, "right")).any()
                or (np.searchsorted(at, twos + waste, "right") > np.searchsorted(at, twos, "left")).any())


def completions(counts: Mapping[int, int], room: int, waste: int) -> Iterator[tuple[tuple[int, int], ...]]:
    """The undominated fillings of ``room`` that leave at most ``waste`` of it, fullest first."""
    lengths = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)
    mask = (1 << (room + 1)) - 1
    # reach[k] has a bit for every sum of the lengths from the k-th on
    reach = [1]
    for length in reversed(lengths):
        sums, copies, step = reach[-1], min(counts[length], room // length), 1
        while copies:
            step = min(step, copies)
            sums |= sums << (step * length) & mask
            copies -= step
            step *= 2
        reach.append(sums)
    reach.reverse()

    def exact(k: int, total: int) -> Iterator[tuple[tuple[int, int], ...]]:
        if not total:
            yield ()
            return
        while reach[k] >> total & 1:
            for times in range(min(counts[lengths[k]], total // lengths[k]), 0, -1):
                rest = total - times * lengths[k]
                if reach[k + 1] >> rest & 1:
                    for others in exact(k + 1, rest):
                        yield ((lengths[k], times), *others)
            k += 1

    for left in range(min(waste, room) + 1):
        if reach[0] >> (room - left) & 1:
            for held in exact(0, room - left):
                free = sorted(x for x in lengths if counts[x] > dict(held).get(x, 0))
                if not left or not free or not _dominated(held, left, free):
                    yield held


def plan(counts: Mapping[int, int], capacity: int, tries: int = TRIES) -> list[Filling]:
    """Packs ``counts[length]`` pieces of every length into as few sequences as found.

    A plan that reaches :func:`fewest_sequences` ends the search, as does the given number
    of fillings; every plan holds all pieces."""
    counts = {x: n for x, n in counts.items() if n}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be between 1 and {capacity}")
    best = best_fit(counts, capacity)
    fewest, total = fewest_sequences(counts, capacity), sum(x * n for x, n in counts.items())

    def steps(left: dict[int, int], closed: int, filled: int) -> Iterator[Filling]:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        spare = (size - 1) * capacity - total - (closed * capacity - filled)
        for held in completions(others, capacity - longest, spare):
            merged = dict(held)
            merged[longest] = merged.get(longest, 0) + 1
            most = min(left[x] // n for x, n in merged.items())
            for times in {most: None, 1: None}:
                yield Filling(times, tuple(merged.items()))

    size = sum(f.times for f in best)
    path: list[tuple[Iterator[Filling], dict[int, int], int, int]] = []
    if size > fewest:
        path.append((steps(counts, 0, 0), counts, 0, 0))
    chosen: list[Filling] = []
    while path and size > fewest and tries:
        step = next(path[-1][0], None)
        del chosen[len(path) - 1 :]
        if step is None:
            path.pop()
            continue
        tries -= 1
        _, left, closed, filled = path[-1]
        left = {x: n - step.times * dict(step.lengths).get(x, 0) for x, n in left.items()}
        left = {x: n for x, n in left.items() if n}
        closed, filled = closed + step.times, filled + step.times * sum(x * n for x, n in step.lengths)
        chosen.append(step)
        if not left:
            if closed < size:
                best, size = list(chosen), closed
            continue
        if closed + fewest_sequences(left, capacity) < size:
            path.append((steps(left, closed, filled), left, closed, filled))
    return best


class _Places:
    """Finds the place of a piece by its length and its rank among the pieces of that length."""

    def __init__(self, fillings: list[Filling]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for times, lengths in fillings:
            offset = 0
            for length, each in lengths:
                rank = taken.get(length, 0)
                rows.append((length, rank, sequence, each, offset))
                taken[length] = rank + times * each
                offset += length * each
            sequence += times
        self.table = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of every piece."""
        length, rank, sequence, each, offset = self.table
        at = np.empty(len(lengths), np.int64)
        for value in np.unique(lengths):
            rows = np.flatnonzero(lengths == value)
            a, b = np.searchsorted(length, [value, value + 1])
            at[rows] = a + np.searchsorted(rank[a:b], ranks[rows], "right") - 1
        nth = ranks - rank[at]
        return sequence[at] + nth // each[at], offset[at] + nth % each[at] * lengths


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length", tries: int = TRIES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a length between 1 and ``capacity``.

    The rows of a sequence fill it from offset 0 without gaps. Equal rows are pieces of
    their own. All columns must be sortable, as their order breaks ties; columns named
    ``sequence_id`` or ``offset`` are replaced. An empty table gives an empty table."""
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stage(pieces.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("piece"), F.col(f"`{length}`").cast("long").alias("length")), "pieces")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    places = _Places(plan(counts, capacity, tries))

    # a frequent length is ranked in several blocks, each starting where the one before ends
    blocks = F.array(*[F.lit(1 + counts.get(x, 0) // BLOCK_ROWS) for x in range(capacity + 1)])
    rows = rows.withColumn("block", F.pmod(F.xxhash64("piece"), blocks[F.col("length").cast("int")]))
    before = Window.partitionBy("length").orderBy("block")
    sizes = rows.groupBy("length", "block").agg(F.count("*").alias("n"))
    starts = sizes.select("length", "block", (F.sum("n").over(before) - F.col("n")).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("piece"))
    ranked = rows.withColumn("nth", within - 1).join(starts, ["length", "block"])

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in places.find(lengths.to_numpy(), ranks.to_numpy())], ["sequence_id", "offset"])

    place_of = arrow_udf(place, "sequence_id long, offset long").asNondeterministic()
    placed = ranked.select("piece", place_of(F.col("length"), F.col("first") + F.col("nth")).alias("place"))
    return placed.select("piece.*", "place.*")
