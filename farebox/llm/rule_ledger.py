"""Quality rules kept as a ledger of failure bits.

Each text is measured once and every rule is evaluated once. The ledger holds
the measurements and one bit for each rule that failed. A policy is a version
name and a set of rules; applying it, changing it or asking what a single rule
contributes only reads the bits, never the texts again.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.words import IS_BREAK, mix, run_hashes, slices, word_hashes, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Rule(NamedTuple):
    """A named test that a text fails when ``fails`` holds for its measurements."""

    name: str
    fails: str


#: In the order of their bits. Append new rules; a stored ledger keeps its meaning.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines"),
    Rule("capitals", "n_upper > n_lower"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)


class Policy(NamedTuple):
    """A version of the rules in force."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        names = [r.name for r in rules]
        return sum(1 << names.index(x) for x in self.rules)


BASE = Policy("base", ("too_short", "repeated_words"))
STANDARD = Policy("standard-1", tuple(r.name for r in RULES))


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the words in a three-word window that its text holds twice or more."""
    marked = np.zeros(len(hashes), bool)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(text[:-2] == text[2:]) if len(hashes) > 2 else np.zeros(0, int)
    if len(at):
        window = mix(run_hashes(hashes, 3)[at] + mix(text[at].astype(np.uint64)))
        order = np.argsort(window)
        same = window[order][1:] == window[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        for k in range(3):
            marked[at[twice] + k] = True
    return marked


def _repeated_lines(text: bytes) -> tuple[int, int]:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines), len(lines) - len(set(lines))


def _measure(texts: pa.Array) -> np.ndarray:
    w = words(texts)
    hashes = word_hashes(w)

    def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))

    inside = ~IS_BREAK[w.data] & ((w.data & 0xC0) != 0x80)
    raw = w.data.tobytes()
    lines = np.array([_repeated_lines(raw[a:b]) for a, b in zip(w.offsets[:-1], w.offsets[1:])]).reshape(-1, 2)
    return np.stack([
        np.diff(w.first),
        per_text(inside, w.offsets),
        per_text(_SYMBOL[w.data], w.offsets),
        lines[:, 1],
        per_text(_repeated_words(hashes, w.first), w.first),
        lines[:, 0],
        per_text((w.data >= 65) & (w.data <= 90), w.offsets),
        per_text((w.data >= 97) & (w.data <= 122), w.offsets),
    ])


def _measures(texts: pa.Array) -> pa.Array:
    parts = [_measure(texts.slice(a, b - a)) for a, b in slices(texts)]
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(MEASURES), 0), int)
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in table], list(MEASURES))


def measures(text: str) -> Column:
    """A struct of all measurements of a text column. A null text has no words.

    The function counts as nondeterministic only so that Spark evaluates it once,
    however many expressions read the struct."""
    return arrow_udf(_measures, ", ".join(f"{m} long" for m in MEASURES)).asNondeterministic()(F.col(text))


def failed_bits(rules: tuple[Rule, ...] = RULES) -> Column:
    """Bit ``k`` is set if rule ``k`` fails for the measurements of the row."""
    bits = F.lit(0).cast("long")
    for k, rule in enumerate(rules):
        bits = bits + F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
    return bits


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether no rule of the policy failed, from the column ``failed``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, all measurements and ``failed``, the
    bits of the rules that failed. Other columns are left out, so their names
    cannot clash; repeated rows give repeated entries."""
    measured = docs.select(F.col(key), measures(text).alias("_measured"))
    return measured.select(key, "_measured.*").withColumn("failed", failed_bits())


def keep_passing(docs: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, with all their columns."""
    rows = docs.select(F.struct("*").alias("_row"), measures(text).alias("_measured"))
    judged = rows.select("_row", "_measured.*").withColumn("failed", failed_bits())
    return judged.filter(passes(policy)).select("_row.*")


def ablation(entries: DataFrame, policy: Policy = STANDARD, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy contributes: texts it fails, texts that only it
    fails, and texts kept if it were dropped.

    The ledger is first counted by its bits, of which there are at most two to the
    number of rules, so the comparison works on a few rows at any size."""
    mask = F.lit(policy.mask(rules)).cast("long")
    counts = entries.groupBy(F.col("failed").bitwiseAND(mask).alias("failed")).agg(F.count("*").alias("n"))
    each = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
            for k, r in enumerate(rules) if r.name in policy.rules]
    by_rule = counts.select("failed", "n", F.explode(F.array(*each)).alias("r")).select("failed", "n", "r.*")
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    alone = F.col("failed") == F.col("bit")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    return by_rule.groupBy("rule").agg(
        total(fails).alias("failed"), total(alone).alias("failed_alone"),
        total(alone | (F.col("failed") == 0)).alias("kept_without"),
    ).withColumn("policy", F.lit(policy.version))
