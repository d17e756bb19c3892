"""Allow and block rules for page addresses, matched all at once.

Each rule is a host and a path prefix. The rules are compiled to glob patterns
over the canonical address (host in lower case, then path) and packed into the
words of one bit-parallel automaton. Every character advances all patterns with
a shift, a mask of the states that accept it and a mask of the wildcard states
that may stay, for a whole column of addresses at a time.

In a pattern ``*`` stands for characters other than ``/`` and ``**`` for any.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.words import utf8

#: Addresses advanced together; bounds the memory of their states.
_BLOCK = 4096


class UrlRule(NamedTuple):
    """Applies to ``host`` and its subdomains for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: The longest rule that fits an address decides.
RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


class Automaton:
    """Patterns packed into 64-bit words. ``find`` gives for each text the first
    of the given patterns that matches it whole, or -1."""

    def __init__(self, patterns: list[str]):
        steps: list[tuple[int | None, str]] = []
        self.first, self.last = [], []
        for pattern in patterns:
            self.first.append(len(steps))
            steps.append((None, ""))
            data = pattern.encode()
            at = 0
            while at < len(data):
                if data[at : at + 1] == b"*":
                    wide = data[at : at + 2] == b"**"
                    steps[-1] = (steps[-1][0], "**" if wide else "*")
                    at += 1 + wide
                else:
                    steps.append((data[at], ""))
                    at += 1
            self.last.append(len(steps) - 1)
        n = max(1, -(-len(steps) // 64))
        self.take, self.stay, self.begin = np.zeros((256, n), np.uint64), np.zeros((256, n), np.uint64), np.zeros(n, np.uint64)
        for k, (byte, star) in enumerate(steps):
            word, bit = k // 64, np.uint64(1 << (k % 64))
            if byte is not None:
                self.take[byte, word] |= bit
            if star:
                self.stay[:, word] |= bit
            if star == "*":
                self.stay[ord("/"), word] &= ~bit
        for k in self.first:
            self.begin[k // 64] |= np.uint64(1 << (k % 64))

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sizes = np.diff(offsets)
        found = np.full(len(sizes), -1)
        order = np.argsort(-sizes, kind="stable")
        for a in range(0, len(order), _BLOCK):
            rows = order[a : a + _BLOCK]
            begins, lengths = offsets[rows], sizes[rows]
            state = np.tile(self.begin, (len(rows), 1))
            for place in range(int(lengths[0])):
                live = int(np.searchsorted(-lengths, -place, side="left"))
                byte = data[begins[:live] + place]
                now = state[:live]
                moved = now << np.uint64(1)
                moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
                state[:live] = (moved & self.take[byte]) | (now & self.stay[byte])
            for k in range(len(self.last) - 1, -1, -1):
                hit = state[:, self.last[k] // 64] >> np.uint64(self.last[k] % 64) & np.uint64(1)
                found[rows[hit == 1]] = k
        return found


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host part."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, otherwise: str = "allow",
          key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, deciding rule and verdict of every address.

    A null address, or one without ``://``, has an empty host and path. An address
    that no rule fits has a null ``rule`` and the verdict ``otherwise``. Repeated
    rows are judged alike; columns other than the key are left out."""
    ranked = sorted(rules, key=lambda r: -len(r.text))
    automaton = Automaton([f"{lead}{r.text}**" for r in ranked for lead in ("", "*.")])

    def match(address: pa.Array) -> pa.Array:
        return pa.array(automaton.find(*utf8(address)) // 2, pa.int32())

    parts = pages.select(F.col(key), host_of(url).alias("host"), path_of(url).alias("path"))
    found = parts.withColumn("_rule", arrow_udf(match, "int").asNondeterministic()(F.concat("host", "path")))

    def named(values: list[str]) -> Column:
        return F.when(F.col("_rule") >= 0, F.element_at(F.array(*map(F.lit, values)), F.col("_rule") + 1))

    if not ranked:
        return found.select(key, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    return found.select(key, "host", "path", named([r.text for r in ranked]).alias("rule"),
                        F.coalesce(named([r.verdict for r in ranked]), F.lit(otherwise)).alias("verdict"))
