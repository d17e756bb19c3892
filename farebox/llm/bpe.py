"""Byte-level BPE encoding as a transducer, and streaming decoding.

The merges of a vocabulary are compiled, as far as texts need them, into a
finite-state transducer over bytes. A state is the longest end of the input that
begins some token, so there are never more states than token prefixes; states and
moves are determined on first use and kept. Each state names the tokens that end
there, and exactly one of them continues the encoding of what came before: two
tokens may stand side by side only if merging their joined bytes gives the two
again. A token is emitted once every place where a later token could still begin
agrees on it. That takes a bounded lookahead, so a piece of any length is encoded
in linear time and bounded memory.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Pieces that are encoded separately: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded stretches of text, twice, and pairs of tokens that a worker keeps; beyond it they are made anew.
_KEPT_PIECES, _KEPT_PAIRS = 250_000, 600_000

#: Ids that are decoded together.
_PART = 4096

#: A space that may belong to a longer run of white space.
_RUN = re.compile(r" (?=\s|\Z)")

#: The pieces of the vocabularies that this Python worker has used, kept from task to task.
_workers: dict[int, _Pieces] = {}


def parse_ranks(lines: Iterable[str]) -> list[bytes]:
    """Token bytes in the order of their ids from lines of base64 text and rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in (x.split() for x in lines if x.strip())}
    return [ranks.get(k, b"") for k in range(max(ranks) + 1)]


class Transducer:
    """Encodes pieces with the merges implied by ``tokens``, lowest id first."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ids = {t: k for k, t in enumerate(tokens) if t}
        self.prefixes = {t[:k] for t in self.ids for k in range(1, len(t) + 1)}
        self.longest = max(map(len, tokens))
        self.fits: dict[int, bool] = {}
        self.states, self.ends = [b""], [b""]
        self.numbers = {b"": 0}
        self.moves: list[dict[int, int]] = [{}]
        self.closing: list[list[tuple[int, int]]] = [[]]

    def merged(self, data: bytes) -> list[int]:
        """The tokens of a short byte string, by merging pairs one at a time."""
        parts = [data[k : k + 1] for k in range(len(data))]
        none = len(self.tokens)
        ranks = [self.ids.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < none:
            k = ranks.index(least)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = self.ids.get(parts[k - 1] + parts[k], none)
            if k < len(ranks):
                ranks[k] = self.ids.get(parts[k] + parts[k + 1], none)
        return [self.ids[p] for p in parts]

    def fit(self, pair: int) -> bool:
        """Whether a token may follow another; ``pair`` holds both ids, the first plus one, or zero at the start."""
        left, right = divmod(pair, 1 << 20)
        expected = [left - 1, right] if left else [right]
        if len(self.fits) > _KEPT_PAIRS:
            self.fits.clear()
        fits = self.fits[pair] = self.merged(b"".join(self.tokens[k] for k in expected)) == expected
        return fits

    def move(self, state: int, byte: int) -> int:
        """Determines the state that follows ``state`` on ``byte``."""
        text = self.states[state] + bytes([byte])
        while text not in self.prefixes:
            text = text[1:]
        to = self.numbers.get(text)
        if to is None:
            to = self.numbers[text] = len(self.states)
            self.states.append(text)
            self.moves.append({})
            self.closing.append([(len(text) - k, self.ids[text[k:]]) for k in range(len(text)) if text[k:] in self.ids])
        self.moves[state][byte] = to
        return to

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        moves, closing, known, limit = self.moves, self.closing, self.fits.get, 64 * self.longest
        out: list[int] = []
        # For each place since the last emitted token: the token that ends there, plus one.
        ending, sizes, state = [0], [0], 0
        for byte in piece:
            to = moves[state].get(byte)
            state = self.move(state, byte) if to is None else to
            for size, token in closing[state]:
                pair = ending[-size] << 20 | token
                fit = known(pair)
                if self.fit(pair) if fit is None else fit:
                    ending.append(token + 1)
                    sizes.append(size)
                    break
            if len(ending) > limit:
                certain = self._certain(sizes, len(self.states[state]))
                out += self._read(ending, sizes, certain)
                del ending[:certain], sizes[:certain]
                sizes[0] = 0
        return out + self._read(ending, sizes, len(ending) - 1)

    @staticmethod
    def _certain(sizes: list[int], window: int) -> int:
        """The last place that the readings of all places in the window pass through."""
        open_at = set(range(len(sizes) - 1 - window, len(sizes)))
        while len(open_at) > 1:
            last = max(open_at)
            open_at.remove(last)
            open_at.add(last - sizes[last])
        return open_at.pop()

    @staticmethod
    def _read(ending: list[int], sizes: list[int], to: int) -> list[int]:
        """The tokens up to a place."""
        ids = []
        while to > 0:
            ids.append(ending[to] - 1)
            to -= sizes[to]
        return ids[::-1]


class _Pieces(dict):
    """The ids of stretches of text between spaces, as bytes of 32-bit integers.

    When as many as are kept have come since the last time, those before them go. A stretch that
    is met again in between stays."""

    def __init__(self, transducer: Transducer, pattern: str):
        super().__init__()
        self.transducer, self.split = transducer, regex.compile(pattern).findall
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        packed = self.older.get(text)
        if packed is None:
            pieces = self.split(text)
            if len(pieces) == 1:
                packed = array("i", self.transducer.encode(text.encode())).tobytes()
            else:
                packed = b"".join(map(self.__getitem__, pieces))
        if len(text) < 64:
            if len(self) > _KEPT_PIECES:
                self.older = dict(self)
                self.clear()
            self[text] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text. A piece begins at every space that a sign
        follows, so a text without runs of white space is cut at its spaces."""
        if _RUN.search(text):
            return b"".join(map(self.__getitem__, self.split(text)))
        head, *rest = text.split(" ")
        return self[head] + b"".join(map(self.__getitem__, map(" ".__add__, rest)))


def decode_stream(parts: Iterable[Iterable[int]], tokens: list[bytes]) -> Iterator[str]:
    """Text from ids that arrive in parts. A character that is cut between two parts
    is held back until it is complete; bytes that are not UTF-8 become U+FFFD."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        yield machine.decode(b"".join(map(tokens.__getitem__, ids)))
    yield machine.decode(b"", True)


class Tokenizer:
    """Column functions for one vocabulary. The token list travels with the
    functions: its size is that of the vocabulary, whatever the data."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens, self.pattern = tokens, pattern

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        """Reads a rank file from a path that the driver can open."""
        with open(path) as lines:
            return cls(parse_ranks(lines))

    def _encode(self, texts: pa.Array) -> pa.Array:
        key = hash((self.pattern, *self.tokens))
        pieces = _workers.get(key)
        if pieces is None:
            _workers.clear()
            pieces = _workers[key] = _Pieces(Transducer(self.tokens), self.pattern)
        rows = [pieces.encode(t.as_py() or "") for t in texts]
        offsets = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    def _decode(self, ids: pa.Array) -> pa.Array:
        def text(row: np.ndarray) -> str:
            values = row.tolist()
            return "".join(decode_stream((values[k : k + _PART] for k in range(0, len(values), _PART)), self.tokens))

        return pa.array([None if not r.is_valid else text(r.values.to_numpy(zero_copy_only=False)) for r in ids], pa.string())

    def encode(self, text: str) -> Column:
        """The token ids of a text column. Null is encoded as an empty text."""
        return arrow_udf(self._encode, "array<int>").asNondeterministic()(F.col(text))

    def decode(self, ids: str) -> Column:
        """The text of a column of token ids; null for null."""
        return arrow_udf(self._decode, "string").asNondeterministic()(F.col(ids))


def tokenize(docs: DataFrame, tokenizer: Tokenizer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and ``token_ids`` of every row. Repeated rows are encoded alike; columns
    other than the key are left out."""
    return docs.select(F.col(key), tokenizer.encode(text).alias("token_ids"))
