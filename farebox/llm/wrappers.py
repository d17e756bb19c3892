"""Main text of web pages by inferred wrappers.

Pages of one host mostly come from one template. Each page becomes a stream of tokens:
block elements and text slots. The streams of a host are aligned one after another.
Where they agree, the wrapper keeps the token; a stretch that only one side has becomes
an optional group, and a stretch that follows itself becomes a repeated group. The result
is a regular expression without alternatives, from which the element that holds the
article is read. Its text is then taken from every page of the host, without the parts
that are no article text wherever they stand.

Wrappers are inferred within each batch of pages first. Hosts then only merge the
different wrappers of their batches. Labels that differ from page to page are reduced to what
they share, and a long wrapper is condensed to the tree of its elements, so a host with very
many pages needs no more room than one with few, and no part of a page is left out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.llm.url_rules import host_of

#: Elements that hold no article text.
ASIDE = frozenset("aside button datalist dialog footer form head iframe menu nav noscript object optgroup option "
                  "script select style svg template textarea title".split())

#: Words in a class, id or role that mark navigation, adverts, notices, sidebars and reader comments.
ASIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related "
                        "replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<more>(?>[^>"']+|"[^"]*"|'[^']*'|["'])*)>
    |<[!?][^>]*>""", re.S | re.I | re.X)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements around or of the article itself, whatever their labels say.
_WHOLE = frozenset("html body main article".split())

#: Start tags that end an open element of the given name.
_ENDED_BY = {
    "p": frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 "
                   "h4 h5 h6 header hgroup hr li main menu nav ol p pre search section table tbody td tfoot th thead tr ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": frozenset("td th tr tbody tfoot".split()), "th": frozenset("td th tr tbody tfoot".split()), "tr": frozenset("tr tbody tfoot".split()),
}

#: Longest stretch of tokens that is looked for as a repetition, and tokens from which a wrapper is condensed.
_PERIOD, _LONGEST = 12, 2000


def _parts(page: str) -> Iterator[tuple[str, str, bool]]:
    """Text as ``("#", text, False)``, elements as ``(name, label, ends)``; scripts, comments and the like are left out."""
    at = 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            yield "#", page[at : found.start()], False
        at = found.end()
        if name := found["name"]:
            label = ""
            if found["more"] and not found["end"]:
                label = " ".join("".join(x) for x in _LABEL.findall(found["more"])).lower()
            yield name.lower(), label, bool(found["end"])
    if at < len(page):
        yield "#", page[at:], False


def _is_aside(name: str, label: str) -> bool:
    return name in ASIDE or bool(label) and name not in _WHOLE and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", label))


def _still_inside(elements: list[str], name: str, ends: bool) -> bool:
    """Follows a tag after the start of ``elements[0]``. False if that element ended before the tag."""
    if name == "#":
        return True
    if ends:
        if name in elements:
            del elements[len(elements) - 1 - elements[::-1].index(name) :]
            return True
        return name in INLINE or elements[0] not in INLINE and (elements[0] not in _ENDED_BY or name == "p")
    while blocks := [k for k, e in enumerate(elements) if e not in INLINE]:
        if name not in _ENDED_BY.get(elements[blocks[-1]], ()):
            break
        del elements[blocks[-1] :]
    if elements and name not in VOID:
        elements.append(name)
    return bool(elements)


def stream(page: str) -> list[str]:
    """The block elements and text slots of a page outside navigation, adverts and the like."""
    out: list[str] = []
    skipped: list[str] = []
    for name, label, ends in _parts(page):
        if skipped and _still_inside(skipped, name, ends):
            continue
        skipped = []
        if name == "#":
            if out[-1:] != ["#"] and not label.isspace():
                out.append("#")
        elif name not in VOID and not ends and _is_aside(name, label):
            skipped = [name]
        elif name not in INLINE and name not in VOID:
            out.append(f"/{name}" if ends else f"<{name} {label}".strip())
    return out


def fold(tokens: list[str]) -> list[str]:
    """Writes a stretch that follows itself once, between ``(`` and ``)+``."""
    out, at = [], 0
    while at < len(tokens):
        for size in range(1, _PERIOD + 1):
            part, to = tokens[at : at + size], at + size
            while tokens[to : to + size] == part:
                to += size
            if to > at + size:
                out += ["(", *part, ")+"]
                at = to
                break
        else:
            out.append(tokens[at])
            at += 1
    return out


def _words_of(label: str) -> set[str]:
    """The words of a label, also with ``#`` for every number."""
    return {form for word in label.split() for form in (word, re.sub(r"\d+", "#", word))}


def _shared(a: str, b: str) -> str:
    """One token for two start tags whose labels differ by page, with ``~`` before what the labels share, or nothing."""
    (name, _, x), (other, _, y) = a.partition(" "), b.partition(" ")
    if name != other or not name.startswith("<"):
        return ""
    both = sorted(_words_of(x) & _words_of(y) - {"~"})
    return " ".join([name, "~", *both]) if both or name[1:] in _WHOLE else ""


def _fits(label: str, wanted: str) -> bool:
    return label == wanted or wanted[:1] == "~" and _words_of(wanted[1:]) <= _words_of(label)


#: Labels of one element name below one parent, from which on they no longer count.
_LABELS = 16


def condense(wrapper: list[str]) -> list[str]:
    """The tree of a wrapper's elements, each written once below its parent; those that occur again are repeated groups."""
    root: dict = {}
    names, nodes, repeated = [""], [root], 0
    again: set[int] = set()
    for token in wrapper:
        if token in ("(", ")+"):
            repeated = max(0, repeated + (1 if token == "(" else -1))
        elif token.startswith("/"):
            if token[1:] in names:
                at = len(names) - 1 - names[::-1].index(token[1:])
                del names[at:], nodes[at:]
        elif token.startswith(("<", "#")):
            name = token.split()[0][1:]
            while name and name in _ENDED_BY.get(names[-1], ()):
                del names[-1], nodes[-1]
            below = nodes[-1]
            if token not in below and name:
                alike = [t for t in below if t.split()[0] == f"<{name}"]
                token = next((t for t in alike if "~" in t and _fits(token.partition(" ")[2], t.partition(" ")[2])), token)
                if token not in below and len(alike) >= _LABELS:
                    token = f"<{name} ~"
            if token in below or repeated:
                again.add(id(below.setdefault(token, {})))
            node = below.setdefault(token, {})
            if name:
                names.append(name)
                nodes.append(node)
    out: list[str] = []
    left: list = [root]
    while left:
        part = left.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        for token, node in reversed(part.items()):
            group = id(node) in again
            left += [")+"] * group + ([f"/{token.split()[0][1:]}", node] if token != "#" else []) + [token] + ["("] * group
    return out


def align(a: list[str], b: list[str]) -> list[str]:
    """The wrapper of two wrappers: what only one of them has is optional."""
    if a == b:
        return a
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += a[i:j]
            continue
        while i < j and k < m and (both := _shared(a[i], b[k])):
            out.append(both)
            i, k = i + 1, k + 1
        for part in (a[i:j], b[k:m]):
            marks = [t for t in part if t in ("(", ")+", "[", "]?")]
            if part and len(marks) == len(part):
                out += part
            elif part:
                out += ["[", *part, "]?"] if part[0] != "[" or part[-1] != "]?" or part.count("[") > 1 else part
    return condense(out) if len(out) > _LONGEST else out


def article_element(wrapper: list[str]) -> str:
    """The element that holds the article: the first ``article`` or ``main``, else the
    one with most text slots of its own, where a slot in a repeated group counts more."""
    slots: dict[str, int] = {}
    open_elements: list[str] = []
    repeated = 0
    for token in wrapper:
        if token in ("(", ")+"):
            repeated = max(0, repeated + (1 if token == "(" else -1))
        elif token.startswith("<"):
            if token.split()[0] in ("<article", "<main"):
                return token
            open_elements.append(token)
        elif token.startswith("/"):
            names = [e.split()[0][1:] for e in open_elements]
            if token[1:] in names:
                del open_elements[len(names) - 1 - names[::-1].index(token[1:]) :]
        elif token == "#" and open_elements:
            holders = [e for e in open_elements if e.split()[0][1:] in ("body", "center", "div", "section", "table", "td")]
            holder = holders[-1] if holders else open_elements[0]
            slots[holder] = slots.get(holder, 0) + (4 if repeated else 1)
    return max(slots, key=slots.get) if slots else ""


def article_text(page: str, element: str) -> str:
    """The text inside every occurrence of ``element``, one line for each block. A page
    that lacks the element is read as a whole."""
    wanted, _, wanted_label = element[1:].partition(" ")
    blocks: list[list[str]] = [[]]
    every: list[list[str]] = [[]]
    skipped: list[str] = []
    inside = 0
    seen = not element
    for name, label, ends in _parts(page):
        if skipped and _still_inside(skipped, name, ends):
            continue
        skipped = []
        if name == "#":
            every[-1].append(label)
            if inside:
                blocks[-1].append(label)
        elif name not in VOID and not ends and (_is_aside(name, label) or name == "header" and not inside):
            skipped = [name]
            every.append([])
            blocks.append([])
        else:
            if name == "br":
                every[-1].append(" ")
                blocks[-1].append(" ")
            elif name not in INLINE:
                every.append([])
                blocks.append([])
            if name == wanted:
                if ends:
                    inside = max(0, inside - 1)
                elif inside or _fits(label, wanted_label):
                    inside, seen = inside + 1, True
    lines = (" ".join(html.unescape("".join(b)).split()) for b in (blocks if seen and element else every))
    return "\n".join(line for line in lines if line)


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``(host, wrapper, element)``: the inferred expression and the element with the article."""
    def within(batches):
        for batch in batches:
            found: dict[str, list[str]] = {}
            for host, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = fold(stream(text.as_py() or ""))
                tokens = condense(tokens) if len(tokens) > _LONGEST else tokens
                found[host] = align(found[host], tokens) if host in found else tokens
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(map("\n".join, found.values()), pa.string())], ["host", "wrapper"])

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[str] | None = None
        for part in sorted(parts["wrapper"], key=lambda w: (len(w), w)):
            wrapper = part.split("\n") if wrapper is None else align(wrapper, part.split("\n"))
        return pd.DataFrame({"host": [key[0]], "wrapper": [" ".join(wrapper or [])], "element": [article_element(wrapper or [])]})

    parts = pages.select(host_of(url).alias("host"), F.col(page).alias("page")).mapInArrow(within, "host string, wrapper string").distinct()
    return parts.groupBy("host").applyInPandas(merge, "host string, wrapper string, element string")


#: Hosts up to which their wrappers are sent to all executors instead of shuffling pages.
_BROADCAST_HOSTS = 100_000


def extract_articles(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``(key, url, text, n_chars)`` for every row: the article and its length.

    A null or empty page gives an empty text. Pages without a host share a wrapper.
    Repeated rows give equal rows; other columns are left out."""
    from farebox.llm.staging import stage

    elements = stage(infer_wrappers(pages, url, page).select("host", "element"), "wrappers")
    few = elements.count() <= _BROADCAST_HOSTS
    rows = pages.select(F.col(key), F.col(url), F.col(page).alias("_page"), host_of(url).alias("host"))
    joined = rows.join(F.broadcast(elements) if few else elements, "host", "left")

    def read(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([article_text(t.as_py() or "", e.as_py() or "") for t, e in zip(texts, found)], pa.string())

    text = arrow_udf(read, "string").asNondeterministic()("_page", "element")
    return joined.select(key, url, text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
