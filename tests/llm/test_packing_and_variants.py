"""Packing, spelling variants and the audit of filter orders against plain versions."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from farebox.llm import filter_audit, packing, spelling


def fewest_by_trying(items, capacity):
    items, best = sorted(items, reverse=True), [len(items)]

    def go(k, rooms):
        if len(rooms) >= best[0]:
            return
        if k == len(items):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= items[k]}:
            rest = list(rooms)
            rest.remove(room)
            go(k + 1, [*rest, room - items[k]])
        go(k + 1, [*rooms, capacity - items[k]])

    go(0, [])
    return best[0]


def test_plans_are_as_small_as_trying_everything():
    rng, improved = random.Random(1), 0
    for _ in range(300):
        capacity = rng.choice([10, 20, 50, 100])
        items = [rng.randint(1 if rng.random() < 0.3 else capacity // 5, capacity * 3 // 4) for _ in range(rng.randint(0, 10))]
        counts = Counter(items)
        plan = packing.plan(counts, capacity)
        held = Counter()
        for filling in plan:
            assert sum(length * n for length, n in filling.lengths) <= capacity
            for length, n in filling.lengths:
                held[length] += n * filling.times
        assert held == counts
        size = sum(f.times for f in plan)
        assert packing.fewest_sequences(counts, capacity) <= size == fewest_by_trying(items, capacity)
        improved += size < sum(f.times for f in packing.best_fit(counts, capacity))
    assert improved
    with pytest.raises(ValueError):
        packing.plan({11: 1}, 10)


def test_pieces_hold_all_tokens_and_fill_sequences_without_gaps(spark):
    import tokenizers

    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "a", "one two  three\n\n four's 12 é – 雨 ", "word " * 100, "same same", "same same", "x" * 3000, " \n \t", "rain-" * 40]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(1, "", 1)], "doc_id long, text string, length int")
    encoding = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = packing.pack(packing.cut_pieces(docs, encoding, capacity=64), capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.tokens) == 4 * r.length
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for key, text in enumerate(texts):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[key], key=lambda r: (r.piece, r.sequence_id))[: -(-len(ids) // 64)]
        assert [r.piece for r in own] == list(range(len(own))) and all(r.length == 64 for r in own[1:])
        assert np.frombuffer(b"".join(r.tokens for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
    assert len(pieces[1]) == 2 and len(rows) == sum(map(len, pieces.values()))
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert len(sequences) == packing.fewest_sequences(Counter(r.length for r in rows), 64)
    assert packing.pack(packing.cut_pieces(docs.limit(0), encoding)).count() == 0


def test_frequent_lengths_are_ranked_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ROWS", 3)
    rows = packing.pack(spark.range(50).selectExpr("id", "if(id < 40, 5, 7) as length"), capacity=12).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 50 and len({r.sequence_id for r in rows}) == 25


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants(counts):
    """word -> form, root, n, n_near, form_n by comparing all words."""
    forms, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if one_edit(w, word)]
        near[word] = len(others)
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 5 * n else None
    out = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, counts[word], near[word], counts.get(forms[word]))
    return out


@pytest.mark.parametrize("block_words", [10_000, 20])
def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    rng, counts = random.Random(3), {}
    for _ in range(60):
        word = "".join(rng.choice("abcdeéß") for _ in range(rng.randint(6, 9)))
        for n in (20_000, 3_000, 400, 60, 12, 12, 5):
            counts.setdefault(word, n)
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + rng.choice("abcdé") + word[k + 1 :], word[:k] + "b" + word[k:], word[:k] + word[k + 1 :] + "a"])
    rows = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == variants(counts) and len(rows) == len(counts)
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_whole_texts_are_counted(spark):
    texts = [None, "", "Number numbers7Number_NUMBER number", "Ünder Überall überall ÜBERALL ×÷×÷×÷ naïveté" * 5, "short " * 9, "été d'automne " * 3000, "雨number雨"]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n int")
    expected = Counter()
    for text in texts:
        expected.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    expected = {w: n for w, n in expected.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == expected and len(expected) > 3


def audit_by_hand(docs, labels):
    """Applies the filters one after another to all documents of a part."""
    seen, fails = {}, {}
    for key, text, part in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[key] = (part or "", {f for f, failed in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)), text in seen)) if failed})
        seen[text] = True
    rows = {}
    for part in {p for p, _ in fails.values()}:
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = {k for k, (p, _) in fails.items() if p == part}
            every = set(left)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if f in fails[k][1]}
                left -= gone
                removed_by[f] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), sum(f in fails[k][1] for k in every) - len(gone), sum(fails[k][1] == {f} for k in every),
                    sum(labels.get(k, (0, 0))[0] == 1 for k in gone), sum(labels.get(k, (0, 0))[1] == 1 for k in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return rows


def test_all_filter_orders_equal_filtering_by_hand(spark):
    rng = random.Random(5)
    texts = [None, "", "a b", "A$ " * 300, " ".join(f"w{k}" for k in range(250)), " ".join(f"W{k}" for k in range(250)),
             " ".join(f"w{k}" for k in range(250)) + " 5%", "the same " * 120, "ONE TWO", "é" * 50]
    docs = [(k, rng.choice(texts), rng.choice(["en", "de", None, ""])) for k in range(150)]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 150, 2)}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, failed int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(table, marks).collect()
    assert {tuple(r)[:3]: list(tuple(r)[3:]) for r in rows} == audit_by_hand(docs, labels) and len(rows) == 3 * 600
    assert filter_audit.audit_filters(table.limit(0), marks).count() == 0
