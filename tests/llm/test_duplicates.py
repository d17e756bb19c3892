"""Near duplicates, shared passages and benchmark items. All texts are made up from numbered words."""

import random
import re

from farebox.llm import jaccard_join, sentence_spans


def words(seed, n):
    r = random.Random(seed)
    return [f"w{r.randrange(10**6)}" for _ in range(n)]


def test_components_match_comparing_all_pairs(spark):
    r = random.Random(1)
    texts = [None, "", "one two", "ONE  two", "one two three four five", "É x", "é x"]
    shared = words("shared", 60)
    for base in range(12):
        text = words(base, r.choice([8, 40, 150])) + (shared if base % 3 == 0 else [])
        for _ in range(6):
            copy = list(text)
            for _ in range(r.randrange(0, max(2, len(text) // 20))):
                copy[r.randrange(len(copy))] = f"new{r.random()}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(k * 3 + 1, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in jaccard_join.near_duplicates(docs).collect()}

    sets = {}
    for k, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k * 3 + 1] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    component = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert got == {k: (len(s), component[k]) for k, s in sets.items()}
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_components_are_searched_again_only_after_new_links(spark, monkeypatch):
    texts = []
    for k in range(5):
        text = words("near", 100)
        text[20 * k + 5], text[20 * k + 12] = f"x{k}", f"y{k}"
        texts.append(" ".join(text))
    searched = []
    monkeypatch.setattr(jaccard_join, "components", lambda *a, find=jaccard_join.components: searched.append(a) or find(*a))
    rounds = []
    monkeypatch.setattr(jaccard_join, "_in_window", lambda *a, keep=jaccard_join._in_window: rounds.append(a) or keep(*a))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.component_id == r.doc_id for r in jaccard_join.near_duplicates(docs).collect())
    assert rounds and len(searched) == 1


def test_texts_just_outside_the_radius_are_not_compared_one_by_one(spark, monkeypatch):
    r, base, texts, compared, measured = random.Random(6), words("base", 100), [], [], jaccard_join._measured
    for k in range(80):
        copy = list(base)
        for at in r.sample(range(10, 90), 2):
            copy[at] = f"new{k}at{at}"
        texts.append((k, " ".join(copy)))
    monkeypatch.setattr(jaccard_join, "_measured", lambda pairs, sets: compared.append(pairs.count()) or measured(pairs, sets))
    found = jaccard_join.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    sets = [{tuple(t.split()[i : i + 5]) for i in range(96)} for _, t in texts]
    linked = {b for b in range(80) for a in range(80) if a != b and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])}
    assert {x.doc_id for x in found if x.component_id != x.doc_id} <= linked and sum(compared) <= 2 * len(texts)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(5, 80))
    docs = spark.createDataFrame([(4, text, 1), (2, text, 2), (9, "alone here", 3), (10, None, 4)], "doc_id long, text string, size int")
    kept = jaccard_join.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 9, 10]


def test_later_copies_of_a_passage_are_removed_whole(spark):
    passage = " ".join(w + ("." if k % 9 == 8 else "") for k, w in enumerate(words("passage", 60))) + "."
    single = " ".join(words("one sentence", 55)) + "."
    before, after = (" ".join(words(s, 20)) + "." for s in "ab")
    docs = [(1, f"{before}\n{passage}\n{after}"), (2, f"Other start.\n{passage}\nOther end."), (3, f"{single} Tail."), (4, f"Head. {single}"),
            (5, "Short one. Short one."), (6, None), (7, ""), (8, f"Twice.\n{after}")]
    got = {r.doc_id: (r.text, r.n_removed > 0) for r in sentence_spans.remove_repeated_spans(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    expected = {k: (t, False) for k, t in docs} | {2: ("Other start.\nOther end.", True), 4: ("Head. ", True)}
    assert got == expected


def test_repeated_passages_are_found_wherever_their_sentences_are_cut(spark):
    def text(seed, n, every):
        return [w + ("." if k % every == every - 1 else "") for k, w in enumerate(words(seed, n))]

    passage, long, short = text("cut", 57, 7), text("long", 52, 99), text("short", 49, 7)
    before, after = text("before", 30, 8), text("after", 30, 8)
    docs = [(1, [*text(1, 40, 9), *passage[3:], *text(2, 40, 9), *long, *text(3, 10, 9), *short]),
            (2, [*before, *passage[3:], *after]), (3, [*before[:9], *long, *after[:9]]), (4, [*after[:5], *short, *before[:5]])]
    table = spark.createDataFrame([(k, " ".join(t)) for k, t in docs], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in sentence_spans.remove_repeated_spans(table).collect()}
    assert got == {1: (" ".join(docs[0][1]), 0), 2: (" ".join([*before, *passage[3:7], passage[56], *after]), 1),
                   3: (" ".join([*before[:9], *after[:9]]), 1), 4: (" ".join(docs[3][1]), 0)}


def test_rows_that_repeat_a_key_keep_their_own_words(spark):
    shared, own = " ".join(f"shared{k}" for k in range(60)) + ".", " ".join(f"own{k}" for k in range(80)) + "."
    docs = spark.createDataFrame([(1, shared), (2, shared), (2, own), (None, own + " " + shared), (None, "short")], "doc_id long, text string")
    left = sorted((r.text or "").strip() for r in sentence_spans.remove_repeated_spans(docs).collect())
    assert sum("own0 " in t for t in left) == 1 and sum("shared0 " in t for t in left) == 1 and "short" in left and len(left) == 5
