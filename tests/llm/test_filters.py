"""Rule ledger, URL rules, licence notices and page wrappers."""

import fnmatch
import re

from farebox.llm import licences, rule_ledger, url_rules, wrappers

PROSE = "The river was low that year and the old mill stood quiet by the road while people talked of rain and grain. "


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_ledger_measures_match_a_plain_count(spark):
    texts = [None, "", " \n\t ", "één twee één twee één twee drie", "a b\na b\n\n c#d $ a b", PROSE * 3, "x" * 200_000, "A" * 60 + "\x0b\x0cb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    got = by_key(rule_ledger.ledger(docs), "doc_id")
    for key, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        row = got[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_policies_and_ablation_read_only_the_bits(spark):
    clean = " ".join(f"word{k} and" if k % 2 else f"Other{k}" for k in range(80))
    docs = spark.createDataFrame([(1, clean, 7), (2, "short", 7), (3, "one two three " * 40, 7), (4, "short", 7), (5, None, 7)],
                                 "doc_id long, text string, n_words int")
    kept = rule_ledger.keep_passing(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, clean, 7)]
    rows = by_key(rule_ledger.ablation(rule_ledger.ledger(docs), rule_ledger.BASE), "rule")
    assert tuple(rows["too_short"])[1:4] == (3, 3, 4) and tuple(rows["repeated_words"])[1:4] == (1, 1, 2)
    assert rule_ledger.ledger(docs.limit(0)).count() == 0


def test_automaton_agrees_with_glob_matching():
    import numpy as np

    patterns = ["ab*", "*b/**", "a**c", "**", "long" * 30 + "*x"]
    texts = ["ab", "abc", "ab/c", "xb/", "a/x/c", "", "long" * 30 + "yx", "é", "/"]
    data = [t.encode() for t in texts]
    found = url_rules.Automaton(patterns).find(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    regexes = [re.compile(re.escape(p).replace(r"\*\*", ".*").replace(r"\*", "[^/]*") + r"\Z", re.S) for p in patterns]
    assert list(found) == [next(k for k, r in enumerate(regexes) if r.match(t)) for t in texts]
    assert fnmatch.fnmatchcase("abc", "ab*")


def test_longest_url_rule_decides(spark):
    urls = {1: "http://www.EXAMPLE.com/en/x?q", 2: "https://a.example.com/en/", 3: "http://x.net/es/1", 4: "http://evilcom/", 5: "http://a.com",
            6: None, 7: "no host", 8: "http://a.org/b.com/", 9: "http://x.net/fr", 10: "http://a.com/" + "p" * 5000}
    got = by_key(url_rules.judge(spark.createDataFrame(list(urls.items()), "page_id long, url string")), "page_id")
    rules = {k: r.rule for k, r in got.items()}
    assert rules == {1: "www.example.com/en/", 2: "example.com/en/", 3: "net/es/", 4: None, 5: None, 6: None, 7: None, 8: None, 9: None, 10: "com/"}
    assert {k for k, r in got.items() if r.verdict == "block"} == {2, 3} and got[1].host == "www.example.com" and got[6].path == ""


def test_licence_notices_are_found_and_prose_is_not(spark):
    docs = [(k, f"{PROSE} Part {k}.\nMore text {k * 7} follows here.") for k in range(60)]
    docs += [(100, f"{PROSE}\n\nReleased under the MIT License."), (101, "Licensed under CC BY-NC 4.0."), (102, None), (103, "")]
    docs += [(104, PROSE + "\nHe had a license to drive the old bus along the coast road.")]
    found = licences.find_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.licence) for r in found) == [(100, 1, "MIT"), (101, 0, "CC-BY-NC")]


def test_licence_notices_over_several_lines_are_found(spark):
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    docs = [(k, f"{PROSE} Part {k}.\nMore text {k * 7} follows here.") for k in range(60)]
    docs += [(100, f"{PROSE}\n{gpl}\n\n{PROSE}"), (101, f"{PROSE}\nReleased under the\nMIT License.\n{PROSE}"), (102, "Released under the\n\nriver.")]
    found = licences.find_licences(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.licence) for r in found) == [(100, 1, "GPL"), (101, 1, "MIT")]


def test_wrappers_align_pages_into_groups():
    one = wrappers.fold(["<div", "<p", "#", "/p", "<p", "#", "/p", "/div"])
    assert one == ["<div", "(", "<p", "#", "/p", ")+", "/div"]
    merged = wrappers.align(one, ["<div", "<h1", "#", "/h1", "(", "<p", "#", "/p", ")+", "/div"])
    assert merged == ["<div", "[", "<h1", "#", "/h1", "]?", "(", "<p", "#", "/p", ")+", "/div"]


def test_article_text_without_the_parts_around_it(spark):
    page = ('<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><div class="top-menu">Menu</div><div id="body">'
            "<h1>Title &amp; more</h1><p>First\n <b>bold</b> line<br>next<p>Second &lt;x&gt;</p><form>Search</form>"
            '<div class="comments">Nice!</div></div><footer>Foot</footer></body></html>')
    rows = [(k, "http://a.org/1", page) for k in range(3)] + [(8, None, None), (9, "http://b.org/", ""), (10, "http://b.org/", "plain < text")]
    got = by_key(wrappers.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert got[0].text == "Title & more\nFirst bold line next\nSecond <x>" and got[0].n_chars == len(got[0].text)
    assert got[8].text == got[9].text == "" and got[10].text == "plain < text"


def test_labels_of_the_whole_page_and_open_paragraphs_hide_no_text():
    page = ('<html class="no-cookie"><body class="has-sidebar"><main role="main" class="with-menu"><p class="notice">Note<p>One<p>Two'
            '<ul><li class="share">Share <a>it<li>Three</ul><p><span class="ad">Buy</p><p>Four</main></body></html>')
    tokens = wrappers.stream(page)
    assert tokens[:3] == ["<html no-cookie", "<body has-sidebar", "<main main with-menu"] and tokens.count("#") == 4
    assert wrappers.article_text(page, wrappers.article_element(tokens)) == "One\nTwo\nThree\nFour"


def test_pages_with_labels_of_their_own_share_one_wrapper():
    wrapper: list[str] = []
    pages = [f'<html><body class="single postid-{k}"><div class="x{"abcdefghij"[k % 10]}{k}"><p>Top</p></div><div id="post-{k}" class="entry">'
             f"<h1>T</h1><p>Text {k}</p><h2>S</h2><p>More</p></div><i>End</i></body></html>" for k in range(900)]
    for page in pages:
        tokens = wrappers.fold(wrappers.stream(page))
        wrapper = wrappers.align(wrapper, tokens) if wrapper else tokens
    element = wrappers.article_element(wrapper)
    assert len(wrapper) < 2000 and {wrappers.article_text(p, element) for p in pages} == {f"T\nText {k}\nS\nMore" for k in range(900)}


def test_an_article_after_a_long_start_is_found():
    start = "".join(f"<div class='{'abcdefghij'[k % 10]}{k}'><h{k % 6 + 1}>x</h{k % 6 + 1}></div>" for k in range(900))
    tokens = wrappers.condense(wrappers.fold(wrappers.stream(f"<body>{start}<article class='story'><p>Text</article></body>")))
    assert len(tokens) < 300 and wrappers.article_element(tokens) == "<article story"


def test_related_licence_families_are_told_apart(spark):
    texts = {
        "GPL": "under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "LGPL": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "AGPL": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation."}
    start = "This program is free software: you can redistribute it and/or modify it "
    docs = [(str(k), PROSE) for k in range(60)] + [(family, PROSE + "\n" + start + rest) for family, rest in texts.items()]
    docs = spark.createDataFrame(docs, "name string, text string")
    found = licences.find_licences(docs, key="name").collect()
    assert sorted((r.name, r.licence) for r in found) == [(f, f) for f in sorted(texts)]
