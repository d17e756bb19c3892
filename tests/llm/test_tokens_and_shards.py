"""Tokenizer, exact shuffle and fixity audit."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from farebox.llm import bpe, exact_shuffle, fixity
from farebox.llm.queries import tokenizer


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer(os.environ["TOKENIZER_DIR"])


def test_tokens_equal_the_merges_on_odd_texts(vocabulary):
    ranks = {t: k for k, t in enumerate(vocabulary.tokens)}
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(2)
    letters = "aeinorstlucd   \n\t'ABé漢🙂01!.,　\x1c\x85\xa0"
    texts = ["".join(r.choice(letters[: r.randint(2, len(letters))]) for _ in range(r.randint(0, 60))) for _ in range(2000)]
    texts += ["ab" * 5000, "".join(r.choice("etaoin") for _ in range(20_000)), "", "  a  b \n\n c ", "<|endoftext|>"]
    ids = vocabulary._encode(pa.array(texts))
    assert ids.to_pylist() == [plain.encode_ordinary(t) for t in texts]
    assert vocabulary._decode(ids).to_pylist() == texts


def test_decoding_holds_back_a_cut_character(vocabulary):
    ids = vocabulary._encode(pa.array(["a🙂漢"])).to_pylist()[0]
    parts = list(bpe.decode_stream(([k] for k in ids), vocabulary.tokens))
    assert "".join(parts) == "a🙂漢" and "�" not in "".join(parts) and "" in parts


def test_tokenize_defines_null_texts(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "the end", 5)], "doc_id long, text string, token_ids int")
    got = {r.doc_id: r.token_ids for r in bpe.tokenize(docs, vocabulary).collect()}
    assert got[1] == got[2] == [] and len(got[3]) == 2


def test_matrix_keeps_both_totals_and_follows_the_distribution():
    matrix = exact_shuffle.communication_matrix([10, 0, 7, 100], 3, seed=4)
    assert matrix.sum(axis=1).tolist() == [10, 0, 7, 100] and matrix.sum(axis=0).tolist() == [39, 39, 39]
    rng = np.random.default_rng(1)
    drawn = np.bincount([exact_shuffle.draw_hypergeometric(rng, 5, 7, 4) for _ in range(20_000)], minlength=5) / 20_000
    expected = np.bincount(np.random.default_rng(2).hypergeometric(5, 7, 4, 200_000), minlength=5) / 200_000
    assert np.abs(drawn - expected).max() < 0.02
    assert abs(exact_shuffle.draw_hypergeometric(rng, 10**10, 3 * 10**10, 10**6) - 250_000) < 5000


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    rows = [(k, None if k % 7 == 0 else "same") for k in range(101)] + [(None, None)] * 10
    df = spark.createDataFrame(rows, "doc_id long, slot string").repartition(5)
    out = exact_shuffle.shuffle_into_shards(df.withColumnRenamed("slot", "text"), 4).collect()
    assert sorted(r.doc_id for r in out if r.doc_id is not None) == list(range(101)) and len(out) == 111
    for shard in range(4):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (27, 28)
    assert exact_shuffle.shuffle_into_shards(df.limit(0), 4).count() == 0


def test_audit_finds_only_damaged_records(spark):
    rows = [("a", k * 700, f"record {k}") for k in range(300)] + [("b", 0, None), ("b", 5, ""), ("c", None, "x"), ("c", None, "x")]
    schema = "file string, offset long, payload string"
    good = spark.createDataFrame(rows, schema)
    damaged = [("a", 7000, "changed") if r[1] == 7000 else r for r in rows if r[1] != 14_000] + [("d", 1, "new")]
    damaged = [("b", 0, "") if r[:2] == ("b", 0) else r for r in damaged]
    found = {tuple(r) for r in fixity.audit_replicas(good, spark.createDataFrame(damaged, schema)).collect()}
    assert found == {("a", 7000, "changed"), ("a", 14_000, "missing_right"), ("b", 0, "changed"), ("d", 1, "missing_left")}
    assert fixity.audit_replicas(good, good.repartition(3)).count() == 0
    assert fixity.audit_replicas(good.limit(0), good.limit(0)).count() == 0
