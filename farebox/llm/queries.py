"""The corpus operations applied to the stored tables of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, exact_shuffle, filter_audit, jaccard_join, licences, packing, rule_ledger, sentence_spans, url_rules, wrappers
from farebox.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """The vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return bpe.Tokenizer.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document after passages that an earlier one holds were removed from it:
    ``doc_id, text, n_removed``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeated_spans(docs)


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = rule_ledger.ledger(read_table(spark, root, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rule_ledger.passes(rule_ledger.BASE)).alias("base_failed"), rule_ledger.passes(rule_ledger.STANDARD).alias("kept"),
        "failed", "n_lines", "n_upper", "n_lower")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page address."""
    return url_rules.judge(read_table(spark, root, "pages"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licences.find_licences(read_table(spark, root, "documents"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_articles(read_table(spark, root, "pages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return jaccard_join.near_duplicates(read_table(spark, root, "documents"))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into eight shards whose row counts differ by one at most."""
    text = F.col("text")
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    dealt = exact_shuffle.shuffle_into_shards(docs, 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
                        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text decoded from them."""
    vocabulary = tokenizer()
    tokens = bpe.tokenize(read_table(spark, root, "documents"), vocabulary)
    decoded = tokens.withColumn("decoded", vocabulary.decode("token_ids"))
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    encoding = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    pieces = packing.cut_pieces(read_table(spark, root, "documents"), encoding)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(digests)


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each quality filter removes in every order of the filters, by language."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
