"""From raw documents to training tokens, one written table after another.

Documents that fail the quality rules go, one document of each group of near duplicates
stays, passages that several documents share are kept once, documents that hold benchmark
items go, and the rest is tokenized.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import bpe, decontaminate, jaccard_join, rule_ledger, sentence_spans
from farebox.llm.queries import tokenizer
from farebox.llm.staging import drop_staged
from farebox.session import fresh_dir
from farebox.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents that pass the standard policy."""
    return rule_ledger.keep_passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return jaccard_join.one_of_each(docs)


def shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes passages that an earlier document holds. ``n_chars`` follows the text."""
    return sentence_spans.remove_repeated_spans(docs).selectExpr(
        *[f"case when n_removed > 0 then char_length(text) else n_chars end as `{c}`" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, root, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.tokenize(docs, tokenizer())


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("shared passages", shared_passages),
    ("benchmark items", benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents of ``root``. Each stage's table is written to a
    new folder under the output folder, so a stopped run leaves its finished stages there."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        drop_staged(spark)
        docs = spark.read.parquet(path)
    return docs
