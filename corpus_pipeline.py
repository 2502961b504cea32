"""Clean a corpus for training in five stages and turn it into tokens.

Each stage takes the documents that the one before it kept. All but the last
return the columns of the documents table, so stages can be left out or run on
their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import session
from tripflow.llm import benchmark_overlap, byte_pairs, near_duplicates, quality_rules, repeats
from tripflow.llm.staging import staged

#: A column name that documents don't have.
OWN = "__pipeline"


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents by rules learned from the quality labels, and those of 50
    words or more with over half their words in runs of three that they repeat.

    Shorter documents are left to the learned rules: most are good, and a few
    repeated words say little about them."""
    session.prepare(spark)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rules = quality_rules.fit_rules(quality_rules.text_stats(docs), labels)
    n_words, n_repeated = F.col(f"{OWN}.n_words"), F.col(f"{OWN}.n_repeat_words")
    repetitive = (n_words >= 50) & (100 * n_repeated > 50 * n_words)
    return quality_rules.with_stats(docs, name=OWN).where(~repetitive & quality_rules.keep_column(rules, f"{OWN}.")).drop(OWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, and those without an id.

    Rows that repeat id and text are one document; different texts with one id
    stay or go together."""
    session.prepare(spark)
    first = near_duplicates.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").withColumn(OWN, F.xxhash64("text")).dropDuplicates(["doc_id", OWN]).drop(OWN)
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages of 200 bytes or more that occur elsewhere out of the texts.

    Texts without one stay as they are, NULL included. Where a cut splits a
    letter of several bytes, what is left of it goes too."""
    session.prepare(spark)
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*rest, F.col("text").isNull().alias(OWN)).alias("row"), "text")
    whole = F.udf(lambda kept: bytes(kept).decode("utf-8", "ignore"), "string", useArrow=True)
    cut = repeats.remove_repeats(rows, "row")
    text = F.when(F.col("n_removed") > 0, whole("kept")).when(~F.col(f"row.{OWN}"), F.col("kept").cast("string"))
    out = cut.select(*[F.col(f"row.{c}").alias(c) for c in rest], text.alias("text"))
    if "n_chars" in rest:
        out = out.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return out.select(docs.columns)


def drop_benchmark_overlap(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    session.prepare(spark)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    found = benchmark_overlap.overlap_report(docs.select(key.alias("key"), "text"), items, "key").where("n_hit > 0")
    return docs.join(found.select(F.col("key").alias(OWN)).distinct(), key == F.col(OWN), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; ``text`` is what the tokens decode to."""
    session.prepare(spark)
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks, bytes_col="text").withColumn("text", F.col("text").cast("string"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark overlap", drop_benchmark_overlap),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next starts."""
    docs = session.prepare(spark).read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
