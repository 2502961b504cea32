"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import session
from tripflow.llm import backoff_model, byte_pairs, collocations, host_reputation, quality_network, sharding, whitening
from tripflow.llm import benchmark_overlap as overlap
from tripflow.llm import near_duplicates as near
from tripflow.llm import quality_rules as rules
from tripflow.llm import repeats
from tripflow.llm.staging import staged

#: Hosts and paths that are allowed or blocked whatever their reputation.
URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return session.prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate component, over two-word shingles."""
    return near.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and whether fixed and learned quality rules keep it."""
    stats = rules.text_stats(_table(spark, data_dir, "documents")).checkpoint()
    learned = rules.fit_rules(stats, _table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.keep_column(learned)).alias("kept"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left after passages of 200 bytes or more that repeat are removed."""
    left = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words and items of the benchmark that it repeats in runs of ten words."""
    found = overlap.overlap_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to byte-pair tokens and decoded again, as digests."""
    ranks = byte_pairs.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_pairs.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return byte_pairs.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Whether a document belongs to a fold of the ids; one without an id belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probability of being good; a third of the ids is held out of training."""
    docs = _table(spark, data_dir, "documents")
    features = staged(quality_network.pooled(docs, quality_network.word_vectors(docs.select("text"))))
    held_out = _in_fold(1, 3)
    network = quality_network.fit(features.where(~held_out), _table(spark, data_dir, "labels").select("doc_id", "quality"))
    return quality_network.scored(features, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a backoff model; a seventh of the ids is held out of training."""
    docs = _table(spark, data_dir, "documents")
    model = backoff_model.train(docs.where(~_in_fold(2, 7)).select("text"))
    return backoff_model.score(docs, model, learned=~_in_fold(2, 7)).select(
        "doc_id", _in_fold(2, 7).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page allowed or blocked by URL rules, else by its host's labelled pages.

    A page shows the document whose number stands in its path."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(host_reputation.path_of(F.col("url")), "/([0-9]{1,18})", 1)
    labels = _table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("bad"))
    shown = pages.select(host_reputation.host_of(F.col("url")).alias("host"), number.try_cast("long").alias("doc_id"))
    outcomes = shown.join(labels, "doc_id")
    return host_reputation.judge(pages, outcomes.select("host", "bad"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place after shuffling the corpus into 16 shards of equally many documents."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffled_shards(_table(spark, data_dir, "documents"), shards=16).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 best phrases of two or three words."""
    return collocations.collocations(_table(spark, data_dir, "documents")).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four largest whitened components of every usable embedding."""
    rows = whitening.with_steps(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    model = whitening.fit(rows.select("x"), components=4)
    total = model.variances / model.total_variance if len(model.variances) else []
    sums = F.array(*[F.lit(int(s)) for s in model.sums]).cast("array<decimal(19,0)>")
    off = F.zip_with(F.col("x"), sums, lambda x, s: (x * F.lit(model.n).cast("decimal(19,0)") - s).cast("decimal(19,0)"))
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, o: (total + o * o).cast("decimal(38,0)"))
    return whitening.whiten(rows, model).select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*[F.lit(float(e)) for e in total]).cast("array<double>"), F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
