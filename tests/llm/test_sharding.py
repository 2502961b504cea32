"""The external shuffle on made-up rows, odd ones and copies among them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripflow import session
from tripflow.llm import sharding

SCHEMA = "doc_id long, text string, slot string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i} " * (i % 7), "x") for i in range(300)]
    rows += [(None, None, None), (None, None, None), (5, "", "y"), (6, "z" * 40_000, "y")] + [(7, "copy", "c")] * 200
    return session.prepare(spark).createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("shards", [1, 7, 600])
def test_every_row_gets_one_place_in_shards_of_equal_length(docs, shards):
    got = sharding.shuffled_shards(docs, shards, bucket_bytes=4096).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r.doc_id, r.text) for r in docs.collect())
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(shards)]
    assert all(places == list(range(len(places))) for places in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_order_is_random_and_follows_the_seed(spark, docs, tmp_path):
    once = sharding.shuffled_shards(docs, 4, seed=1, bucket_bytes=4096, path=str(tmp_path / "shards"))
    order = lambda df: [r.doc_id for r in df.orderBy("shard", "slot").collect()]
    first = order(once)
    assert first == order(spark.read.parquet(str(tmp_path / "shards")))
    assert first == order(sharding.shuffled_shards(docs, 4, seed=1, bucket_bytes=4096))
    assert first != order(sharding.shuffled_shards(docs, 4, seed=2, bucket_bytes=4096))
    # Copies, two fifths of the rows, lie in all shards and rarely in long runs.
    copies = [n for _, n in sorted(Counter(r.shard for r in once.where("text = 'copy'").collect()).items())]
    assert len(copies) == 4 and min(copies) > 30
    same = sum(a == b == 7 for a, b in zip(first, first[1:]))
    assert same < 120


def test_expressions_need_no_python_workers(docs):
    plan = sharding.shuffled_shards(docs.withColumn("more", F.lit(1)), 3)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_an_empty_table_gives_no_rows(docs):
    out = sharding.shuffled_shards(docs.where("false"), 16)
    assert out.count() == 0 and {"doc_id", "text", "shard", "slot"} == set(out.columns)
