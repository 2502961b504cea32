"""Stages of the corpus pipeline on texts made up for the test."""

import random

import pytest

import corpus_pipeline
from tripflow import session


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(11)
    return lambda n: " ".join(f"{rng.choice(['ash', 'elm', 'fir', 'été', 'yew'])}{rng.randrange(10**6)}" for _ in range(n))


def documents(spark, rows):
    """Rows of id and text with columns whose names stages use themselves."""
    return session.prepare(spark).createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, key int, kept string")


def test_one_document_of_each_near_duplicate_group_stays(spark, prose):
    text = prose(200)
    near, other = text.replace(text.split()[100], "changed"), prose(50)
    docs = documents(spark, [(3, text), (1, near), (2, text), (4, other), (4, other), (5, prose(9)), (5, prose(9)), (6, None), (7, ""), (None, text)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.select("doc_id", "text").na.fill({"text": "-"}).collect()) == sorted(
        (r.doc_id or 0, r.text) for r in docs.where("doc_id is null or doc_id in (1, 4, 5, 6, 7)").dropDuplicates(["doc_id", "text"]).na.fill({"text": "-"}).collect()
    )


def test_repeated_passages_are_cut_and_other_texts_left(spark, prose):
    shared, own = prose(60), [prose(20) for _ in range(4)]
    texts = [f"{own[0]} {shared} {own[1]}", f"{own[2]}é{shared}", own[3], None, ""]
    cut = corpus_pipeline.cut_repeated_passages(spark, documents(spark, enumerate(texts)), "")
    got = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == ["doc_id", "text", "key", "kept"] and [got[i] for i in (2, 3, 4)] == texts[2:]
    assert shared[300:] not in got[0] + got[1] and got[0].startswith(own[0]) and got[0].endswith(own[1]) and got[1].startswith(own[2])


def test_benchmark_passages_go(spark, prose, tmp_path):
    item, short = prose(12), prose(4)
    session.prepare(spark).createDataFrame([(1, item), (2, short), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, f"{prose(5)} {item.replace("ash", "ASH").replace("elm", "Elm")} {prose(5)}"), (2, prose(40)), (3, short + "!"), (4, None), (None, item), (5, item[: len(item) // 2])])
    kept = corpus_pipeline.drop_benchmark_overlap(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]


def test_tokens_decode_to_the_text(spark, prose):
    docs = documents(spark, [(1, prose(30)), (2, None), (3, "<|endoftext|>  木\n")])
    got = {r.doc_id: r for r in corpus_pipeline.tokenize(spark, docs, "").collect()}
    assert {i: r.text for i, r in got.items()} == {r.doc_id: r.text or "" for r in docs.collect()} and len(got[2].token_ids) == 0 < len(got[3].token_ids)


def test_texts_that_mostly_repeat_themselves_go_without_any_label(spark, tmp_path):
    session.prepare(spark)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    varied = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, varied), (2, "buy it now " * 30), (3, "short but fine"), (4, None), (5, "row row row your boat row row row")], "doc_id long, text string")
    kept = corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
