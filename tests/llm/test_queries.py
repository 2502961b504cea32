"""What the queries derive from their operators: folds, digests and limits, on made-up tables."""

import hashlib
import zlib

import pytest

from tripflow import session
from tripflow.llm import queries

PROSE = " ".join(f"word{i}" for i in range(60))
TEXTS = {
    1: PROSE, 2: "one two three " * 30, 3: "short", 4: None,
    5: f"{PROSE} {PROSE}", 6: "# $ line\nsame\nsame\n \n" + PROSE, 9: "Ä " + PROSE.replace("word7 ", ""),
}


@pytest.fixture(scope="module")
def tables(spark, scratch):
    folder = f"{scratch}/queries"
    save = lambda name, rows, schema: session.prepare(spark).createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    save("documents", [(i, t, "en", "x") for i, t in TEXTS.items()], "doc_id long, text string, lang string, source string")
    save("benchmark", [(10, " ".join(PROSE.split()[:12])), (9, " ".join(PROSE.split()[20:40])), (3, "absent " * 12)], "item_id long, text string")
    save("labels", [], "doc_id long, quality int")
    return folder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_quality_rules_reject_short_and_repetitive_texts(spark, tables):
    got = {r.doc_id: r for r in queries.quality_rule_verdicts(spark, tables).collect()}
    assert {i: r.base_failed for i, r in got.items()} == {1: False, 2: True, 3: True, 4: True, 5: True, 6: False, 9: False}
    assert all(r.kept != r.base_failed for r in got.values())  # nothing is learned without labels
    assert (got[6].n_symbols, got[6].n_dup_lines, got[6].n_words) == (2, 1, 65)


def test_found_items_are_sorted_as_text(spark, tables):
    got = {r.doc_id: (r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in queries.benchmark_contamination(spark, tables).collect()}
    assert got[1] == (32, 2, sha("10,9"), True) and got[3] == got[4] == (0, 0, sha(""), False)
    assert got[9] == (20, 1, sha("9"), True)  # only seven words of the other item stand together


def test_token_and_passage_digests(spark, tables):
    got = {r.doc_id: r for r in queries.byte_pair_round_trip(spark, tables).collect()}
    assert {i: r.decoded_sha256 for i, r in got.items()} == {i: sha(t or "") for i, t in TEXTS.items()}
    assert got[4].n_tokens == 0 and got[4].ids_sha256 == sha("")
    left = {r.doc_id: r for r in queries.repeated_passage_removal(spark, tables).collect()}
    assert left[3].kept_sha256 == sha("short") and left[1].n_removed == left[1].n_bytes and left[1].kept_sha256 == sha("")


def test_shards_hold_every_document_once(spark, tables):
    got = {r.doc_id: r for r in queries.sharded_documents(spark, tables).collect()}
    raw = {i: (t or "").encode() for i, t in TEXTS.items()}
    assert {i: (r["size"], r.text_crc32) for i, r in got.items()} == {i: (len(b) + 1, zlib.crc32(b)) for i, b in raw.items()}
    assert len({(r.shard, r.slot) for r in got.values()}) == len(TEXTS) and {r.law for r in got.values()} == {"rows"}


def test_held_out_texts_are_not_learned(spark, tables):
    got = queries.language_model_scores(spark, tables).collect()
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in TEXTS}
    assert {r.doc_id: r.held_out for r in got} == held_out
    assert {r.train_tokens for r in got} == {sum(len((t or "").split()) + 1 for i, t in TEXTS.items() if not held_out[i])}
