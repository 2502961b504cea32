"""URL verdicts, web archives and preference pairs on made-up rows."""

import gzip
import uuid

from pyspark.sql import functions as F

from tripflow import session
from tripflow.llm import host_reputation, preference_pairs, web_archives

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"))


def test_url_rules_and_reputation(spark):
    session.prepare(spark)
    urls = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/#a": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://bad.org/x": ("bad.org", "/x", None, "block"),
        "http://good.org?q=/": ("good.org", "", None, "allow"),
        "http://new.org/": ("new.org", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    outcomes = spark.createDataFrame([("bad.org", 1)] * 60 + [("good.org", 0)] * 60 + [("new.org", 1), ("new.org", None)], "host string, bad int")
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge(pages, outcomes, RULES).collect()}
    assert got == urls
    assert host_reputation.judge(pages, outcomes.limit(0)).where("verdict = 'block'").count() == 0


def test_hosts_without_labels_are_judged_by_domain_and_suffix(spark):
    session.prepare(spark)
    bad = [(f"h{i}.bad.org", 1) for i in range(12)] * 20 + [(f"www.d{i}.xyz", 1) for i in range(12)] * 20
    good = [(f"h{i}.good{i % 4}.org", 0) for i in range(12)] * 20 + [(f"www.g{i}.com", 0) for i in range(12)] * 20
    outcomes = spark.createDataFrame([*bad, *good, ("a.thin.com", 1)], "host string, bad int")
    want = {"new.bad.org": "block", "new.good1.org": "allow", "new.xyz": "block", "new.com": "allow", "b.thin.com": "allow", "new.info": "allow"}
    pages = spark.createDataFrame([(f"http://{h}/",) for h in want], "url string")
    assert {r.host: r.verdict for r in host_reputation.judge(pages, outcomes).collect()} == want


def test_sites_under_a_suffix_of_several_labels_are_domains_of_their_own(spark):
    session.prepare(spark)
    outcomes = spark.createDataFrame([(f"h{i}.bad.co.uk", 1) for i in range(12)] * 20 + [(f"h{i}.good{i}.co.uk", 0) for i in range(12)] * 20, "host string, bad int")
    want = {"new.bad.co.uk": "block", "new.good1.co.uk": "allow"}
    pages = spark.createDataFrame([(f"http://{h}/",) for h in want], "url string")
    assert {r.host: r.verdict for r in host_reputation.judge(pages, outcomes, public_suffixes=["co.uk", "x.co.uk"]).collect()} == want
    hosts = spark.createDataFrame([("a.b.x.co.uk", 3), ("a.co.uk", 2), ("co.uk", 2), ("a.uk", 1), ("", 1)], "host string, labels int")
    assert hosts.where(host_reputation.suffix_labels(F.col("host"), ["co.uk", "x.co.uk"]) != F.col("labels")).count() == 0


def test_arc_archives_become_warc(spark, tmp_path):
    session.prepare(spark)
    http = b"HTTP/1.1 200 OK\r\nX-Sequence: %d\r\n\r\n"
    bodies = [http % 1 + b"same", http % 2 + b"same", b"no header\n\nfiledesc: \xff", http % 3]
    (tmp_path / "arc").mkdir()
    for version, rows in (("1", bodies[:2]), ("2", bodies[2:])):
        more = "" if version == "1" else "200 - - 0 f.arc "
        about = f"{version} 0 Test\n{' '.join(web_archives.ARC_FIELDS[version])}\n".encode()
        out = f"filedesc://f.arc 0.0.0.0 20010203040506 text/plain {more}{len(about)}\n".encode() + about + b"\n"
        for i, body in enumerate(rows):
            out += f"http://x.org/{version}{i} 192.0.2.1 20010203040506 text/html {more}{len(body)}\n".encode() + body + b"\n"
        (tmp_path / "arc" / f"{version}.arc.gz").write_bytes(gzip.compress(out[:100]) + gzip.compress(out[100:]))
    records = web_archives.read_arc(spark, f"file://{tmp_path}/arc")
    web_archives.write_warc(web_archives.to_warc(records), f"file://{tmp_path}/warc", 2)
    got = {r["fields"]["warc-target-uri"]: r for r in web_archives.read_warc(spark, f"file://{tmp_path}/warc").collect()}
    kinds = {u[-2:]: (r["fields"]["warc-type"], r.payload_bytes) for u, r in got.items()}
    assert kinds == {"10": ("revisit", 0), "11": ("response", 4), "20": ("resource", len(bodies[2])), "21": ("response", 0)}
    first = got["http://x.org/10"]["fields"]
    assert first["warc-refers-to"] == got["http://x.org/11"]["fields"]["warc-record-id"]
    assert first["warc-date"] == "2001-02-03T04:05:06Z"
    assert first["warc-payload-digest"] == "sha1:" + web_archives.digest_of(b"same")


def test_record_names_are_version_5_uuids(spark):
    names = ["", "http://x.org/ été", *map(str, range(40))]
    got = spark.createDataFrame([(n,) for n in names], "name string").select("name", web_archives.name_uuid(F.col("name")).alias("id")).collect()
    assert all(r.id == str(uuid.uuid5(uuid.NAMESPACE_URL, r.name)) for r in got)


def test_preference_pairs_share_their_prompt(spark):
    turn = lambda role, text: {"role": role, "text": text}
    ask, good, poor = turn("user", "Q?"), turn("assistant", "yes"), turn("assistant", None)
    rows = [(1, [ask, good, ask], [ask, poor]), (2, [ask], [ask]), (3, None, [good]), (4, [ask, good], [ask])]
    pairs = spark.createDataFrame(rows, f"id int, chosen {preference_pairs.TURNS}, rejected {preference_pairs.TURNS}")
    got = {r.id: r for r in preference_pairs.format_pairs(pairs).collect()}
    assert got[1].prompt == "<|user|>\nQ?<|end|>\n" and got[1].n_common == 1
    learned = lambda text, spans: [text[s.start : s.stop] for s in spans]
    assert learned(got[1].chosen_completion, got[1].chosen_learned) == ["yes<|end|>\n"]
    assert learned(got[1].rejected_completion, got[1].rejected_learned) == ["<|end|>\n"]
    assert (got[2].chosen_completion, got[2].rejected_completion, got[2].n_common) == ("", "", 1)
    assert (got[3].prompt, got[3].chosen_completion) == ("", "")
    assert (got[4].n_common, got[4].rejected_completion) == (1, "")


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "system", "a"), (1, None, "user", None), (1, 1, None, "b")]
    got = preference_pairs.turns_of(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).first().turns
    assert [t.text for t in got] == ["a", "b", "c", None]
