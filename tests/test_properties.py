"""Property tests of the line splitter and the pairwise reduce."""

import csv
import io

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow.operators.reduce import merge_pairs

FIELD = st.text(alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)), max_size=8)
ROW = st.lists(FIELD, min_size=1, max_size=6)


def csv_line(fields, sep):
    buf = io.StringIO()
    csv.writer(buf, delimiter=sep, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=50, deadline=None)
@given(codes=st.lists(st.integers(0, 6), min_size=1, max_size=60))
def test_merge_pairs_sums_like_a_group_by(codes):
    codes = np.array(codes)
    values = np.arange(len(codes), dtype="float64")
    out_codes, (sums, counts) = merge_pairs(codes, [values, np.ones(len(codes))], lambda a, b: (a[0] + b[0], a[1] + b[1]))
    assert sorted(out_codes.tolist()) == sorted(set(codes.tolist()))
    for c, s, n in zip(out_codes, sums, counts):
        assert s == values[codes == c].sum() and n == (codes == c).sum()


KEYED = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 3), st.sampled_from(["f1", "f2"]), st.integers(1, 5)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=10, deadline=None)
@given(rows=KEYED)
def test_first_per_key_keeps_the_smallest_source_position(spark, rows):
    from tripflow.operators.dedup import first_per_key

    df = spark.createDataFrame(rows, "vendor int, pickup int, source_file string, source_line int")
    got = [tuple(r) for r in first_per_key(df, ["vendor", "pickup"], ["source_file", "source_line"]).collect()]
    best = {}
    for v, p, f, n in rows:
        if (v, p) not in best or (f, n) < best[(v, p)]:
            best[(v, p)] = (f, n)
    expected = [(v, p, f, n) for (v, p), (f, n) in best.items()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
