import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tripflow.functions import columns as C


def python_base_id(base):
    """Brute-force version of the base label, written independently."""
    if base is None:
        return None
    text = base[1:].strip()
    if not text or not (text.lstrip("+-").isdigit()) or text.count("+") + text.count("-") > 1:
        return None
    if text[0] not in "+-0123456789":
        return None
    n = int(text)
    prefix = "s/" if n % 7 == 0 else ("a/" if n % 3 == 0 else "e/")
    return prefix + f"{n:03x}"


def test_base_id_known_values(spark):
    cases = {
        "B02884": "s/b44",
        "B00021": "s/015",
        "B00009": "a/009",
        "B04096": "e/1000",
        "B02891": "s/b4b",
        "B00027": "a/01b",
        "B00008": "e/008",
        "B04099": "e/1003",
        "b02884 ": "s/b44",
        "B\t02884\r\n": "s/b44",
        "BXYZ": None,
        "B": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "b string")
    got = {r.b: r.id for r in df.select("b", C.base_id("b").alias("id")).collect()}
    assert got == cases


def test_base_id_matches_python_on_odd_rows(spark, odd):
    bases = spark.read.parquet(f"{odd}/fhv_trips.parquet").select("dispatching_base_num").distinct()
    rows = bases.select("dispatching_base_num", C.base_id("dispatching_base_num").alias("id")).collect()
    assert rows
    for r in rows:
        assert r.id == python_base_id(r.dispatching_base_num), r


def test_range_bucket_edges(spark):
    df = spark.createDataFrame([(-1,), (0,), (9,), (10,), (99,), (100,), (None,)], "x long")
    got = [r.b for r in df.select(C.range_bucket("x").alias("b")).collect()]
    assert got == [0, 1, 1, 2, 10, 11, None]
    bounds = spark.range(1).select(C.range_boundaries().alias("b")).first().b
    assert bounds == list(range(0, 101, 10))


def test_payment_type_description(spark):
    df = spark.createDataFrame([(i,) for i in [0, 1, 2, 3, 4, 5, 6, 7, None]], "p int")
    got = [r.d for r in df.select(C.payment_type_description("p").alias("d")).collect()]
    assert got == [None, "Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", None, None]


def test_trip_key_is_md5_of_vendor_and_pickup_text(spark):
    ts = dt.datetime(2024, 1, 2, 3, 4, 5, 678000)
    df = spark.createDataFrame([(2, ts)], "v int, t timestamp")
    got = df.select(C.trip_key("v", "t").alias("k")).first().k
    assert got == hashlib.md5(b"2-2024-01-02 03:04:05").hexdigest()


def test_duration_seconds_floors_each_end(spark):
    a = dt.datetime(2024, 1, 1, 10, 0, 0, 900000)
    b = dt.datetime(2024, 1, 1, 9, 59, 59, 100000)
    df = spark.createDataFrame([(a, b), (b, a), (a, None)], "s timestamp, e timestamp")
    got = [r.d for r in df.select(C.duration_seconds("s", "e").alias("d")).collect()]
    assert got == [-1, 1, None]


def test_file_period_and_name(spark):
    df = spark.createDataFrame([("landing/yellow_tripdata_2024-03-007.csv",), ("notes.txt",)], "p string")
    got = df.select(C.file_name("p").alias("n"), C.file_period("p").alias("per")).collect()
    assert [(r.n, r.per) for r in got] == [("yellow_tripdata_2024-03-007.csv", "2024-03"), ("notes.txt", None)]


def test_route_label_uses_unknown_for_missing_ends(spark):
    df = spark.createDataFrame([("A", None), (None, None), ("A", "B")], "p string, d string")
    got = [r.r for r in df.select(C.route_label("p", "d").alias("r")).collect()]
    assert got == ["A / Unknown", "Unknown / Unknown", "A / B"]


def test_expressions_stay_native(spark):
    from tests.plans import plan_text

    df = spark.range(3).select(F.concat(F.lit("B0"), F.col("id").cast("string")).alias("b")).select(C.base_id("b"))
    plan = plan_text(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
