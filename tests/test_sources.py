import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.udf import per_value, register_sql_macros
from tripflow.operators.conform import conform, union_conformed
from tripflow.sources import files


def folder(scratch, files_by_name, encoding="utf-8"):
    d = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    os.makedirs(d)
    for name, text in files_by_name.items():
        with open(os.path.join(d, name), "w", encoding=encoding, newline="") as fh:
            fh.write(text)
    return d


SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("amount", T.DoubleType())])


def test_csv_readers(spark, scratch):
    d = folder(scratch, {"a.csv": "id,amount\n1,2.5\n2,\n"})
    strings = files.read_csv_strings(spark, d)
    assert dict(strings.dtypes) == {"id": "string", "amount": "string"}
    typed = files.read_csv(spark, d, schema=SCHEMA).orderBy("id").collect()
    assert [tuple(r) for r in typed] == [(1, 2.5), (2, None)]
    inferred = files.read_csv_inferred(spark, d)
    assert dict(inferred.dtypes) == {"id": "int", "amount": "double"}


def test_declared_schema_rejects_a_reordered_header(spark, scratch):
    d = folder(scratch, {"a.csv": "amount,id\n2.5,1\n"})
    with pytest.raises(Exception):
        files.read_csv(spark, d, schema=SCHEMA, mode="FAILFAST").collect()


def test_locale_csv_with_decimal_commas(spark, scratch):
    d = folder(scratch, {"a.csv": "id;amount\r\n1;781002,1379\r\n2;x\r\n"}, encoding="iso-8859-1")
    got = files.read_csv_locale(spark, d, schema=SCHEMA, decimal_comma_columns=["amount"]).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, 781002.1379), (2, None)]


def test_conform_renames_adds_and_casts(spark):
    target = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()), T.StructField("c", T.DoubleType())])
    y1 = spark.createDataFrame([("1", "x", "9")], "A string, old_b string, extra string")
    y2 = spark.createDataFrame([(2, 3.5)], "a int, c double")
    one = conform(y1, target, {"old_b": "b"})
    assert one.columns == ["a", "b", "c", "extra"] and tuple(one.first()) == (1, "x", None, "9")
    both = union_conformed([y1, y2], target, {"old_b": "b"}).orderBy("a").collect()
    assert [tuple(r) for r in both] == [(1, "x", None, "9"), (2, None, 3.5, None)]


def test_per_value_udf_matches_native_label(spark, odd):
    from tests.test_functions import python_base_id
    from tripflow.functions.columns import base_id

    bases = spark.read.parquet(f"{odd}/fhv_trips.parquet").select("dispatching_base_num").distinct()
    both = bases.select(base_id("dispatching_base_num").alias("n"), per_value(python_base_id)("dispatching_base_num").alias("p"))
    assert both.where(~F.col("n").eqNullSafe(F.col("p"))).count() == 0


def test_sql_macro(spark):
    register_sql_macros(spark)
    got = [r.d for r in spark.sql("SELECT payment_type_description(c) AS d FROM VALUES (1), (6), (9), (NULL) AS t(c)").collect()]
    assert got == ["Credit card", "Voided trip", None, None]


def test_orphans_skip_null_keys(spark):
    from tripflow.operators.joins import orphans

    child = spark.createDataFrame([(1,), (2,), (None,), (5,), (5,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "locationid int")
    assert sorted(r.id for r in orphans(child, parent, "id", "locationid").collect()) == [5, 5]


def test_external_view_and_glob_reads(spark, scratch):
    from tripflow.sources import catalog, tables

    a = folder(scratch, {"a.csv": "id,amount\n1,2.5\n"})
    b = folder(scratch, {"b.csv": "id,amount\n2,3.5\n"})
    view = catalog.external_view(spark, "two_folders", [a, b], "csv", header="true")
    assert sorted(r.id for r in view.collect()) == ["1", "2"]
    assert spark.table("two_folders").count() == 2
    p1, p2 = os.path.join(scratch, f"p-{uuid.uuid4().hex[:6]}"), os.path.join(scratch, f"p-{uuid.uuid4().hex[:6]}")
    spark.range(3).write.parquet(p1)
    spark.range(4).write.parquet(p2)
    assert tables.read_glob(spark, p1, p2).count() == 7
