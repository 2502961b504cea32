import datetime as dt
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from tripflow.plans import models
from tripflow.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 5, 10, 0, 0)


def green_row(**kw):
    base = {f.name: None for f in SCHEMAS["green_trips"].fields}
    base.update(
        VendorID=1, lpep_pickup_datetime=T0, lpep_dropoff_datetime=T0 + dt.timedelta(minutes=9),
        PULocationID=1, DOLocationID=2, trip_distance=1.5, fare_amount=10.0, extra=0.5, mta_tax=0.5,
        tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=0.3, total_amount=12.3,
        source_file="green_tripdata_2024-01-000.csv", source_line=2, payment_type=1, trip_type=1,
    )
    base.update(kw)
    return Row(**base)


def zones(spark):
    return spark.createDataFrame(
        [(1, "A", "Zone One", "Boro Zone"), (2, "B", "Zone Two", "Yellow Zone"), (3, "B", "Zone One", "Boro Zone"),
         (264, "Unknown", "NV", "N/A"), (265, "Unknown", None, "N/A")],
        SCHEMAS["taxi_zones"],
    )


def test_staging_drops_null_vendor_and_keeps_first_in_source_order(spark):
    rows = [
        green_row(source_line=5, fare_amount=50.0),
        green_row(source_line=3, fare_amount=30.0),
        green_row(source_line=3, fare_amount=30.0),  # a whole-row copy
        green_row(source_file="green_tripdata_2023-12-000.csv", source_line=9, fare_amount=20.0),
        green_row(VendorID=None, fare_amount=99.0),
        green_row(VendorID=2, payment_type=7),
    ]
    staged = models.stage_green(spark.createDataFrame(rows, SCHEMAS["green_trips"])).collect()
    assert len(staged) == 2
    v1 = [r for r in staged if r.vendorid == 1][0]
    assert v1.fare_amount == Decimal("20.000000000")
    v2 = [r for r in staged if r.vendorid == 2][0]
    assert v2.payment_type == 7 and v2.payment_type_description is None
    assert staged[0].ehail_fee is None


def test_yellow_staging_constants(spark):
    y = SCHEMAS["yellow_trips"]
    row = {f.name: None for f in y.fields}
    row.update(VendorID=2, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0, PULocationID=1, DOLocationID=1,
               source_file="f", source_line=1, payment_type=2)
    staged = models.stage_yellow(spark.createDataFrame([Row(**row)], y)).first()
    assert staged.trip_type == 1 and staged.ehail_fee == Decimal("0E-9")
    assert staged.payment_type_description == "Cash"
    assert staged.__fields__ == models.STAGED_COLUMNS


def test_fact_keeps_only_known_zones_and_mart_groups_by_name(spark):
    rows = [
        green_row(source_line=1, PULocationID=1, DOLocationID=2),
        green_row(source_line=2, VendorID=2, PULocationID=3, DOLocationID=2),
        green_row(source_line=3, VendorID=3, PULocationID=264, DOLocationID=2),
        green_row(source_line=4, VendorID=4, PULocationID=1, DOLocationID=300),
        green_row(source_line=5, VendorID=5, PULocationID=None, DOLocationID=2),
    ]
    green = models.stage_green(spark.createDataFrame(rows, SCHEMAS["green_trips"]))
    yellow = models.stage_yellow(spark.createDataFrame([], SCHEMAS["yellow_trips"]))
    fact = models.fact_trips(green, yellow, models.dim_zones(zones(spark)))
    assert sorted(r.vendorid for r in fact.collect()) == [1, 2]
    mart = models.monthly_zone_revenue(fact).collect()
    assert len(mart) == 1
    m = mart[0]
    assert m.revenue_zone == "Zone One" and m.total_monthly_trips == 2
    assert m.revenue_monthly_ehail_fee is None
    assert m.revenue_month == dt.datetime(2024, 1, 1)


def test_keys_and_rows_are_counted_in_staged_models_and_fact_tables(spark):
    from tripflow.plans import quality

    green, yellow, fhv = "stage_green_trips", "stage_yellow_trips", "stage_fhv_trips"
    trips = [(green, "a", 1, 2), (green, "a", 1, 264), (green, "b", 1, None), (yellow, "a", 3, 3), (yellow, None, 1, 1), (yellow, "c", 1, 999), (yellow, "c", 1, 999), (fhv, "a", 1, 1), (fhv, "a", 264, 1)]
    trips = spark.createDataFrame(trips, "model string, tripid string, pickup_locationid int, dropoff_locationid int")
    counts = dict(quality.row_counts(trips.drop("tripid"), zones(spark)).collect())
    assert counts == {green: 3, yellow: 4, fhv: 2, "build_fact_trips": 3, "build_fact_fhv_trips": 1}
    repeated = sorted(map(tuple, quality.repeated_trip_keys(trips.where(f"model != '{fhv}'"), zones(spark)).collect()))
    assert repeated == [("build_fact_trips", "a", 2), (green, "a", 2), (yellow, "c", 2)]
    assert dict(quality.row_counts(trips.where("false").drop("tripid"), zones(spark)).collect()) == dict.fromkeys(counts, 0)


def test_dim_zones_renames_boro(spark):
    got = {r.locationid: r.service_zone for r in models.dim_zones(zones(spark)).collect()}
    assert got[1] == "Green Zone" and got[2] == "Yellow Zone" and got[264] == "N/A"


def test_fact_join_is_broadcast(spark, small):
    from tests.plans import plan_text
    from tripflow.sources.tables import Lake

    lake = Lake(spark, small)
    fact = models.fact_trips(models.stage_green(lake.green()), models.stage_yellow(lake.yellow()),
                             models.dim_zones(lake.zones()))
    plan = plan_text(fact)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    # The dedup keeps one row per key before the shuffle where it can.
    assert "WindowGroupLimit" in plan
    assert F is not None


def test_service_share_with_and_without_a_year(spark, small):
    from tripflow.plans import reports
    from tripflow.sources.tables import Lake

    lake = Lake(spark, small)
    fact = models.fact_trips(models.stage_green(lake.green()), models.stage_yellow(lake.yellow()),
                             models.dim_zones(lake.zones())).persist()
    shares = {r.service_type: r for r in reports.service_share(fact).collect()}
    total = sum(r.trips for r in shares.values())
    assert total == fact.count()
    for r in shares.values():
        assert r.share_pct == round(100.0 * r.trips / total + 1e-12, 1)
    in_2024 = fact.where(F.year("pickup_datetime") == 2024).count()
    assert sum(r.trips for r in reports.service_share(fact, year=2024).collect()) == in_2024
    fact.unpersist()
