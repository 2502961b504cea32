"""Reports over a few planted trips, with answers worked out by hand."""

import datetime as dt

import pytest

from tripflow.plans import  reports, revenue
from tripflow.sources.tables import SCHEMAS


def at(text):
    return dt.datetime.fromisoformat(text)


def table(spark, name, rows):
    """Rows of a raw table from dicts; columns that are not given are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(1, "Bronx", "Park", "Boro Zone"), (2, "Queens", "Pier", "Boro Zone"), (3, "Queens", "Park", "Boro Zone"), (265, "Unknown", None, "N/A")]
    return spark.createDataFrame(rows, SCHEMAS["taxi_zones"])


@pytest.fixture(scope="module")
def yellow(spark):
    def trip(pickup, pu, do, fare, tip, month="2024-01", **more):
        return {
            "VendorID": 1, "tpep_pickup_datetime": at(pickup), "PULocationID": pu, "DOLocationID": do, "fare_amount": fare, "tip_amount": tip,
            "total_amount": fare + tip, "source_file": f"yellow_tripdata_{month}-000.csv", **more,
        }

    return table(spark, "yellow_trips", [
        trip("2024-01-15 00:00:00", 1, 2, 10.0, 1.0),
        trip("2024-01-15 23:59:59", 3, 2, 20.0, 9.0),
        trip("2023-01-16 00:00:00", 1, 3, 30.0, 9.0, "2023-01"),
        trip("2024-02-01 00:10:00", 1, 2, 50.0, 99.0),  # in the file of the month before
        trip("2024-02-01 00:50:00", 1, 300, 5.0, 0.0, "2024-02"),
        trip("2002-01-01 10:00:00", 2, 1, 60.0, 0.0, "2024-02"),
    ])


@pytest.fixture(scope="module")
def fhv(spark):
    def trip(pickup, seconds, base, pu=1, do=2):
        start = at(pickup)
        return {"pickup_datetime": start, "dropoff_datetime": None if seconds is None else start + dt.timedelta(seconds=seconds), "dispatching_base_num": base, "PULocationID": pu, "DOLocationID": do}

    return table(spark, "fhv_trips", [
        trip("2024-03-01 10:00:00", 60, "B00001"), trip("2024-03-01 23:00:00", 7200, "B00001", 3), trip("2024-03-02 10:00:00", None, "b00001", None, None),
        trip("2024-03-02 11:00:00", -5, None, 265), trip("2023-12-31 23:59:59", 30, "B00002", 2, 1), trip("2024-04-01 00:00:00", 90, "B00003"),
    ])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_day_reports(yellow):
    assert rows(reports.trips_on_day(yellow, "2024-01-15")) == [(2,)]
    # Of two equal tips the earlier pickup counts; January of any year does.
    assert rows(reports.largest_tip_day(yellow, 1)) == [(dt.date(2023, 1, 16), 9.0)]


def test_zone_reports(yellow, zones):
    # Zones 1 and 3 share the name Park, so both are its origin.
    assert rows(reports.top_destination(yellow, zones, 1)) == [("Pier", 3)]
    assert rows(reports.priciest_route(yellow, zones)) == [(2, 1, "Pier / Park", 60.0)]
    coverage = {tuple(r)[0]: tuple(r)[-1] for r in reports.zone_pickup_coverage(yellow, zones).collect()}
    assert coverage == {1: 4, 2: 1, 3: 1, 265: 0}


def test_trips_outside_the_month_of_their_file(yellow):
    got = sum(r[-1] for r in rows(reports.out_of_period_trips({"yellow": (yellow, "tpep_pickup_datetime")})))
    assert got == 2


def test_for_hire_reports(fhv, zones):
    assert rows(reports.top_routes(fhv, zones)) == [("Park / Pier", 3), ("Pier / Park", 1), ("Unknown / Pier", 1), ("Unknown / Unknown", 1)]
    assert rows(reports.longest_trip_per_day(fhv)) == [
        (dt.date(2024, 3, 1), 7200), (dt.date(2024, 4, 1), 90), (dt.date(2023, 12, 31), 30), (dt.date(2024, 3, 2), -5),
    ]
    assert rows(reports.top_dispatch_bases(fhv)) == [("B00001", 2), ("B00002", 1), ("B00003", 1), ("b00001", 1), (None, 1)]
    assert rows(reports.fhv_volume(fhv, 2024)) == [(5, 3)]
    assert sorted(rows(reports.approx_fhv_volume(fhv))) == [("2023-12", 1, 1), ("2024-03", 4, 2), ("2024-04", 1, 1)]


def test_small_numbers_of_bases_are_counted_exactly(spark):
    groups = spark.range(9 * 20_000).selectExpr("timestamp'2000-01-01' + make_interval(0, int(id div 9)) as pickup_datetime", "concat('B', id) as dispatching_base_num")
    assert rows(reports.approx_fhv_volume(groups).groupBy("approx_distinct_bases").count()) == [(9, 20_000)]


def test_hourly_revenue_keeps_hours_of_one_service(spark, yellow, zones):
    hourly = revenue.hourly_zone_revenue(yellow, "tpep_pickup_datetime")
    got = {(r.hour, r.zone): (r.amount, r.number_records) for r in hourly.collect()}
    assert got[(at("2024-02-01 00:00"), 1)] == (154.0, 2)
    assert (at("2002-01-01 10:00"), 2) not in got and len(got) == 4
    both = revenue.combine_hourly(hourly.where("zone = 3"), hourly.where("zone = 1"))
    zoned = {(r.hour, r.locationid): (r.green_amount, r.yellow_amount, r.borough) for r in revenue.hourly_with_zones(both, zones).collect()}
    assert zoned[(at("2024-01-15 23:00"), 3)] == (29.0, None, "Queens") and zoned[(at("2024-01-15 00:00"), 1)] == (None, 11.0, "Bronx")
