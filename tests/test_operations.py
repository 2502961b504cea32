"""Operations reports over planted trips, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

from tests.test_reports import at, rows, table
from tripflow import jobs
from tripflow.plans import models, operations
from tripflow.sources.tables import SCHEMAS

START = at("2024-03-01 10:00")


def test_charges_are_compared_in_exact_decimals(spark):
    def trip(minute, total, **parts):
        times = {"lpep_pickup_datetime": START + dt.timedelta(minutes=minute)}
        return {"VendorID": 1, "fare_amount": 0.1, "extra": 0.2, "total_amount": total, "source_file": "f", "source_line": minute, **times, **parts}

    green = table(spark, "green_trips", [trip(0, 0.3), trip(1, 0.31), trip(2, -5.0, tip_amount=-5.0), trip(3, 1.3, congestion_surcharge=1.0)])
    none = models.stage_yellow(table(spark, "yellow_trips", []))
    differences = operations.charge_differences(models.stage_green(green), none)
    assert rows(operations.audit_charges(differences)) == [("Green", 1, at("2024-03-01"), 4, 2, Decimal("0.01"), Decimal("0.3"))]
    only_right = operations.audit_charges(differences.where("difference = 0"))
    assert rows(only_right) == [("Green", 1, at("2024-03-01"), 2, 0, Decimal(0), Decimal(0))]


def test_travel_times_are_exact_ranks(spark):
    def route(pickup, dropoff, seconds):
        return [(pickup, dropoff, START, START + dt.timedelta(seconds=s)) for s in seconds]

    trips = route(1, 2, range(10, 110, 10)) + route(2, 1, range(10, 120, 10)) + route(3, 3, [1.5, 0, -7]) + route(4, 4, [-1]) + route(5, 5, [7] * 9 + [9])
    fact = spark.createDataFrame(trips, "pickup_locationid int, dropoff_locationid int, pickup_datetime timestamp, dropoff_datetime timestamp")
    assert sorted(rows(operations.route_travel_times(fact))) == [(1, 2, 10, 55.0, 90.0), (2, 1, 11, 60.0, 100.0), (3, 3, 1, 1.5, 1.5), (5, 5, 10, 7.0, 7.0)]


def test_fleet_peaks_carry_trips_from_hour_to_hour(spark):
    def trip(line, base, start, end):
        return {"dispatching_base_num": base, "pickup_datetime": at(start), "dropoff_datetime": at(end), "source_file": "f", "source_line": line}

    fhv = table(spark, "fhv_trips", [
        trip(1, "B1", "2024-03-01 09:00", "2024-03-03 10:00"),  # under way for two days
        trip(2, "b1\t", "2024-03-01 23:30", "2024-03-02 00:10"),
        trip(3, " B1", "2024-03-02 00:05", "2024-03-02 00:20"),
        trip(3, " B1", "2024-03-02 00:05", "2024-03-02 00:20"),  # loaded twice
        trip(4, "B1", "2024-03-02 00:20", "2024-03-02 00:30"),  # starts as another ends
        trip(5, "B2", "2024-03-01 10:00", "2024-03-01 10:30"),
        trip(6, "B2", "2024-03-01 10:30", "2024-03-01 11:00"),
        trip(7, "B2", "2024-03-01 10:30", "2024-03-01 10:30"),
        trip(8, " ", "2024-03-01 10:00", "2024-03-01 10:30"),
        trip(9, None, "2024-03-01 10:00", "2024-03-01 10:30"),
    ])
    assert sorted(rows(operations.fleet_peaks(fhv))) == [("B1", 4, 3, at("2024-03-02 00:05")), ("B2", 2, 1, at("2024-03-01 10:00"))]


def _forecast(trips, zones):
    return {(r.locationid, r.day): (r.trips, r.predicted_trips) for r in operations.forecast_zone_demand(trips, zones, "2024-12").collect()}


def test_forecast_learns_from_the_past_only(spark):
    zones = spark.createDataFrame([(1, "Q", "Pier", "Z"), (2, "Q", "Park", "Z")], SCHEMAS["taxi_zones"])
    days = [at("2024-11-01") + dt.timedelta(days=d) for d in range(35)]
    trips = [{"PULocationID": z, "tpep_pickup_datetime": d, "source_file": "f", "source_line": 9 * i + z} for i, d in enumerate(days) for z in (1, 7)]
    got = _forecast(table(spark, "yellow_trips", trips + trips[:5]), zones)
    assert len(got) == 62 and sum(n for n, _ in got.values()) == 5
    assert all(abs(predicted - (zone == 1)) < 1e-9 for (zone, _), (_, predicted) in got.items())
    before = _forecast(table(spark, "yellow_trips", trips[:60]), zones)
    assert {k: v[1] for k, v in before.items()} == {k: v[1] for k, v in got.items()}
    assert set(_forecast(table(spark, "yellow_trips", []), zones).values()) == {(0, 0.0)}


def test_forecast_is_as_good_as_last_months_mean(spark, data_root):
    folder = f"{data_root}/sf0.1"
    forecast = jobs.forecast_zone_demand(spark, folder).toPandas()
    trips = spark.read.parquet(f"{folder}/yellow_trips.parquet").dropDuplicates(["source_file", "source_line"])
    recent = trips.where("to_date(tpep_pickup_datetime) between '2024-11-01' and '2024-11-30'")
    mean = {r.PULocationID: r["count"] / 30 for r in recent.groupBy("PULocationID").count().collect()}
    plain = forecast.locationid.map(mean).fillna(0)
    error = lambda guess: ((guess - forecast.trips) ** 2).mean() ** 0.5
    assert error(forecast.predicted_trips) < error(plain)
