"""The nightly rebuild of the trip models, end to end, in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.plans import models, quality
from tripflow.sources import catalog
from tripflow.sources.tables import Lake


def refresh_trip_models(lake: Lake) -> DataFrame:
    """Stage both services as views, publish the zone dimension, the fact
    table and the revenue mart as tables, then run the declared tests and
    publish their report beside the mart. Failed checks are reported, not
    raised; the mart is published either way. Returns the mart."""
    green = catalog.publish_view(models.stage_green(lake.green()), "stg_green_tripdata")
    yellow = catalog.publish_view(models.stage_yellow(lake.yellow()), "stg_yellow_tripdata")
    # The staged models feed both the fact table and the tests: dedup them once.
    green.persist()
    yellow.persist()
    try:
        zones = catalog.publish_table(models.dim_zones(lake.zones()), "dim_zones")
        fact = catalog.publish_table(models.fact_trips(green, yellow, zones), "fact_trips")
        mart = catalog.publish_table(models.monthly_zone_revenue(fact), "dm_monthly_zone_revenue")
        suite_models, checks = quality.trip_suite(green, yellow, lake.zones(), mart)
        catalog.publish_table(quality.run_suite(suite_models, checks), "trip_quality_report")
    finally:
        green.unpersist()
        yellow.unpersist()
    return mart
