"""tripflow: trip-record pipelines on Spark.

Loads raw trip extracts into a Parquet lake, stages and models them into a
star schema, checks their quality, produces revenue and route reports, trains
and explains a tip regression, and routes and counts ride messages as streams.
Every step is a DataFrame job planned by Catalyst; see ``tripflow.jobs`` for
the entry points that read a folder of raw tables.
"""

__all__ = ["jobs"]
