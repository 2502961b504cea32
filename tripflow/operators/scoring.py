"""Score rows with a caller's model in bounded batches.

``mapInPandas`` hands the model one Arrow batch at a time
(``spark.sql.execution.arrow.maxRecordsPerBatch`` rows), so memory per task
is bounded whatever the partition size. Select the model's columns before
scoring: columns are not pruned through the Python boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Model = Callable[[pd.DataFrame], pd.Series]


def score_batches(df: DataFrame, model: Model, output_col: str, output_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Each row with the model's prediction appended as ``output_col``."""
    schema = T.StructType(df.schema.fields + [T.StructField(output_col, output_type)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(**{output_col: model(pdf)})

    return df.mapInPandas(score, schema)


def stand_in_duration(pdf: pd.DataFrame) -> pd.Series:
    """A placeholder duration model: five times the trip distance."""
    return pdf["trip_distance"] * 5
