"""Small literal arrays and DataFrames built in the JVM, without Python workers or a Py4J call per value."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal, which may be empty or contain thousands of elements."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def from_rows(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Create a DataFrame from `rows` using the DDL string `schema`."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(rows, f"struct<{schema}>"))
    )


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions involving it."""
    return from_rows(spark, [], schema).limit(0)
