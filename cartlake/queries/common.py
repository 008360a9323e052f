"""Default dates and output lakehouse setup shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from cartlake.functions.dates import midnight
from cartlake.marketplace import open_source
from cartlake.sources.files import Folder
from cartlake.sources.lakehouse import Lakehouse

# A fixed reporting date keeps results reproducible. Queries accept a parameter to override it.
REPORTING_DATE = date(2018, 7, 1)
REPORTING_CLOCK = midnight(REPORTING_DATE)
# Separates initial loads from incremental merges, and model training data from test data.
CUTOFF = date(2018, 1, 1)


def output_lake(
    spark: SparkSession, data_dir: str | None = None, output_dir: str | None = None
) -> Lakehouse:
    """Return the lakehouse at `output_dir`, or a scratch one, using `data_dir` as its source of historical raw data."""
    root = output_dir or Folder.scratch(spark).path
    has_external_source = (
        data_dir is not None and Folder(spark, data_dir).uri != Folder(spark, root).uri
    )
    return Lakehouse(
        spark, root, open_source(spark, data_dir) if has_external_source else None
    ).create_layers()
