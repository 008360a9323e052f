"""Landing zone checks and bronze ingestion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.entities import (
    ENTITIES,
    ENTITY_NAMES,
    ORDER_REVIEWS,
    PASSTHROUGH_ENTITIES,
)
from cartlake.jobs.bronze import ingest
from cartlake.jobs.silver import load_silver
from cartlake.marketplace import Marketplace, open_source
from cartlake.operators.joins import union_all
from cartlake.plans import landing
from cartlake.queries.common import output_lake
from cartlake.sources.csv_files import CsvFiles


def landing_run_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file count, bytes, last modification time and run completeness per landing run and entity."""
    return landing.run_check(open_source(spark, data_dir).landing())


def landing_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing files that are not in the manifest or have changed since they were loaded."""
    source = open_source(spark, data_dir)
    return landing.pending_files(source.landing(), source.manifest())


def landing_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file for missing or unexpected columns and records with too few or too many fields."""
    return landing.schema_check(
        CsvFiles(open_source(spark, data_dir).landing()).records()
    )


def landing_reviews_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all review files into raw records, preserving multiline comments."""
    files = (
        open_source(spark, data_dir)
        .landing()
        .filter(F.col("entity") == ORDER_REVIEWS.name)
    )
    return landing.entity_rows(CsvFiles(files).records(), ORDER_REVIEWS)


def bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest pending files from complete runs into bronze and return one row per file logged in the manifest."""
    return ingest(
        output_lake(spark, data_dir, output_dir), open_source(spark, data_dir).landing()
    ).files


def landing_schema_evolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate new columns in pending files to bronze and to silver customers and sellers, then list all columns."""
    source = open_source(spark, data_dir)
    lake = output_lake(spark, data_dir, output_dir)
    known_columns = {
        entity: source.bronze(entity).columns if source.has_bronze(entity) else ()
        for entity in ENTITIES
    }
    load_silver(lake, PASSTHROUGH_ENTITIES)
    ingest(lake, source.landing(), outrank_stored=True)
    load_silver(lake, PASSTHROUGH_ENTITIES)
    tables = [("bronze", entity, lake.bronze(entity)) for entity in ENTITIES]
    tables += [
        ("silver", entity, Marketplace(lake).silver(entity))
        for entity in PASSTHROUGH_ENTITIES
    ]
    return union_all(
        landing.column_inventory(layer, entity, df, known_columns[entity])
        for layer, entity, df in tables
    )


def landing_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records lost or altered in each landing file's latest load, and whether an ingest would repair them."""
    source = open_source(spark, data_dir)
    files = source.landing().filter(F.col("entity").isin(ENTITY_NAMES))
    bronze = {entity: source.bronze(entity) for entity in ENTITIES}
    return landing.reconciliation(
        files, CsvFiles(files).records(), bronze, source.manifest()
    )
