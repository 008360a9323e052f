"""Validation of the landing files and records returned by `sources.landing` and `sources.csv_files`."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.entities import AUDIT_COLUMNS, ENTITIES, ENTITY_NAMES, Entity
from cartlake.functions.names import named
from cartlake.functions.rules import case_when
from cartlake.operators.joins import lookup_join, union_all
from cartlake.sources import frames
from cartlake.sources.csv_files import value_of
from cartlake.sources.landing import FILE_COLUMNS


def run_check(files: DataFrame) -> DataFrame:
    """Summarize files per run and registered entity, and flag whether the run has files for every entity."""
    registered_entity = F.when(
        F.col("entity").isin(ENTITY_NAMES), F.col("entity")
    ).alias("entity")
    file_stats = F.struct(
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.max("file_mod_time").alias("modified"),
    )
    map_entry = F.when(F.col("entity").isNotNull(), F.struct("entity", "figures"))
    entity_stats = F.try_element_at("by_entity", F.col("entity"))
    return (
        files.groupBy("run_date", registered_entity)
        .agg(file_stats.alias("figures"))
        .groupBy("run_date")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("by_entity"))
        .withColumn("entity", F.explode(frames.literal_array(ENTITY_NAMES, "string")))
        .select(
            "run_date",
            "entity",
            F.zeroifnull(entity_stats["files"]).alias("file_count"),
            F.zeroifnull(entity_stats["bytes"]).alias("total_bytes"),
            entity_stats["modified"].alias("last_modified"),
            (F.size("by_entity") == len(ENTITY_NAMES)).alias("run_complete"),
        )
    )


def pending_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return `new` and `changed` files: those with no manifest entry for their path, size and modification time."""
    version = F.struct("file_size", "file_mod_time")
    manifest_versions = manifest.select(
        "entity", "source_file", version.alias("logged")
    ).distinct()
    matches = (
        files.join(manifest_versions, ["entity", "source_file"], "left")
        .groupBy(*FILE_COLUMNS)
        .agg(F.bool_or(F.col("logged") == version).alias("is_logged"))
    )
    reason = F.when(F.col("is_logged").isNull(), "new").when(
        ~F.col("is_logged"), "changed"
    )
    return matches.select(*FILE_COLUMNS, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def entity_rows(records: DataFrame, entity: Entity) -> DataFrame:
    """Extract the entity's columns from each record. The query fails if a header has duplicate column names."""
    collision_error = F.raise_error(
        F.concat(F.lit("column names collide in "), F.col("source_file"))
    )
    validated = records.filter(
        F.when(_has_name_collision(), collision_error).otherwise(F.col("is_record"))
    )
    return validated.select(
        "source_file",
        "run_date",
        *(value_of(name).alias(name) for name in entity.columns),
    )


def schema_check(records: DataFrame) -> DataFrame:
    """Compare each file's header with the entity schema, and count records with too few or too many fields."""
    field_count_diff = F.when(F.col("is_record"), F.size("fields") - F.size("header"))
    file_stats = (
        records.withColumn("surplus", field_count_diff)
        .groupBy("source_file", "entity", "header")
        .agg(
            F.count("surplus").alias("record_count"),
            F.count_if(F.col("surplus") < 0).alias("short_records"),
            F.count_if(F.col("surplus") > 0).alias("long_records"),
        )
    )
    entity_columns = (
        F.when(
            F.col("entity") == entity.name,
            frames.literal_array(entity.columns, "string"),
        )
        for entity in ENTITIES
    )
    expected = F.coalesce(*entity_columns, frames.literal_array([], "string"))
    header = F.col("header")

    def format_column_diff(left: Column, right: Column) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    return file_stats.select(
        "source_file",
        "entity",
        format_column_diff(expected, header).alias("missing_columns"),
        format_column_diff(header, expected).alias("unexpected_columns"),
        _has_name_collision().alias("has_name_collision"),
        "record_count",
        "short_records",
        "long_records",
    )


def reconciliation(
    files: DataFrame,
    records: DataFrame,
    bronze: Mapping[Entity, DataFrame],
    manifest: DataFrame,
) -> DataFrame:
    """Reconcile each file against its latest bronze load, counting unmatched records on both sides.

    Duplicates are counted, and nulls match empty strings. Both sides are counted by row hash in one
    aggregation, which avoids a row-level join and distributes a file of any size across all tasks.
    """
    file_keys = ["source_file", "entity"]
    files_with_reason = files.join(pending_files(files, manifest), FILE_COLUMNS, "left")
    file_status = files_with_reason.select(
        *file_keys, F.isnotnull("reason").alias("is_pending")
    )

    def hash_values(values: Column) -> Column:
        return F.unhex(F.sha2(F.to_json(values), 256)).alias("digest")

    source_values = (
        F.when(F.col("entity") == entity.name, F.array(*map(value_of, entity.columns)))
        for entity in bronze
    )
    source_hashes = records.select(
        *file_keys,
        hash_values(F.coalesce(*source_values)),
        F.col("is_record").cast("int").alias("records"),
    )
    bronze_rows = union_all(
        df.select(
            "source_file",
            F.lit(entity.name).alias("entity"),
            "ingested_at",
            F.array(
                *(F.nullif(F.col(name), F.lit("")) for name in entity.columns)
            ).alias("values"),
        )
        for entity, df in bronze.items()
    )
    latest_loads = (
        bronze_rows.groupBy(*file_keys)
        .agg(F.max("ingested_at").alias("ingested_at"))
        .join(file_status, file_keys, "left_semi")
    )
    latest_rows = lookup_join(
        bronze_rows, latest_loads, latest_loads.columns, "left_semi"
    )
    bronze_hashes = latest_rows.select(
        *file_keys, hash_values(F.col("values")), F.lit(1).alias("rows")
    )

    count_diff = F.col("records") - F.col("rows")
    cases = {
        "match": F.col("missing_records") + F.col("surplus_rows") == 0,
        "pending": F.col("is_pending"),
    }
    return (
        source_hashes.unionByName(bronze_hashes, allowMissingColumns=True)
        .groupBy(*file_keys, "digest")
        .agg(
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in ("records", "rows")
            )
        )
        .groupBy(*file_keys)
        .agg(
            F.sum("records").alias("file_records"),
            F.sum("rows").alias("loaded_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing_records"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus_rows"),
        )
        .join(file_status, file_keys)
        .withColumn("status", case_when(cases, "mismatch"))
        .drop("is_pending")
    )


def column_inventory(
    layer: str, entity: Entity, df: DataFrame, known_columns: Collection[str]
) -> DataFrame:
    """Count non-null values in each source column of a table, and flag columns not in `known_columns` as new."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(name not in known_columns).alias("is_new"),
            F.count(named(name)).alias("filled_rows"),
        )
        for name in df.columns
        if name not in AUDIT_COLUMNS
    )
    totals = df.agg(
        F.count("*").alias("row_count"), F.array(*column_stats).alias("columns")
    )
    column_counts = totals.select("row_count", F.inline("columns"))
    table_labels = F.lit(layer).alias("layer"), F.lit(entity.name).alias("entity")
    return column_counts.select(
        *table_labels, "column_name", "is_new", "row_count", "filled_rows"
    )


def _has_name_collision() -> Column:
    return F.size(F.array_distinct("header")) < F.size("header")
