"""Data quality profiling for bronze. Each function takes the bronze DataFrames by entity and scans them once."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.entities import Entity, ColumnType
from cartlake.functions import sketches
from cartlake.functions.parsing import parse_as
from cartlake.operators.dedup import has_key
from cartlake.operators.joins import union_all
from cartlake.sources import frames


def column_profile(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Profile each source column: null and empty counts, maximum length and approximate distinct count."""
    counts = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("row_count", "null_count", "empty_count")
    )
    approx_distinct = sketches.distinct_count(F.col("sketch")).alias("approx_distinct")
    profiles_by_column = union_all(starmap(_partial_profiles, bronze.items())).groupBy(
        "table_name", "column_name"
    )
    return profiles_by_column.agg(
        *counts, F.max("max_length").alias("max_length"), approx_distinct
    )


def _partial_profiles(entity: Entity, rows: DataFrame) -> DataFrame:
    """Compute partial aggregates for each column's profile. Every column gets a row even if the table is empty."""

    def build_profile(name: str) -> Column:
        value = F.col(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value == "").alias("empty_count"),
            F.max(F.char_length(value)).alias("max_length"),
            sketches.distinct_sketch(value).alias("sketch"),
        )

    aggregated = rows.groupBy(sketches.merge_group()).agg(
        F.array(*map(build_profile, entity.columns)).alias("profiles")
    )
    placeholder_rows = ({"column_name": name} for name in entity.columns)
    placeholders = frames.from_rows(
        rows.sparkSession, placeholder_rows, "column_name string"
    )
    profiles = aggregated.select(F.inline("profiles")).unionByName(
        placeholders, allowMissingColumns=True
    )
    return profiles.withColumn("table_name", F.lit(entity.bronze_table))


def cast_failures(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the values that fail to cast in each non-text column, and report the first run with a failure."""
    return union_all(starmap(_entity_cast_failures, bronze.items()))


def _entity_cast_failures(entity: Entity, rows: DataFrame) -> DataFrame:
    # Each flag is true if the cast fails, and null if the source value is null.
    failure_flags = {
        name: F.when(
            F.col(name).isNotNull(), parse_as(F.col(name), column_type).isNull()
        )
        for name, column_type in entity.columns.items()
        if column_type is not ColumnType.TEXT
    }

    def summarize_failures(name: str) -> Column:
        cast_failed = F.col(name)
        return F.struct(
            F.lit(entity.name).alias("entity"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(cast_failed.isNull()).alias("null_values"),
            F.count_if(cast_failed).alias("unreadable_values"),
            F.min(F.when(cast_failed, F.col("run_date"))).alias("first_bad_run"),
        )

    return (
        rows.withColumns(failure_flags)
        .agg(F.array(*map(summarize_failures, failure_flags)).alias("all"))
        .select(F.inline("all"))
    )


def duplicate_keys(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count each entity's duplicate keys and how many of them have conflicting values."""
    return union_all(starmap(_entity_duplicate_keys, bronze.items()))


def _entity_duplicate_keys(entity: Entity, rows: DataFrame) -> DataFrame:
    # Shuffle a 64-bit hash instead of the full values. xxhash64 skips nulls, so hash each column's null flag too.
    row_hash = F.xxhash64(
        *entity.columns, *(F.col(name).isNull() for name in entity.columns)
    )
    key_stats = (
        rows.filter(has_key(entity.keys))
        .withColumn("digest", row_hash)
        .groupBy(*entity.keys)
        .agg(
            F.count("*").alias("rows"),
            (F.min("digest") != F.max("digest")).alias("conflicts"),
        )
    )
    return key_stats.agg(
        F.lit(entity.name).alias("entity"),
        F.count("*").alias("key_count"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.count_if("conflicts").alias("conflicting_keys"),
        F.zeroifnull(F.sum(F.col("rows") - 1)).alias("surplus_rows"),
        F.zeroifnull(F.max("rows")).alias("max_rows_per_key"),
    )


def run_volumes(
    bronze: Mapping[Entity, DataFrame], lookback_runs: int = 3
) -> DataFrame:
    """Count rows, new keys and resent keys per entity and run, and compare the row count with its trailing average."""

    def select_keys(entity: Entity, rows: DataFrame) -> DataFrame:
        key = F.when(has_key(entity.keys), F.array(*entity.keys))
        return rows.select(
            F.lit(entity.name).alias("entity"), "run_date", key.alias("key")
        )

    # Aggregate first so the window partitioned by key has at most one row per run.
    key_counts = (
        union_all(starmap(select_keys, bronze.items()))
        .groupBy("entity", "key", "run_date")
        .count()
    )
    first_run = F.min("run_date").over(Window.partitionBy("entity", "key"))
    trailing_window = (
        Window.partitionBy("entity").orderBy("run_date").rowsBetween(-lookback_runs, -1)
    )
    return (
        key_counts.withColumn(
            "is_new", F.when(F.col("key").isNotNull(), F.col("run_date") == first_run)
        )
        .groupBy("entity", "run_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_if("is_new").alias("new_keys"),
            F.count_if(~F.col("is_new")).alias("resent_keys"),
        )
        .withColumn(
            "volume_ratio",
            F.col("row_count") / F.avg("row_count").over(trailing_window),
        )
    )
