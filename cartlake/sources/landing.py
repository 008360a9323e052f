"""List the landing zone as a DataFrame with one row per CSV file, and read those files in line-aligned blocks.

Each row has the `FILE_COLUMNS`. If the landing zone is a table, the row also holds the file's text in `content`. If it
is a folder, the text is only read from `source_file` when its blocks are requested.
"""

from __future__ import annotations

import re
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.entities import ENTITY_NAMES
from cartlake.operators.joins import broadcast_if_small, lookup_join
from cartlake.sources import frames
from cartlake.sources.files import Folder, file_stream

FILE_COLUMNS = ["source_file", "entity", "run_date", "file_size", "file_mod_time"]
TABLE_SCHEMA = "source_file string, entity string, run_date string, file_size bigint, file_mod_time_ms bigint, content string"
MANIFEST_SCHEMA = (
    "entity string, source_file string, file_size bigint, file_mod_time timestamp, "
    "run_date string, ingested_at timestamp"
)

# An interrupted load resumes block by block, so do not change these while a load is incomplete.
BLOCK_BYTES = 4 << 20
BLOCK_LINES = 20_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": "true"}
_BLOCKS_PER_TASK = 32

# Match the entity name as the whole file stem or an underscore-delimited token: orders.csv, shop_orders_0001.csv.
_ENTITY_IN_NAME = rf"(?:^|_)({'|'.join(ENTITY_NAMES)})[_.]"
_RUN_FOLDER = r"(.*/(\d{4}-\d\d-\d\d))/"


def from_table(rows: DataFrame) -> DataFrame:
    """Convert a table or stream with `TABLE_SCHEMA` to landing file rows."""
    return rows.withColumn(
        "file_mod_time", F.timestamp_millis("file_mod_time_ms")
    ).select(*FILE_COLUMNS, "content")


def read_folder(
    spark: SparkSession, folder: str, run_date: date | None = None
) -> DataFrame:
    """List the files under `<folder>/<run date>/` for one or all runs without opening them. Spark skips empty files."""
    path = f"{folder}/{run_date}" if run_date else folder
    if not Folder(spark, path).exists():
        return from_table(frames.empty(spark, TABLE_SCHEMA))
    return _select_file_metadata(
        spark.read.load(path, "binaryFile", _BINARY_FILE_SCHEMA, **_LISTING_OPTIONS)
    )


def stream_folder(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the landing file listing, emitting each path once."""
    return _select_file_metadata(
        file_stream(spark, _BINARY_FILE_SCHEMA, options).load(
            folder, "binaryFile", **_LISTING_OPTIONS
        )
    )


def passed_over(spark: SparkSession, folder: str, limit: int = 20) -> list[str]:
    """Return the first `limit` files under `folder` that ingestion skips: not `.csv`, or outside a run date folder."""
    if not Folder(spark, folder).list():
        return []
    paths_df = spark.read.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup="true"
    ).select("path")
    skipped_df = paths_df.filter(~F.col("path").rlike(rf"(?i){_RUN_FOLDER}.*\.csv$"))
    return [row.path for row in skipped_df.orderBy("path").take(limit)]


def read_blocks(files: DataFrame) -> DataFrame:
    """Split each file into `text` blocks numbered by `chunk`, with complete LF-terminated lines and no byte-order mark.

    Every file also gets an empty placeholder block numbered -1, so that files with no lines are not dropped.
    """
    placeholder_df = files.select(
        *FILE_COLUMNS, F.lit(-1).alias("chunk"), F.lit("").alias("text")
    )
    if "content" in files.columns:
        return placeholder_df.unionByName(_blocks_from_content(files))
    return (
        placeholder_df
        if files.isEmpty()
        else placeholder_df.unionByName(_blocks_from_paths(files))
    )


def _blocks_from_content(files: DataFrame) -> DataFrame:
    lines = F.split(F.regexp_replace("content", r"\A\x{FEFF}", ""), "\n")
    block_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(BLOCK_LINES))
    block_texts = F.transform(
        block_starts,
        lambda start: _decode_lines(F.slice("lines", start, F.lit(BLOCK_LINES))),
    )
    return files.withColumn("lines", lines).select(
        *FILE_COLUMNS, F.posexplode(block_texts).alias("chunk", "text")
    )


def _blocks_from_paths(files: DataFrame) -> DataFrame:
    """Group lines into blocks by the input split they start in, so that a large file can be read in parallel."""
    folders, entity_names, min_mod_time, total_bytes, file_count = files.select(
        F.collect_set(F.regexp_extract("source_file", _RUN_FOLDER, 1)),
        F.collect_set("entity"),
        F.unix_micros(F.min("file_mod_time")),
        F.sum("file_size"),
        F.count("*"),
    ).first()
    reader = _with_fixed_splits(
        files.sparkSession, 2 * (total_bytes // BLOCK_BYTES) + file_count
    ).read
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(folder)) for folder in folders
    ]
    chunk = (
        (F.col("_metadata.file_block_start") / BLOCK_BYTES).cast("int").alias("chunk")
    )
    lines_df = (
        _select_file_metadata(
            reader.text(escaped_paths, lineSep="\n", **_LISTING_OPTIONS), chunk, "value"
        )
        .filter(
            F.col("entity").isin(entity_names)
            & (F.unix_micros("file_mod_time") >= min_mod_time)
        )
        .withColumn("line", F.struct(F.monotonically_increasing_id(), "value"))
    )
    matched_df = lookup_join(
        lines_df, broadcast_if_small(files, file_count), FILE_COLUMNS, "left_semi"
    )
    sorted_lines = F.sort_array(F.collect_list("line"))["value"]
    return matched_df.groupBy(*FILE_COLUMNS, "chunk").agg(
        _decode_lines(sorted_lines).alias("text")
    )


def _with_fixed_splits(spark: SparkSession, splits: int) -> SparkSession:
    """Create a session that splits files at multiples of `BLOCK_BYTES`, regardless of input or cluster size."""
    max_partitions = max(
        spark.sparkContext.defaultParallelism, splits // _BLOCKS_PER_TASK
    )
    settings = {
        "maxPartitionBytes": BLOCK_BYTES,
        "openCostInBytes": BLOCK_BYTES,
        "maxPartitionNum": max_partitions,
    }
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.files.{name}", str(value))
    return session


def _decode_lines(lines: Column) -> Column:
    """Join lines and convert invalid UTF-8 to replacement characters, so downstream byte offsets stay consistent."""
    return F.make_valid_utf8(F.concat(F.array_join(lines, "\n"), F.lit("\n")))


def _select_file_metadata(
    scan_df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select the `FILE_COLUMNS` from a file scan. If no known entity matches, the file stem is used as the entity."""
    # Filters on columns derived from `_metadata` prune the file listing before any file is opened.
    file_name = F.col("_metadata.file_name")
    path = F.col("_metadata.file_path")
    known_entity = F.when(
        file_name.rlike(_ENTITY_IN_NAME),
        F.regexp_extract(file_name, _ENTITY_IN_NAME, 1),
    )
    entity = known_entity.otherwise(F.substring_index(file_name, ".", 1))
    run_date = F.regexp_extract(path, _RUN_FOLDER, 2)
    exprs = (
        path,
        entity,
        run_date,
        F.col("_metadata.file_size"),
        F.col("_metadata.file_modification_time"),
    )
    metadata_df = scan_df.select(
        *(expr.alias(column) for expr, column in zip(exprs, FILE_COLUMNS)),
        *extra_columns,
    )
    return metadata_df.filter(F.col("run_date") != "")
