"""Helpers for reading documents, building document keys, stratified sampling and staging intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators import lineage
from cartlake.operators.joins import broadcast_if_small, lookup_join
from cartlake.session import configure
from cartlake.sources.files import Folder

# Document join key. Rows with the same key have the same id and text, and therefore the same results.
KEY = ("key_id", "key_text")
# Parquet options for megabyte-sized rows that are already compressed.
PACKED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}

_SESSION_DEFAULTS = {
    # Default batch sizes assume short rows; a batch of documents would take hundreds of megabytes.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
# Text processing is CPU-bound, so use small row groups to keep all cores busy.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BUCKETS = 100_000


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply defaults tuned for long texts to any session settings that are unset."""
    configure(spark)
    for key, value in _SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def key_columns(names: tuple[str, ...] = KEY) -> list[Column]:
    """Return the document key columns, which are never null and distinguish different texts with the same id."""
    key_exprs = F.coalesce(
        F.col("doc_id").try_cast("long"), F.xxhash64("text")
    ), F.hash("text")
    return [expr.alias(name) for expr, name in zip(key_exprs, names)]


def text() -> Column:
    return F.coalesce("text", F.lit(""))


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns(), text().alias("text"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    docs: DataFrame, results: DataFrame, how: str = "left", row_count: int | None = None
) -> DataFrame:
    """Join `results`, which must have at most one row per `KEY`, to the documents.

    Pass `row_count` for narrow results so that small ones are broadcast, which avoids shuffling the text.
    """
    keys = tuple(unique_column_name(docs, name) for name in KEY)
    result_columns = [name for name in results.columns if name not in KEY]
    results = results.withColumnsRenamed(dict(zip(KEY, keys)))
    if row_count is not None:
        results = broadcast_if_small(results, row_count)
    return lookup_join(
        docs.select("*", *key_columns(keys)).drop(*result_columns), results, keys, how
    ).drop(*keys)


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct `result` as a column."""
    name = unique_column_name(docs, "result")
    df = docs.withColumn(name, result)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def stratified_sample(rows: DataFrame, label: Column, per_label: int) -> DataFrame:
    """Sample up to `per_label` distinct texts per non-null label, returning `label`, `text` and a uniform `draw`.

    The texts with the lowest hash-based draws are selected, so the sample does not depend on partitioning. Only about
    twice `per_label` draws are collected to find each label's cutoff, and only sampled texts are shuffled.
    """
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    labeled_df = rows.select(label.alias("label"), "text", draw.alias("draw")).dropna()
    draws = labeled_df.select("label", "draw").distinct()
    candidates = lookup_join(draws, draws.groupBy("label").count(), "label").filter(
        F.expr("draw * count") <= 2 * per_label + 20
    )
    cutoff = F.array_max(F.slice(F.sort_array(F.collect_list("draw")), 1, per_label))
    cutoffs = stage(candidates.groupBy("label").agg(cutoff.alias("cutoff")))
    sampled_df = labeled_df.join(
        broadcast_if_small(cutoffs, cutoffs.count()), "label"
    ).filter("draw <= cutoff")
    return sampled_df.drop("cutoff").distinct()


def stage(rows: DataFrame, folder: Folder | None = None, **options: str) -> DataFrame:
    """Materialize `rows` as a staging table in the shared folder and clean up the shuffle files it replaces."""
    with _shuffle_cleanup(rows.sparkSession):
        return lineage.stage(rows, folder=folder, **_PARQUET_OPTIONS | options)


def temp_staging(spark: SparkSession) -> AbstractContextManager[lineage.Stage]:
    """Return a context manager that yields a `stage` function whose tables are deleted on exit."""
    return lineage.workspace(spark, stage)


@contextmanager
def bucketed_table(
    spark: SparkSession, schema: str, key: str, buckets: int
) -> Iterator[lineage.Stage]:
    """Yield a function that appends packed rows to a new bucketed table in the shared folder and returns the table.

    The table can be grouped or joined by `key` without a shuffle. On exit, only its catalog entry is dropped.
    """
    name = f"cartlake_{uuid.uuid4().hex}"
    path = f"{Folder.scratch(spark).uri}/table"

    def append(rows: DataFrame) -> DataFrame:
        with _shuffle_cleanup(spark):
            rows.write.insertInto(name)
        return spark.table(name)

    writer = (
        spark.createDataFrame([], schema)
        .limit(0)
        .write.bucketBy(min(buckets, _MAX_BUCKETS), key)
    )
    writer.saveAsTable(
        name, "parquet", path=path, **_PARQUET_OPTIONS | PACKED_WRITE_OPTIONS
    )
    try:
        yield append
    finally:
        spark.sql(f"DROP TABLE {name}")


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
