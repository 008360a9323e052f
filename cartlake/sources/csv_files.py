"""Parallel CSV parsing for landing files, with the same rules for files of any size.

Quoted line breaks make CSV hard to split, because a block of lines may start inside a quoted field. Each block's final
quote state is therefore computed for both possible initial states. A running window over those two flags resolves the
actual state of every block, and continuation lines are moved to the block where their record starts. Each block is then
a chunk of complete records, so parsing the chunks gives exactly the same result as parsing the whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.entities import ENTITY_NAMES
from cartlake.functions import csv_text
from cartlake.operators import lineage
from cartlake.operators.joins import lookup_join
from cartlake.sources import landing
from cartlake.sources.landing import FILE_COLUMNS

# A longer record usually means an unbalanced quote has merged several records. Its file is reported instead of parsed.
MAX_RECORD_BYTES = 64 << 20
UNREGISTERED = "unregistered"

CHUNK_KEY = [*FILE_COLUMNS, "chunk"]


class CsvFiles:
    """A fixed set of landing files, read once and materialized in staging tables by `stage`.

    `chunks` holds the `CHUNK_KEY`, the file's normalized `header`, and a `problem` if the file cannot be fully read.
    """

    def __init__(self, files: DataFrame, stage: lineage.Stage = lineage.stage):
        self._blocks = stage(
            landing.read_blocks(files).withColumn("shelf", _entity_partition()),
            partition_by="shelf",
        )
        self.chunks = stage(_build_chunks(self._blocks))

    @property
    def files(self) -> DataFrame:
        """One row per file, with its `header` and `problem`."""
        return self.chunks.filter("chunk < 0").select(
            *FILE_COLUMNS, "header", "problem"
        )

    def records(
        self, entity_name: str | None = None, chunks_df: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per record, with its `CHUNK_KEY`, `header` and `fields`. Unreadable files fail the query.

        `entity_name`, which may be `UNREGISTERED`, and `chunks_df` filter the input. Every file also has a placeholder
        row with `is_record` set to false. All records of a chunk are processed by the same task.
        """
        blocks_df = self._blocks
        chunks_df = self.chunks if chunks_df is None else chunks_df
        if entity_name:
            blocks_df = blocks_df.filter(F.col("shelf") == entity_name)
            chunks_df = chunks_df.filter(_entity_partition() == entity_name)
        read_error = F.raise_error(F.concat_ws(": ", "source_file", "problem"))
        remaining_text = F.substr(
            F.col("text").cast("binary"), F.col("handed_back") + 1
        ).cast("string")
        text = F.when(F.isnotnull("problem"), read_error).otherwise(
            F.concat(remaining_text, "handed_in")
        )
        data_records = F.slice(
            "records", F.col("has_header").cast("int") + 1, F.size("records")
        )
        return (
            blocks_df.join(chunks_df, CHUNK_KEY)
            # Combine the small files of a run, and distribute the chunks of a large file across partitions.
            .hint("rebalance", "entity", "run_date", "chunk")
            .withColumn("records", csv_text.records(text))
            .select(*CHUNK_KEY, "header", F.explode_outer(data_records).alias("record"))
            .withColumns(
                {
                    "fields": csv_text.fields(F.col("record")),
                    "is_record": F.isnotnull("record"),
                }
            )
            .drop("record")
        )


def value_of(name: str) -> Column:
    """Return the field for the first header column called `name`, or null if it is empty or missing."""
    return F.nullif(
        F.get("fields", F.array_position("header", name).cast("int") - 1), F.lit("")
    )


def unmapped_fields(column_names: Sequence[str]) -> Column:
    """Return the non-empty fields that `value_of` does not map to `column_names`, with their header names if any."""
    mapped_indexes = F.array(
        *(F.array_position("header", name) - 1 for name in column_names)
    ).cast("array<int>")

    def to_unmapped_field(value: Column, index: Column) -> Column:
        field = F.struct(F.get("header", index).alias("name"), value.alias("value"))
        return F.when((value != "") & ~F.array_contains(mapped_indexes, index), field)

    has_unmapped = F.size("fields") > F.size(F.array_remove(mapped_indexes, -1))
    return F.when(
        has_unmapped, F.array_compact(F.transform("fields", to_unmapped_field))
    )


def _entity_partition() -> Column:
    return F.when(F.col("entity").isin(ENTITY_NAMES), F.col("entity")).otherwise(
        UNREGISTERED
    )


def _build_chunks(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's leading bytes to skip (`handed_back`), text to append (`handed_in`) and file header."""
    chunks_df = (
        _single_block_boundaries(blocks_df)
        if blocks_df.filter("chunk > 0").isEmpty()
        else _resolve_record_boundaries(blocks_df)
    )
    file_window = Window.partitionBy(*FILE_COLUMNS)
    header_text = F.max(F.concat("opening", "handed_in")).over(file_window)
    # A three-byte file may contain only a byte-order mark, which yields no lines.
    has_changed = (F.max("chunk").over(file_window) < 0) & (F.col("file_size") > 3)
    error_message = F.coalesce(
        "problem", F.when(has_changed, "changed while it was read")
    )
    return (
        chunks_df.withColumns({"opening": header_text, "problem": error_message})
        .withColumn("header", csv_text.parse_header(csv_text.records(F.col("opening"))))
        .select(
            *CHUNK_KEY, "handed_back", "handed_in", "has_header", "header", "problem"
        )
    )


def _single_block_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Fast path for `_resolve_record_boundaries` when every file fits in one block, so no record spans blocks."""
    has_header = csv_text.has_record(F.col("text"))
    return blocks_df.select(
        *CHUNK_KEY,
        F.lit(0).alias("handed_back"),
        F.lit("").alias("handed_in"),
        has_header.alias("has_header"),
        F.when(has_header, csv_text.first_record(F.col("text"))).alias("opening"),
        F.lit(None).cast("string").alias("problem"),
    )


def _resolve_record_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Move continuation text to the block where its record starts, and extract the header lines as `opening`."""
    states_df = _compute_parser_states(blocks_df)
    text = F.col("text")
    is_continuation = F.col("handed_back") > 0
    required_blocks_df = states_df.filter(
        (is_continuation | F.col("has_header")) & F.isnull("problem")
    )
    continuation_text = F.substr(text.cast("binary"), F.lit(1), "handed_back").cast(
        "string"
    )
    fragments_df = (
        lookup_join(blocks_df, required_blocks_df, CHUNK_KEY)
        .select(
            *FILE_COLUMNS,
            F.when(is_continuation, F.col("began_in"))
            .otherwise(F.col("chunk"))
            .alias("chunk"),
            F.when(
                is_continuation, F.struct("chunk", continuation_text.alias("head"))
            ).alias("piece"),
            F.when(~is_continuation, csv_text.first_record(text)).alias("opening"),
        )
        .groupBy(*CHUNK_KEY)
        .agg(
            F.sort_array(F.collect_list("piece"))["head"].alias("heads"),
            F.max("opening").alias("opening"),
        )
    )
    return states_df.join(fragments_df, CHUNK_KEY, "left").withColumn(
        "handed_in", F.concat_ws("", "heads")
    )


def _compute_parser_states(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's parser state. The window functions process only per-block flags, never the text."""
    text, chunk = F.col("text"), F.col("chunk")
    flags_df = blocks_df.select(
        *CHUNK_KEY,
        csv_text.ends_inside_quotes(text, starts_inside=False).alias("from_outside"),
        csv_text.ends_inside_quotes(text, starts_inside=True).alias("from_inside"),
        csv_text.closes_quote(text).alias("closes"),
        csv_text.has_record(text).alias("has_record"),
        F.octet_length(csv_text.rest_of_record(text)).alias("rest_bytes"),
        F.octet_length(text).alias("bytes"),
    )
    ordered_window = Window.partitionBy(*FILE_COLUMNS).orderBy("chunk")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A block preserves, toggles or resets the quote state, so the state is the last reset with later toggles applied.
    toggle_parity = (
        F.count_if(F.col("from_outside") & ~F.col("from_inside")).over(preceding_window)
        % 2
        == 1
    )
    reset_state = F.when(
        F.col("from_outside") == F.col("from_inside"),
        F.col("from_outside") != F.col("flipped"),
    )
    starts_in_quotes = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(preceding_window), F.lit(False)
    ) != F.col("flipped")
    has_closing_quote = chunk <= F.max(F.when(F.col("closes"), chunk)).over(file_window)
    continuation_bytes = F.when(
        starts_in_quotes & has_closing_quote, F.coalesce("rest_bytes", "bytes")
    ).otherwise(0)
    record_start_chunk = F.max(
        F.when((F.col("handed_back") == 0) | F.isnotnull("rest_bytes"), chunk)
    ).over(preceding_window)
    error_message = F.when(
        F.max("record_bytes").over(file_window) > MAX_RECORD_BYTES,
        "has a record that is too long",
    )
    has_header = chunk.eqNullSafe(
        F.min(F.when(F.col("has_record"), chunk)).over(file_window)
    )
    return (
        flags_df.withColumn("flipped", toggle_parity)
        .withColumn("handed_back", continuation_bytes)
        .withColumn("began_in", record_start_chunk)
        .withColumn(
            "record_bytes",
            F.sum("handed_back").over(Window.partitionBy(*FILE_COLUMNS, "began_in")),
        )
        .withColumns({"has_header": has_header, "problem": error_message})
        .select(*CHUNK_KEY, "handed_back", "began_in", "has_header", "problem")
    )
