"""Queries that run each corpus operator with its production parameters on the Parquet tables in a data directory."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import (
    decontamination,
    domains,
    fingerprints,
    language_id,
    mixing,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_counts,
)
from cartlake.llm.corpus import read_table
from cartlake.llm.pages import extraction, layouts
from cartlake.operators.joins import broadcast_if_small

# Independent reference implementation of `repeated_words` in DuckDB SQL.
REPEATED_WORDS_SQL = (files(__package__) / "sql" / "repeated_words.sql").read_text(
    encoding="utf-8"
)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining content."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by duplicate 35-word windows, and hash the remaining text."""
    deduped_df = substring_dedup.remove_repeated_windows(
        read_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest doc_id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `keep` flag, using a model trained on all high-quality, non-toxic ones."""
    docs = read_table(spark, data_dir, "documents")
    trusted_ids = (
        read_table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )
    model = quality.train_on_trusted(
        docs.join(
            broadcast_if_small(trusted_ids, trusted_ids.count()), "doc_id", "left_semi"
        )
    )
    return quality.score_quality(docs, model).select(
        "doc_id", "lang", "n_words", "perplexity", "threshold", "keep"
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count the pre-tokens and tokens in each document."""
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), model_file
    )
    return counts_df.select("doc_id", "lang", "source", "n_pretokens", "n_tokens")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles, and list those items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = decontamination.flag_contaminated(docs, benchmark)
    return flagged_df.select("doc_id", "contaminated", "item_ids", "containment")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts that give every source an equal share of the tokens."""
    docs = read_table(spark, data_dir, "documents")
    mixed_df = mixing.mix_to_targets(
        docs, domains.train(docs, "source"), declared="source"
    )
    return mixed_df.select(
        "doc_id", "source", "n_tokens", "posterior", "rate", "copies"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sketch of one eighth of each document's five-word shingles, as hashes and as text."""
    sketches_df = fingerprints.add_fingerprints(
        read_table(spark, data_dir, "documents")
    )
    return sketches_df.select("doc_id", "sketch", "fingerprint")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About a third are `held_out` from training so accuracy can be measured."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    predictions_df = language_id.identify_language(
        docs, language_id.train(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a model trained on synthetic layouts."""
    pages = read_table(spark, data_dir, "pages")
    model = extraction.train(layouts.labelled_layouts(spark, extraction.LABELLED_PAGES))
    return extraction.extract_main_text(pages, model).select(
        "page_id", "url", "text", "n_chars"
    )
