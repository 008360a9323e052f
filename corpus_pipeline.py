"""Training corpus pipeline: language filtering, SimHash and substring deduplication, decontamination and mixing.

Each stage consumes the output of the previous one. It selects only the columns of the documents table, so extra
columns are dropped regardless of name. Any value may be null, texts are never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import (
    corpus,
    decontamination,
    domains,
    language_id,
    mixing,
    simhash,
    substring_dedup,
)

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or score below `MIN_LANGUAGE_SCORE` for every known language.

    The model is trained on the documents' own `lang` labels, and null labels are filled with its predictions.
    With no labels to train on, only null texts and texts without letters are dropped. Duplicate rows are preserved.
    """
    docs = _select_documents(spark, docs)
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(language_id.has_letter())
    identified = language_id.identify_language(docs, model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(_select_documents(spark, docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of 35 or more words, and drop documents that lose all their words.

    The remaining words of a modified text are joined by single spaces. All other rows, including null and empty
    texts, are unchanged.
    """
    deduped = substring_dedup.remove_repeated_windows(_select_documents(spark, docs))
    is_unchanged = F.col("n_removed") == 0
    updates = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length("kept_text")
        ),
    }
    return (
        deduped.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .withColumns(updates)
        .select(*COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts never match."""
    benchmark = corpus.read_table(spark, sf_dir, "benchmark")
    flagged = decontamination.flag_contaminated(
        _select_documents(spark, docs), benchmark
    )
    return flagged.filter("NOT contaminated").select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows so that all sources have the same expected token count. Adds `rate` and `copy` columns.

    Rows without a source are classified by their text alone, and rows without words are dropped.
    """
    docs = _select_documents(spark, docs)
    mixed = mixing.mix_to_targets(
        docs, domains.train(docs, "source"), declared="source"
    )
    return mixing.expand_copies(mixed).select(*COLUMNS, "rate", "copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, run_stage in STAGES:
        docs = corpus.stage(run_stage(spark, docs, sf_dir))
    return docs


def _select_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    corpus.configure_session(spark)
    return docs.select(*COLUMNS)
