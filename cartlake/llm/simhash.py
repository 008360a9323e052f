"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm import corpus, pigeonring
from cartlake.llm.batches import Words, sizes_to_offsets, slice_batch
from cartlake.llm.corpus import KEY
from cartlake.llm.tasks import arrow_array_udf
from cartlake.operators.graph import connected_components
from cartlake.operators.joins import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of `text` as a long.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes. ASCII letters are lowercased and
    every occurrence of a shingle counts. A text with fewer than `shingle_words` words is a single shingle, and
    a null text or one without words has a fingerprint of zero.
    """

    @arrow_array_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [_compute_simhash(chunk, shingle_words) for chunk in slice_batch(texts)]
            )
        )

    return simhash(F.coalesce(text, F.lit("")))


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    non_empty_idx = np.flatnonzero(words.counts)
    shingle_counts = np.maximum(words.counts[non_empty_idx] - shingle_words + 1, 1)
    offsets = sizes_to_offsets(shingle_counts)
    doc_idx = np.repeat(non_empty_idx, shingle_counts)
    starts = np.arange(offsets[-1]) + np.repeat(
        words.offsets[non_empty_idx] - offsets[:-1], shingle_counts
    )
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.offsets[doc_idx + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)
    )
    result = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), offsets[:-1])
        result[non_empty_idx] |= (2 * bit_counts > shingle_counts).astype(
            np.uint64
        ) << bit
    return result.view(np.int64)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_capacity: int = pigeonring.BUCKET_CAPACITY,
) -> DataFrame:
    """Add `fingerprint` and `component_id`, the smallest doc_id in the document's connected component.

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Null, empty and blank texts have
    a fingerprint of zero and are linked as usual. Duplicate rows share a group, and a group whose ids are all null
    has a null `component_id`. See `cartlake.llm` for other edge cases.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, bucket_capacity)
    return corpus.join_results(
        docs,
        groups.select(
            *KEY, "fingerprint", F.col("leader.doc_id").alias("component_id")
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each of the `near_duplicate_groups`, breaking ties deterministically."""
    groups = _assign_groups(
        docs, shingle_words, max_distance, pigeonring.BUCKET_CAPACITY
    )
    canonical_df = groups.filter(
        "key_id = leader.key_id AND key_text = leader.key_text"
    )
    tie_col = corpus.unique_column_name(docs, "tied")
    rank_col = corpus.unique_column_name(docs, "place")
    canonical_df = corpus.stage(
        canonical_df.select(
            *KEY, F.when(F.col("copies") > 1, F.col("fingerprint")).alias(tie_col)
        )
    )
    unique_df = corpus.join_results(
        docs, canonical_df.filter(F.isnull(tie_col)).drop(tie_col), "left_semi"
    )

    # Only canonical documents whose id and text appear in multiple rows need a second shuffle.
    duplicate_keys = canonical_df.filter(F.isnotnull(tie_col))
    if not (count := duplicate_keys.count()):
        return unique_df
    window = Window.partitionBy(tie_col).orderBy(
        F.xxhash64(F.to_json(F.struct(docs["*"])))
    )
    ranked_df = corpus.join_results(docs, duplicate_keys, "inner", count).withColumn(
        rank_col, F.row_number().over(window)
    )
    return unique_df.unionByName(
        ranked_df.filter(F.col(rank_col) == 1).drop(tie_col, rank_col)
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, capacity: int
) -> DataFrame:
    """Return the `fingerprint`, row count (`copies`) and group's canonical document (`leader`) for each `KEY`.

    Identical fingerprints collapse to one graph node, so exact duplicates add no cost to the similarity search.
    """
    hashed_df = corpus.stage(
        docs.select(
            *corpus.key_columns(),
            "doc_id",
            fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        )
        .groupBy(*KEY, "fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    edges = pigeonring.spanning_links(
        corpus.stage(hashed_df.select("fingerprint").distinct()), max_distance, capacity
    )
    components = connected_components(corpus.stage(edges)).withColumnRenamed(
        "node", "fingerprint"
    )
    grouped_df = lookup_join(hashed_df, components, "fingerprint", "left")
    grouped_df = corpus.stage(
        grouped_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_doc = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", *KEY))
    return lookup_join(
        grouped_df,
        grouped_df.groupBy("component").agg(canonical_doc.alias("leader")),
        "component",
    )
