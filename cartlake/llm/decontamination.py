"""Finding short test items inside documents of any length, with built-in functions only.

Two MinHash signatures agree as often as the texts resemble each other, which for an item in a long document is
almost never. So only the item is reduced to a signature, its k least shingle hashes, and the document's shingles are
looked up in it: the share of hits estimates containment, whatever the document's length (Koslicki and Zabeti, 2019).

As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition's k is tuned to its upper
bound. Here k exceeds the shingles that an item of that size may lack, so no contained item can be missed.
Candidates are then verified on the shingles' own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import bloom, corpus
from cartlake.llm.corpus import KEY
from cartlake.llm.shingles import PUNCTUATION, SHINGLE_WORDS, map_shingles, split_words
from cartlake.operators import joins
from cartlake.operators.joins import broadcast_if_small, lookup_join
from cartlake.sources import frames

MIN_CONTAINMENT = 0.8
# A candidate needs at least this many hits, so one common phrase makes none.
_MIN_SIGNATURE_HITS = 3


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add `contaminated`, the sorted `item_ids` that a document contains, and their greatest `containment`.

    A clean document gets no ids and a containment of zero. An item with a null id contaminates without being listed.
    See `contained_items` for what counts as contained, and `cartlake.llm` for odd documents.
    """
    matches = find_contained_items(
        docs, benchmark, min_containment, shingle_words
    ).groupBy(*KEY)
    found = corpus.stage(
        matches.agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    listed = found.select(F.sum(F.size("item_ids") + 1)).first()[0] or 0
    return corpus.join_results(docs, found, row_count=listed).withColumns(
        {
            "contaminated": F.isnotnull("containment"),
            "item_ids": F.coalesce("item_ids", F.array()),
            "containment": F.zeroifnull("containment"),
        }
    )


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """`KEY`, `doc_id`, `item_id` and `containment` wherever a document has `min_containment` of an item's shingles.

    `benchmark` has `item_id` and `text`. Case and punctuation are ignored, and a repeated shingle counts once. An item
    with fewer than `shingle_words` words must occur whole. One without words, or a null one, is found nowhere.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    items = corpus.stage(
        _build_item_signatures(benchmark, min_containment, shingle_words)
    )
    widths, ceiling, size = items.select(
        F.collect_set("width"), F.max(F.array_max("signature")), F.sum("size")
    ).first()
    index = items.select("item", "required_hits", F.explode("signature").alias("hash"))

    probes = _shingle_hashes(docs, widths).filter(F.col("hash") <= F.lit(ceiling))
    if (size or 0) > joins.BROADCAST_ROWS:
        # The join has to shuffle, but need not move the shingles that are in no signature.
        probes = bloom.apply_bloom_filter(probes, index, "hash")
    hits = lookup_join(probes, broadcast_if_small(index, size or 0), "hash").groupBy(
        *KEY, "item", "required_hits"
    )
    enough = hits.agg(F.count_distinct("hash").alias("hits")).filter(
        "hits >= required_hits"
    )
    candidates = corpus.stage(enough.select(*KEY, "item"))

    texts = docs.select(*corpus.key_columns(), "doc_id", "text")
    pairs = lookup_join(texts, broadcast_if_small(candidates, candidates.count()), KEY)
    pairs = lookup_join(
        pairs, broadcast_if_small(items.drop("signature"), size or 0), "item"
    )
    shared = F.size(
        F.array_intersect(
            "shingles", _shingles(split_words(F.col("text"), PUNCTUATION))
        )
    )
    verified = pairs.groupBy(*KEY, "doc_id", "item", "item_id", "size").agg(
        F.max(shared).alias("shared")
    )
    contained = verified.filter(
        F.col("size") - F.col("shared")
        <= _max_missing_shingles(F.col("size"), min_containment)
    )
    return contained.select(
        *KEY, "doc_id", "item_id", F.expr("shared / size").alias("containment")
    )


def _build_item_signatures(
    benchmark: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    """Each distinct item with its `shingles`, its `signature` and the hits that a containing document must make."""
    worded = benchmark.select(
        "item_id", split_words(F.col("text"), PUNCTUATION).alias("words")
    ).distinct()
    items = (
        worded.filter(F.size("words") > 0)
        .withColumns(
            {
                "item": F.xxhash64("item_id", "words"),
                "width": F.least(F.size("words"), F.lit(shingle_words)),
            }
        )
        .withColumn("shingles", F.array_distinct(_shingles(F.col("words"))))
        .withColumn("size", F.size("shingles"))
    )
    partition_bound = F.pow(2, F.ceil(F.log2("size")))
    length = F.least(
        "size",
        _max_missing_shingles(partition_bound, min_containment) + _MIN_SIGNATURE_HITS,
    ).cast("int")
    signature = F.slice(
        F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle))),
        1,
        length,
    )
    required_hits = length - _max_missing_shingles(F.col("size"), min_containment)
    return items.withColumns(
        {"signature": signature, "required_hits": required_hits}
    ).drop("words")


def _max_missing_shingles(size: Column, min_containment: float) -> Column:
    return F.floor(size * (1 - min_containment) + 1e-9)


def _shingles(words: Column) -> Column:
    return map_shingles(
        words, F.col("width"), lambda shingle: F.concat_ws(" ", shingle)
    )


def _shingle_hashes(docs: DataFrame, widths: list[int]) -> DataFrame:
    """A row per shingle. Rows, unlike array functions, run in generated code straight into the join."""
    return (
        docs.select(
            *corpus.key_columns(),
            split_words(F.col("text"), PUNCTUATION).alias("words"),
        )
        .withColumn("width", F.explode(frames.literal_array(widths, "int")))
        .withColumn(
            "start",
            F.explode(F.expr("sequence(1, greatest(size(words) - width + 1, 1))")),
        )
        .select(
            *KEY,
            F.xxhash64(F.concat_ws(" ", F.slice("words", "start", "width"))).alias(
                "hash"
            ),
        )
    )
