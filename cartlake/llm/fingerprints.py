"""Threshold-scaled sketches (Broder, 1997; Irber et al., 2022): all shingle hashes below a fixed fraction.

Whether a shingle is kept does not depend on its document. So a sketch grows with its text, the sketch of a union is
the union of the sketches, and the share of one sketch that lies in another estimates containment without bias,
however unequal the texts are. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.shingles import SHINGLE_WORDS, map_shingles, eval_once, split_words

SAMPLE_FRACTION = 1 / 8
_HASH_BITS = 63


def sketch(
    text: Column, fraction: float = SAMPLE_FRACTION, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The distinct hashes, in ascending order, that lie in the lowest `fraction` of the hash range.

    A short text with no such hash keeps its least one, so that unrelated short texts do not look alike.
    """
    words = F.transform(split_words(text), lambda word: F.xxhash64(word))
    hashes = map_shingles(
        words,
        F.lit(shingle_words),
        lambda shingle: F.shiftrightunsigned(F.xxhash64(shingle), 1),
    )
    return downsample(hashes, fraction)


def downsample(hashes: Column, fraction: float) -> Column:
    """The sketch that a smaller `fraction` would have given."""
    highest = min(int(fraction * 2**_HASH_BITS), 2**_HASH_BITS) - 1

    def keep(bound: Column) -> Column:
        limit = F.greatest(F.array_min(bound), F.lit(highest))
        return eval_once(
            limit, lambda at_most: F.filter(bound, lambda value: value <= at_most)
        )

    return F.sort_array(F.array_distinct(eval_once(hashes, keep)))


def merge(left: Column, right: Column, fraction: float = SAMPLE_FRACTION) -> Column:
    """The sketch of both texts' shingles together."""
    return downsample(F.concat(left, right), fraction)


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of one text's shingles that the other has. An empty text is contained only in another."""
    share = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))
    return F.coalesce(share, (F.size(whole) == 0).cast("double"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """The estimated share of both texts' shingles that each has; one for two empty texts."""
    return containment(F.array_union(left, right), F.array_intersect(left, right))


def to_hex(hashes: Column) -> Column:
    """A sketch as 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_hex(digits: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(digits, F.lit(".{16}"), 0),
        lambda part: F.conv(part, 16, 10).cast("long"),
    )


def add_fingerprints(
    docs: DataFrame,
    column: str = "text",
    prefix: str = "",
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add `<prefix>sketch` of the text in `column`, and the same as the string `<prefix>fingerprint`.

    Words are lower-cased and split at white space; a text with too few for a shingle is one. A null, empty or blank
    text has an empty sketch, and equal texts have equal ones. The rules in `cartlake.llm` cover other odd input.
    """
    sketched = docs.withColumn(
        f"{prefix}sketch", sketch(F.col(column), fraction, shingle_words)
    )
    return sketched.withColumn(f"{prefix}fingerprint", to_hex(F.col(f"{prefix}sketch")))
