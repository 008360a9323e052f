"""Word tokenisation and shingling using built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
WHITE_SPACE = r"\s+"
PUNCTUATION = r"[^\p{L}\p{M}\p{N}]+"


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Lowercase `text` and split it into words on the `separators` regex. Null text returns an empty array."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), separators), "")


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of once per element inside an array function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_shingles(
    words: Column, width: Column, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to each shingle of `width` words. Shorter arrays produce one shingle and empty arrays none."""

    def build_shingles(tokens: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - width + 1, F.lit(1)))
        shingles = F.transform(
            starts, lambda start: func(F.slice(tokens, start, width))
        )
        return F.when(F.size(tokens) > 0, shingles).otherwise(F.array())

    return eval_once(words, build_shingles)
