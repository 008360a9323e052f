"""Unicode-aware cleaning of city names and review comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no Unicode normalization function, but calling its bundled ICU library keeps the work in the JVM.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _normalize_unicode(method: str, text: Column) -> Column:
    return F.when(
        text.isNotNull(),
        F.reflect(F.lit(_NORMALIZER), F.lit(method), text, F.lit(False)),
    )


def plain_name(text: Column) -> Column:
    """Lowercase `text`, strip accents, and trim and collapse whitespace."""
    unaccented = F.regexp_replace(
        _normalize_unicode("decompose", F.lower(text)), r"\p{M}+", ""
    )
    return F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " "))


def words(text: Column) -> Column:
    """Tokenize `text` into lowercase, NFC-normalized sequences of letters."""
    return F.regexp_extract_all(
        F.lower(_normalize_unicode("compose", text)), F.lit(r"\p{L}+"), 0
    )
