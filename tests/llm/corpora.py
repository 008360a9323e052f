"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "sk vo rd th un gl öm kr ä bj".split(),
    "south": "ca mi ño la pe rí so ti za qu".split(),
    "east": "ша но ви ку де ро жи ла мы те".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate random words of one to four syllables, so that short words repeat but long phrases do not."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    records = [
        dict(zip(DOCUMENTS.names, row)) | {"n_chars": row[1] and len(row[1]) or 0}
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).repartition(
        partitions
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    duplicate_row = (9007, generate_text(9007, 90))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "x"),
        (9005, "nul\x00 no-break\xa0space 😀 ÄÖ    end "),
        (9006, generate_text(9006, 30_000)),
        duplicate_row,
        duplicate_row,
        (9008, generate_text(1, 80, "south")),
        (9008, generate_text(2, 80, "south")),
        (None, generate_text(1, 70, "east")),
        (None, generate_text(2, 70, "east")),
        (None, None),
        (-(2**63), generate_text(3, 50, "east")),
    ]


def rows_with_duplicates() -> list[tuple[int | None, str | None]]:
    """Return exact and near duplicates, documents sharing a passage, periodic text, and the edge-case rows."""
    passage = generate_text(100, 70)
    original = generate_text(101, 400, "south")
    edited = original.split()
    edited[100], edited[130], edited[300] = "one", "two", "three"
    texts = [
        original,
        original,
        " ".join(edited),
        *(
            f"{generate_text(seed, seed)} {passage}\n{generate_text(-seed, 40 - seed)}"
            for seed in range(40)
        ),
        f"{generate_text(102, 60)} {generate_text(103, 9)} {generate_text(102, 60)}",
        "ab " * 300,
        "\x00" * 450,
        passage[:150],
        passage[150:],
        *(generate_text(seed, 120, "east") for seed in range(200, 210)),
    ]
    return [*enumerate(texts), *edge_case_rows()]
