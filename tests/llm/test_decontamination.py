from __future__ import annotations

import random
import re

import pytest

from cartlake.llm import queries
from cartlake.llm.decontamination import flag_contaminated
from cartlake.operators import joins
from tests.llm.corpora import make_documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, create_df, read_table, settings


def brute_force_flags(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Compute the expected contamination flags by comparing every benchmark item with every document."""

    def shingles(text: str | None, n: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}

    item_shingles = [
        (i, next((s for n in range(5, 0, -1) if (s := shingles(text, n))), None))
        for i, text in items
    ]
    result = []
    for doc_id, text in rows:
        doc_shingles = set().union(*(shingles(text, n) for n in range(1, 6)))
        matches = [
            (i, len(s & doc_shingles) / len(s))
            for i, s in item_shingles
            if s and 5 * len(s & doc_shingles) >= 4 * len(s)
        ]
        item_ids = sorted({i for i, _ in matches if i is not None})
        result.append(
            (
                doc_id,
                bool(matches),
                item_ids,
                max((containment for _, containment in matches), default=0.0),
            )
        )
    return result


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, -1])
def test_flags_match_brute_force_near_threshold(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    items = [
        (size, generate_text(size, size, "south"))
        for size in (3, 5, 6, 9, 14, 24, 36, 37, 64, 300)
    ]
    rows = [
        (
            0,
            f"{generate_text(0, 20_000)} {items[4][1].upper().replace(' ', ', ')} {generate_text(1, 20_000)}",
        ),
        *edge_case_rows(),
    ]
    for doc_id in range(1, 150):
        words = rng.choice(items)[1].split()
        excerpt = words[: round(len(words) * rng.uniform(0.7, 1.05))]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, rng.randrange(30)),
                        *excerpt,
                        generate_text(-doc_id, rng.randrange(3)),
                    ]
                ),
            )
        )
    items += [
        items[0],
        (400, items[4][1]),
        (None, generate_text(1, 70, "east")),
        (401, None),
        (402, " ... "),
    ]

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        flagged = flag_contaminated(
            make_documents(spark, rows),
            create_df(spark, "item_id long, text string", items),
        )
        expected = brute_force_flags(rows, items)
        assert_same_rows(
            flagged.select("doc_id", "contaminated", "item_ids", "containment"),
            expected,
        )
    assert 50 < sum(row[1] for row in expected) < 120 and expected[0][2] == [14, 400]


def test_empty_benchmark_flags_no_documents(spark):
    flagged = flag_contaminated(
        make_documents(spark, edge_case_rows()),
        create_df(spark, "item_id long, text string", []),
    )
    assert [row.contaminated for row in flagged.collect()] == [False] * len(
        edge_case_rows()
    )


def test_benchmark_leaks_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    expected = brute_force_flags(
        rows, [tuple(item.values()) for item in read_table(sample_dir, "benchmark")]
    )
    assert_same_rows(queries.benchmark_leaks(spark, sample_dir), expected)
    assert any(row[1] for row in expected)
