from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartlake.llm import domains
from cartlake.llm.mixing import expand_copies, fit_rates, mix_to_targets
from cartlake.sources import frames
from tests.llm.corpora import make_documents, edge_case_rows, generate_text

SIZES = {"north": 600, "south": 250, "east": 150}
ROWS = [
    (seed, generate_text(seed, 20 + seed % 50, name), None, name)
    for name, size in SIZES.items()
    for seed in range(size)
]


@pytest.fixture(scope="module")
def model(spark) -> domains.DomainModel:
    return domains.train(
        make_documents(spark, [*ROWS, *edge_case_rows()]), "source", per_domain=100
    )


def expected_tokens(mixed_rows: list) -> dict[str, float]:
    return {
        domain: sum(
            row.rate * row.n_tokens * row.posterior[domain] for row in mixed_rows
        )
        for domain in SIZES
    }


def test_expected_and_sampled_token_counts_match_targets(spark, model):
    multi_domain_rows = [
        (-seed, f"{generate_text(seed, 20, 'south')} {generate_text(seed, 20, 'east')}")
        for seed in range(1, 40)
    ]
    docs = make_documents(spark, [*ROWS, *ROWS[:30], *multi_domain_rows])
    mixed = mix_to_targets(
        docs, model, {"north": 2, "south": 3, "east": 5}, total_tokens=30_000
    )
    rows = mixed.collect()
    assert expected_tokens(rows) == pytest.approx(
        {"north": 6000, "south": 9000, "east": 15_000}, rel=2e-3
    )
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)
    assert all(row.posterior[row.source] > 0.9 for row in rows if row.source)
    assert (
        sum(0.05 < row.posterior["east"] < 0.95 for row in rows if not row.source) > 20
    )

    sampled_tokens = dict(
        expand_copies(mixed).groupBy("source").agg(F.sum("n_tokens")).collect()
    )
    assert sampled_tokens["north"] == pytest.approx(6000, rel=0.15)
    assert Counter(sampled_tokens) == sum(
        (Counter({row.source: row.copies * row.n_tokens}) for row in rows), Counter()
    )


def test_mix_counts_edge_case_rows_and_excludes_rows_without_tokens(spark, model):
    rows = [
        *ROWS,
        *edge_case_rows(),
        (-1, "", None, "east"),
        (-2, "x", None, "unheard of"),
    ]
    mixed = mix_to_targets(
        make_documents(spark, rows), model, declared="source"
    ).collect()
    total_tokens = sum(len((row[1] or "").encode().split()) for row in rows)
    assert len(mixed) == len(rows) and expected_tokens(mixed) == pytest.approx(
        dict.fromkeys(SIZES, total_tokens / 3), 2e-3
    )
    assert {(row.rate, row.copies) for row in mixed if not row.n_tokens} == {(0, 0)}
    assert next(
        row.posterior["east"] for row in mixed if row.doc_id == -1
    ) == pytest.approx(domains.DECLARED_DOMAIN_PRIOR)


def test_infeasible_targets_yield_least_squares_rates(spark):
    groups = [
        {"rows": 1, "n_tokens": 100, "posterior": posterior}
        for posterior in ([0.8, 0.2], [0.2, 0.8])
    ]
    groups_df = frames.from_rows(
        spark, groups, "rows long, n_tokens long, posterior array<double>"
    )
    # With the second rate clamped to zero, (80 r - 200)^2 + (20 r)^2 is minimized at r = 40 / 17.
    assert [
        row.rate for row in fit_rates(groups_df, [1, 0], None, 8).collect()
    ] == pytest.approx([40 / 17, 0], abs=1e-3)
    assert [
        row.rate for row in fit_rates(groups_df, [1, 0], None, 2).collect()
    ] == pytest.approx([2, 0], abs=1e-3)


def test_rejects_weights_for_unknown_domains(spark, model):
    with pytest.raises(ValueError, match="name domains"):
        mix_to_targets(make_documents(spark, []), model, {"north": 1, "west": 1})


def test_rates_default_to_one_without_labels(spark):
    docs = make_documents(spark, [(1, "some words"), (2, None)])
    mixed = mix_to_targets(
        docs, domains.train(docs, "source"), declared="source"
    ).orderBy("doc_id")
    assert [row.copies for row in mixed.collect()] == [1, 0]
