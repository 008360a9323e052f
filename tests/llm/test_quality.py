from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from cartlake.llm import corpus, kneser_ney, queries
from cartlake.llm.quality import score_quality, train_on_trusted
from tests.llm.corpora import make_documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, read_table

BEGIN, END = "begin", "end"


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order, self.levels = order, []
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for _ in range(order):
            n = Counter(counts.values())
            estimates = {
                k: k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / (n[k] or 1)
                for k in (1, 2, 3)
            }
            discount = {0: 0} | {
                k: value if 0 < value < k else k / 2 for k, value in estimates.items()
            }
            totals, backoff_mass = Counter(), Counter()
            for ngram, count in counts.items():
                totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += discount[min(count, 3)]
            self.levels.insert(0, (counts, discount, totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        words = [BEGIN] * (self.order - 1) + (text or "").encode().split() + [END]
        return [
            tuple(words[start : start + self.order])
            for start in range(len(words) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.levels[0][0]) + 1)
        (counts, discount, totals, backoff_mass), backoff_prob = self.levels[
            len(ngram) - 1
        ], self.probability(ngram[1:])
        if not totals[ngram[:-1]]:
            return backoff_prob
        return (
            counts[ngram]
            - discount[min(counts[ngram], 3)]
            + backoff_mass[ngram[:-1]] * backoff_prob
        ) / totals[ngram[:-1]]


@pytest.mark.parametrize("order", [1, 3])
def test_log_likelihoods_match_reference_model(spark, order):
    trusted = [generate_text(seed, 1500) for seed in range(60)]
    rows = [
        (0, trusted[0]),
        (1, generate_text(99, 800)),
        (2, generate_text(99, 80, "east")),
        *edge_case_rows(),
    ]
    reference = ReferenceKneserNeyModel(trusted, order)
    context = reference.grams(trusted[0])[5][:-1]
    words = [*reference.levels[0][0], (b"unknown",)]
    assert sum(
        reference.probability(context + word) for word in words
    ) == pytest.approx(1)

    docs = make_documents(spark, rows)
    model = kneser_ney.train(make_documents(spark, enumerate(trusted)), order)
    scored_df = corpus.join_results(
        docs, kneser_ney.log_likelihoods(docs, model)
    ).select("doc_id", "log_likelihood")
    expected = [
        (
            i,
            sum(
                math.log(reference.probability(ngram))
                for ngram in reference.grams(text)
            ),
        )
        for i, text in rows
    ]
    assert_same_rows(scored_df, expected)


@pytest.mark.parametrize(
    "order, trusted_texts, shard_words, waves", [(2, 40, 1000, 2), (4, 1, 50, 1)]
)
def test_scores_are_independent_of_sharding_replication_and_batching(
    spark, order, trusted_texts, shard_words, waves
):
    trusted = [generate_text(seed, 300) for seed in range(trusted_texts)] + [
        "again and " * 40,
        "",
        None,
    ]
    rows = [(seed, generate_text(seed, 400)) for seed in range(30)] + [
        (30, "again and " * 5000),
        *edge_case_rows(),
    ]
    reference = ReferenceKneserNeyModel(trusted, order)
    docs = make_documents(spark, rows)
    model = kneser_ney.train(
        make_documents(spark, enumerate(trusted)), order, shard_words
    )
    assert model.counts.shards > 5

    scored_df = corpus.join_results(
        docs, kneser_ney.log_likelihoods(docs, model, waves)
    ).select("doc_id", "log_likelihood")
    expected = [
        (
            i,
            sum(
                math.log(reference.probability(ngram))
                for ngram in reference.grams(text)
            ),
        )
        for i, text in rows
    ]
    assert_same_rows(scored_df, expected)


def test_training_counts_all_trusted_texts_and_balances_shards_under_skew(spark):
    trusted = make_documents(
        spark, [(i, f"of the word{i}", "north") for i in range(5000)]
    )
    assert train_on_trusted(trusted).smoothing.word_total == 2 + 2 * 5000

    counts = kneser_ney.train(trusted, shard_words=2000).counts
    shard_sizes = [
        sum(row.spectrum[1:]) for row in counts.table.filter("length = 3").collect()
    ]
    assert len(shard_sizes) == counts.shards and max(shard_sizes) < 1.3 * min(
        shard_sizes
    )
    assert (
        "Exchange"
        not in counts.table.groupBy("shard")
        .count()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not spark.catalog.listTables(pattern="cartlake_*")


def test_percentile_threshold_is_per_language_and_includes_ties(spark):
    trusted = [
        (seed, generate_text(seed, 300, lang), lang)
        for seed in range(20)
        for lang in ("north", "south")
    ]
    rows = [
        (seed, generate_text(seed, seed, lang), lang)
        for seed in range(50, 70)
        for lang in ("north", "east")
    ]
    rows += [
        (seed, generate_text(70, 100, "south"), "south") for seed in range(5)
    ] + edge_case_rows()
    scored_rows = score_quality(
        make_documents(spark, rows),
        train_on_trusted(make_documents(spark, trusted), 10),
        80,
    ).collect()

    perplexities_by_lang = defaultdict(list)
    for row in scored_rows:
        perplexities_by_lang[row.lang] += [row.perplexity] if row.n_words else []
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        perplexities = sorted(perplexities_by_lang[row.lang])
        assert row.threshold == perplexities[math.ceil(0.8 * len(perplexities)) - 1]
        assert row.keep == (row.n_words > 0 and row.perplexity <= row.threshold)
    assert Counter(row.lang for row in scored_rows if row.keep and row.lang) == {
        "north": 16,
        "east": 16,
        "south": 5,
    }


def test_perplexity_quality_query_rejects_low_quality_documents(spark, sample_dir):
    keep_by_id = {
        row.doc_id: row.keep
        for row in queries.perplexity_quality(spark, sample_dir).collect()
    }
    held_out = [
        row
        for row in read_table(sample_dir, "labels")
        if row["toxic"] or not row["quality"]
    ]
    high_quality_keep, low_quality_keep = (
        [keep_by_id[row["doc_id"]] for row in held_out if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert (
        sum(high_quality_keep) / len(high_quality_keep) > 0.95
        and sum(low_quality_keep) / len(low_quality_keep) < 0.4
    )
