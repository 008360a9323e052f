"""A naive Bayes classifier that gives each document a soft membership in domains, with built-in functions only."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import corpus
from cartlake.llm.corpus import KEY
from cartlake.llm.shingles import eval_once, split_words
from cartlake.sources import frames

LABELLED_PER_DOMAIN = 500
MAX_DOMAINS = 256
# How often a document that declares a domain is believed to belong to it, before its text is read.
DECLARED_DOMAIN_PRIOR = 0.9

_WORD_BUCKETS = 1 << 14
# Words of one text are far from independent. A text weighs as much as this many at most, which keeps posteriors soft.
_EVIDENCE_WORDS = 20


@dataclass(frozen=True)
class DomainModel:
    """`evidence` has at most one row per word `bucket`, with the log-likelihood `ratios` of the `domains`."""

    domains: list[str]
    evidence: DataFrame


def train(
    labelled: DataFrame, label: str, per_domain: int = LABELLED_PER_DOMAIN
) -> DomainModel:
    """Learn from at most `per_domain` distinct texts of each value of `label`. Null labels and texts are left out."""
    sample = corpus.stage(
        corpus.stratified_sample(labelled, F.col(label).cast("string"), per_domain)
    )
    words = sample.select("label", split_words(F.col("text")).alias("words"))
    sizes = dict(
        words.groupBy("label")
        .agg(F.sum(F.size("words")))
        .orderBy("label")
        .take(MAX_DOMAINS + 1)
    )
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(
            f"{label} has more than {MAX_DOMAINS} values; group them into fewer domains"
        )

    counts = (
        words.select("label", F.explode("words").alias("word"))
        .groupBy("label", _bucket())
        .count()
    )
    buckets = counts.groupBy("bucket").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias("counts"),
        (F.sum("count") / max(sum(sizes.values()), 1)).alias("pooled"),
    )

    def ratio(domain: Column, size: Column) -> Column:
        """Smoothed towards the words of all domains together, so that a small domain is no likelier than others."""
        seen = F.zeroifnull(F.try_element_at("counts", domain))
        return F.log((seen / F.col("pooled") + _WORD_BUCKETS) / (size + _WORD_BUCKETS))

    ratios = F.zip_with(
        frames.literal_array(sizes, "string"),
        frames.literal_array(sizes.values(), "long"),
        ratio,
    )
    return DomainModel(
        list(sizes), corpus.stage(buckets.select("bucket", ratios.alias("ratios")))
    )


def predict_posteriors(
    docs: DataFrame,
    model: DomainModel,
    declared: str | None = None,
    trust: float = DECLARED_DOMAIN_PRIOR,
) -> DataFrame:
    """For each `KEY`: its number of `rows`, the `n_tokens` (words) of one, and its `posterior` by domain.

    The column `declared` may name a document's domain, which then has the prior `trust`. Otherwise all domains are
    equally likely beforehand. A text without known words keeps its prior.
    """
    claim = (
        F.array_position(frames.literal_array(model.domains, "string"), F.col(declared))
        if declared
        else F.lit(0)
    )
    texts = docs.select(
        *corpus.key_columns(),
        claim.alias("claim"),
        split_words(F.col("text")).alias("words"),
    )
    words = texts.select(
        *KEY, "claim", F.posexplode_outer("words").alias("place", "word")
    ).select("*", _bucket())
    sums = ", ".join(
        f"zeroifnull(sum(ratios[{index}]))" for index in range(len(model.domains))
    )
    summed = (
        words.join(F.broadcast(model.evidence), "bucket", "left")
        .groupBy(*KEY)
        .agg(
            F.count_if(F.zeroifnull("place") == 0).alias("rows"),
            F.count("word").alias("words"),
            F.max("claim").alias("claim"),
            F.expr(f"array({sums})").cast("array<double>").alias("sums"),
        )
        .withColumn("n_tokens", F.expr("words DIV rows"))
    )
    weight = F.least("n_tokens", F.lit(_EVIDENCE_WORDS)) / F.greatest("words", F.lit(1))
    prior_odds = math.log(trust * max(len(model.domains) - 1, 1) / (1 - trust))
    scores = F.transform(
        "sums",
        lambda total, index: total * weight
        + F.when(F.col("claim") == index + 1, prior_odds).otherwise(0),
    )
    return summed.select(
        *KEY, "rows", "n_tokens", eval_once(scores, _softmax).alias("posterior")
    )


def _bucket() -> Column:
    return F.when(
        F.isnotnull("word"), F.hash("word").bitwiseAND(_WORD_BUCKETS - 1)
    ).alias("bucket")


def _softmax(scores: Column) -> Column:
    def shares(powers: Column) -> Column:
        total = F.aggregate(powers, F.lit(0.0), lambda so_far, power: so_far + power)
        return eval_once(
            total, lambda whole: F.transform(powers, lambda power: power / whole)
        )

    return eval_once(
        eval_once(
            F.array_max(scores),
            lambda top: F.transform(scores, lambda score: F.exp(score - top)),
        ),
        shares,
    )
