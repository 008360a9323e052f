"""Document quality scoring by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm import corpus, kneser_ney
from cartlake.llm.corpus import KEY
from cartlake.operators.joins import broadcast_if_small, lookup_join
from cartlake.operators.ranking import distribution, percentile_of

KEEP_PERCENTILE = 90


def train_on_trusted(
    trusted_docs: DataFrame,
    samples_per_language: int | None = None,
    order: int = kneser_ney.ORDER,
) -> kneser_ney.NgramModel:
    """Train one multilingual model on all rows, or on `samples_per_language` distinct texts per `lang` if set."""
    if samples_per_language is not None:
        trusted_docs = corpus.stratified_sample(
            trusted_docs, _language(), samples_per_language
        )
    return kneser_ney.train(trusted_docs, order)


def score_quality(
    docs: DataFrame, model: kneser_ney.NgramModel, percentile: int = KEEP_PERCENTILE
) -> DataFrame:
    """Add `n_words`, `perplexity`, a per-`lang` `threshold`, and `keep` (perplexity is at most the threshold).

    The threshold is the exact `percentile` of perplexity over all rows of the language, including duplicates. Ties at
    the threshold are kept. Rows without a `lang` form their own group. Null, empty or blank texts have null perplexity,
    are excluded from the threshold calculation and are not kept. See `cartlake.llm` for other edge cases.
    """
    # Round away floating-point differences caused by summation order, so that identical texts tie.
    cross_entropy = F.round(-F.col("log_likelihood") / (F.col("n_words") + 1), 7)
    perplexity = F.when(F.col("n_words") > 0, F.exp(cross_entropy)).alias("perplexity")
    scored_df = corpus.join_results(
        docs,
        kneser_ney.log_likelihoods(docs, model).select(*KEY, "n_words", perplexity),
    )

    lang_col = corpus.unique_column_name(docs, "language")
    scored_df = scored_df.withColumn(lang_col, _language()).drop("threshold")
    dist_df = distribution(
        corpus.stage(scored_df.select(lang_col, "perplexity")), [lang_col], "perplexity"
    )
    cutoffs_df = corpus.stage(
        dist_df.groupBy(lang_col).agg(
            percentile_of("perplexity", percentile).alias("threshold")
        )
    )
    joined_df = lookup_join(
        scored_df, broadcast_if_small(cutoffs_df, cutoffs_df.count()), lang_col, "left"
    ).drop(lang_col)
    return joined_df.withColumn("keep", F.expr("(perplexity <= threshold) IS TRUE"))


def _language() -> Column:
    return F.coalesce("lang", F.lit(""))
