"""Sampling rates that bring a corpus to target domain weights, when documents belong to domains only in part.

Document i has t_i tokens, the posterior p_id for domain d, and a rate r_i. Domain d then expects
E_d = sum_i r_i t_i p_id tokens, which is M_d at rates of one. The rates minimise sum_d (E_d - T_d)^2 / M_d for
the targets T_d, within 0 <= r_i <= max_rate. Accelerated projected gradient descent (Beck and Teboulle, 2009) solves
this with one aggregation per step; measured per token, the gradient is 1-Lipschitz, so the step size is one.
Only built-in functions are used, and only one number per domain ever leaves the cluster.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm import corpus, domains
from cartlake.llm.corpus import KEY
from cartlake.sources import frames

MAX_RATE = 8.0
MAX_STEPS = 60
TOLERANCE = 1e-3
_STEPS_PER_STAGE = 4


def mix_to_targets(
    docs: DataFrame,
    model: domains.DomainModel,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    declared: str | None = None,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Add `n_tokens` (words), `posterior` (by domain), the fitted `rate`, and `copies`, the rate rounded by lot.

    By default all domains weigh the same and the mix is as large as the corpus. A domain that `weights` leaves out
    has the target zero. Targets that no rates can meet are approached as closely as `MAX_STEPS` steps allow.
    `declared` is as in `domains.posteriors`.

    A null, empty or blank text adds no tokens and gets the rate zero. Repeated rows all count, and get equal results.
    With a model that knows no domain, all other rates are one. The rules in `cartlake.llm` cover other odd input.
    """
    shares = [
        1.0 if weights is None else weights.get(domain, 0.0) for domain in model.domains
    ]
    if weights is not None and (
        set(weights) - set(model.domains) or not any(shares) or min(shares) < 0
    ):
        raise ValueError(
            f"weights must be non-negative, not all zero, and name domains among {model.domains}"
        )

    members = corpus.stage(domains.predict_posteriors(docs, model, declared))
    rated = fit_rates(members, shares, total_tokens, max_rate)
    rate = F.when(F.col("n_tokens") > 0, F.col("rate")).otherwise(0.0)
    lot = F.shiftrightunsigned(F.xxhash64(*KEY, F.lit(seed)), 11) / float(1 << 53)
    results = rated.select(
        *KEY,
        "n_tokens",
        F.map_from_arrays(
            frames.literal_array(model.domains, "string"), "posterior"
        ).alias("posterior"),
        rate.alias("rate"),
        F.floor(rate + lot).cast("int").alias("copies"),
    )
    return corpus.join_results(docs, results)


def expand_copies(mixed: DataFrame) -> DataFrame:
    """Each row as often as its `copies` says, numbered from one in `copy`."""
    return (
        mixed.filter("copies > 0")
        .drop("copy")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def fit_rates(
    members: DataFrame, shares: list[float], total_tokens: float | None, max_rate: float
) -> DataFrame:
    """Add the `rate` to a stored table with `rows`, `n_tokens` and a `posterior` in the order of `shares`."""
    rated = members.withColumns({"rate": F.lit(1.0), "previous": F.lit(1.0)})
    natural = now = before = _expected_tokens(rated, len(shares)) if shares else []
    if not any(natural):
        return rated.drop("previous")
    size = sum(natural) if total_tokens is None else total_tokens
    targets = [size * share / sum(shares) for share in shares]

    with corpus.temp_staging(members.sparkSession) as stage:
        for step in range(1, MAX_STEPS + 1):
            momentum = (step - 1) / (step + 2)
            # Totals are linear in the rates, so those at the extrapolated rates need no pass of their own.
            ahead = [
                value + momentum * (value - earlier)
                for value, earlier in zip(now, before)
            ]
            excess = [
                (value - target) / mass if mass else 0.0
                for value, target, mass in zip(ahead, targets, natural)
            ]
            moved = (
                F.col("rate")
                + momentum * (F.col("rate") - F.col("previous"))
                - F.expr(_weighted_sum_sql(excess))
            )
            projected = F.least(F.greatest(moved, F.lit(0.0)), F.lit(max_rate))
            rated = rated.withColumns({"rate": projected, "previous": F.col("rate")})
            if step % _STEPS_PER_STAGE == 0:
                rated = stage(rated)
            before, now = now, _expected_tokens(rated, len(shares))
            if _all_close(now, targets, TOLERANCE) or _all_close(
                now, before, TOLERANCE / 100
            ):
                break
        return corpus.stage(rated.drop("previous"))


def _expected_tokens(rated: DataFrame, count: int) -> list[float]:
    sums = (
        f"zeroifnull(sum(rows * n_tokens * rate * posterior[{index}]))"
        for index in range(count)
    )
    return list(rated.selectExpr(*sums).first())


def _weighted_sum_sql(factors: list[float], first: int = 0) -> str:
    """SQL for the posterior's product with `factors`, as a balanced tree that stays shallow for many domains."""
    if len(factors) == 1:
        return f"posterior[{first}] * {factors[0]!r}D"
    half = len(factors) // 2
    return f"({_weighted_sum_sql(factors[:half], first)} + {_weighted_sum_sql(factors[half:], first + half)})"


def _all_close(values: list[float], others: list[float], tolerance: float) -> bool:
    return all(
        abs(value - other) <= tolerance * other for value, other in zip(values, others)
    )
