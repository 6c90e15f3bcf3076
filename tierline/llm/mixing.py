"""Sample a corpus so that its tokens match target shares along several dimensions at once.

Tokens are summed per cell, a combination of dimension values such as source, language and topic.
Iterative proportional fitting, or raking (Deming and Stephan, 1940), then rescales the cell weights
to each dimension's targets in turn until all are met, and each document is sampled at its cell's
rate. Everything runs as DataFrame operations. Only per-cell sums are shuffled, so skew from a
dominant source adds no cost.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import cycle, islice
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.runtime import materialize, materialize_with_metric
from tierline.scale.joins import join_dimension

# Keyword heuristic for corpora without topic labels. The first matching topic is used.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "all rights reserved"),
    "technical": ("://", " = ", "();"),
    "contact": ("@", "phone"),
}

_DEFAULT_MIN_SHARE = 1e-3
_ROUNDING_TOLERANCE = 1e-9

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """Target token shares for the values of one ``dimension``. Null counts as a value.

    If ``weights`` is set, shares are proportional to the weights of the values that have tokens,
    and all other values get zero. Otherwise, shares are proportional to each value's token count
    raised to ``exponent``: 1 preserves the corpus distribution, and 0 makes it uniform.
    """

    dimension: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if self.weights is not None and min(self.weights.values(), default=0) < 0:
            raise ValueError("Target weights cannot be negative.")

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalized target share of a value with the given token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        cases = [
            F.when(value.eqNullSafe(key), float(weight))
            for key, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``cells`` has one row per ``cell``, with its ``tokens`` and ``rate``.

    ``error`` is the largest relative correction applied to any share in the final sweep.
    """

    targets: Sequence[Target]
    cells: DataFrame
    error: float

    def draw(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Add each document's sampling ``rate`` and its number of ``copies`` in the mixture.

        A rate up to 1 is the probability of one copy; a higher rate is the expected number of
        copies. The random draw is determined by ``doc_id`` and ``seed``, so it is stable across task
        retries and identical for duplicate rows and for all rows with a null id. Cells not seen
        during fitting have rate 0. Existing ``rate`` and ``copies`` columns are replaced, and all
        other columns are preserved.
        """
        keyed_df = documents.select(
            F.struct("*").alias("row"), _cell_key(self.targets).alias("cell")
        )
        joined_df = join_dimension(keyed_df, self.cells.select("cell", "rate"), "cell")
        rate = F.coalesce("rate", F.lit(0.0))
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) / 2.0**53
        )
        copies = F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("bigint")
        passthrough_names = [
            name for name in documents.columns if name.lower() not in ("rate", "copies")
        ]
        passthrough_cols = [
            F.col("row")[name].alias(name) for name in passthrough_names
        ]
        return joined_df.select(
            *passthrough_cols, rate.alias("rate"), copies.alias("copies")
        )


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words as a proxy for tokens. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def keyword_topic(
    text: Column, topics: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the lowercased text, or ``general`` if none match."""

    def find_first_match(lowercase_text: Column) -> Column:
        cases = [
            F.when(
                reduce(lambda a, b: a | b, map(lowercase_text.contains, keywords)),
                topic,
            )
            for topic, keywords in topics.items()
        ]
        return F.coalesce(*cases, F.lit("general"))

    return F.transform(F.array(F.lower(text)), find_first_match)[0]


def fit_mixture(
    documents: DataFrame,
    targets: Sequence[Target],
    tokens: Column,
    budget: float | None = None,
    tolerance: float = 1e-3,
    max_sweeps: int = 25,
    min_share: float | None = None,
) -> Mixture:
    """Fit per-cell sampling rates by raking the documents' ``tokens`` to the ``targets``.

    The mixture has ``budget`` tokens in expectation, oversampling documents where necessary. Without
    a budget, it is the largest mixture that needs no oversampling. Null or negative token counts are
    treated as 0, and a cell with no tokens gets the rate implied by its dimension values. Duplicate
    rows are all counted, and empty input produces a mixture with no cells.

    A single rare value can shrink that largest mixture to almost nothing. If ``min_share`` is given
    instead of a budget, the mixture retains at least that fraction of the tokens eligible under the
    targets, still without oversampling: undersupplied cells are kept in full, and the rest are raked
    again to compensate. A warning is logged if a value is kept in full but still misses its share.
    The mixture exceeds ``min_share`` if every cell has enough tokens, ignoring the most undersupplied
    cells that together hold 0.1% of the tokens.

    Targets can conflict, for example when a source has only one language. Fitting then stops with a
    warning once the error plateaus or after ``max_sweeps``, and the last target takes precedence.
    """
    if not targets:
        raise ValueError("A mixture needs at least one target.")
    if min_share is not None and (budget is not None or not 0 < min_share <= 1):
        raise ValueError(
            "min_share must be above 0 and at most 1, and cannot go with a budget."
        )
    cells = documents.groupBy(_cell_key(targets).alias("cell"))
    cells = cells.agg(F.sum(F.greatest(tokens, F.lit(0))).alias("tokens"))
    for axis, target in enumerate(targets):
        cells = cells.where(target.weight(F.col("cell")[axis], F.lit(1)) > 0)
    cells = materialize(cells.withColumn("rate", F.lit(1.0)), "cells")
    marginals = [
        _target_marginal(cells, axis, target) for axis, target in enumerate(targets)
    ]
    cells, error = _rake_until_converged(cells, marginals, inf, tolerance, max_sweeps)

    raked_tokens, max_rate = cells.agg(
        F.sum(F.expr("rate * tokens")),
        F.max(F.when(F.col("tokens") > 0, F.col("rate"))),
    ).first()
    if min_share is not None and raked_tokens:
        p999_rate = F.percentile(
            "rate", 1 - _DEFAULT_MIN_SHARE, F.ceil("tokens").cast("bigint")
        )
        share = min(max(min_share, 1 / cells.agg(p999_rate).first()[0]), 1.0)
        cells = cells.withColumn("rate", F.col("rate") * share)
        if share * max_rate > 1:
            marginals = [
                _cap_marginal_to_supply(marginal, share * raked_tokens)
                for marginal in marginals
            ]
            cells, error = _rake_until_converged(
                cells, marginals, 1.0, tolerance, max_sweeps
            )
        rate = F.least(F.col("rate"), F.lit(1.0))
    elif budget is None:
        rate = F.least(F.col("rate") / (max_rate or 1.0), F.lit(1.0))
    else:
        rate = F.col("rate") * (budget / raked_tokens if raked_tokens else 1.0)
    if error > tolerance:
        log.warning("The target shares are met only to within %.1f%%", 100 * error)
    return Mixture(targets, cells.select("cell", "tokens", rate.alias("rate")), error)


def _cell_key(targets: Sequence[Target]) -> Column:
    """Build a join key from all dimension values. Wrapping them in an array makes it null-safe."""
    return F.array(*[target.dimension.cast("string") for target in targets])


def _dimension_value(axis: int) -> Column:
    return F.slice("cell", axis + 1, 1).alias("value")


def _target_marginal(cells: DataFrame, axis: int, target: Target) -> DataFrame:
    """Compute the target token count (``wanted``) per dimension ``value``, preserving the total."""
    totals = (
        cells.where("tokens > 0")
        .groupBy(_dimension_value(axis))
        .agg(F.sum("tokens").alias("tokens"))
    )
    weighted_df = totals.withColumn(
        "weight", target.weight(F.col("value")[0], F.col("tokens"))
    )
    tokens_per_weight = F.try_divide(F.sum("tokens"), F.sum("weight"))
    materialized_df, scale = materialize_with_metric(
        weighted_df, "margin", tokens_per_weight
    )
    return materialized_df.select(
        "value", "tokens", (F.col("weight") * (scale or 0.0)).alias("wanted")
    )


def _cap_marginal_to_supply(marginal: DataFrame, budget: float) -> DataFrame:
    """Scale a marginal to ``budget``, redistributing any value's token shortfall proportionally."""
    tokens = F.col("tokens")
    target_tokens = F.col("wanted")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = target_tokens * scale > tokens
        n_capped, capped_tokens, uncapped_target = marginal.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, tokens)),
            F.sum(F.when(~is_capped, target_tokens)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_target:
            break
        scale = (budget - float(capped_tokens or 0)) / uncapped_target
        prev_n_capped = n_capped
    if n_capped:
        log.warning(
            "Values that are kept whole and still miss their target shares: %d",
            n_capped,
        )
    return marginal.withColumn("wanted", F.least(target_tokens * scale, tokens))


def _rake_until_converged(
    cells: DataFrame,
    marginals: Sequence[DataFrame],
    cap: float,
    tolerance: float,
    max_sweeps: int,
) -> tuple[DataFrame, float]:
    """Rake to each marginal in turn until convergence; return the cells and the last sweep's error."""
    errors: list[float] = []
    for axis, marginal in islice(
        cycle(enumerate(marginals)), max_sweeps * len(marginals)
    ):
        cells, error = _rake_dimension(cells, axis, marginal, cap)
        errors.append(error)
        if _has_converged(errors, len(marginals), tolerance):
            break
    # A step undershoots when cells cross the cap, so the last target may need extra iterations.
    residual = error = max(errors[-len(marginals) :])
    while cap < inf and residual > max(tolerance, _ROUNDING_TOLERANCE):
        cells, residual = _rake_dimension(cells, len(marginals) - 1, marginals[-1], cap)
    return cells, error


def _rake_dimension(
    cells: DataFrame, axis: int, marginal: DataFrame, cap: float
) -> tuple[DataFrame, float]:
    """Rescale rates to match one dimension's marginal; return the cells and the largest correction.

    Effective rates are limited to ``cap``, so uncapped cells must absorb the entire correction.
    """
    cells = cells.select("cell", "tokens", "rate", _dimension_value(axis))
    rate = F.col("rate")
    tokens = F.col("tokens")
    target_tokens = F.sum("wanted")
    capped_tokens = F.sum(F.when(rate >= cap, tokens * cap).otherwise(0.0))
    uncapped_tokens = F.sum(F.when(rate < cap, tokens * rate).otherwise(0.0))
    # Neither ratio overshoots, and the second is exact unless a cell crosses the cap.
    scaling_factor = F.greatest(
        F.try_divide(target_tokens, F.sum(tokens * rate)),
        F.try_divide(target_tokens - capped_tokens, uncapped_tokens),
    )
    saturation_factor = F.greatest(
        F.try_divide(F.lit(cap + _ROUNDING_TOLERANCE), F.min(rate)), F.lit(1.0)
    )
    factors = (
        cells.where(tokens > 0)
        .unionByName(marginal.select("value", "wanted"), allowMissingColumns=True)
        .groupBy("value")
        .agg(
            F.when(target_tokens >= F.sum(tokens) * cap, saturation_factor)
            .otherwise(scaling_factor)
            .alias("factor"),
            F.abs(
                F.try_divide(target_tokens, capped_tokens + uncapped_tokens) - 1
            ).alias("correction"),
        )
    )
    raked_df = join_dimension(cells, factors, "value").withColumn(
        "rate", F.expr("rate * nvl(factor, 1D)")
    )
    materialized_df, error = materialize_with_metric(
        raked_df, "cells", F.max("correction")
    )
    return materialized_df, error or 0.0


def _has_converged(errors: list[float], sweep_size: int, tolerance: float) -> bool:
    """Return whether the last sweep's largest correction is within tolerance or has plateaued."""
    last = errors[-sweep_size:]
    previous = errors[-2 * sweep_size : -sweep_size]
    if len(last) == sweep_size and max(last) <= tolerance:
        return True
    return len(previous) == sweep_size and abs(
        max(previous) - max(last)
    ) <= tolerance * max(last)
