"""Corpus sampling to target proportions by iterative proportional fitting, or raking (Deming and Stephan, 1940).

Tokens are counted per cell, with one cell for each combination of the configured dimensions, such as source, language
and topic. Raking fits one factor per level of each dimension so that, with their product as a cell's sampling
probability, the expected token counts meet all marginal targets at once. Documents are then sampled independently,
without replacement. The corpus is scanned twice, plus once more if topics must be fitted. It is shuffled only if there
are too many cells to collect to the driver, in which case they are raked as a DataFrame and joined to the corpus.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    forall,
    greatest,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    transform,
    when,
    zeroifnull,
)

from shelflens.functions.draws import seeded_row_hash
from shelflens.llm.arrays import slice_by_bytes
from shelflens.llm.tables import (
    document_id,
    document_text,
    pack_rows,
    store,
    unpack_rows,
)
from shelflens.llm.topics import TopicModel, fit_topics, language_group
from shelflens.llm.words import TokenizedTexts
from shelflens.sizing import collect_if_small

log = logging.getLogger(__name__)

# Catch-all label for nulls and for values not listed in the configured weights.
OTHER_LEVEL = "(other)"
# Log a warning if a target is missed by more than this fraction of the mixture.
GAP_WARNING_THRESHOLD = 1e-3

_TOLERANCE, _MAX_SWEEPS = 1e-9, 1000
# Infeasible targets make the factors diverge, so they are clamped to stay within floating-point range.
_TINY, _HUGE = 1e-100, 1e100

Shares = Mapping[str, float]


@dataclass(frozen=True)
class MixtureRecipe:
    """Target composition and size of a mixture.

    ``targets`` maps each dimension to the weights of its values, compared as strings. Unlisted values fall under
    ``OTHER_LEVEL``, whose default weight is 0. If a dimension maps to None, each of its values, including null, is
    weighted by its token count to the power ``smoothing``. The token budget is ``token_share`` of the tokens with a
    positive weight in every dimension. A value with fewer tokens than its target is included in full, and the
    shortfall is redistributed to the others. Up to ``local_cells`` cells are raked on the driver; beyond that, the
    same algorithm runs in Spark.
    """

    targets: Mapping[str, Shares | None]
    token_share: float = 0.6
    smoothing: float = 0.5
    seed: int = 42
    local_cells: int = 200_000


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture.

    ``cells`` holds (cell, probability) for each non-empty cell. A cell has one value per dimension, with null for
    ``OTHER_LEVEL``. ``gap`` is the largest deviation from a marginal target, as a fraction of the mixture. It is near
    0 unless the targets conflict, for example when a source exists in only one language. ``topics`` is set if a topic
    model had to be fitted.
    """

    recipe: MixtureRecipe
    topics: TopicModel | None
    cells: DataFrame
    gap: float


def fit_mixture(docs: DataFrame, recipe: MixtureRecipe) -> Mixture:
    """Fit the sampling probabilities for ``recipe`` on all rows of ``docs``.

    A document's token count is its number of alphanumeric runs plus one end token. If ``topic`` is a dimension but
    not a column, ``fit_topics`` clusters the documents into topics 0 to 7. Duplicate rows are all counted. If the
    targets are infeasible, a warning is logged and the closest mixture that raking reaches is returned.
    """
    needs_topics = "topic" in recipe.targets and "topic" not in map(
        str.lower, docs.columns
    )
    topics = fit_topics(docs, seed=recipe.seed) if needs_topics else None
    token_sum = F.sum("n_tokens").cast("double").alias("tokens")
    cells, gap = _rake_cells(
        store(_assign_cells(docs, recipe, topics).groupBy("cell").agg(token_sum)),
        recipe,
    )
    if gap > GAP_WARNING_THRESHOLD:
        log.warning(
            "The targets contradict each other: one is missed by %.1f%% of the mixture.",
            100 * gap,
        )
    return Mixture(recipe, topics, cells, gap)


def _rake_cells(cells: DataFrame, recipe: MixtureRecipe) -> tuple[DataFrame, float]:
    level_cols = {
        f"level_{dim}": col("cell")[dim] for dim in range(len(recipe.targets))
    }
    table = collect_if_small(cells.withColumns(level_cols), recipe.local_cells)
    if table is None:
        return _rake_distributed(cells, recipe)

    table = table.sort_by([(name, "ascending") for name in level_cols])
    token_counts = table["tokens"].to_numpy()
    level_codes = []
    weights = []
    for name, shares in zip(level_cols, recipe.targets.values()):
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        level_codes.append(encoded.indices.to_numpy())
        if shares is None:
            weights.append(
                np.bincount(level_codes[-1], token_counts) ** recipe.smoothing
            )
        else:
            values = encoded.dictionary.fill_null(OTHER_LEVEL).to_pylist()
            weights.append(
                np.array([shares.get(value, 0.0) for value in values], float)
            )
    probabilities, gap = rake(
        np.array(level_codes), token_counts, weights, recipe.token_share
    )
    cell_probabilities = pa.table(
        {"cell": table["cell"].combine_chunks(), "probability": probabilities}
    )
    return broadcast(cells.sparkSession.createDataFrame(cell_probabilities)), gap


def rake(
    cells: np.ndarray,
    tokens: np.ndarray,
    weights: Sequence[np.ndarray],
    token_share: float,
    tolerance: float = _TOLERANCE,
    max_sweeps: int = _MAX_SWEEPS,
) -> tuple[np.ndarray, float]:
    """Return each cell's sampling probability and the residual gap. A sweep rescales every dimension to its targets."""
    factors = np.prod(
        [weight[codes] > 0 for codes, weight in zip(cells, weights)],
        axis=0,
        dtype=float,
    )
    tokens = tokens * factors
    budget = token_share * tokens.sum()
    if not budget:
        return np.zeros(len(tokens)), 0.0
    targets = [
        _allocate_budget(weight, np.bincount(codes, tokens, len(weight)), budget)
        for codes, weight in zip(cells, weights)
    ]
    # Saturate the cells of fully included levels up front; sweeps would only reach probability 1 asymptotically.
    for codes, target in zip(cells, targets):
        factors[
            (target >= np.bincount(codes, tokens, len(target)))[codes] & (tokens > 0)
        ] = _HUGE

    def expected_tokens(codes: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.bincount(codes, tokens * np.minimum(factors, 1), len(target))

    for _ in range(max_sweeps):
        for codes, target in zip(cells, targets):
            factors = np.minimum(
                factors
                * (target / np.maximum(expected_tokens(codes, target), _TINY))[codes],
                _HUGE,
            )
        gap = (
            max(
                np.abs(expected_tokens(codes, target) - target).max()
                for codes, target in zip(cells, targets)
            )
            / budget
        )
        if gap <= tolerance:
            break
    return np.minimum(factors, 1), float(gap)


def _allocate_budget(
    weights: np.ndarray, capacities: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each level at its capacity (water-filling)."""
    is_capped = (capacities == 0) | (weights == 0)
    while not is_capped.all():
        targets = np.where(
            is_capped,
            capacities,
            weights
            * (budget - capacities[is_capped].sum())
            / weights[~is_capped].sum(),
        )
        if (targets <= capacities).all():
            return targets
        is_capped |= targets > capacities
    return capacities


def _rake_distributed(
    cells: DataFrame, recipe: MixtureRecipe
) -> tuple[DataFrame, float]:
    """Distributed ``rake`` over (cell, tokens) rows, with one aggregation and one join per dimension and sweep."""
    target_weights = [
        _target_weight(col("cell")[dim], shares)
        for dim, shares in enumerate(recipe.targets.values())
    ]
    cells = cells.withColumn(
        "factor",
        forall(array(*target_weights), lambda weight: weight > 0).cast("double"),
    )
    probability = least("factor", lit(1.0)).alias("probability")
    expected_tokens = F.sum(col("tokens") * probability)
    budget = recipe.token_share * cells.agg(expected_tokens).first()[0]
    if not budget:
        return cells.select("cell", probability), 0.0

    def aggregate_by_level(df: DataFrame, dim: int, *agg_exprs: Column) -> DataFrame:
        return df.groupBy(col("cell")[dim].alias("level")).agg(*agg_exprs)

    def join_on_level(df: DataFrame, dim: int, levels: DataFrame) -> DataFrame:
        return df.join(levels, col("cell")[dim].eqNullSafe(col("level"))).drop("level")

    target_cols = [f"target_{dim}" for dim in range(len(target_weights))]
    for dim, shares in enumerate(recipe.targets.values()):
        weight = (
            F.sum("tokens") ** recipe.smoothing
            if shares is None
            else F.max(target_weights[dim])
        )
        levels = store(
            aggregate_by_level(
                cells, dim, weight.alias("weight"), expected_tokens.alias("supply")
            )
        )
        is_capped = (col("target") >= col("supply")) & (col("factor") > 0)
        joined = join_on_level(
            cells,
            dim,
            levels.withColumn("target", _allocate_budget_distributed(levels, budget)),
        )
        joined = joined.withColumn(
            "factor", when(is_capped, _HUGE).otherwise(col("factor"))
        )
        cells = store(
            joined.select(*cells.columns, col("target").alias(target_cols[dim]))
        )

    for _ in range(_MAX_SWEEPS):
        for dim, target_col in enumerate(target_cols):
            adjustments = aggregate_by_level(
                cells,
                dim,
                (F.max(target_col) / greatest(expected_tokens, lit(_TINY))).alias(
                    "step"
                ),
            )
            factor = least(col("factor") * col("step"), lit(_HUGE))
            cells = store(
                join_on_level(cells, dim, adjustments)
                .withColumn("factor", factor)
                .drop("step")
            )
        residuals = [
            aggregate_by_level(
                cells, i, F.abs(expected_tokens - F.max(target_col)).alias("miss")
            )
            for i, target_col in enumerate(target_cols)
        ]
        gap = reduce(DataFrame.union, residuals).agg(F.max("miss")).first()[0] / budget
        if gap <= _TOLERANCE:
            break
    return cells.select("cell", probability), gap


def _target_weight(level: Column, shares: Shares | None) -> Column:
    if shares is None:
        return lit(1.0)
    weights = {OTHER_LEVEL: 0.0} | {
        value: float(weight) for value, weight in shares.items()
    }
    return map_from_arrays(lit(list(weights)), lit(list(weights.values())))[
        coalesce(level, lit(OTHER_LEVEL))
    ]


def _allocate_budget_distributed(levels: DataFrame, budget: float) -> Column:
    """Distributed ``_allocate_budget`` over (weight, supply) rows.

    The rate, in tokens per unit of weight, is raised until no further level reaches its capacity.
    """
    weight = col("weight")
    capacity = col("supply")
    rate = 0.0
    while True:
        is_capped = capacity <= weight * rate
        capped_tokens, uncapped_weight = levels.agg(
            zeroifnull(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return capacity
        if (budget - capped_tokens) / uncapped_weight <= rate:
            return least(capacity, weight * rate)
        rate = (budget - capped_tokens) / uncapped_weight


def with_sampling_columns(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``levels`` (a map keyed by dimension), ``n_tokens``, ``probability`` and ``selected`` to ``docs``.

    The random draw depends only on the seed and ``doc_id``, so it is deterministic across task retries and identical
    for rows with the same id. Cells that were empty at fit time have probability 0. A null text counts as one token,
    and null values fall under ``OTHER_LEVEL``. Other columns pass through, and empty input returns no rows.
    """
    return unpack_rows(
        _compute_selection(docs, mixture),
        "levels",
        "n_tokens",
        "probability",
        "selected",
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the rows of ``docs`` that ``with_sampling_columns`` marks as selected, unchanged."""
    return unpack_rows(_compute_selection(docs, mixture).filter("selected"))


def _compute_selection(docs: DataFrame, mixture: Mixture) -> DataFrame:
    rows = _assign_cells(docs, mixture.recipe, mixture.topics)
    labels = transform("cell", lambda value: coalesce(value, lit(OTHER_LEVEL)))
    uniform = (
        shiftrightunsigned(seeded_row_hash(mixture.recipe.seed, "mixing", "doc_id"), 11)
        / 2.0**53
    )
    probability = coalesce("probability", lit(0.0))
    return rows.join(mixture.cells, "cell", "left").withColumns(
        {
            "levels": map_from_arrays(lit(list(mixture.recipe.targets)), labels),
            "probability": probability,
            "selected": uniform < probability,
        }
    )


def _assign_cells(
    docs: DataFrame, recipe: MixtureRecipe, topics: TopicModel | None
) -> DataFrame:
    """Pack ``docs`` with ``pack_rows`` and add each row's ``n_tokens`` and ``cell``."""

    @arrow_udf("n_tokens BIGINT, topic BIGINT")
    def profile_texts(texts: pa.Array, language_groups: pa.Array) -> pa.Array:
        n_tokens, topic_ids = np.zeros((2, len(texts)), np.int64)
        for row_slice in slice_by_bytes(texts):
            words = TokenizedTexts.alphanumeric(texts[row_slice])
            n_tokens[row_slice] = words.counts + 1
            topic_ids[row_slice] = (
                topics.assign(words, language_groups[row_slice].to_numpy())
                if topics
                else 0
            )
        return pa.StructArray.from_arrays([n_tokens, topic_ids], ["n_tokens", "topic"])

    rows = pack_rows(
        docs,
        doc_id=document_id(),
        profile=profile_texts(document_text(), language_group(docs)),
    )
    levels = [
        _to_level(
            col("profile" if topics and name == "topic" else "row")[name].cast(
                "string"
            ),
            shares,
        )
        for name, shares in recipe.targets.items()
    ]
    return rows.select(
        "row", "doc_id", "profile.n_tokens", array(*levels).alias("cell")
    )


def _to_level(value: Column, shares: Shares | None) -> Column:
    if shares is None:
        return value
    return when(
        array_contains(
            lit(sorted(set(shares) - {OTHER_LEVEL})).cast("array<string>"), value
        ),
        value,
    )
