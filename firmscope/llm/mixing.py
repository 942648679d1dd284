"""Data mixing by iterative proportional fitting (raking), using DataFrame functions only.

Token counts are aggregated per cell, such as one combination of source, language and topic. Raking
then rescales the cell weights to each marginal's targets in turn until all targets are met. A
cell's weight, capped at 1, is the sampling probability of each of its documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    first,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from firmscope.frames import broadcast_if_small
from firmscope.llm.columns import (
    document_key,
    text_or_empty,
    deterministic_uniform,
    words,
)
from firmscope.sources.scratch import Workspace, materialized, workspace

# Key phrases used to infer a text's topic when the corpus has no topic labels.
TOPIC_PHRASES = {
    "legal": ("License", "Licensed under", "Copyright", "All rights reserved"),
    "technical": ("://", " = ", "();", "</"),
}

_SWEEPS_PER_CHECK = 5
# Up to this many cells, raking in a single task is faster than joins and gives the same weights.
_CELLS_IN_ONE_TASK = 50_000
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Marginal:
    """Target token distribution over the values of one string column.

    `weights` gives the relative weight of each value. If omitted, a value's weight is its token
    count raised to `exponent`: 1 preserves the corpus distribution and 0 makes it uniform.

    Without `weights`, every value, including null, has its own target. With `weights`, null and
    unlisted values are raked as one default bucket, whose weight is given under the key None.
    """

    column: str
    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5


def phrase_topic(
    text: Column, phrases: Mapping[str, Sequence[str]] = TOPIC_PHRASES
) -> Column:
    """Return the first topic with a phrase that occurs in the text, or `general` if none does."""
    matches = (
        when(text.contains(term), topic)
        for topic, terms in phrases.items()
        for term in terms
    )
    return coalesce(*matches, lit("general"))


def mix_to_targets(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    fraction: float = 0.5,
    tokens: Column | None = None,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Sample `fraction` of the tokens so that every marginal matches its targets in expectation.

    `tokens` is the document size and defaults to the word count. Returns one row per document with
    `doc`, `doc_id`, a `strata` struct of the marginal columns, `n_tokens`, `probability` and
    `selected`. The random draw depends only on the document and `seed`.

    Sampling is without replacement: a value with too few tokens is included in full, and the
    shortfall is redistributed to the other values. Raking stops once every target is met within the
    relative `tolerance`. With conflicting targets, it stops after `max_sweeps` and fits the last
    marginal most closely.

    A null or empty text has no tokens. It is sampled with its cell's probability, which is 0 if the
    whole cell has no tokens. Long texts are counted and sampled without truncation. Ids may be
    null, and duplicate rows are sampled together. Other columns are not read, and empty input
    returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction to draw lies in [0, 1], not at {fraction}")
    tokens = (
        size(words(text_or_empty())) if tokens is None else coalesce(tokens, lit(0))
    )
    strata = struct(*(col(m.column).cast("string").alias(m.column) for m in marginals))
    doc_sizes = docs.select(
        document_key(), strata.alias("strata"), tokens.cast("long").alias("n_tokens")
    )

    with workspace(docs.sparkSession, "mixing") as work:
        doc_sizes, total_tokens = work.measured(
            doc_sizes, coalesce(F.sum("n_tokens"), lit(0))
        )
        cells = doc_sizes.groupBy("strata").agg(F.sum("n_tokens").alias("tokens"))
        cells = cells.withColumn("levels", array(*map(_level, marginals)))
        cells, count = work.counted(cells.filter(col("tokens") > 0))
        cells = _with_targets(cells, count, marginals, fraction * total_tokens, work)
        cell_weights = _rake_weights(
            cells, count, len(marginals), tolerance, max_sweeps, work
        )
        probability = least(coalesce("weight", lit(0.0)), lit(1.0))
        return materialized(
            doc_sizes.join(
                broadcast_if_small(cell_weights, count), "strata", "left"
            ).select(
                "doc",
                "doc.doc_id",
                "strata",
                "n_tokens",
                probability.alias("probability"),
                (deterministic_uniform(lit(seed), "doc") < probability).alias(
                    "selected"
                ),
            )
        )


def _level(marginal: Marginal) -> Column:
    """Return a cell's value for the marginal, or null if it falls into the default bucket."""
    value = col("strata")[marginal.column]
    return (
        value
        if marginal.weights is None
        else when(value.isin(list(marginal.weights)), value)
    )


def _level_weight(marginal: Marginal) -> Column:
    """Return a `level`'s explicit weight, or derive one from its `available` token count."""
    if marginal.weights is None:
        return F.pow("available", float(marginal.exponent))
    weights = {
        name: float(weight)
        for name, weight in marginal.weights.items()
        if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(weights)).cast("array<string>"),
        lit(list(weights.values())).cast("array<double>"),
    )
    return coalesce(weight_map[col("level")], lit(float(marginal.weights.get(None, 0))))


def _join_by_level(
    cells: DataFrame, count: int, axis: int, level_stats: DataFrame
) -> DataFrame:
    """Join the `count` cells to `level_stats` on their `level` in one marginal (null-safe)."""
    join_condition = get("levels", axis).eqNullSafe(col("level"))
    return cells.join(broadcast_if_small(level_stats, count), join_condition).drop(
        "level"
    )


def _with_targets(
    cells: DataFrame,
    count: int,
    marginals: Sequence[Marginal],
    budget: float,
    work: Workspace,
) -> DataFrame:
    """Add the token `targets` of each cell's levels and an initial `weight`."""
    level_weights = (
        when(col("axis") == axis, _level_weight(m)) for axis, m in enumerate(marginals)
    )
    levels = work.store(
        cells.select(posexplode("levels").alias("axis", "level"), "tokens")
        .groupBy("axis", "level")
        .agg(F.sum("tokens").alias("available"))
        .withColumn("claim", greatest(*level_weights, lit(0.0)))
    )
    cells = cells.withColumns(
        {"targets": array().cast("array<double>"), "weight": lit(1.0)}
    )
    # Start fully sampled levels at the maximum weight, since raking would converge slowly for them.
    is_saturated = col("target") >= col("available")
    column_updates = {
        "targets": array_append("targets", col("target")),
        "weight": when(is_saturated, _MAX_WEIGHT).otherwise(col("weight")),
    }
    for axis in range(len(marginals)):
        targets = _allocate_budget(budget, levels.filter(col("axis") == axis))
        cells = _join_by_level(cells, count, axis, targets)
        cells = cells.withColumns(column_updates).drop("target", "available")
    return work.store(cells)


def _allocate_budget(budget: float, levels: DataFrame) -> DataFrame:
    """Allocate the budget in proportion to level weights (`claim`), capped at available tokens.

    Each pass redistributes the remaining budget among unsaturated levels until no more saturate.
    """
    available = col("available")
    weight = col("claim")
    scale = 0.0
    while True:
        is_saturated = weight * scale >= available
        saturated_tokens, unsaturated_tokens, unsaturated_weight = (
            levels.filter(weight > 0)
            .agg(
                coalesce(F.sum(when(is_saturated, available)), lit(0)),
                coalesce(F.sum(when(~is_saturated, available)), lit(0)),
                F.sum(when(~is_saturated, weight)),
            )
            .first()
        )
        if not unsaturated_tokens or saturated_tokens + unsaturated_tokens <= budget:
            target = when(weight > 0, available).otherwise(0.0)
            break
        if (budget - saturated_tokens) / unsaturated_weight <= scale:
            target = least(weight * scale, available)
            break
        scale = (budget - saturated_tokens) / unsaturated_weight
    return levels.select("level", "available", target.alias("target"))


def _rake_weights(
    cells: DataFrame,
    count: int,
    num_axes: int,
    tolerance: float,
    max_sweeps: int,
    work: Workspace,
) -> DataFrame:
    """Rake the `count` cells to their targets and return each cell's `strata` and `weight`."""
    expected_tokens = F.sum(col("tokens") * least("weight", lit(1.0)))

    def scale_factor(target: Column, level_total: Column) -> Column:
        return coalesce(try_divide(target, level_total), lit(1.0))

    def rescale_weights(cells: DataFrame, axis: int, level_total: Column) -> DataFrame:
        weight = col("weight") * scale_factor(get("targets", axis), level_total)
        return cells.withColumn("weight", least(weight, lit(_MAX_WEIGHT)))

    for _ in range(0, max_sweeps, _SWEEPS_PER_CHECK):
        sweep_axes = list(range(num_axes)) * _SWEEPS_PER_CHECK
        if count <= _CELLS_IN_ONE_TASK:
            cells = cells.coalesce(1)
            for axis in sweep_axes:
                level_window = Window.partitionBy(get("levels", axis))
                cells = rescale_weights(cells, axis, expected_tokens.over(level_window))
            cells = work.store(cells)
        else:
            for axis in sweep_axes:
                totals = cells.groupBy(get("levels", axis).alias("level")).agg(
                    expected_tokens.alias("drawn")
                )
                cells = _join_by_level(cells, count, axis, totals)
                cells = work.store(
                    rescale_weights(cells, axis, col("drawn")).drop("drawn")
                )
        relative_error = F.abs(
            scale_factor(first(get("targets", col("axis"))), expected_tokens) - 1
        )
        cell_levels = cells.select("*", posexplode("levels").alias("axis", "level"))
        errors = cell_levels.groupBy("axis", "level").agg(relative_error.alias("miss"))
        if (errors.agg(F.max("miss")).first()[0] or 0) <= tolerance:
            break
    return cells.select("strata", "weight")
