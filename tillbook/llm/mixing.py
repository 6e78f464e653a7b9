"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are counted per *cell*, a combination of one level from each margin. Iterative proportional fitting
(raking; Deming and Stephan, 1940) rescales the cells one margin at a time until every level meets its target.
A cell's weight, capped at 1, is the sampling probability of each of its documents.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.llm.corpus import (
    WORD_PATTERN,
    with_column_computed_once,
    scratch_workspace,
)
from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.reshape import project
from tillbook.storage.scratch import ScratchFolder, materialize

# Lowercase keywords for each topic, for corpora that have no topic column.
TOPIC_PHRASES = {
    "legal": ("license", "copyright", "all rights reserved", "terms of service"),
    "technical": ("password", "token", "api_key", "software", "source code"),
    "science": ("hypothesis", "theorem", "experiment"),
    "commerce": ("add to cart", "free shipping", "discount"),
}

# Prevents weights from overflowing when targets conflict.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class Margin:
    """A column to stratify by, and the target share of sampled tokens for each of its levels.

    ``shares`` need not sum to 1. Unlisted levels are not sampled, and levels absent from the corpus are
    ignored. If it is omitted, a level's share is its token count raised to the power ``temperature``:
    1 preserves the corpus distribution and 0 targets a uniform one. Levels are compared as strings, and null
    is its own level.
    """

    column: ColumnOrName
    shares: Mapping[str | None, float] | None = None
    temperature: float = 0.7


def classify_topic(
    text: ColumnOrName, phrases: Mapping[str, Sequence[str]] = TOPIC_PHRASES
) -> Column:
    """Return the first topic with a phrase that occurs in the text, or ``general`` if none match."""

    def match_topic(lowercased: Column) -> Column:
        matches = [
            F.when(lowercased.contains(phrase), topic)
            for topic in phrases
            for phrase in phrases[topic]
        ]
        return F.coalesce(*matches, F.lit("general"))

    return F.transform(F.array(F.lower(text)), match_topic)[0]


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    keep_share: float = 0.5,
    seed: int = 0,
    tolerance: float = 1e-4,
    max_iterations: int = 1000,
    local_cells: int = 1_000_000,
) -> DataFrame:
    """Sample about ``keep_share`` of the tokens (words), adding ``n_tokens`` and ``probability`` columns.

    Documents are sampled without replacement: a level with too few tokens for its target is kept in full,
    and its shortfall is redistributed to the other levels. If the margins' targets conflict, fitting stops
    after ``max_iterations`` with a warning, and the last margin is matched most closely.

    Sampling uses a hash of the seed, id and text, so it is deterministic across reruns and retries, and
    duplicate rows are kept or dropped together. Null and empty texts have no tokens and are sampled at their
    cell's rate; a level with no tokens is not sampled. Other columns are preserved, except that existing
    ``n_tokens`` and ``probability`` columns are overwritten. Empty input returns empty output. Up to
    ``local_cells`` cells are fitted in memory; larger tables use distributed joins, with the same results.
    """
    if not margins or not 0 < keep_share <= 1:
        raise ValueError(
            "Mixing needs a margin, and a keep_share above 0 and at most 1"
        )
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    levels = [
        as_column(margin.column).cast("string").alias(f"level{i}")
        for i, margin in enumerate(margins)
    ]
    rows = project(
        docs,
        row=F.struct("*"),
        levels=F.struct(*levels),
        tokens=F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"),
        draw=F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 11)
        / 2.0**53,
    )
    rows = with_column_computed_once(rows, "cell", F.col("levels"))
    with scratch_workspace(docs.sparkSession) as scratch:
        cells = scratch.store(aggregate(rows, ["cell"], tokens=F.sum("tokens")))
        totals = collect_metrics(cells, cells=F.count("*"), tokens=F.sum("tokens"))
        budget, cell_targets = keep_share * (totals.tokens or 0), cells.select(
            "cell", "cell.*", "tokens"
        )
        for i, margin in enumerate(margins):
            targets = _compute_token_targets(cells, i, margin, budget, scratch)
            cell_targets = cell_targets.join(
                targets, F.col(f"level{i}").eqNullSafe(F.col("level"))
            ).drop("level")
        if totals.cells <= local_cells:
            probabilities, max_error = _rake_in_memory(
                cell_targets, len(margins), tolerance, max_iterations
            )
        else:
            probabilities, max_error = _rake_distributed(
                cell_targets, len(margins), tolerance, max_iterations, scratch
            )
        probabilities = materialize(probabilities)
    if max_error > tolerance:
        warnings.warn(
            f"The targets cannot all be met; a level is off by {max_error:.2%}",
            stacklevel=2,
        )
    sampled = rows.join(probabilities, "cell").filter("draw < probability")
    output_row = (
        F.col("row")
        .withField("n_tokens", F.col("tokens"))
        .withField("probability", F.col("probability"))
    )
    return project(sampled, row=output_row).select("row.*")


def _compute_token_targets(
    cells: DataFrame, index: int, margin: Margin, budget: float, scratch: ScratchFolder
) -> DataFrame:
    """Return the token target for each level of margin ``index``: its budget share, capped at its token count."""
    if margin.shares is None:
        share = F.when(
            F.col("tokens") > 0, F.pow("tokens", margin.temperature)
        ).otherwise(0.0)
    else:
        if any(share < 0 for share in margin.shares.values()):
            raise ValueError("A share cannot be negative")
        share_exprs = [
            F.when(F.col("level").eqNullSafe(name), share)
            for name, share in margin.shares.items()
        ]
        share = F.coalesce(*share_exprs, F.lit(0.0))
    levels = aggregate(
        cells, [F.col(f"cell.level{index}").alias("level")], tokens=F.sum("tokens")
    )
    levels = scratch.store(levels.withColumn("share", share))
    # Water-filling: raise the tokens per unit of share until the unsaturated levels use the remaining budget.
    rate = 0.0
    while True:
        is_saturated = F.col("tokens") <= rate * F.col("share")
        totals = collect_metrics(
            levels,
            taken=F.sum(F.when(is_saturated, F.col("tokens"))),
            open=F.sum(F.when(~is_saturated, F.col("share"))),
        )
        if not totals.open or (
            next_rate := (budget - (totals.taken or 0)) / totals.open
        ) <= rate * (1 + 1e-12):
            return levels.select(
                "level",
                F.least("tokens", rate * F.col("share")).alias(f"target{index}"),
            )
        rate = next_rate


def _rake_in_memory(
    cell_targets: DataFrame, n_margins: int, tolerance: float, max_iterations: int
) -> tuple[DataFrame, float]:
    """Return the ``probability`` of each ``cell`` and the maximum relative error in the last iteration."""
    table = cell_targets.toArrow()
    tokens = table["tokens"].to_numpy()
    weight = np.ones(len(table))
    max_error = 0.0
    levels = [
        table[f"level{i}"].combine_chunks().dictionary_encode("encode").indices
        for i in range(n_margins)
    ]
    for _ in range(max_iterations):
        max_error = 0.0
        for i, level in enumerate(np.asarray(codes) for codes in levels):
            expected_tokens = np.bincount(level, tokens * np.minimum(weight, 1))[level]
            ratio = np.divide(
                table[f"target{i}"].to_numpy(),
                expected_tokens,
                out=np.zeros(len(table)),
                where=expected_tokens > 0,
            )
            weight = np.minimum(weight * ratio, _MAX_WEIGHT)
            max_error = max(
                max_error, np.abs(ratio[expected_tokens > 0] - 1).max(initial=0)
            )
        if max_error <= tolerance:
            break
    probabilities = pa.table(
        {"cell": table["cell"], "probability": np.minimum(weight, 1)}
    )
    return cell_targets.sparkSession.createDataFrame(probabilities), max_error


def _rake_distributed(
    cell_targets: DataFrame,
    n_margins: int,
    tolerance: float,
    max_iterations: int,
    scratch: ScratchFolder,
) -> tuple[DataFrame, float]:
    """Run the same fit as ``_rake_in_memory`` on a cell table too large to collect to the driver."""
    cells = cell_targets.withColumn("weight", F.lit(1.0))
    max_error = 0.0
    probability = F.least("weight", F.lit(1.0))
    for _ in range(max_iterations):
        max_error = 0.0
        for i in range(n_margins):
            cells = scratch.store(cells)
            level = F.col(f"level{i}")
            ratio = F.try_divide(
                F.max(f"target{i}"), F.sum(F.col("tokens") * probability)
            )
            ratios = scratch.store(
                aggregate(cells, [level.alias("level")], ratio=ratio)
            )
            weight = F.least(
                F.col("weight") * F.coalesce("ratio", F.lit(0.0)), F.lit(_MAX_WEIGHT)
            )
            cells = cells.join(ratios, level.eqNullSafe(F.col("level")))
            cells = cells.withColumn("weight", weight).drop("level", "ratio")
            max_error = max(
                max_error,
                collect_metrics(ratios, gap=F.max(F.abs(F.col("ratio") - 1))).gap
                or 0.0,
            )
        if max_error <= tolerance:
            break
    return project(cells, cell="cell", probability=probability), max_error
