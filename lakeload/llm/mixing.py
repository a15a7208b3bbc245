"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

A source with a sampling rate of 1.4 contributes every document once, plus a second copy with probability 0.4.
Independent Bernoulli draws would only meet the target in expectation. The cube method instead runs a random walk
on the inclusion probabilities, preserving the source's expected word and document counts, until at most two
remain fractional. This flight phase runs in blocks of bounded size. Undecided units are merged into new blocks
and sampled again, so a source of any size ends with a single landing phase over at most two units.
"""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import quoted
from lakeload.llm.corpus import with_join_hint, text_or_empty, word_count
from lakeload.operators.joins import lookup_join
from lakeload.operators.ranking import number_rows
from lakeload.operators.upsert import union_by_name
from lakeload.runtime import stage_as_parquet

# Weights keyed by source name, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

BLOCK_DOCUMENTS = 4_096
LEADING_STEPS = 64

_TOLERANCE = 1e-9
_LEAST_FREEDOM = 1e-6


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A total of `budget` times the corpus word count is allocated to sources by `weights`; sources missing from a
    mapping get zero weight. Targets are capped at `max_repeats` times the source size, and the excess is
    redistributed. The result has `doc_id`, `source`, `size` (words), `source_size`, `target`, `copies`, a `unit`
    key and `rows`. A source's sampled word count differs from its target by at most half its largest unit.

    Rows with the same id, source and text form one sampling unit of `rows` rows, each included `copies` times.
    Null sources and ids are treated as regular values. Null or empty text has size 0 and is sampled at its
    source's rate; sources with no words are not sampled. Ties in size are broken by hash, so the plan depends on
    `seed` but not on row order or partitioning. Other columns are ignored, and an empty corpus returns
    no rows.
    """
    doc_sizes = docs.select(
        _sampling_unit_key().alias("unit"),
        "doc_id",
        "source",
        word_count(text_or_empty()).alias("size"),
    )
    units = stage_as_parquet(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows")),
        "mix-units",
    )
    targets = stage_as_parquet(
        source_targets(units, weights, budget, max_repeats), "mix-targets"
    )

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    n_blocks = F.ceil(F.col("units") / block_documents)
    undecided = lookup_join(units, targets, ["source"], measured=True).select(
        *units.columns,
        "source_size",
        "target",
        F.floor(sampling_rate).alias("copies"),
        (sampling_rate - F.floor(sampling_rate)).alias("chance"),
        n_blocks.alias("blocks"),
        F.pmod(F.xxhash64(F.lit(seed), "unit"), n_blocks).alias("block"),
    )
    decided = []
    fan_in = max(block_documents // 2, 2)
    while not decided or not undecided.isEmpty():
        sampled = stage_as_parquet(
            _sample_blocks(undecided, seed, level=len(decided)), "mix-flight"
        )
        decided.append(sampled.filter("chance IN (0, 1)"))
        merged_blocks = {
            "block": F.expr(f"block div {fan_in}"),
            "blocks": F.ceil(F.col("blocks") / fan_in),
        }
        undecided = sampled.filter("chance NOT IN (0, 1)").withColumns(merged_blocks)
    copies = (F.col("copies") + F.col("chance")).cast("int")
    return (
        union_by_name(*decided)
        .withColumn("copies", copies)
        .drop("chance", "block", "blocks")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, with each row of `docs` repeated unchanged as many times as `plan_mix` specifies."""
    plan = (
        plan_mix(docs, weights, budget, max_repeats, seed)
        .filter("copies > 0")
        .select("unit", "copies")
    )
    keyed_rows = docs.select(
        _sampling_unit_key().alias("unit"),
        F.struct(*map(quoted, docs.columns)).alias("row"),
    )
    selected_rows = keyed_rows.join(with_join_hint(plan, row_bytes=20), "unit")
    return selected_rows.select(F.inline(F.array_repeat("row", F.col("copies"))))


def source_targets(
    units: DataFrame, weights: Weights, budget: float, max_repeats: int
) -> DataFrame:
    """Return each `source` with its number of `units`, and its `source_size` and `target` in words.

    Targets are allocated by water-filling: each is the source's weight times a common scale factor, up to its
    cap. Each iteration finds the capped sources and increases the scale factor to redistribute their excess.
    """
    sources = units.groupBy("source").agg(
        F.count("*").alias("units"),
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
    )
    sources = stage_as_parquet(
        _with_weights(stage_as_parquet(sources, "mix-sources"), weights), "mix-weights"
    )
    cap = (F.col("source_size") * max_repeats).cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= scale * F.col("weight")
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-15):
            return sources.withColumn(
                "target", F.least(cap, scale * F.col("weight"))
            ).drop("weight")
        scale = next_scale


def run_flight_phase(
    probs: np.ndarray,
    constraints: np.ndarray,
    rng: np.random.Generator,
    leading_steps: int = LEADING_STEPS,
) -> np.ndarray:
    """Randomly round all but at most two inclusion probabilities to 0 or 1, preserving `probs @ constraints`.

    `constraints` has two columns, with the largest units first. Offsetting a large unit takes many small ones, so
    the first `leading_steps` steps update the first undecided unit against all others, keeping large units out of
    the landing phase. Later steps update all triples at once, each along the null space of its three rows.
    """
    probs = _snap_to_bounds(probs)
    while len(undecided := _undecided_indices(probs)) > 2:
        leading_steps -= 1
        if (
            leading_steps >= 0
            and (
                direction := _project_first_unit(
                    probs[undecided], constraints[undecided]
                )
            ).any()
        ):
            groups = undecided[None]
            directions = direction[None]
        else:
            groups = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
            directions = _null_directions(
                constraints[groups, 0], constraints[groups, 1]
            )
        probs[groups] = _take_random_step(probs[groups], directions, rng)
    return probs


def run_landing_phase(probs: np.ndarray, constraints: np.ndarray) -> np.ndarray:
    """Round the few remaining probabilities to 0 or 1, minimising error in the first constraint, then the second."""
    undecided = _undecided_indices(probs)
    outcomes = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    errors = np.abs((outcomes - probs[undecided]) @ constraints[undecided])
    rounded = probs.copy()
    rounded[undecided] = outcomes[np.lexsort(errors.T[::-1])[0]]
    return rounded


def _sample_blocks(units: DataFrame, seed: int, level: int) -> DataFrame:
    """Run the flight phase on each block, sorted by size, then the landing phase if its source has one block left."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("unit", "ascending")])
        rng = np.random.default_rng([seed % 2**64, level, *block["unit"][0].as_py()])
        sizes, row_counts, probs = (
            block[name].to_numpy().astype(np.float64)
            for name in ("size", "rows", "chance")
        )
        constraints = np.column_stack([sizes * row_counts, row_counts])
        probs = run_flight_phase(probs, constraints, rng)
        if block["blocks"][0].as_py() == 1:
            probs = run_landing_phase(probs, constraints)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    return units.groupBy("source", "block").applyInArrow(
        sample_block, units.schema.toNullable()
    )


def _project_first_unit(probs: np.ndarray, constraints: np.ndarray) -> np.ndarray:
    """Project the first unit's basis vector onto the null space, returning zeros if that unit is fully constrained.

    The projection is weighted so that probabilities closer to 0 or 1 change less.
    """
    stddev = np.sqrt(probs * (1 - probs))
    basis_vector = np.eye(1, len(probs))[0]
    scaled = stddev[:, None] * constraints
    residual = basis_vector - scaled @ np.linalg.lstsq(scaled, basis_vector)[0]
    return stddev * residual * (residual[0] > _LEAST_FREEDOM)


def _null_directions(word_counts: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
    """Return a direction orthogonal to both constraints for each triple, even if the constraints are parallel."""
    direction = np.cross(word_counts, row_counts)
    is_parallel = ~direction.any(axis=1)
    direction[is_parallel] = np.cross(row_counts[is_parallel], [0.0, 0.0, 1.0])
    return direction / np.abs(direction).max(axis=1, keepdims=True)


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Step each group until a probability reaches 0 or 1, drawing the sign so that expectations are preserved."""
    forward = _max_step_size(probs, directions)
    backward = _max_step_size(probs, -directions)
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    return _snap_to_bounds(probs + steps[:, None] * directions)


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step each group can take along its direction without leaving the unit cube."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _snap_to_bounds(probs: np.ndarray) -> np.ndarray:
    return np.where(
        np.abs(probs - np.rint(probs)) < _TOLERANCE, np.abs(np.rint(probs)), probs
    )


def _sampling_unit_key() -> Column:
    """Return a 16-byte hash key derived from the document id, source and text."""
    key_json = F.to_json(
        F.struct("doc_id", "source", F.xxhash64(text_or_empty()).alias("text"))
    )
    return F.unhex(F.md5(key_json))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below zero")
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    numbered = number_rows(
        sources.withColumn("corpus", F.lit(0)),
        ["corpus"],
        [F.asc_nulls_last("source")],
        "place",
    )
    weight = F.lit([float(value) for value in values])[
        ((F.col("place") - 1) % len(values)).cast("int")
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))
