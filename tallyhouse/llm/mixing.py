"""Resample sources to target weights by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates that meet each source's target word count, entropy balancing picks those closest in relative
entropy to sampling every document once. The rates are ``min(max_copies, exp(tilt * size))``, where ``tilt`` is the
source's variable in the convex dual. Rates for long documents therefore deviate most from one, which minimizes the
number of documents dropped or duplicated.

Newton's method runs on a histogram of document counts by source and size, so large sources do not cause skew. Tilts
stay in a DataFrame, so the number of sources is unbounded. Rounding sorts only ids and sizes and produces two cutoffs
per source that determine each document's copy count, so the text column is never shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_arrays,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.text import text_hash, words
from tallyhouse.operators.frames import summarise, union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ordered import scan, sum_before, with_row_number
from tallyhouse.operators.ranking import keep_first_by_key
from tallyhouse.storage.scratch import materialize_table

# Maps a source's name and 1-based position (code point order, nulls last) to its weight.
type Weights = Callable[[Column, Column], Column]

TOLERANCE = 1e-4
MAX_ITERATIONS = 200


def cycling_weights(weights: Sequence[float]) -> Weights:
    """Assign weights to sources in round-robin order."""
    weight_values = [float(weight) for weight in weights]
    return lambda source, position: get(
        lit(weight_values), ((position - 1) % len(weight_values)).cast("int")
    )


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default_weight`` for unlisted and null sources."""

    def get_weight(source: Column, position: Column) -> Column:
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(weight) for weight in weights.values()])
        )
        return coalesce(try_element_at(weight_map, source), lit(default_weight))

    return get_weight


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan: doc_id, source, size, source_size, target, rate and copies for each row of ``docs``.

    A budget of ``share`` times the corpus word count is allocated to sources by weight. Each source's ``target`` is
    capped at ``max_copies`` times its size, and the excess is redistributed to the other sources. Sources with zero
    weight or no words get no copies. ``copies`` is the rate rounded up or down so that each source is within half a
    document of its target (half a short document, if it has enough of them). The result is deterministic for the
    same rows and ``seed``, regardless of partitioning.

    Null and empty texts have size 0 and therefore a rate of one. Long texts are counted and sampled in full. A null
    source is treated as its own source. Every row counts as a document even if its id is null or duplicated, so
    identical rows may get different copy counts. Extra columns are ignored, and empty input returns an empty result.
    """
    plan = _build_plan(docs, weights, share, max_copies, seed)
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, leaving all columns unchanged."""
    plan = _build_plan(docs, weights, share, max_copies, seed, struct("*").alias("row"))
    return plan.select(inline(array_repeat("row", col("copies").cast("int"))))


def _build_plan(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_copies: int,
    seed: int,
    *extra_columns: Column,
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise ValueError(
            "the share cannot be negative, and at least one copy must be allowed"
        )
    size = F.size(words("text")).cast("bigint").alias("size")
    row_id = monotonically_increasing_id().alias("serial")
    sized_docs = materialize_table(
        docs.select("doc_id", "source", size, text_hash(), row_id, *extra_columns)
    )
    histogram = materialize_table(
        summarise(
            sized_docs, ["source", "size"], documents=count("*"), words=F.sum("size")
        )
    )
    sources = summarise(
        histogram, ["source"], source_size=F.sum("words"), documents=F.sum("documents")
    )
    tilts = _solve_tilts(
        histogram, _allocate_targets(sources, weights, share, max_copies), max_copies
    )
    return _round_rates(sized_docs, tilts, max_copies, seed)


def _allocate_targets(
    sources: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common scale, capped at its supply.

    Sources saturate in order of supply / weight. Assuming any prefix of that order is saturated gives a lower bound
    on the scale needed by the rest. The bound is exact for the correct prefix, so the maximum is the true scale.
    """
    ranked = with_row_number(sources, [col("source").isNull(), "source"])
    weight = greatest(weights(col("source"), col("pos")).cast("double"), lit(0.0))
    weighted = materialize_table(
        ranked.withColumns(
            {"weight": weight, "supply": col("source_size") * max_copies}
        )
    )
    total_words, total_weight = (
        weighted.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )
    prefix_sums = scan(
        weighted.filter(col("weight") > 0),
        [],
        [col("supply") / col("weight"), "pos"],
        supplied=sum_before(col("supply")),
        spent_weight=sum_before(col("weight")),
    )
    candidate_scale = try_divide(
        share * total_words - col("supplied"), total_weight - col("spent_weight")
    )
    scale = prefix_sums.agg(F.max(candidate_scale)).first()[0] or 0.0
    return weighted.withColumn(
        "target", least(col("supply").cast("double"), col("weight") * scale)
    )


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("target") > 0, capped_rate).otherwise(0.0)


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` and compute ``missing``, its word shortfall when all rates are rounded down.

    Each document belongs to one source, so the dual's Hessian is diagonal and one aggregation computes the Newton
    step for all sources. The rate cap makes the gradient non-smooth, so a step that would leave the current bracket
    falls back to bisection.
    """
    target = col("target")
    tilt = col("tilt")
    gradient = col("gradient")
    rate = _sampling_rate(max_copies)
    log_ratio = coalesce(log(try_divide(target, "source_size")), lit(0.0))
    max_tilt = lit(math.log(max_copies + 1))
    initial_tilt = log_ratio * col("documents") / greatest("source_size", "documents")
    source_columns = ["source", "source_size", "target"]
    state = sources.select(
        *source_columns,
        when(target >= col("supply"), max_tilt).otherwise(initial_tilt).alias("tilt"),
        least(log_ratio, lit(0.0)).alias("low"),
        max_tilt.alias("high"),
    )

    converged = F.abs(gradient) <= TOLERANCE * target
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton_tilt = tilt - try_divide(gradient, "curvature")
    next_tilt = (
        when(converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    for _ in range(MAX_ITERATIONS):
        iteration_stats = summarise(
            join_dimension(histogram, state, "source", match_nulls=True),
            [*source_columns, "tilt", "low", "high"],
            gradient=F.sum(col("words") * rate) - target,
            curvature=F.sum(when(rate < max_copies, rate * col("words") * col("size"))),
            missing=target - F.sum(col("words") * floor(rate)),
        )
        state = materialize_table(
            iteration_stats.withColumns(
                {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
            )
        )
        if state.filter(~col("solved")).isEmpty():
            return state.select(*source_columns, "tilt", "missing")
    raise ArithmeticError(f"the rates did not settle in {MAX_ITERATIONS} iterations")


def _round_rates(
    sized_docs: DataFrame, sources: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    """Add each document's ``rate`` and round it to ``copies`` using Pareto order sampling (Rosén, 1997).

    Documents are ranked by a random priority that favors rates with large fractional parts, then rounded up while
    that moves their source closer to its target. A long document at the cutoff can leave a large error, so a second
    selection is also evaluated: stop before the first document that exceeds the budget, then fill the remainder
    shortest first. Each source uses the selection closer to its target.
    """
    fraction = col("rate") - floor("rate")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 12) + 0.5
    ) / (1 << 52)
    odds_numerator = uniform * (1 - fraction)
    odds_denominator = (1 - uniform) * fraction

    def compute_rates(sources: DataFrame) -> DataFrame:
        rated_docs = join_dimension(
            sized_docs, sources, "source", match_nulls=True
        ).withColumn("rate", _sampling_rate(max_copies))
        return rated_docs.withColumn(
            "priority", odds_numerator / (odds_numerator + odds_denominator)
        )

    def is_selected(order_by: Sequence[str], cutoff_column: str) -> Column:
        return coalesce(struct(*order_by) <= col(cutoff_column), lit(False))

    priority_order = ["priority", "doc_id", "text_hash", "serial"]
    size_order = ["size", *priority_order]
    candidates = compute_rates(sources).filter(fraction > 0)
    nearest_cutoffs = _select_within_budget(
        candidates, sources, priority_order, 0.5, "last_drawn"
    )
    strict_cutoffs = materialize_table(
        _select_within_budget(candidates, sources, priority_order, 1.0, "last_drawn")
    )
    remaining = compute_rates(strict_cutoffs).filter(
        (fraction > 0) & ~is_selected(priority_order, "last_drawn")
    )
    all_cutoffs = union_all(
        nearest_cutoffs,
        _select_within_budget(remaining, strict_cutoffs, size_order, 0.5, "last_short"),
    )
    best_cutoffs = materialize_table(
        keep_first_by_key(
            all_cutoffs, "source", [F.abs("missing"), "last_short", "last_drawn"]
        )
    )
    rounded_up = (fraction > 0) & (
        is_selected(priority_order, "last_drawn")
        | is_selected(size_order, "last_short")
    )
    return compute_rates(best_cutoffs).withColumn(
        "copies", floor("rate") + rounded_up.cast("int")
    )


def _select_within_budget(
    candidates: DataFrame,
    sources: DataFrame,
    order_by: Sequence[str],
    min_fit_ratio: float,
    cutoff_column: str,
) -> DataFrame:
    """Select candidates in sort order while ``min_fit_ratio`` of each fits in its source's remaining word budget.

    Returns ``sources`` with the updated ``missing`` budget and, in ``cutoff_column``, the sort key of the last
    selected document (null if none was selected).
    """
    prefix_sums = scan(candidates, ["source"], order_by, ahead=sum_before(col("size")))
    selected = prefix_sums.filter(
        col("ahead") + min_fit_ratio * col("size") <= col("missing")
    )
    totals = summarise(
        selected,
        ["source"],
        words=F.sum("size"),
        **{cutoff_column: F.max(struct(*order_by))},
    )
    joined = join_dimension(sources, totals, "source", "left", match_nulls=True)
    return joined.withColumn(
        "missing", col("missing") - coalesce("words", lit(0))
    ).drop("words")
