"""Weighted source mixing, using hash sampling thresholds computed from histograms.

Each source's target size is split into full passes over the source plus a remainder. The remainder is
sampled by selecting documents whose seeded hash is below a threshold. To find the threshold, sizes are
aggregated by source and hash bucket, and only the bucket where the cumulative size crosses the remainder
is refined further. Documents are filtered rather than sorted, so large sources do not cause task skew.
Only rows with a duplicate key exactly at the threshold are ranked, since no hash can separate them.

Samples are nested: for a given seed, a larger budget selects a superset of the copies that a smaller
one selects. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.columns import array_literal, temp_column_names, word_count
from hourcast.operators.ordering import with_running_totals, seeded_hash
from hourcast.runtime import materialize

Weights = Sequence[float] | Mapping[str | None, float]

BROADCAST_BYTES = 16 << 20

_DRAW_BITS = 56
_BUCKET_BITS = 8
_BYTES_PER_SOURCE = 64


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_passes: float = 1.0,
    *,
    size: Column | None = None,
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` size, and the number of ``copies`` to sample.

    ``budget`` times the total size is allocated across sources by weight. Each source is capped at
    ``max_passes`` times its own size, and the excess is redistributed to the others by weight. ``weights``
    is either a mapping from source to weight (0 if missing) or a list that is cycled over the sources in
    code point order. ``size`` defaults to the word count of ``text``. A source's sampled size differs
    from its target by at most half of one row's size.

    Null is treated as a separate source and sorts last; a null size counts as 0. Sources of size 0 are
    not sampled. Rows with the same ``key``, including null, are selected or skipped together, unless the
    target is reached within that group: then only as many as needed are selected, regardless of input
    partitioning. Existing columns with the output names are overwritten. The per-source table is broadcast
    if it fits in ``broadcast_bytes``; otherwise a regular join is used and Spark splits skewed sources.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_passes) < 0:
        raise ValueError(
            "weights are needed, and no weight, budget or number of passes may be negative"
        )
    source_key = _source_join_key(F.col(source))
    row_size = F.coalesce(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    sample_hash = F.shiftrightunsigned(seeded_hash(seed, *key), 64 - _DRAW_BITS)
    sizes_df = materialize(
        docs.select(
            source_key.alias("name"), sample_hash.alias("draw"), row_size.alias("size")
        )
    )

    sources_df = materialize(
        sizes_df.groupBy("name").agg(F.sum("size").alias("source_size"))
    )
    total_size, table_bytes = sources_df.agg(
        F.sum("source_size"), F.sum(F.octet_length("name") + _BYTES_PER_SOURCE)
    ).first()
    maybe_broadcast = (
        F.broadcast if (table_bytes or 0) <= broadcast_bytes else lambda df: df
    )

    targets_df = materialize(
        _targets(
            _with_weights(sources_df, weights), budget * (total_size or 0), max_passes
        )
    )
    thresholds_df = _compute_sampling_thresholds(sizes_df, targets_df, maybe_broadcast)
    join_col, plan_col, offset_col = temp_column_names(docs, "source", "plan", "before")
    plans_df = targets_df.join(maybe_broadcast(thresholds_df), "name", "left").select(
        F.col("name").alias(join_col),
        F.struct("source_size", "target", "passes", "threshold", "unmet", "tied").alias(
            plan_col
        ),
    )
    plan = F.col(plan_col)
    at_threshold = sample_hash.eqNullSafe(plan["threshold"])
    joined_df = docs.join(
        maybe_broadcast(plans_df), source_key == F.col(join_col), "left"
    ).withColumn(offset_col, F.lit(0))
    if not thresholds_df.filter("tied").isEmpty():
        is_tied = at_threshold & plan["tied"]
        row_hash = F.xxhash64(F.struct(docs["*"]).cast("string"))
        tied_df = joined_df.filter(is_tied).select(
            source_key, row_size, row_hash, F.struct("*")
        )
        joined_df = joined_df.filter(~is_tied).union(
            _with_cumulative_size(
                tied_df.toDF("name", "size", "content", "row"), offset_col
            )
        )

    fits_remainder = 2 * F.col(offset_col) + row_size <= 2 * plan["unmet"]
    output_columns = {
        "size": row_size,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": plan["passes"]
        + F.when(
            (sample_hash < plan["threshold"]) | at_threshold & fits_remainder, 1
        ).otherwise(0),
    }
    return joined_df.withColumns(output_columns).drop(join_col, plan_col, offset_col)


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of the ``mix_sources`` output ``copies`` times, adding a zero-based ``copy`` index."""
    sampled_df = mixed_df.filter(F.col("copies") > 0)
    return sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _source_join_key(source: Column) -> Column:
    """Build a non-null join key that preserves the sort order of the sources, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = F.array(*(_source_join_key(F.lit(source)) for source in weights))
        weight = F.try_element_at(
            F.map_from_arrays(source_keys, array_literal(weights.values(), "double")),
            "name",
        )
        return sources_df.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked_df = with_running_totals(sources_df, [], ["name"], {"rank": F.lit(1)})
    weight_index = ((F.col("rank_so_far") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        *sources_df.columns,
        array_literal(weights, "double")[weight_index].alias("weight"),
    )


def _targets(sources_df: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Compute each source's ``target`` size and split it into full ``passes`` and a ``remainder``.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming that a prefix of that
    order is capped gives a candidate size per unit weight for the rest. The largest candidate is correct.
    """
    weight = F.col("weight")
    cap = F.col("cap")
    size = F.col("source_size")
    caps_df = materialize(sources_df.withColumn("cap", size * float(max_passes)))
    active_df = caps_df.filter(weight > 0).withColumn("full_at", cap / weight)
    cumulative_df = with_running_totals(
        active_df, [], ["full_at", "name"], {"cap": cap, "weight": weight}
    )
    remaining_budget = budget - (F.col("cap_so_far") - cap)
    remaining_weight = F.col("weight_total") - (F.col("weight_so_far") - weight)
    size_per_weight = (
        cumulative_df.agg(
            F.max(F.try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )

    rounded_target = F.round("target").cast("long")
    divisor = F.greatest(size, F.lit(1))
    return caps_df.withColumn(
        "target", F.least(cap, weight * size_per_weight)
    ).withColumns(
        {
            "passes": F.call_function("div", rounded_target, divisor),
            "remainder": rounded_target % divisor,
        }
    )


def _compute_sampling_thresholds(
    sizes_df: DataFrame,
    targets_df: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """For each source with a remainder, find the hash ``threshold`` at which the cumulative size exceeds it.

    ``unmet`` is the remainder left after selecting all lower hashes, and ``tied`` indicates whether
    multiple rows have the threshold hash.
    """
    remainder, low, high, tokens = (
        F.col(name) for name in ("remainder", "low", "high", "tokens")
    )
    bounds_df = targets_df.filter(remainder > 0).select(
        "name", "remainder", F.lit(0).alias("low"), F.lit(1 << _DRAW_BITS).alias("high")
    )
    preceding_tokens = (
        F.sum(tokens).over(Window.partitionBy("name").orderBy("bucket")) - tokens
    )
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram_df = (
            sizes_df.join(maybe_broadcast(bounds_df), "name")
            .filter(F.col("draw").between(low, high))
            .groupBy("name", "remainder", F.shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("tokens"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
                (F.count("*") > 1).alias("tied"),
            )
        )
        remainders_df = histogram_df.withColumn(
            "remainder", remainder - preceding_tokens
        ).drop("bucket")
        bounds_df = materialize(
            remainders_df.filter((remainder >= 0) & (remainder < tokens))
        )
        if bounds_df.filter(low < high).isEmpty():
            break
    return bounds_df.select(
        "name", low.alias("threshold"), remainder.alias("unmet"), "tied"
    )


def _with_cumulative_size(tied_df: DataFrame, offset_col: str) -> DataFrame:
    """Unpack each ``row``, setting ``offset_col`` to the total ``size`` of its source's preceding rows.

    Rows are ordered by ``content``. Materialized row IDs break ties and spread identical rows across
    tasks, so a key can have any number of duplicates.
    """
    indexed_df = materialize(
        tied_df.withColumn("position", F.monotonically_increasing_id())
    )
    cumulative_df = with_running_totals(
        indexed_df, ["name"], ["content", "position"], {"size": F.col("size")}
    )
    updated_row = F.col("row").withField(
        offset_col, F.col("size_so_far") - F.col("size")
    )
    return cumulative_df.select(updated_row.alias("row")).select("row.*")
