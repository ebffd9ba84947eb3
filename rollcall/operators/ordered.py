"""Order-dependent operators that avoid processing an entire large group in one task.

Rows are first split into slices: numbered, bounded ranges of the sort order. A window then runs within each slice, and
a second window over the per-slice aggregates propagates values to later slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollcall.operators.groups import salts_per_key
from rollcall.workspace import materialize

SLICE_COL = "_slice"
_STEP_COL = "_step"

# Maps each running aggregate to its aggregate function and a null-safe function that merges two partial results.
_AGGREGATES = {
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
}


def with_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into slices of roughly equal size by `order`, which should have few ties.

    Spark resamples the range boundaries on each evaluation, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        partitioned.withColumns(
            {
                SLICE_COL: F.spark_partition_id(),
                _STEP_COL: F.monotonically_increasing_id(),
            }
        )
    )


def with_counter_slices(
    df: DataFrame, counter: Column, width_bits: int = 14
) -> DataFrame:
    """Bucket rows into slices that each span 2 ** `width_bits` values of a nearly unique integer, such as an offset."""
    return df.withColumn(SLICE_COL, F.shiftright(counter, width_bits))


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    how: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str]
) -> DataFrame:
    """Add the min, max or sum of `value` over all preceding rows with the same key, or null if there are none.

    Keys must not be null. Unless all groups are known to be small, `df` must already be sliced by `order`.
    """
    aggregate, combine = _AGGREGATES[how]

    def preceding_window(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    if SLICE_COL not in df.columns:
        return df.withColumn(name, aggregate(value).over(preceding_window(keys, order)))
    prefix_aggregates = (
        df.groupBy(*keys, SLICE_COL)
        .agg(aggregate(value).alias("_carried"))
        .withColumn(
            "_carried", aggregate("_carried").over(preceding_window(keys, [SLICE_COL]))
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        df.withColumn(
            name, aggregate(value).over(preceding_window([*keys, SLICE_COL], order))
        )
        .join(prefix_aggregates, [*keys, SLICE_COL], "left")
        .withColumn(name, combine(F.col(name), F.col("_carried")))
        .drop("_carried")
    )


def with_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive global row number starting at 1. `order` must have no ties."""
    sliced = with_range_slices(df, order)
    # One row per shuffle partition, so both the window and the broadcast are bounded.
    sizes = sliced.groupBy(SLICE_COL).agg(
        F.count("*").alias("n_rows"), F.max(_STEP_COL).alias("last_step")
    )
    offsets = sizes.select(
        SLICE_COL,
        (F.sum("n_rows").over(Window.orderBy(SLICE_COL)) - F.col("last_step")).alias(
            "_shift"
        ),
    )
    return sliced.join(F.broadcast(offsets), SLICE_COL).select(
        *df.columns, (F.col(_STEP_COL) + F.col("_shift")).alias(name)
    )


def collapse_runs(
    df: DataFrame, key: str, order: Sequence[str], value: Column
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value` into one row per run (gaps and islands).

    The result has the key, `value`, `run_no` (1-based within the key), `n_rows` and three structs of the `order`
    columns: the run's `first` and `last` rows, and the first row of the `next` run (null for a key's last run).
    Duplicate rows count once. Only hot keys are sliced; all others need a single shuffle.
    """
    events = materialize(
        df.select(key, F.struct(*order).alias("at"), value.alias("value"))
    )
    n_salts = salts_per_key(events, [key])
    if n_salts is None:
        return _aggregate_runs(events.repartition(key).distinct(), key)
    hot_key_events = with_range_slices(
        events.filter(n_salts > 1).distinct(), [key, "at"]
    )
    return _aggregate_runs(
        events.filter(n_salts == 1).repartition(key).distinct(), key
    ).union(_aggregate_runs(hot_key_events, key))


def _aggregate_runs(events: DataFrame, key: str) -> DataFrame:
    window_args = {"keys": [key], "order": ["at"]}
    lagged = with_preceding_aggregate(
        events, "previous", "max", F.struct("at", "value"), **window_args
    )
    value_changed = F.col("previous").isNotNull() & ~F.col("previous.value").eqNullSafe(
        F.col("value")
    )
    flagged = lagged.withColumn("changes", value_changed.cast("long")).drop("previous")
    with_change_counts = with_preceding_aggregate(
        flagged, "earlier_changes", "sum", F.col("changes"), **window_args
    )

    # Also emit each run's first row for the previous run, where it supplies `next`.
    previous_run = F.zeroifnull("earlier_changes") + 1
    current_run = previous_run + F.col("changes")
    is_member = F.col("run_no") == current_run
    return (
        with_change_counts.withColumn(
            "run_no", F.explode(F.sequence(previous_run, current_run))
        )
        .groupBy(key, "run_no")
        .agg(
            F.any_value(F.when(is_member, F.col("value")), True).alias("value"),
            F.count_if(is_member).alias("n_rows"),
            F.min("at").alias("first"),
            F.max(F.when(is_member, F.col("at"))).alias("last"),
            F.max(F.when(~is_member, F.col("at"))).alias("next"),
        )
    )


def compute_exact_stats(
    df: DataFrame, key: str, value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `n_rows`, the `mean` and the exact named `quantiles` of a numeric column for each key.

    Quantile p is at zero-based position p(n - 1) in the sorted values, with linear interpolation. Keys and values must
    not be null.
    """
    sliced = with_range_slices(
        df.groupBy(key, value).agg(F.count("*").alias("weight")), [key, value]
    )
    group_sizes = (
        sliced.groupBy(key, SLICE_COL)
        .agg(F.sum("weight").alias("n_rows"))
        .withColumn("n_rows", F.sum("n_rows").over(Window.partitionBy(key)))
    )
    ranked = with_preceding_aggregate(
        sliced, "n_below", "sum", F.col("weight"), keys=[key], order=[value]
    )

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.zeroifnull("n_below") <= position, F.col(value)))

    def quantile(fraction: float) -> Column:
        position = (F.col("n_rows") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    mean = F.sum(F.col(value) * F.col("weight")) / F.col("n_rows")
    return (
        ranked.join(group_sizes, [key, SLICE_COL])
        .groupBy(key, "n_rows")
        .agg(
            mean.alias("mean"),
            *(quantile(fraction).alias(name) for name, fraction in quantiles.items())
        )
    )
