"""Fixed-size, mergeable sketches for approximate aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers use 8 kB and give a 0.8% standard error; counts below 1,000 values are nearly exact.
_HLL_PRECISION = 14
# Keeps the error in a frequent item's count below 0.04% of the total row count.
_FREQUENT_ITEM_COUNTERS = 10_000
TASKS_PER_MERGE = 256


def merge_group() -> Column:
    """Return a grouping key for merging table-wide sketches in stages, so no single task merges them all."""
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE).alias("merge_group")


def distinct_sketch(text: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch."""
    # Hash first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.when(text.isNotNull(), F.xxhash64(text)), _HLL_PRECISION)


def distinct_count(sketch: Column) -> Column:
    """Merge `distinct_sketch` results and return the approximate distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def frequency_sketch(value: Column) -> Column:
    """Aggregate values, including nulls, into a frequent-items sketch."""
    return F.call_function(
        "approx_top_k_accumulate", value, F.lit(_FREQUENT_ITEM_COUNTERS)
    )


def most_frequent(sketch: Column, limit: int) -> Column:
    """Merge `frequency_sketch` results and return the top `limit` values as (`item`, `count`) structs."""
    merged = F.call_function(
        "approx_top_k_combine", sketch, F.lit(_FREQUENT_ITEM_COUNTERS)
    )
    return F.call_function("approx_top_k_estimate", merged, F.lit(limit))
