"""Running totals, ranks and exact percentiles over groups of any size.

A window function sorts each group in one task, and `percentile` collects a group's values in one
task's memory. These operators range-partition the rows instead and process the partitions in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.operators.joins import join_null_safe
from cartlake.operators.lineage import checkpoint


def running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    measures: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total `running_<m>` and the group total `total_<m>` for each measure.

    `order_by` must order each group's rows without ties, and measures must not be null.
    """
    # Range boundaries are sampled, so checkpoint to keep them identical for both uses below.
    partitioned = checkpoint(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = ["_range", *group_by]

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_totals = partitioned.select(
        "*",
        *(
            F.sum(measure).over(running_window).alias(f"_running_{measure}")
            for measure in measures
        ),
        *(
            F.sum(measure).over(total_window).alias(f"_piece_{measure}")
            for measure in measures
        ),
    )

    with_offsets = join_null_safe(
        local_totals,
        F.broadcast(_compute_range_offsets(partitioned, group_by, measures)),
        partition_keys,
        "left",
    )
    return with_offsets.select(
        *rows.columns,
        *(
            (F.col(f"_running_{m}") + F.zeroifnull(f"_before_{m}")).alias(
                f"running_{m}"
            )
            for m in measures
        ),
        *(
            F.coalesce(f"_group_{m}", f"_piece_{m}").alias(f"total_{m}")
            for m in measures
        ),
    )


def with_row_number(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], name: str
) -> DataFrame:
    """Add a 1-based row number within each group as column `name`. `order_by` must have no ties."""
    numbered = running_totals(
        rows.withColumn("_rows", F.lit(1)), group_by, order_by, ["_rows"]
    )
    return numbered.select(*rows.columns, F.col("running__rows").alias(name))


def _compute_range_offsets(
    partitioned: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the sum over preceding ranges and the group total for groups that span several range partitions.

    Only the first and last group of a range can cross a boundary, so there are at most two rows per range.
    """
    subtotals = partitioned.groupBy("_range", *group_by).agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    group_window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_range",
        *group_by,
        F.count("*").over(total_window).alias("_pieces"),
        *(
            F.sum(measure).over(preceding_window).alias(f"_before_{measure}")
            for measure in measures
        ),
        *(
            F.sum(measure).over(total_window).alias(f"_group_{measure}")
            for measure in measures
        ),
    )
    return offsets.filter(F.col("_pieces") > 1)


def distribution(
    rows: DataFrame, group_by: Sequence[str], value_column: str
) -> DataFrame:
    """Return one row per group and non-null value, with its `count`, `running_count` and `total_count`."""
    counts = (
        rows.filter(F.col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .count()
    )
    return running_totals(counts, group_by, [F.asc(value_column)], ["count"])


def percentile_of(value_column: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a `distribution`."""
    return F.min(
        F.when(
            F.col("running_count") * 100 >= F.col("total_count") * percent,
            F.col(value_column),
        )
    )


def median_of(value_column: str) -> Column:
    """Return an aggregate expression for the median of a `distribution`, averaging the middle two for even counts."""
    upper_median = F.min(
        F.when(F.col("running_count") * 2 > F.col("total_count"), F.col(value_column))
    )
    return (percentile_of(value_column, 50) + upper_median) / 2
