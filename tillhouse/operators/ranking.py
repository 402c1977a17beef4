"""Ranks, row numbers, running totals and exact percentiles for groups of any size.

A window function processes each group in a single task. Here, rows are range-partitioned by group and
sort order, so a large group is split into consecutive *segments* that are processed in parallel. Offsets
are then derived from one summary row per segment. Summaries and rows must use the same boundaries, even
after executor loss, so segments whose boundaries come from Spark's sampling are checkpointed.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ceil_div
from tillhouse.operators.placement import checkpoint, materialize, shuffle_partitions

GROUP_ROWS = "group_rows"

_SEGMENT_KEYS = ["_group", "_partition"]
# Hash partitioning assigns value ranges to tasks unevenly; several ranges per task reduce the skew.
_RANGES_PER_TASK = 8


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    output_col: str = "row_no",
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size as ``group_rows``."""
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    rows = checkpoint(
        _with_segment_keys(sorted_df, group_by).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    segments = rows.groupBy(*_SEGMENT_KEYS).agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    offset = _preceding_sum("_rows") + 1 - F.col("_first_id")
    offsets = segments.select(
        *_SEGMENT_KEYS, offset.alias("_offset"), _group_sum("_rows").alias(GROUP_ROWS)
    )
    return _with_offsets(rows, offsets).select(
        *df.columns, (F.col("_id") + F.col("_offset")).alias(output_col), GROUP_ROWS
    )


def with_rank(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a greater ``value_col``.

    Ties share a rank and leave a gap; nulls come last. The column must be numeric. Its quantiles define the
    segments before the shuffle, so the rows are shuffled only once. Each quantile value gets its own segment,
    which isolates heavily repeated values. Such a segment has a single rank and is salted across all tasks.
    """
    rows = materialize(df)
    num_ranges = _RANGES_PER_TASK * shuffle_partitions(df.sparkSession)
    # Subtract instead of negating so that 0.0 and -0.0 get the same sort key.
    keyed = rows.withColumn(
        "_position", F.nanvl(0 - F.col(value_col).cast("double"), F.lit(-math.inf))
    )
    keyed = keyed.fillna(math.inf, "_position").withColumn(
        "_group", _group_key(group_by)
    )
    quantiles = keyed.approxQuantile(
        "_position", [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = sorted(
        {
            -math.inf,
            0.0,
            math.inf,
            *quantiles,
            *(math.nextafter(q, math.inf) for q in quantiles),
        }
    )
    rows = Bucketizer(
        splits=splits, inputCol="_position", outputCol="_partition"
    ).transform(keyed)
    rows = rows.withColumn(
        "_partition",
        F.when(F.col(value_col).isNull(), len(splits)).otherwise(F.col("_partition")),
    )

    all_tied = F.min(value_col).eqNullSafe(F.max(value_col))
    segments = rows.groupBy(*_SEGMENT_KEYS).agg(
        F.count("*").alias("_rows"), all_tied.alias("_tied")
    )
    joined = _with_offsets(
        rows,
        segments.select(
            *_SEGMENT_KEYS, "_tied", _preceding_sum("_rows").alias("_offset")
        ),
    )
    salt = F.when(F.col("_tied"), F.xxhash64(*df.columns))
    rank = F.col("_offset") + F.rank().over(
        Window.partitionBy(*_SEGMENT_KEYS, salt).orderBy(F.desc(value_col))
    )
    return joined.select(*df.columns, rank.alias("rank"))


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add ``row_no``, ``running_total`` (the inclusive cumulative sum of ``value_col``) and ``group_total``."""
    window = _segment_window(order_by).rowsBetween(Window.unboundedPreceding, 0)
    rows = _apply_segment_windows(
        df,
        group_by,
        order_by,
        _place=F.row_number().over(window),
        _so_far=F.sum(value_col).over(window),
    )
    segments = rows.groupBy(*_SEGMENT_KEYS).agg(
        F.count("*").alias("_rows"), F.sum(value_col).alias("_sum")
    )
    offsets = segments.select(
        *_SEGMENT_KEYS,
        _preceding_sum("_rows").alias("_offset"),
        _preceding_sum("_sum").alias("_sum_before"),
        _group_sum("_sum").alias("group_total"),
    )
    return _with_offsets(rows, offsets).select(
        *df.columns,
        (F.col("_offset") + F.col("_place")).alias("row_no"),
        (F.col("_sum_before") + F.zeroifnull("_so_far")).alias("running_total"),
        "group_total",
    )


def top_ranked(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the rows with ``rank`` at most ``k`` in each group; ties can yield more than ``k`` rows.

    A plain window is enough here, because Spark keeps only the top ``k`` ranks per group in each task
    before the shuffle, for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.rank().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def exact_percentiles(
    counts: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``group_rows`` and each named percentile p per group, using the nearest rank ceil(p * n / 100).

    ``counts`` holds one row per group and ``value_col``, with its frequency in ``count``. Values are not
    interpolated. ``also`` lists additional aggregates over ``counts`` to compute in the same pass.
    """
    cumulative = with_running_total(
        counts, group_by, [F.col(value_col).asc_nulls_last()], "count"
    )

    def percentile(p: int) -> Column:
        target_rank = ceil_div(F.col("group_total") * p, 100)
        return F.min(F.when(F.col("running_total") >= target_rank, F.col(value_col)))

    return cumulative.groupBy(*group_by).agg(
        F.sum("count").alias(GROUP_ROWS),
        *(percentile(p).alias(name) for name, p in percentiles.items()),
        *also,
    )


def _apply_segment_windows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    **window_exprs: Column
) -> DataFrame:
    """Split the groups into segments and add window columns computed within each segment."""
    segmented = _with_segment_keys(
        df.repartitionByRange(*group_by, *order_by), group_by
    )
    # Repartition by ID, as the window's default hash partitioning would put several segments in one task.
    return checkpoint(
        segmented.repartitionById(
            shuffle_partitions(df.sparkSession), "_partition"
        ).withColumns(window_exprs)
    )


def _with_segment_keys(partitioned_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return partitioned_df.withColumns(
        {"_group": _group_key(group_by), "_partition": F.spark_partition_id()}
    )


def _group_key(group_by: Sequence[str]) -> Column:
    # Structs compare equal even if they contain nulls, which makes this a null-safe join key.
    return F.struct(*group_by) if group_by else F.lit(0)


def _with_offsets(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Join the offsets, materialized so Spark knows their size and broadcasts them unless there are too many groups."""
    return df.join(materialize(offsets), _SEGMENT_KEYS, "left")


def _segment_window(order_by: Sequence[Column]) -> WindowSpec:
    return Window.partitionBy(*_SEGMENT_KEYS).orderBy(*order_by)


def _preceding_sum(column: str) -> Column:
    """Sum over a group's preceding summary rows. A group has at most one per shuffle partition."""
    window = (
        Window.partitionBy("_group")
        .orderBy("_partition")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(column).over(window), F.lit(0))


def _group_sum(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy("_group"))
