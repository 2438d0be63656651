"""Time series operators that avoid shuffling an entire series to a single task.

Time is represented as an integer position, such as a minute, hour or day index. Each series is partitioned into
blocks of ``BLOCK_LENGTH`` positions. The blocks are processed in parallel, and only the rows at block boundaries
are merged afterwards.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from helioframe.operators.joins import join_lookup

# A block and its overlap rows stay below Spark's 4096-row threshold for buffering a window in an in-memory array.
BLOCK_LENGTH = 3_600

Aggregations = Mapping[str, Callable[[str], Column]]


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``back`` positions back and ``ahead`` positions ahead.

    ``build_columns`` receives a window ordered by ``position_col``. Rows near a boundary are replicated to
    neighbouring blocks, so the window contains every row within these bounds. Rows outside the bounds may or may
    not be included.
    """
    position = F.col(position_col)
    replicated = df.withColumn(
        "_block",
        F.explode(F.sequence(_block(position - ahead), _block(position + back))),
    )
    window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    return (
        replicated.withColumns(build_columns(window))
        .where(F.col("_block") == _block(position))
        .drop("_block")
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], position_col: str, thresholds: DataFrame
) -> DataFrame:
    """Find consecutive positions, ``earlier`` and ``later``, that are more than ``max_step`` apart.

    Gaps of any length are detected. ``thresholds`` has one row with ``max_step`` for each series to check.
    """
    earlier, later = F.col("earlier"), F.col("later")
    is_gap = later - earlier > F.col("max_step")
    points = join_lookup(
        df.select(*keys, F.col(position_col).alias("later")).distinct(),
        thresholds,
        keys,
    )

    def build_window(block: Column) -> WindowSpec:
        return Window.partitionBy(*keys, block).orderBy(later)

    block_window = build_window(F.col("_block"))
    with_neighbours = points.withColumn("_block", _block(later)).withColumns(
        {
            "earlier": F.lag(later).over(block_window),
            "_next": F.lead(later).over(block_window),
        }
    )
    # Group each block's first and last points under a null block ID, so lag finds predecessors across blocks.
    is_boundary = earlier.isNull() | F.isnull("_next")
    cross_block_lag = F.lag(later).over(
        build_window(F.when(~is_boundary, F.col("_block")))
    )
    candidates = with_neighbours.where(is_gap | is_boundary).withColumn(
        "earlier", F.coalesce(earlier, cross_block_lag)
    )
    return candidates.where(is_gap).select(*keys, "earlier", "later", "max_step")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Aggregations,
    min_length: int = 0,
) -> DataFrame:
    """Merge each key's ``start``/``end`` intervals that are at most ``max_gap`` apart.

    ``aggregations`` maps additional columns to their aggregate function: ``sum``, ``min`` or ``max``. Merged
    intervals shorter than ``min_length`` are dropped. Without that filter, the result can be merged incrementally
    with intervals that arrive later. Pre-aggregate duplicate intervals, since they all land in the same block.
    """
    start, end = F.col("start"), F.col("end")
    block_start = F.col("_block") * BLOCK_LENGTH
    block_end = block_start + BLOCK_LENGTH

    # Split intervals at block boundaries. Only the first segment keeps the values to aggregate.
    segments = intervals.withColumn(
        "_block", F.explode(F.sequence(_block(start), _block(end)))
    ).select(
        *keys,
        "_block",
        F.greatest(start, block_start).alias("start"),
        F.least(end, block_end).alias("end"),
        *(
            F.when(start >= block_start, F.col(name)).alias(name)
            for name in aggregations
        ),
    )
    merged = _merge_within_blocks(segments, keys, max_gap, aggregations)

    # Only a block's first and last intervals can merge across blocks, so regroup them under a null block ID.
    is_interior = (start - max_gap > block_start) & (end + max_gap < block_end)
    meets_min_length = end - start >= min_length
    regrouped = merged.where(meets_min_length | ~is_interior).withColumn(
        "_block", F.when(is_interior, F.col("_block"))
    )
    return (
        _merge_within_blocks(regrouped, keys, max_gap, aggregations)
        .where(meets_min_length)
        .drop("_block")
    )


def _merge_within_blocks(
    segments: DataFrame, keys: Sequence[str], max_gap: int, aggregations: Aggregations
) -> DataFrame:
    block_window = Window.partitionBy(*keys, "_block").orderBy("start")
    prev_max_end = F.max("end").over(
        block_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    new_start = F.when(
        prev_max_end.isNull() | (F.col("start") - prev_max_end > max_gap),
        F.col("start"),
    )
    return (
        segments.withColumn("_opening", new_start)
        .withColumn("start", F.max("_opening").over(block_window))
        .groupBy(*keys, "_block", "start")
        .agg(
            F.max("end").alias("end"),
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
        )
    )


def _block(position: Column) -> Column:
    return F.floor(position / BLOCK_LENGTH)
