"""Row numbers and running totals for groups of any size.

A window function processes a whole group in one task. To avoid that, the ordering column is split
into blocks: windows run within each block and are offset by the total of the preceding blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import prune_by_ranges
from farebox.session import checkpoint, materialize

# For any distribution of unique 64-bit ids, there are at most 2**16 rows per block, 2**24 blocks
# per coarse block and 2**24 coarse blocks per group.
_ID_BLOCK_BITS = (16, 40)


def _id_blocks(order_col: str) -> list[Column]:
    return [F.shiftright(order_col, bits) for bits in _ID_BLOCK_BITS]


def _with_block_columns(
    df: DataFrame, blocks: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    block_exprs = {f"_block_{level}": block for level, block in enumerate(blocks)}
    return df.withColumns(block_exprs), list(block_exprs)


def _preceding_sum(
    weight: Column, partition_cols: Sequence[str], order_col: str
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight


def _compute_block_offsets(
    df: DataFrame, group_cols: Sequence[str], weight: Column, block_cols: Sequence[str]
) -> DataFrame:
    """Return each finest block's ``_weight`` and ``_start``, the weight of all preceding blocks."""
    block_col, *parent_cols = block_cols
    totals = df.groupBy(*group_cols, *block_cols).agg(F.sum(weight).alias("_weight"))
    local_offset = _preceding_sum(
        F.col("_weight"), [*group_cols, *parent_cols], block_col
    )
    if not parent_cols:
        return totals.withColumn("_start", local_offset)
    totals = checkpoint(totals)
    parent_offsets = _compute_block_offsets(
        totals, group_cols, F.col("_weight"), parent_cols
    )
    parent_offsets = parent_offsets.select(
        *group_cols, *parent_cols, F.col("_start").alias("_outer")
    )
    joined = totals.join(parent_offsets, [*group_cols, *parent_cols], "left")
    return joined.withColumn("_start", local_offset + F.col("_outer")).drop("_outer")


def with_preceding_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight: Column,
    blocks: Sequence[Column],
    output_col: str = "preceding",
) -> DataFrame:
    """Add the running total of ``weight`` within each group, excluding the current row.

    ``order_col`` must be unique within a block. ``blocks`` are one or more expressions, finest
    first, that are non-decreasing in ``order_col``. Group and block values must not be null; wrap
    nullable group columns in a struct.
    """
    blocked, block_cols = _with_block_columns(df, blocks)
    block_offsets = _compute_block_offsets(blocked, group_cols, weight, block_cols)
    join_keys = [*group_cols, *block_cols]
    # A left join never broadcasts its left side, and the window reuses the join's shuffle.
    return (
        blocked.join(block_offsets, join_keys, "left")
        .withColumn(
            output_col, F.col("_start") + _preceding_sum(weight, join_keys, order_col)
        )
        .drop("_start", "_weight", *block_cols)
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str = "row_position",
) -> DataFrame:
    """Add consecutive 0-based row numbers per group, ordered by the unique integer ``order_col``."""
    return with_preceding_total(
        df, group_cols, order_col, F.lit(1), _id_blocks(order_col), output_col
    )


def with_count_rank(groups: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Rank groups by the row count in ``count_col``, descending. Ties share a rank.

    Only distinct counts are sorted, and n rows produce at most sqrt(2n) distinct counts.
    """
    tie_counts = groups.groupBy(count_col).agg(F.count("*").alias("_ties"))
    num_preceding = F.sum("_ties").over(Window.orderBy(F.desc(count_col))) - F.col(
        "_ties"
    )
    ranks = tie_counts.select(
        count_col, (num_preceding + 1).cast("int").alias(output_col)
    )
    return groups.join(ranks, count_col).select(*groups.columns, output_col)


def paginate_rows(
    df: DataFrame, group_cols: Sequence[str], order_col: str, offset: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows per group, starting at ``offset``, with their ``row_position``.

    Block sizes are computed from the id column alone, and only blocks overlapping the page are read.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit must not be negative")
    end = offset + limit
    blocked, block_cols = _with_block_columns(df, _id_blocks(order_col))
    block_offsets = _compute_block_offsets(blocked, group_cols, F.lit(1), block_cols)
    page_blocks = materialize(
        block_offsets.filter(f"_start < {end} AND _start + _weight > {offset}")
    )
    join_keys = [*group_cols, *block_cols]
    first_id = F.shiftleft(block_cols[0], _ID_BLOCK_BITS[0])
    id_ranges = page_blocks.select(first_id, first_id + (2 ** _ID_BLOCK_BITS[0] - 1))
    return (
        prune_by_ranges(blocked, order_col, id_ranges)
        .join(page_blocks, join_keys)
        .withColumn(
            "row_position",
            F.col("_start") + _preceding_sum(F.lit(1), join_keys, order_col),
        )
        .filter(f"row_position >= {offset} AND row_position < {end}")
        .drop("_start", "_weight", *block_cols)
    )
