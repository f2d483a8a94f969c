"""Global and per-group top-k ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc_nulls_last, struct


def top_k(df: DataFrame, metric_col: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``metric_col`` (nulls last), then ascending ``tiebreak_col``."""
    return df.orderBy(desc_nulls_last(metric_col), asc_nulls_first(tiebreak_col)).limit(
        k
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, with a 1-based row number ``place``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles at most
    ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= k)


def filter_by_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    metric_col: str,
    last: int,
    first: int = 1,
    dense: bool = False,
) -> DataFrame:
    """Add a per-group ``rank`` and keep the rows ranked ``first`` to ``last``, inclusive.

    Rows are ranked by descending ``metric_col``, nulls last. Ties share a rank and leave a gap
    after them unless ``dense`` is set.

    A per-task limit cannot drop tied rows, so a window over all rows would shuffle a long tail of
    equal counts to a single task. Instead, each group's distinct values are ranked and joined back.
    At most ``last`` remain per group, and Spark broadcasts them once their size is known.
    """
    order_by = desc_nulls_last(metric_col)
    join_key = struct(*group_cols, metric_col)
    value_counts_df = df.groupBy(*group_cols, metric_col).agg(count("*").alias("ties"))
    preceding_count = F.sum("ties").over(
        Window.partitionBy(*group_cols).orderBy(order_by)
    ) - col("ties")
    rank = col("place") if dense else preceding_count + 1
    ranks_df = (
        top_k_per_group(value_counts_df, group_cols, [order_by], last)
        .select(join_key.alias("_ranked"), rank.alias("rank"))
        .where(col("rank").between(first, last))
        .withColumn("rank", col("rank").cast("int"))
    )
    return df.join(ranks_df, join_key == col("_ranked")).drop("_ranked")
