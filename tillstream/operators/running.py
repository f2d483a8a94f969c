"""Running totals over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id, struct

from tillstream.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    terms: Mapping[str, Column],
    slices: Column | None = None,
) -> DataFrame:
    """Add a cumulative sum of each expression in ``terms``, per ``group`` and sorted by ``order``.

    A term named ``x`` adds the columns ``x``, the sum up to and including the current row, and
    ``x_overall``, the group total. A constant term of 1 yields row numbers.

    A plain window would sort each group in a single task. Instead, each group is split into
    contiguous slices that are summed independently, and the group window sees one row per slice.
    ``slices`` gives each row's slice ID and must be non-decreasing along ``order``. By default,
    range partitioning produces evenly sized slices.
    """
    if slices is None:
        partitioned_df = df.repartitionByRange(*group, *order)
        sliced_df = checkpoint(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
    else:
        sliced_df = df.withColumn("_slice", slices)
    # A struct key is null-safe, and serves as both the join key and the window partition key.
    slice_key = struct(*group, "_slice").alias("_part")

    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sliced_df.groupBy(*group, "_slice")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
        .select(
            slice_key,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in terms
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in terms
            ),
        )
    )

    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (coalesce(f"_before_{name}", lit(0)) + F.sum(term).over(running_window)).alias(
            name
        )
        for name, term in terms.items()
    )
    return (
        sliced_df.select("*", slice_key)
        .join(offsets_df, "_part")
        .select(*df.columns, *running_totals, *(f"{name}_overall" for name in terms))
    )
