"""Serialise product counts as ``name:count,name:count`` for consumers of per-category strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sort_array,
    str_to_map,
)

from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.operators.running import with_running_totals


def entry() -> Column:
    """Format a product totals row as ``name:count``, or null if the product name is null."""
    return concat(PRODUCT, lit(":"), col("purchases").cast("string"))


def is_packable() -> Column:
    """Check that the product name contains neither delimiter (``,`` or ``:``)."""
    return ~(col(PRODUCT).contains(",") | col(PRODUCT).contains(":"))


def paginate_sorted_entries(
    product_totals: DataFrame, page_size: int = 10_000
) -> DataFrame:
    """Split each category's sorted ``entries`` into consecutive pages, numbered from 0.

    Concatenating a category's pages gives its full sorted list, which no single task has to hold.
    """
    entries = product_totals.select(CATEGORY, entry().alias("entry")).dropna(
        subset="entry"
    )
    numbered = with_running_totals(
        entries, [CATEGORY], [col("entry")], {"place": lit(1)}
    )
    page = call_function("div", col("place") - 1, lit(page_size)).alias("page")
    sorted_entries = sort_array(collect_list("entry"))
    return numbered.groupBy(CATEGORY, page).agg(sorted_entries.alias("entries"))


def pack(product_totals: DataFrame, pages: int = 1) -> DataFrame:
    """Hash each category's entries by name into at most ``pages`` sorted ``packed`` strings.

    With one page, a category's whole catalogue is a single value. Use more pages if the consumer
    supports it, so that no single value or task has to hold a very large category.
    """
    page = pmod(F.hash(PRODUCT), lit(pages)).alias("page")
    return product_totals.groupBy(CATEGORY, page).agg(
        count(PRODUCT).alias("products"),
        concat_ws(",", sort_array(collect_list(entry()))).alias("packed"),
    )


def parse_packed_maps(packed: DataFrame) -> DataFrame:
    """Parse each non-empty ``packed`` string into a ``counts`` map with string values."""
    counts = str_to_map("packed", lit(","), lit(":"))
    return packed.where(col("packed") != "").withColumn("counts", counts).drop("packed")


def unpack(packed: DataFrame) -> DataFrame:
    """Explode each ``packed`` string into one row per entry."""
    return parse_packed_maps(packed).select(
        CATEGORY, explode("counts").alias("product", "purchases_count")
    )
