"""Full intermediate results of the reports, for drilling down into unexpected figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    desc,
    desc_nulls_last,
    lit,
    map_values,
    size,
    to_json,
)

from tillstream import schemas
from tillstream.analytics import countries, geolocation, packing, sales
from tillstream.analytics.sales import CATEGORY, PRODUCT
from tillstream.functions import ipv4, money, wire
from tillstream.operators import ranking
from tillstream.operators.running import with_running_totals
from tillstream.plans import terms
from tillstream.session import get_shuffle_partitions
from tillstream.sources.archive import read_table, read_tables


def _compute_totals(spark: SparkSession, archive: str, *keys: str) -> DataFrame:
    return sales.aggregate_totals(read_table(spark, archive, "purchases"), *keys)


def _read_geo_inputs(spark: SparkSession, archive: str) -> list[DataFrame]:
    return read_tables(spark, archive, "purchases", "networks", "countries")


def sold_items(spark: SparkSession, archive: str) -> DataFrame:
    """Return the purchase columns used by the product reports, without the IP address and date."""
    purchases = read_table(spark, archive, "purchases")
    items = purchases.drop("ip_address", "purchase_date", *schemas.DAY_COLUMNS)
    return items.withColumnsRenamed({PRODUCT: "product", CATEGORY: "category"})


SOLD_ITEMS_SQL = """
SELECT product_name AS product, price, product_category AS category FROM purchases"""


def encoded_purchases(spark: SparkSession, archive: str) -> DataFrame:
    """Return each purchase's price and IP address with the integer encodings the reports use."""
    purchases = read_table(spark, archive, "purchases").select("price", "ip_address")
    return purchases.withColumns(
        {
            "cents": money.cents(col("price")),
            "address": ipv4.parse_address(col("ip_address")),
        }
    )


ENCODED_PURCHASES_SQL = f"""
SELECT price, ip_address, ({terms.EXACT_PRICE} * 100)::BIGINT AS cents, address
FROM {terms.with_numeric_ip()}"""


def refunds_and_giveaways(spark: SparkSession, archive: str) -> DataFrame:
    """Return purchases priced at zero or less, which are counted but generate no revenue."""
    return read_table(spark, archive, "purchases").where(col("price") <= 0)


REFUNDS_AND_GIVEAWAYS_SQL = "FROM purchases WHERE price <= 0"


def regularly_priced(spark: SparkSession, archive: str) -> DataFrame:
    """Return purchases priced within the inclusive range allowed for producers."""
    return read_table(spark, archive, "purchases").where(
        col("price").between(0, wire.MAX_PRICE)
    )


REGULARLY_PRICED_SQL = "FROM purchases WHERE price BETWEEN 0 AND 300"


def category_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count purchases per category."""
    return _compute_totals(spark, archive, CATEGORY).drop("cents")


CATEGORY_COUNTS_SQL = (
    "SELECT product_category, count(*) AS purchases FROM purchases GROUP BY ALL"
)


def named_category_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count purchases with a non-null product name per category."""
    return sales.named_category_counts(read_table(spark, archive, "purchases"))


NAMED_CATEGORY_COUNTS_SQL = """
SELECT product_category, count(product_name) AS purchases FROM purchases GROUP BY ALL"""


def category_spending(spark: SparkSession, archive: str) -> DataFrame:
    """Return total spending per category."""
    return _compute_totals(spark, archive, CATEGORY).select(
        CATEGORY, sales.amount_spent()
    )


CATEGORY_SPENDING_SQL = f"""
SELECT product_category, {terms.SPENDING} AS total_spending FROM purchases GROUP BY 1"""


def categories_by_spending(spark: SparkSession, archive: str) -> DataFrame:
    """Return all categories in descending order of spending."""
    sorted_totals = _compute_totals(spark, archive, CATEGORY).orderBy(
        desc_nulls_last("cents"), CATEGORY
    )
    return sorted_totals.select(CATEGORY, sales.amount_spent())


CATEGORIES_BY_SPENDING_SQL = (
    f"{CATEGORY_SPENDING_SQL} ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"
)


def category_places(spark: SparkSession, archive: str) -> DataFrame:
    """Rank all categories by purchase count, including those outside the top ten."""
    order_by = [desc("purchases"), asc(CATEGORY)]
    ranked = with_running_totals(
        category_counts(spark, archive), [], order_by, {"place": lit(1)}
    )
    return ranked.drop("place_overall")


CATEGORY_PLACES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY purchases DESC, product_category NULLS FIRST) AS place
FROM ({CATEGORY_COUNTS_SQL})"""


def product_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count purchases per category and product."""
    return _compute_totals(spark, archive, CATEGORY, PRODUCT).drop("cents")


PRODUCT_COUNTS_SQL = """
SELECT product_category, product_name, count(*) AS purchases FROM purchases GROUP BY ALL"""


def product_spending(spark: SparkSession, archive: str) -> DataFrame:
    """Return total spending per category and product."""
    return _compute_totals(spark, archive, CATEGORY, PRODUCT).select(
        CATEGORY, PRODUCT, sales.amount_spent()
    )


PRODUCT_SPENDING_SQL = f"""
SELECT product_category, product_name, {terms.SPENDING} AS total_spending
FROM purchases GROUP BY 1, 2"""


def best_sellers(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten products by purchase count across all categories."""
    return ranking.top_k(
        _compute_totals(spark, archive, PRODUCT).drop("cents"), "purchases", PRODUCT, 10
    )


BEST_SELLERS_SQL = """
SELECT product_name, count(*) AS purchases FROM purchases
GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10"""


def leading_products(spark: SparkSession, archive: str) -> DataFrame:
    """Return the products ranked in each category's top ten, with rank gaps after ties."""
    return ranking.filter_by_rank(
        product_counts(spark, archive), [CATEGORY], "purchases", last=10
    )


_BY_PURCHASES = "OVER (PARTITION BY product_category ORDER BY purchases DESC)"

LEADING_PRODUCTS_SQL = f"""
SELECT *, (rank() {_BY_PURCHASES})::INT AS rank FROM ({PRODUCT_COUNTS_SQL}) QUALIFY rank <= 10"""


def leading_products_dense(spark: SparkSession, archive: str) -> DataFrame:
    """Return the products in each category's top three dense ranks by purchase count."""
    counts = product_counts(spark, archive)
    return ranking.filter_by_rank(counts, [CATEGORY], "purchases", last=3, dense=True)


LEADING_PRODUCTS_DENSE_SQL = f"""
SELECT *, (dense_rank() {_BY_PURCHASES})::INT AS rank
FROM ({PRODUCT_COUNTS_SQL}) QUALIFY rank <= 3"""


def third_product_numeric(spark: SparkSession, archive: str) -> DataFrame:
    """Return the warehouse product report with counts sorted numerically instead of as strings."""
    totals = _compute_totals(spark, archive, CATEGORY, PRODUCT)
    return sales.products_at_dense_rank(totals, counts_as_text=False)


THIRD_PRODUCT_NUMERIC_SQL = f"""
SELECT product_category, product_name AS product, purchases::VARCHAR AS purchases_count,
       (dense_rank() {_BY_PURCHASES})::INT AS rank
FROM ({PRODUCT_COUNTS_SQL}) WHERE product_name IS NOT NULL QUALIFY rank = 3"""


def product_counts_as_text(spark: SparkSession, archive: str) -> DataFrame:
    """Return product counts cast to strings, the sort key of the warehouse product report."""
    return product_counts(spark, archive).withColumn(
        "purchases", col("purchases").cast("string")
    )


PRODUCT_COUNTS_AS_TEXT_SQL = f"""
SELECT * REPLACE (purchases::VARCHAR AS purchases) FROM ({PRODUCT_COUNTS_SQL})"""


def product_entries(spark: SparkSession, archive: str) -> DataFrame:
    """Return each product's ``name:count`` entry in the packed format."""
    return product_counts(spark, archive).select(
        CATEGORY, packing.entry().alias("entry")
    )


PRODUCT_ENTRIES_SQL = f"""
SELECT product_category, product_name || ':' || purchases AS entry FROM ({PRODUCT_COUNTS_SQL})"""


def category_entries(
    spark: SparkSession, archive: str, page_size: int = 10_000
) -> DataFrame:
    """Return each category's sorted entries as paginated JSON arrays."""
    pages = packing.paginate_sorted_entries(product_counts(spark, archive), page_size)
    return pages.withColumn("entries", to_json("entries"))


def packed_map_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Return product and purchase counts per category, as parsed back from the packed maps."""
    counts = product_counts(spark, archive).where(packing.is_packable())
    parsed_maps = packing.parse_packed_maps(
        packing.pack(counts, pages=get_shuffle_partitions(spark))
    )
    page_total = aggregate(
        map_values("counts"),
        lit(0).cast("bigint"),
        lambda acc, count: acc + count.cast("bigint"),
    )
    return parsed_maps.groupBy(CATEGORY).agg(
        F.sum(size("counts")).alias("products"), F.sum(page_total).alias("purchases")
    )


PACKED_MAP_TOTALS_SQL = """
SELECT product_category, count(DISTINCT product_name) AS products, count(*) AS purchases
FROM purchases WHERE NOT regexp_matches(product_name, '[,:]') GROUP BY ALL"""


def named_locations(spark: SparkSession, archive: str) -> DataFrame:
    """Return the locations with a non-empty country name."""
    return geolocation.filter_named_locations(read_table(spark, archive, "countries"))


NAMED_LOCATIONS_SQL = "FROM countries WHERE length(country_name) > 0"


def country_names(spark: SparkSession, archive: str) -> DataFrame:
    """Return the lookup table with one country name per location ID."""
    return geolocation.build_country_lookup(read_table(spark, archive, "countries"))


COUNTRY_NAMES_SQL = f"FROM {terms.names()}"


def block_locations(spark: SparkSession, archive: str) -> DataFrame:
    """Join each CIDR block to every country name for its location ID."""
    joined = geolocation.join_locations(
        *read_tables(spark, archive, "networks", "countries")
    )
    return joined.select("network", "geoname_id", "country_name")


BLOCK_LOCATIONS_SQL = """
SELECT network, geoname_id, country_name FROM networks JOIN countries USING (geoname_id)"""


def purchase_blocks(spark: SparkSession, archive: str) -> DataFrame:
    """Join purchases to every CIDR block whose host range contains their IP, then to countries."""
    purchases, networks, locations = _read_geo_inputs(spark, archive)
    matches = geolocation.join_blocks(
        purchases, networks.select("network", "geoname_id")
    )
    return geolocation.join_locations(matches, locations).select(
        "ip_address", "purchase_date", "price", "network", "geoname_id", "country_name"
    )


PURCHASE_BLOCKS_SQL = f"""
SELECT ip_address, purchase_date, price, network, geoname_id, country_name
FROM {terms.join_all_geo_matches()}"""


def purchase_ranges(spark: SparkSession, archive: str) -> DataFrame:
    """Join each purchase to every matching IP range, with addresses as signed integers."""
    network = col("network")
    return geolocation.join_all_country_matches(
        *_read_geo_inputs(spark, archive)
    ).select(
        "price",
        ipv4.convert_ip(col("ip_address")).alias("ip_number"),
        ipv4.subnet_range_start(network).alias("subnet_start"),
        ipv4.subnet_range_end(network).alias("subnet_end"),
        "country_name",
    )


PURCHASE_RANGES_SQL = f"""
SELECT price, {terms.to_signed_int32("address")} AS ip_number, {terms.to_signed_int32("low + 1")} AS subnet_start,
       {terms.to_signed_int32("high - 1")} AS subnet_end, country_name
FROM {terms.join_all_geo_matches()}"""


def located_purchases(spark: SparkSession, archive: str) -> DataFrame:
    """Return the purchases included in the country report, with their country."""
    geolocated = geolocation.located(*_read_geo_inputs(spark, archive))
    return geolocated.select("ip_address", "price", "country")


LOCATED_PURCHASES_SQL = (
    f"SELECT ip_address, price, country FROM {terms.GEOLOCATED_PURCHASES}"
)


def country_matches(spark: SparkSession, archive: str) -> DataFrame:
    """Return match count and spending per country, counting every matching CIDR block."""
    totals = countries.all_match_totals(*_read_geo_inputs(spark, archive))
    return totals.select(
        "country", col("purchases").alias("matches"), sales.amount_spent()
    )


COUNTRY_MATCHES_SQL = f"""
SELECT coalesce(country_name, '') AS country, count(*) AS matches,
       {terms.SPENDING} AS total_spending
FROM {terms.join_all_geo_matches()} GROUP BY 1"""


def country_hosts(spark: SparkSession, archive: str) -> DataFrame:
    """Count IP ranges and hosts per country name using the IPv4 SQL functions."""
    ipv4.register_sql_functions(spark)
    return spark.sql(
        """
        WITH ranges AS (
            SELECT geoname_id, subnet_range_end(network) - subnet_range_start(network) AS span
            FROM {networks})
        SELECT country_name, count(*) AS ranges, sum(hosts) AS hosts
        FROM (SELECT geoname_id, pmod(span, 4294967296) + 1 AS hosts FROM ranges WHERE span <> 0)
        JOIN {countries} USING (geoname_id)
        GROUP BY country_name
        """,
        networks=read_table(spark, archive, "networks"),
        countries=read_table(spark, archive, "countries"),
    )


COUNTRY_HOSTS_SQL = f"""
SELECT country_name, count(*) AS ranges, sum(size - 2)::BIGINT AS hosts
FROM {terms.blocks()} JOIN countries USING (geoname_id) WHERE prefix <= 30 GROUP BY ALL"""
