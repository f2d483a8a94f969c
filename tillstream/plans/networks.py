"""Queries on IP addresses, CIDR blocks and purchases by network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream.analytics import blocks, subnets
from tillstream.functions import ipv4
from tillstream.plans import terms
from tillstream.sinks.tables import Warehouse
from tillstream.sources.archive import read_table, read_tables


def convert_ip(spark: SparkSession, archive: str, strict: bool = False) -> DataFrame:
    """Convert each purchase's IP to a signed 32-bit integer. Also registers the SQL functions."""
    ipv4.register_sql_functions(spark)
    ip_number = ipv4.convert_ip(col("ip_address"), strict)
    return read_table(spark, archive, "purchases").select(
        "ip_address", ip_number.alias("ip_number")
    )


CONVERT_IP_SQL = f"""
SELECT ip_address, {terms.to_signed_int32("address")} AS ip_number FROM {terms.with_numeric_ip()}"""


def subnet_bounds(spark: SparkSession, archive: str) -> DataFrame:
    """Return each block's first and last host as signed ints. Also registers the SQL functions."""
    ipv4.register_sql_functions(spark)
    network = col("network")
    return read_table(spark, archive, "networks").select(
        network,
        ipv4.subnet_range_start(network).alias("subnet_start"),
        ipv4.subnet_range_end(network).alias("subnet_end"),
    )


SUBNET_BOUNDS_SQL = f"""
SELECT network,
       CASE WHEN prefix > 30 THEN 0 ELSE {terms.to_signed_int32("low + 1")} END AS subnet_start,
       CASE WHEN prefix > 30 THEN 0 ELSE {terms.to_signed_int32("high - 1")} END AS subnet_end
FROM {terms.parse_cidr_blocks()}"""


def ip_in_subnet(
    spark: SparkSession, archive: str, cidr: str = "172.16.0.0/12"
) -> DataFrame:
    """Flag whether each purchase's IP address is in the host range of ``cidr``."""
    in_subnet = ipv4.in_subnet(lit(cidr), col("ip_address"))
    return read_table(spark, archive, "purchases").select(
        "ip_address", "purchase_date", "price", in_subnet.alias("in_subnet")
    )


IP_IN_SUBNET_SQL = f"""
SELECT ip_address, purchase_date, price,
       coalesce(address BETWEEN {terms.address("'172.16.0.1'")}
                            AND {terms.address("'172.31.255.254'")}, false) AS in_subnet
FROM {terms.with_numeric_ip()}"""


def block_spending(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate purchases, distinct buyers and spending by CIDR block."""
    return subnets.block_spending(*read_tables(spark, archive, "purchases", "networks"))


BLOCK_SPENDING_SQL = f"""
SELECT canonical AS network, count(address) AS purchases, count(DISTINCT address) AS addresses,
       {terms.SPENDING} AS total_spending
FROM (SELECT DISTINCT canonical, low, high FROM {terms.blocks()})
LEFT JOIN {terms.with_numeric_ip()} ON {terms.ip_in_range()} GROUP BY canonical"""


def flagged_network_spending(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate each category's purchases and spending via proxies and satellite providers."""
    return subnets.flagged_spending(
        *read_tables(spark, archive, "purchases", "networks")
    )


FLAGGED_NETWORK_SPENDING_SQL = f"""
SELECT product_category, count(*) AS purchases, {terms.SPENDING} AS total_spending,
       count(*) FILTER (proxy) AS proxy_purchases,
       ({terms.EXACT_SPENDING} FILTER (proxy)){terms.AS_DOUBLE} AS proxy_spending,
       count(*) FILTER (satellite) AS satellite_purchases,
       ({terms.EXACT_SPENDING} FILTER (satellite)){terms.AS_DOUBLE} AS satellite_spending
FROM purchases LEFT JOIN (
    SELECT ip_address, bool_or(is_anonymous_proxy = 1) AS proxy,
           bool_or(is_satellite_provider = 1) AS satellite
    FROM {terms.with_numeric_ip()} JOIN {terms.blocks()} ON {terms.ip_in_range()}
    GROUP BY ip_address) USING (ip_address)
GROUP BY product_category"""


def top_uncovered_subnets(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top 100 /24 subnets by number of purchases with no geolocation match."""
    return subnets.top_unmatched_subnets(
        *read_tables(spark, archive, "purchases", "networks")
    )


TOP_UNCOVERED_SUBNETS_SQL = f"""
SELECT {terms.format_cidr("min(address) // 256 * 256", "24")} AS subnet,
       count(*) AS purchases, count(DISTINCT address) AS addresses
FROM {terms.with_numeric_ip()} ANTI JOIN {terms.blocks()} ON {terms.ip_in_range(with_ends=True)}
WHERE address IS NOT NULL
GROUP BY address // 256 ORDER BY 2 DESC, min(address) LIMIT 100"""


def heavy_subnets(spark: SparkSession, archive: str) -> DataFrame:
    """Find subnets of any size with at least 0.5% of purchases, net of nested heavy hitters."""
    return subnets.find_heavy_hitters(read_table(spark, archive, "purchases"))


HEAVY_SUBNETS_SQL = f"""
WITH RECURSIVE valid AS MATERIALIZED (SELECT address FROM {terms.with_numeric_ip()} WHERE address >= 0),
levels(prefix, head, own, purchases, total) AS (
    SELECT 32, address, count(*), count(*), (SELECT count(*) FROM valid) FROM valid GROUP BY address
    UNION ALL
    SELECT prefix - 1, head // 2, sum(CASE WHEN own * 200 < total THEN own ELSE 0 END)::BIGINT,
           sum(purchases)::BIGINT, total
    FROM levels WHERE prefix > 0 GROUP BY prefix, head // 2, total)
SELECT {terms.format_cidr("head << (32 - prefix)", "prefix")} AS network,
       own AS own_purchases, purchases
FROM levels WHERE own * 200 >= total"""


def validate_networks(spark: SparkSession, archive: str) -> DataFrame:
    """Label each network row with its first error that would drop or duplicate purchases."""
    return blocks.validate_blocks(*read_tables(spark, archive, "networks", "countries"))


VALIDATE_NETWORKS_SQL = f"""
SELECT network, geoname_id,
       CASE WHEN prefix IS NULL THEN 'malformed'
            WHEN prefix > 30 THEN 'no_hosts'
            WHEN geoname_id IS NULL THEN 'no_location'
            WHEN NOT EXISTS (FROM countries c WHERE c.geoname_id = b.geoname_id)
                THEN 'unknown_location'
            WHEN NOT EXISTS (FROM {terms.names()} c WHERE c.geoname_id = b.geoname_id)
                THEN 'unnamed_location'
            WHEN count(*) OVER (PARTITION BY canonical) > 1 THEN 'repeated'
            WHEN written <> low THEN 'not_canonical'
            ELSE 'ok' END AS verdict
FROM {terms.parse_cidr_blocks()} b"""


def nested_blocks(spark: SparkSession, archive: str) -> DataFrame:
    """Find nested CIDR blocks and flag those whose location conflicts with their parent's."""
    return blocks.nested(read_table(spark, archive, "networks"))


NESTED_BLOCKS_SQL = f"""
WITH b AS (
    SELECT canonical, prefix, low, high, min(geoname_id) AS id FROM {terms.blocks()} GROUP BY ALL)
SELECT b.canonical AS network, arg_max(wider.canonical, wider.prefix) AS parent,
       arg_min(wider.canonical, wider.prefix) AS root, count(*)::INT AS depth,
       arg_max(coalesce(b.id <> wider.id, false), wider.prefix) AS conflict
FROM b JOIN b wider ON wider.low <= b.low AND b.high <= wider.high AND wider.prefix < b.prefix
GROUP BY b.canonical"""


def aggregate_country_blocks(spark: SparkSession, archive: str) -> DataFrame:
    """Merge each location's CIDR blocks into the smallest equivalent set."""
    return blocks.aggregate_blocks(read_table(spark, archive, "networks"))


AGGREGATE_COUNTRY_BLOCKS_SQL = f"""
WITH b AS (
    SELECT DISTINCT geoname_id, prefix, low, high, size FROM {terms.blocks()}
    WHERE geoname_id IS NOT NULL),
outermost AS (
    FROM b ANTI JOIN b wider ON wider.geoname_id = b.geoname_id
        AND wider.low <= b.low AND b.high <= wider.high AND wider.prefix < b.prefix),
filled AS (
    SELECT geoname_id, width, low >> (32 - width) AS head, sum(size)::BIGINT AS addresses
    FROM (SELECT *, unnest(range(prefix + 1)) AS width FROM outermost)
    GROUP BY ALL HAVING sum(size) = 1::BIGINT << (32 - width))
SELECT geoname_id, {terms.format_cidr("head << (32 - width)", "width")} AS network, addresses
FROM filled ANTI JOIN filled whole ON whole.geoname_id = filled.geoname_id
    AND whole.width = filled.width - 1 AND whole.head = filled.head // 2"""


def install_address_functions(spark: SparkSession, archive: str) -> DataFrame:
    """Register the IPv4 functions in the catalog and call them from a second session."""
    database = Warehouse.scratch(spark).database
    ipv4.register_sql_functions(spark, database)

    new_session = spark.newSession()
    new_session.catalog.setCurrentDatabase(database)
    return new_session.sql(
        """
        WITH addresses AS (SELECT DISTINCT ip_address AS argument FROM {purchases}),
             blocks AS (SELECT DISTINCT network AS argument FROM {networks})
        SELECT 'convert_ip' AS function_name, argument, convert_ip(argument) AS result
        FROM addresses
        UNION ALL SELECT 'subnet_range_start', argument, subnet_range_start(argument) FROM blocks
        UNION ALL SELECT 'subnet_range_end', argument, subnet_range_end(argument) FROM blocks
        """,
        purchases=read_table(new_session, archive, "purchases"),
        networks=read_table(new_session, archive, "networks"),
    )


INSTALL_ADDRESS_FUNCTIONS_SQL = f"""
SELECT 'convert_ip' AS function_name, ip_address AS argument, {terms.to_signed_int32("address")} AS result
FROM {terms.with_numeric_ip()}
UNION SELECT 'subnet_range_start', network, if(prefix > 30, 0, {terms.to_signed_int32("low + 1")})
FROM {terms.parse_cidr_blocks()}
UNION SELECT 'subnet_range_end', network, if(prefix > 30, 0, {terms.to_signed_int32("high - 1")})
FROM {terms.parse_cidr_blocks()}"""
