"""Queries on partner shop purchases and cardholder fraud complaints."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import geolocation, partners
from tillstream.plans import terms
from tillstream.sources.archive import read_tables

_BOTH_SHOPS = f"""(
SELECT {terms.PURCHASE_SELECT_LIST}, true AS own FROM purchases
UNION ALL SELECT {terms.PURCHASE_SELECT_LIST}, false FROM partner_purchases)"""


def _read_both_shops(spark: SparkSession, archive: str) -> DataFrame:
    return partners.union_shop_purchases(
        *read_tables(spark, archive, "purchases", "partner_purchases")
    )


def shop_buyer_overlap(spark: SparkSession, archive: str) -> DataFrame:
    """Count each shop's purchases and buyers, and the buyers common to both, by category."""
    return partners.buyer_overlap(_read_both_shops(spark, archive))


SHOP_BUYER_OVERLAP_SQL = f"""
SELECT product_category, count(*) FILTER (own) AS own_purchases,
       count(*) FILTER (NOT own) AS partner_purchases,
       count(DISTINCT address) FILTER (own) AS own_buyers,
       count(DISTINCT address) FILTER (NOT own) AS partner_buyers,
       own_buyers + partner_buyers - count(DISTINCT address) AS shared_buyers
FROM {terms.with_numeric_ip(_BOTH_SHOPS)} GROUP BY product_category"""


def complaints_by_country(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate complaints and the reported buyers' spending by country, across both shops."""
    complaints, *geodata = read_tables(
        spark, archive, "fraud_complaints", "networks", "countries"
    )
    country_index = geolocation.build_country_index(*geodata)
    return partners.complaints_by_country(
        _read_both_shops(spark, archive), complaints, country_index
    )


COMPLAINTS_BY_COUNTRY_SQL = f"""
WITH buyers AS (
    SELECT country, ip_address AS buyer, {terms.EXACT_SPENDING} AS spent,
           (SELECT count(*) FROM fraud_complaints WHERE trim(ip_address, ' ') = p.ip_address) AS n
    FROM {terms.with_country(_BOTH_SHOPS)} p WHERE {terms.IS_VALID_IP} GROUP BY 1, 2)
SELECT country, count(*) AS buyers, count(*) FILTER (n > 0) AS complained_of,
       sum(n)::BIGINT AS complaints,
       (sum(spent) FILTER (n > 0)){terms.AS_DOUBLE} AS spending_at_risk
FROM buyers GROUP BY country"""
