"""Reports comparing our shop with the partner shop, and on complaints about buyers in either."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trim, when, zeroifnull

from tillstream.analytics.buyers import ADDRESS
from tillstream.analytics.sales import CATEGORY, aggregate_totals
from tillstream.functions import money
from tillstream.operators.address_index import NO_ADDRESS, AddressIndex, with_address
from tillstream.schemas import PURCHASE_COLUMNS


def union_shop_purchases(
    own_purchases: DataFrame, partner_purchases: DataFrame
) -> DataFrame:
    """Union the purchases of both shops, marking their source with an ``is_own`` flag."""
    flagged = own_purchases.select(*PURCHASE_COLUMNS, lit(True).alias("is_own"))
    return flagged.union(partner_purchases.select(*PURCHASE_COLUMNS, lit(False)))


def buyer_overlap(purchases: DataFrame) -> DataFrame:
    """Count each shop's purchases and buyers, and their shared buyers, per category.

    Expects the output of ``union_shop_purchases``. All purchases are counted, but only valid
    addresses count as buyers.
    """
    by_buyer = with_address(purchases).groupBy(CATEGORY, "ip_value")
    counts = by_buyer.agg(
        count_if("is_own").alias("own"), count_if(~col("is_own")).alias("partner")
    )
    is_own_buyer, is_partner_buyer = (
        (col("ip_value") != NO_ADDRESS) & (col(shop) > 0) for shop in ("own", "partner")
    )
    return counts.groupBy(CATEGORY).agg(
        F.sum("own").alias("own_purchases"),
        F.sum("partner").alias("partner_purchases"),
        count_if(is_own_buyer).alias("own_buyers"),
        count_if(is_partner_buyer).alias("partner_buyers"),
        count_if(is_own_buyer & is_partner_buyer).alias("shared_buyers"),
    )


def complaints_per_address(complaints: DataFrame) -> DataFrame:
    """Count ``complaints`` per address, trimming surrounding spaces first."""
    return complaints.groupBy(trim(ADDRESS).alias(ADDRESS)).agg(
        count("*").alias("complaints")
    )


def complaints_by_country(
    purchases: DataFrame, complaints: DataFrame, country_index: AddressIndex
) -> DataFrame:
    """Aggregate buyers, buyers with complaints, complaints and spending at risk by country.

    Spending at risk is all spending by buyers with complaints. Valid addresses without a country
    are grouped under null. Complaints about addresses with no purchases are excluded.
    """
    address_totals = aggregate_totals(
        with_address(purchases).where(col("ip_value") != NO_ADDRESS), "ip_value"
    )
    complaint_counts = with_address(complaints_per_address(complaints)).where(
        col("ip_value") != NO_ADDRESS
    )
    geolocated = country_index.attach(
        address_totals.join(complaint_counts, "ip_value", "left"), skewed=False
    )
    cents_at_risk = F.sum(when(col("complaints") > 0, col("cents")))
    return geolocated.groupBy("country").agg(
        count("*").alias("buyers"),
        count("complaints").alias("complained_of"),
        zeroifnull(F.sum("complaints")).alias("complaints"),
        money.cents_to_double(cents_at_risk).alias("spending_at_risk"),
    )
