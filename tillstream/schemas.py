"""Schema definitions for the feeds and tables. Every column is nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
WALL_CLOCK = TimestampNTZType()
CENTS = DecimalType(38)


def columns(*base_schemas: StructType, **dtypes: DataType) -> StructType:
    """Build a schema from ``base_schemas`` followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in dtypes.items()]
    )


DAY = columns(year=INT, month=INT, day=INT)
PURCHASE = columns(
    product_name=TEXT,
    price=DOUBLE,
    purchase_date=WALL_CLOCK,
    product_category=TEXT,
    ip_address=TEXT,
)
DAY_COLUMNS = tuple(DAY.names)
PURCHASE_COLUMNS = tuple(PURCHASE.names)

PURCHASES = columns(PURCHASE, DAY)
DAY_LINES = columns(columns(line=TEXT), DAY)
NETWORKS = columns(
    network=TEXT,
    geoname_id=BIGINT,
    registered_country_geoname_id=BIGINT,
    represented_country_geoname_id=BIGINT,
    is_anonymous_proxy=INT,
    is_satellite_provider=INT,
)
COUNTRIES = columns(
    geoname_id=BIGINT,
    locale_code=TEXT,
    continent_code=TEXT,
    continent_name=TEXT,
    country_iso_code=TEXT,
    country_name=TEXT,
    is_in_european_union=INT,
)
PARTNER_PURCHASES = columns(columns(purchase_id=BIGINT), PURCHASE)
FRAUD_COMPLAINTS = columns(complaint_id=BIGINT, ip_address=TEXT, filed_on=DateType())
EVENT_LINES = columns(line_id=BIGINT, received_at=WALL_CLOCK, line=TEXT)
LANDED_LINES = columns(file_id=BIGINT, folder_date=DateType(), line_no=INT, line=TEXT)
RELEASE_LINES = columns(line_id=BIGINT, line=TEXT)
