"""Queries that parse, validate and format raw text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillstream import scratch
from tillstream.analytics import blocks
from tillstream.functions import times, wire
from tillstream.jobs import load
from tillstream.plans import restore, terms
from tillstream.schemas import PURCHASE_COLUMNS
from tillstream.sinks import text
from tillstream.sinks.tables import Batch, Warehouse
from tillstream.sources import release
from tillstream.sources.archive import read_table

_RELEASE_FILES = ("network_lines", "country_lines")


def extract_event_time(spark: SparkSession, archive: str) -> DataFrame:
    """Extract each raw line's event time as text, epoch milliseconds and a partition path."""
    lines = read_table(spark, archive, "event_lines")
    extracted = lines.select(
        "line_id", wire.event_time_text(col("line")).alias("time_text")
    )
    event_time = times.parse_date_time(col("time_text"))
    return extracted.withColumns(
        {
            "event_millis": times.epoch_millis(event_time),
            "folder": times.format_day_path(event_time),
        }
    )


EXTRACT_EVENT_TIME_SQL = f"""
SELECT line_id, {terms.EVENT_TIME_TEXT} AS time_text, epoch_ms({terms.EVENT_TIME}) AS event_millis,
       strftime({terms.EVENT_TIME}, '%Y/%m/%d') AS folder
FROM event_lines"""


def validate_event_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Load valid lines as purchases, quarantine the rest and return each validation result."""
    lines = read_table(spark, archive, "event_lines")
    valid, quarantined = load.load_with_quarantine(
        lines, Warehouse.scratch(spark), Batch(archive, 0)
    )
    failures = quarantined.read().select("line_id", "verdict")
    return failures.union(valid.read().select("line_id", lit("ok")))


VALIDATE_EVENT_LINES_SQL = f"""
SELECT line_id,
       CASE WHEN trim(line, ' ') = '' THEN 'blank'
            WHEN len(f) <> 5 THEN 'field_count'
            WHEN product_name IS NULL THEN 'no_product'
            WHEN price IS NULL THEN 'bad_price'
            WHEN price < 0 OR price > 300 THEN 'price_range'
            WHEN purchase_date IS NULL THEN 'bad_date'
            WHEN product_category IS NULL THEN 'no_category'
            WHEN {terms.address()} IS NULL THEN 'bad_address'
            ELSE 'ok' END AS verdict
FROM {terms.parse_purchase_lines("event_lines")}"""


def recover_broken_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Load the purchases that can be recovered from malformed lines and quarantine the rest."""
    lines = read_table(spark, archive, "event_lines")
    warehouse = Warehouse.scratch(spark)
    recovered, quarantined = load.load_recovered_lines(
        lines, warehouse, Batch(archive, 0)
    )
    status = lit("recovered").alias("status")
    recovered_rows = recovered.read().select("line_id", status, *PURCHASE_COLUMNS)
    quarantined_rows = quarantined.read().select(
        "line_id", lit("quarantined").alias("status")
    )
    return recovered_rows.unionByName(quarantined_rows, allowMissingColumns=True)


_NORMALIZED_TIME = terms.parse_timestamp(
    r"regexp_replace(x, '^(.{10})[ T\t](.{8})(\.\d+)?$', '\1 \2')"
)

RECOVER_BROKEN_LINES_SQL = rf"""
WITH broken AS (
    SELECT line_id, f FROM {terms.parse_purchase_lines("event_lines")}
    WHERE trim(line, ' ') <> '' AND (len(f) <> 5 OR purchase_date IS NULL)),
timed AS (
    SELECT line_id, f, min(n) AS n, min({_NORMALIZED_TIME}) AS purchase_date
    FROM (SELECT *, unnest(f) AS x, generate_subscripts(f, 1) AS n FROM broken)
    WHERE {_NORMALIZED_TIME} IS NOT NULL
    GROUP BY ALL HAVING count(*) = 1 AND min(n) BETWEEN 3 AND len(f) - 2),
priced AS (
    SELECT *, coalesce(list_min([i FOR i IN range(2, n) IF regexp_full_match(
                  array_to_string(f[i:n - 1], ','), '-?\d{{1,3}}(,\d{{3}})+\.\d\d')]),
               n - 1) AS first,
           array_to_string(f[first:n - 1], '') AS amount
    FROM timed)
SELECT line_id, if(n IS NULL, 'quarantined', 'recovered') AS status,
       nullif(array_to_string(p.f[1:first - 1], ','), '') AS product_name,
       CASE WHEN regexp_full_match(amount, '-?\d+(\.\d+)?') THEN amount::DOUBLE END AS price,
       purchase_date, nullif(p.f[n + 1], '') AS product_category,
       nullif(p.f[n + 2], '') AS ip_address
FROM broken LEFT JOIN priced p USING (line_id)"""


def format_event_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Serialize the stored purchases to wire-format lines for replay or export."""
    output_dir = scratch.new_scratch_path(spark)
    purchases = read_table(spark, archive, "purchases")
    text.write_purchase_lines(
        purchases, f"{output_dir}/lines", f"{output_dir}/set_aside"
    )
    return spark.read.text(f"{output_dir}/lines").toDF("line")


FORMAT_EVENT_LINES_SQL = rf"""
SELECT concat(product_name, ',', {terms.EXACT_PRICE}, ',',
              strftime(purchase_date, '%Y-%m-%d %H:%M:%S'), ',',
              product_category, ',', ip_address) AS line
FROM purchases
WHERE NOT regexp_matches(concat(product_name, product_category, ip_address), '[,\r\n]')"""


def infer_geodata_schema(spark: SparkSession, archive: str) -> DataFrame:
    """Infer column names and types from the files of the next geolocation release."""
    release_dirs = restore.restore_release_files(Warehouse.scratch(spark), archive)
    networks, countries = (
        release.infer_columns(spark, release_dir).select(lit(name).alias("source"), "*")
        for name, release_dir in zip(_RELEASE_FILES, release_dirs)
    )
    return networks.union(countries)


INFER_GEODATA_SCHEMA_SQL = " UNION ALL ".join(rf"""
    SELECT '{name}' AS source, n::INT AS field_no, max(x) FILTER (is_header) AS column_name,
           CASE WHEN count(v) = 0 THEN 'string'
                WHEN count(try_cast(whole AS INT)) = count(v) THEN 'int'
                WHEN count(try_cast(whole AS BIGINT)) = count(v) THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                    THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(v) AS filled
    FROM (SELECT *, if(is_header, NULL, x) AS v, regexp_extract(v, '^[+-]?\d+$') AS whole
          FROM (SELECT is_header, unnest(f) AS x, generate_subscripts(f, 1) AS n
                FROM {terms.parse_quoted_fields(name)} WHERE trim(line, ' ') <> ''))
    GROUP BY n HAVING bool_or(is_header)""" for name in _RELEASE_FILES)


def split_country_names(spark: SparkSession, archive: str) -> DataFrame:
    """Build the ID-to-name lookup with a naive comma split and flag the names it truncates."""
    lines = release.data_lines(read_table(spark, archive, "country_lines"))
    return blocks.parse_names_ignoring_quotes(lines)


SPLIT_COUNTRY_NAMES_SQL = """
SELECT f[1] AS geoname_id, regexp_replace(regexp_replace(f[6], '^"', ''), '"$', '') AS country_name,
       f[6] LIKE '"%' AND f[6] NOT LIKE '%"' AS cut
FROM (SELECT line_id, string_split(line, ',') AS f FROM country_lines ORDER BY line_id OFFSET 1)
WHERE country_name <> ''
QUALIFY line_id = max(line_id) OVER (PARTITION BY geoname_id)"""
