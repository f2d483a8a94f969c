"""Evaluation metrics for the trained models, computed in DuckDB from the raw tables."""

from pyspark.sql import DataFrame

from tests.support import connect_duckdb
from tillstream.plans import terms
from tillstream.plans.predictions import FIRST_UNSEEN_DAY


def compute_metrics(result_df: DataFrame, archive: str, sql: str) -> dict:
    """Run ``sql`` with ``result_df`` as the ``result`` table and return its single row as a dict."""
    with connect_duckdb(archive) as conn:
        conn.register("arrow_result", result_df.toArrow())
        conn.execute("CREATE TABLE result AS FROM arrow_result")
        relation = conn.sql(sql)
        (row,) = relation.fetchall()
        return dict(zip(relation.columns, row))


FORECAST_METRICS_SQL = f"""
WITH daily AS (SELECT product_category AS c, purchase_date::DATE AS d, count(*) AS n
               FROM purchases WHERE product_category <> '' GROUP BY ALL)
SELECT sum(abs(forecast - actual)) AS error, sum(abs(coalesce(past.n, 0) - actual)) AS naive_error,
       bool_and(actual = coalesce(now.n, 0) AND isfinite(forecast) AND forecast >= 0) AS sound,
       count(*) = 7 * (SELECT count(DISTINCT c) FROM daily WHERE d < '{FIRST_UNSEEN_DAY}') AS whole
FROM result
LEFT JOIN daily now ON now.c = product_category AND now.d = forecast_day
LEFT JOIN daily past ON past.c = product_category AND past.d = forecast_day - 7"""

SEGMENT_METRICS_SQL = f"""
WITH mixes AS (
    SELECT ip_address, product_category AS c, count(*) AS n,
           n / sum(n) OVER (PARTITION BY ip_address) AS share
    FROM purchases WHERE {terms.IS_VALID_IP} AND product_category <> '' GROUP BY 1, 2),
addresses AS (
    SELECT ip_address, sum(n) AS n, list((c, share) ORDER BY c) AS mix FROM mixes GROUP BY 1),
sizes AS (SELECT segment, count(*) AS size FROM result GROUP BY 1),
squares AS (SELECT sum(share * share) FROM mixes),
within AS (
    SELECT (FROM squares) - sum(s * s / size)
    FROM (SELECT segment, c, sum(share) AS s FROM mixes JOIN result USING (ip_address) GROUP BY ALL)
    JOIN sizes USING (segment)),
overall AS (
    SELECT (FROM squares) - sum(s * s) / (SELECT count(*) FROM result)
    FROM (SELECT sum(share) AS s FROM mixes GROUP BY c))
SELECT (FROM within) / (FROM overall) AS unexplained,
       (SELECT list(segment ORDER BY segment) FROM sizes) AS segments,
       count(DISTINCT mix) = count(DISTINCT (mix, segment)) AS sound,
       bool_and(n IS NOT DISTINCT FROM purchases) AS whole
FROM addresses FULL JOIN result USING (ip_address)"""

RECOMMENDATION_METRICS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT ip_address, product_name, purchase_date < '{FIRST_UNSEEN_DAY}' AS is_past
    FROM {terms.DATED_PURCHASES_WITH_VALID_IP} WHERE product_name <> ''),
history AS (SELECT ip_address, product_name FROM bought WHERE is_past),
future AS (SELECT ip_address, product_name FROM bought WHERE NOT is_past),
offers AS (SELECT ip_address, product_name FROM result),
popular AS (
    SELECT product_name, row_number() OVER (ORDER BY count(*) DESC, product_name) AS rank
    FROM history GROUP BY 1),
baseline AS (
    SELECT ip_address, product_name,
           row_number() OVER (PARTITION BY ip_address ORDER BY rank) AS place
    FROM (SELECT ip_address, unnest(range(1, count(*) + 6)) AS rank FROM history GROUP BY 1)
    JOIN popular USING (rank) ANTI JOIN history USING (ip_address, product_name)
    QUALIFY place <= 5)
SELECT (SELECT count(*) FROM (FROM offers INTERSECT FROM future)) AS hits,
       (SELECT count(*) FROM (SELECT #1, #2 FROM baseline INTERSECT FROM future)) AS baseline_hits,
       (SELECT count(*) FROM result) = (
           SELECT count(*) FROM (FROM offers EXCEPT FROM history)
           WHERE product_name IN (SELECT product_name FROM popular)) AS sound,
       (SELECT list((ip_address, place::BIGINT) ORDER BY ip_address, place) FROM result)
           = (SELECT list((ip_address, place) ORDER BY ip_address, place) FROM baseline) AS whole"""

CATEGORY_METRICS_SQL = """
SELECT avg((predicted_category = known_category)::INT) AS accuracy,
       count(predicted_category) = count(*) AS sound
FROM result"""

PROXY_METRICS_SQL = f"""
WITH flags AS (
    SELECT ip_address, coalesce(bool_or(is_anonymous_proxy = 1), false) AS flagged
    FROM {terms.with_numeric_ip("(SELECT DISTINCT ip_address FROM purchases)")}
    LEFT JOIN {terms.blocks()} ON {terms.ip_in_range()} WHERE address IS NOT NULL GROUP BY 1)
SELECT avg((sign(a.score - b.score) + 1) / 2) AS pairs_won, count(DISTINCT a.ip_address) AS proxies,
       (SELECT bool_and(score BETWEEN 0 AND 1) FROM result) AS sound,
       (SELECT bool_and(flagged IS NOT DISTINCT FROM is_proxy)
        FROM flags FULL JOIN result USING (ip_address)) AS whole
FROM result a JOIN result b ON a.is_proxy > b.is_proxy WHERE a.held_out AND b.held_out"""
