"""Tests for reading and writing text files."""

import json
from datetime import date, datetime

import pytest
from py4j.java_gateway import JavaMember

from tests.support import assert_same_rows, make_purchases_df
from tillstream import schemas
from tillstream.files import FileSystemClient
from tillstream.operators.parsing import parse_purchases
from tillstream.plans import file_steps, report_steps
from tillstream.sinks import text
from tillstream.sources.archive import read_table

DAYS = [date(2019, 3, 31), date(2019, 4, 4), date(2019, 4, 5)]


@pytest.fixture
def one_line_a_day(spark):
    return spark.createDataFrame(
        [(1, day, 1, str(day)) for day in DAYS], schemas.LANDED_LINES
    )


def test_malformed_field_does_not_affect_other_fields(spark):
    # The malformed lines are synthetic test data.
    lines = [
        '"a,1e3,2019-04-05 08:00:00, Books ,1.2,more',
        "a,-1.5,2019-02-29 08:00:00",
    ]
    lines += ["\t", "  "]
    expected = [
        ('"a', None, datetime(2019, 4, 5, 8), " Books ", "1.2"),
        ("a", -1.5, None, None, None),
        ("\t", None, None, None, None),
    ]
    assert_same_rows(
        parse_purchases(spark.createDataFrame(lines, "STRING").toDF("line")), expected
    )


def test_glob_avoids_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    paths = sorted(tmp_path / f"part-{n:03}, 50% [a]" for n in range(200))
    for path in paths:
        path.touch()
    fs = FileSystemClient(spark, str(tmp_path))
    original_call = JavaMember.__call__
    calls = []

    def record_call(member, *args):
        calls.append(member.name)
        return original_call(member, *args)

    monkeypatch.setattr(JavaMember, "__call__", record_call)
    assert fs.glob(str(tmp_path), "part-*") == [f"file:{path}" for path in paths]
    assert fs.glob(str(tmp_path), "none-*") == fs.glob(str(tmp_path), "none") == []
    assert len(calls) < 10


def test_write_fails_if_output_directory_exists(tmp_path, one_line_a_day):
    with pytest.raises(FileExistsError, match="already exists"):
        text.write_hive_day_partitions(one_line_a_day, str(tmp_path))


def test_inferred_and_explicit_schemas_read_same_networks(spark, sample):
    inferred_df = file_steps.inferred_networks(spark, sample)
    assert inferred_df.columns == schemas.NETWORKS.names
    columns = ["network", "geoname_id", "is_anonymous_proxy"]
    explicit_df = file_steps.released_networks(spark, sample)
    assert_same_rows(inferred_df.select(columns), explicit_df.select(columns))


def test_purchases_round_trip_through_text_or_are_quarantined(spark, tmp_path):
    edge_case_rows = [{"price": 1234.5}, {"product_name": None, "price": None}]
    valid_df = make_purchases_df(
        spark, [{"product_name": "\ufeffmarked"}] * 30 + edge_case_rows
    )
    invalid_df = make_purchases_df(
        spark, [{"product_name": "a,b"}, {"product_category": "a\rb"}]
    )
    text.write_purchase_lines(
        valid_df.union(invalid_df), f"{tmp_path}/lines", f"{tmp_path}/aside"
    )
    parsed_df = parse_purchases(spark.read.text(f"{tmp_path}/lines").toDF("line"))
    assert_same_rows(parsed_df, valid_df.select(*schemas.PURCHASE_COLUMNS))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/aside"), invalid_df)


def test_json_pages_concatenate_to_complete_sorted_product_list(spark, awkward_archive):
    pages_df = report_steps.category_entries(spark, awkward_archive, page_size=5)
    pages = pages_df.orderBy("product_category", "page").collect()
    entries = [
        (category, entry) for category, _, page in pages for entry in json.loads(page)
    ]
    expected_df = report_steps.product_entries(spark, awkward_archive).where(
        "entry IS NOT NULL"
    )
    assert entries == expected_df.orderBy("product_category", "entry").collect()
    assert max(page.page for page in pages) > 1
