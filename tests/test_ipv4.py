import ipaddress

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, lit

from tillstream.functions import ipv4

address_ints = st.integers(0, 2**32 - 1)
address_like_strings = st.lists(
    st.text("0125 9+", max_size=4), min_size=3, max_size=5
).map(".".join)


def evaluate(spark, texts, *columns):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING").select(
        *columns
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in df.collect()]


def to_signed_int(address):
    return int.from_bytes(address.packed, signed=True)


def expected_number(text):
    try:
        return to_signed_int(ipaddress.IPv4Address(text))
    except ValueError:
        return None


@pytest.fixture(params=["column", "sql"], scope="module")
def function(request, spark):
    """Return a factory that applies a named IPv4 function through the Column API or SQL."""
    if request.param == "column":
        return lambda name: getattr(ipv4, name)(col("text"))
    ipv4.register_sql_functions(spark)
    return lambda name: expr(f"{name}(text)")


def test_known_addresses(spark, function):
    cases = {
        "0.0.0.0": 0,
        "1.2.3.4": 16909060,
        "127.255.255.255": 2147483647,
        "128.0.0.0": -2147483648,
        "192.168.1.1": -1062731519,
        "255.255.255.255": -1,
    }
    cases |= dict.fromkeys(
        [None, "", "1.2.3", "256.0.0.1", "01.2.3.4", "1.2.3.4\n", "2001:db8::1"]
    )
    assert evaluate(spark, cases, function("convert_ip")) == list(cases.values())


def test_convert_ip_validates_octet_range_and_leading_zeros(spark, function):
    texts = [f"1.2.{n:0{width}}.4" for n in range(1100) for width in (1, 2, 3)]
    assert evaluate(spark, texts, function("convert_ip")) == list(
        map(expected_number, texts)
    )


@given(
    texts=st.lists(address_like_strings | st.ip_addresses(v=4).map(str), min_size=30)
)
def test_convert_ip_matches_ipaddress_module(spark, function, texts):
    assert evaluate(spark, texts, function("convert_ip")) == list(
        map(expected_number, texts)
    )


def test_known_cidr_blocks(spark, function):
    cases = {
        "1.0.0.0/24": (16777217, 16777470),
        "1.0.0.77/24": (16777217, 16777470),
        "10.0.0.0/8": (167772161, 184549374),
        "128.0.0.0/30": (-2147483647, -2147483646),
        "203.0.113.254/31": (0, 0),
        "203.0.113.9/32": (0, 0),
        "0.0.0.0/0": (1, -2),
    }
    malformed = [None, "", "1.0.0.0", "1.0.0.0/33", "1.0.0.0/08", "1.0.0/32"]
    cases |= dict.fromkeys(malformed, (None, None))
    bounds = function("subnet_range_start"), function("subnet_range_end")
    assert evaluate(spark, cases, *bounds) == list(cases.values())


@given(blocks=st.lists(st.tuples(address_ints, st.integers(0, 30)), min_size=30))
def test_subnet_bounds_match_ipaddress_module(spark, function, blocks):
    texts = [
        f"{ipaddress.IPv4Address(ip_value)}/{prefix}" for ip_value, prefix in blocks
    ]
    networks = [ipaddress.IPv4Network(text, strict=False) for text in texts]
    bounds = evaluate(
        spark, texts, function("subnet_range_start"), function("subnet_range_end")
    )
    assert bounds == [
        (to_signed_int(network[1]), to_signed_int(network[-2])) for network in networks
    ]


def test_format_cidr_returns_canonical_notation(spark):
    texts = ["10.1.2.3/8", "255.255.255.255/32", "9.9.9.9/0", "junk"]
    canonical = evaluate(spark, texts, ipv4.format_cidr(*ipv4.parse_cidr(col("text"))))
    assert canonical == ["10.0.0.0/8", "255.255.255.255/32", "0.0.0.0/0", None]


def test_strict_conversion_fails_only_on_malformed_text(spark):
    strict_expr = ipv4.convert_ip(col("text"), strict=True)
    assert evaluate(spark, [None, "", "0.0.0.1"], strict_expr) == [None, None, 1]
    with pytest.raises(SparkRuntimeException, match="not an IPv4 address: 1.2.3"):
        evaluate(spark, ["1.2.3"], strict_expr)


@pytest.mark.parametrize(
    ("block", "hosts"),
    [
        ("10.0.0.0/30", [1, 2]),
        ("10.0.0.3/30", [1, 2]),
        ("10.0.0.0/31", []),
        ("10.0.0.1/32", []),
        ("junk", []),
    ],
)
def test_in_subnet_matches_only_usable_host_addresses(spark, block, hosts):
    addresses = [f"10.0.0.{n}" for n in range(5)] + [None, "junk"]
    flags = evaluate(spark, addresses, ipv4.in_subnet(lit(block), col("text")))
    assert flags == [n in hosts for n in range(len(addresses))]
