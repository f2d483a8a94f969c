"""Generate a small test archive with a high density of edge cases. All values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from ipaddress import ip_address, ip_network

from tillstream import schemas

PLAIN_NAMES = ["atlas", "banjo", "cello", "diary", "flute", "glove", "kayak", "novel"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " atlas",
    "Atlas ",
    "a,b",
    "a:b",
    '"quoted"',
    "\\N",
    "null",
    "café",
    "café",
    "ｚ",
    "\U0001f381",
    "tab\t",
    "two\nlines",
    "return\r",
    "x" * 5000,
    "\ufeffmarked",
    "\ufeff",
]
EDGE_CASE_PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    1e16,
    9e15,
    -9e15,
    0.0,
    -0.0,
    -0.004,
    0.005,
]
EDGE_CASE_PRICES += [1.005, 2.675, -2.675, 1e-7, 300.0, 300.01, 1234567890.125]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1, 1, 8),
    datetime(1582, 10, 10, 12),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 11, 3, 1, 30),
    datetime(9999, 12, 31, 23, 59, 59),
]
INVALID_ADDRESSES = [
    None,
    "",
    "1.2.3",
    "1.2.3.4.5",
    "256.0.0.1",
    "01.2.3.4",
    "1.2.3.4 ",
    "1.2.3.4\n",
]
INVALID_ADDRESSES += [
    "+1.2.3.4",
    "١.2.3.4",
    "2001:db8::1",
    "1..3.4",
    "99999999999.0.0.1",
]
BLOCKS = [
    "0.0.0.0/24",
    "10.0.0.0/8",
    "10.0.0.0/15",
    "10.0.0.0/16",
    "10.1.0.0/16",
    "10.0.0.77/24",
]
BLOCKS += [
    "10.0.0.0/24",
    "10.0.1.0/24",
    "10.0.0.0/30",
    "10.0.0.4/30",
    "10.0.0.8/31",
    "10.0.0.9/32",
]
BLOCKS += ["10.255.255.252/30", "127.255.255.0/24", "128.0.0.0/30", "172.16.0.0/12"]
BLOCKS += ["255.255.255.0/24", "255.255.255.255/32", "192.0.2.0/25", "192.0.2.128/25"]
INVALID_BLOCKS = [
    None,
    "",
    "10.0.0.0",
    "10.0.0.0/33",
    "10.0.0.0/08",
    " 10.0.0.0/8",
    "2001:db8::/32",
]
INVALID_BLOCKS += ["10.0.0.0/8/8", "10.0.0/8"]
EDGE_CASE_PRICE_STRINGS = ["", "abc", "1.", ".5", "+1", "1e3", " 1", "1,234.50", "NaN"]
EDGE_CASE_PRICE_STRINGS += ["-0.00", "007", "301"]
EDGE_CASE_TIMESTAMP_STRINGS = [
    "",
    "2019-02-29 00:00:00",
    "2019-04-04 24:00:00",
    "2019-04-04T10:00:00",
]
EDGE_CASE_TIMESTAMP_STRINGS += [
    "0000-01-01 00:00:00",
    "2019-04-04\t10:00:00",
    "2019-4-4 10:00:00",
]
EDGE_CASE_TIMESTAMP_STRINGS += [
    "2019-04-04 10:00:00.5",
    "2019-04-04 10:00:60",
    "0001-01-02 00:00:00",
]
EDGE_CASE_TIMESTAMP_STRINGS += [
    "2019-03-10 02:30:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59",
]
EDGE_CASE_LINES = ["", "   ", "\t", ",,,,", "junk"]
EDGE_CASE_LINES += ["\ufeff", "\ufeff\ufeffa,1.00,2019-04-07 10:00:00,\ufeffb,10.0.0.5"]
EDGE_CASE_LINES += [
    "a,b,-12,345,678.00,2019-04-04T10:00:00.25,c,d,e",
    "1,234.50,2019-04-04 10:00:00,,,",
]
EDGE_CASE_LINES += ["a,1.00,2019-04-04 10:00:00", "x,2019-04-05 10:00:00,y"]
EDGE_CASE_LINES += [
    "a,1,2019-19-39 29:00:00,b,2019-04-05 10:00:00,c",
    '"a,1.00,2019-04-06 10:00:00,b,',
]
COUNTRY_NAMES = [
    None,
    "",
    "Arland",
    "Arland",
    "Isles, Outer",
    'The "Rock"',
    " Edge ",
    "Île",
]
COUNTRY_NAMES += [f"Land {letter}" for letter in "ABCDEFGH"]
EDGE_CASE_RELEASE_LINES = ["", "  ", "\t", ",", "#1,2", '"",""', "7,x,,,,,,,,extra"]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def maybe_edge_case(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.25 else default

    def make_address():
        block = ip_network(rng.choice(BLOCKS), strict=False)
        near_boundary = int(rng.choice([block[0], block[-1]])) + rng.randint(-2, 2)
        valid_address = rng.choice(["10.0.0.5", str(ip_address(near_boundary % 2**32))])
        return maybe_edge_case(valid_address, INVALID_ADDRESSES)

    def make_timestamp():
        step = rng.choice(
            [timedelta(seconds=7.5), timedelta(minutes=30), timedelta(hours=11)]
        )
        return datetime(2019, 4, 3, 23, 59) + rng.randrange(30) * step

    def make_name():
        return maybe_edge_case(rng.choice(PLAIN_NAMES), EDGE_CASE_TEXTS)

    def make_purchase():
        event_time = make_timestamp()
        partition_time = maybe_edge_case(
            event_time, [datetime(2019, 1, 31), datetime(2019, 4, 5)]
        )
        price = maybe_edge_case(rng.randrange(40) / 4, EDGE_CASE_PRICES)
        return (
            make_name(),
            price,
            maybe_edge_case(event_time, EDGE_CASE_TIMESTAMPS),
            make_name(),
            make_address(),
            *partition_time.timetuple()[:3],
        )

    def make_event_line():
        price = maybe_edge_case(f"{rng.randrange(40) / 4:.2f}", EDGE_CASE_PRICE_STRINGS)
        timestamp = maybe_edge_case(
            f"{make_timestamp():%Y-%m-%d %H:%M:%S}", EDGE_CASE_TIMESTAMP_STRINGS
        )
        fields = [
            make_name(),
            price,
            timestamp,
            make_name(),
            make_address(),
            *maybe_edge_case([], [["more"]]),
        ]
        return maybe_edge_case(
            ",".join(field or "" for field in fields), EDGE_CASE_LINES
        )

    def make_network():
        ids = [maybe_edge_case(rng.randrange(16), [None, 99, 2**40]) for _ in range(3)]
        flags = [maybe_edge_case(0, [None, 1, 2]) for _ in range(2)]
        return (maybe_edge_case(rng.choice(BLOCKS), INVALID_BLOCKS), *ids, *flags)

    def make_country():
        location = (
            rng.choice([None, "North", "South"]),
            "XX",
            rng.choice(COUNTRY_NAMES),
        )
        return (
            maybe_edge_case(rng.randrange(16), [None]),
            "en",
            "NO",
            *location,
            rng.choice([None, 0, 1]),
        )

    def make_release_lines(schema, make_row, num_rows):
        def to_csv_field(value):
            text = "" if value is None else str(value)
            if isinstance(value, int) and rng.random() < 0.1:
                return rng.choice(["n/a", "1.0", " 1", "9" * 20])
            needs_quotes = "," in text or '"' in text or rng.random() < 0.2
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        header = ",".join(schema.names)
        body = [",".join(map(to_csv_field, make_row())) for _ in range(num_rows)]
        lines = [header, *body, header, *EDGE_CASE_RELEASE_LINES]
        return shuffled([(3 * n - 5, text) for n, text in enumerate(lines)])

    def shuffled(rows):
        return rng.sample(rows, len(rows))

    def with_duplicates(rows):
        return shuffled(rows + rng.choices(rows, k=len(rows) // 10))

    existing_purchase = (
        "atlas",
        1.5,
        datetime(2019, 4, 4, 10),
        None,
        "10.0.0.5",
        2019,
        4,
        4,
    )
    single_line_events = [
        text
        for text in (make_event_line() for _ in range(700))
        if not {"\n", "\r"} & set(text)
    ]
    file_contents = [
        [
            *rng.sample(single_line_events, 40),
            "atlas,1.50,2019-04-04 10:00:00,,10.0.0.5",
        ]
    ]
    file_contents += [rng.sample(single_line_events, 60) for _ in range(4)] + [
        file_contents[0][::-1],
        [""],
    ]
    folder_dates = [date(1, 1, 2), *(date(2019, 4, day) for day in (3, 4, 10, 11))]
    landed_lines = [
        (file_id, folder_date, position * stride, text)
        for folder_date in folder_dates
        for file_id, stride in enumerate([1, 1, 3, 1000, 1][: rng.randint(1, 5)])
        for position, text in enumerate(rng.choice(file_contents), -3)
    ]
    bom_line = "\ufeffatlas,2.00,2019-04-05 10:00:00,Books,10.0.0.5"
    landed_lines += [
        (file_id, date(2019, 4, 5), n, bom_line)
        for file_id in range(2)
        for n in range(2)
    ]
    events = with_duplicates([make_event_line() for _ in range(1200)])
    return {
        "purchases": with_duplicates(
            [existing_purchase] + [make_purchase() for _ in range(2000)]
        ),
        "event_lines": [
            (2 * n, make_timestamp(), text) for n, text in enumerate(events)
        ],
        "landed_lines": shuffled(landed_lines),
        "networks": with_duplicates([make_network() for _ in range(36)]),
        "countries": with_duplicates([make_country() for _ in range(24)]),
        "network_lines": make_release_lines(schemas.NETWORKS, make_network, 50),
        "country_lines": make_release_lines(schemas.COUNTRIES, make_country, 30),
        "partner_purchases": [(3 * n, *make_purchase()[:5]) for n in range(300)],
        "fraud_complaints": [
            (n, maybe_edge_case(make_address(), [" 10.0.0.5"]), folder_dates[1])
            for n in range(60)
        ],
    }
