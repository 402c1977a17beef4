"""Edge-case rows for every rule. All names, addresses and malformed texts are synthetic."""

import math
from datetime import date

from tests.support import make_order_line

_NUMERIC_STRINGS = [
    *(
        "3.7",
        "0.5",
        "-0.5",
        "0",
        "-0",
        " 2 ",
        "+2",
        "2.",
        ".5",
        "1e2",
        "1.250E+01",
        "2147483647.9",
        "2147483648",
    ),
    *(
        "-2147483648",
        "1e999",
        "1e-999",
        "0.00004",
        "1.00005",
        "NaN",
        "Infinity",
        "-inf",
        "0x10",
        "0x1p3",
        "2f",
        "2d",
    ),
    *("\t2", "2\n", "1 2", "4,50", "٣", "e", ".", "-", "", " ", None),
]
_DATE_STRINGS = [
    *(
        "01/05/2023",
        "2/29/2020",
        "2/29/2023",
        "13/1/2023",
        "0/1/2023",
        "001/5/2023",
        "1/5/23",
        "1/5/20233",
        "1/5/0000",
    ),
    *(
        " 1/5/2023",
        "1/5/2023 ",
        "1/5/2023\n",
        "1/5/2023 14:05",
        "2023-01-05",
        "1/15/2024",
        "1/16/2024",
        "",
        None,
    ),
]

_TRANSACTIONS = [
    *(
        make_order_line(f"Q{i}", quantity=text)
        for i, text in enumerate(_NUMERIC_STRINGS)
    ),
    *(
        make_order_line(f"P{i}", price=text, product="P2")
        for i, text in enumerate(_NUMERIC_STRINGS)
    ),
    *(
        make_order_line(f"D{i}", day=text, customer="C2")
        for i, text in enumerate(_DATE_STRINGS)
    ),
    *(
        make_order_line(key, product=key, customer=key)
        for key in ("", " ", "c1", "C1 ", "#1", '"', "a,b;c", "\\", "😀", "￿")
    ),
    make_order_line(order=None),
    make_order_line(product=None),
    make_order_line(customer=None),
    make_order_line(None, None, None, None, None, None),
    # An order number shared by two customers, and an order spanning two years and two deliveries.
    make_order_line("SHARED", customer="C1"),
    make_order_line("SHARED", customer="C2"),
    make_order_line("LONG", "12/31/2022", customer="C3", delivered=date(2023, 1, 2)),
    make_order_line("LONG", "1/1/2023", customer="C3", delivered=date(2024, 1, 8)),
    *[make_order_line("COPY", quantity="2")] * 3,
    make_order_line("COPY", quantity="2.0", delivered=date(2023, 12, 4)),
    # Seven products tie in one country; the last only ties if 0.1 + 0.2 is summed without floating-point error.
    *(
        make_order_line("TIE", product=f"TIE{i}", customer="C4", price="0.3")
        for i in range(6)
    ),
    make_order_line("TIE", product="TIE6", customer="C4", price="0.1"),
    make_order_line("TIE", product="TIE6", customer="C4", price="0.2"),
    # Prices at and just beyond the outlier thresholds (5x and 1/5 of the median).
    *(
        make_order_line("M", product="MEDIAN", price=price)
        for price in ("10", "10", "10", "50", "50.0001", "2", "1.9999")
    ),
    # Returns before, on and after the sale dates, plus duplicate, null-date and unmatched returns.
    make_order_line("S1", "3/1/2023", "RET"),
    make_order_line("S2", "3/1/2023", "RET"),
    make_order_line("S0", "3/9/2023", "RET"),
    *(
        make_order_line("R1", day, "RET", quantity="-1")
        for day in ("2/1/2023", "3/1/2023", "3/8/2023", "3/8/2023", "4/1/2023")
    ),
    make_order_line("R1", None, "RET", quantity="-1"),
    make_order_line("R2", product="ONLY RETURNED", quantity="-2.9"),
    # Purchases 30 and 31 days apart, and deliveries on and after the last day of a week's grace period.
    *(
        make_order_line(f"G{day}", day, customer="C5", delivered=date(2023, 5, 1))
        for day in ("1/1/2023", "1/31/2023", "3/3/2023")
    ),
    *(
        make_order_line("W", "1/8/2023", delivered=date(2023, 1, day))
        for day in (7, 8, 30, 31)
    ),
    *(
        make_order_line("H", day, customer="MOVER")
        for day in ("1/1/2022", "3/7/2022", "6/6/2022", "2/6/2023")
    ),
    make_order_line("H", "1/1/2022", customer="NEWCOMER"),
]

_CUSTOMERS = [
    ("C1", None, "Zed", "one@example.test", 901),
    ("C1", "Bea", None, "one@example.test", 902),
    ("C1", "Bea", "Zed", "one@example.test", 901),
    ("C1", "Abe", "Zed", None, 902),
    ("C2", "", " ", "", 903),
    ("C3", 'Say "hi"; bye', "Line\r\nBreak", " One@Example.TEST ", 999),
    ("C4", "é", "é", "none", 904),
    ("C4", "é", "é", "none", 904),
    ("C5", "back\\", '\\"', "none", 905),
    ("c1", "No", "Mail", None, 901),
    ("#1", "😀", "x", "É@example.test", None),
    ("#1", "￿", "x", "é@example.test", None),
    ("MOVER", "M", "M", "mover@example.test", 901),
    ("", "Empty", "Key", "empty@example.test", 901),
    (None, None, None, None, None),
]

_DELIVERIES = [
    ("MOVER", "M", "M", "mover@example.test", 901, date(2022, 1, 3)),
    ("MOVER", "M", "M", "mover@example.test", 904, date(2022, 3, 7)),
    ("MOVER", None, "M", "mover@example.test", 902, date(2022, 3, 7)),
    ("MOVER", "M", "M", "mover@example.test", None, date(2022, 6, 6)),
    ("MOVER", "M", "M", "mover@example.test", 901, date(2023, 2, 6)),
    ("MOVER", "M", "M", None, 902, date(2023, 3, 6)),
    *[("NEWCOMER", None, None, "mover@example.test", None, date(2023, 2, 6))] * 2,
    (None, "No", "Number", "one@example.test", 901, date(2022, 1, 3)),
]

_FILES = {
    ("products", "quotes.csv"): [
        '﻿"ProductNo",productname',
        '007,"a, ""b"""',
        '"",',
        '1,"open',
        '2,a"b',
        '3,"a"b',
        '4, "a"',
        "5,a,b",
        "6",
        "",
        " ",
        "ProductNo,ProductName",
        '8,"' + 'x""' * 5000 + '"',
    ],
    ("products", "header only.csv"): ["ProductNo,ProductName"],
    ("products", "bad header.csv"): ['"ProductNo,ProductName', "1,a"],
    ("products", "padded.csv"): ["ProductNo, ProductName", "1,a"],
    ("countries", "empty header.csv"): ["", "1", "1;a"],
    ("countries", "types.csv"): [
        "a;b;c;d;;f;g;h",
        "+1;2147483648;9223372036854775808;1.; 1;;007;-007",
        "-2147483648;1;1;01e5;1;;x;1",
    ],
    ("registry", "edges.jsonl"): [
        '{"recordid": 12, "fields": {"id": -7, "premise_name": "\\u00e9\\n\\"", "premise_city": ""}}',
        ' {"fields": {"geolocation": [1, null, 3]}, "RecordId": "x"} ',
        '{"fields": null, "recordid": null}',
        '{"fields": {"geolocation": []}}',
        '{"recordid": "a"} trailing',
        '{"recordid": "a"}{"recordid": "b"}',
        '{"recordid": "a"},{"recordid": "b"}',
        '{"recordid": "a"}]',
        '[{"recordid": "a"}]',
        "{'recordid': 'a'}",
        '{"recordid": "cut',
        '"text"',
        "null",
        " \t ",
    ],
    ("unknown", "other.txt"): ["ignored"],
}


def _make_site_record(objectid, longitude, latitude, **extra_fields):
    return {
        "objectid": objectid,
        "coord_x": longitude,
        "coord_y": latitude,
        **extra_fields,
    }


_FLAT_RECORDS = [
    _make_site_record(
        9001,
        179.999,
        10.0,
        hsisid="F1",
        facility_name="Café-Bar No. 1",
        postalcode=" 00001-1234",
        state_code="ZZ",
    ),
    _make_site_record(
        9002,
        -179.999,
        10.0,
        hsisid="F2",
        facility_name="ab",
        postalcode="00001",
        state_code="",
    ),
    _make_site_record(
        9003,
        0.0,
        89.999,
        hsisid="F3",
        facility_name="ééé",
        postalcode="00001",
        address1="two\nlines",
    ),
    _make_site_record(
        9004, 180.0, 89.999, hsisid="F4", facility_name="ab", postalcode="0001"
    ),
    _make_site_record(
        9005, 77.0, 90.0, hsisid="", facility_name=" CAFBAR no 1 ", postalcode="00001"
    ),
    _make_site_record(9006, 5.0, 5.0),
    _make_site_record(9006, 5.0, 4.0),
    _make_site_record(9007, 5.0, 4.0),
    _make_site_record(9008, math.nan, 4.0),
    _make_site_record(9009, 0.0, -0.0),
    _make_site_record(9010, 0.0, 1.0),
    _make_site_record(9011, math.inf, -math.inf),
    _make_site_record(None, 5.0, 4.0),
    {},
]

_NESTED_RECORDS = [
    {
        "record_fields": {
            "id": "N1",
            "premise_name": "CAFE BAR NO 12",
            "premise_zip": "00001",
            "geolocation": [1.0],
        }
    },
    {
        "record_fields": {
            "id": "N1",
            "premise_name": "CAFBARNO1",
            "premise_zip": "00001",
            "geolocation": [None, 2, 3],
        }
    },
    {
        "record_fields": {
            "id": "N2",
            "premise_name": "xy",
            "premise_zip": "00001",
            "type_description": "1 - ",
        }
    },
    {
        "record_fields": {
            "id": "",
            "premise_state": "",
            "premise_city": "a\nb",
            "type_description": "1 - a - b",
        }
    },
    {
        "record_fields": {
            "type_description": "plain",
            "geolocation": [math.nan, math.inf],
        }
    },
    {"record_fields": {}},
    {},
]

EDGE_CASE_ROWS = {
    "raw_transactions": _TRANSACTIONS,
    "raw_customers": _CUSTOMERS,
    "customer_deliveries": _DELIVERIES,
    "raw_products": [
        *(("P1", name) for name in ("mug", "Mug", None, "Mug")),
        ("P2", None),
        ("TIE0", ""),
        ("TIE1", 'Plate, 12" '),
        ("NEVER SOLD", "x" * 5000),
        (None, "No number"),
    ],
    "raw_countries": [
        (901, "Testland"),
        (902, "Testland "),
        (903, "Testland"),
        (904, ""),
        (904, None),
        (905, None),
        (None, None),
    ],
    "source_lines": [
        (source, file_name, line_no, text)
        for (source, file_name), lines in _FILES.items()
        for line_no, text in enumerate(lines, 3)
    ],
    "registry_flat": _FLAT_RECORDS,
    "registry_nested": _NESTED_RECORDS,
    "birth_rates": [
        (1, 2020, "", " a,\n", 1.0, 3.0, 1.0),
        (1, 2021, "s", "c", None, math.nan, 1.0),
        (1, 2022, "s", "c", 0.0, math.nan, None),
        (None,) * 7,
    ],
    "documents": [(None,), ("",), ("﻿a a\tA\r\na\fa.  a a a\x0ba\n",)],
}
