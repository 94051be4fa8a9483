"""Edge-case test datasets. All rows defined here, including the malformed ones, are synthetic.

Values are sampled from short lists to produce duplicate keys and exercise every sort tiebreaker.
The data is skewed toward one product, one customer, one date and one heavily duplicated row.
"""

import csv
import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reviewmill.columns import REVIEW_COLUMNS
from reviewmill.plans.lookups import CUSTOMER_ID, PRODUCT_ID
from reviewmill.plans.rankings import DAY
from reviewmill.sources.datasets import SCHEMAS
from tests.rows import to_csv_text, day, raw

# The last two values are in code point order, but sort in reverse in UTF-16.
_EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "p1",
    "P1 ",
    "P1/5",
    "0001",
    "é",
    "é",
    "～",
    "\U0001f600",
]
_INT_LIMITS = ["2147483647", "-2147483648", "2147483648"]
_HUGE_RATINGS = ["2147483647", "3e9"]
_TYPICAL_VALUES = {
    "review_id": [f"R{i}" for i in range(150)],
    "product_id": [PRODUCT_ID] * 4 + [f"P{i}" for i in range(8)],
    "customer_id": [str(CUSTOMER_ID)] * 5 + [str(i) for i in range(1, 12)],
    "star_rating": ["1", "1", "2", "3", "4", "5", "5"],
    "review_date": [str(DAY)] * 4
    + [str(day(offset)) for offset in (0, 1, 2, 5, 9, 29, 60, 100, 130, 160)],
    "verified_purchase": ["1", "1", "0"],
    "review_body": ["It broke.", "Lovely!", "Fine"],
}
_EDGE_CASE_VALUES = {
    "review_id": _EDGE_CASE_IDS,
    "product_id": _EDGE_CASE_IDS,
    "customer_id": [
        None,
        "",
        "guest",
        "-1",
        "0",
        " 7\t",
        "007",
        "+7",
        "7.0",
        *_INT_LIMITS,
    ],
    "star_rating": [
        None,
        "",
        " ",
        "4.5",
        " 2 ",
        "-0.9",
        "10",
        "1e0",
        "five",
        "NaN",
        " nan ",
        "5d",
        *_HUGE_RATINGS,
    ],
    "review_date": [
        *(
            None,
            "",
            " ",
            "soon",
            "2024-02-30",
            "0000-01-01",
            "2024-01-15 10:00",
            "01/15/2024",
        ),
        *(
            "05/06/24",
            "13/05/24",
            "12-31-69",
            "1-1-68",
            "2024-1- 5",
            " 2024/01/15\t",
            "1600-02-29",
            "9000-12-31",
        ),
    ],
    "verified_purchase": [None, "", " TRUE ", "false", "Y", "01"],
    "review_body": [
        None,
        "",
        " ",
        'a "b", c',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        '"',
        "～",
        "\U0001f600",
        "null",
    ],
}
_RECEIVED_AT = datetime.datetime(2024, 1, 16, 23, 59, 59, 999_999)


def write_edge_case_datasets(output_dir: Path, sample_dir: str) -> str:
    """Copy each sample dataset to ``output_dir`` with edge-case rows appended."""
    rng = random.Random(7)
    edge_case_rows = {
        "raw_reviews": _generate_reviews(rng, 900)
        + _generate_reviews(rng, 1, odd_share=0) * 600,
        "review_updates": _generate_updates(rng),
        "review_reloads": _generate_reloads(rng),
        "review_files": _files(rng),
        "api_requests": _generate_requests(rng),
        "report_periods": _generate_periods(),
        "events": _generate_events(rng),
    }
    for name, rows in edge_case_rows.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        combined = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(combined, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_empty_datasets(output_dir: Path, sample_dir: str) -> str:
    """Write a schema-only copy of each sample dataset to ``output_dir``."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_reviews(
    rng: random.Random, count: int, odd_share: float = 0.15, **overrides
) -> list[dict]:
    def sample_value(name: str) -> str | None:
        return rng.choice(
            (_EDGE_CASE_VALUES if rng.random() < odd_share else _TYPICAL_VALUES)[name]
        )

    return [
        {name: sample_value(name) for name in REVIEW_COLUMNS} | overrides
        for _ in range(count)
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    initial = _generate_reviews(rng, 150, load_seq=1)
    edits = [row | {"load_seq": 2, "review_body": None} for row in initial[:60]]
    restored = [row | {"load_seq": 4} for row in initial[30:90]]
    invalid_load = _generate_reviews(rng, 3, load_seq=40, star_rating="five")
    rows = (
        initial
        + initial[:20]
        + edits
        + restored
        + _generate_reviews(rng, 150, load_seq=5)
        + invalid_load
    )
    return [row | {"received_at": _RECEIVED_AT} for row in rows]


def _generate_reloads(rng: random.Random) -> list[dict]:
    uncounted_values = {
        "review_date": str(DAY),
        "star_rating": "3",
        "verified_purchase": "0",
        "customer_id": None,
    }
    return _generate_reviews(rng, 60, load_seq=1) + _generate_reviews(
        rng, 3, load_seq=9, **uncounted_values
    )


def _files(rng: random.Random) -> list[dict]:
    def generate_records(count: int) -> list[tuple]:
        return [tuple(row.values()) for row in _generate_reviews(rng, count)]

    header = ",".join(REVIEW_COLUMNS)
    valid_line = ",".join(raw())
    duplicate_csv = to_csv_text(generate_records(40))
    contents = [
        *(None, "", "﻿", "\n\r\n", header, duplicate_csv, duplicate_csv, duplicate_csv),
        "﻿"
        + to_csv_text(
            generate_records(40),
            ["shop", *reversed(REVIEW_COLUMNS)],
            quoting=csv.QUOTE_ALL,
        ),
        to_csv_text(generate_records(5), REVIEW_COLUMNS[2:]),
        f"\n{header},review_id\n\n{valid_line},second\r\nR2,P2\n{valid_line},second,surplus",
    ]
    return [
        {
            "file_id": -i,
            "file_name": "export.csv",
            "received_at": _RECEIVED_AT,
            "content": content,
        }
        for i, content in enumerate(contents, 1)
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    lookup_routes = ["product", "product_star", "customer"]
    parameter_values = {
        "route": [
            *lookup_routes * 2,
            "most_reviewed",
            "most_productive",
            "most_haters",
            "most_backers",
            "Product",
            None,
        ],
        "product_id": _TYPICAL_VALUES["product_id"] + _EDGE_CASE_IDS,
        "star_rating": ["5", "05", "+1", "0", "-0", "4.0", " 5", "", None],
        "customer_id": _TYPICAL_VALUES["customer_id"]
        + _EDGE_CASE_VALUES["customer_id"],
        "review_date": _TYPICAL_VALUES["review_date"] * 3
        + _EDGE_CASE_VALUES["review_date"],
        "row_limit": [
            None,
            None,
            "1",
            "03",
            "10",
            "0",
            "-1",
            "",
            "all",
            "2147483647",
            "2147483648",
        ],
        "no_cache": [None, "1", "TRUE", " true", "false"],
    }
    requests = [
        {
            "request_id": -i,
            "requested_at": _RECEIVED_AT
            + datetime.timedelta(seconds=i * 7, microseconds=1),
        }
        | {name: rng.choice(values) for name, values in parameter_values.items()}
        for i in range(1, 500)
    ]
    requests[0] |= {
        "route": "product",
        "requested_at": datetime.datetime(1969, 12, 31, 23, 57),
    }
    return requests + requests[:50] * 3


def _generate_periods() -> list[dict]:
    periods = [
        (None, None, 2_147_483_647),
        (None, datetime.date(1970, 1, 1), None),
        (datetime.date(2060, 1, 1), None, 1),
        (DAY, DAY, 3),
        (day(60), day(1), 5),
    ]
    return [
        {
            "period_id": -i,
            "date_from": date_from,
            "date_to": date_to,
            "row_limit": limit,
        }
        for i, (date_from, date_to, limit) in enumerate(periods, 1)
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    column_values = {
        "ts": [None, _RECEIVED_AT],
        "user_id": [None, -3, 2**40],
        "event_type": [None, "view", "View", ""],
        "props": [
            *(
                None,
                "{}",
                '{"k": null}',
                '{"k": "it\'s"}',
                '{"j": 1, "k": -12}',
                '[{"k": 1}]',
            ),
            *("", "{", '{"k": 1', '{"k": 1} x', "{'k': 1}"),
        ],
    }
    return [
        {"event_id": i // 2}
        | {name: rng.choice(values) for name, values in column_values.items()}
        for i in range(-80, 0)
    ]
