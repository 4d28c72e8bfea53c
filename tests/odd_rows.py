"""Small tables covering data quality edge cases. All IDs, values and malformed lines are synthetic.

The data is skewed: one user, one place and one cuisine each account for about a third of the rows.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from random import Random

from dinemart.schemas import CATEGORICAL_FIELDS, RATINGS, RAW_VISIT
from dinemart.sources.feeds import PLACE_FEED, USER_FEED, Feed
from tests.snapshots import make_document, make_visit

USERS = ["U1", None, "", "u1", " U1", "Ü1", *(f"U{n}" for n in range(2, 26))]
PLACES = [7, None, 0, -3, 2**63 - 1, *range(10, 26)]
CUISINES = [
    "tapas",
    None,
    "unknown",
    "",
    "?",
    "noodle bar",
    "noodle_bar",
    "щи",
    "grill",
    "vegan",
]
METHODS = ["cash", None, "unknown", "debit_card", "voucher", "é_wallet"]
PARKING = ["street", None, "unknown", "own_lot"]
AMOUNTS = [
    12.5,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -8.25,
    0.01,
    9000.0,
    *(n / 4 for n in range(40, 80)),
]
HOMES = [
    (10.0, 20.0),
    (10.004, 20.0),
    (10.012, 20.0),
    (-0.05, -0.05),
    (999.0, 0.0),
    (None, 5.0),
    (math.nan, 1.0),
]
BOUNDARY_HOMES = [(0.0, 179.999), (0.0, -179.999), (89.999, 0.0), (89.999, 180.0)]

RAW_ANSWERS = [
    "Mid-Range",
    None,
    "?",
    "",
    "  ",
    "MID RANGE",
    "A? b-C\td??",
    "Café",
    "x" * 3000,
]
RAW_NUMBERS = [
    "4",
    None,
    "?",
    "",
    " 7 ",
    "4.7",
    "-0.5",
    "+3",
    "1,72",
    "$12.5",
    "1250E-2",
]
RAW_NUMBERS += ["88888888888", "1e999", "NaN"]
RAW_PLACES = [
    "7",
    None,
    "?",
    " 10 ",
    "0011",
    "12.0",
    "P-13",
    "9" * 20,
    str(2**63 - 1),
    "-3",
    "14",
    "90",
    "91",
    "92",
]
RAW_VALUES = [
    "Tapas",
    None,
    "",
    "?",
    "Unknown",
    "Wood-Fired Pizza",
    " Noodle-Bar ",
    "ЩИ",
    "Cash",
]
RAW_DATES = [
    "2020-05-10 12:00:00",
    "2020-05-10T23:30:00-05:00",
    "2020-05-09T00:10:00.250+05:30",
    "2020-04-30T08:00:00Z",
    "2020-06-02",
    "2020-02-30",
    "2020-05-10 24:00:00",
    "10/05/2020",
    "",
    None,
]
DAYS = [
    datetime(2020, 5, 10),
    datetime(2019, 12, 31),
    datetime(2020, 2, 29),
    datetime(2020, 3, 20),
] + [datetime(2020, 4, 28) + timedelta(days) for days in (0, 1, 2, 3, 11, 22)]
MALFORMED_LINES = [
    "",
    " \t",
    "not json",
    "null",
    '[{"userId": "U2", "placeId": "7"}]',
    '{"userId": "U2", "placeId": "7"',
    '{"userId": "U2", "placeId": "7"} trailing',
    '{"userId": "U2", "placeId": "7"},{"userId": "U3", "placeId": "7"}',
    "{'userId': 'U2', 'placeId': '7'}",
    "{}",
    '{"USERID": "U2", "placeID": "7"}',
    '{"userId": "U2", "placeId": "7", "favCuisine": "Tapas", "parkingType": "Street"}',
    '{"userId": "U2", "placeId": "7", "placeInteractionDetails": ["7"], "servedCuisines": {}}',
    '{"userId": 5, "placeId": 10.0, "smoker": true, "weight": 71.5, "loyalty": {"points": [1]}, "\\u00e9": null}',
]


def make_edge_case_tables() -> dict[str, list]:
    generator = _RowGenerator(1)
    visits = [generator.stored_visit() for _ in range(700)]
    user_documents = [generator.user_document(doc_id) for doc_id in range(90)]
    place_documents = [generator.place_document(doc_id) for doc_id in range(30)]
    return {
        "fct_visits": visits + visits[:40] + _make_shared_bills(),
        "user_profiles": [
            generator.profile(user_id) for user_id in USERS[:26] + USERS[:3]
        ]
        + [{}, {}],
        "user_cuisines": generator.list_rows(USERS, CUISINES, 130),
        "user_payment_methods": generator.list_rows(USERS, METHODS, 70),
        "place_cuisines": generator.list_rows(PLACES, CUISINES, 60),
        "place_payment_methods": generator.list_rows(PLACES, METHODS, 40),
        "place_parking": generator.list_rows(PLACES, PARKING, 18),
        "user_details": user_documents,
        "place_details": place_documents,
        "bucket_lines": _make_bucket_lines(USER_FEED, user_documents)
        + _make_bucket_lines(PLACE_FEED, place_documents),
        "erasure_requests": [
            (user_id, DAYS[0])
            for user_id in ("U2", "U2", None, " U1", "Ü1", "U.", 'U"7', "U404")
        ],
        **_make_quarantine_tables(generator, user_documents[:30], place_documents[:15]),
    }


class _RowGenerator(Random):
    def skewed(self, values: list):
        """Return the first value with probability 1/3, otherwise a uniformly sampled value."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def some(self, make_element) -> list | None:
        return (
            None
            if self.random() < 0.15
            else [make_element() for _ in range(self.randrange(5))]
        )

    def raw_list(self) -> list | None:
        return self.some(lambda: self.skewed(RAW_VALUES))

    def list_rows(self, ids: list, values: list, num_rows: int) -> list[tuple]:
        return [(self.skewed(ids), self.skewed(values)) for _ in range(num_rows)]

    def stored_visit(self) -> dict:
        time_of_day = timedelta(
            hours=self.choice([0, 9, 12, 15, 23]),
            seconds=self.choice([0, 0, 0.9, 1800]),
        )
        visit_time = self.skewed(DAYS) + time_of_day
        row = make_visit(
            self.skewed(USERS),
            self.skewed(PLACES),
            visit_time,
            sales_amount=self.skewed(AMOUNTS),
        )
        row["inserted_at"] = visit_time + timedelta(hours=self.choice([-1, 2, 24, 100]))
        row |= {name: self.choice([None, 0, 10, 1, 2, 3, 4, 5]) for name in RATINGS}
        corruptions = [
            {"visit_date": None},
            {"visit_time": None},
            {"visit_day": 10},
            {"visit_month": None},
        ]
        return row | (self.choice(corruptions) if self.random() < 0.1 else {})

    def profile(self, user_id: str | None) -> dict:
        categoricals = {
            name: self.choice(["tight", "mid_range", "generous", "unknown", "", None])
            for name in CATEGORICAL_FIELDS
        }
        latitude, longitude = self.skewed(HOMES + BOUNDARY_HOMES)
        return {
            "user_id": user_id,
            **categoricals,
            "latitude": latitude,
            "longitude": longitude,
        }

    def sent_visit(self) -> dict | None:
        numeric_values = {
            name: self.skewed(RAW_NUMBERS) for name in (*RATINGS, "sales_amount")
        }
        visit = {
            "place_id": self.skewed(RAW_PLACES),
            **numeric_values,
            "visit_date": self.skewed(RAW_DATES),
        }
        return visit if self.random() < 0.95 else None

    def user_document(self, doc_id: int) -> dict:
        numeric_fields = ("birth_year", "weight", "height", "latitude", "longitude")
        return make_document(
            doc_id,
            self.choice([0, 1, 2, 14, 40]),
            user_id=self.skewed(USERS[:12] + ["U99"]),
            **{
                name: self.skewed(RAW_ANSWERS) if name == "budget" else "Same"
                for name in CATEGORICAL_FIELDS
            },
            **{name: self.skewed(RAW_NUMBERS) for name in numeric_fields},
            user_payment_methods=self.raw_list(),
            fav_cuisine=self.raw_list(),
            place_interaction_details=self.some(self.sent_visit),
        )

    def place_document(self, doc_id: int) -> dict:
        arrays = {
            name: self.raw_list()
            for name in ("accepted_payments", "served_cuisines", "parking_type")
        }
        return make_document(
            doc_id,
            self.choice([1, 12, 13, 40]),
            place_id=self.skewed(RAW_PLACES),
            **arrays,
        )


def _make_shared_bills() -> list[dict]:
    """Build shared visits for a chain of connected users, plus a pair that is one date below the threshold."""
    pairs = [("U2", "U3", 3), ("U3", "U4", 3), ("U4", "Ü1", 4), ("U8", "U9", 2)]
    return [
        make_visit(
            user_id,
            10 + pair_index,
            DAYS[day] + timedelta(hours=20, microseconds=user_index),
        )
        for pair_index, (*user_ids, num_dates) in enumerate(pairs)
        for day in range(num_dates)
        for user_index, user_id in enumerate(user_ids)
    ]


def _make_quarantine_tables(
    generator: _RowGenerator, users: list[dict], places: list[dict]
) -> dict[str, list]:
    """Build quarantine entries of every kind with up to three corrections each, some with tied timestamps."""
    user_records = [_to_feed_document(USER_FEED, document) for document in users]
    user_visits = (
        (user["userId"], visit)
        for user in user_records
        for visit in user["placeInteractionDetails"] or []
    )
    visits = [{"userId": user_id, **(visit or {})} for user_id, visit in user_visits]
    records = {
        "user": user_records,
        "place": [_to_feed_document(PLACE_FEED, document) for document in places],
        "visit": visits,
    }
    malformed = [
        *MALFORMED_LINES,
        '{"userId":"{"userId"  : "U2"',
        '"userId":"U"7"',
        '"userId":"U"',
        '"userId":"U2',
    ]
    payloads = {
        kind: [
            *(json.dumps(record, ensure_ascii=False) for record in records[kind]),
            *malformed,
        ]
        for kind in records
    }
    entries = list(
        enumerate((kind, payload) for kind in payloads for payload in payloads[kind])
    )
    corrections = [
        (
            entry_id,
            generator.choice(DAYS[:2]),
            generator.choice([None, *payloads[kind]]),
        )
        for entry_id, (kind, _) in [*entries, (None, ("user", "")), (-1, ("user", ""))]
        for _ in range(generator.randrange(4))
    ]
    return {
        "quarantine_entries": [
            (entry_id, DAYS[0], *entry, None) for entry_id, entry in entries
        ],
        "quarantine_corrections": [
            (i, *correction) for i, correction in enumerate(corrections)
        ],
    }


def _make_bucket_lines(feed: Feed, documents: list[dict]) -> list[tuple]:
    lines = [json.dumps(_to_feed_document(feed, document)) for document in documents]
    lines_by_key = {
        f"pending/08T10/site a+b%/{feed.file_name}": lines[::2] + lines[:2],
        f"pending/08T12/{feed.file_name}": MALFORMED_LINES,
        f"pending/{feed.file_name}": lines[1::2],
        f"pending/08T12/{feed.file_name}.tmp": lines[:3],
        f"hold/{feed.file_name}": lines[:3],
    }
    return [
        (key, line_no, datetime(2020, 6, 8, 4 * i), text)
        for i, (key, object_lines) in enumerate(lines_by_key.items())
        for line_no, text in enumerate(object_lines, start=1)
    ]


def _to_feed_document(feed: Feed, document: dict) -> dict:
    record = {
        field: document[column]
        for field, column in zip(feed.json_schema.names, feed.document_schema.names)
    }
    if visits := record.get("placeInteractionDetails"):
        json_names = dict(
            zip(
                RAW_VISIT.names,
                feed.json_schema["placeInteractionDetails"].dataType.elementType.names,
            )
        )
        record["placeInteractionDetails"] = [
            visit and {json_names[column]: visit[column] for column in visit}
            for visit in visits
        ]
    return record
