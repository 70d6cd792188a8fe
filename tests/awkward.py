"""Synthetic data for a small company, covering the edge cases that the schemas allow."""

import json
import random
from itertools import count, product

from tallyhouse.model import ARCHIVE_STATES, ENTITIES
from tallyhouse.sources.tables import UPDATED_ENTITIES
from tests.building import (
    body,
    day,
    make_deletion,
    make_line,
    make_name_json,
    make_page,
    update,
)

NAMES = [
    None,
    "",
    "Pod",
    "pod ",
    "Caf\u00e9",
    "Cafe\u0301",
    'Rack 19"',
    "back\\slash/",
    "tab\tline\nfeed\r\b\f",
    "bell\x07\x1f\x7f",
    "smile \U0001f600\u2028",
    "null",
    '$1"},{"$Units_Sold":5,{',
    "long " * 900,
    "medium " * 300,
]
LOOSELY_TYPED_VALUES = [
    None,
    "null",
    "{}",
    "0",
    '"n/a"',
    json.dumps(make_name_json("PODS")),
    f"[{make_name_json('PODS')}]",
    '{"id":4}',
    make_name_json(None),
    make_name_json(""),
    make_name_json("PODS "),
    make_name_json("assembly"),
    make_name_json('Key "A"'),
    ' { "name" : "P\\u004fDS", "id": 2 } ',
    '{"parent":{"name":"inner"},"name":"outer"}',
]
BAD_DATES = [
    None,
    "",
    "2023-02-30T09:00:00",
    "03/14/2023",
    "2023-3-5",
    "2023-01-5T09",
    "2023",
    " 2023-01-01",
    "0000-01-01",
]
TIMES = ["", "T09:00:00", " 08:00:00.5", "T23:30:00-08:00", "T00:10:00Z"]
NUMBERS = [None, 0, -2, 0.005, 0.015, 2.675, 0.000001, 1234567.891011]
# Deliberately malformed or failed API responses.
BAD_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "null",
    "[]",
    body([{"id": 1}])[:-2],
    body() + "}",
    body() + body(),
    body([{"id": "1"}]),
    body([7, [], {"id": 1}]),
    body(status="error", message="busy"),
    body([{"id": 1}], status=None),
    body(status=200),
]


class EdgeCaseCompany:
    def __init__(self, seed):
        self._random = random.Random(seed)

    def tables(self):
        return {
            "api_pages": self._pages(),
            **{f"{entity.name}_docs": self._pull(entity.name) for entity in ENTITIES},
            **{f"{e.name}_updates": self._updates(e.name) for e in UPDATED_ENTITIES},
        }

    def _mostly(self, typical_values, edge_cases, chance=0.25):
        return self._random.choice(
            edge_cases if self._random.random() < chance else typical_values
        )

    def _id(self, entity):
        return self._mostly(range(-1, 30 if entity == "item" else 200), [1], chance=0.3)

    def _line(self):
        item_id = self._mostly([self._id("item")], [None, 99], chance=0.1)
        numbers = [self._mostly(range(1, 9), NUMBERS) for _ in range(3)]
        line = make_line(item_id, *numbers, name=self._name(item_id))
        return self._mostly([line], [None, {**line, "item": None}], chance=0.1)

    def _name(self, item_id):
        return self._mostly(
            [f"Part {item_id}"], NAMES, chance=0.5 if item_id in range(6) else 0
        )

    def _document(self, entity):
        document_id = self._id(entity)
        generated_lines = [self._line() for _ in range(self._random.randint(1, 4))]
        lines = self._mostly([generated_lines], [None, []])
        document_date = day(self._mostly(range(-5, 90), [2, 400]))
        time = self._random.choice(TIMES)
        return {
            "id": document_id,
            "date": self._mostly([f"{document_date}{time}"], BAD_DATES, chance=0.1),
            "name": self._name(document_id),
            "department": self._mostly(
                [make_name_json("East"), make_name_json("East"), make_name_json(None)],
                LOOSELY_TYPED_VALUES,
            ),
            "category": self._mostly(
                [make_name_json("PODS"), make_name_json("ASSEMBLY")],
                LOOSELY_TYPED_VALUES,
                chance=0.6,
            ),
            "closed": self._random.choice([True, False, False, None]),
            "lines": lines,
            "outputs": lines,
            "archived": self._random.choice(ARCHIVE_STATES),
        }

    def _pull(self, entity):
        n_rows = {"item": 50, "salesorder": 700}.get(entity, 150)
        rows = [self._document(entity) for _ in range(n_rows)]
        duplicates = self._random.choices(rows, k=20)
        return rows + [
            {**row, "archived": self._random.choice(ARCHIVE_STATES)}
            for row in duplicates
        ]

    def _updates(self, entity):
        rows = []
        for update_id in range(120):
            minutes = self._random.choice([0, 1, 2, 5, 6]) * 1440
            minutes += self._mostly([0, 1439], range(60))
            version = self._mostly(
                [self._document(entity)], rows or [self._document(entity)]
            )
            update_row = update(update_id, minutes, version)
            tombstone = make_deletion(update_id, minutes, version["id"])
            rows.append(self._mostly([update_row], [tombstone]))
        return rows + self._random.choices(rows, k=15)

    def _pages(self):
        rows, page_ids = [], count(1)
        for account_id, entity, state in product(range(1, 9), ENTITIES, ARCHIVE_STATES):
            error_rate = (account_id - 1) // 2 * 0.12
            complete = [
                [(1, 3)],
                [(1, 0)],
                [(1, None)],
                [(1, 200), (201, 200), (401, 2)],
            ]
            irregular = [
                [],
                [(201, 2)],
                [(1, 200)],
                [(1, 200), (401, 1)],
                [(1, 2), (201, 200), (601, 201)],
                [(-199, 200), (1, 200), (101, 3), (201, 1)],
            ]
            for start, n_reported in self._mostly(
                complete, irregular, error_rate + 0.2 * (account_id % 2)
            ):
                for _ in range(self._mostly([1], [2, 3])):
                    documents = [
                        self._document(entity.name)
                        for _ in range(min(n_reported or 0, 6))
                    ]
                    padding = [None, {}] * self._mostly(
                        [0], [1, 97] if n_reported == 200 else [1], 0.5
                    )
                    valid_body = body(documents + padding, count=n_reported)
                    text = self._mostly([valid_body], BAD_BODIES, error_rate)
                    minutes = self._random.randrange(3)
                    request = (entity.name, start, state, account_id)
                    rows.append(make_page(next(page_ids), text, *request, minutes))
        return rows
