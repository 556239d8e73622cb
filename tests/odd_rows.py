"""Generate small edge-case tables with nulls, ties, duplicates and malformed JSON.

All data is synthetic, and the malformed values are intentional. Values are drawn from small
pools so that collisions are far more frequent than in real data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from planloom.schemas import (
    PRACTICE_LIST_COLUMNS,
    PRACTICE_SCALAR_COLUMNS,
    UP_DESCRIPTION,
)

PLAN_IDS = [-3, 7219, 7220, *range(7221, 7231), 2**62]
ENTRY_IDS = [0, 11, 12, 13, 14, 15, 16, 2**40]
WP_IDS = [-5, 0, *range(1, 17), 2**63 - 1]
UNIT_IDS = [0, 1, 1, 1, 2, 3, 2**35]
INVALID_INTEGERS = [None, "n/a", "", "1.5", 2.5, 3.0, True, "\t4", "４", 2**63, "1 2"]
STATUSES = ["AC", "AR", "EX", "EX", "RE", "WK", "WK", "ac", "AC ", "DRAFTED", "", None]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    'q"\\\t\n',
    "Яя",
    "\U0001f600",
    "\N{REPLACEMENT CHARACTER}",
]
TITLES = [None, "", "Unit", "unit", "Unit ", "Факультет", "x" * 101, "y" * 100 + "  "]
LEVELS = [
    "bachelor",
    "master",
    "бакалавриат",
    "Master",
    "specialist",
    "",
    "z" * 21,
    None,
]
LOAD_DATES = [date(2024, 1, 15), date(2024, 1, 16), date(2024, 1, 18)]

# ISO week, month and academic year boundaries, plus times in the European daylight saving gap.
TIMESTAMPS = [
    datetime(2022, 8, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 1, 2),
    datetime(2023, 1, 31),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 3, 26, 2, 30, 0, 1),
    datetime(2023, 3, 26, 2, 30, 20),
    datetime(2023, 3, 26, 2, 30, 40),
    datetime(2023, 9, 1),
    datetime(2023, 12, 31, 23, 59, 59),
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.plans = [self.plan() for _ in range(30)]
        self.unit_disciplines = [self.unit_discipline() for _ in range(25)]

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def id_from(self, ids: list[int]):
        value = self.pick(ids)
        variants = [str(value), f" {value} ", f"{value:+}", self.pick(INVALID_INTEGERS)]
        return self.pick(variants) if self.sometimes(0.3) else value

    def record(self, **fields) -> dict:
        if self.sometimes(0.05):
            fields.pop(self.pick(list(fields)))
        return {**fields, "Id": 1} if self.sometimes(0.05) else fields

    def list_from(self, factory, max_size: int):
        if self.sometimes(0.1):
            return self.pick([None, factory(), 7])
        count = self.random.randint(0, max_size)
        invalid = [None, 5, "text", [1]]
        return [
            self.pick(invalid) if self.sometimes(0.05) else factory()
            for _ in range(count)
        ]

    def text(self, value) -> str | None:
        """Serialize the value as JSON with random formatting, occasionally corrupting it."""
        if value is None:
            return None
        serialized = json.dumps(
            value,
            sort_keys=self.sometimes(0.3),
            ensure_ascii=self.sometimes(0.5),
            indent=self.pick([None, None, None, 1]),
        )
        invalid = [
            None,
            "",
            "NaN",
            serialized[:-1],
            serialized + "]",
            "<html>",
            '{"detail": "no"}',
        ]
        return self.pick(invalid) if self.sometimes(0.08) else serialized

    def code(self):
        return self.pick(
            [None, "", 500, "500", " 500", "c" * 25, *map(str, range(501, 512))]
        )

    def discipline(self) -> dict:
        return self.record(
            id=self.id_from(WP_IDS),
            discipline_code=self.code(),
            title=self.pick(TEXTS),
            description=self.pick(TEXTS),
            status=self.pick(STATUSES),
        )

    def plan(self) -> dict:
        return {
            "id": self.pick(PLAN_IDS),
            "academic_plan_in_field_of_study": self.list_from(
                lambda: self.record(
                    ap_isu_id=self.id_from(ENTRY_IDS), title=self.pick(TEXTS)
                ),
                4,
            ),
            "wp_in_academic_plan": self.list_from(self.discipline, 9),
        }

    def editor(self) -> dict:
        return self.record(
            id=self.id_from(list(range(30))),
            username=self.pick(TEXTS),
            first_name=self.pick(TITLES),
            last_name=self.pick(TEXTS),
            email=self.pick([None, "someone@example.invalid"]),
            isu_number=self.pick([None, "000123", 1234567]),
        )

    def unit_discipline(self) -> dict:
        return self.record(
            id=self.id_from(WP_IDS),
            title=self.pick(TEXTS),
            discipline_code=self.code(),
            editors=self.list_from(self.editor, 3),
        )

    def unit(self) -> dict:
        disciplines = self.list_from(lambda: self.pick(self.unit_disciplines), 4)
        return self.record(
            id=self.id_from([*UNIT_IDS, 9]),
            title=self.pick(TITLES),
            work_programs=disciplines,
        )

    def intakes(self):
        years = [2023, 2023, "2023", 2024, 2022, "2022/2023", None, 2**31]
        return self.list_from(
            lambda: self.record(year=self.pick(years), qualification=self.pick(LEVELS)),
            3,
        )

    def topics(self):
        return self.list_from(
            lambda: self.record(id=self.id_from(list(range(14))), name="t"), 2
        )

    def tool(self) -> dict:
        points = [None, 1, 2.5, "7.125", " 3 ", "n/a", 10**7, -0.005]
        return self.record(
            id=self.id_from(list(range(25))),
            type=self.pick(TEXTS),
            name=self.pick([*TEXTS, 12]),
            description=self.pick(TEXTS),
            check_point=self.pick([True, False, None, 1, "yes"]),
            deadline=self.id_from([1, 2, 2**31]),
            semester=self.id_from([1, 2]),
            min=self.pick(points),
            max=self.pick(points),
            descipline_sections=self.pick(TEXTS),
            evaluation_criteria=self.pick([*TEXTS, False]),
            wp_id=self.id_from(WP_IDS),
        )

    def practice(self) -> dict:
        fields = {
            **dict.fromkeys(PRACTICE_SCALAR_COLUMNS, "5"),
            **dict.fromkeys(PRACTICE_LIST_COLUMNS, [5]),
        }
        if self.sometimes(0.5):
            fields[self.pick(PRACTICE_SCALAR_COLUMNS[:8])] = self.pick(
                [5, None, "w" * 31]
            )
        if self.sometimes(0.3):
            fields[self.pick(PRACTICE_LIST_COLUMNS)] = self.pick(
                [["5"], None, self.topics()]
            )
        return self.record(id=self.id_from(list(range(14))), **fields)

    def response_time(self, endpoint: str, response_id: int) -> tuple[date, datetime]:
        # Practices and tools each skip one run date, and some responses are retried a day later.
        run_date = self.pick(
            {"practice": LOAD_DATES[::2], "tools": LOAD_DATES[1:]}.get(
                endpoint, LOAD_DATES
            )
        )
        start = datetime(run_date.year, run_date.month, run_date.day, 1)
        return run_date, start + timedelta(
            minutes=self.pick([0, 0, 10, response_id % 40, 1440])
        )

    def page(self, response_id: int) -> tuple:
        factories = {
            "plans": lambda: self.record(
                **{**self.pick(self.plans), **self.other_plan_id()}
            ),
            "tools": self.tool,
            "practice": self.practice,
        }
        endpoint = self.pick([*factories] * 8 + ["unknown/kind", ""])
        results = self.list_from(factories.get(endpoint, self.tool), 4)
        count = self.pick([0, 2, 3, 10, "12", -1, None, 10**15])
        run_date, fetched_at = self.response_time(endpoint, response_id)
        body = self.text({"count": count, "results": results})
        run_id = self.pick([1, 2])
        page_no = self.pick([1, 1, 2, 0, 7])
        return response_id, endpoint, run_id, run_date, page_no, fetched_at, body

    def other_plan_id(self) -> dict:
        return {"id": self.id_from([*PLAN_IDS, 9000])} if self.sometimes(0.3) else {}

    def document(self, response_id: int) -> tuple:
        endpoint = self.pick(
            ["units", "plan_detail", "plan_detail", "markup"] * 6 + ["unknown"]
        )
        if endpoint == "units":
            key, body = None, self.list_from(self.unit, 4)
        elif endpoint == "markup":
            key = self.id_from(list(range(500, 510)))
            body = self.record(
                id=self.id_from([*WP_IDS, 99]),
                title=self.pick(TEXTS),
                discipline_code=self.code(),
                prerequisites=self.topics(),
                outcomes=self.topics(),
            )
        else:
            key = self.id_from(PLAN_IDS)
            body = self.record(
                id=self.id_from([*PLAN_IDS, 9000]),
                ap_isu_id=self.id_from(ENTRY_IDS),
                on_check=self.pick(STATUSES),
                laboriousness=self.id_from([240, 120, 2**31]),
                academic_plan_in_field_of_study=self.intakes(),
            )
        run_date, fetched_at = self.response_time(endpoint, response_id)
        request_key = None if key is None else str(key)
        return response_id, endpoint, run_date, request_key, fetched_at, self.text(body)

    def plan_version(self) -> tuple:
        plan_id, entries, disciplines = self.pick(self.plans[:22]).values()
        if self.sometimes(0.3):
            plan_id = self.pick(PLAN_IDS)
        return (
            plan_id,
            self.text(entries),
            self.text(disciplines),
            self.pick(TIMESTAMPS),
        )

    def unit_row(self) -> tuple:
        wp_list = self.text(
            self.pick([*self.unit_disciplines[:18], [self.unit_discipline()]])
        )
        return (
            self.pick(UNIT_IDS),
            self.pick(TITLES),
            wp_list,
            self.pick([None, *TIMESTAMPS[3:8]]),
        )

    def plan_detail(self) -> tuple:
        return (
            self.pick([*PLAN_IDS[::2], *range(100, 112)]),
            self.pick([None, 77, *ENTRY_IDS[:-2]]),
            self.pick(["AC", "in_work", None, "o" * 21]),
            self.pick([240, 120, None, -(2**31)]),
            self.text(self.intakes()),
            self.pick(TIMESTAMPS[:3]),
        )

    def registry_entry(self, entry_id: int) -> tuple:
        years = [
            "2022",
            "2022",
            "2023",
            "2024",
            " 2023",
            "2021/2022",
            "n/a",
            "1899",
            None,
        ]
        values = {
            "id": entry_id,
            "edu_program_id": self.pick(["1", "2", None]),
            "faculty_id": self.pick(["7", " 5 ", "n/a", None]),
            "faculty_name": self.pick(TITLES),
            "total_intensity": self.pick(["240", " 120", "240.0", None]),
            "selection_year": self.pick(years),
        }
        return tuple(values.get(name) for name in UP_DESCRIPTION.columns)

    def observation(self) -> tuple:
        wp_id = self.pick(WP_IDS[:-3] + WP_IDS[-1:])
        code = self.code() if self.sometimes(0.1) else 500 + wp_id
        texts = self.pick(TEXTS[:4]), self.pick(TEXTS), self.pick(STATUSES)
        return wp_id, None if code is None else str(code), *texts, self.pick(TIMESTAMPS)

    def markup(self, wp_id: int) -> tuple:
        code = self.pick([None, *range(500, 510)])
        return (
            wp_id,
            self.pick(TEXTS),
            code,
            self.text(self.topics()),
            self.text(self.topics()),
        )

    def stored_tool(self, tool_id: int) -> tuple:
        check_point = self.pick([True, False, None])
        deadline = self.pick([None, 1, 2, 3])
        points = (
            self.pick([None, Decimal("1.50"), Decimal("9999999.99")]) for _ in range(2)
        )
        semester = self.pick([None, 1])
        wp_id = self.pick([None, 1, 2, 404])
        return (
            tool_id,
            "lab",
            "",
            None,
            check_point,
            deadline,
            semester,
            *points,
            None,
            None,
            wp_id,
        )

    def with_repeats(self, row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 5)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RowGenerator(seed)
    return {
        "api_pages": [generator.page(response_id) for response_id in range(90)],
        "api_documents": [generator.document(response_id) for response_id in range(90)],
        "work_programs": generator.with_repeats(generator.plan_version, 45),
        "su_wp": generator.with_repeats(generator.unit_row, 110),
        "up_detail": generator.with_repeats(generator.plan_detail, 30),
        "up_description": [
            generator.registry_entry(i) for i in [*ENTRY_IDS[:-1], *range(20, 30)]
        ],
        "wp_detail": generator.with_repeats(generator.observation, 110),
        "wp_markup": [generator.markup(wp_id) for wp_id in WP_IDS[1:]],
        "evaluation_tools": [
            generator.stored_tool(tool_id) for tool_id in range(10, 40)
        ],
        "editors": [(i, "old", None, "", None, "000001") for i in range(20, 35)],
        "units": [(1, "old", 1), (8, None, None)],
    }
