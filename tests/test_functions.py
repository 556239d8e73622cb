"""Test the SQL expression builders: strict JSON parsing, strict casts and calendar labels."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from planloom.functions import json_text, periods
from planloom.functions.expressions import literal
from planloom.functions.json_text import LeafType, object_list_shape, parse_fields
from planloom.functions.text import parse_decimal, digest, parse_integer, stored_length
from tests.support import create_df

# Synthetic, intentionally malformed JSON.
MALFORMED_JSON = [
    "",
    " ",
    "NaN",
    "[NaN]",
    "[Infinity]",
    '[{"id": 1}',
    '[{"id": 1},]',
    "[{'id': 1}]",
    '[{"id": 01}]',
    '[{"id": 1.}]',
    "[{1.5: 2}]",
    '[{"id": "a\tb"}]',
    '[{"id": 1}] trailing',
    '[{"id": 1}]]',
    '[{"id": 1}]]}',
    '[{"id": 1}], [{"id": 2}]',
    '[{"id": 1}][]',
    "<html></html>",
    '[{"id":1}]],"x":[1',
    '[{"id":1}]],"closed":true}',
    '{"id":5}],"outcomes":[{"id":7}',
    '1]},"members":{"x":[[{"id":1}]',
    '[{"id":1}],"x":[]}}',
    '[{"id":1}]],"x":[]}}',
]


def evaluate_expression(spark, expression: str, texts) -> dict:
    df = create_df(spark, "t STRING", [(text,) for text in texts])
    return dict(df.selectExpr("t", expression).collect())


def assert_evaluates_to(spark, expression: str, expected: dict) -> None:
    assert evaluate_expression(spark, expression, expected) == expected


def test_malformed_json_parses_as_null(spark):
    all_null = dict.fromkeys([*MALFORMED_JSON, None])
    assert_evaluates_to(spark, parse_fields("t", object_list_shape("id")), all_null)
    assert_evaluates_to(
        spark, json_text.canonicalize("t", object_list_shape("id")), all_null
    )
    assert_evaluates_to(
        spark,
        json_text.is_valid_json("t"),
        {**dict.fromkeys(all_null, False), " null ": True},
    )


def test_list_length_is_null_for_non_arrays(spark):
    lengths = {
        '{"id": 1}': None,
        '"[1]"': None,
        "null": None,
        "5": None,
        "[ ]": 0,
        "[1, null]": 2,
    }
    assert_evaluates_to(spark, json_text.list_length("t"), lengths)


def test_invalid_array_elements_do_not_affect_valid_ones(spark):
    text = '[{"id": 1}, 5, null, "{\\"id\\": 9}", [{"id": 9}], {"ID": 9}, {"id": "2"}]'
    ids = ["1", None, None, None, None, None, "2"]
    assert_evaluates_to(
        spark, f"{parse_fields('t', object_list_shape('id'))}.id", {text: ids}
    )


def test_scalars_keep_source_text_and_last_duplicate_key_wins(spark):
    literals = ["1.50", "10.0", "1e3", "-2.5E-07", "true", "9" * 45, "-0", "0", "-0.0"]
    expected = {f'{{"a": "x, 1.0]", "v": {value}}}': value for value in literals}
    expected |= {
        '{"v": 1, "v": 2}': "2",
        '{"v": 1.0, "v": null}': None,
        '{"v": "1.5}"}': "1.5}",
    }
    for shape in ({"v": LeafType.TEXT}, {"a": LeafType.JSON, "v": LeafType.TEXT}):
        assert_evaluates_to(spark, f"{parse_fields('t', shape)}.v", expected)


def test_nested_values_are_preserved_as_json(spark):
    values = [
        "[]",
        '"[]"',
        '"text"',
        '""',
        "7",
        '"7"',
        "1.50",
        "[1.0]",
        '{"a":1e3}',
        '["v. 1.5]"]',
    ]
    values += ["-0", "[-0]"]
    expected = {f'{{"v": {value}}}': value for value in values} | {
        '{"v": null}': None,
        "{}": None,
    }
    assert_evaluates_to(spark, f"{parse_fields('t', {'v': LeafType.JSON})}.v", expected)


def test_canonicalize_normalizes_formatting_and_preserves_values(spark):
    rng = random.Random(5)

    def random_value(depth: int):
        kind = rng.randrange(3 if depth else 1)
        if kind == 1:
            return [random_value(depth - 1) for _ in range(rng.randrange(3))]
        if kind == 2:
            return {
                key: random_value(depth - 1)
                for key in rng.sample(["id", "b", "я", ""], 3)
            }
        return rng.choice(
            [None, True, 5, "5", 5.0, 0.5, "0.5", 'a "\\\n', ": 1.5,", "\U0001f600"]
        )

    shape = [{"id": LeafType.TEXT, "b": object_list_shape("z", "a")}]
    values = [random_value(3) for _ in range(300)]
    values += [
        [
            {
                "id": random_value(0),
                "b": [{"z": random_value(0), "a": random_value(0)}, None],
            }
        ]
        for _ in range(200)
    ]
    texts = [json.dumps(v) for v in values]
    texts += [
        json.dumps(v, sort_keys=True, ensure_ascii=False, indent=2) for v in values
    ]
    canonical = evaluate_expression(spark, json_text.canonicalize("t", shape), texts)

    def normalize(text: str) -> str:
        return json.dumps(json.loads(text), sort_keys=True)

    assert all(normalize(canonical[text]) == normalize(text) for text in texts)
    assert len(set(canonical.values())) == len(set(map(normalize, texts)))


def test_fuzzed_json_matches_python_parser(spark):
    class RawNumber(str):
        """The source text of a JSON number."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def parse_in_python(text: str) -> tuple:
        try:
            value = json.loads(
                text,
                parse_int=RawNumber,
                parse_float=RawNumber,
                parse_constant=reject_constant,
            )
        except ValueError:
            return False, None
        if not isinstance(value, list):
            return True, None
        fields = [
            element.get("v") if isinstance(element, dict) else None for element in value
        ]
        return True, [
            json.dumps(field) if isinstance(field, bool) else field for field in fields
        ]

    # Intentionally corrupt synthetic documents with one or two random edits.
    rng, texts = random.Random(9), set()
    for _ in range(4000):
        text = rng.choice(
            ['[{"k": [1], "v": "a\\nb"}, {"v": 120}]', '[{"v": 1.50, "w": true}, 7]']
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'[]{},:" .ev1\\'])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    expression = f"({json_text.is_valid_json('t')}, {parse_fields('t', [{'v': LeafType.TEXT}])}.v)"
    assert_evaluates_to(
        spark, expression, {text: parse_in_python(text) for text in texts}
    )


def test_large_arrays_and_strings_are_not_truncated(spark):
    records = [
        {"id": n, "title": '"\n' * (200_000 if n == 7 else 1)} for n in range(50_000)
    ]
    shape = object_list_shape("id", "title")
    for value in (records, [*records, 1.5]):
        text = json.dumps(value)
        df = create_df(spark, "t STRING", [(text,)])
        actual = df.selectExpr(
            json_text.list_length("t"), json_text.canonicalize("t", shape)
        ).first()
        assert actual[0] == len(value) and json.loads(actual[1]) == value


def test_parse_integer_accepts_only_ascii_integers_in_range(spark):
    rejected = [
        "",
        "1.0",
        "1e3",
        "\t1",
        "1\n",
        "１",
        "1 2",
        "+",
        "0x1",
        "1L",
        str(2**63),
    ]
    accepted = {"7": 7, " -7 ": -7, "+007": 7, str(2**63 - 1): 2**63 - 1}
    assert_evaluates_to(
        spark, parse_integer("t"), {**accepted, **dict.fromkeys(rejected)}
    )
    assert_evaluates_to(
        spark, parse_integer("t", "INT"), {str(2**31): None, str(-(2**31)): -(2**31)}
    )


def test_parse_decimal_rounds_half_up(spark):
    accepted = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 1e2 ": Decimal(100),
    }
    rejected = dict.fromkeys(["9999999.995", "n/a", "NaN", "1,5", "1e999"])
    assert_evaluates_to(spark, parse_decimal("t", "DECIMAL(9,2)"), accepted | rejected)


def test_stored_length_counts_code_points_without_trailing_spaces(spark):
    assert_evaluates_to(
        spark, stored_length("t"), {" a  ": 2, "a\t": 2, "\U0001f600": 1, None: None}
    )


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("ab", None),
        (None, "ab"),
        ("-", "ab"),
        (None, None),
    ]
    digests_df = create_df(spark, "a STRING, b STRING", pairs * 2).selectExpr(
        digest("a", "b")
    )
    assert digests_df.distinct().count() == len(pairs)


def test_literals_round_trip(spark):
    values = ("it's \\ я", -5, date(2024, 2, 29), datetime(2023, 3, 26, 2, 30, 0, 1))
    assert spark.range(1).selectExpr(*map(literal, values)).first() == values


def test_calendar_labels_match_python(spark):
    timestamps = [
        datetime(2020, 12, 20, 2, 30, 59) + timedelta(days=n) for n in range(1500)
    ]
    label_fns = (
        periods.minute_label,
        periods.hour_label,
        periods.day_label,
        periods.week_label,
    )
    df = create_df(spark, "ts TIMESTAMP_NTZ", [(ts,) for ts in timestamps]).selectExpr(
        "ts",
        periods.days_between(literal(timestamps[0]), "ts"),
        *(fn("ts") for fn in label_fns),
    )
    for ts, days, *labels in df.collect():
        assert days == (ts - timestamps[0]).days
        assert labels == [
            ts.strftime(fmt) for fmt in ("%F %H:%M", "%F %H", "%F", "%G-%V")
        ]


def test_academic_year_starts_in_september():
    assert periods.academic_year(date(2024, 8, 31)) == 2023
    assert periods.academic_year(date(2024, 9, 1)) == 2024
