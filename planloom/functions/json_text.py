"""Strict JSON parsing and comparison using Spark's built-in parsers.

Used directly, ``from_json`` and ``parse_json`` ignore trailing content, accept a single object as
an array, discard a whole array over one mismatched element and reformat numbers (``1.50`` becomes
``1.5``, ``10.0`` becomes ``10``). The expressions in this module guarantee that:

* malformed JSON, or a value that does not match the requested shape, parses as null;
* a mismatched element or field becomes null without affecting its siblings;
* numbers keep their original formatting, and duplicate keys resolve to the last value.

The fast path is a single ``from_json`` pass that skips unrequested fields. Documents for which it
may be lossy fall back to variant parsing, which is several times slower.
"""

from __future__ import annotations

import secrets
from enum import Enum

from planloom.functions.expressions import let


class LeafType(Enum):
    """How to parse a leaf value in a shape."""

    TEXT = "a string's value, or a number or boolean as written"
    DIGITS = "text that only matters if it is an integer"
    JSON = "any value as compact JSON text"
    VARIANT = "any value as a variant"
    FIELDS = "an object as a map of text by field name"


# A JSON schema: a leaf type, a one-element list (array), or a dict of shapes by field name (object).
Shape = LeafType | list | dict

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'unparsed')"
)

# Each document is parsed inside an envelope with two random keys. Input that closes the envelope
# early is detectable, because it either drops one of those keys or adds a key or an element.
_OPENING, _CLOSING = (secrets.token_hex(8) for _ in range(2))
_VALUES = f"_doc.members['{_OPENING}']"
_IS_ENVELOPE_INTACT = f"size(_doc.members) = 2 AND size(_doc.members['{_CLOSING}']) = 0"
_CONTENT = f"IF({_IS_ENVELOPE_INTACT} AND size({_VALUES}) = 1, {_VALUES}[0], NULL)"

# Numbers that variant parsing would reformat are encoded as strings with this prefix. U+FDD0 is a
# noncharacter, which Unicode reserves for internal use.
_NUMBER_TAG = chr(0xFDD0) + "number:"

# Fractions, exponents, negative zero and very long integers may not round-trip. The pattern skips
# whole tokens from the end of the previous match, so it never matches inside a string.
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_SAFE_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!-0)-?\d{1,38}+(?![\d.eE])'
_NEXT_LOSSY_NUMBER = rf"\G((?:{_SAFE_TOKEN})*+)({_NUMBER})(?=\s*+[,\]}}])"

# Matches the end of a number that ``from_json`` parsed as a double.
_REFORMATTED_NUMBER = r"\.\d++(?:E-?\d++)?(?:[,\]}]|\z)"

# Matches a scalar that both of Spark's JSON writers serialize identically.
_PLAIN_SCALAR = r'(?:"(?:[^"\\]++|\\[^u])*+"|[-\w]++)'


def object_list_shape(key: str, *fields: str) -> Shape:
    """Return the shape of an array of objects with an integer ``key`` and text ``fields``."""
    return [{key: LeafType.DIGITS, **dict.fromkeys(fields, LeafType.TEXT)}]


def parse_fields(text: str, shape: Shape) -> str:
    """Parse ``text`` into arrays and structs of the given shape."""
    fallback_conditions = [
        "_doc.unparsed IS NOT NULL",
        *_lossy_parse_conditions(f"get({_VALUES}, 0)", shape, text),
    ]
    if _has_json_leaf(shape):
        # A string containing JSON would be indistinguishable from a nested value.
        fallback_conditions.append(
            f"""contains({text}, '"[') OR contains({text}, '"{{')"""
        )
        fallback_conditions.append(_may_contain_negative_zero(text))
        tagged = _parse_as_variant(text, shape, _NUMBER_TAG)
        fallback = let("_tagged", tagged, _stringify_leaves("_tagged", shape))
    else:
        fallback = _parse_as_variant(text, shape, tag="")
    return let(
        "_doc",
        _parse_with_from_json(text, shape),
        f"IF({' OR '.join(fallback_conditions)}, {fallback}, {_CONTENT})",
    )


def is_valid_json(text: str) -> str:
    """Check whether ``text`` is exactly one JSON value."""
    return f"({_parse_as_variant(text, LeafType.VARIANT)} IS NOT NULL)"


def list_length(text: str) -> str:
    """Return the number of elements, or null if ``text`` is not a JSON array."""
    return f"array_size({parse_fields(text, object_list_shape('id'))})"


def canonicalize(text: str, expected_shape: Shape, is_leaf: bool = False) -> str:
    """Normalize the whitespace, escapes and key order of JSON text. Malformed input returns null.

    Objects with exactly the fields of ``expected_shape`` use its key order; all others use sorted
    order. Most values already match that shape and skip variant parsing. Set ``is_leaf`` if the
    text was parsed as :attr:`LeafType.JSON` and is therefore already compact.
    """
    compact = text
    if not is_leaf:
        reserialized = let("_doc", _parse_with_from_json(text, LeafType.JSON), _CONTENT)
        compact = f"IF({_is_nested(text)} AND NOT {_may_contain_negative_zero(text)}, {reserialized}, NULL)"
    fallback = _reorder_keys(
        _variant_to_text(_parse_as_variant(text, LeafType.VARIANT, _NUMBER_TAG)),
        expected_shape,
    )
    matches_shape = f"_json RLIKE r'^{_shape_regex(expected_shape)}\\z'"
    return let("_json", compact, f"IF({matches_shape}, _json, {fallback})")


def _wrap_in_envelope(text: str) -> str:
    """Wrap a document in an envelope that stays intact only if there is no trailing content."""
    return (
        f"""concat('{{"members":{{"{_OPENING}":[', {text}, '],"{_CLOSING}":[]}}}}')"""
    )


def _may_contain_negative_zero(text: str) -> str:
    return rf"(contains({text}, '-0') AND {text} RLIKE r'-0\s*+(?:[,\]}}]|\z)')"


def _parse_with_from_json(text: str, shape: Shape) -> str:
    schema = (
        f"members MAP<STRING, ARRAY<{_sql_type(shape, 'STRING')}>>, unparsed STRING"
    )
    return f"from_json({_wrap_in_envelope(text)}, '{schema}', {_STRICT_OPTIONS})"


def _parse_as_variant(text: str, shape: Shape, tag: str | None = None) -> str:
    """Parse as a variant. If ``tag`` is given, first encode lossy numbers as strings with that prefix."""
    envelope = _wrap_in_envelope(text)
    if tag is not None:
        envelope = (
            f"""regexp_replace({envelope}, r'{_NEXT_LOSSY_NUMBER}', '$1"{tag}$2"')"""
        )
    schema = f"STRUCT<members: MAP<STRING, ARRAY<{_sql_type(shape, 'VARIANT')}>>>"
    return let("_doc", f"try_cast(try_parse_json({envelope}) AS {schema})", _CONTENT)


def _sql_type(shape: Shape, json_type: str) -> str:
    if isinstance(shape, list):
        return f"ARRAY<{_sql_type(shape[0], json_type)}>"
    if isinstance(shape, dict):
        return f"STRUCT<{', '.join(f'{k}: {_sql_type(v, json_type)}' for k, v in shape.items())}>"
    leaf_sql_types = {
        LeafType.JSON: json_type,
        LeafType.VARIANT: "VARIANT",
        LeafType.FIELDS: "MAP<STRING, STRING>",
    }
    return leaf_sql_types.get(shape, "STRING")


def _is_nested(text: str) -> str:
    return f"(startswith({text}, '[') OR startswith({text}, '{{'))"


def _has_json_leaf(shape: Shape) -> bool:
    if isinstance(shape, LeafType):
        return shape is LeafType.JSON
    return any(
        map(_has_json_leaf, shape.values() if isinstance(shape, dict) else shape)
    )


def _lossy_parse_conditions(value: str, shape: Shape, text: str) -> list[str]:
    """Return the conditions under which ``from_json`` may have altered a leaf of ``value``."""
    if isinstance(shape, list):
        item_conditions = _lossy_parse_conditions("item", shape[0], text)
        return (
            [f"exists({value}, item -> {' OR '.join(item_conditions)})"]
            if item_conditions
            else []
        )
    if isinstance(shape, dict):
        field_conditions = (
            _lossy_parse_conditions(f"{value}.{name}", field_shape, text)
            for name, field_shape in shape.items()
        )
        return [
            condition for conditions in field_conditions for condition in conditions
        ]
    is_reformatted = (
        f"contains({value}, '.') AND {value} RLIKE r'{_REFORMATTED_NUMBER}'"
    )
    if shape is LeafType.JSON:
        return [f"NOT {_is_nested(value)}", is_reformatted]
    # Cheap prefilter for numbers: digits and the minus sign sort before ':', letters after it.
    is_altered = f"{value} < ':' AND ({is_reformatted} OR {value} = '0' AND {_may_contain_negative_zero(text)})"
    # NULL does not short-circuit AND, so without this guard each null would rescan the whole text.
    return [f"{value} IS NOT NULL AND {is_altered}"] if shape is LeafType.TEXT else []


def _stringify_leaves(value: str, shape: Shape) -> str:
    """Convert the variants and tagged numbers in ``value`` to strings."""
    if isinstance(shape, list):
        return f"transform({value}, item -> {_stringify_leaves('item', shape[0])})"
    if isinstance(shape, dict):
        fields = (
            f"{_stringify_leaves(f'{value}.{name}', field_shape)} AS {name}"
            for name, field_shape in shape.items()
        )
        return f"IF({value} IS NULL, NULL, struct({', '.join(fields)}))"
    if shape is LeafType.JSON:
        return f"IF(is_variant_null({value}), NULL, {_variant_to_text(value)})"
    return (
        f"replace({value}, '{_NUMBER_TAG}')"
        if shape in (LeafType.TEXT, LeafType.DIGITS)
        else value
    )


def _variant_to_text(variant: str) -> str:
    return f"""regexp_replace(to_json({variant}), '"{_NUMBER_TAG}([^"]*)"', '$1')"""


def _shape_regex(shape: Shape) -> str:
    """Build a regex that matches null or compact JSON with exactly the shape's fields, in order."""
    if isinstance(shape, list):
        return rf"(?:\[(?:{_shape_regex(shape[0])},?)*+\]|null)"
    if isinstance(shape, dict):
        members = ",".join(
            f'"{name}":{_shape_regex(field_shape)}'
            for name, field_shape in shape.items()
        )
        return rf"(?:\{{{members}\}}|null)"
    return _PLAIN_SCALAR


def _reorder_keys(text: str, shape: Shape) -> str:
    """Reorder the keys of objects that match ``shape``, innermost first. Input keys must be sorted."""
    if isinstance(shape, list):
        return _reorder_keys(text, shape[0])
    if isinstance(shape, dict):
        for field_shape in shape.values():
            text = _reorder_keys(text, field_shape)
        sorted_names = sorted(shape)
        if sorted_names != list(shape):
            pattern = ",".join(
                f'"{name}":({_shape_regex(shape[name])})' for name in sorted_names
            )
            replacement = ",".join(
                f'"{name}":${sorted_names.index(name) + 1}' for name in shape
            )
            return rf"regexp_replace({text}, r'\{{{pattern}\}}', '{{{replacement}}}')"
    return text
