r"""Extract typed columns from JSON payloads, parsing each message once in the JVM.

The same parsing rules apply to every log:

* A *record* is a payload that is exactly one well-formed JSON object.
* A field is null if it is missing, JSON null or of the wrong type, such as an object where a string is expected.
* Scalars are read verbatim as strings, so ``7`` and ``"7"`` are the same id and ``12.50`` keeps its trailing zero.
* Integers and amounts may be quoted; unparseable values are null, as are timestamps outside 1970 to 2099.

``from_json`` is the fastest parser, but it converts decimals to doubles, cannot distinguish an object from a
string that looks like one, and fails on arrays with a mismatched element. The few messages that could be
affected are reparsed as VARIANT, with their numbers quoted first.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

_YEAR_2100_SECONDS = 4_102_444_800
_TEXT_MAP = "map<string,string>"

_AS_INTEGER = r"if({0} rlike r'^-?\d+\z', try_cast({0} as bigint), null)"
_AS_AMOUNT = r"if({0} rlike r'^-?\d+(\.\d+)?\z', try_cast({0} as decimal(16,2)), null)"

# Skips strings and integers, then captures the next number that has a fraction or an exponent.
_NEXT_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)"
)
# Matches a number whose text does not round-trip through a double: it has an exponent, is very large, very
# small or very long, or has a redundant trailing zero. Most values are strings, so a quote is ruled out first.
_FRAGILE_NUMBER = (
    r"[:,\[](?!\x22)\s*+-?(?:[\d.]++[eE]|\d{8,}+\.|0\.000|\d++\.(?:\d{9}|\d+0(?!\d)))"
)
_NUMBER_MARKER = "number~6f1d0c52e9b74a38~"


@dataclass(frozen=True)
class ScalarField:
    """A scalar at a one- or two-level dotted ``path``; ``cast`` is a SQL template that casts the string ``{0}``."""

    path: str
    cast: str = "{0}"

    @property
    def json_type(self) -> str:
        """The field's type in the ``from_json`` schema."""
        return "string"

    def from_record(self, record: str) -> str:
        """Return SQL that extracts the field from a ``from_json`` result."""
        return record + "".join(f"['{name}']" for name in self.path.split("."))

    def texts(self, value: str) -> list[str]:
        """Return SQL for the strings in a ``from_json`` value, used to check whether it needs reparsing."""
        return [value]

    def from_variant(self, node: str) -> str:
        """Return SQL that extracts the field from a VARIANT."""
        return _variant_scalar(node)


@dataclass(frozen=True)
class PresenceField(ScalarField):
    """A boolean field that indicates whether an object exists at ``path``."""

    @property
    def json_type(self) -> str:
        return "struct<_:string>"

    def from_record(self, record: str) -> str:
        return f"{super().from_record(record)} is not null"

    def texts(self, value: str) -> list[str]:
        return []

    def from_variant(self, node: str) -> str:
        return f"try_cast({node} as {self.json_type}) is not null"


@dataclass(frozen=True)
class MapField(ScalarField):
    """A JSON object parsed as a map of all its fields. Nested values are null, or JSON strings with ``keep_nested``."""

    keep_nested: bool = False

    @property
    def json_type(self) -> str:
        return _TEXT_MAP

    def texts(self, value: str) -> list[str]:
        return [f"map_values({value})"]

    def from_variant(self, node: str) -> str:
        if self.keep_nested:
            return f"try_cast({node} as {_TEXT_MAP})"
        return f"transform_values(try_cast({node} as map<string,variant>), (_k, _v) -> {_variant_scalar('_v')})"


@dataclass(frozen=True)
class StructArrayField(ScalarField):
    """A JSON array parsed as structs with the string fields ``names``. Non-object elements have all-null fields."""

    names: tuple[str, ...] = ()

    @property
    def json_type(self) -> str:
        return f"array<struct<{','.join(f'{name}:string' for name in self.names)}>>"

    def texts(self, value: str) -> list[str]:
        return [f"{value}.{name}" for name in self.names]

    def from_variant(self, node: str) -> str:
        members = {
            name: _variant_scalar(_variant_child("_e", name)) for name in self.names
        }
        return (
            f"transform(try_cast({node} as array<variant>), _e -> {_struct(members)})"
        )


def as_integer(value: str) -> str:
    """Return SQL that casts a string to a 64-bit integer."""
    return _AS_INTEGER.format(value)


def as_amount(value: str) -> str:
    """Return SQL that casts a string to a ``decimal(16,2)`` monetary amount, rounded half up."""
    return _AS_AMOUNT.format(value)


def as_epoch(value: str, units_per_second: int) -> str:
    """Return SQL that casts a string to an epoch time with a resolution of ``units_per_second``."""
    number = f"try_cast({value} as bigint)"
    return f"if({number} >= 0 and {number} < {_YEAR_2100_SECONDS * units_per_second}, {as_integer(value)}, null)"


def text(path: str) -> ScalarField:
    return ScalarField(path)


def integer(path: str) -> ScalarField:
    return ScalarField(path, _AS_INTEGER)


def amount(path: str) -> ScalarField:
    return ScalarField(path, _AS_AMOUNT)


def epoch_seconds(path: str) -> ScalarField:
    return ScalarField(path, as_epoch("{0}", 1))


def epoch_millis(path: str) -> ScalarField:
    return ScalarField(path, as_epoch("{0}", 1000))


def decode(messages: DataFrame, fields: Mapping[str, ScalarField]) -> DataFrame:
    """Parse the ``payload`` column, adding ``is_record`` and one column per field.

    Only the requested fields are converted, so pass only those the job needs.
    """
    fast_exprs = {name: field.from_record("_record") for name, field in fields.items()}
    texts = ", ".join(
        [
            "''",
            *(
                expr
                for name, field in fields.items()
                for expr in field.texts(fast_exprs[name])
            ),
        ]
    )
    cast_exprs = {
        name: field.cast.format(f"_values.`{name}`") for name, field in fields.items()
    }
    input_cols = messages.columns
    return (
        messages.selectExpr("*", f"{_parse_with_schema(fields)} as _parsed")
        .selectExpr("*", f"{_unwrap_single_value('_parsed')} as _record")
        .selectExpr("*", rf"concat_ws('\n', {texts}) as _texts")
        .selectExpr(
            *input_cols,
            f"{_struct({'is_record': '_record is not null', **fast_exprs})} as _quick",
            f"if(_parsed._corrupt_record is not null or {_needs_exact_parse('_texts')}, payload, null) as _doubtful",
        )
        .selectExpr(
            *input_cols,
            f"if(_doubtful is null, _quick, {_parse_exact('_doubtful', fields)}) as _values",
        )
        # The generator blocks predicate pushdown; without it each predicate would reparse the payload.
        .selectExpr(
            *input_cols,
            f"inline(array({_struct({'is_record': '_values.is_record', **cast_exprs})}))",
        )
    )


def may_contain_any(*words: str) -> str:
    """Return a cheap SQL prefilter for payloads containing any of the ASCII words, with no false negatives."""
    return (
        "("
        + " or ".join(f"contains(payload, r'{word}')" for word in (*words, r"\u00"))
        + ")"
    )


def is_json_object() -> str:
    """Return SQL that checks whether the payload is a single JSON object, without converting its fields."""
    parsed = _parse_with_schema({"_": ScalarField("_")})
    return f"exists(array({parsed}), _p -> {_unwrap_single_value('_p')} is not null)"


def parse_json_members(json: str, container: str) -> str:
    """Return SQL that parses a JSON object or array as a ``map`` or ``array`` of strings.

    Nested values remain JSON and numbers keep their original text. If a number would not round-trip through a
    double, numbers are parsed as marker-prefixed strings. Searching for such a number costs more than parsing, so
    the search is skipped when the parsed members serialize back to the input.
    """
    schema = _TEXT_MAP if container == "map" else "array<string>"
    transform_template = (
        "transform_values({}, (_k, _v) -> {})"
        if container == "map"
        else "transform({}, _v -> {})"
    )
    marked = f"""from_json(regexp_replace({json}, r'{_NEXT_FRACTION}', '$1"{_NUMBER_MARKER}$2"'), '{schema}')"""
    unmarked = f"""regexp_replace(_v, r'"?{_NUMBER_MARKER}([^"]*)"?', '$1')"""
    is_lossy = f"not {_to_compact_json('_members', container)} <=> {json} and {json} rlike r'{_FRAGILE_NUMBER}'"
    exact = f"if({is_lossy}, {transform_template.format(marked, unmarked)}, _members)"
    return f"transform(array(from_json({json}, '{schema}')), _members -> {exact})[0]"


def as_variant(payload: str) -> str:
    """Return SQL that parses a payload as VARIANT, yielding null unless it is exactly one JSON value."""
    parsed = f"try_cast(try_parse_json({_wrap_payload(payload)}) as struct<body:array<variant>, complete:int>)"
    return f"transform(array({parsed}), _p -> {_unwrap_single_value('_p')})[0]"


def variant_text(node: str, path: str) -> str:
    """Return SQL that extracts the scalar at a path in a VARIANT."""
    return _variant_scalar(_variant_child(node, path))


def _parse_with_schema(fields: Mapping[str, ScalarField]) -> str:
    record_type = ",".join(
        f"`{name}`:{json_type}"
        for name, json_type in _build_field_types(fields).items()
    )
    schema = f"body array<struct<{record_type}>>, complete int, _corrupt_record string"
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    return f"from_json({_wrap_payload('payload')}, '{schema}', {strict_options})"


def _parse_exact(payload: str, fields: Mapping[str, ScalarField]) -> str:
    """Return SQL that extracts the fields using the VARIANT fallback.

    Single-element ``transform`` calls bind the parsed value to a name and keep this rare path out of codegen.
    """
    values = {
        name: field.from_variant(_variant_child("_root", field.path))
        for name, field in fields.items()
    }
    values = {"is_record": PresenceField("").from_variant("_root"), **values}
    return f"transform(array({as_variant(_quote_fractions(payload))}), _root -> {_struct(values)})[0]"


def _to_compact_json(members: str, container: str) -> str:
    """Return SQL that serializes the members as compact JSON. Only valid if none is a string or null."""
    if container == "array":
        return f"concat('[', array_join({members}, ','), ']')"
    entries = f"""transform(map_entries({members}), _m -> concat('"', _m.key, '":', _m.value))"""
    return f"concat('{{', array_join({entries}, ','), '}}')"


def _quote_fractions(payload: str) -> str:
    return f"""regexp_replace({payload}, r'{_NEXT_FRACTION}', '$1"$2"')"""


def _struct(values: Mapping[str, str]) -> str:
    return (
        "struct("
        + ", ".join(f"{value} as `{name}`" for name, value in values.items())
        + ")"
    )


def _wrap_payload(payload: str) -> str:
    """Wrap the payload in an array to detect trailing content, since both parsers stop after the first value."""
    return f"""concat('{{"body":[', {payload}, '],"complete":1}}')"""


def _unwrap_single_value(parsed: str) -> str:
    return f"if({parsed}.complete = 1 and size({parsed}.body) = 1, get({parsed}.body, 0), null)"


def _needs_exact_parse(texts: str) -> str:
    has_nested = rf"contains({texts}, '\n{{') or contains({texts}, '\n[')"
    has_fraction = rf"contains({texts}, '.') and {texts} rlike r'\n-?\d++\.'"
    return f"{has_nested} or ({has_fraction} and payload rlike r'{_FRAGILE_NUMBER}')"


def _variant_scalar(node: str) -> str:
    """Return SQL that casts a VARIANT scalar to a string, yielding null for objects and arrays.

    ``schema_of_variant`` is slow, so it only runs on values that start like an object or array.
    """
    is_nested = f"(startswith(_t, '{{') or startswith(_t, '[')) and schema_of_variant({node}) rlike '^(OBJECT|ARRAY)'"
    return f"transform(array(try_cast({node} as string)), _t -> if({is_nested}, null, _t))[0]"


def _variant_child(node: str, path: str) -> str:
    return f"try_variant_get({node}, '$.{path}')"


def _build_field_types(fields: Mapping[str, ScalarField]) -> dict[str, str]:
    """Return each top-level field's ``from_json`` type. Objects are maps if requested in full, else pruned structs."""
    members: dict[str, dict[str, None]] = {}
    for field in fields.values():
        parent, _, member = field.path.partition(".")
        if member:
            members.setdefault(parent, {})[f"`{member}`:string"] = None
    top_level_fields = [field for field in fields.values() if "." not in field.path]
    return (
        {field.path: field.json_type for field in top_level_fields}
        | {parent: f"struct<{','.join(names)}>" for parent, names in members.items()}
        | {
            field.path: field.json_type
            for field in top_level_fields
            if isinstance(field, MapField)
        }
    )
