"""Strict parsing, canonical serialisation and schema validation for tool-call JSON."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from fractions import Fraction
from itertools import chain, repeat
from urllib.parse import unquote

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Maps each JSON Schema constraint keyword to the type it applies to and its predicate.
_BOUNDS = {
    "minimum": ("number", lambda value, bound: value >= bound),
    "maximum": ("number", lambda value, bound: value <= bound),
    "exclusiveMinimum": ("number", lambda value, bound: value > bound),
    "exclusiveMaximum": ("number", lambda value, bound: value < bound),
    "multipleOf": (
        "number",
        lambda value, divisor: Fraction(str(value)) % Fraction(str(divisor)) == 0,
    ),
    "minLength": ("string", lambda value, bound: len(value) >= bound),
    "maxLength": ("string", lambda value, bound: len(value) <= bound),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, bound: len(value) >= bound),
    "maxItems": ("array", lambda value, bound: len(value) <= bound),
    "uniqueItems": (
        "array",
        lambda value, enabled: not enabled
        or len(set(map(canonical, value))) == len(value),
    ),
    "minProperties": ("object", lambda value, bound: len(value) >= bound),
    "maxProperties": ("object", lambda value, bound: len(value) <= bound),
    "required": ("object", lambda value, names: all(name in value for name in names)),
}
_VALUE_KEYWORDS = {"type", "enum", "const"}
_COMPOSITION_KEYWORDS = {"$ref", "allOf", "anyOf", "oneOf", "not"}
_STRUCTURE_KEYWORDS = {
    "prefixItems",
    "items",
    "properties",
    "patternProperties",
    "additionalProperties",
    "$defs",
    "definitions",
}
_ANNOTATION_KEYWORDS = {
    *("$schema", "$comment", "title", "description", "default", "examples", "format"),
    *("deprecated", "readOnly", "writeOnly", "discriminator"),
}

Schema = Mapping | bool


def parse(text: str) -> object:
    """Parse JSON text, converting whole numbers such as ``2.0`` and ``1e20`` to exact integers.

    Raises ``ValueError`` for malformed JSON and for input that parsers handle inconsistently: duplicate keys,
    numbers outside the range of a double, unpaired surrogates, or excessive nesting.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_int=_parse_number,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def canonical(value: object) -> str:
    """Serialise a parsed value as canonical JSON: keys in code point order, no whitespace, and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def find_violations(value: object, schema: Schema) -> list[str]:
    """Return the path and keyword of each ``schema`` constraint that ``value`` violates, such as ``$.limit maximum``.

    Reports ``$ depth`` if validating against a recursive schema exceeds the recursion limit.
    """
    try:
        return list(_iter_violations(value, schema, schema, "$"))
    except RecursionError:
        return ["$ depth"]


def check_schema(root: Schema) -> None:
    """Reject a schema that ``find_violations`` would only partly enforce, fail on, or recurse on indefinitely.

    References must be local to the schema, as in ``#/$defs/address``. Remote references are never fetched.
    """
    stack, seen = [root], set()
    while stack:
        schema = stack.pop()
        if isinstance(schema, bool) or id(schema) in seen:
            continue
        seen.add(id(schema))
        _check_keywords(schema)
        _check_for_cycles(schema, root, ())
        stack += [*_in_place_subschemas(schema, root), *schema.get("prefixItems", ())]
        stack += [
            schema[keyword]
            for keyword in ("items", "additionalProperties")
            if keyword in schema
        ]
        stack += [
            *schema.get("properties", {}).values(),
            *schema.get("patternProperties", {}).values(),
        ]


def _iter_violations(
    value: object, schema: Schema, root: Schema, path: str
) -> Iterator[str]:
    if isinstance(schema, bool):
        yield from () if schema else (f"{path} unexpected",)
        return

    def matches_schema(subschema: Schema) -> bool:
        return not any(_iter_violations(value, subschema, root, path))

    if "type" in schema and not any(
        type(value) in _TYPES[name] for name in _type_names(schema)
    ):
        yield f"{path} type"
    for keyword, choices in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema and canonical(value) not in map(canonical, choices):
            yield f"{path} {keyword}"
    if "$ref" in schema:
        yield from _iter_violations(value, _resolve(schema["$ref"], root), root, path)
    for subschema in schema.get("allOf", ()):
        yield from _iter_violations(value, subschema, root, path)
    if "anyOf" in schema and not any(map(matches_schema, schema["anyOf"])):
        yield f"{path} anyOf"
    if "oneOf" in schema and sum(map(matches_schema, schema["oneOf"])) != 1:
        yield f"{path} oneOf"
    if "not" in schema and matches_schema(schema["not"]):
        yield f"{path} not"
    for keyword, (type_name, predicate) in _BOUNDS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[type_name]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    for segment, child, child_schema in _iter_children(value, schema):
        yield from _iter_violations(child, child_schema, root, path + segment)


def _iter_children(
    value: object, schema: Mapping
) -> Iterator[tuple[str, object, Schema]]:
    """Yield ``(path segment, child, subschema)`` for each subschema that applies to an item or member of ``value``."""
    if isinstance(value, list):
        subschemas = chain(
            schema.get("prefixItems", ()), repeat(schema.get("items", True))
        )
        yield from (
            (f"[{i}]", item, subschema)
            for (i, item), subschema in zip(enumerate(value), subschemas)
        )
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        patterns = schema.get("patternProperties", {})
        for name, member in sorted(value.items()):
            subschemas = [properties[name]] if name in properties else []
            subschemas += [
                subschema
                for pattern, subschema in patterns.items()
                if re.search(pattern, name)
            ]
            yield from (
                (f".{name}", member, subschema)
                for subschema in subschemas
                or [schema.get("additionalProperties", True)]
            )


def _type_names(schema: Mapping) -> list[str]:
    names = schema.get("type", [])
    return [names] if isinstance(names, str) else names


def _resolve(reference: str, root: Schema) -> Schema:
    """Resolve a JSON Pointer (RFC 6901) against the root schema."""
    document, *segments = unquote(reference).split("/")
    target = root if document == "#" else None
    for segment in segments:
        members = (
            {str(i): item for i, item in enumerate(target)}
            if isinstance(target, list)
            else target
        )
        target = (
            members.get(segment.replace("~1", "/").replace("~0", "~"))
            if isinstance(members, Mapping)
            else None
        )
    if target is None:
        raise ValueError(f"the reference {reference} names no part of its schema")
    return target


def _in_place_subschemas(schema: Mapping, root: Schema) -> list[Schema]:
    """Return the subschemas that apply to the same value as ``schema``."""
    subschemas = [
        subschema
        for keyword in ("allOf", "anyOf", "oneOf")
        for subschema in schema.get(keyword, ())
    ]
    return [
        *subschemas,
        schema.get("not", False),
        _resolve(schema["$ref"], root) if "$ref" in schema else True,
    ]


def _check_keywords(schema: object) -> None:
    if not isinstance(schema, Mapping):
        raise ValueError(f"{schema!r} is not a schema")
    if (
        unsupported := schema.keys()
        - _BOUNDS.keys()
        - _VALUE_KEYWORDS
        - _COMPOSITION_KEYWORDS
        - _STRUCTURE_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    if unknown := set(_type_names(schema)) - _TYPES.keys():
        raise ValueError(f"unknown types: {', '.join(sorted(unknown))}")
    if schema.get("multipleOf", 1) <= 0:
        raise ValueError("multipleOf must be above 0")
    for pattern in (schema.get("pattern", ""), *schema.get("patternProperties", ())):
        try:
            re.compile(pattern)
        except re.error as error:
            raise ValueError(f"the pattern {pattern} is malformed") from error


def _check_for_cycles(
    schema: object, root: Schema, ancestor_ids: tuple[int, ...]
) -> None:
    if id(schema) in ancestor_ids:
        raise ValueError("a schema refers to itself without going into the value")
    for subschema in (
        _in_place_subschemas(schema, root) if isinstance(schema, Mapping) else ()
    ):
        _check_for_cycles(subschema, root, (*ancestor_ids, id(schema)))


def _reject_duplicate_keys(members: list[tuple[str, object]]) -> dict:
    if len(unique := dict(members)) < len(members):
        raise ValueError("repeated key")
    return unique


def _parse_number(text: str) -> int | float:
    """Parse a whole number exactly and any other as the nearest double, regardless of notation."""
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not a finite number")
    if number and number.is_integer() and (exact := Decimal(text)) == int(exact):
        return int(exact)
    return int(number) if number.is_integer() else number
