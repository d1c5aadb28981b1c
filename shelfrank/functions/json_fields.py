"""Lossless parsing and updating of top-level fields in JSON objects.

``from_json`` alone loses three things that event validation depends on. It normalizes numbers (``1.50``
becomes ``1.5``), does not distinguish ``true`` from ``"true"``, and ignores trailing content after the first
value. Scalar fields are therefore tagged before parsing (``"abc"`` becomes ``"=abc"`` and ``1.50`` becomes
``"1.50="``), and the text is wrapped in an envelope that is only valid if the input is exactly one object.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    map_filter,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches from the end of one scalar value to the start of the next. The first branch is a common-case fast path.
_SCALAR_PREFIX = (
    rf'[,{{]"\w++":|(?:(?!\s*+:\s*+["\d-])[^"]*+"{_STRING_CONTENT}")*+\s*+:\s*+'
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _tag_scalars(text: Column) -> Column:
    return regexp_replace(
        text, rf'\G({_SCALAR_PREFIX})(?:"({_STRING_CONTENT})"|({_NUMBER}))', '$1"$3=$2"'
    )


def _untag_scalars(text: Column) -> Column:
    return regexp_replace(text, rf':(?:"({_NUMBER})="|(")=)', ":$1$2")


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the named fields into a struct. Return null unless ``text`` is exactly one JSON object.

    A field is null if it is missing or JSON null. Read other values with :func:`scalar_text`.
    """
    fields_ddl = ", ".join(f"`{name}`: string" for name in [*field_names, "_end"])
    envelope = from_json(
        concat(lit('{"parts":['), _tag_scalars(text), lit(',{"_end":"end"}]}')),
        f"parts array<struct<{fields_ddl}>>, damaged string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"},
    )

    def extract_single_object(parsed: Column) -> Column:
        parts = parsed["parts"]
        is_single_object = (size(parts) == 2) & (get(parts, 1)["_end"] == "end")
        return when(is_single_object & parsed["damaged"].isNull(), get(parts, 0))

    # Bind the envelope to a lambda argument so it is parsed once rather than once per reference.
    return get(transform(array(envelope), extract_single_object), 0)


def scalar_text(field: Column) -> Column:
    """Return a string field's content or a numeric field's original text, or null for any other type."""
    return when(field.startswith("="), substr(field, lit(2))).when(
        field.endswith("="), substring_index(field, "=", 1)
    )


def set_json_fields(text: Column, updates: Mapping[str, Column]) -> Column:
    """Upsert the non-null ``updates`` into a JSON object, leaving all other fields unchanged."""
    updated_keys = array_compact(
        array(*[when(value.isNotNull(), name) for name, value in updates.items()])
    )
    unchanged = map_filter(
        from_json(_tag_scalars(text), "map<string,variant>", _STRICT_JSON_OPTIONS),
        lambda name, _: ~array_contains(updated_keys, name),
    )
    rebuilt_json = when(
        arrays_overlap(json_object_keys(text), updated_keys),
        _untag_scalars(to_json(unchanged)),
    )
    updates_json = to_json(
        struct(*[value.alias(name) for name, value in updates.items()]),
        {"ignoreNullFields": "true"},
    )
    fragments = array(
        _strip_braces(coalesce(rebuilt_json, text)), _strip_braces(updates_json)
    )
    return concat(lit("{"), array_join(array_remove(fragments, ""), ","), lit("}"))


def _strip_braces(text: Column) -> Column:
    return regexp_extract(text, r"(?s)\{\s*+(.*)\}", 1)
