"""Lenient JSON parsing against a declared schema.

A string is *parseable* if it starts with a complete JSON object, ignoring leading whitespace and
any trailing content. In a parseable string, a missing field or type mismatch yields null for that
field without affecting the others. A malformed string yields no fields at all.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    explode,
    from_json,
    lit,
    schema_of_variant,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_CORRUPT_RECORD_FIELD = StructField("_flawed_text", StringType())
_OPTIONS = {"timeZone": "UTC", "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD.name}


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` starts with a complete JSON object. Never returns null."""
    valid_result = struct(lit(None).cast("string").alias(_CORRUPT_RECORD_FIELD.name))
    return from_json(text, StructType([_CORRUPT_RECORD_FIELD]), _OPTIONS).eqNullSafe(
        valid_result
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` into exactly one struct per row, or null if it is malformed.

    Returns a generator expression so the optimizer cannot inline the parse into every filter and
    projection that uses it. ``from_json`` returns partial results for some truncated input, so the
    few records it flags as corrupt are rechecked to distinguish type mismatches from syntax errors.
    """

    def null_if_malformed(parsed: Column) -> Column:
        corrupt_record = parsed[_CORRUPT_RECORD_FIELD.name]
        return when(corrupt_record.isNull() | is_json_object(corrupt_record), parsed)

    parsed = from_json(
        text, StructType([*schema.fields, _CORRUPT_RECORD_FIELD]), _OPTIONS
    )
    return explode(transform(array(parsed), null_if_malformed))


def may_contain_word(text: Column, word: str) -> Column:
    """Return false only if no string in the JSON ``text`` can contain ``word``.

    A letter appears either literally or as a ``\\u`` escape, so this substring check can filter
    rows before parsing with no false negatives.
    """
    if not (word.isascii() and word.isalpha()):
        return lit(True)
    return text.contains(word) | text.contains("\\u00")


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the dotted ``paths`` so the parser can skip unused fields."""
    return _prune_type(schema, [path.split(".") for path in paths])


def _prune_type(dtype: DataType, paths: list[list[str]]) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_prune_type(dtype.elementType, paths))
    if not isinstance(dtype, StructType) or [] in paths:
        return dtype
    subpaths: dict[str, list[list[str]]] = {}
    for name, *rest in paths:
        subpaths.setdefault(name, []).append(rest)
    return StructType(
        [
            StructField(name, _prune_type(dtype[name].dataType, rest))
            for name, rest in subpaths.items()
        ]
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, object, array or null."""
    names = {
        "STR": "string",
        "BOO": "boolean",
        "OBJ": "object",
        "ARR": "array",
        "VOI": "null",
    }
    type_by_prefix = create_map(*(lit(text) for pair in names.items() for text in pair))
    sql_type = coalesce(schema_of_variant(value), lit("VOID"))
    return coalesce(type_by_prefix[substring(sql_type, 1, 3)], lit("number"))
