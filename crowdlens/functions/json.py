"""Strictly typed access into parsed JSON (``VARIANT``) values.

``try_variant_get`` casts across JSON types (a number read as a string gives its
text).  Staging wants a field of the wrong JSON type to be NULL, so
these helpers check the variant's type first.  Everything stays a built-in
expression.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


#: Follows the text in the array below.  No text can hold it, as each process draws its own.
_END = uuid.uuid4().hex


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` names it.

    It goes through a one-element ``transform``, since a column that is named twice may be computed twice.
    """
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _framed(text: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of the text as the first element of an array whose second is an end mark, parsed once.

    Spark's parser stops after the first value; the mark shows whether it read all of the text.
    """
    return once(F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))), "$", "array<variant>"), then)


def _whole(array: Column) -> Column:
    return (F.size(array) == 2) & (F.try_variant_get(F.get(array, F.lit(1)), "$", "string") == _END)


def is_valid(text: Column) -> Column:
    """True when the whole text is one JSON value; False otherwise, also for NULL."""
    return F.coalesce(_framed(text, _whole), F.lit(False))


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL when the text is not one valid JSON value."""
    return _framed(text, lambda array: F.when(_whole(array), F.get(array, F.lit(0))))


def parse_checked(text: Column) -> Column:
    """Parse text that ``is_valid`` has accepted, without checking it again."""
    return F.try_parse_json(text)


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``); NULL when missing."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """The variant's type name: ``STRING``, ``BIGINT``, ``OBJECT<...>`` ..."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def as_string(v: Column) -> Column:
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_double(v: Column) -> Column:
    k = kind(v)
    numeric = k.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | k.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def as_integer(v: Column) -> Column:
    return F.when(kind(v).isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def as_string_array(v: Column) -> Column:
    k = kind(v)
    return F.when(k.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~k.contains(","),
                  F.try_variant_get(v, "$", "array<string>"))


def is_object(v: Column) -> Column:
    """True for an object.  Its ``kind`` would name every field in it, which takes longer than parsing."""
    return F.try_variant_get(v, "$", "struct<any variant>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def as_json_text(v: Column) -> Column:
    """The value re-encoded as JSON text; NULL for a missing value or JSON null."""
    return F.when(v.isNotNull() & ~is_json_null(v), F.to_json(v))
