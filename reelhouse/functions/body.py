"""Typed access to JSON request bodies.

Bodies arrive as text. They are parsed once into Spark's VARIANT type, which
keeps each value's JSON type, so a number can be told from a text holding
digits, and a missing key from an explicit JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = "BIGINT|INT|SMALLINT|TINYINT"
_NUMBER = rf"{_INTEGER}|DOUBLE|FLOAT|DECIMAL\(.*"


def parse(body: Column) -> Column:
    """VARIANT of the body, NULL when the body is NULL or not valid JSON.

    The parser stops at the end of the first value and ignores what follows.
    Inside an array and inside an object, anything after the value is an error in
    at least one of the two.
    """
    element = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), body, F.lit("}")))
    return F.when(element.isNotNull(), F.variant_get(member, "$.value", "variant"))


def is_object(doc: Column) -> Column:
    """True when the parsed body is a JSON object (false for NULL or malformed bodies)."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def field(doc: Column, key: str) -> Column:
    """The VARIANT value under ``key``; SQL NULL when the key is absent."""
    return F.variant_get(doc, f"$.{key}", "variant")


def _is(value: Column, types: str) -> Column:
    """Whether a value has one of the SQL types; false for an absent one."""
    return F.coalesce(F.schema_of_variant(value).rlike(f"^({types})$"), F.lit(False))


def is_number(value: Column) -> Column:
    return _is(value, _NUMBER)


def is_integer(value: Column) -> Column:
    return _is(value, _INTEGER)


def is_text(value: Column) -> Column:
    return _is(value, "STRING")


def is_text_or_number(value: Column) -> Column:
    return _is(value, f"STRING|{_NUMBER}")


def as_text(value: Column) -> Column:
    """The value as text: strings as they are, numbers in their JSON spelling."""
    return F.try_variant_get(value, "$", "string")


def as_long(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def as_cents(value: Column, precision: int = 20) -> Column:
    """A JSON number rounded half up to cents; NULL when it does not fit."""
    exact = F.try_variant_get(value, "$", "decimal(38,20)")
    return F.round(exact, 2).try_cast(f"decimal({precision},2)")


def text_int(text: Column) -> Column:
    """Integer value of text made of an optional sign and digits, with optional
    outer white space; NULL otherwise (or when it does not fit in 64 bits)."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(stripped.rlike(r"^[+-]?[0-9]+$"), stripped.try_cast("bigint"))
