"""Decoding API response bodies with Spark's VARIANT type.

A body is parsed with ``try_parse_json``: malformed text gives NULL,
and JSON types survive (an integer is BIGINT, ``12.0`` a DECIMAL, ``1e3`` a
DOUBLE), which plain ``from_json`` with a string schema would blur.  Of a key
that an object repeats, the last value counts (a setting of ``session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from strata.schemas import SHORT_VOLUME_BRONZE

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_WS = r"^[ \t\n\r]*"


def parse_body(body: str | Column) -> Column:
    """The body as a VARIANT; NULL for a NULL or malformed body.

    The parser stops behind the first value.  Only one whole value parses both as the element of a list and as the
    member of an object, so text behind it shows.
    """
    text = F.col(body) if isinstance(body, str) else body
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member_of = F.try_parse_json(F.concat(F.lit('{"b":'), text, F.lit("}")))
    return F.when(member_of.isNotNull(), F.try_variant_get(listed, "$[0]", "variant"))


def body_kind(body: Column, parsed: Column) -> Column:
    """'null', 'malformed', 'object', 'array' or 'scalar' (top-level value)."""
    return (
        F.when(body.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(body.rlike(_WS + r"\{"), F.lit("object"))
        .when(body.rlike(_WS + r"\["), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )


def json_type(v: Column) -> Column:
    """Type name of a VARIANT value: OBJECT, ARRAY, STRING, BIGINT,
    DECIMAL, DOUBLE, BOOLEAN, VOID (JSON null)...  An integer too large for
    BIGINT, which is stored as a decimal of 19 digits or more, is one too."""
    schema = F.schema_of_variant(v)
    return F.when(schema.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$"), F.lit("BIGINT")).otherwise(
        F.regexp_extract(schema, r"^([A-Z]+)", 1)
    )


def member(obj: Column, name: str) -> Column:
    """Member ``name`` of a JSON object: SQL NULL when absent, a VARIANT
    null when present as JSON null."""
    return F.try_element_at(F.try_variant_get(obj, "$", "map<string,variant>"), F.lit(name))


def as_object(v: Column) -> Column:
    """The members of a JSON object as ``map<string, variant>`` (else NULL)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>`` (else NULL)."""
    return F.try_variant_get(v, "$", "array<variant>")


def results_state(members: Column) -> Column:
    """State of ``results`` in an object's members: 'array', 'null' (present
    as JSON null), 'missing' or 'other'."""
    r = F.try_element_at(members, F.lit("results"))
    return (
        F.when(~F.map_contains_key(members, F.lit("results")), F.lit("missing"))
        .when(F.is_variant_null(r), F.lit("null"))
        .when(as_array(r).isNotNull(), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL (no conversion)."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_integer(v: Column) -> Column:
    """BIGINT from a JSON integer, a number with zero fraction, or a string of
    an optional minus and digits; anything else NULL."""
    t = json_type(v)
    as_dbl = F.try_variant_get(v, "$", "double")
    s = F.try_variant_get(v, "$", "string")
    return (
        F.when(t.isin(*_INTEGRAL), F.try_variant_get(v, "$", "bigint"))
        .when((t == "DECIMAL") & s.rlike(r"^-?[0-9]+(\.0*)?\z"), F.try_variant_get(v, "$", "bigint"))
        .when(
            (t.isin("DOUBLE", "FLOAT")) & (as_dbl == F.floor(as_dbl)) & (F.abs(as_dbl) < F.lit(9.2e18)),
            as_dbl.cast("bigint"),
        )
        .when((t == "STRING") & s.rlike(r"^-?[0-9]+\z"), s.try_cast("bigint"))
    )


def json_number(v: Column) -> Column:
    """DOUBLE from any JSON number, else NULL."""
    t = json_type(v)
    return F.when(t.isin(*_INTEGRAL, "DECIMAL", "DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "double"))


def typed_field(v: Column, data_type) -> Column:
    """A record field typed as declared: integers via :func:`json_integer`,
    doubles via :func:`json_number`, strings via :func:`json_string`."""
    if isinstance(data_type, LongType):
        return json_integer(v)
    if isinstance(data_type, DoubleType):
        return json_number(v)
    if isinstance(data_type, StringType):
        return json_string(v)
    raise TypeError(f"no JSON typing rule for {data_type}")


def project_record(members: Column, schema: StructType = SHORT_VOLUME_BRONZE) -> list[Column]:
    """The declared fields of a record, typed; absent and JSON null give
    NULL, other members are dropped."""
    return [
        typed_field(F.try_element_at(members, F.lit(f.name)), f.dataType).alias(f.name) for f in schema.fields
    ]
