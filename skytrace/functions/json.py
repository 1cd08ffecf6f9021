"""Typed access to loosely typed JSON payloads.

Payloads are parsed once into Spark's VARIANT type. A field is only taken when its JSON kind is the
expected one: a number sent as text, or text sent as a number, reads as NULL instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# VARIANT scalar types that come from a JSON number written without fraction or exponent.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_object(text: Column) -> Column:
    """Parse JSON text into a VARIANT, or NULL when it is not a valid JSON object.

    The parser stops after the first value and ignores what follows. So the text is read as the only
    element of an array and as a field of an object. Text that goes on after its own object may complete
    one of the two, but not both.
    """
    whole = text.rlike(r"\A[ \t\n\r]*\{") & text.rlike(r"\}[ \t\n\r]*\z")
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    enclosed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(whole & alone, F.variant_get(enclosed, "$.v", "variant"))


def is_json_object(text: Column) -> Column:
    """True when ``text`` parses as JSON and its top-level value is an object."""
    return parse_object(text).isNotNull()


def parse_once(text: Column) -> Column:
    """``parse_object`` wrapped in a one-element generator, for use as a select item.

    Catalyst pushes filters below projections by inlining the projected expressions, which would
    copy the parse into the filter once per referenced field. A column produced by a generator
    cannot be inlined, so filters on fields derived from it stay above it and the payload is parsed
    once per row.
    """
    return F.explode(F.array(parse_object(text)))


def field(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path such as ``$.time_details.scheduled.departure`` (NULL when absent)."""
    return F.variant_get(v, path, "variant")


def kind(x: Column) -> Column:
    """JSON kind of a VARIANT value: null, boolean, integer, float, string, array or object.

    An absent value gives NULL. Integers are numbers written without a fraction or exponent; numbers
    too wide for a bigint arrive as scale-0 decimals of 19 or more digits and count as integers too.
    """
    s = F.schema_of_variant(x)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "BOOLEAN", "boolean")
        .when(s.isin(*_INTEGER_TYPES), "integer")
        .when(s.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$"), "integer")
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "float")
        .when(s == "STRING", "string")
        .when(s.startswith("ARRAY"), "array")
        .when(s.startswith("OBJECT"), "object")
    )


def typed(x: Column, type_name: Column, want: str) -> Column:
    """Type a VARIANT value ``x`` whose ``schema_of_variant`` is ``type_name``.

    ``want`` is ``string`` (JSON strings), ``integer`` (JSON integers as bigint) or ``number``
    (any JSON number as double); any other kind gives NULL. Taking the type name as an input lets
    callers compute it once per value in an earlier projection.
    """
    ints = type_name.isin(*_INTEGER_TYPES)
    if want == "string":
        return F.when(type_name == "STRING", F.variant_get(x, "$", "string"))
    if want == "integer":
        return F.when(ints, F.try_variant_get(x, "$", "bigint"))
    if want == "number":
        numeric = ints | type_name.startswith("DECIMAL") | type_name.isin("DOUBLE", "FLOAT")
        return F.when(numeric, F.try_variant_get(x, "$", "double"))
    raise ValueError(f"unknown JSON type request {want!r}")


def typed_fields(df: DataFrame, v: str, fields: dict[str, tuple[str, str]], keep: list) -> DataFrame:
    """Extract typed payload fields from VARIANT column ``v`` in two projections.

    ``fields`` maps an output name to (JSON path, wanted kind). The first projection takes each
    field's VARIANT and its type name once; the second types them. Keeping the type name in its own
    column means it is computed once per row even though several conditions test it.
    """
    staged = df.select(
        *keep,
        *[field(F.col(v), path).alias(f"_x_{name}") for name, (path, _) in fields.items()],
    )
    staged = staged.select(
        *keep,
        *[F.col(f"_x_{name}") for name in fields],
        *[F.schema_of_variant(F.col(f"_x_{name}")).alias(f"_t_{name}") for name in fields],
    )
    return staged.select(
        *keep,
        *[typed(F.col(f"_x_{name}"), F.col(f"_t_{name}"), want).alias(name) for name, (_, want) in fields.items()],
    )


def as_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    x = field(v, path)
    return F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))


def as_integer(v: Column, path: str) -> Column:
    """The value at ``path`` as bigint when it is a JSON integer, else NULL."""
    x = field(v, path)
    return F.when(F.schema_of_variant(x).isin(*_INTEGER_TYPES), F.try_variant_get(x, "$", "bigint"))


def as_number(v: Column, path: str) -> Column:
    """The value at ``path`` as double when it is any JSON number, else NULL."""
    x = field(v, path)
    k = kind(x)
    return F.when(k.isin("integer", "float"), F.try_variant_get(x, "$", "double"))
