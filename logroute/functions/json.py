"""Column expressions over schema-less JSON text, evaluated inside the JVM.

Records arrive as JSON text that nobody validated.  They are parsed into Spark's
VARIANT type, which keeps every field at every depth (unknown fields included),
and the few fields the jobs read are pulled out with explicit JSON-type checks so
that a number never silently becomes a string and an object never becomes text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space under RFC 8259: space, horizontal tab, line feed, carriage return.
_JSON_SPACE = "[ \\t\\n\\r]*"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_object(text: Column | str) -> Column:
    """Parse ``text`` as exactly one JSON object; NULL for anything else.

    Spark's parser rejects single quotes, a byte-order mark, NaN, leading zeros,
    raw control characters and keys repeated within an object, but it stops after
    the first complete value and ignores what follows.  The text is therefore
    parsed inside two wrappers with different closing brackets: trailing text that
    is not white space breaks at least one of them, whatever it starts with.  The
    object comes out of the ``{"k": ...}`` wrapper.
    """
    text = _c(text)
    as_field = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    as_item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    is_one_object = (
        as_field.isNotNull()
        & as_item.isNotNull()
        & F.regexp_like(text, F.lit("^" + _JSON_SPACE + "\\{"))
    )
    return F.when(is_one_object, F.try_variant_get(as_field, "$.k", "variant"))


def field(doc: Column | str, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b`` style); NULL when missing or when the path
    runs through a non-object."""
    return F.try_variant_get(_c(doc), path, "variant")


def as_object(v: Column | str) -> Column:
    """``v`` as ``map<string, variant>`` when it is a JSON object, else NULL."""
    return F.try_variant_get(_c(v), "$", "map<string,variant>")


def as_array(v: Column | str) -> Column:
    """``v`` as ``array<variant>`` when it is a JSON array, else NULL."""
    return F.try_variant_get(_c(v), "$", "array<variant>")


def is_object(v: Column | str) -> Column:
    """True when ``v`` is a JSON object, False otherwise (including missing).

    Any object converts to the empty struct and nothing else does; unlike a
    conversion to a map this copies no field.
    """
    return F.coalesce(F.try_variant_get(_c(v), "$", "struct<>").isNotNull(), F.lit(False))


def object_at(doc: Column | str, path: str) -> Column:
    """The object at ``path`` as ``map<string, variant>`` (NULL if not an object),
    read in one step without an intermediate VARIANT."""
    return F.try_variant_get(_c(doc), path, "map<string,variant>")


def array_at(doc: Column | str, path: str) -> Column:
    """The array at ``path`` as ``array<variant>`` (NULL if not an array)."""
    return F.try_variant_get(_c(doc), path, "array<variant>")


def is_object_at(doc: Column | str, path: str) -> Column:
    """True when the value at ``path`` is a JSON object."""
    return F.coalesce(F.try_variant_get(_c(doc), path, "struct<>").isNotNull(), F.lit(False))


def json_type(v: Column | str) -> Column:
    """JSON type name of a VARIANT: object, array, string, number, boolean or null.

    NULL when the value is missing altogether.
    """
    v = _c(v)
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def text(v: Column | str) -> Column:
    """A scalar as text: a string as written, a number or boolean as its JSON text.

    NULL for JSON null, objects, arrays and missing values.  Objects and arrays
    come out of the string conversion as JSON text, and ``1.0`` comes out as ``1``, so text
    that looks like one of them has its type looked up.
    """
    v = _c(v)
    s = F.try_variant_get(v, "$", "string")
    looks_nested = s.substr(1, 1).isin("{", "[")
    looks_whole = F.regexp_like(s, F.lit("^-?[0-9]{1,18}$"))
    return (
        F.when(looks_nested, F.when(F.schema_of_variant(v) == "STRING", s))
        .when(looks_whole & F.schema_of_variant(v).startswith("DECIMAL"), F.concat(s, F.lit(".0")))
        .otherwise(s)
    )


def integer(v: Column | str, digit_strings: bool = False) -> Column:
    """A JSON integer as BIGINT, else NULL.

    With ``digit_strings`` a string made only of decimal digits counts too
    (``"1772693591287"``); a sign, spaces or a fraction never do, not even ``1.0``.
    """
    v = _c(v)
    # The JSON text of a scalar tells an integer literal (-12) from a string ("12")
    # and from a fraction or exponent (1.5, 1e3); only its type tells it from 12.0.
    j = F.to_json(v)
    whole = F.regexp_like(j, F.lit("^-?[0-9]+$")) & (F.schema_of_variant(v) == "BIGINT")
    out = F.when(whole, F.try_variant_get(v, "$", "bigint"))
    if digit_strings:
        out = out.when(F.regexp_like(j, F.lit('^"[0-9]+"$')), F.try_variant_get(v, "$", "string").try_cast("bigint"))
    return out


def number(v: Column | str) -> Column:
    """A JSON number as DOUBLE, else NULL."""
    v = _c(v)
    return F.when(json_type(v) == "number", F.try_variant_get(v, "$", "double"))


def to_text(doc: Column | str) -> Column:
    """Compact JSON text of a VARIANT; null-valued fields are written as null."""
    return F.to_json(_c(doc))


def string_variant(value: Column | str) -> Column:
    """A text column as a VARIANT JSON string (SQL NULL stays SQL NULL)."""
    return _c(value).cast("string").cast("variant")


def with_field(obj: Column, key: str, value: Column) -> Column:
    """``obj`` (``map<string, variant>``) with ``key`` set to ``value``, as a VARIANT
    object.  Any earlier value of ``key`` is replaced; every other field is kept.

    A SQL NULL ``value`` is written as JSON null.
    """
    kept = F.map_filter(obj, lambda k, _v: k != F.lit(key))
    return F.to_variant_object(F.map_concat(kept, F.create_map(F.lit(key), value)))


def set_path(doc: Column | str, path: str, value: Column) -> Column:
    """Set the field at a dotted ``path`` (``common.is_new``) of a VARIANT object.

    Every object on the way must exist; the last field is added or replaced.
    """
    parts = path.split(".")

    def build(node: Column, rest: list[str]) -> Column:
        obj = as_object(node)
        if len(rest) == 1:
            return F.when(obj.isNotNull(), with_field(obj, rest[0], value))
        child = build(obj.getItem(rest[0]), rest[1:])
        return F.when(child.isNotNull(), with_field(obj, rest[0], child))

    return build(_c(doc), parts)


def code_points(s: Column | str) -> Column:
    """Length of a string in Unicode code points (Spark counts characters of its
    UTF-8 strings, so a character outside the Basic Multilingual Plane is one)."""
    return F.length(_c(s))


def materialize(df, *beside: str):
    """Evaluate every column of ``df`` but those ``beside`` once, as the output of a generator.

    Filters on parsed fields would otherwise be pushed below the projection that
    parses the text, and Catalyst inlines the parse into the filter condition, so
    each message is parsed twice.  Predicates are never pushed below a generator
    onto the columns it produces, so after this step the parse runs once per row.
    """
    return df.select(*beside, F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in beside]))))
