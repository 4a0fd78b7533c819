"""Column expressions over parsed JSON (Spark VARIANT values).

Documents are parsed once into VARIANT.  These helpers name a value's JSON type
the way the run-file tools report it, render value texts, and read typed fields
without ever failing a row.

Type names (Python's, as the profiling reports use them)::

    str  int  float  bool  list  dict  NoneType

VARIANT keeps integers that fit 64 bits as BIGINT and numbers written with a
fraction as DECIMAL, whose reported schema drops trailing zeros (``110.0`` is
``DECIMAL(3,0)``), or as DOUBLE when written with an exponent.  So an integral
DECIMAL with at most 18 digits can only come from a number written with a
fraction, and is a float; wider integral decimals are integers beyond 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANT_ARRAY = "array<variant>"
VARIANT_OBJECT = "map<string,variant>"

# JSON type names reported for each kind of value.
TYPE_STR, TYPE_INT, TYPE_FLOAT, TYPE_BOOL = "str", "int", "float", "bool"
TYPE_LIST, TYPE_DICT, TYPE_NONE = "list", "dict", "NoneType"
SCALAR_TYPES = (TYPE_STR, TYPE_INT, TYPE_FLOAT, TYPE_BOOL, TYPE_NONE)
NUMERIC_TYPES = (TYPE_INT, TYPE_FLOAT)

# JSON's insignificant whitespace: space, tab, line feed, carriage return.
_JSON_WS = "[ \\t\\n\\r]*"

_END_MARK = "end of text"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_single_value(text) -> Column:
    """Parse text that must hold exactly one JSON value.

    The text is wrapped as the first of two array elements, the second being an
    end mark.  Trailing text or a second value makes the parse fail or puts
    something else where the mark belongs.  NaN and a key
    repeated within one object are rejected by the parser.  Returns the
    wrapped VARIANT array; use :func:`single_element` / :func:`is_single`.
    """
    return F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(f', "{_END_MARK}"]')))


def single_element(wrapped) -> Column:
    return F.try_variant_get(_c(wrapped), "$[0]", "variant")


def is_single(wrapped) -> Column:
    w = _c(wrapped)
    return (w.isNotNull()
            & F.coalesce(F.try_variant_get(w, "$[1]", "string") == F.lit(_END_MARK), F.lit(False))
            & F.try_variant_get(w, "$[2]", "variant").isNull())


def starts_as_object(text) -> Column:
    """True when the text's first non-blank character opens an object.

    For text already known to hold one JSON value this decides whether the
    root is an object without walking the parsed tree.
    """
    return _c(text).rlike("^" + _JSON_WS + "\\{")


def get(v, path: str) -> Column:
    """VARIANT at ``path`` ($-rooted); SQL NULL when absent, JSON null kept."""
    return F.try_variant_get(_c(v), path, "variant")


def as_array(v) -> Column:
    """The elements of a JSON array, or NULL for any other value."""
    return _c(v).try_cast(VARIANT_ARRAY)


def as_object(v) -> Column:
    """The entries of a JSON object as a map, or NULL for any other value."""
    return _c(v).try_cast(VARIANT_OBJECT)


def _scalar_type(schema: Column) -> Column:
    precision = F.regexp_extract(schema, r"^DECIMAL\((\d+),(\d+)\)$", 1)
    scale = F.regexp_extract(schema, r"^DECIMAL\((\d+),(\d+)\)$", 2)
    return (F.when(schema == "VOID", F.lit(TYPE_NONE))
            .when(schema == "STRING", F.lit(TYPE_STR))
            .when(schema == "BOOLEAN", F.lit(TYPE_BOOL))
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(TYPE_INT))
            .when(schema.startswith("DECIMAL"),
                  F.when((scale == "0") & (precision.cast("int") >= 19), F.lit(TYPE_INT))
                  .otherwise(F.lit(TYPE_FLOAT)))
            .when(schema.isin("DOUBLE", "FLOAT"), F.lit(TYPE_FLOAT))
            .otherwise(F.lower(schema)))


def scalar_type(v) -> Column:
    """Type name of a value known not to be a container (cheap on scalars)."""
    return _scalar_type(F.schema_of_variant(_c(v)))


def json_type(v, arr=None, obj=None) -> Column:
    """Type name of any value; NULL for SQL NULL (a missing value).

    ``arr`` / ``obj`` may pass already computed :func:`as_array` /
    :func:`as_object` columns.  Containers are recognised by a cast, so the
    schema of a large subtree is never computed.
    """
    v = _c(v)
    arr = as_array(v) if arr is None else arr
    obj = as_object(v) if obj is None else obj
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(arr.isNotNull(), F.lit(TYPE_LIST))
            .when(obj.isNotNull(), F.lit(TYPE_DICT))
            .otherwise(scalar_type(v)))


def types_of(values: Column) -> Column:
    """Type names of an array's values; each scalar's schema is worked out once."""
    schemas = F.transform(values, lambda v: F.when(as_array(v).isNotNull(), F.lit(TYPE_LIST))
                          .when(as_object(v).isNotNull(), F.lit(TYPE_DICT)).otherwise(F.schema_of_variant(v)))
    return F.transform(schemas, lambda s: F.when(s.isin(TYPE_LIST, TYPE_DICT), s).otherwise(_scalar_type(s)))


def scalar_text(v, type_name) -> Column:
    """Text of a scalar: strings as is, True/False/None, integers in decimal,
    floats in Java's double notation (``110.0``, ``1.0E7``)."""
    v, t = _c(v), _c(type_name)
    return (F.when(t == TYPE_STR, F.try_variant_get(v, "$", "string"))
            .when(t == TYPE_INT, v.cast("string"))
            .when(t == TYPE_FLOAT, F.try_variant_get(v, "$", "double").cast("string"))
            .when(t == TYPE_BOOL, F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True"))
                  .otherwise(F.lit("False")))
            .when(t == TYPE_NONE, F.lit("None")))


def example_text(v, type_name, arr=None) -> Column:
    """Example shown for a node: ``{...}``, ``[N items]`` or the scalar text."""
    v, t = _c(v), _c(type_name)
    arr = as_array(v) if arr is None else arr
    return (F.when(t == TYPE_DICT, F.lit("{...}"))
            .when(t == TYPE_LIST, F.concat(F.lit("["), F.size(arr).cast("string"), F.lit(" items]")))
            .otherwise(scalar_text(v, t)))


# Numbers that VARIANT does not write back as they were: with a fraction, an exponent or over 18 digits.
_REWRITTEN_NUMBER = r"-?(?:[0-9]{19,}|[0-9]+(?=[.eE]))(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_STRING_OR_REST = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++'


def sorted_json_text(v, json_text) -> Column:
    """Compact JSON of an array or object, the keys of every object in it sorted.

    VARIANT keeps keys sorted, so writing ``v`` gives that order.  It would write
    ``110.0`` as ``110``; where ``json_text``, the value's own text, has such
    numbers, they pass through as strings that start with a control character.
    """
    text = _c(json_text)
    as_strings = F.array_join(F.transform(
        F.regexp_extract_all(text, F.lit(_STRING_OR_REST), F.lit(0)),
        lambda part: F.when(part.startswith('"'), part)
        .otherwise(F.regexp_replace(part, f"({_REWRITTEN_NUMBER})", '"\\\\u0001$1"'))), "")
    with_numbers = F.regexp_replace(F.to_json(F.try_parse_json(as_strings)), r'"\\u0001([^"]*)"', "$1")
    return F.when(text.rlike(_REWRITTEN_NUMBER), with_numbers).otherwise(F.to_json(_c(v)))


def is_truthy(v, type_name=None) -> Column:
    """Python truthiness of a JSON value (null, false, 0, "", [], {} are false).

    Pass ``type_name`` (a column holding :func:`json_type`) when it is known.
    """
    v = _c(v)
    t = json_type(v) if type_name is None else _c(type_name)
    return (F.when(v.isNull(), F.lit(False))
            .when(t == TYPE_NONE, F.lit(False))
            .when(t == TYPE_BOOL, F.try_variant_get(v, "$", "boolean"))
            .when(t.isin(*NUMERIC_TYPES), F.try_variant_get(v, "$", "double") != 0)
            .when(t == TYPE_STR, F.length(F.try_variant_get(v, "$", "string")) > 0)
            .when(t == TYPE_LIST, F.size(as_array(v)) > 0)
            .when(t == TYPE_DICT, F.size(as_object(v)) > 0)
            .otherwise(F.lit(True)))


def fence(df, keep, computed):
    """Project ``keep`` columns plus ``computed`` (name -> Column) behind a generator.

    Catalyst pushes filters below projections by substituting each alias with
    its expression.  Columns produced by a generator cannot be substituted, so
    a filter on them stays above it and the expressions run exactly once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(
        *[c.alias(n) for n, c in computed.items()]))))


def staged(df, *steps):
    """Add columns one projection at a time.

    Each step is ``(name, column)``.  Keeping an expensive value in its own
    column lets later expressions refer to it instead of repeating it; Spark
    only merges two projections when that duplicates nothing expensive.
    """
    for name, col in steps:
        df = df.withColumn(name, col)
    return df


# ---------------------------------------------------------------- typed reads
#
# Integers come from JSON numbers (fraction dropped) or numeric strings,
# strings only from JSON strings, booleans only from JSON booleans; anything
# else, missing or null gives NULL.

def _schema(v) -> Column:
    return F.schema_of_variant(_c(v))


def as_long(v) -> Column:
    v = _c(v)
    s = _schema(v)
    text = F.try_variant_get(v, "$", "string")
    from_text = F.coalesce(text.try_cast("bigint"),
                           text.try_cast("decimal(38,9)").try_cast("bigint"))
    numeric = s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | s.startswith("DECIMAL")
    return (F.when(s == "STRING", from_text)
            .when(numeric, F.try_variant_get(v, "$", "bigint")))


def as_double(v) -> Column:
    v = _c(v)
    s = _schema(v)
    numeric = s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | s.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def as_string(v) -> Column:
    v = _c(v)
    return F.when(_schema(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_bool(v) -> Column:
    v = _c(v)
    return F.when(_schema(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def length_of(v) -> Column:
    """len() of a value: array elements, object keys or string characters."""
    v = _c(v)
    arr, obj = as_array(v), as_object(v)
    return (F.when(arr.isNotNull(), F.size(arr))
            .when(obj.isNotNull(), F.size(obj))
            .when(_schema(v) == "STRING", F.length(F.try_variant_get(v, "$", "string"))))


def string_elements(v) -> Column:
    """The string elements of an array in order; empty when missing or not an array."""
    arr = as_array(v)
    texts = F.transform(F.coalesce(arr, as_array(F.parse_json(F.lit("[]")))), lambda x: as_string(x))
    return F.filter(texts, lambda x: x.isNotNull())
