"""Column functions that read JSON text exactly, on the JVM.

Each line is parsed once into a VARIANT with ``try_parse_json``; fields are
then taken out of the variant with their JSON kind checked, so a value only
converts to a column type when the conversion is exact:

* STRING columns take JSON strings only,
* DOUBLE columns take any JSON number,
* BIGINT / INT columns take JSON integers within range (``12.0`` is not one).

The kind of a JSON value is one of ``array``, ``boolean``, ``integer`` (a
number written without fraction or exponent), ``null``, ``number`` (any other
number), ``object`` or ``string``.  A variant keeps integers as BIGINT and
fractions as DECIMAL; a fraction that happens to be whole (``118.0``) becomes
a DECIMAL of scale 0 with at most 18 digits, while an integer too wide for
BIGINT becomes a DECIMAL of scale 0 with 19 or more digits.  That is how the
two are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON white space: space, tab, line feed, carriage return.
_JSON_SPACE = " \t\n\r"


def is_blank(text: Column) -> Column:
    """True when the text is empty or holds only white space."""
    return text.rlike(r"^\s*$")


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT, or NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def parse_once(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: ``text`` parsed into a VARIANT, computed exactly
    once per row.

    The parse is produced by a one-element generator, which Catalyst does not
    look through: filters on fields of the document stay above it instead of
    being pushed below with a copy of the parse inlined."""
    return df.select("*", F.explode(F.array(parse(F.col(text)))).alias(name))


def parse_one_value(df: DataFrame, text: str, name: str) -> DataFrame:
    """Like :func:`parse_once`, but NULL unless the text is one JSON value and
    nothing else.

    The parser stops after the first complete value.  So the text is parsed as
    the first element of an array whose second is a hash of the text: whatever
    else stands in the text takes the place of the hash or breaks the array.

    An object may repeat a field name; its last value counts.  Spark refuses
    such objects unless the session allows them, so this sets
    ``spark.sql.variant.allowDuplicateKeys`` on the session."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    parsed = parse(F.concat(F.lit("["), F.col(text), F.lit(","), mark.cast("string"), F.lit("]")))
    both = df.select("*", F.explode(F.array(parsed)).alias("__both"))
    whole = F.try_variant_get("__both", "$[1]", "bigint").eqNullSafe(mark)
    return both.withColumn(name, F.when(whole, F.variant_get("__both", "$[0]", "variant"))).drop("__both")


def add_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df``, each computed exactly once per row behind a
    one-element generator (see :func:`parse_once`)."""
    packed = F.explode(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))).alias("_once")
    return df.select("*", packed).select(*df.columns, *[F.col(f"_once.{n}").alias(n) for n in columns])


def is_object_text(text: Column, parsed: Column) -> Column:
    """True when a text that is one JSON value (:func:`parse_one_value`) is an object."""
    return parsed.isNotNull() & F.trim(text, F.lit(_JSON_SPACE)).startswith("{")


def field(parsed: Column, name: str) -> Column:
    """The variant value of a top-level field; NULL when the field is absent."""
    return F.variant_get(parsed, _path(name), "variant")


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


#: Spark types of JSON integers in a variant; wide ones are DECIMALs.
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", *[f"DECIMAL({p},0)" for p in range(19, 39)]]
#: JSON kind by Spark type, without the fields or elements of nested types.
#: All other types that a variant can have are DECIMALs of other JSON numbers.
_KIND_OF_TYPE = {
    "VOID": "null", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "DOUBLE": "number", "FLOAT": "number",
    **dict.fromkeys(["STRING", "BINARY", "DATE", "TIMESTAMP", "TIMESTAMP_NTZ", "UUID"], "string"),
    **dict.fromkeys(_INTEGER_TYPES, "integer"),
}


def kind(value: Column) -> Column:
    """JSON kind of a variant value; NULL when the value itself is absent.

    The type is looked up in one step: a chain of comparisons would work it out
    again for each of them, in code too long for the JVM to compile."""
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_OF_TYPE.items() for x in pair])
    type_name = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.when(value.isNotNull(), F.coalesce(kinds[type_name], F.lit("number")))


def type_of(value: Column) -> Column:
    """Spark type of a variant value, by which the conversions below tell its JSON
    kind.  They work it out themselves unless they are given it."""
    return F.schema_of_variant(value)


def as_string(value: Column, value_type: Column | None = None) -> Column:
    """The value when it is a JSON string, else NULL."""
    t = type_of(value) if value_type is None else value_type
    return F.when(t == "STRING", F.variant_get(value, "$", "string"))


def as_double(value: Column, value_type: Column | None = None) -> Column:
    """The value as DOUBLE when it is any JSON number, else NULL."""
    t = type_of(value) if value_type is None else value_type
    is_number = t.startswith("DECIMAL(") | t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT")
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def as_bigint(value: Column, value_type: Column | None = None) -> Column:
    """The value when it is a JSON integer within BIGINT, else NULL."""
    t = type_of(value) if value_type is None else value_type
    return F.when(t.isin(_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))


def as_key(value: Column, value_type: Column | None = None) -> Column:
    """Document key: a JSON string as is, or a JSON integer as its digits."""
    t = type_of(value) if value_type is None else value_type
    return F.when(t.isin("STRING", *_INTEGER_TYPES), F.variant_get(value, "$", "string"))


def fields_map(parsed: Column) -> Column:
    """All top-level fields of an object as MAP<STRING, VARIANT>."""
    return F.try_variant_get(parsed, "$", "map<string,variant>")


def as_boolean(value: Column, value_type: Column | None = None) -> Column:
    """The value when it is a JSON boolean, else NULL."""
    t = type_of(value) if value_type is None else value_type
    return F.when(t == "BOOLEAN", F.variant_get(value, "$", "boolean"))


def convert(value: Column, dtype: T.DataType, value_type: Column | None = None) -> Column:
    """Convert a variant value exactly to ``dtype``; NULL when it does not fit.

    Structs take JSON objects field by field, arrays take JSON arrays element
    by element, and scalars follow the exact rules of this module."""
    t = type_of(value) if value_type is None else value_type
    if isinstance(dtype, T.StructType):
        return F.when(
            t.startswith("OBJECT"),
            F.struct(*[convert(field(value, f.name), f.dataType).alias(f.name) for f in dtype.fields]),
        )
    if isinstance(dtype, T.ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.when(t.startswith("ARRAY"), F.transform(elements, lambda e: convert(e, dtype.elementType)))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return as_double(value, t).cast(dtype)
    if isinstance(dtype, T.LongType):
        return as_bigint(value, t)
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return as_bigint(value, t).try_cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return as_boolean(value, t)
    return as_string(value, t)


#: Epoch milliseconds of the years 1 to 9999.
_TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def millis_to_time(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; NULL outside the years 1 to 9999."""
    return F.timestamp_millis(F.when(ms.between(*_TIME_RANGE), ms))
