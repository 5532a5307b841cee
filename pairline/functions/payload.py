"""Reading broker payloads: bytes to text, text to typed fields.

A payload is one JSON object as UTF-8 text. Decoding is permissive in the way
the matching job needs: a record that is not a single JSON object gives all
fields NULL; a field of the wrong type gives NULL for that field alone; field
names are matched exactly, case included; text is kept as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_unparsed"


def payload_text(value: Column | str) -> Column:
    """The payload bytes as UTF-8 text; invalid byte sequences become U+FFFD, NULL stays NULL."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def key_text(key: Column | str) -> Column:
    """The message key as text, NULL when the producer sent no key."""
    return payload_text(key)


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object (possibly empty); false for NULL, empty,
    malformed or truncated text and for arrays, scalars and JSON null.

    The parser stops at the end of the first value. What follows it shows when the text is parsed as the only item of
    an array and as a field of an object."""
    strict = {"allowSingleQuotes": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    field = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), "x string", strict)
    return F.json_object_keys(text).isNotNull() & F.coalesce((F.size(items) == 1) & field["x"].isNotNull(), F.lit(False))


def decode_payload(text: Column, schema: T.StructType) -> Column:
    """Parse text into a struct of ``schema`` plus a flag field for type errors.

    Returns a struct with the schema's fields, all NULL unless the text is one
    JSON object, and a boolean ``type_error`` that is true when the object had
    a field whose non-null value does not fit its declared type (for example an
    amount given as a quoted number, a fraction or beyond 32 bits). String
    fields take any JSON value; numbers and booleans keep their JSON text.
    """
    with_flag = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])
    parsed = F.from_json(text, with_flag, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"})
    ok = is_json_object(text)
    fields = [F.when(ok, parsed[f.name]).alias(f.name) for f in schema.fields]
    type_error = (ok & parsed[CORRUPT_FIELD].isNotNull()).alias("type_error")
    return F.struct(*fields, type_error)
