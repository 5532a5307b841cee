"""The top-level fields of JSON objects and the types of their values, as they were written."""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Workers need not have this package: what runs there is sent to them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS = "array<struct<field:string,type:string>>"

# Numbers are only told apart, never computed, so they may have any length. An object is read as a tuple of its fields.
_reader = dict(parse_int=lambda text: 0, parse_float=lambda text: 0.5, parse_constant=lambda text: 0.5, object_pairs_hook=tuple)
_types = {str: "string", int: "integer", float: "fraction", bool: "boolean", type(None): "null", tuple: "object", list: "array"}


def fields_of(text: str | None) -> list[tuple[str, str]]:
    """Each name and type of an object's top level once; none for text that is no JSON object."""
    try:
        found = json.loads(text or "null", **_reader)
    except ValueError:
        return []
    # Half of a surrogate pair, which JSON can name by an escape, isn't a character.
    names = {(name.encode("utf-8", "replace").decode(), _types[type(value)]) for name, value in found} if isinstance(found, tuple) else ()
    return sorted(names)


def field_types(text: Column) -> Column:
    """The names and types at the top level of a JSON object. Types tell 12 from "12" and 12.0, which Spark's readers don't."""

    def read(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("field", pa.string()), ("type", pa.string())]))
        return pa.array([[{"field": f, "type": t} for f, t in fields_of(x)] for x in texts.to_pylist()], kind)

    read.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(read, FIELDS)(text)
