"""Repairing records that decoding sets aside, where their meaning is certain."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairline.functions.payload import is_json_object, payload_text
from pairline.operators.decode import decode_records, quarantine_reason
from pairline.sources.topics import distinct_records


def plain_name(name: Column) -> Column:
    """A field name without underscores and with A to Z in lower case."""
    return F.translate(name, string.ascii_uppercase + "_", string.ascii_lowercase)


def only_object(text: Column) -> Column:
    """The text of the payload's JSON object, also when it is the only element of an array; else NULL."""
    inner = F.regexp_extract(text, r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*$", 1)
    return F.when(is_json_object(text), text).when(is_json_object(inner), inner)


def mend_records(records: DataFrame, schema: T.StructType, key: str = "order_id") -> DataFrame:
    """The quarantined records that repairs make usable: topic, partition, offset, the quarantine reason, and the fields.

    The repairs are: an object in an array of its own is taken out; a field's name may differ in case and underscores;
    whole numbers may be quoted; a missing key is taken from the message's key. Payloads without any known field, or with
    two names for one, are left alone, as is all that no repair makes usable. Copies of a record count once.
    """
    decoded = decode_records(records.withColumn("text", payload_text("value")), schema, keep=("topic", "text"))
    broken = decoded.select("topic", "partition", "offset", "key_text", "text", quarantine_reason(decoded).alias("reason")).where("reason is not null")
    fields = F.from_json(only_object(F.col("text")), "map<string,string>", {"allowSingleQuotes": "false"})
    broken = distinct_records(broken).withColumn("entries", F.map_entries(fields)).where("entries is not null")
    for f in schema.fields:
        name = f.name.replace("_", "")
        broken = broken.withColumn(f"_{f.name}", F.filter("entries", lambda entry: plain_name(entry["key"]) == name))
    names = [F.size(F.array_distinct(F.transform(f"_{f.name}", lambda entry: entry["key"]))) for f in schema.fields]
    broken = broken.where((F.greatest(*names) == 1))

    texts = {f.name: F.try_element_at(f"_{f.name}", F.lit(-1))["value"] for f in schema.fields}
    texts[key] = F.coalesce(texts[key], F.when(F.col("key_text") != "", F.col("key_text")))
    values, fits = [], F.lit(True)
    for f in schema.fields:
        value = texts[f.name]
        if isinstance(f.dataType, T.IntegerType):
            number = F.when(value.rlike(r"^-?[0-9]+\z"), value.try_cast("int"))
            fits, value = fits & (value.isNull() | number.isNotNull()), number
        values.append(value.alias(f.name))
    return broken.select("topic", "partition", "offset", "reason", *values, fits.alias("_fits")).where(F.col("_fits") & F.col(key).isNotNull()).drop("_fits")
