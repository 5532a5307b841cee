"""Column functions: payload text, strict JSON decoding, id canonical form, clocks, JSON encoding."""

from pairline.functions.clock import event_time, micros, seconds_between
from pairline.functions.ids import canonical_id
from pairline.functions.payload import decode_payload, is_json_object, key_text, payload_text
from pairline.functions.encode import json_record

__all__ = [
    "canonical_id",
    "decode_payload",
    "event_time",
    "is_json_object",
    "json_record",
    "key_text",
    "micros",
    "payload_text",
    "seconds_between",
]
