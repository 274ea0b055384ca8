"""Column functions shared by the jobs: text keys, number parsing, JSON payloads."""

from batchflow.functions.text import (
    class_key,
    collapse_spaces,
    email_hash,
    initials,
    kind_key,
    name_key,
    parse_decimal,
    parse_int_part,
)
from batchflow.functions.payload import PAYLOAD_FIELDS, PAYLOAD_SETTINGS, parse_payload

__all__ = [
    "PAYLOAD_FIELDS",
    "class_key",
    "collapse_spaces",
    "email_hash",
    "initials",
    "kind_key",
    "name_key",
    "parse_decimal",
    "parse_int_part",
    "PAYLOAD_SETTINGS",
    "parse_payload",
]
