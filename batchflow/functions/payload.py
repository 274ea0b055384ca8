"""Parsing of the JSON payload sent by badge scanners."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark settings under which an object may repeat a key.
PAYLOAD_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

PAYLOAD_FIELDS = ("payload_ok", "device", "battery", "temp_c", "tags", "note")


def _fields(parsed: Column) -> Column:
    """The payload's fields from the parsed text: a list of the payload and a marker, if the payload is one JSON value."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant"))
    ok = kind.startswith("OBJECT") & (F.size(F.try_variant_get(parsed, "$", "array<variant>")) == 2)
    ok = F.coalesce(ok, F.lit(False))

    def number(name: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(parsed, f"$[0].{name}", "variant")).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")

    def text(name: str) -> Column:
        return F.try_variant_get(parsed, f"$[0].{name}", "string")

    digits = F.when(number("battery"), F.try_variant_get(parsed, "$[0].battery", "double")).when(
        text("battery").rlike("^[0-9]+$"), text("battery").try_cast("double"))
    fields = {"device": text("device"), "battery": digits.try_cast("int"),
              "temp_c": F.when(number("temp_c"), F.try_variant_get(parsed, "$[0].temp_c", "double")),
              "tags": F.try_variant_get(parsed, "$[0].tags", "array<string>"), "note": text("note")}
    return F.struct(ok.alias("payload_ok"), *[F.when(ok, value).alias(name) for name, value in fields.items()])


def parse_payload(c) -> list[Column]:
    """Columns payload_ok, device, battery, temp_c, tags and note from a payload column, for a select.

    ``payload_ok`` is true for a complete JSON object and false for null or
    invalid text, text after the object included; all parsed fields are null
    when it is false.  ``battery`` is an integer from a JSON number or a string
    of ASCII digits, null beyond the range of an int; ``temp_c`` a double from
    a JSON number.  Each payload is parsed once.  Objects that repeat a key are
    valid JSON but need ``PAYLOAD_SETTINGS``; the last value of the key counts.
    """
    raw = F.col(c) if isinstance(c, str) else c
    parsed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(",true]")))
    return [F.inline(F.transform(F.array(parsed), _fields))]
