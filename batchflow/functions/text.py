"""Cleaning of raw text columns.

All but Unicode normalization run as built-in Spark expressions inside
whole-stage code generation.  Spark SQL has no Unicode normalization
function, so NFC runs in a vectorized pandas UDF (Arrow batches).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# An ASCII decimal number with an optional sign: "87", "-1", "87.5", "10.", ".5".
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Trim spaces and parse an ASCII decimal number as double; junk gives null, never an error."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def parse_int_part(c) -> Column:
    """Integer part (fraction dropped toward zero) of an ASCII decimal number; junk gives null."""
    return parse_decimal(c).try_cast("int")


def class_key(c) -> Column:
    """Class code as a join key: trimmed, leading zeros removed ('012' -> '12', '0' stays '0').

    Null or empty codes give null.
    """
    t = F.trim(_col(c))
    stripped = F.regexp_replace(t, r"^0+(?=.)", "")
    return F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).otherwise(stripped)


def kind_key(c) -> Column:
    """Scan kind trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(_col(c)))


def collapse_spaces(c) -> Column:
    """Trim white space at both ends and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " ")


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (null stays null)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def name_key(c) -> Column:
    """Matching key of a person's name: NFC, trimmed, inner spaces collapsed, Unicode lower case.

    Null or blank names give null.
    """
    k = F.lower(collapse_spaces(nfc(_col(c))))
    return F.when(k == "", F.lit(None).cast("string")).otherwise(k)


def initials(key) -> Column:
    """First letter of each space-separated word of a name key, upper-cased and concatenated."""
    words = F.split(_col(key), " ")
    firsts = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.upper(F.substring(w, 1, 1)))
    return F.when(_col(key).isNotNull(), F.array_join(firsts, ""))


def email_hash(c) -> Column:
    """Lower-case hex SHA-256 of the trimmed, lower-cased e-mail address; null stays null."""
    return F.sha2(F.lower(F.trim(_col(c))), 256)
