"""Column expressions that read a comma-separated usage line.

A usage line is ``id,event_name,workflow_name,user_name,subscription_id,
correlation_id,timestamp_ms[,readable_time]``. Fields are split at every comma
with no quoting, trimmed of control characters and spaces, and the timestamp
must be a strict signed 64-bit integer. Everything here is a built-in Spark
expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text fields of a parsed event, in line order; the seventh field is the timestamp.
TEXT_FIELDS = (
    "id",
    "event_name",
    "workflow_name",
    "user_name",
    "subscription_id",
    "correlation_id",
)
FIELD_COUNT = 7

# Characters U+0000 through U+0020, stripped from both ends of every field.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))

# A signed decimal integer written with ASCII digits only.
STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Causes recorded for lines that do not parse.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
NO_MESSAGE_TIME = "no_message_time"


def split_line(line: Column) -> Column:
    """All comma-separated pieces of a line, empty ones included."""
    return F.split(line, ",", -1)


def trim_field(text: Column) -> Column:
    """Strip U+0000 to U+0020 from both ends, keeping other white space."""
    return F.btrim(text, F.lit(TRIM_CHARACTERS))


def strict_long(text: Column) -> Column:
    """The value of an optionally signed ASCII integer, null unless it fits in 64 bits."""
    return F.when(text.rlike(STRICT_INTEGER_PATTERN), text.try_cast("bigint"))


def field_at(pieces: Column, position: int) -> Column:
    """Trimmed piece at a 0-based position, null when the line is too short."""
    return trim_field(F.get(pieces, position))


def reject_reason(pieces: Column, timestamp_ms: Column) -> Column:
    """Why a line does not parse, or null when it does."""
    return (
        F.when(F.size(pieces) < FIELD_COUNT, F.lit(TOO_FEW_FIELDS))
        .when(timestamp_ms.isNull(), F.lit(BAD_TIMESTAMP))
    )
