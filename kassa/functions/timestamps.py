"""Text-to-timestamp parsing with explicit, strict formats.

Both parsers return ``timestamp_ntz`` (wall-clock time, no zone), keep nulls
null, and fail the job on a non-null value they cannot read: silently turning
bad dates into nulls would hide broken exports.  Each value is checked
against one anchored pattern and then cast, which keeps the work inside
generated code; only values carrying a UTC offset pay for extracting it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time, optional fraction, optional UTC offset or Z.
ISO_LOCAL = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
             r"(Z|[+-]\d{2}:?\d{2})?\z")
OFFSET = r"(Z|[+-]\d{2}:?\d{2})\z"

# The CSV export: date, a space or T, time, optional fraction of <= 6 digits.
EXPORT_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _fail_unparsed(text: Column, parsed: Column, what: str) -> Column:
    return (F.when(text.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparsable {what}: "), text))
                  .cast("timestamp_ntz"))
            .otherwise(parsed))


def parse_iso_local(text: Column, what: str = "ISO date-time") -> Column:
    """ISO-8601 local date-time to ``timestamp_ntz``.

    A value carrying an offset (``+03:00``, ``-0500``, ``Z``) is converted to
    UTC and the offset dropped; a value without one is taken as it stands.
    """
    has_offset = text.rlike(OFFSET)
    offset = F.regexp_extract(text, OFFSET, 1)
    local_text = F.when(has_offset, F.regexp_replace(text, OFFSET, "")).otherwise(text)
    local = local_text.try_cast("timestamp_ntz")
    digits = F.regexp_replace(offset, "[^0-9]", "")
    minutes = (F.substring(digits, 1, 2).cast("int") * 60
               + F.substring(digits, 3, 2).cast("int"))
    signed = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0),
                                         F.when(offset == "Z", F.lit(0)).otherwise(signed))
    parsed = F.when(text.rlike(ISO_LOCAL), F.when(has_offset, shifted).otherwise(local))
    return _fail_unparsed(text, parsed, what)


def parse_export_datetime(text: Column, what: str = "export datetime") -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` (space or ``T``) to ``timestamp_ntz``."""
    parsed = F.when(text.rlike(EXPORT_DATETIME), text.try_cast("timestamp_ntz"))
    return _fail_unparsed(text, parsed, what)
