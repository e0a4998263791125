"""JSON column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(body: Column) -> Column:
    """True when ``body`` parses as one JSON object, false otherwise.

    ``json_object_keys`` is null for truncated text and any JSON value that is
    not an object, whatever its fields.  It reads only the first value and
    allows single quotes, so the text must also pass the strict parser, and be
    a single value when wrapped in an object.
    """
    wrapped = F.concat(F.lit('{"body":'), body, F.lit("}"))
    return F.coalesce(
        F.json_object_keys(body).isNotNull() & F.try_parse_json(body).isNotNull()
        & (F.size(F.json_object_keys(wrapped)) == 1), F.lit(False))
