"""Category label helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's "undetermined" category; a line carrying it has no label.
UNDETERMINED = "Не определена"


def sentinel_to_null(label: Column, sentinel: str = UNDETERMINED) -> Column:
    """Null when the whole value equals ``sentinel``; otherwise unchanged."""
    return F.when(label == F.lit(sentinel), F.lit(None).cast("string")).otherwise(label)
