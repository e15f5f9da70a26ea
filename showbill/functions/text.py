"""Text normalisation and strict parsing."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from showbill.model import TEXT, TIME

# The only integer and timestamp formats accepted in the bulk feed. Year 0000 is not a valid calendar year.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def fold(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving other letters and whitespace unchanged."""
    trimmed = F.trim(text)
    # `lower` is much faster than `translate`, but is only equivalent for pure ASCII input.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, or return null. Unlike a plain cast, this rejects padding, plus signs, etc."""
    if data_type == TEXT:
        return text
    return F.when(
        text.rlike(TIME_PATTERN if data_type == TIME else INTEGER_PATTERN),
        text.try_cast(data_type),
    )


def year_or_total() -> Column:
    """Return `year` as a string, or `Total` for subtotal rows, where it is null."""
    return F.coalesce(F.col("year").cast("string"), F.lit("Total")).alias("year")
