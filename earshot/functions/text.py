"""Column expressions for cleaning and parsing names, labels, numbers and timestamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Separator between the title and the artist in a song label.
LABEL_SEPARATOR = " :by "

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)


def null_if_missing(text: Column, null_values: Sequence[str]) -> Column:
    """Replace empty strings and exact matches of ``null_values`` with null."""
    return F.when(~text.isin("", *null_values), text)


def _is_ascii(text: Column) -> Column:
    """Check whether the text is pure ASCII, as most names are. Much cheaper than a regex."""
    return (F.octet_length(text) == F.length(text)) & F.is_valid_utf8(text)


def has_ascii(text: Column) -> Column:
    """Check whether the text would be non-empty after `strip_non_ascii`."""
    return F.ascii(text).between(1, 127) | text.rlike(r"[\x00-\x7F]")


def strip_non_ascii(text: Column) -> Column:
    """Remove all code points above 127, without transliterating or trimming."""
    return F.when(_is_ascii(text), text).otherwise(
        F.regexp_replace(text, r"[^\x00-\x7F]", "")
    )


def song_label(track_name: Column, artist_name: Column) -> Column:
    """Build the display label for a track."""
    return F.concat(track_name, F.lit(LABEL_SEPARATOR), artist_name)


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse an integer with an optional sign and space padding; null if invalid or on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_utc_timestamp(text: Column) -> Column:
    """A real time written exactly like ``2024-03-09T17:05:00Z``, without its zone; else null."""
    return F.when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )
