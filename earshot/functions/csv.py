"""Standard CSV quoting: inner quotes are doubled and backslashes are ordinary characters."""

from __future__ import annotations

from pyspark.sql import Column

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_BARE_FIELD = r'(?:[^,"]++(?:"[^,"]*+"[^,"]*+)*+)?'
_FIELD = f"(?:{_QUOTED_FIELD}|{_BARE_FIELD})"


def is_valid_record(line: Column, n_fields: int) -> Column:
    """Check that the line has balanced quotes and exactly ``n_fields`` fields."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}\z")
