"""Split CSV lines whose column count is not known in advance.

Spark's CSV reader maps fields by position to a single schema for all files, so a reordered header silently swaps
values. Splitting into an array lets each file's fields be mapped using its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_VALUE = r'(?<=")[^"]*+(?:""[^"]*+)*+(?=",)'
_UNQUOTED_VALUE = r'(?<!")[^,]*+'
# Matches one field and its trailing comma. The capture group excludes any enclosing quotes.
_FIELD = f'"?({_QUOTED_VALUE}|{_UNQUOTED_VALUE})"?,'


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Spaces are preserved, and an unmatched quote is literal text."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD))
    unescaped = F.transform(
        fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(line.contains('"'), unescaped).otherwise(F.split(line, ","))


def normalize_header_names(fields: Column) -> Column:
    """Trim and lowercase header names. An empty or duplicate name becomes `_c<position>`."""
    names = F.transform(fields, lambda field: F.lower(F.trim(field)))

    def deduplicate_name(name: Column, index: Column) -> Column:
        is_valid = (F.array_position(names, name) == index + 1) & ~name.rlike(
            r"^(_c\d+)?\z"
        )
        return F.when(is_valid, name).otherwise(F.format_string("_c%d", index + 1))

    return F.transform(names, deduplicate_name)
