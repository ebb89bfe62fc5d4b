"""Strict parsing of individual CSV lines.

Spark's CSV reader tolerates stray quotes and pads short lines. A bank export with these errors must be
resent instead, so this module splits lines with regexes that accept only valid quoting: double
quotes must enclose the whole field, and embedded quotes must be escaped by doubling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, keeping matching linear in the line length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf"\G({_FIELD}),"

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``, or null for null input."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE), F.transform(raw_fields, _unquote)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Return null for any other format or an invalid calendar date."""
    return F.when(matches_fully(text, _ISO_DATE), text.try_cast("date"))
