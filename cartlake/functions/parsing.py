"""Safe parsing of raw strings: malformed values become null instead of failing the load.

`try_cast` alone is too permissive for dirty exports. It parses "NaN" and "1e3" as numbers, "2017"
as a date and "10:56" as a time on the current date, so the format is validated first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.entities import ColumnType

_ISO_TIME = r"^\s*\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d:?\d\d)?)?)?\s*$"
_PLAIN_NUMBER = r"^\s*[+-]?(?:\d++\.?\d*|\.\d+)\s*$"


def read_time(text: Column) -> Column:
    """Parse an ISO date or timestamp, with a space or T separating the date and time."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp"))


def read_number(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def read_whole_number(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer. Fractional values become null rather than being rounded."""
    return text.try_cast("int")


_PARSERS = {
    ColumnType.TIME: read_time,
    ColumnType.NUMBER: read_number,
    ColumnType.WHOLE_NUMBER: read_whole_number,
}


def parse_as(text: Column, column_type: ColumnType) -> Column:
    """Parse `text` as `column_type`."""
    return text if column_type is ColumnType.TEXT else _PARSERS[column_type](text)
