"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader applies one header to every file in a scan, but column order varies between
landing files. These expressions let a single scan parse any number of files, each with its own header.

A quote starts a quoted field only at the beginning of the field. An unclosed quote is treated as literal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of field length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = rf'(?:"{_INSIDE_QUOTES}")?+'
_FIELD = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

# Patterns for blocks of complete lines, where a quoted field may continue into a later block.
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,\n]*+'
_REST_OF_FIELD = rf'{_INSIDE_QUOTES}"[^,\n]*+'
_REST_OF_RECORD = rf"(?:,{_CLOSED_FIELD})*+\n"


def records(content: Column) -> Column:
    """Split CSV text into records, header first, preserving quoted line breaks and dropping blank lines."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD), 1), "")


def fields(record: Column) -> Column:
    """Split a record into field values, unquoted but otherwise unchanged."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"({_QUOTED}[^,]*+),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def parse_header(file_records: Column) -> Column:
    """Return a file's trimmed, lowercase column names, or an empty array for an empty file."""
    names = F.transform(fields(F.get(file_records, 0)), column_name)
    return F.coalesce(names, F.array().cast("array<string>"))


def column_name(header_field: Column) -> Column:
    """Strip surrounding whitespace and quotes from a header field and lowercase it."""
    return F.lower(F.regexp_replace(header_field, r'^[\s"]+|[\s"]+$', ""))


def has_record(block: Column) -> Column:
    return block.rlike(r"[^\r\n]|\r(?!\n)")


def ends_inside_quotes(block: Column, starts_inside: bool) -> Column:
    """Check whether a block of complete lines ends inside a quoted field."""
    prefix_pattern = rf"{_REST_OF_FIELD}[,\n]" if starts_inside else ""
    quotes_closed = block.rlike(rf"\A{prefix_pattern}(?:{_CLOSED_FIELD}[,\n])*+\z")
    return F.when(block.contains('"'), ~quotes_closed).otherwise(starts_inside)


def closes_quote(block: Column) -> Column:
    """Check whether a block that starts inside a quoted field closes that field."""
    return block.contains('"') & block.rlike(rf"\A{_REST_OF_FIELD}")


def rest_of_record(block: Column) -> Column:
    """Return the rest of the record from a block that starts inside a quoted field, or null if still incomplete."""
    remainder = F.regexp_extract(block, rf"\A{_REST_OF_FIELD}{_REST_OF_RECORD}", 0)
    return F.when(block.contains('"'), F.nullif(remainder, F.lit("")))


def first_record(block: Column) -> Column:
    """Return the block up to the end of its first record, or the whole block if that record is incomplete."""
    return F.regexp_extract(
        block, rf"\A(?:\r?\n)*+(?:{_CLOSED_FIELD}{_REST_OF_RECORD}|(?s:.*+))", 0
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf'^"({_INSIDE_QUOTES})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
