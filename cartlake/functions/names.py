"""Helpers for quoting column names that come from source data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote `name` as a SQL identifier so it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    return F.col(quote_identifier(name))
