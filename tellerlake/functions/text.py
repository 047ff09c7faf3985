"""Normalize names, codes and contact details. Nulls are preserved, and trimming removes only spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, including any dots or spaces from a CSV header."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote the text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def upper_code(text: Column) -> Column:
    return F.upper(F.trim(text))


def title_case(text: Column) -> Column:
    """Trim the text and capitalize each space-separated word. Hyphens are not word boundaries."""
    return F.initcap(F.trim(text))


def digits_only(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def plain_email(text: Column) -> Column:
    """Lowercase an email address, keeping only letters a-z, digits and `._@-`."""
    return F.regexp_replace(F.lower(text), "[^a-z0-9._@-]", "")


def is_blank(text: Column) -> Column:
    return F.trim(text) == ""
