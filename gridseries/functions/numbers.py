"""Numbers written as text, judged as written: no trimming, no other notations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def only_chars(text: Column, allowed: str) -> Column:
    """Non-empty text made only of ``allowed`` characters (a character-class
    test without a regular expression)."""
    return (F.length(text) > 0) & (F.translate(text, allowed, "") == F.lit(""))


def parse_position(text: Column) -> Column:
    """A point position: digits only (``^[0-9]+$``), as int; anything else is null."""
    return F.when(only_chars(text, "0123456789"), text.try_cast("int"))


def parse_int(text: Column) -> Column:
    """A whole number within 32 bits, with or without a sign; anything else is null."""
    return F.when(only_chars(text, "0123456789+-"), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """A decimal number written as plain text: digits, sign, point and
    exponent only, and castable; anything else (NaN, Infinity, spaces, type
    suffixes) is null."""
    return F.when(only_chars(text, "0123456789+-.eE"), text.try_cast("double"))
