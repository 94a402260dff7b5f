"""Strict checks of JSON text, for values of any length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value; false for null.

    The text is read as the only element of a list, so anything that follows the
    value shows as an error or as a second element. Repeated keys are allowed.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    return F.coalesce(F.size(elements) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object; false for null."""
    return F.coalesce(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.lit(False)) & is_json(text)
