"""Schemaless JSON inspection: leaf paths and value types of each document.

Payloads without a fixed schema (landed bodies of unknown shape, stream
messages) are walked by a small per-row helper in an Arrow-batched pandas
UDF; grouping, counting and ranking of the paths stay in Spark.
"""

from __future__ import annotations

import functools
import json
import re
import sys
from datetime import datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle

# Executors may not have this package installed: ship this module's code
# with the functions that run in Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def typed_paths(value, prefix: str = "", out: set | None = None) -> set:
    """(path, json_type) of every value below an object: keys joined by '.',
    list elements marked '[]'."""
    out = set() if out is None else out
    if isinstance(value, dict):
        for k, v in value.items():
            path = f"{prefix}.{k}" if prefix else k
            out.add((path, _json_type(v)))
            typed_paths(v, path, out)
    elif isinstance(value, list):
        for v in value:
            path = f"{prefix}[]"
            out.add((path, _json_type(v)))
            typed_paths(v, path, out)
    return out


NOT_INT, NOT_DOUBLE, NOT_TIMESTAMP = 1, 2, 4
WHOLE = re.compile(r"-?(0|[1-9][0-9]*)")
DECIMAL = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
UTC_TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?Z")


def misfits(value: str | bool) -> int:
    """Which of the types int, double and timestamp a leaf does not fit, as bits that add up by OR."""
    if isinstance(value, bool):
        return NOT_INT | NOT_DOUBLE | NOT_TIMESTAMP
    if DECIMAL.fullmatch(value):
        whole = WHOLE.fullmatch(value) and len(value) < 12 and -(1 << 31) <= int(value) < 1 << 31
        return NOT_TIMESTAMP | (0 if whole else NOT_INT)
    if UTC_TIME.fullmatch(value):
        try:
            datetime.fromisoformat(value)
        except ValueError:
            return NOT_INT | NOT_DOUBLE | NOT_TIMESTAMP
        return NOT_INT | NOT_DOUBLE
    return NOT_INT | NOT_DOUBLE | NOT_TIMESTAMP


def leaf_misfits(value, prefix: str = "", out: dict | None = None) -> dict:
    """The misfits of each leaf path (null without a value): object keys joined by
    '/', list levels skipped, so a lone object and a list of objects give the same paths."""
    out = {} if out is None else out
    if isinstance(value, dict):
        for k, v in value.items():
            leaf_misfits(v, f"{prefix}/{k}" if prefix else k, out)
    elif isinstance(value, list):
        for v in value:
            leaf_misfits(v, prefix, out)
    elif prefix:
        known = out.get(prefix)
        out[prefix] = known if value is None else misfits(value) | (known or 0)
    return out


def _load_object(text, **parsers):
    if text is None:
        return None
    try:
        value = json.loads(text, **parsers)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _typed_paths_series(texts: pd.Series) -> pd.Series:
    def one(text):
        obj = _load_object(text)
        if obj is None:
            return None
        return [{"path": p, "json_type": t} for p, t in sorted(typed_paths(obj))]
    return texts.map(one)


LEAVES = pa.list_(pa.struct([("path", pa.string()), ("misfits", pa.int32())]))


def leaves_of(texts: pa.Array) -> pa.Array:
    """The leaves of each text. One text at a time is a Python object, and documents with equal leaves share one list."""
    shared: dict = {}

    def one(text):
        # Numbers stay as they are written.
        obj = _load_object(text, parse_int=str, parse_float=str)
        if obj is None:
            return None
        leaves = tuple(sorted(leaf_misfits(obj).items()))
        if leaves not in shared:
            shared[leaves] = [{"path": p, "misfits": x} for p, x in leaves]
        return shared[leaves]
    return pa.array((one(x.as_py()) for x in texts), LEAVES)


@functools.cache
def _udfs():
    return (F.pandas_udf(_typed_paths_series, "array<struct<path:string,json_type:string>>"),
            F.arrow_udf(leaves_of, "array<struct<path:string,misfits:int>>").asNondeterministic())


def json_typed_paths(text: Column) -> Column:
    """Array of (path, json_type) of a JSON object text; null if not an object."""
    return _udfs()[0](text)


def json_leaves(text: Column) -> Column:
    """The leaf paths of a JSON object text in order, each with its ``misfits``; null if not an object.

    Filters on the result stay above it, so texts are walked once."""
    return _udfs()[1](text)
