"""XML landings to the JSON document form.

The conversion rules are per element instance (a name becomes a list only
where it repeats among siblings), which a schema-driven reader cannot
express, so the converter is a small per-row helper run as an Arrow-batched
pandas UDF: Spark spreads the bodies over tasks, each task parses its batch
with the standard library's expat parser.

Rules: the result is an object with one key, the root element name (prefix
removed). Attributes become ``@name`` keys (the default namespace declaration
as ``@xmlns``); child elements become keys by name, a name that repeats among
siblings becoming a list in document order; an element with neither
attributes nor children becomes its text (null if empty); text beside
attributes or children is ``#text``. Whitespace-only text between elements is
ignored; other text is kept exactly. All leaves are strings.
"""

from __future__ import annotations

import sys
import functools
import json
from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle

# Executors may not have this package installed: ship this module's code
# with the functions that run in Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Node:
    __slots__ = ("name", "attrs", "children", "text")

    def __init__(self, name: str, attrs: dict):
        self.name = name
        self.attrs = attrs
        self.children: list[_Node] = []
        self.text: list[str] = []


def _value(node: _Node):
    if not node.attrs and not node.children:
        text = "".join(node.text)
        return text if text else None
    out: dict = {f"@{k}": v for k, v in node.attrs.items()}
    groups: dict[str, list] = {}
    for child in node.children:
        groups.setdefault(child.name, []).append(_value(child))
    for name, values in groups.items():
        out[name] = values if len(values) > 1 else values[0]
    text = "".join(t for t in node.text if t.strip())
    if text:
        out["#text"] = text
    return out


def parse_xml(body: str):
    """Convert one XML text to the document dict; ``None`` if not well-formed."""
    if body is None:
        return None
    parser = expat.ParserCreate()
    stack: list[_Node] = []
    root: list[_Node] = []

    def start(name, attrs):
        node = _Node(name, attrs)
        if stack:
            stack[-1].children.append(node)
        else:
            root.append(node)
        stack.append(node)

    def end(_name):
        stack.pop()

    def chars(data):
        if stack:
            stack[-1].text.append(data)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.buffer_text = True
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    if not root:
        return None
    top = root[0]
    return {top.name.split(":")[-1]: _value(top)}


def xml_to_json_text(body: str):
    doc = parse_xml(body)
    return None if doc is None else json.dumps(doc, ensure_ascii=False)


def _convert_series(bodies: pd.Series) -> pd.Series:
    return bodies.map(xml_to_json_text)


def _check_series(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda b: None if b is None else parse_xml(b) is not None)


@functools.cache
def _udfs():
    # Marked so that a filter on the result does not run the parser a second time.
    return tuple(F.pandas_udf(f, t).asNondeterministic() for f, t in ((_convert_series, "string"), (_check_series, "boolean")))


def xml_to_json(body: Column) -> Column:
    """JSON text of an XML body in the document form; null if malformed."""
    return _udfs()[0](body)


def xml_is_well_formed(body: Column) -> Column:
    return _udfs()[1](body)
