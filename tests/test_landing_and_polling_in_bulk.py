"""Landing, fetching, polling and inspecting many objects (all made up for the tests)."""

import datetime as dt
import json
import tracemalloc

import pyarrow as pa
from gridseries.sources import jsonpaths


def test_leaves_of_many_like_documents_take_little_memory():
    body = json.dumps({f"field {i}": {"a": i, "b": [None, "x"]} for i in range(60)})
    texts = pa.array([body, None, "[1]"] + [body] * 3000)
    tracemalloc.start()
    found = jsonpaths.leaves_of(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000_000 and found[1].as_py() is None and found[2].as_py() is None
    assert found[0].as_py()[:2] == [{"path": "field 0/a", "misfits": 4}, {"path": "field 0/b", "misfits": 7}]
