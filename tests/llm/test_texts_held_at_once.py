"""Operators hold few texts as Python strings at once, however many come in one batch."""

import tracemalloc

import pyarrow as pa
import pytest

from gridseries.llm import language_id, simhash

MODEL = language_id.LanguageModel({"en": {"the": 9, "sun": 3}, "de": {"die": 9, "sonne": 3}}, cached=100)


@pytest.mark.parametrize("operator", [lambda x: language_id.identify_all(MODEL, x), simhash.fingerprint_all])
def test_a_large_batch_is_not_turned_into_strings_as_a_whole(operator):
    texts = pa.array(["the sun " + "x" * 20_000, None, "die sonne " + "y" * 20_000] * 1000)
    expected = operator(texts[:3]).to_pylist()
    tracemalloc.start()
    found = operator(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == expected * 1000
    assert peak < texts.nbytes / 2
    assert operator(texts[:0]).to_pylist() == []
