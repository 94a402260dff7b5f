"""Tables that have columns named like those an operator works with, and texts in scripts nothing was learned from."""

import pytest
from pyspark.sql import functions as F

from gridseries.llm import context_mixing, language_id, license_scan, personal_data, simhash, source_mixing

CLASHING = ["fingerprint", "root", "row", "_row", "document", "component_id", "first", "place", "_order", "order", "size", "target",
            "_source", "_bucket", "positions", "score", "n_tokens", "_rare", "_known", "found", "lang_pred", "license", "held_out"]
TEXTS = ["the cat sat on the mat and it was the cat", "the Привет", "the 中文", "½", "Привет", "der Hund und die Katze und der Hund",
         "the cat sat on the mat and it was the cat", None, ""]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "de" if text and "Hund" in text else "en", f"s{i % 2}") for i, text in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.withColumns({x: F.concat(F.lit("own"), F.col("doc_id")) for x in CLASHING}).cache()


def unchanged(found, documents, but=()):
    kept = [x for x in CLASHING if x not in but]
    rows = found.select("doc_id", *kept).collect()
    return all(x[name] == f"own{x.doc_id}" for x in rows for name in kept) and rows


def test_languages(documents):
    model = language_id.fit(documents.where("doc_id in (0, 5)"))
    found = language_id.identify_language(documents, model)
    languages = {x.doc_id: x.lang_pred for x in found.collect()}
    assert [languages[i] for i in range(9)] == ["en", "en", "en", "und", "und", "de", "en", "und", "und"]
    assert len(unchanged(found, documents, ("lang_pred", "score"))) == 9
    kept = language_id.keep_identified(documents, model)
    assert kept.columns == documents.columns and {x.doc_id for x in unchanged(kept, documents)} == {0, 1, 2, 5, 6}


def test_one_document_of_each_group_stays(documents):
    kept = simhash.keep_distinct(documents)
    assert kept.columns == documents.columns
    assert {x.doc_id for x in unchanged(kept, documents)} == {0, 1, 2, 3, 4, 5, 7}


def test_mixing(documents):
    planned = source_mixing.plan_mix(documents)
    assert len(unchanged(planned, documents, source_mixing.ADDED)) == 9
    mixed = source_mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and unchanged(mixed, documents)


def test_model_scores(documents):
    found = context_mixing.score_texts(documents.withColumn("held_out", F.col("doc_id") == 3))
    assert len(unchanged(found, documents, ("score", "n_tokens", "held_out"))) == 9


def test_licenses_and_masks(documents):
    assert len(unchanged(license_scan.scan_licenses(documents), documents, ("license",))) == 9
    assert len(unchanged(personal_data.mask_personal_data(documents), documents)) == 9
