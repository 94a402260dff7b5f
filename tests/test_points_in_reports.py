"""Reports over all points: what they sort and move grows with series and documents, not with points."""

import pytest

from builders import base_document, document, landed, series
from gridseries.plans import analytics


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("landed")
    later = document("doc-2", [series("B16", [(1, 9), (2, "x"), (3, 7)]), series("B10", [(1, "y")])], revision="2")
    landed(spark, [("total_generation__a__1__2.json", x) for x in (base_document(), later)]).write.parquet(f"{path}/market_documents.parquet")
    return str(path)


def plan(df):
    """The physical plan, last step first."""
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def first(lines, name):
    return next(i for i, x in enumerate(lines) if name in x)


def sorted_when_unnested(lines):
    """Whether rows are sorted between the last generator and the exchange after it."""
    last = first(lines, "Generate ")
    after = max(i for i, x in enumerate(lines[:last]) if "Exchange" in x)
    return any("Sort" in x for x in lines[after:last])


def test_series_catalog_counts_points_without_sorting_them(spark, folder):
    catalog = analytics.series_catalog(spark, folder)
    assert not sorted_when_unnested(plan(catalog))
    found = {(x.resource_code, x.direction): (x.documents, x.points) for x in catalog.collect()}
    assert sorted(found.values()) == [(1, 2), (1, 3), (2, 5)]


@pytest.mark.parametrize("report", [analytics.net_generation, analytics.peak_generation_slots, analytics.document_revision_changes])
def test_documents_are_picked_before_their_points_are_unnested(spark, folder, report):
    lines = plan(report(spark, folder))
    picked = max(i for i, x in enumerate(lines) if "Window " in x)
    assert any("Generate " in x for x in lines[:picked])
    assert report(spark, folder).count() > 0


def test_revisions_are_picked_without_points(spark, folder):
    lines = plan(analytics.peak_generation_slots(spark, folder))
    joined = first(lines, "Join")
    sorted_rows = [x for x in lines[joined:] if " Sort [" in x or "Window [" in x or "Aggregate(" in x]
    assert sorted_rows and not any("points#" in x or "GL_MarketDocument#" in x for x in sorted_rows)


def test_one_copy_of_a_document_counts_wherever_it_lies(spark, tmp_path):
    # Made-up documents: one lies twice in a file and once in another; a later revision replaces one of its two areas.
    twice = document("doc-1", [series("B16", [(1, 5), (2, 6)]), series("B10", [(1, 1)]), series("B16", [(1, 2)], area="B")])
    later = document("doc-2", [series("B16", [(1, 3)], area="B")], revision="2")
    for part in ([twice, twice], [twice, later]):
        landed(spark, [("a", x) for x in part]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/market_documents.parquet")
    found = analytics.peak_generation_slots(spark, str(tmp_path)).collect()
    assert sorted((x.area, x["rank"], x.total_mw) for x in found) == [("10YTEST-AREA---X", 1, 6), ("10YTEST-AREA---X", 2, 6), ("B", 1, 3)]
