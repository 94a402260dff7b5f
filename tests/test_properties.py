"""Property tests on random small documents (invented for the tests)."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import document, landed, series
from gridseries.functions import codes
from gridseries.functions.timefns import position_instant, step_instant
from gridseries.operators import documents as docs
from gridseries.operators import timegrid
from gridseries.plans.generation import stage_rows

CODES = ["B01", "B04", "B10", "B16", "B19"]
START = dt.datetime(2024, 3, 1)

point_lists = st.lists(st.tuples(st.integers(min_value=0, max_value=5), st.integers(min_value=0, max_value=50)),
                       max_size=6)
series_specs = st.lists(st.tuples(st.sampled_from(CODES), st.booleans(), point_lists), min_size=1, max_size=5)
documents_specs = st.lists(series_specs, min_size=1, max_size=3)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, docs_spec):
    pairs = []
    for i, spec in enumerate(docs_spec):
        ts = [series(code, pts, in_zone=gen, mrid=str(j + 1)) for j, (code, gen, pts) in enumerate(spec)]
        name = f"total_generation__10YTEST-AREA---X__20240301{i:02d}00__202403010045.json"
        pairs.append((name, document(f"doc-{i}", ts)))
    return landed(spark, pairs)


def _expected_inner(docs_spec):
    """Inner alignment by brute force: per document, intersect the slots where
    each label has exactly one point (a join per label)."""
    names = dict(codes.RESOURCE_TYPES)
    out = set()
    for i, spec in enumerate(docs_spec):
        cells = defaultdict(list)
        labels = set()
        for code, gen, pts in spec:
            label = f"{names[code]} - {codes.GENERATION if gen else codes.CONSUMPTION}"
            if label not in codes.STAGING_LABELS:
                continue
            labels.add(label)
            for pos, qty in pts:
                if 1 <= pos <= 3:
                    cells[(label, pos)].append(float(qty))
        if not labels:
            continue
        for pos in (1, 2, 3):
            if all(len(cells[(lab, pos)]) == 1 for lab in labels):
                row = {lab: cells[(lab, pos)][0] for lab in labels}
                out.add((f"doc-{i}", START + dt.timedelta(minutes=15 * (pos - 1)),
                         tuple(row.get(lab) for lab in codes.STAGING_LABELS)))
    return out


@SETTINGS
@given(documents_specs)
def test_inner_alignment_equals_join_per_label(spark, docs_spec):
    rows = stage_rows(docs.long_points(_frame(spark, docs_spec)), "inner").collect()
    got = {(r.document_id, r.measured_at, tuple(r[c] for c in codes.STAGING_COLUMNS)) for r in rows}
    assert got == _expected_inner(docs_spec)


@SETTINGS
@given(documents_specs)
def test_many_documents_equal_union_of_each(spark, docs_spec):
    together = {tuple(r) for r in docs.generation_long(_frame(spark, docs_spec)).collect()}
    alone = set()
    for i, spec in enumerate(docs_spec):
        frame = _frame(spark, [[]] * i + [spec]).where(F.col("GL_MarketDocument.mRID") == f"doc-{i}")
        alone |= {tuple(r) for r in docs.generation_long(frame).collect()}
    assert together == alone


@SETTINGS
@given(st.sampled_from(["PT15M", "PT30M", "PT60M", "P1D", "P7D", "P1M", "P1Y"]), st.integers(min_value=1, max_value=40))
def test_position_instant_equals_index_join(spark, resolution, n):
    base = spark.createDataFrame([(START, resolution)], "period_start timestamp, resolution string")
    periods = base.withColumn("period_end", step_instant(F.col("period_start"), F.col("resolution"), F.lit(n)))
    index = timegrid.time_index(periods).where(F.col("position") <= n)
    direct = periods.select(F.explode(F.sequence(F.lit(1), F.lit(n))).alias("position"), "*").select(
        "position", position_instant(F.col("period_start"), F.col("resolution"), F.col("position")).alias("t"))
    joined = index.join(direct, "position").where(F.col("t") != F.col("measured_at"))
    assert joined.count() == 0
    assert index.count() == direct.count() == n
