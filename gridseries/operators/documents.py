"""Normalise landed market documents.

A landed row holds one nested document (header + ``TimeSeries[]`` + ``Period``
+ ``Point[]``, every leaf text). This module turns any number of them into

* a typed header table (one row per document),
* a series table (one row per series, points kept as a list),
* the long point table (one typed, timestamped row per valid point),
* the reject table (every point that cannot be staged, with its reason).

Design for scale: exact de-duplication of landed rows is the only shuffle of
whole documents, combined map-side first so hot groups of copies collapse
before moving. Everything else is narrow: generators over the nested arrays
and column expressions. The code lists travel as literal maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.functions import codes
from gridseries.functions.landing_keys import key_metric
from gridseries.functions.numbers import parse_number, parse_position
from gridseries.functions.timefns import instant_from_parts, parse_utc, step_parts
from gridseries.operators.nested import clean_nested_names, flatten_structs_deep

GL_ROOT = "GL_MarketDocument"

LONG_COLUMNS = [
    "object_name", "document_id", "revision", "doc_type", "area", "created_at", "series_pos",
    "resource_code", "plant_id", "direction", "label", "resolution", "position", "measured_at",
    "quantity",
]

# Reject reasons, in the order they are tested.
REJECT_REASONS = [
    "unknown_resolution", "null_code", "unknown_code", "bad_position", "null_quantity",
    "bad_quantity", "repeated_position", "no_points",
]


def document_key(root: str) -> Column:
    """Hash of a landed document; as JSON text, so a null counts where it stands."""
    return F.xxhash64("object_name", "landed_at", F.to_json(root, {"ignoreNullFields": "false"}))


def distinct_documents(landed: DataFrame, root: str = GL_ROOT) -> DataFrame:
    """Landed rows with a document, rows equal in every column counted once.

    ``dropDuplicates`` aggregates map-side before its shuffle, so a landing
    key relanded many times (a hot group of exact copies) is collapsed inside
    each task and never piles up in one reducer.
    """
    return (
        landed.where(F.col(root).isNotNull())
        .dropDuplicates()
        .withColumn("doc_key", document_key(root))
    )


# ---------------------------------------------------------------------------
# Series-level expressions, usable on an exploded column or inside a lambda

def _zone_text(s: Column, field: str) -> Column:
    return s.getField(field).getField("#text")


def series_in_zone(s: Column) -> Column:
    return _zone_text(s, "inBiddingZone_Domain.mRID")


def series_area(s: Column) -> Column:
    return F.coalesce(series_in_zone(s), _zone_text(s, "outBiddingZone_Domain.mRID"))


def series_code(s: Column) -> Column:
    return s.getField("MktPSRType").getField("psrType")


def series_resolution(s: Column) -> Column:
    return s.getField("Period").getField("resolution")


def series_reason(s: Column, doc_type: Column, resolution: Column | None = None) -> Column:
    """First series-level failure: resolution, then resource code (non-load)."""
    code = series_code(s)
    res = series_resolution(s) if resolution is None else resolution
    non_load = F.coalesce(doc_type != F.lit(codes.DOC_LOAD), F.lit(True))
    return (
        F.when(~codes.is_known_resolution(res), F.lit("unknown_resolution"))
        .when(non_load & code.isNull(), F.lit("null_code"))
        .when(non_load & ~codes.is_known_resource(code), F.lit("unknown_code"))
    )


def series_label(s: Column, doc_type: Column) -> Column:
    """'{resource name} - {direction}' of a series; null for load documents."""
    label = codes.series_label(codes.resource_name(series_code(s)), codes.flow_direction(series_in_zone(s)))
    return F.when(F.coalesce(doc_type != F.lit(codes.DOC_LOAD), F.lit(True)), label)


def staged_label_count(series: Column, doc_type: Column) -> Column:
    """Distinct labels of a document's valid series that have a staging column.

    Computed on the nested array before exploding, so series without points
    count and a label split over several series counts once.
    """
    labels = F.transform(
        F.coalesce(series, F.array()),
        lambda s: F.when(series_reason(s, doc_type).isNull(), series_label(s, doc_type)),
    )
    staged = F.filter(labels, lambda lab: lab.isin(codes.STAGING_LABELS))
    return F.size(F.array_distinct(staged))


# ---------------------------------------------------------------------------
# Tables

def _period_is_list(docs: DataFrame, root: str) -> bool:
    series_type = docs.schema[root].dataType["TimeSeries"].dataType.elementType
    return isinstance(series_type["Period"].dataType, T.ArrayType)


def documents_series(docs: DataFrame, root: str = GL_ROOT, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per series (and period) of each distinct document, with typed
    header fields and the columns to ``carry``.

    Null or empty ``TimeSeries`` give no rows. ``series_pos`` is 1-based and
    follows document order. When ``Period`` is a list (raw landings), each
    period gives its own row under the same ``series_pos``; a series without
    periods gives one row without points.
    """
    r = F.col(root)
    doc_type = r.getField("type")
    period_list = _period_is_list(docs, root)
    labels = F.lit(None).cast("int") if period_list else staged_label_count(r.getField("TimeSeries"), doc_type)
    # Header fields are computed once per document, in a projection below
    # the series generator (a select mixing both would evaluate them per
    # series row, above the generator).
    header = docs.select(
        "object_name", "landed_at", "doc_key",
        r.getField("mRID").alias("document_id"),
        r.getField("revisionNumber").try_cast("int").alias("revision"),
        doc_type.alias("doc_type"),
        parse_utc(r.getField("createdDateTime")).alias("created_at"),
        parse_utc(r.getField("time_Period.timeInterval").getField("start")).alias("header_start"),
        parse_utc(r.getField("time_Period.timeInterval").getField("end")).alias("header_end"),
        labels.alias("staged_labels"),
        r.getField("TimeSeries").alias("_series"),
        *carry,
    )
    base = header.select(
        *[c for c in header.columns if c != "_series"],
        F.posexplode("_series").alias("series_idx", "s"),
    )
    if period_list:
        base = base.select("*", F.explode_outer(F.col("s").getField("Period")).alias("period"))
    else:
        base = base.withColumn("period", F.col("s").getField("Period"))
    s = F.col("s")
    period = F.col("period")
    psr = s.getField("MktPSRType")
    return base.select(
        "object_name", "landed_at", "doc_key", "document_id", "revision", "doc_type", "created_at",
        "header_start", "header_end", "staged_labels",
        (F.col("series_idx") + 1).alias("series_pos"),
        series_area(s).alias("area"),
        codes.flow_direction(series_in_zone(s)).alias("direction"),
        series_code(s).alias("resource_code"),
        psr.getField("PowerSystemResources").getField("mRID").getField("#text").alias("plant_id"),
        psr.getField("PowerSystemResources").getField("name").alias("plant_name"),
        series_label(s, F.col("doc_type")).alias("label"),
        period.getField("resolution").alias("resolution"),
        parse_utc(period.getField("timeInterval").getField("start")).alias("period_start"),
        parse_utc(period.getField("timeInterval").getField("end")).alias("period_end"),
        series_reason(s, F.col("doc_type"), period.getField("resolution")).alias("series_reason"),
        *[c.alias(n) for c, n in zip(step_parts(period.getField("resolution")), ("step_months", "step_micros"))],
        period.getField("Point").alias("points"),
        *carry,
    )


def series_points(series: DataFrame) -> DataFrame:
    """One row per point of each series; series without points give one row
    with ``has_point`` false. Adds parsed position, quantity and instant.

    Points are typed inside the array before exploding: the generator is a
    barrier the optimizer does not push expressions through, so each point is
    parsed once, and the instant is plain arithmetic on per-series step parts.
    """
    typed = F.transform(F.col("points"), lambda p: F.struct(
        p.getField("position").alias("position_text"),
        p.getField("quantity").alias("quantity_text"),
        parse_position(p.getField("position")).alias("position"),
        parse_number(p.getField("quantity")).alias("quantity"),
    ))
    exploded = series.select(
        *[c for c in series.columns if c != "points"],
        F.posexplode_outer(typed).alias("point_idx", "p"),
    )
    p = F.col("p")
    position = p.getField("position")
    return exploded.select(
        *[c for c in exploded.columns if c not in ("p", "step_months", "step_micros")],
        p.isNotNull().alias("has_point"),
        p.getField("position_text").alias("position_text"),
        p.getField("quantity_text").alias("quantity_text"),
        position.alias("position"),
        p.getField("quantity").alias("quantity"),
        F.when(position >= 1, instant_from_parts(F.col("period_start"), F.col("step_months"), F.col("step_micros"),
                                                 position - 1)).alias("measured_at"),
    )


def valid_point(points: DataFrame) -> Column:
    """A point that can be staged: valid series, position and quantity, inside
    the document's header window."""
    c = F.col
    return (
        c("series_reason").isNull()
        & c("has_point")
        & (c("position") >= 1)
        & c("quantity").isNotNull()
        & (c("measured_at") >= c("header_start"))
        & (c("measured_at") < c("header_end"))
    )


def has_valid_point(series: DataFrame) -> Column:
    """Whether any point of a series row is a ``valid_point``. Stops at the first one, so it costs little."""
    c = F.col

    def valid(point: Column) -> Column:
        position = parse_position(point.getField("position"))
        at = F.when(position >= 1, instant_from_parts(c("period_start"), c("step_months"), c("step_micros"), position - 1))
        return parse_number(point.getField("quantity")).isNotNull() & (at >= c("header_start")) & (at < c("header_end"))

    return c("series_reason").isNull() & F.exists("points", valid)


def series_with_points(landed: DataFrame, root: str = GL_ROOT) -> DataFrame:
    """Series of the distinct documents that have rows in the long table, points still as a list.

    Documents are compared and picked in this form: one row for each series moves, not one for each point.
    """
    series = documents_series(distinct_documents(landed, root), root)
    return series.where(has_valid_point(series))


def points_of(series: DataFrame) -> DataFrame:
    """The valid points of series rows, as in ``long_points``."""
    pts = series_points(series)
    return pts.where(valid_point(pts))


def keyed_documents(distinct: DataFrame, root: str = GL_ROOT) -> DataFrame:
    """Documents already distinct by their source rows (for example parsed
    raw bodies), with the per-document key the point operators expect."""
    return distinct.withColumn("doc_key", document_key(root))


def long_from_documents(keyed: DataFrame, root: str = GL_ROOT) -> DataFrame:
    """Long rows of documents that are already distinct (see ``keyed_documents``)."""
    pts = series_points(documents_series(keyed, root))
    return pts.where(valid_point(pts)).select(*LONG_COLUMNS)


def long_points(landed: DataFrame, root: str = GL_ROOT) -> DataFrame:
    """The long table plus the per-document columns later steps need
    (``doc_key``, ``landed_at``, ``staged_labels``, ``header_start/end``)."""
    pts = series_points(documents_series(distinct_documents(landed, root), root))
    return pts.where(valid_point(pts))


def generation_long(landed: DataFrame, root: str = GL_ROOT) -> DataFrame:
    """One typed, timestamped row per valid point of every landed document."""
    return long_points(landed, root).select(*LONG_COLUMNS)


def point_rejects(landed: DataFrame, root: str = GL_ROOT, with_context: bool = False) -> DataFrame:
    """Every point (or point-less series) that cannot be staged, with the first
    failing reason.

    ``repeated_position`` counts points of the same integer position within a
    series; the window is keyed by (document, series, position), so a
    partition never holds more than one series' points at one position.
    """
    pts = series_points(documents_series(distinct_documents(landed, root), root))
    c = F.col
    repeats = F.when(
        c("position").isNotNull(),
        F.count(F.lit(1)).over(Window.partitionBy("object_name", "doc_key", "series_pos", "position")),
    )
    reason = (
        F.when(c("series_reason").isNotNull(), c("series_reason"))
        .when(~c("has_point"), F.lit("no_points"))
        .when(c("position").isNull() | (c("position") < 1) | c("measured_at").isNull()
              | (c("measured_at") >= c("period_end")), F.lit("bad_position"))
        .when(c("quantity_text").isNull(), F.lit("null_quantity"))
        .when(c("quantity").isNull(), F.lit("bad_quantity"))
        .when(repeats > 1, F.lit("repeated_position"))
    )
    out = pts.withColumn("reason", reason).where(c("reason").isNotNull())
    cols = ["object_name", "document_id", "series_pos",
            c("position_text").alias("position"), c("quantity_text").alias("quantity"), "reason"]
    if with_context:
        cols += ["area", "header_start", "doc_key"]
    return out.select(*cols)


# ---------------------------------------------------------------------------
# Flat header and series tables with cleaned names

HEADER_TIMESTAMPS = ["createdDateTime", "time_Period_timeInterval_start", "time_Period_timeInterval_end",
                     "period_timeInterval_start", "period_timeInterval_end"]


def unwrap_root(df: DataFrame, root: str) -> DataFrame:
    """Promote the root struct's fields beside the other top-level columns."""
    others = [F.col(f"`{c}`") for c in df.columns if c != root]
    return df.select(*others, f"{root}.*")


def header_table(landed: DataFrame, root: str = GL_ROOT) -> DataFrame:
    """Typed flat header: cleaned names, int revision, UTC timestamps, series count.

    Adds ``header_ok`` (false when a typed field did not parse) for the caller
    to quarantine such rows.
    """
    flat = unwrap_root(distinct_documents(landed, root).select("object_name", "landed_at", root), root)
    flat = flat.withColumn("n_series", F.coalesce(F.size("TimeSeries"), F.lit(0)).cast("int")).drop("TimeSeries")
    flat = flatten_structs_deep(clean_nested_names(flat))
    raw_rev = F.col("revisionNumber")
    typed = flat.withColumn("revisionNumber", raw_rev.try_cast("int"))
    checks = [raw_rev.isNull() | F.col("revisionNumber").isNotNull()]
    for name in HEADER_TIMESTAMPS:
        if name in typed.columns:
            raw = F.col(name)
            typed = typed.withColumn(f"_{name}", raw).withColumn(name, parse_utc(raw))
            checks.append(F.col(f"_{name}").isNull() | F.col(name).isNotNull())
    ok = checks[0]
    for chk in checks[1:]:
        ok = ok & chk
    typed = typed.withColumn("header_ok", ok)
    return typed.drop(*[f"_{n}" for n in HEADER_TIMESTAMPS])


SERIES_COLUMNS = [
    "document_id", "series_pos", "mRID", "businessType", "objectAggregation",
    "inBiddingZone_Domain_mRID_text", "outBiddingZone_Domain_mRID_text", "quantity_Measure_Unit_name",
    "curveType", "MktPSRType_psrType", "Period_resolution", "Period_timeInterval_start",
    "Period_timeInterval_end", "Period_Point",
]

POINT_TYPE = T.ArrayType(T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("quantity", T.DoubleType()),
]))


def series_table(landed: DataFrame, root: str = GL_ROOT) -> DataFrame:
    """One flat row per series with cleaned names; points kept as a typed list."""
    docs = distinct_documents(landed, root)
    exploded = docs.select(
        F.col(root).getField("mRID").alias("document_id"),
        F.posexplode(F.col(root).getField("TimeSeries")).alias("series_idx", "TimeSeries"),
    )
    flat = flatten_structs_deep(clean_nested_names(exploded.select(
        "document_id", (F.col("series_idx") + 1).alias("series_pos"), "TimeSeries.*")))
    points = F.transform(
        F.col("Period_Point"),
        lambda p: F.struct(
            p.getField("position").try_cast("int").alias("position"),
            parse_number(p.getField("quantity")).alias("quantity"),
        ),
    ).cast(POINT_TYPE)
    flat = (
        flat.withColumn("Period_Point", points)
        .withColumn("Period_timeInterval_start", parse_utc(F.col("Period_timeInterval_start")))
        .withColumn("Period_timeInterval_end", parse_utc(F.col("Period_timeInterval_end")))
    )
    missing = [c for c in SERIES_COLUMNS if c not in flat.columns]
    for c in missing:
        flat = flat.withColumn(c, F.lit(None).cast("string"))
    return flat.select(*SERIES_COLUMNS)


# ---------------------------------------------------------------------------
# Per-metric normalisation

class UnknownMetricError(ValueError):
    """The landing metric has no normalisation spec."""


PRICE_ROOT = "Publication_MarketDocument"

# Landing metric -> root element of its documents.
METRIC_ROOTS: dict[str, str] = {
    "total_generation": GL_ROOT,
    "total_load": GL_ROOT,
    "per_plant_generation": GL_ROOT,
    "day_ahead_prices": PRICE_ROOT,
}


def metric_root(metric: str) -> str:
    """Root element of a metric's documents; unknown metrics raise before any data is read."""
    if metric not in METRIC_ROOTS:
        raise UnknownMetricError(f"no normalisation for metric {metric!r}; known: {sorted(METRIC_ROOTS)}")
    return METRIC_ROOTS[metric]


def normalized_series(landed: DataFrame, metrics: list[str], root: str) -> DataFrame:
    """One typed, flat row per series of the metrics' landed documents.

    Quantity and price documents give the same columns: ``points`` hold the
    quantity or the price as ``value``; what a kind of document lacks is null.
    Text that does not parse as its column's type is null.
    """
    r, s, period = F.col(root), F.col("s"), F.col("s").getField("Period")
    metric = key_metric(F.col("object_name"))
    series = distinct_documents(landed.where(metric.isin(metrics)), root).select(
        metric.alias("metric"), "object_name", r.getField("mRID").alias("document_id"),
        r.getField("revisionNumber").try_cast("int").alias("revision"), r.getField("type").alias("doc_type"),
        parse_utc(r.getField("createdDateTime")).alias("created_at"),
        F.posexplode(r.getField("TimeSeries")).alias("series_idx", "s"))
    prices = root == PRICE_ROOT
    nothing = F.lit(None).cast("string")
    zones = ("in_Domain.mRID", "out_Domain.mRID") if prices else ("inBiddingZone_Domain.mRID", "outBiddingZone_Domain.mRID")
    value = "price.amount" if prices else "quantity"
    return series.select(
        *[c for c in series.columns if c not in ("series_idx", "s")], (F.col("series_idx") + 1).alias("series_pos"),
        _zone_text(s, zones[0]).alias("in_area"), _zone_text(s, zones[1]).alias("out_area"),
        s.getField("price_Measure_Unit.name" if prices else "quantity_Measure_Unit.name").alias("unit"),
        (s.getField("currency_Unit.name") if prices else nothing).alias("currency"),
        (nothing if prices else series_code(s)).alias("resource_code"),
        period.getField("resolution").alias("resolution"),
        parse_utc(period.getField("timeInterval").getField("start")).alias("period_start"),
        parse_utc(period.getField("timeInterval").getField("end")).alias("period_end"),
        F.transform(period.getField("Point"), lambda p: F.struct(
            p.getField("position").try_cast("int").alias("position"), parse_number(p.getField(value)).alias("value"))).alias("points"))


def split_header(landed: DataFrame, root: str = GL_ROOT) -> tuple[DataFrame, DataFrame]:
    """(header, series): the flat typed header table and the flat series table,
    both keyed by the document id."""
    return header_table(landed, root), series_table(landed, root)


def normalize_documents(landed: DataFrame, metric: str) -> tuple[DataFrame, DataFrame]:
    """(header, series) of one metric's landed objects: the flat typed header
    table and the normalized series. An unknown metric fails first."""
    root = metric_root(metric)
    rows = landed.where(key_metric(F.col("object_name")) == metric)
    return header_table(rows, root), normalized_series(rows, [metric], root)
