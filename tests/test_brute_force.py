"""Queries without reference SQL, checked against plain-Python versions over
the same tables (small folders only)."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridseries.plans import analytics, grid, landings, requests, weather
from gridseries.streaming import jobs


def table(data_root, folder, name):
    return pq.read_table(str(data_root / folder / f"{name}.parquet")).to_pylist()


def _dom_value(el):
    attrs = {f"@{k}": v for k, v in el.attributes.items()} if el.attributes else {}
    kids = [c for c in el.childNodes if c.nodeType == c.ELEMENT_NODE]
    texts = [c.data for c in el.childNodes if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE)]
    if not attrs and not kids:
        t = "".join(texts)
        return t if t else None
    out = dict(attrs)
    names = [k.tagName for k in kids]
    for name in dict.fromkeys(names):
        vals = [_dom_value(k) for k in kids if k.tagName == name]
        out[name] = vals if len(vals) > 1 else vals[0]
    t = "".join(x for x in texts if x.strip())
    if t:
        out["#text"] = t
    return out


def _dom_convert(body):
    try:
        doc = minidom.parseString(body.encode("utf-8"))
    except Exception:
        return None
    root = doc.documentElement
    return {root.tagName.split(":")[-1]: _dom_value(root)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_xml_to_documents(spark, data_root, folder):
    rows = table(data_root, folder, "landed_bodies")
    expected = Counter()
    for r in {(r["object_name"], r["body"]) for r in rows if r["content_type"] == "application/xml"}:
        doc = _dom_convert(r[1])
        if doc is not None:
            expected[(r[0], json.dumps(doc, sort_keys=True))] += 1
    got = Counter((r.object_name, json.dumps(json.loads(r.json), sort_keys=True))
                  for r in landings.xml_to_documents(spark, str(data_root / folder)).collect())
    assert got == expected


def _as_list(v):
    if v is None:
        return []
    return v if isinstance(v, list) else [v]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_scan_json_enforced_counts(spark, data_root, folder):
    rows = table(data_root, folder, "landed_bodies")
    expected = Counter()
    for name, body in {(r["object_name"], r["body"]) for r in rows if r["content_type"] == "application/json"}:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if not isinstance(doc, dict) or list(doc)[:1] != ["GL_MarketDocument"]:
            continue
        root = doc["GL_MarketDocument"]
        series = _as_list(root.get("TimeSeries"))
        periods = [p for s in series for p in _as_list(s.get("Period"))]
        points = [x for p in periods for x in _as_list(p.get("Point"))]
        expected[(name, root.get("mRID"), root.get("createdDateTime"), len(series), len(periods), len(points))] += 1
    got = Counter(tuple(r) for r in landings.scan_json_enforced(spark, str(data_root / folder)).collect())
    assert got == expected


def _leaves(v, prefix, out):
    if isinstance(v, dict):
        for k, x in v.items():
            _leaves(x, f"{prefix}/{k}" if prefix else k, out)
    elif isinstance(v, list):
        for x in v:
            _leaves(x, prefix, out)
    elif prefix:
        out.add(prefix)


def test_schema_versions(spark, data_root):
    rows = table(data_root, "odd", "landed_bodies")
    shapes = defaultdict(lambda: {"first": None, "bodies": set()})
    for r in rows:
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        paths = set()
        _leaves(doc, "", paths)
        key = (r["object_name"].split("__")[0], tuple(sorted(paths)))
        s = shapes[key]
        s["first"] = r["landed_at"] if s["first"] is None else min(s["first"], r["landed_at"])
        s["bodies"].add((r["object_name"], r["body"]))
    by_metric = defaultdict(list)
    for (metric, paths), s in shapes.items():
        by_metric[metric].append((s["first"], "\n".join(paths), paths, len(s["bodies"])))
    expected = set()
    for metric, items in by_metric.items():
        for version, (first, _, paths, n) in enumerate(sorted(items), start=1):
            expected.add((metric, version, first.replace(tzinfo=None), n, paths))
    got = {(r.metric, r.version, r.first_seen, r.bodies, tuple(r.paths))
           for r in landings.schema_versions(spark, str(data_root / "odd")).collect()}
    assert got == expected


def _typed(v, prefix, out):
    def kind(x):
        if x is None:
            return "null"
        if isinstance(x, bool):
            return "boolean"
        if isinstance(x, (int, float)):
            return "number"
        if isinstance(x, str):
            return "string"
        return "array" if isinstance(x, list) else "object"
    if isinstance(v, dict):
        for k, x in v.items():
            p = f"{prefix}.{k}" if prefix else k
            out.add((p, kind(x)))
            _typed(x, p, out)
    elif isinstance(v, list):
        for x in v:
            out.add((prefix + "[]", kind(x)))
            _typed(x, prefix + "[]", out)


def test_weather_field_inventory(spark, data_root):
    expected = Counter()
    for r in table(data_root, "odd", "weather_messages"):
        try:
            doc = json.loads(r["value"].decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if isinstance(doc, dict):
            paths = set()
            _typed(doc, "", paths)
            for p, t in paths:
                expected[(r["topic"], p, t)] += 1
    got = {(r.topic, r.path, r.json_type): r.messages
           for r in weather.weather_field_inventory(spark, str(data_root / "odd")).collect()}
    assert got == dict(expected)


def test_export_json_round_trip(spark, data_root):
    folder = str(data_root / "odd")
    long = grid.docs.generation_long(grid.market_documents(spark, folder))
    lines = grid.export_json(spark, folder).collect()
    assert len(lines) == long.count()
    first = json.loads(lines[0].json)
    assert list(first) == long.columns
    assert all(k in first for k in ("plant_id", "label"))
    parsed = [json.loads(r.json) for r in lines]
    instants = {dt.datetime.fromisoformat(p["measured_at"].replace("Z", "+00:00")) for p in parsed}
    expected = {r.measured_at.replace(tzinfo=dt.timezone.utc) for r in long.select("measured_at").distinct().collect()}
    assert instants == expected


def test_stamp_publish_payloads(spark, data_root):
    rows = table(data_root, "odd", "weather_messages")
    expected = {}
    for r in rows:
        if r["topic"] != "weather_observations":
            continue
        try:
            doc = json.loads(r["value"].decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if isinstance(doc, dict):
            doc["measured_time"] = doc["created_time"] = "2024-07-01T00:00:00"
            expected[(r["partition"], r["offset"])] = doc
    got = {(r.partition, r.offset): json.loads(r.value)
           for r in jobs.weather_stream_stamp_publish(spark, str(data_root / "odd")).collect()}
    assert got == expected


def test_load_audit(spark, data_root):
    folder = "odd"
    log = {r["request_id"]: r for r in table(data_root, folder, "request_log")}
    names_md = defaultdict(bool)
    for r in table(data_root, folder, "market_documents"):
        names_md[r["object_name"]] |= r["GL_MarketDocument"] is not None
    names_body = defaultdict(bool)
    for r in table(data_root, folder, "landed_bodies"):
        body = r["body"]
        if "xml" in r["content_type"] or body.lstrip().startswith("<"):
            ok = _dom_convert(body) is not None
        else:
            try:
                json.loads(body)
                ok = True
            except ValueError:
                ok = False
        names_body[r["object_name"]] |= ok
    windows = defaultdict(list)
    for r in log.values():
        windows[(r["metric"], r["area"], r["period_start"], r["period_end"])].append(r)
    expected = set()
    for key, attempts in windows.items():
        ok = [a for a in attempts if a["http_status"] == 200 and a["object_name"] is not None]
        latest_ok = max(ok, key=lambda a: (a["requested_at"], a["request_id"])) if ok else None
        name = latest_ok["object_name"] if latest_ok else None
        landed = name is not None and (name in names_md or name in names_body)
        parsed = landed and (names_md.get(name, False) or names_body.get(name, False))
        last = max(attempts, key=lambda a: (a["requested_at"], a["request_id"]))
        expected.add((*key, len(attempts), bool(ok), name, landed, parsed, last["error"]))
    got = {tuple(r) for r in requests.load_audit(spark, str(data_root / folder)).collect()}
    assert got == expected


def test_quantiles_are_values_within_rank_error(spark, data_root):
    folder = str(data_root / "odd")
    pts = grid.docs.long_points(grid.market_documents(spark, folder)).where(
        (F.col("doc_type") == "A75") & (F.col("direction") == "Actual Aggregated"))
    values = defaultdict(list)
    for r in pts.select("area", "resource_code", "quantity").collect():
        values[(r.area, r.resource_code)].append(r.quantity)
    out = analytics.approx_quantity_quantiles(spark, folder).collect()
    assert {(r.area, r.resource_code) for r in out} == set(values)
    for r in out:
        vs = sorted(values[(r.area, r.resource_code)])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_request_windows_shape(spark, data_root):
    df = requests.request_windows(spark, str(data_root / "sf0.001"))
    zones = len(table(data_root, "sf0.001", "bidding_zones"))
    hours = (dt.datetime(2024, 6, 30, 23) - dt.datetime(2024, 1, 1)) // dt.timedelta(hours=1) + 1
    assert df.count() == 2 * zones * hours
    name = F.concat(F.concat_ws("__", "metric", "area", "label_start", "label_end"), F.lit(".json"))
    bad = df.where((F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                   | (F.col("object_name") != name))
    assert bad.count() == 0


NAMES = {"A03": "Mixed", "A04": "Generation", "A05": "Load", "B01": "Biomass", "B02": "Fossil Brown coal/Lignite",
         "B03": "Fossil Coal-derived gas", "B04": "Fossil Gas", "B05": "Fossil Hard coal", "B06": "Fossil Oil",
         "B07": "Fossil Oil shale", "B08": "Fossil Peat", "B09": "Geothermal", "B10": "Hydro Pumped Storage",
         "B11": "Hydro Run-of-river and poundage", "B12": "Hydro Water Reservoir", "B13": "Marine", "B14": "Nuclear",
         "B15": "Other renewable", "B16": "Solar", "B17": "Waste", "B18": "Wind Offshore", "B19": "Wind Onshore",
         "B20": "Other", "B21": "AC Link", "B22": "DC Link", "B23": "Substation", "B24": "Transformer"}
STEPS = {"PT15M": (0, 15), "PT30M": (0, 30), "PT60M": (0, 60), "P1D": (0, 1440), "P7D": (0, 10080),
         "P1M": (1, 0), "P1Y": (12, 0)}


def _ts(text):
    for fmt in ("%Y-%m-%dT%H:%MZ", "%Y-%m-%dT%H:%M:%SZ"):
        try:
            return dt.datetime.strptime(text, fmt)
        except (TypeError, ValueError):
            pass
    return None


def _add_months(t, n):
    import calendar
    y, m = divmod(t.month - 1 + n, 12)
    y += t.year
    day = min(t.day, calendar.monthrange(y, m + 1)[1])
    return t.replace(year=y, month=m + 1, day=day)


def _number(text):
    if not isinstance(text, str) or not text or any(c not in "0123456789+-.eE" for c in text):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def _long_rows(name, doc):
    r = doc.get("GL_MarketDocument")
    if not isinstance(r, dict):
        return []
    interval = r.get("time_Period.timeInterval") or {}
    hs, he = _ts(interval.get("start")), _ts(interval.get("end"))
    rev = r.get("revisionNumber")
    revision = int(rev) if isinstance(rev, str) and rev.strip().lstrip("+-").isdigit() else None
    doc_type = r.get("type")
    out = []
    for pos_s, s in enumerate(_as_list(r.get("TimeSeries")), start=1):
        inz = (s.get("inBiddingZone_Domain.mRID") or {}).get("#text")
        outz = (s.get("outBiddingZone_Domain.mRID") or {}).get("#text")
        direction = "Actual Aggregated" if inz is not None else "Actual Consumption"
        psr = s.get("MktPSRType") or {}
        code = psr.get("psrType")
        plant = ((psr.get("PowerSystemResources") or {}).get("mRID") or {}).get("#text")
        load = doc_type == "A65"
        if not load and code not in NAMES:
            continue
        label = None if load or code not in NAMES else f"{NAMES[code]} - {direction}"
        for period in _as_list(s.get("Period")):
            res = period.get("resolution")
            if res not in STEPS:
                continue
            ps = _ts((period.get("timeInterval") or {}).get("start"))
            for point in _as_list(period.get("Point")):
                ptext, q = point.get("position"), _number(point.get("quantity"))
                if not (isinstance(ptext, str) and ptext.isdigit()) or q is None or ps is None:
                    continue
                p = int(ptext)
                if p < 1:
                    continue
                months, minutes = STEPS[res]
                t = _add_months(ps, months * (p - 1)) if months else ps + dt.timedelta(minutes=minutes * (p - 1))
                if hs is None or he is None or not (hs <= t < he):
                    continue
                out.append((name, r.get("mRID"), revision, doc_type, inz if inz is not None else outz,
                            _ts(r.get("createdDateTime")), pos_s, code, plant, direction, label, res, p, t, q))
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_landed_bodies_long(spark, data_root, folder):
    expected = Counter()
    for name, ctype, body in {(r["object_name"], r["content_type"], r["body"])
                              for r in table(data_root, folder, "landed_bodies")}:
        if "xml" in ctype or body.lstrip().startswith("<"):
            doc = _dom_convert(body)
        else:
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
        if isinstance(doc, dict) and list(doc)[:1] == ["GL_MarketDocument"]:
            for row in _long_rows(name, doc):
                expected[row] += 1
    got = Counter(tuple(r) for r in landings.landed_bodies_long(spark, str(data_root / folder)).collect())
    assert got == expected
