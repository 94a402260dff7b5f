"""Small invented market documents for unit tests (made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.sources.landing import stored_schema


def _period_as_struct(dt_):
    if isinstance(dt_, T.StructType):
        fields = []
        for f in dt_.fields:
            t = f.dataType
            if f.name == "Period" and isinstance(t, T.ArrayType):
                t = t.elementType
            fields.append(T.StructField(f.name, _period_as_struct(t), True))
        return T.StructType(fields)
    if isinstance(dt_, T.ArrayType):
        return T.ArrayType(_period_as_struct(dt_.elementType), True)
    return dt_


ROOT_TYPE = _period_as_struct(stored_schema("market_document_raw")["GL_MarketDocument"].dataType)


def series(code, points, in_zone=True, area="10YTEST-AREA---X", start="2024-03-01T00:00Z",
           end="2024-03-01T00:45Z", resolution="PT15M", mrid="1", plant=None):
    zone = {"#text": area, "@codingScheme": "A01"}
    psr = None if code is None and plant is None else {"psrType": code}
    if plant:
        psr["PowerSystemResources"] = {"mRID": {"#text": plant[1], "@codingScheme": "A01"}, "name": plant[0]}
    return {
        "mRID": mrid, "businessType": "A01", "objectAggregation": "A08",
        "inBiddingZone_Domain.mRID": zone if in_zone else None,
        "outBiddingZone_Domain.mRID": None if in_zone else zone,
        "quantity_Measure_Unit.name": "MAW", "curveType": "A01", "MktPSRType": psr,
        "Period": {"timeInterval": {"start": start, "end": end}, "resolution": resolution,
                   "Point": [{"position": str(p), "quantity": None if q is None else str(q)} for p, q in points]},
    }


def document(mrid, ts, start="2024-03-01T00:00Z", end="2024-03-01T00:45Z", doc_type="A75", revision="1",
             created="2024-03-01T01:00:00Z"):
    return {
        "@xmlns": "urn:example", "mRID": mrid, "revisionNumber": revision, "type": doc_type,
        "process.processType": "A16", "createdDateTime": created,
        "time_Period.timeInterval": {"start": start, "end": end}, "TimeSeries": ts,
    }


def landed(spark, docs_by_name):
    """A market_documents-shaped frame from (object_name, document) pairs."""
    rows = [(name, dt.datetime(2024, 3, 1, 2, 0), json.dumps(doc)) for name, doc in docs_by_name]
    df = spark.createDataFrame(rows, "object_name string, landed_at timestamp, doc string")
    return df.select("object_name", "landed_at", F.from_json("doc", ROOT_TYPE).alias("GL_MarketDocument"))


def base_document():
    """2024-03-01 00:00Z-00:45Z at PT15M: solar, pumped storage both ways."""
    return document("doc-1", [
        series("B16", [(1, 5), (2, 6), (3, 7)], mrid="1"),
        series("B10", [(1, 40), (3, 0)], mrid="2"),
        series("B10", [(1, 1), (2, 2), (3, 30)], in_zone=False, mrid="3"),
    ])
