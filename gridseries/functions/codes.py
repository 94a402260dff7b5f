"""Code lists of the market documents and the column expressions over them.

The lists are small and fixed, so they travel inside the plan as literal maps
(no join, no broadcast of data that could grow).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Resource (production) type codes and their names, as published in the
# market data standard's code list, in code order.
RESOURCE_TYPES: list[tuple[str, str]] = [
    ("A03", "Mixed"),
    ("A04", "Generation"),
    ("A05", "Load"),
    ("B01", "Biomass"),
    ("B02", "Fossil Brown coal/Lignite"),
    ("B03", "Fossil Coal-derived gas"),
    ("B04", "Fossil Gas"),
    ("B05", "Fossil Hard coal"),
    ("B06", "Fossil Oil"),
    ("B07", "Fossil Oil shale"),
    ("B08", "Fossil Peat"),
    ("B09", "Geothermal"),
    ("B10", "Hydro Pumped Storage"),
    ("B11", "Hydro Run-of-river and poundage"),
    ("B12", "Hydro Water Reservoir"),
    ("B13", "Marine"),
    ("B14", "Nuclear"),
    ("B15", "Other renewable"),
    ("B16", "Solar"),
    ("B17", "Waste"),
    ("B18", "Wind Offshore"),
    ("B19", "Wind Onshore"),
    ("B20", "Other"),
    ("B21", "AC Link"),
    ("B22", "DC Link"),
    ("B23", "Substation"),
    ("B24", "Transformer"),
]

# Time resolutions accepted in a series period, as (months, days, minutes)
# parts of one step. Any other code (even an equivalent such as PT1H) is
# rejected.
RESOLUTIONS: dict[str, tuple[int, int, int]] = {
    "PT15M": (0, 0, 15),
    "PT30M": (0, 0, 30),
    "PT60M": (0, 0, 60),
    "P1D": (0, 1, 0),
    "P7D": (0, 7, 0),
    "P1M": (1, 0, 0),
    "P1Y": (12, 0, 0),
}

GENERATION = "Actual Aggregated"
CONSUMPTION = "Actual Consumption"

# Document type codes used by the jobs.
DOC_GENERATION = "A75"
DOC_LOAD = "A65"
DOC_PER_PLANT = "A73"

# Renewable resource codes: biomass, geothermal, hydro run-of-river and
# reservoir, other renewable, solar, waste, wind offshore and onshore.
RENEWABLE_CODES = ["B01", "B09", "B11", "B12", "B15", "B16", "B17", "B18", "B19"]

# Variable renewable codes netted out of load: solar, wind offshore, wind onshore.
VARIABLE_CODES = ["B16", "B18", "B19"]

# Columns of the wide staging table, in table order: resource code and flow
# direction of each measure.
STAGING_MEASURES: list[tuple[str, str]] = [
    ("B01", GENERATION),
    ("B02", GENERATION),
    ("B04", GENERATION),
    ("B05", GENERATION),
    ("B06", GENERATION),
    ("B09", GENERATION),
    ("B10", GENERATION),
    ("B10", CONSUMPTION),
    ("B11", GENERATION),
    ("B12", GENERATION),
    ("B14", GENERATION),
    ("B20", GENERATION),
    ("B15", GENERATION),
    ("B16", GENERATION),
    ("B17", GENERATION),
    ("B18", GENERATION),
    ("B19", GENERATION),
]

_NAMES = dict(RESOURCE_TYPES)


def _literal_map(pairs) -> Column:
    args: list[Column] = []
    for k, v in pairs:
        args += [F.lit(k), F.lit(v)]
    return F.create_map(*args)


def resource_name(code: Column) -> Column:
    """Name of a resource code; null for null or unknown codes."""
    return F.try_element_at(_literal_map(RESOURCE_TYPES), code)


def is_known_resource(code: Column) -> Column:
    return code.isin([c for c, _ in RESOURCE_TYPES])


def is_known_resolution(res: Column) -> Column:
    return F.coalesce(res.isin(list(RESOLUTIONS)), F.lit(False))


def resolution_parts(res: Column) -> tuple[Column, Column, Column]:
    """(months, days, minutes) of one step of a resolution code; null if unknown."""
    months = F.try_element_at(_literal_map((k, v[0]) for k, v in RESOLUTIONS.items()), res)
    days = F.try_element_at(_literal_map((k, v[1]) for k, v in RESOLUTIONS.items()), res)
    minutes = F.try_element_at(_literal_map((k, v[2]) for k, v in RESOLUTIONS.items()), res)
    return months, days, minutes


def flow_direction(in_zone: Column) -> Column:
    """'Actual Aggregated' when the series has an in-zone, else consumption."""
    return F.when(in_zone.isNotNull(), F.lit(GENERATION)).otherwise(F.lit(CONSUMPTION))


def series_label(name: Column, direction: Column) -> Column:
    """'{resource name} - {direction}'; null when either part is null."""
    return F.concat(name, F.lit(" - "), direction)


def column_stem(text: Column) -> Column:
    """Every character that is not a letter, digit or '_' becomes one '_'."""
    return F.regexp_replace(text, r"[^A-Za-z0-9_]", "_")


def column_name_for(code: str, direction: str) -> str:
    """Python twin of ``column_stem(series_label(...))`` for fixed labels."""
    label = f"{_NAMES[code]} - {direction}"
    return "".join(ch if (ch.isascii() and ch.isalnum()) or ch == "_" else "_" for ch in label)


def label_for(code: str, direction: str) -> str:
    return f"{_NAMES[code]} - {direction}"


STAGING_COLUMNS: list[str] = [column_name_for(c, d) for c, d in STAGING_MEASURES]
STAGING_LABELS: list[str] = [label_for(c, d) for c, d in STAGING_MEASURES]


def resource_type_frame(spark: SparkSession) -> DataFrame:
    """The 27-row code list as a small dimension table (code, name, column_stem)."""
    schema = T.StructType([
        T.StructField("code", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
    ])
    df = spark.createDataFrame(RESOURCE_TYPES, schema)
    return df.withColumn("column_stem", column_stem(F.col("name")))
