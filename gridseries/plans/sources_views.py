"""Code-list dimension and its check against the landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.functions import codes
from gridseries.operators.documents import distinct_documents
from gridseries.sources.tables import read_table

GL = "GL_MarketDocument"


def landed_codes(spark: SparkSession, folder: str) -> DataFrame:
    """How many series of distinct landed documents have each resource code, null included.

    Load series have no resource code and are left out.
    """
    landed = distinct_documents(read_table(spark, folder, "market_documents"), GL)
    series = landed.where(~F.col(GL).getField("type").eqNullSafe("A65")).select(
        F.explode(F.col(GL).getField("TimeSeries")).alias("s"))
    return series.groupBy(F.col("s").getField("MktPSRType").getField("psrType").alias("code")).agg(
        F.count(F.lit(1)).alias("series"))


def resource_type_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 27 resource type codes with names and column stems.

    The same pass checks the codes of the landed documents: the observed metric
    ``resource_codes`` counts the codes that are not listed and their series (see
    ``resource_code_report`` for the codes themselves).
    """
    listed = codes.resource_type_frame(spark)
    checked = listed.join(landed_codes(spark, folder), "code", "full").observe(
        "resource_codes", F.count_if(F.col("name").isNull()).alias("unlisted"),
        F.sum(F.when(F.col("name").isNull(), F.col("series"))).alias("series"))
    return checked.where(F.col("name").isNotNull()).select(*listed.columns)


def resource_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Null or unknown resource codes in distinct landed documents, with counts."""
    return landed_codes(spark, folder).where(F.col("code").isNull() | ~codes.is_known_resource(F.col("code")))
