"""Reading the landed and staged tables.

Each table is one Parquet dataset named ``{name}.parquet`` inside a folder;
callers pass the folder. Scans stay lazy so Catalyst can prune columns and
push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridseries.session import ensure_utc


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system that Spark reads."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of table ``name`` under ``folder``."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))
