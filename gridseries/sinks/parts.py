"""Tables that a stream fills part by part, and that can be compacted while they are read.

Each part is a folder of Parquet files for a range of stream batches, named
``part={first}-{last}-{attempt}``. A part counts once its ``_SUCCESS`` file stands,
which is written last. Where ranges overlap, the widest counts: so one merged part
replaces the parts of its range at once, and a batch that is written again after
a failure appears once. Nothing is removed, so running readers keep their files;
``replaced_parts`` names what a clean-up may delete later.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _complete_parts(spark: SparkSession, table: str) -> list[tuple[int, int, str]]:
    """(first batch, last batch, folder name) of the complete parts: by first batch, the widest first."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(table).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path(table)):
        return []
    names = [x.getPath().getName() for x in files.listStatus(path(table))]
    parts = []
    for name in names:
        if name.startswith("part=") and files.exists(path(f"{table}/{name}/_SUCCESS")):
            first, last, _ = name.removeprefix("part=").split("-")
            parts.append((int(first), int(last), name))
    return sorted(parts, key=lambda x: (x[0], -x[1], x[2]))


def visible_parts(spark: SparkSession, table: str) -> list[tuple[int, int, str]]:
    """The parts that make up the table now."""
    shown: list[tuple[int, int, str]] = []
    for part in _complete_parts(spark, table):
        if not shown or part[0] > shown[-1][1]:
            shown.append(part)
    return shown


def replaced_parts(spark: SparkSession, table: str) -> list[str]:
    """Folder names of complete parts whose rows other parts hold now."""
    shown = {x[2] for x in visible_parts(spark, table)}
    return [x[2] for x in _complete_parts(spark, table) if x[2] not in shown]


def read_parts(spark: SparkSession, table: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The rows of a table as it stands now. With a ``schema``, a table without parts is empty."""
    paths = [f"{table}/{name}" for _, _, name in visible_parts(spark, table)]
    if not paths and schema is not None:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", table)
    return (reader.schema(schema) if schema is not None else reader).parquet(*paths).drop("part")


def write_part(rows: DataFrame, table: str, first: int, last: int, partition_by: tuple[str, ...] = ()) -> None:
    """Add the rows of the batches from ``first`` to ``last`` in a folder of their own."""
    folder = f"{table}/part={first:012d}-{last:012d}-{uuid.uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(folder)


def has_batch(spark: SparkSession, table: str, batch: int) -> bool:
    """Whether the rows of a batch are in the table."""
    return any(first <= batch <= last for first, last, _ in visible_parts(spark, table))
