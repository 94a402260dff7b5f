"""Token ids as flat binary files that training jobs can memory-map.

A folder holds, for each part of the corpus in ascending ``doc_id`` order:

* ``*.ids``: the ids of its documents, one after the other, as little-endian
  unsigned integers of 2 bytes, or 4 if the vocabulary needs them;
* ``*.offsets``: where each document starts, as 64-bit integers counted in ids,
  and the end of the last one;
* ``*.docs``: the ``doc_id`` of each document as a 64-bit integer (``NO_ID`` for null).

``manifest`` (Parquet) lists the parts in order with the number of ids before
each, so any document is found without reading the others. Files of task
attempts that were lost stay unlisted.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gridseries.llm.tokens import encoder, vocabulary_file
from gridseries.session import checkpoint_dir
from gridseries.sources.tables import read_table

END_ID = 2
NO_ID = -(1 << 63)
PART = "part int, file string, documents long, tokens long"
MANIFEST = f"{PART}, first_token long, first_document long, id_bytes int"
DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", uri))


def id_bytes(tokenizer: str, end_id: int = END_ID) -> int:
    return 2 if max(encoder(tokenizer).vocabulary - 1, end_id) < 1 << 16 else 4


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``text`` (null: empty) of every document and write the files described above to a new ``folder``.

    ``folder`` is a URI that all executors reach. Every document ends with
    ``end_id``. Rows with the same id follow each other in the order of their
    texts; null ids come first. An empty table gives an empty manifest.
    """
    width = id_bytes(tokenizer, end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        store.create_dir(path)
        name = uuid.uuid4().hex
        ends, docs, encode = [0], [], encoder(tokenizer).encode
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    ids = np.frombuffer(encode(text.as_py()) + end_id.to_bytes(4, "little"), "<u4")
                    out.write(ids.astype(f"<u{width}").tobytes())
                    ends.append(ends[-1] + len(ids))
                    docs.append(NO_ID if doc_id is None else doc_id)
        if docs:
            for kind, values in (("offsets", ends), ("docs", docs)):
                with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                    out.write(np.array(values, "<i8").tobytes())
            part = [TaskContext.get().partitionId()], [name], [len(docs)], [ends[-1]]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(
                part, (pa.int32(), pa.string(), pa.int64(), pa.int64()), strict=True)], ["part", "file", "documents", "tokens"])

    spark = documents.sparkSession
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = sorted(ordered.mapInArrow(write, PART).collect())  # one row for each file
    tokens = accumulate((x.tokens for x in parts), initial=0)
    before = accumulate((x.documents for x in parts), initial=0)
    rows = [(*x, t, d, width) for x, t, d in zip(parts, tokens, before, strict=False)]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{folder}/manifest")


def open_mapped(store: fs.FileSystem, path: str) -> pa.NativeFile:
    """A file memory-mapped where the file system is a local or mounted one, else opened for random reads."""
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids before it in the corpus), ``n_tokens``
    (with the end id) and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            stem = f"{path}/{part['file']}"
            with open_mapped(store, f"{stem}.offsets") as offsets, open_mapped(store, f"{stem}.docs") as docs, \
                    open_mapped(store, f"{stem}.ids") as ids:
                ends = np.frombuffer(offsets.read(), "<i8")
                doc_ids = np.frombuffer(docs.read(), "<i8")
                width = part["id_bytes"]
                sums = [zlib.crc32(np.frombuffer(ids.read(int(n) * width), f"<u{width}").astype("<u4")) for n in np.diff(ends)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(ends[:-1] + part["first_token"]),
                    pa.array(np.diff(ends)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, DOCUMENT)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files to a new folder beside the checkpoints, and list its documents from them."""
    checkpoint_dir(spark)
    written = f"{spark.sparkContext.getCheckpointDir()}/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), written, vocabulary_file("word_bpe_49k.json"))
    return read_token_files(spark, written)
