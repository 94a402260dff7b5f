"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Fingerprints that differ in at most 4 of 64 bits differ in at most 2 bits of the
upper half or in at most 1 bit of the lower half. So each fingerprint is entered
in tables under the small Hamming ball around its halves:

* upper half: itself and every value one bit away; two halves at most 2 bits
  apart meet at the value between them;
* lower half: itself with one bit left out, for each bit; two halves at most 1
  bit apart meet where that bit is left out.

A key that many fingerprints share is dealt again by segments of the other half.
What meets in a table is verified by the complete distance. Only distinct
fingerprints are entered, and a table task passes on a spanning forest of the
links it finds, never all pairs. Components of the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.llm.components import connected_components
from gridseries.llm.texts import blocks
from gridseries.session import checkpoint_dir
from gridseries.sources.tables import read_table

BITS = 64
SEED = 42
BLOCK_CHARS = 1_000_000  # of texts that are hashed together
ROWS = 500  # texts held as strings at once
HALF = BITS // 2
MOST_BITS = 4
PAIRS = 4_000_000  # links held before they are reduced to a forest
LARGE = 500  # fingerprints under one key that are dealt again
SEGMENTS = np.array([0, 7, 14, 20, 26, HALF], np.uint64)  # of a half: one more than bits can differ


def simhash(texts: Iterable[str | None], shingle: int = 4) -> np.ndarray:
    """64-bit fingerprints of texts, as signed integers.

    A bit is set if it is set in over half the XXH64 hashes of the text's runs
    of ``shingle`` words (A-Z in lower case, repeats included). Shorter texts
    have one run; without words all bits are 0, as for null.
    """
    texts = [x or "" for x in texts]
    found = np.zeros(len(texts), np.uint64)
    for start, end in blocks(map(len, texts), BLOCK_CHARS):
        words = {i: split for i in range(start, end) if (split := texts[i].encode().lower().split())}
        if not words:
            continue
        own = list(words)
        runs = [max(len(words[i]) - shingle + 1, 1) for i in own]
        hashes = np.fromiter((
            xxhash.xxh64_intdigest(b" ".join(words[i][k:k + shingle]), SEED)
            for i, n in zip(own, runs, strict=True) for k in range(n)), "<u8", sum(runs))
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts = np.add.reduceat(bits, np.cumsum([0, *runs[:-1]]), axis=0, dtype=np.int64)
        major = 2 * counts > np.array(runs)[:, None]
        found[own] = np.packbits(major, axis=1, bitorder="little").view("<u8")[:, 0]
    return found.view(np.int64)


def table_keys(fingerprint: str) -> Column:
    """The keys under which a fingerprint column is entered in the tables (see above)."""
    upper = F.shiftrightunsigned(fingerprint, HALF)
    lower = F.col(fingerprint).bitwiseAND(F.lit((1 << HALF) - 1))
    ball = [upper, *[upper.bitwiseXOR(F.lit(1 << i)) for i in range(HALF)]]
    left_out = [lower.bitwiseAND(F.lit(~(1 << i))) + F.lit((i + 1) << HALF) for i in range(HALF)]
    return F.array(*ball, *left_out)


def forest(a: np.ndarray, b: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """As few links as connect the same nodes: each to the smallest of its component."""
    label = np.arange(nodes)
    while len(a):
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            break
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label != (label := label[label])).any():
            pass
    linked = np.flatnonzero(label != np.arange(nodes))
    return linked, label[linked]


def dealt_again(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of large tables' keys under new keys, by each segment of the half that the key does not cover.

    Near fingerprints differ in fewer bits than there are segments, so they are equal in one.
    """
    _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    large = sizes[group] > LARGE
    if not large.any():
        return keys, prints
    bits = prints[large].view(np.uint64)
    other = np.where(keys[large] >> HALF == 0, bits & np.uint64((1 << HALF) - 1), bits >> np.uint64(HALF))
    segments = [other >> low & (np.uint64(1) << high - low) - np.uint64(1) for low, high in zip(SEGMENTS, SEGMENTS[1:])]
    # Whole numbers below the keys' own: group, segment and its value.
    new = [-1 - ((group[large] * len(segments) + i << 7) + x.astype(np.int64)) for i, x in enumerate(segments)]
    return np.concatenate([keys[~large], *new]), np.concatenate([prints[~large], *[prints[large]] * len(segments)])


def verified_links(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints that share a key and differ in ``most`` bits at most."""
    keys, prints = dealt_again(keys, prints)
    order = np.argsort(keys, kind="stable")
    keys, (values, at) = keys[order], np.unique(prints[order], return_inverse=True)
    a = b = np.zeros(0, dtype=np.int64)
    rows, step = np.arange(len(keys)), 1
    while len(rows := rows[rows + step < len(keys)]) and len(rows := rows[keys[rows + step] == keys[rows]]):
        near = np.bitwise_count((values[at[rows]] ^ values[at[rows + step]]).view(np.uint64)) <= most
        a, b = np.r_[a, at[rows[near]]], np.r_[b, at[rows[near] + step]]
        if len(a) > PAIRS:
            a, b = forest(a, b, len(values))
        step += 1
    a, b = forest(a, b, len(values))
    return values[a], values[b]


def fingerprint_links(fingerprints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints at most ``most`` (up to 4) bits apart."""
    if not 0 <= most <= MOST_BITS:
        raise ValueError(f"distances up to {MOST_BITS} bits are supported")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("key", pa.int64()), ("fingerprint", pa.int64())]))
        a, b = verified_links(rows["key"].to_numpy(), rows["fingerprint"].to_numpy(), most)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    entered = fingerprints.select(F.explode(table_keys("fingerprint")).alias("key"), "fingerprint")
    return entered.repartition("key").mapInArrow(link, "a long, b long")


def fingerprint_all(texts: pa.Array, shingle: int = 4) -> pa.Array:
    """The fingerprint of each text; ``ROWS`` texts at a time are held as strings."""
    found = [simhash(texts[i:i + ROWS].to_pylist(), shingle) for i in range(0, len(texts), ROWS)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *found]))


def add_fingerprint(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """Add the ``fingerprint`` of every whole ``text`` as a signed 64-bit integer."""
    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield fingerprint_all(texts, shingle)

    return documents.withColumn("fingerprint", fingerprints("text"))


def group_near_duplicates(fingerprints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``: the smallest id among all documents
    that links of ``most`` bits at most connect, the document included (null if all ids are null). Also adds
    ``root``, a fingerprint that names the group.

    ``fingerprints`` is read repeatedly, so it should be a table or a checkpoint.
    """
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(fingerprint_links(distinct, most))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return fingerprints.join(rooted.join(least, "root").select("fingerprint", "component_id", "root"), "fingerprint")


def keep_distinct(documents: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Of repeated rows with that id, or in a group without any id, one stays.
    """
    checkpoint_dir(documents.sparkSession)
    row = F.struct(F.xxhash64(*documents.columns), F.hash(*documents.columns)).alias("row")
    printed = add_fingerprint(documents.select("doc_id", "text", row)).drop("text").checkpoint()
    grouped = group_near_duplicates(printed, most).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = grouped.groupBy("root").agg(F.min("row").alias("row"))
    found = documents.select(F.struct(*documents.columns).alias("document"), row).join(kept.select("row"), "row", "left_semi")
    return found.dropDuplicates(["row"]).select("document.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of the corpus."""
    checkpoint_dir(spark)
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    grouped = group_near_duplicates(add_fingerprint(documents).select("doc_id", "fingerprint").checkpoint())
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"), "component_id")
