"""Best-fit packing of tokenized documents into training sequences of one length.

Lengths are whole numbers up to the capacity, so the packing needs only how
often each length occurs. That histogram has at most ``capacity`` rows and is
packed on its own: first the large pieces, above a third of the capacity, of
which two at most share a sequence, are matched, each with the largest partner
that fits; then the others, in falling order, go where they leave the least
room. The result is a short list of slots (so many pieces of this length, at
this offset, in these sequences). Each piece then finds its slot by its rank
among the pieces of its length, a running number that Spark computes in
buckets, so that a length which most pieces share is no single task.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.llm.tokens import encoder, vocabulary_file
from gridseries.session import checkpoint_dir
from gridseries.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
BUCKETS = 1024
RANK_BITS = 42  # of the pieces of one length
PIECE = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode every ``text`` (null: empty), add ``end_id``, and cut what is longer than ``capacity``.

    Pieces have ``capacity`` ids but for the first, which takes what is left
    over. ``ids`` are little-endian unsigned 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py()) + end_id.to_bytes(4, "little")
                n = len(ids) // 4
                starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                if rows else [pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(cut, PIECE)


class Slots:
    """Where the pieces of each length go, built by filling groups of equal sequences."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self.taken: dict[int, int] = defaultdict(int)
        self.rows: list[tuple[int, int, int, int, int]] = []  # length, first rank, sequence, offset, pieces in each sequence
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: groups of (first sequence, how many)
        self.rooms: list[int] = []

    def put(self, length: int, each: int, sequence: int, count: int, room: int) -> int:
        """Put ``each`` pieces into each of ``count`` sequences with ``room`` left; returns what room remains."""
        self.rows.append((length, self.taken[length], sequence, self.capacity - room, each))
        self.taken[length] += each * count
        return room - each * length

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def keep(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            if not self.open[room]:
                insort(self.rooms, room)
            self.open[room].append((sequence, count))

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` small pieces of one length, always where the least room remains."""
        while count:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                fresh = -(-count // (self.capacity // length))
                self.keep(self.capacity, self.new(fresh), fresh)
                continue
            room = self.rooms[at]
            sequence, group = self.open[room].pop()
            if not self.open[room]:
                self.rooms.pop(at)
            each = min(room // length, count)
            full = min(group, count // each)
            self.keep(room, sequence + full, group - full)
            self.keep(self.put(length, each, sequence, full, room), sequence, full)
            count -= each * full


def fill_slots(histogram: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Pack a histogram of lengths; returns the slots (sorted by length and rank) and the number of sequences."""
    slots, left = Slots(capacity), dict(histogram)
    large = sorted(x for x in left if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            fits = [x for x in large[:bisect_left(large, capacity - length + 1)] if left[x] > (x == length)]
            partner = fits[-1] if fits else 0
            count = left[length] // 2 if partner == length else min(left[length], left.get(partner, left[length]))
            first = slots.new(count)
            room = slots.put(length, 1, first, count, capacity)
            left[length] -= count
            if partner:
                room = slots.put(partner, 1, first, count, room)
                left[partner] -= count
            slots.keep(room, first, count)
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        slots.best_fit(length, left[length])
    return np.array(sorted(slots.rows), dtype=np.int64).reshape(-1, 5), slots.sequences


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row a ``sequence_id`` and an ``offset`` by its ``length`` (1 to ``capacity``).

    Sequences have no gaps and numbers from 0. ``pieces`` is read twice, so it
    should be a table or a checkpoint. Equal rows are separate pieces.
    """
    histogram = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    slots, _ = fill_slots(histogram, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(slots)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        table = shared.value
        # By length, then by rank: both in one whole number.
        keys, wanted = ((a << RANK_BITS) + b for a, b in (table[:, :2].T, (lengths.to_numpy(), ranks.to_numpy())))
        length, first, sequence, offset, each = table[np.searchsorted(keys, wanted, side="right") - 1].T
        rank = ranks.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + rank // each, "offset": offset + rank % each * length})

    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*pieces.columns), F.lit(BUCKETS)))
    counts = dealt.groupBy("length", "_bucket").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("count")
    own = F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(*pieces.columns)) - 1
    ranked = dealt.join(counts.select("length", "_bucket", before.alias("_before")), ["length", "_bucket"])
    placed = ranked.withColumn("_rank", F.col("_before") + own).withColumn("_slot", place("length", "_rank"))
    return placed.select(*pieces.columns, "_slot.sequence_id", "_slot.offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences: ``sequence_id``, ``ids`` (of all pieces in order) and ``doc_ids``.

    A sequence has ``capacity`` pieces at most, which bounds what is gathered.
    """
    order = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(order.alias("_pieces")).select(
        "sequence_id",
        F.aggregate("_pieces", F.lit(b""), lambda all_ids, x: F.concat(all_ids, x["ids"])).alias("ids"),
        F.col("_pieces.doc_id").alias("doc_ids"))


def packing_index(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document stands: its training sequence and offset there.

    Ids are not kept but for their CRC-32; a piece is found again by ``start``
    and ``length`` in its document.
    """
    checkpoint_dir(documents.sparkSession)
    pieces = token_pieces(documents, tokenizer, capacity)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint(), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The packing index of the corpus."""
    return packing_index(read_table(spark, folder, "documents"), vocabulary_file("byte_bpe_50k.json"))
