"""Language-model scores by online logistic context mixing.

A text is spelled as its words in lower case and a mark at the end: frequent
words are symbols of their own, others are spelled by their bytes. ``bit_mixing``
predicts each binary decision of that spelling. Training takes two passes over all
training texts: the first counts outcomes in every context, the second fits the
mixer's weights. Both are sums, so they do not depend on how Spark deals the texts.

Smoothed word frequencies give a second score. Texts look up the most frequent
words in a bounded table on every executor and find all others by a join. No
frequent word is a join key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.llm.bit_mixing import CHUNK, COUNTERS, END, PRACTICE, MixingModel, PrefixCode, count_decisions, packed
from gridseries.llm.texts import in_fold
from gridseries.session import checkpoint_dir
from gridseries.sources.tables import read_table

HELD_OUT = (5, 1)  # folds, and the one held out
FREQUENT = 200_000
LEAST_SEEN = 3  # of a word that is a symbol; rarer ones teach how unseen words are spelled
COUNTED, SPELLED = 16 << 20, 8 << 20  # bytes of texts whose words are counted or looked up at once


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end of the text as an empty word."""
    return [*(text or "").encode().lower().split(), b""]


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts, one text after the other, and how many each has; as ``tokens_of`` gives them for one text."""
    # With a space behind it, every text ends in one empty word. White space at its start gives another one.
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts).fill_null(""), *[pa.scalar(x, texts.type) for x in ("", " ")])
    lists = pc.ascii_split_whitespace(padded)
    sizes = pc.list_value_length(lists).to_numpy()
    tokens = lists.flatten()
    kept = pc.binary_length(tokens).to_numpy() > 0
    last = np.cumsum(sizes) - 1
    kept[last] = True
    sizes = sizes - ~kept[last + 1 - sizes]
    return tokens.filter(pa.array(kept)).cast(pa.binary()), sizes


def portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``text`` at most, or one row."""
    for batch in batches:
        rows = max(1, int(size * batch.num_rows / (batch["text"].nbytes + 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def spelled(batches: Iterator[pa.RecordBatch], code: PrefixCode) -> Iterator[np.ndarray]:
    """The symbols of each ``text``."""
    for batch in portions(batches, SPELLED):
        tokens, sizes = split_tokens(batch["text"])
        yield from code.spell(tokens, sizes, code.numbers(tokens))


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (binary), ``seen`` (in training documents) and ``used`` (in all), from ``text`` and ``held_out``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, COUNTED):
            tokens, sizes = split_tokens(batch["text"])
            found = tokens.dictionary_encode()
            numbers, words = found.indices.to_numpy(), found.dictionary
            training = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool), sizes)
            seen, used = (np.bincount(x, minlength=len(words)) for x in (numbers[training], numbers))
            yield pa.RecordBatch.from_arrays([words, pa.array(seen), pa.array(used)], ["word", "seen", "used"])
            del tokens, found, numbers, words, training
        pa.default_memory_pool().release_unused()  # Python workers go on to the next job

    counted = documents.select("text", "held_out").mapInArrow(count, "word binary, seen long, used long")
    return counted.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("used").alias("used"))


def least_use(vocabulary: DataFrame, most: int) -> float:
    """So often is a word ``used`` that at most ``most`` words are used as often; found from counts of words by their size of ``used``."""
    size = F.floor(F.log2("used") * 8)
    total = 0
    least = float("inf")
    for row in vocabulary.groupBy(size.alias("size")).agg(F.count("*").alias("n"), F.min("used").alias("least")).orderBy(F.desc("size")).collect():
        total += row.n
        if total > most:
            break
        least = row.least
    return least


def byte_counts(words: DataFrame) -> np.ndarray:
    """How often each byte value, the space after a word and the end mark have to be spelled for ``words``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256)
        for batch in batches:
            words, seen = batch["word"].to_pylist(), batch["seen"].to_numpy()
            total += np.bincount(np.frombuffer(b"".join(words), np.uint8), np.repeat(seen, [len(x) for x in words]), 256)
            ends = sum(seen[i] for i, x in enumerate(words) if not x)
            total[END[0]] += ends
            total[ord(" ")] += seen.sum() - ends
        yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int32()), pa.array(total)], ["place", "total"])

    return summed(words.select("word", "seen").mapInArrow(count, "place int, total double"), 256)


def summed(parts: DataFrame, size: int) -> np.ndarray:
    """An array of fixed size from the sums of ``total`` at each ``place``."""
    found = np.zeros(size)
    for row in parts.groupBy("place").agg(F.sum("total").alias("total")).collect():
        found[row.place] = row.total
    return found


def count_contexts(texts: DataFrame, code: Broadcast[PrefixCode]) -> np.ndarray:
    """The packed counts of all contexts in ``text``. What reaches the driver has a fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((COUNTERS, 2), np.int32)
        count_decisions(counters, spelled(batches, code.value), code.value)
        chunks = counters.reshape(-1, 2 * CHUNK)
        for i in np.flatnonzero(chunks.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([chunks[i].tobytes()])], ["chunk", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(2 * CHUNK, np.int64)
        for x in table["counts"]:
            total += np.frombuffer(x.as_buffer(), np.int32)
        return pa.table({"chunk": table["chunk"][:1], "counts": [packed(total.reshape(-1, 2)).tobytes()]})

    counts = np.zeros((COUNTERS // CHUNK, CHUNK), np.uint32)
    counted = texts.mapInArrow(count, "chunk int, counts binary").groupBy("chunk").applyInArrow(add, "chunk int, counts binary")
    for batch in counted.toArrow().to_batches():
        for chunk, found in zip(batch["chunk"].to_pylist(), batch["counts"], strict=True):
            counts[chunk] = np.frombuffer(found.as_buffer(), np.uint32)
    return counts.ravel()


def counted_words(tokens: pa.Array, sizes: np.ndarray, chosen: np.ndarray) -> pa.Array:
    """For each text, its distinct ``chosen`` tokens, each as ``word`` and how often it occurs, ``n``."""
    found = tokens.filter(pa.array(chosen)).dictionary_encode()
    owners = np.repeat(np.arange(len(sizes)), sizes)[chosen]
    keys, n = np.unique(owners * len(found.dictionary) + found.indices.to_numpy(), return_counts=True)
    owners, words = np.divmod(keys, max(len(found.dictionary), 1))
    items = pa.StructArray.from_arrays([found.dictionary.take(pa.array(words)), pa.array(n)], ["word", "n"])
    return pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(len(sizes) + 1)).astype(np.int32), items)


def score_texts(documents: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Score every whole ``text`` (null: empty) by a model of the rows that are not ``held_out``.

    Returns the other columns of ``documents`` with ``n_tokens`` (words and the
    end), ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word frequencies alone), ``score`` (log10 probability by
    the mixed contexts) and ``bits_per_byte`` (the same for each byte of the spelling and the end);
    columns of these names are replaced.
    Without training rows every estimate is near even odds for each bit.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    vocabulary = count_words(documents).checkpoint()
    total, distinct = vocabulary.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()
    least = least_use(vocabulary, frequent)
    # Words that are symbols come first; the end of a text has a mark of its own.
    top = sorted(zip(*vocabulary.where(F.col("used") >= least).select("word", "seen").toArrow().to_pydict().values(), strict=True),
                 key=lambda x: (not x[0], -x[1], x[0]))
    seen = np.array([n for _, n in top], np.int64)
    enough = max(least, LEAST_SEEN)
    whole = sum(n >= enough for word, n in top if word)
    by_bytes = byte_counts(vocabulary.where((F.col("seen") < enough) | (F.col("word") == F.lit(b""))))
    code = spark.sparkContext.broadcast(PrefixCode(by_bytes, {word: i for i, (word, _) in enumerate(top)}, seen[:whole]))
    training = documents.where(~F.col("held_out")).select("text")
    contexts = spark.sparkContext.broadcast(count_contexts(training, code))

    def practise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = MixingModel(contexts.value, code.value).practise(spelled(batches, code.value))
        yield pa.RecordBatch.from_arrays([pa.array(range(PRACTICE), pa.int32()), pa.array(found)], ["place", "total"])

    practice = summed(training.mapInArrow(practise, "place int, total double"), PRACTICE)
    rest = np.log10(total + 0.5 * (distinct + 1))
    # Of each frequent word: seen at all, log10 of its smoothed frequency. The last column is for all others.
    values = np.pad(np.stack([seen > 0, np.log10(seen + 0.5) - rest]), ((0, 0), (0, 1)))
    rows = documents.select(F.struct(*[x for x in documents.columns if x != "text"]).alias("row"), "text")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MixingModel(contexts.value, code.value, practice)
        for batch in portions(batches, SPELLED):
            tokens, sizes = split_tokens(batch["text"])
            numbers = code.value.numbers(tokens)
            start = np.cumsum(sizes) - sizes
            columns = np.add.reduceat(values.take(numbers, axis=1), start, axis=1)
            size = np.add.reduceat(pc.binary_length(tokens).to_numpy(), start) + np.maximum(sizes - 1, 1)
            score = model.score(code.value.spell(tokens, sizes, numbers))
            bits = -score * np.log2(10) / size
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(sizes.astype(np.int64)), *map(pa.array, (*columns, score, bits)), counted_words(tokens, sizes, numbers == len(seen))],
                ["row", "n_tokens", "_known", "_base", "score", "bits_per_byte", "_rare"])

    added = "n_tokens long, _known double, _base double, score double, bits_per_byte double, _rare array<struct<word:binary,n:long>>"
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(added)])
    # Rows get numbers that stay, since they are joined by them.
    looked_up = rows.mapInArrow(look_up, schema).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    base = F.log10(F.col("seen") + 0.5) - F.lit(float(rest))
    joined = looked_up.select("_row", F.inline("_rare")).join(vocabulary, "word").groupBy("_row").agg(
        F.sum(F.when(F.col("seen") > 0, F.col("n")).otherwise(0)).alias("_more_known"),
        F.sum(F.col("n") * base).alias("_more_base"))
    both = lambda name: F.col(f"_{name}") + F.coalesce(f"_more_{name}", F.lit(0))
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    return looked_up.drop("_rare").join(joined, "_row", "left").select(
        *[F.col("row").getField(x).alias(x) for x in rows.schema["row"].dataType.names if x not in new], "n_tokens", both("known").cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), "score", "bits_per_byte")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document of the corpus; one fold is held out from training."""
    documents = read_table(spark, folder, "documents")
    return score_texts(documents.select("doc_id", "text", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out")))
