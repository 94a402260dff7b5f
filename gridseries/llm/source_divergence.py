"""How differently the sources of a language use its words.

Every source has a smoothed frequency for each term. Two sources are as far
apart as these frequencies differ, summed over all terms; the terms that a
source uses more than its language does show where the difference lies.

A frequency depends only on how often the source has the term (its count level).
So terms become rows of indicators, one column for each source and level, and
the product of these indicators with their transpose counts, for every pair of
sources, how many terms stand at each pair of levels. These joint tables are
then priced with the difference of the two frequencies. All of it is whole
numbers, in blocks of terms, and exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridseries.llm.texts import blocks
from gridseries.session import checkpoint_dir
from gridseries.sources.tables import read_table

UNIT = 1_000_000_000  # frequencies are counted in billionths
SMOOTHING = 5
HELD = 400_000  # counts a task holds before it passes them on
BLOCK = 4096  # terms of a block
SLICE = 64  # terms of one product
COLUMNS = 2048  # indicator columns of one product

#: ASCII bytes other than letters become spaces, capitals become small; the bytes of other characters stay.
TERM_BYTES = bytes(
    x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x > 127 else 32 for x in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term by ``lang`` and ``source``; some rows repeat a
    term with further counts. A term is a run of characters other than ASCII non-letters, A-Z in lower case."""
    schema = "lang string, source string, term binary, n long, docs long"

    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
        found = [(*group, term, n, docs[term]) for group, (terms, docs) in held.items() for term, n in terms.items()]
        types = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()
        columns = zip(*found, strict=True) if found else ([],) * len(types)
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)],
                                          ["lang", "source", "term", "n", "docs"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                terms, docs = held.setdefault((lang, source), (Counter(), Counter()))
                found = text.translate(TERM_BYTES).split()
                terms.update(found)
                docs.update(set(found))
            if sum(len(terms) for terms, _ in held.values()) > HELD:
                yield rows(held)
                held = {}
        yield rows(held)

    texts = documents.select("lang", "source", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(counted, schema).withColumn("term", F.col("term").cast("string"))


def frequencies(counts: np.ndarray, tokens: int, terms: int) -> np.ndarray:
    """Smoothed frequencies of counts, in billionths plus one; each distinct count is computed once, exactly."""
    levels, at = np.unique(counts, return_inverse=True)
    found = [1 + UNIT * (int(x) + SMOOTHING) // (tokens + SMOOTHING * terms) for x in levels]
    return np.array(found, np.int64)[at]


def divergences(counts: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Sum over all terms (rows) of the difference in price, for each pair of groups (columns).

    Terms with similar counts should be neighbours, so that few levels meet.
    """
    groups = counts.shape[1]
    total = np.zeros((groups, groups), np.int64)
    for start in range(0, len(counts), SLICE):
        part, price = counts[start:start + SLICE], prices[start:start + SLICE]
        levels = [np.unique(part[:, g], return_index=True, return_inverse=True) for g in range(groups)]
        sizes = [len(x[0]) for x in levels]
        tiles = []
        for first, end in blocks(sizes, COLUMNS):
            starts = np.cumsum([0, *sizes[first:end]])
            shown = np.zeros((len(part), starts[-1]), np.float32)
            for g in range(first, end):
                shown[np.arange(len(part)), starts[g - first] + levels[g][2]] = 1
            tiles.append((slice(first, end), starts[:-1], shown,
                          np.concatenate([price[levels[g][1], g] for g in range(first, end)])))
        for ours, starts, shown, price_of in tiles:
            for theirs, other_starts, other_shown, other_price in tiles:
                joint = (shown.T @ other_shown).astype(np.int64)
                joint *= np.abs(price_of[:, None] - other_price)
                total[ours, theirs] += np.add.reduceat(np.add.reduceat(joint, starts, axis=0), other_starts, axis=1)
    return total


def _block_report(top: int):
    def report(terms: pa.Table, groups: pa.Table) -> pa.Table:
        """Pair values of one block of terms, and the terms that can be among a source's first ``top``."""
        terms, sources = terms.sort_by([("total", "descending")]), groups["source"].combine_chunks()
        counts = np.zeros((len(terms), len(groups)), np.int64)
        if len(terms):
            lists = pa.concat_arrays(terms["counts"].chunks)
            flat = lists.flatten()
            at = np.repeat(np.arange(len(terms)), lists.value_lengths().to_numpy())
            counts[at, pc.index_in(flat.field("source"), value_set=sources).to_numpy()] = flat.field("n").to_numpy()
        lang, kept = groups["lang"][0], groups["kept"][0].as_py()
        prices, found = np.zeros_like(counts), []
        if len(terms):
            for g, tokens in enumerate(groups["tokens"].to_pylist()):
                prices[:, g] = frequencies(counts[:, g], tokens, kept)
            usual = frequencies(terms["total"].to_numpy(), groups["lang_tokens"][0].as_py(), kept)
            for g in range(len(groups)):
                above = np.where(counts[:, g] > 0, prices[:, g] - usual, 0)
                least = max(1, np.sort(above)[-min(top, len(above))])
                rows = np.flatnonzero(above >= least)
                found.append(("term", g, terms["term"].take(pa.array(rows)).combine_chunks(), above[rows]))
        between = divergences(counts, prices)
        for g in range(len(groups)):
            others = np.delete(np.arange(len(groups)), g)
            found.append(("pair", g, sources.take(pa.array(others)), between[g, others]))
        return pa.concat_tables(pa.table({
            "lang": pa.repeat(lang, len(items)), "source": pa.repeat(sources[g], len(items)),
            "part": pa.repeat(part, len(items)), "item": items.cast(pa.string()), "value": pa.array(values, pa.int64()),
        }) for part, g, items, values in found)

    return report


def audit_sources(documents: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """How far apart the sources of each language are, and the terms that set a source apart.

    ``documents`` has ``text``, ``lang`` and ``source``; null is read as the
    empty string in all three. A language's terms are those in at least
    ``least_documents`` of its documents. Part ``pair`` has every other source of
    the language as ``item``; its ``value`` sums the differences of both sources'
    term frequencies. Part ``term`` has the ``top`` terms whose frequency in the
    source is furthest above that in the language. ``rank`` counts from 1 within
    source and part: greatest value first, then by item.

    A language without such terms has pairs of value 0. A task holds a block of
    terms with the counts of the language's sources, whose number is the square
    root of that of the pairs returned. Repeated rows count as documents of their own.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(*[F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")])
    # Both aggregates use the one exchange by language and term.
    by_source = count_terms(texts).repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    terms = terms.where(F.col("docs") >= least_documents).drop("docs").checkpoint()

    languages = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_tokens"))
    tokens = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("tokens"))
    groups = texts.select("lang", "source").distinct().join(tokens, ["lang", "source"], "left").join(
        languages, "lang", "left").na.fill(0, ["kept", "lang_tokens", "tokens"])
    last = F.floor(F.col("kept") / BLOCK).cast("int")
    in_blocks = terms.join(languages.select("lang", "kept"), "lang").withColumn(
        "block", F.pmod(F.xxhash64("term"), last + 1).cast("int"))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0), last)))
    found = in_blocks.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(
        _block_report(top), "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of every language of the corpus."""
    return audit_sources(read_table(spark, folder, "documents"))
