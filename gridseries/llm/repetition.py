"""Quality rules on repetition inside a document, found with a suffix array.

All suffixes of a text's words are sorted; the longest common prefix (LCP) of
neighbours shows what repeats. The suffixes that share a prefix form an LCP
interval, and each interval is a maximal repeated substring. A suffix lies
deepest in the interval of its longest common prefix with a neighbour, so the
union of the spans of all intervals is the union of those prefixes.

Suffixes are sorted by prefix doubling on numpy arrays, for a block of documents
at once: words of different documents count as different, so no repeat crosses
documents. The cost is near-linear in the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.llm.texts import blocks
from gridseries.sources.tables import read_table

BLOCK_WORDS = 400_000
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from there that also starts elsewhere.

    ``symbols`` are any integers. Classes of equal prefixes of 1, 2, 4, ...
    symbols are refined until every suffix stands alone; the classes then give
    the common prefix of neighbours in the suffix array, longest step first.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, dtype=np.int64)
    _, rank = np.unique(symbols, return_inverse=True)
    rank = (np.cumsum(np.bincount(rank)) - np.bincount(rank))[rank]  # a class is named by its first place in the order
    levels, step = [rank], 1
    active = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(active):
        after = np.where(active + step < n, rank[np.minimum(active + step, n - 1)], -1)
        order = np.lexsort((after, rank[active]))
        active, after = active[order], after[order]
        old = rank[active]
        place = np.arange(len(active))
        first = np.r_[True, old[1:] != old[:-1]]
        new = first | np.r_[True, after[1:] != after[:-1]]
        rank = rank.copy()
        rank[active] = old + np.maximum.accumulate(place * new) - np.maximum.accumulate(place * first)
        levels.append(rank)
        alone = new & np.r_[new[1:], True]
        active = active[~alone]
        step *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, dtype=np.int64)
    for power in reversed(range(len(levels))):
        classes = np.r_[levels[power], -1]
        a, b = classes[np.minimum(left + common, n)], classes[np.minimum(right + common, n)]
        common += (a == b) * (1 << power)
    longest = np.zeros(n, dtype=np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeated run of ``least`` symbols or more."""
    starts = np.flatnonzero(longest >= least)
    change = np.bincount(starts, minlength=len(longest) + 1) - np.bincount(starts + longest[starts], minlength=len(longest) + 1)
    return np.cumsum(change)[:-1] > 0


def measure(texts: pd.Series, window: int = 5) -> pd.DataFrame:
    """The measures of each text (null: empty), one row for each."""
    texts = texts.fillna("")
    words = [x.encode().split() for x in texts]
    sizes = [len(x) for x in words]
    rows = []
    for start, end in blocks(sizes, BLOCK_WORDS):
        size = np.array(sizes[start:end])
        owner = np.repeat(np.arange(end - start), size)
        hashes = np.fromiter((hash(w) for x in words[start:end] for w in x), np.int64, size.sum())
        of_document = owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        longest = repeat_lengths(hashes.view(np.uint64) + of_document)
        repeated = np.bincount(owner, covered(longest, window), end - start)
        most = np.zeros(end - start, dtype=np.int64)
        np.maximum.at(most, owner, longest)
        for text, *found in zip(texts.iloc[start:end], size, repeated, most, strict=True):
            lines = [x for x in text.split("\n") if x.strip(SPACE)]
            rows.append((found[0], len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)),
                         len(lines) - len(set(lines)), int(found[1]), found[2]))
    return pd.DataFrame(rows, columns=MEASURES)


def judge_repetition(documents: DataFrame, least_words: int = 10, most_covered: float = 20.0, most_longest: float = 10.0,
                     most_words: int = 50) -> DataFrame:
    """Add the measures of every whole ``text`` and two verdicts.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_covered`` percent of them in repeats of five words or more. ``kept``:
    not failed, and no single repeat is longer than ``most_longest`` percent of
    the text (or the five-word window), nor than ``most_words``: in a long text, a
    whole passage that stands twice covers little. A null text has no words and fails.
    Columns of these names are replaced.
    """
    @F.pandas_udf(", ".join(f"{x} long" for x in MEASURES))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(measure, batches)

    found = documents.withColumn("_found", measured.asNondeterministic()("text"))
    found = found.withColumns({x: F.col(f"_found.{x}") for x in MEASURES}).drop("_found")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_covered * F.col("n_words"))
    short = (F.col("longest_repeat") < 5) | (100 * F.col("longest_repeat") <= most_longest * F.col("n_words"))
    return found.withColumns({"base_failed": failed, "kept": ~failed & short & (F.col("longest_repeat") <= most_words)})


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document of the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_repetition(documents).drop("text")
