"""Homomorphic fingerprints of a document's paragraphs.

Every paragraph is hashed to a wide vector of integers, and a document's
fingerprint is the sum of those vectors modulo powers of two. Sums do not depend
on order, and a paragraph is inserted or deleted by adding or subtracting its
vector, without the rest of the document.

The vector has two parts. ``EXACT`` lanes modulo 2**64 hold a hash of the whole
paragraph: two documents agree there only if they have the same paragraphs
equally often. ``SKETCH`` lanes modulo 2**16 count the paragraph's runs of three
words, each added to one lane with a sign, both given by its hash. The
differences of two sketches estimate how many runs the documents do not share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridseries.llm.texts import blocks

EXACT = 4
SKETCH = 256
RUN = 3
BLOCK_WORDS = 150_000
DIGITS = 16 * EXACT + 4 * SKETCH


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def paragraph_sums(texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """The exact and the sketch lanes of each text, given as its paragraphs."""
    exact = np.zeros((len(texts), EXACT), np.uint64)
    sketch = np.zeros((len(texts), SKETCH), np.uint16)
    words = [p.encode("utf-8", "surrogatepass").split() for text in texts for p in text]
    of_text = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    whole = np.fromiter((xxhash.xxh3_64_intdigest(p.encode("utf-8", "surrogatepass")) for text in texts for p in text), np.uint64, len(words))
    for lane in range(EXACT):
        np.add.at(exact[:, lane], of_text, _mixed(whole + np.uint64(lane)))
    # Runs start at every word; the last ones of a paragraph are shorter.
    size = np.array([len(x) for x in words], int)
    hashed = _hashes(words)
    of_word = np.repeat(np.arange(len(words)), size)
    runs, padded = hashed, np.r_[hashed, np.zeros(RUN, np.uint64)]
    ends = np.repeat(np.cumsum(size), size)
    for i in range(1, RUN):
        follows = np.arange(i, i + len(hashed))
        runs = _mixed(runs) + np.where(follows < ends, padded[i:i + len(hashed)], np.uint64(0))
    runs = _mixed(runs)
    lane = of_text[of_word] * SKETCH + (runs % np.uint64(SKETCH)).astype(int)
    sign = np.where(runs >> np.uint64(63), 1, -1)
    sums = np.bincount(lane, sign, len(texts) * SKETCH).astype(np.int64).reshape(sketch.shape)
    return exact, sums.astype(np.uint16)


def _hashes(words: Iterable[list[bytes]]) -> np.ndarray:
    known: dict[bytes, int] = {}
    get, digest = known.get, xxhash.xxh3_64_intdigest
    found = [get(w) or known.setdefault(w, digest(w)) for x in words for w in x]
    return np.array(found, np.uint64)


def fingerprint(texts: Iterable[str | None]) -> list[str]:
    """Fingerprints as hexadecimal text; the empty text and null have all lanes 0."""
    texts, found = list(texts), []
    for start, end in blocks((len(x or "") // 6 for x in texts), BLOCK_WORDS):
        exact, sketch = paragraph_sums([x.split("\n") if x else [] for x in texts[start:end]])
        found += [a.astype(">u8").tobytes().hex() + b.astype(">u2").tobytes().hex() for a, b in zip(exact, sketch, strict=True)]
    return found


def _lanes(prints: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [bytes.fromhex(x) for x in prints]
    exact = np.array([np.frombuffer(x, ">u8", EXACT) for x in raw], np.uint64).reshape(-1, EXACT)
    return exact, np.array([np.frombuffer(x, ">u2", SKETCH, 8 * EXACT) for x in raw], np.uint16).reshape(-1, SKETCH)


def combine(prints: Iterable[str], others: Iterable[str], sign: int = 1) -> list[str]:
    """Fingerprints after inserting (``sign`` 1) or deleting (-1) the paragraphs of the others."""
    (a, b), (c, d) = _lanes(prints), _lanes(others)
    exact, sketch = (a + c, b + d) if sign > 0 else (a - c, b - d)
    return [x.astype(">u8").tobytes().hex() + y.astype(">u2").tobytes().hex() for x, y in zip(exact, sketch, strict=True)]


def likeness(prints: Iterable[str], others: Iterable[str]) -> np.ndarray:
    """Estimated share of word runs that two documents have in common: 1 for equal fingerprints, 0 for nothing shared."""
    (a, b), (c, d) = _lanes(prints), _lanes(others)
    own, other, apart = (np.square(x.astype(np.int16).astype(float)).sum(axis=1) for x in (b, d, b - d))
    both = own + other
    shared = np.clip(1 - apart / np.where(both, both, 1), 0, 1)
    return np.where((a == c).all(axis=1) & (b == d).all(axis=1), 1.0, shared)


def fingerprint_column(text: Column) -> Column:
    """Fingerprint of every whole text of a column."""
    @F.pandas_udf("string")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(fingerprint(batch))

    return prints(text)


def compared_fingerprints(text: Column, *others: Column) -> Column:
    """Fingerprints of ``text`` and of the ``others`` beside it, and the likeness (0 to 1) of the first to each other one.

    A struct of ``prints`` (the first is that of ``text``) and ``likeness``, both
    arrays; null counts as the empty text. All columns go through one Python
    worker, which hashes texts that a batch holds several times once.
    """
    @F.pandas_udf("prints array<string>, likeness array<double>")
    def compared(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            texts = dict.fromkeys(x or "" for column in columns for x in column)
            known = dict(zip(texts, fingerprint(texts), strict=True))
            prints = [[known[x or ""] for x in column] for column in columns]
            alike = [likeness(prints[0], x) for x in prints[1:]]
            yield pd.DataFrame({"prints": list(zip(*prints, strict=True)), "likeness": list(np.transpose(alike))})

    return compared.asNondeterministic()(text, *others)
