"""Small helpers the text operators share.

A *word* is a run of characters other than ASCII white space (space and the
control characters tab to carriage return). Python's ``bytes.split()`` splits
on exactly that set, so JVM expressions and Python code agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text; a null id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def blocks(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes add up to about ``limit``; one larger item stands alone."""
    start, total, end = 0, 0, 0
    for size in sizes:
        if end > start and total + size > limit:
            yield start, end
            start, total = end, 0
        total += size
        end += 1
    if end > start:
        yield start, end
