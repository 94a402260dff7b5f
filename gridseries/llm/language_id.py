"""Language identification by known words, with character n-grams for the rest.

Each word votes with its log frequency in every language. A word the model has
not seen is judged by its longest known character n-grams, then by shorter
ones. The votes of a text add up; the softmax of the sums is the confidence.

The model is fitted on a bounded sample of labelled documents, so it can be sent
to every executor whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridseries.llm.texts import in_fold
from gridseries.sources.tables import read_table

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
SMOOTHING = 0.5
BLOCK = 50_000  # words looked up at once
HELD_OUT = (4, 2)  # folds, and the one held out


class LanguageModel:
    """Log frequencies of words and of character n-grams in each language.

    ``counts`` maps a language to its words and their frequencies. A word that a
    language has only once says little by itself and is judged by its n-grams. The votes of
    words are rows of one table, so that a text's votes add up in one step.
    Up to ``cached`` other tokens (unseen words, or words with marks around them)
    keep their rows for later texts.
    """

    def __init__(self, counts: dict[str, dict[str, int]], longest: int = 5, cached: int = 100_000):
        self.languages = sorted(x for x in counts if any(map(LETTERS.fullmatch, counts[x])))
        self.longest = longest
        if not self.languages:
            return
        grams: list[dict] = [defaultdict(lambda: [SMOOTHING] * len(self.languages)) for _ in range(longest)]
        words: dict = defaultdict(lambda: [SMOOTHING] * len(self.languages))
        for i, language in enumerate(self.languages):
            for word, n in counts[language].items():
                if n > 1:
                    words[word][i] += n
                for size, table in enumerate(grams, start=1):
                    for gram in self._grams(word, size):
                        table[gram][i] += n
        self.gram_rows = {gram: i for i, gram in enumerate(gram for table in grams for gram in table)}
        self.rows = {word: i for i, word in enumerate(words)}
        self.known = len(words)
        self.fixed = np.vstack([self._logs(table) for table in (words, *grams)])
        self.votes = np.vstack([self.fixed[:self.known], np.zeros((cached, len(self.languages)))])

    @staticmethod
    def _grams(word: str, size: int) -> list[str]:
        """Longer n-grams see the ends of the word as spaces."""
        marked = f" {word} " if size > 1 else word
        return [marked[i:i + size] for i in range(len(marked) - size + 1)]

    def _logs(self, table: dict[str, list[float]]) -> np.ndarray:
        counts = np.array(list(table.values())).reshape(-1, len(self.languages))
        return np.log(counts / counts.sum(axis=0))

    def _known_grams(self, word: str) -> list[int]:
        """Rows of the word's n-grams of the largest size of which any is known."""
        for size in range(self.longest, 0, -1):
            if found := [row for g in self._grams(word, size) if (row := self.gram_rows.get(g)) is not None]:
                return found
        return []

    def _add(self, tokens: set[str]) -> None:
        """Give new tokens the votes of their words; an unseen word has the mean votes of its known n-grams."""
        found, weights, owner = [], [], []
        for i, token in enumerate(tokens):
            for word in LETTERS.findall(token):
                row = self.rows.get(word, self.known)
                rows = [row] if row < self.known else [self.known + x for x in self._known_grams(word)]
                if not rows:  # letters that no learned language has: no vote
                    continue
                found += rows
                weights += [1 / len(rows)] * len(rows)
                owner += [i] * len(rows)
        sums = np.zeros((len(tokens), len(self.languages)))
        if found:
            np.add.at(sums, owner, self.fixed[found] * np.array(weights)[:, None])
        start = len(self.rows)
        self.votes[start:start + len(tokens)] = sums
        self.rows.update(zip(tokens, range(start, start + len(tokens)), strict=True))

    def _rows_of(self, tokens: list[str]) -> list[int]:
        rows = list(map(self.rows.get, tokens))
        if None in rows:
            new = set(tokens).difference(self.rows)
            if len(self.rows) + len(new) > len(self.votes):
                self.rows = dict(islice(self.rows.items(), self.known))
                new = set(tokens).difference(self.rows)
            self._add(new)
            rows = list(map(self.rows.__getitem__, tokens))
        return rows

    def identify(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability; ``und`` and 0 without a letter that a learned language has."""
        if not text or not self.languages or not LETTERS.search(text):
            return UNDETERMINED, 0.0
        found = text.lower().split()
        total = sum(self.votes[self._rows_of(found[i:i + BLOCK])].sum(axis=0) for i in range(0, len(found), BLOCK))
        if not total.any():  # every vote is a logarithm below zero
            return UNDETERMINED, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1.0 / np.exp(total - total[best]).sum())


def fit(labelled: DataFrame, sample: int = 1000) -> LanguageModel:
    """Fit a model on ``labelled`` documents (columns ``doc_id``, ``text``, ``lang``).

    ``sample``: about so many documents of each language are read, chosen by a
    hash, and all their words are learned. Rows with a null text or label teach
    nothing; without any labelled row the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    # One number for each language; texts are sampled where they are read.
    rates = {row.lang: sample / row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not rates:
        return LanguageModel({})
    rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.col("lang")]
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    counted = (
        labelled.where(chance < rate)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("lang", "word").count()
    )
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, word, n in sorted(zip(*(x.to_pylist() for x in counted.toArrow().columns), strict=True)):  # of the sample
        counts[lang][word] = n
    return LanguageModel(counts)


def identify_all(model: LanguageModel, texts: pa.Array) -> pa.Array:
    """What ``model`` says of each text; one text at a time is held as a string."""
    languages, scores = zip(*(model.identify(x.as_py()) for x in texts), strict=True) if len(texts) else ((), ())
    return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole ``text`` alone.

    Null texts and texts without a letter that a learned language has give
    ``und`` with score 0. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield identify_all(shared.value, texts)

    kept = [x for x in documents.columns if x not in ("lang_pred", "score")]
    found = documents.select(F.struct(*documents.columns).alias("row"), identified.asNondeterministic()("text").alias("found"))
    return found.select(*[F.col("row").getField(x).alias(x) for x in kept], F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(documents: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents in a learned language; those undetermined or below ``least`` confidence go."""
    found = identify_language(documents.select(F.struct(*documents.columns).alias("row"), "text"), model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("row.*")


def corpus_model(spark: SparkSession, folder: str) -> LanguageModel:
    """A model of the labelled documents outside the held-out fold."""
    documents = read_table(spark, folder, "documents")
    return fit(documents.where(~in_fold(F.col("doc_id"), *HELD_OUT)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with the fold that the model has not seen marked."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"), "text")
    return identify_language(documents, corpus_model(spark, folder)).select("doc_id", "held_out", "lang_pred", "score")
