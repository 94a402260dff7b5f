"""The online mixer: what its scores may and may not depend on."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gridseries.llm import context_mixing


def made_up_texts(n, seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(300)]
    return [" ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=rng.randint(0, 400))) for _ in range(n)]


def test_scores_do_not_depend_on_partitions_and_come_near_word_frequencies(spark):
    rows = [(i, x, i % 5 == 1) for i, x in enumerate(made_up_texts(300))]
    df = spark.createDataFrame(rows, "doc_id int, text string, held_out boolean")
    one, many = ({x.doc_id: x for x in context_mixing.score_texts(df.repartition(n, "doc_id")).collect()} for n in (1, 6))
    assert [one[i].score for i in one] == pytest.approx([many[i].score for i in one], rel=1e-4)
    held_out = [x for i, x in one.items() if i % 5 == 1]
    assert sum(x.score for x in held_out) > 1.05 * sum(x.base_score for x in held_out)


def test_unseen_words_are_spelled_as_rare_ones_were(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices("etaoin", k=9)) for _ in range(60)), i % 5 == 1) for i in range(100)]
    found = context_mixing.score_texts(spark.createDataFrame(rows, "doc_id int, text string, held_out boolean"))
    assert all(x.bits_per_byte < 4 for x in found.where("held_out").collect())


def test_words_of_many_texts_are_split_as_those_of_one():
    texts = [" a\x0bB\x1c c\x0c\r\n É x ", "", None, "  ", "\x85\xa0y", "\x00 Z", "one"]
    tokens, sizes = context_mixing.split_tokens(pa.array(texts))
    assert tokens.to_pylist() == [x for text in texts for x in context_mixing.tokens_of(text)]
    assert sizes.tolist() == [len(context_mixing.tokens_of(x)) for x in texts]
