"""Source divergence, license notices and hard negatives against plain Python on small odd tables."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridseries.llm import hard_negatives, license_scan, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda x: x[0].lower(), text)


# --- sources ---------------------------------------------------------------

def expected_audit(rows, least, top):
    """The audit by nested loops over all terms."""
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall(lower_ascii(text or ""))
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = {s: c for (x, s), c in counts.items() if x == lang}
        all_of = sum(own.values(), Counter())

        def price(count, total, kept=kept):
            return 1 + 10**9 * (count + 5) // (total + 5 * len(kept))

        prices = {s: {t: price(c[t], sum(c[k] for k in kept)) for t in kept} for s, c in own.items()}
        usual = {t: price(all_of[t], sum(all_of[k] for k in kept)) for t in kept}
        for source in own:
            pairs = [(sum(abs(prices[source][t] - prices[x][t]) for t in kept), x) for x in own if x != source]
            terms = [(prices[source][t] - usual[t], t) for t in kept if own[source][t] and prices[source][t] > usual[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(values, key=lambda x: (-x[0], x[1].encode()))[:most]
                found |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)}
    return found


def audit_rows():
    rng = random.Random(8)
    terms = [f"{x}{y}" for x in "abcdé" for y in "mnopß中"]
    weights = [1 / (i + 1) for i in range(len(terms))]
    rows = []
    for i in range(300):
        words = rng.choices(terms, weights, k=rng.randint(0, 40))
        rows.append((", ".join(words).title() if i % 5 else "|".join(words), ("en", "de", None)[i % 3], (None, "s1", "s2", "s3")[i % 4]))
    return [*rows, *rows[:20], (None, "en", "s1"), ("", "fr", "only"), ("rare words", "it", "s1"), ("rare", "it", None), ("1 2 !", None, "new")]


@pytest.mark.parametrize("least", [1, 12])
def test_source_audit_equals_nested_loops(spark, least, monkeypatch):
    rows = audit_rows()
    frame = spark.createDataFrame([(*x, 1, "x") for x in rows], "text string, lang string, source string, block long, term string")
    found = source_divergence.audit_sources(frame.repartition(5), least, top=7)
    assert {tuple(x) for x in found.select("lang", "source", "part", "item", "value", "rank").collect()} == expected_audit(rows, least, 7)
    assert source_divergence.audit_sources(frame.limit(0)).count() == 0


def test_joint_tables_price_every_pair_of_sources(monkeypatch):
    monkeypatch.setattr(source_divergence, "COLUMNS", 20)  # several tiles
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 9, (150, 6)) ** 3
    prices = np.column_stack([source_divergence.frequencies(counts[:, g], int(counts[:, g].sum()), 150) for g in range(6)])
    found = source_divergence.divergences(counts, prices)
    assert all(found[a, b] == np.abs(prices[:, a] - prices[:, b]).sum() for a, b in permutations(range(6), 2))


def test_frequencies_of_huge_counts_are_exact():
    count = 50_000_000_000
    assert source_divergence.frequencies(np.array([count]), 3 * count, 10).tolist() == [1 + 10**9 * (count + 5) // (3 * count + 50)]


# --- licenses --------------------------------------------------------------

def expected_labels(words, least):
    """Every block of every notice, compared as sets."""
    found = {}
    for label, notice in license_scan.NOTICES:
        own = WORD.findall(lower_ascii(notice))
        for start in range(0, max(len(words), 1), len(own)):
            part = len(set(own) & set(words[start:start + 2 * len(own)])) / len(set(own))
            if 100 * part >= least - 1e-9:
                found[label] = max(part, found.get(label, 0))
    return found


def license_texts():
    rng = random.Random(3)
    notices = [x for _, x in license_scan.NOTICES]
    texts = [None, "", " \n ", "MIT", "mit license", "MIT-License; the Apache\nLICENSE mit license mit license", "the general public\tlicense é",
             "admit license", "word " * 60_000 + "Released under the MIT License.", "中文 mit license"]
    for i in range(150):
        words = rng.choice(notices).split()
        for _ in range(rng.randint(0, len(words) // 3)):  # some words go or change
            words[rng.randrange(len(words))] = rng.choice(["", "other", "license", "the"])
        around = [rng.choice("this of software license the is under and".split()) for _ in range(rng.randint(0, 60))]
        cut = rng.randint(0, len(around))
        texts.append(" ".join(around[:cut] + words + around[cut:]))
    return texts


@pytest.mark.parametrize("least", [60, 80, 100])
def test_license_blocks_equal_the_comparison_of_all_blocks(spark, least):
    texts = license_texts()
    frame = spark.createDataFrame(list(enumerate([*texts, texts[20]])), "doc_id long, text string").withColumn("license", F.lit(1))
    found = {x.doc_id: x.license for x in license_scan.scan_licenses(frame.repartition(3), least=least).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(lower_ascii(text or ""))
        hits = [(k, label) for phrase, label in license_scan.PHRASES.items() for k in range(len(words))
                if words[k:k + len(phrase.split())] == phrase.split()]
        places, blocks = [k for k, _ in hits], expected_labels(words, least)
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(hits), min(places, default=None), max(places, default=None))
        assert row.base_labels == sorted({x for _, x in hits})
        assert row.labels == sorted({x for _, x in hits} | blocks.keys())
        assert row.score == pytest.approx(1 if hits else max(blocks.values(), default=0))
    assert license_scan.scan_licenses(frame.limit(0)).count() == 0


# --- hard negatives --------------------------------------------------------

def expected_negatives(rows, every, positives=5, negatives=3):
    vectors = {}
    for i, label, vector in rows:
        if None in (i, label, vector) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        row = label, vector
        vectors[i] = min(vectors.get(i, row), row)
    whole = {i: [int(np.floor(256 * np.float64(np.float32(x)))) for x in v] for i, (_, v) in vectors.items()}
    found = set()
    for a in (i for i in vectors if i % every == 0):
        scores = sorted(((sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in vectors if i != a), key=lambda x: (-x[0], x[1]))
        same = [x for x in scores if vectors[x[1]][0] == vectors[a][0]][:positives]
        for goal, positive in same:
            fits = [x for x in scores if vectors[x[1]][0] != vectors[a][0] and 50 * goal <= 100 * x[0] <= 95 * goal][:negatives]
            found |= {(a, positive, r, i, goal, score) for r, (score, i) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("size", [1.0, 3e5])  # packed into doubles, and into wider integers
def test_hard_negatives_equal_nested_loops(spark, size, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 40)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    rng = np.random.default_rng(5)
    middle = rng.normal(size=(4, 6)) + 1
    rows = [(i, int(i % 4), [float(np.float32(size * x)) for x in np.round(middle[i // 3 % 4] + rng.normal(size=6) / 2, 1)]) for i in range(150)]
    rows += [rows[9], (10, 0, rows[3][2]), (None, 1, rows[0][2]), (155, None, rows[0][2]), (160, 1, None), (165, 1, []), (170, 2, [1.0, 2.0]),
             (175, 1, [None] * 6), (180, 1, [float("nan")] * 6), (185, 1, [float("inf")] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumns({"id": F.lit("x"), "rank": F.lit(2)})
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()
    names = "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    expected = expected_negatives(rows, 5)
    assert len(found) == len(expected) > 100
    assert {tuple(x[n] for n in names) for x in found} == expected
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") % 5 == 0).count() == 0


@pytest.mark.parametrize("largest", [1, 300, 10**6, 10**8])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = (rng.integers(-largest, largest + 1, (n, 33)) for n in (7, 10))
    assert (hard_negatives.packed_products(a.astype(float), b.astype(float)) == a @ b.T).all()
