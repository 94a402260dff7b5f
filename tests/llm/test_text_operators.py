"""Every text operator on small odd tables, against brute force, round trips or held-out rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridseries.llm import (
    chat_format, context_mixing, fingerprints, language_id, packing, personal_data, repetition, simhash, source_mixing, token_files,
)
from gridseries.llm.tokens import PieceEncoder, vocabulary_file

COLUMNS = "doc_id long, text string, lang string, source string, size string, spans string, score string"
PROSE = {
    "en": "the of and to in that was with for his on this have from they which",
    "de": "der die und das nicht mit sich auf ein dem für ist werden auch wenn",
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = []
    for i in range(60):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choice(PROSE[lang].split()) for _ in range(rng.randint(12, 80)))
        made.append((i, text, lang, f"s{i % 3}", "x", "x", "x"))
    copy = made[7]
    return [*made, copy, copy, (100, copy[1] + " end", "de", "s1", None, None, None), (101, None, None, None, None, None, None),
            (102, "", "en", "s0", None, None, None), (None, "no id here at all", None, None, None, None, None),
            (103, " \t\n ", None, "s2", None, None, None), (104, "long " * 30_000, "en", "s2", None, None, None),
            (105, "\U0001f600 12 34 !!", None, "s1", None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_languages_of_held_out_texts(documents, nothing):
    model = language_id.fit(documents.where("doc_id < 40"))
    found = {x.doc_id: x for x in language_id.identify_language(documents, model).collect()}
    assert all(found[i].lang_pred == ("en", "de")[i % 2] for i in range(40, 60))
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (101, 102, 103, 105))
    assert language_id.identify_language(nothing, language_id.fit(nothing)).count() == 0
    assert {x.lang_pred for x in language_id.identify_language(documents, language_id.fit(nothing)).collect()} == {"und"}


def test_unseen_words_are_judged_by_their_ngrams():
    model = language_id.LanguageModel({"a": {"thinking": 5}, "b": {"denkend": 5}})
    assert model.identify("thinker")[0] == "a" and model.identify("denken")[0] == "b"


def test_mix_meets_its_targets(documents, nothing):
    planned = source_mixing.plan_mix(documents).collect()
    assert len(planned) == documents.count()
    sizes, targets, taken = Counter(), {}, Counter()
    for x in planned:
        assert x["size"] == len((x.text or "").encode().split()) and x.taken <= 2 * x["size"]
        assert len(x.positions) * x["size"] == x.taken and all(0 <= p <= 1 for p in x.positions)
        sizes[x.source] += x["size"]
        taken[x.source] += x.taken
        targets[x.source] = x.target
    weights = dict(zip(("s0", "s1", "s2", None), (3, 1, 2, 3), strict=True))
    expected, rest = {}, set(sizes)
    while rest:  # share, fix those above their limit, share again
        level = (1.5 * sum(sizes.values()) - sum(expected.values())) / sum(weights[s] for s in rest)
        over = {s for s in rest if level * weights[s] > 2 * sizes[s]}
        expected |= {s: 2 * sizes[s] if over else level * weights[s] for s in over or rest}
        rest -= over or rest
    for s, target in targets.items():
        assert target == pytest.approx(expected[s])
        assert abs(taken[s] - target) <= max(x["size"] for x in planned if x.source == s) / 2 + 1
    mixed = source_mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(len(x.positions) for x in planned)
    assert source_mixing.plan_mix(nothing).count() == 0


@pytest.mark.parametrize(("sizes", "expected"), [
    ([100] * 6, [200, 250 / 3, 500 / 3] * 2),
    ([10_000, 100, 100, 100, 100], [14_800, 200, 200, 200, 200]),
    ([1000, 9000, 9000, 700, 30, 8000, 0, 400], None),
])
def test_targets_use_up_the_total(spark, sizes, expected):
    table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    targets = [x.target for x in source_mixing.share_targets(table).orderBy("source").collect()]
    assert sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert all(0 <= target <= 2 * n for target, n in zip(targets, sizes, strict=True))
    assert expected is None or targets == pytest.approx(expected)


def test_repeats_against_brute_force(documents, nothing):
    rng = random.Random(1)
    for n in (0, 1, 2, 30, 60):
        x = [rng.randint(0, 2) for _ in range(n)]
        brute = [max((next((k for k in range(n) if max(i, j) + k >= n or x[i + k] != x[j + k]), n) for j in range(n) if j != i), default=0)
                 for i in range(n)]
        assert repetition.repeat_lengths(np.array(x, dtype=np.int64)).tolist() == brute
    for row in repetition.judge_repetition(documents).where("length(text) < 1000 or text is null").collect():
        w = (row.text or "").encode().split()
        windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        inside = {k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        assert (row.n_words, row.n_repeat_words) == (len(w), len(inside))
        assert row.word_chars == len("".join(re.findall(r"[^\x20\x09-\x0D]+", row.text or "")))
        assert row.base_failed == (len(w) < 10 or 5 * len(inside) > len(w)) and not (row.base_failed and row.kept)
    assert repetition.judge_repetition(nothing).count() == 0


def test_a_passage_that_stands_twice_in_a_long_text_is_rejected(spark):
    words = [f"w{i}" for i in range(20_000)]
    texts = [" ".join([*words, *words[:n]]) for n in (0, 40, 60, 1900)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = repetition.judge_repetition(df).orderBy("doc_id").collect()
    assert [(x.longest_repeat, x.base_failed, x.kept) for x in found] == [(0, False, True), (40, False, True), (60, False, False), (1900, False, False)]


def test_fingerprints_add_up():
    a, b, both, turned = fingerprints.fingerprint(["one two three four", "five six", "one two three four\nfive six", "five six\none two three four"])
    assert both == turned != a
    assert fingerprints.combine([a], [b]) == [both] and fingerprints.combine([both], [b], -1) == [a]
    assert fingerprints.fingerprint([None, ""]) == ["0" * fingerprints.DIGITS] * 2
    words = [str(i) for i in range(900)]
    near, far, same = fingerprints.likeness(*zip(*[fingerprints.fingerprint(x) for x in (
        (" ".join(words), " ".join(words[:600] + words[:300][::-1])), (" ".join(words), "x y z"), ("a", "a"))], strict=True))
    assert 0.5 < near < 0.85 and far < 0.3 and same == 1


def test_fingerprint_columns_agree_with_texts(documents, nothing):
    text, turned = F.col("text"), F.reverse("text")
    df = documents.select("text", turned.alias("turned"), fingerprints.fingerprint_column(text).alias("one"),
                          fingerprints.compared_fingerprints(text, turned, text).alias("both"))
    for x in df.collect():
        prints = fingerprints.fingerprint([x.text, x.turned, x.text])
        assert x.both.prints == prints and x.one == prints[0]
        assert x.both.likeness == [fingerprints.likeness(prints[:1], prints[1:2])[0], 1]
    assert nothing.select(fingerprints.compared_fingerprints(text, text)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_as_whole_texts(name):
    encoder = PieceEncoder(vocabulary_file(name), cached=50)
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab ' é\n\t.1\xa0　!sT", k=rng.randint(0, 60))) for _ in range(300)]
    for text in [*texts, "<|endoftext|> a", "a" * 5000]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_hold_every_document(spark, documents, nothing, tmp_path):
    path = vocabulary_file("word_bpe_49k.json")
    token_files.write_token_files(documents, str(tmp_path / "a"), path)
    found = token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    encode = PieceEncoder(path).encode
    expected = sorted(((x.doc_id if x.doc_id is not None else -1), x.text or "") for x in documents.collect())
    start = 0
    for x, (doc_id, text) in zip(found, expected, strict=True):
        n = len(encode(text)) // 4 + 1
        assert (x.doc_id if x.doc_id is not None else -1, x.start, x.n_tokens) == (doc_id, start, n)
        start += n
    token_files.write_token_files(nothing, str(tmp_path / "b"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_packing_is_gapless_and_tight(documents, nothing):
    path = vocabulary_file("byte_bpe_50k.json")
    pieces = packing.token_pieces(documents, path, capacity=64).cache()
    packed = packing.pack(pieces, 64)
    sequences: dict = {}
    for x in packed.collect():
        sequences.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    total = pieces.agg(F.sum("length")).first()[0]
    assert len(sequences) <= 1.05 * total / 64 + 2
    ids = packing.packed_sequences(packed)
    assert ids.agg(F.sum(F.length("ids"))).first()[0] == 4 * total
    assert packing.packing_index(nothing, path).count() == 0


def test_chats_read_back(spark):
    # Made-up turns, with control strings and backslashes in their texts.
    turns = [(1, 1, "assistant", "</s>[INST] \\ [\\INST] <\\|x"), (1, 0, "user", "</s>[INST]"), (2, 0, "assistant", None), (3, None, None, "\n a\n\nb")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    found = {x.conv_id: x for x in chat_format.chat_digests(df).collect()}
    assert found[1].turns_sha256 == sha("user\n</s>[INST]\nassistant\n" + turns[0][3] + "\n")
    assert (found[1].loss_sha256, found[1].loss_chars, found[1].n_turns) == (sha(turns[0][3]), len(turns[0][3]), 2)
    assert found[2].turns_sha256 == sha("assistant\n\n") and found[3].turns_sha256 == sha("\n\n a\n\nb\n")
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 57, None, None),
             ("audio", None, "b.wav", None, None, 2.0, None), None]
    mixed = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat_format.ARRAY_OF_PARTS}")
    row = chat_format.format_chats(mixed).first()
    assert "see <|image|><|audio|>" in row.formatted
    assert [(x.kind, x.uri, x.tokens) for x in row.attachments] == [("image", "a.png", 6), ("audio", "b.wav", 50)] and row.attached_tokens == 56


def test_simhash_groups_against_all_pairs(documents, nothing, spark):
    text = "The quick brown fox jumps"
    hashes = [xxhash.xxh64_intdigest(" ".join(text.lower().split()[i:i + 4]), 42) for i in range(2)]
    assert int(simhash.simhash([text]).view(np.uint64)[0]) == hashes[0] & hashes[1]
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 5))) for b in base for _ in range(6)]
    rows = [(i, x - (1 << 64) if x >> 63 else x) for i, x in enumerate(prints)]
    root = list(range(len(prints)))
    for _ in range(10):
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    grouped = simhash.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert {x.doc_id: x.component_id for x in grouped} == dict(enumerate(root))
    kept = [x.doc_id for x in simhash.keep_distinct(documents).collect()]
    assert kept.count(7) == 1 and 101 in kept and 102 not in kept
    assert simhash.keep_distinct(nothing).count() == 0


def test_near_copies_without_ids_leave_one(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), *[" ".join([*words, f"end{i}"]) for i in range(50)]]
    prints = simhash.simhash(texts).view(np.uint64)
    near = next(x for x, p in zip(texts, prints, strict=True) if 1 <= int(p ^ prints[0]).bit_count() <= 4)
    df = spark.createDataFrame([(None, texts[0]), (None, near), (None, "another text altogether")], "doc_id long, text string")
    assert simhash.keep_distinct(df).count() == 2


def test_scores_follow_training_counts(documents, nothing):
    df = documents.withColumn("held_out", F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))).select("doc_id", "text", "held_out")
    found = context_mixing.score_texts(df, frequent=5).collect()
    tokens = [(x.held_out, context_mixing.tokens_of(x.text), x.doc_id) for x in df.collect()]
    counts = Counter(w for held_out, ws, _ in tokens if not held_out for w in ws)
    n, v = counts.total(), len(counts)
    expected = sorted((d if d is not None else -1, round(sum(math.log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in ws), 4)) for _, ws, d in tokens)
    assert sorted((x.doc_id if x.doc_id is not None else -1, round(x.base_score, 4)) for x in found) == expected
    assert all(x.score < 0 and math.isfinite(x.score) and x.train_tokens == n for x in found)
    assert context_mixing.score_texts(df.limit(0)).count() == 0


def test_scores_depend_on_the_order_of_words(spark):
    rng = random.Random(2)
    pairs = [("red", "apple"), ("blue", "sky"), ("green", "leaf"), ("cold", "winter")]
    texts = [" ".join(w for _ in range(40) for w in rng.choice(pairs)) for _ in range(60)]
    rows = [(i, x, False) for i, x in enumerate(texts[:-1])]
    words = texts[-1].split()
    rows += [(100, texts[-1], True), (101, " ".join(words[::-1]), True)]
    found = {x.doc_id: x for x in context_mixing.score_texts(spark.createDataFrame(rows, "doc_id int, text string, held_out boolean")).collect()}
    assert found[100].base_score == pytest.approx(found[101].base_score)
    assert found[100].bits_per_byte < 1 and found[101].score < 1.5 * found[100].score
    assert found[100].bits_per_byte == pytest.approx(-found[100].score * math.log2(10) / (len(texts[-1]) + 1))


def test_personal_data_is_found_and_masked(spark, documents, nothing, tmp_path):
    # Made-up contact details and account numbers.
    texts = ["a@b.co_x@d.ee é +1 (578) 555-6437 4918187128635271", "0.0.0.4 and 1.2.3.999", "DE89 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 01",
             "call 555-123-4567", "order 555-123-4567", "1" * 5000, None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = personal_data.find_personal_data(df).orderBy("doc_id").select(personal_data.listed(F.col("spans"))).collect()
    assert [x[0] for x in found] == ["email:0:6,email:6:13,phone:16:33,card:34:50", "ip:0:7", "iban:0:27", "", "phone:5:17", "", "", "", ""]
    masked = [x.text for x in personal_data.mask_personal_data(df).orderBy("doc_id").collect()]
    assert masked[0] == "[EMAIL][EMAIL] é [PHONE] [CARD]" and masked[3] == texts[3] and masked[7] is None
    df.write.parquet(str(tmp_path / "documents.parquet"))
    first = personal_data.personal_data_report(spark, str(tmp_path)).orderBy("doc_id").first()
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (2, 0, 0, 0)
    assert first.base_sha256 == hashlib.sha256(b"email:0:6,email:6:13").hexdigest()
    assert personal_data.mask_personal_data(documents).columns == documents.columns
    assert personal_data.find_personal_data(nothing).count() == 0


def test_personal_data_of_single_digits(spark):
    # Made-up addresses and numbers, no two digits side by side.
    texts = ["server 8.8.8.8", "1.1.1.1", "+1 2 3 4 5 6 7 8 9", "4 9 1 8 1 8 7 1 2 8 6 3 5 2 7 1", "a@b.co", "1 2 3"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = personal_data.find_personal_data(df).orderBy("doc_id").select(personal_data.listed(F.col("spans"))).collect()
    assert [x[0] for x in found] == ["ip:7:14", "ip:0:7", "phone:0:18", "card:0:31", "email:0:6", ""]
    masked = [x.text for x in personal_data.mask_personal_data(df).orderBy("doc_id").collect()]
    assert masked == ["server [IP]", "[IP]", "[PHONE]", "[CARD]", "[EMAIL]", "1 2 3"]


def test_texts_with_very_many_matches(spark):
    # Made-up addresses and numbers.
    unit = "é write to someone@mail.example or call +1 555 010 9999 9 now\n"
    counts = [127, 128, 129, 600]
    df = spark.createDataFrame([(n, unit * n) for n in counts], "doc_id int, text string")
    for row in personal_data.find_personal_data(df).collect():
        strict = [(x.kind, row.text[x.start:x.end]) for x in row.spans if x.strict]
        assert strict == [("email", "someone@mail.example"), ("phone", "+1 555 010 9999 9")] * row.doc_id
    masked = {x.doc_id: x.text for x in personal_data.mask_personal_data(df).collect()}
    assert masked == {n: "é write to [EMAIL] or call [PHONE] now\n" * n for n in counts}
