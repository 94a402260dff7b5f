"""Finding and masking personal data in texts.

Regular expressions propose spans. Validators confirm them: the Luhn checksum
for payment cards, mod-97 for bank accounts (IBAN), digit counts for phone
numbers, ranges for IP addresses. Every proposal has a score: what its form
proves, plus a confirmed checksum, plus a word nearby that names the kind of
data. Strict proposals are always taken; those of the looser patterns, which also
look inside longer runs of digits, need a score of ``LEAST``.

Everything is SQL functions on the whole text. Patterns start only where a run
of their characters starts and repeat possessively, and matches are handled in
blocks, so time grows with a text's length and its matches. Only looser proposals
are compared with all spans taken before them in the same text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridseries.llm.texts import lower_ascii
from gridseries.sources.tables import read_table

LEAST = 0.5
NEARBY = 40
BLOCK = 128  # matches of a text that are handled together
FOUND = "array<struct<start:int,rank:int,end:int,kind:string,strict:boolean,score:double>>"
LOCAL_PART = "[A-Za-z0-9._%+-]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Luhn checksum over the digits of a value: from the right, every second one counts double."""
    figures = F.transform(F.split(F.reverse(digits(value)), ""), lambda x: x.try_cast("int"))
    counted = F.transform(figures, lambda x, i: F.when(i % 2 == 0, x).when(x > 4, 2 * x - 9).otherwise(2 * x))
    return F.aggregate(counted, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """IBAN checksum: the first four characters go last, letters count 10 to 35, and the remainder by 97 is 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def step(rest: Column, x: Column) -> Column:
        letter = F.ascii(x) - 55
        return F.when(x == "", rest).when(letter >= 10, (rest * 100 + letter) % 97).otherwise((rest * 10 + F.ascii(x) - 48) % 97)

    return F.aggregate(moved, F.lit(0), step) == 1


def has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits(value)).between(least, most)


@dataclass(frozen=True)
class Pattern:
    """One way to propose spans of a kind. ``needs`` and ``figures``: a character, and so many digits in a row, without which no text matches."""

    kind: str
    regex: str
    valid: Callable[[Column], Column]
    strict: bool = False
    form: float = 0.5  # what the form alone proves
    checksum: float = 0.0
    needs: str = ""
    figures: int = 1


KINDS = {
    "email": "e-?mail|mail|contact|write",
    "ip": "ip|address|host|server",
    "card": "card|visa|mastercard|credit|debit|payment",
    "phone": "phone|tel|call|mobile|fax|contact",
    "iban": "iban|account|bank|transfer",
}
PATTERNS = (
    Pattern("email", rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            lambda value: F.lit(True), strict=True, needs="@", figures=0),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), strict=True, needs="."),
    Pattern("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", lambda value: has_digits(12, 19)(value) & passes_luhn(value), strict=True, checksum=0.4),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", has_digits(9, 15), strict=True, needs="+"),
    # A card or phone number that stands beside other figures.
    Pattern("card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])", passes_luhn, form=0.3, checksum=0.4, figures=2),
    Pattern("phone", r"\+[0-9](?:[\x20().-]{0,3}+[0-9]){8,14}?(?![0-9])", lambda value: F.lit(True), needs="+"),
    Pattern("phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", lambda value: F.lit(True), form=0.3, figures=2),
    Pattern("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
            passes_mod97, form=0.3, checksum=0.5, figures=2),
)


def bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def located(text: Column, matches: Column, regex: str) -> Column:
    """Start, end and value of each match, in blocks of ``BLOCK``, so that no long list is copied for each match.

    Positions count code points and come from the lengths of what stands between.
    """
    between = F.transform(F.split(text, regex, -1), F.length)
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    def in_blocks(pairs: Column) -> Column:
        def block(state: Column, number: Column) -> Column:
            return F.aggregate(
                F.slice(pairs, number * BLOCK + 1, F.lit(BLOCK)), F.struct(state["at"].alias("at"), nothing.alias("found")), step,
                lambda x: F.struct(x["at"].alias("at"), F.concat(state["blocks"], F.array(x["found"])).alias("blocks")))

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,value:string>>>").alias("blocks"))
        last = F.floor(F.greatest(F.size(pairs) - 1, F.lit(0)) / BLOCK).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last), start, block)["blocks"]

    pairs = F.zip_with(matches, F.slice(between, F.lit(1), F.size(matches)), lambda m, gap: F.struct(m.alias("value"), gap.alias("gap")))
    return bound(pairs, in_blocks)


def _proposals(text: Column, matches: Column, pattern: Pattern) -> Column:
    """The valid spans of one pattern, scored."""
    def scored(x: Column, near: Column) -> Column:
        begin = F.greatest(x["start"] - NEARBY, F.lit(0))
        around = lower_ascii(F.substr(near["text"], begin - near["at"] + 1, x["end"] - x["start"] + 2 * NEARBY))
        named = around.rlike(rf"\b(?:{KINDS[pattern.kind]})\b").cast("double")
        return F.struct(
            x["start"].alias("start"), F.lit(list(KINDS).index(pattern.kind)).alias("rank"), x["end"].alias("end"),
            F.lit(pattern.kind).alias("kind"), F.lit(pattern.strict).alias("strict"),
            F.least(F.lit(pattern.form + pattern.checksum) + 0.3 * named, F.lit(1.0)).alias("score"))

    def of_block(block: Column) -> Column:
        # The text around a block is cut out once: finding a position in a long text takes time.
        at = F.greatest(F.get(block, F.lit(0))["start"] - NEARBY, F.lit(0))
        end = F.get(block, F.size(block) - 1)["end"] + 2 * NEARBY
        near = F.struct(at.alias("at"), F.substr(text, at + 1, end - at).alias("text"))
        return bound(near, lambda y: F.transform(F.filter(block, lambda x: pattern.valid(x["value"])), lambda x: scored(x, y)))

    found = F.flatten(F.transform(located(text, matches, pattern.regex), of_block))
    return F.when(F.size(matches) > 0, found).otherwise(F.array()).cast(FOUND)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans``: the personal data in every whole ``text`` (null: none), by start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``strict`` and ``score``. Strict spans of a kind do not overlap; looser ones
    are added where they overlap no other span of their kind. A column of that
    name is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    figures = documents.withColumn("_figures", F.when(text.rlike("[0-9]{2}"), 2).when(text.rlike("[0-9]"), 1).otherwise(0))
    matched = figures.withColumns({
        f"_m{i}": F.when(F.contains(text, F.lit(p.needs)) & (F.col("_figures") >= p.figures),
                         F.regexp_extract_all(text, F.lit(p.regex), F.lit(0))).otherwise(F.array().cast("array<string>"))
        for i, p in enumerate(PATTERNS)})
    proposed = matched.withColumn("_proposed", F.concat(*[_proposals(text, F.col(f"_m{i}"), p) for i, p in enumerate(PATTERNS)]))

    def add(taken: Column, x: Column) -> Column:
        free = ~F.exists(taken, lambda y: (y["rank"] == x["rank"]) & (y["start"] < x["end"]) & (x["start"] < y["end"]))
        return F.when((x["score"] >= LEAST) & free, F.concat(taken, F.array(x))).otherwise(taken)

    strict = F.filter("_proposed", lambda x: x["strict"])
    loose = F.filter("_proposed", lambda x: ~x["strict"])
    return proposed.withColumn("spans", F.array_sort(F.aggregate(loose, strict, add))).drop(
        "_figures", "_proposed", *[f"_m{i}" for i in range(len(PATTERNS))])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Put the kind of data, as in ``[EMAIL]``, where each span stood; overlapping spans become one mask. Null texts stay null."""
    def block(done: Column, number: Column) -> Column:
        spans = F.slice("spans", number * BLOCK + 1, F.lit(BLOCK))
        end = F.array_max(F.transform(spans, lambda x: x["end"]))
        near = F.substr(F.col("text"), done["at"] + 1, F.greatest(end - done["at"], F.lit(0)))

        def masked(y: Column) -> Column:
            def step(state: Column, x: Column) -> Column:
                before = F.substr(y["text"], state["at"] - done["at"] + 1, x["start"] - state["at"])
                mask = F.concat(state["out"], before, F.lit("["), F.upper(x["kind"]), F.lit("]"))
                return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                                F.when(x["start"] >= state["at"], mask).otherwise(state["out"]).alias("out"))

            return F.aggregate(y["spans"], F.struct(done["at"].alias("at"), F.lit("").alias("out")), step,
                               lambda x: F.struct(x["at"].alias("at"), F.concat(done["out"], F.array(x["out"])).alias("out")))

        return bound(F.struct(spans.alias("spans"), near.alias("text")), masked)

    last = F.floor(F.greatest(F.size("spans") - 1, F.lit(0)) / BLOCK).cast("int")
    masked = F.aggregate(F.sequence(F.lit(0), last), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), block,
                         lambda x: F.concat(F.array_join(x["out"], ""), F.substr(F.col("text"), x["at"] + 1)))
    found = find_personal_data(documents)
    return found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).select(*documents.columns)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: strict finds counted by kind and as a digest, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    strict = F.filter("spans", lambda x: x["strict"])
    of_kinds = F.transform("_strict", lambda x: x["kind"])
    counts = {f"n_{kind}": F.size(of_kinds) - F.size(F.array_remove(of_kinds, kind))
              for kind in dict.fromkeys(p.kind for p in PATTERNS if p.strict)}
    return found.withColumn("_strict", strict).select(
        "doc_id", *[c.cast("long").alias(name) for name, c in counts.items()],
        F.sha2(listed(F.col("_strict")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
