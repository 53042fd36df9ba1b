"""Personal data in texts: strict patterns, and looser candidates that weak labelers and a trained classifier judge."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from faregrid.llm.texts import count_kind, once, span_list, stored
from faregrid.session import new_run_dir
from faregrid.sources.tables import read_table

# Matches begin where a run of their first characters begins or the previous match ended; a later start in the same
# run would fail in the same way. Possessive repetition keeps long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOCAL_PHONE = r"(?<![0-9+-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"
BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]?)?"

STREETS = "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Blvd|Court|Square|Terrace"
COMPANIES = "Inc|Ltd|LLC|LLP|PLC|Corp|GmbH|AG|SA|BV"
BODIES = "University|Institute|Bank|Company|Foundation|Hospital|Association"
# Capitalised words that stand before a name or begin a sentence.
OPENINGS = "Dear|Hello|Hi|Mr|Mrs|Ms|Dr|Prof|Contact|From|By|The|This|That|In|On|At|For|And|But|With|When|While|If|Our|My"
# Two or three capitalised words, perhaps with a middle initial; whole words only.
PERSON = (rf"(?<![\p{{L}}\p{{N}}])(?!(?:{OPENINGS})\b)\p{{Lu}}\p{{Ll}}++(?:\x20\p{{Lu}}\.)?+(?:[\x20-]\p{{Lu}}\p{{Ll}}++){{1,2}}+"
          rf"(?!\x20(?:{STREETS}|{COMPANIES}|{BODIES})\b)(?![\p{{L}}\p{{N}}@])")
ADDRESS = rf"(?<![\p{{L}}\p{{N}}])[0-9]{{1,5}}\x20(?:\p{{Lu}}\p{{Ll}}+\x20){{1,3}}(?:{STREETS})\b"
ORGANISATION = rf"(?<![\p{{L}}\p{{N}}])(?!(?:{OPENINGS})\b)(?:\p{{Lu}}[\p{{L}}&]*\x20){{1,4}}(?:{COMPANIES}|{BODIES})\b"

BASE_KINDS = ["email", "ip", "card", "phone"]


@dataclass(frozen=True)
class Signs:
    """Patterns for and against personal data: of the candidate itself, of words known to it, and of the words before it."""

    shape: tuple[str, str]
    gazetteer: tuple[str, str]
    context: tuple[str, str]


NOTHING = "(?!)"
ANYTHING = ""
NUMBER_CONTEXT = (r"(?i)(?:card|account|iban|konto|cuenta|compte|phone|tel|call|mobile|fax|contact)[^A-Za-z0-9]{0,3}$",
                  r"(?i)(?:version|order|invoice|isbn|issue|no|nr|id|page|total|sum)[^A-Za-z0-9]{0,3}$")
# Common first names, and words that make places, dates and titles of capitalised words.
FIRST_NAMES = (
    "Adam|Alice|Andrea|Andrew|Anna|Anne|Anthony|Barbara|Ben|Carlos|Carol|Charles|Christine|Christopher|Claire|Daniel|David|"
    "Deborah|Donna|Edward|Elizabeth|Emily|Emma|Eric|Frank|George|Hans|Helen|Jack|James|Jane|Jean|Jennifer|Jessica|Joan|John|"
    "Jose|Joseph|Juan|Julia|Karen|Kevin|Laura|Linda|Lisa|Lucas|Luis|Marie|Maria|Mark|Martin|Mary|Matthew|Michael|Nancy|Nicole|"
    "Patricia|Paul|Peter|Pierre|Rachel|Richard|Robert|Sandra|Sarah|Sofia|Stephen|Steven|Susan|Thomas|Walter|William")
NOT_NAMES = (
    "January|February|March|April|May|June|July|August|September|October|November|December|Monday|Tuesday|Wednesday|Thursday|"
    "Friday|Saturday|Sunday|North|South|East|West|New|United|States|Kingdom|City|County|River|Lake|Mountain|Park|Island|Ocean|"
    "World|War|National|International|General|Public|License|Science|Learning|Language|Data|System|Model|Chapter|Section")
# Candidates that only count if the labelers and the classifier agree: numbers of a card's length that fail its checksum,
# phone numbers without a country code, and names of people, addresses and organisations.
SIGNS = {
    "account": Signs((r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}", ANYTHING), (r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)", ANYTHING), NUMBER_CONTEXT),
    "local_phone": Signs((r"^\([0-9]{3}\)|^[0-9]{3}([.-])[0-9]{3}\1", ANYTHING), (r"^\(?[2-9][0-8][0-9]", ANYTHING), NUMBER_CONTEXT),
    "person": Signs((r"\x20\p{Lu}\.\x20", r"^\p{L}+\x20\p{L}+\x20\p{L}+$"), (rf"^(?:{FIRST_NAMES})\b", rf"\b(?:{NOT_NAMES})\b"),
                    (r"(?i)\b(?:mr|mrs|ms|dr|prof|dear|name is|name|named|called|regards|sincerely|signed|author|contact|by)[.,:]?\s+$",
                     r"(?i)\b(?:the|an?|in|at|of|to|on)\s+$")),
    "address": Signs((r"^[1-9][0-9]{0,3}\x20", ANYTHING), (r"(?:Street|Road|Avenue|Lane|Drive|Boulevard|Square)$", NOTHING),
                     (r"(?i)\b(?:at|address|lives?|living|home|visit|to)[.,:]?\s+$", r"(?i)\b(?:the|chapter|page|no)[.]?\s+$")),
    "organisation": Signs((rf"\x20(?:{COMPANIES})$", NOTHING), (rf"\x20(?:{BODIES})$", NOTHING),
                          (r"(?i)\b(?:at|by|for|from|with|employer|company|joined)[.,:]?\s+$", r"(?i)\b(?:an?|any|every)\s+$")),
}
WEAK_KINDS = list(SIGNS)
LABELERS = ["shape", "gazetteer", "context"]
FEATURES = [*LABELERS, "size", "attached"]
# Expectation-maximisation rounds, and the probability from which a candidate counts as personal data.
ROUNDS = 50
ACCEPT = 0.5


def _matches(text: Column, pattern: str, guard: Column) -> Column:
    """``(start, value)`` of all matches, from the lengths of what stands between them."""
    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
        both = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
        return F.aggregate(
            F.slice(both, F.lit(1), F.size(found)),
            F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, value: string>>").alias("spans")),
            lambda done, one: F.struct(
                (done["end"] + one["gap"] + F.length(one["value"])).alias("end"),
                F.concat(done["spans"], F.array(F.struct((done["end"] + one["gap"]).alias("start"),
                                                         one["value"].alias("value")))).alias("spans")),
            lambda done: done["spans"])

    nothing = F.array().cast("array<struct<start: int, value: string>>")
    return F.when(guard, once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, place(found)).otherwise(nothing))).otherwise(nothing)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: from the right, every second digit counts double, as the sum of its digits."""
    values = F.transform(F.array_remove(F.split(F.reverse(digits), ""), ""), lambda digit, place: once(
        digit.cast("int") * (place % 2 + 1), lambda value: F.when(value > 9, value - 9).otherwise(value)))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _spans(found: Column, kind: str, keep) -> Column:
    return F.transform(F.filter(found, lambda one: keep(one["value"])), lambda one: F.struct(
        F.lit(kind).alias("kind"), one["start"].cast("long").alias("start"),
        (one["start"] + F.length(one["value"])).cast("long").alias("end")))


def _votes(found: Column, kind: str, keep) -> Column:
    """Candidates of one kind with the labelers' votes and further features.

    Votes are 1 for, -1 against and 0 for no opinion. ``size`` counts digits,
    or words in candidates that begin with a letter.
    """
    signs, text = SIGNS[kind], F.col("text")

    def vote(value: Column, signs: tuple[str, str]) -> Column:
        against = F.lit(True) if signs[1] == ANYTHING else value.rlike(signs[1])
        return F.when(value.rlike(signs[0]), 1).when(against, -1).otherwise(0)

    def judge(one: Column) -> Column:
        before = F.substring(text, F.greatest(one["start"] - 19, F.lit(1)).cast("int"), F.least(one["start"], F.lit(20)).cast("int"))
        digits = F.length(_digits(one["value"]))
        return once(before, lambda before: F.struct(
            F.lit(kind).alias("kind"), one["start"].cast("long").alias("start"),
            (one["start"] + F.length(one["value"])).cast("long").alias("end"), vote(one["value"], signs.shape).alias("shape"),
            vote(one["value"], signs.gazetteer).alias("gazetteer"), vote(before, signs.context).alias("context"),
            F.when(digits > 0, digits).otherwise(F.size(F.split(one["value"], " "))).alias("size"),
            before.rlike(r"[\p{L}0-9]$").alias("attached")))

    return F.transform(F.filter(found, lambda one: keep(one["value"])), judge)


def candidates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``certain`` spans of the strict kinds, and ``weak`` candidates with the labelers' votes."""
    text = F.coalesce(documents["text"], F.lit(""))
    found = documents.select("doc_id", text.alias("text")).select(
        "doc_id", "text", _matches(F.col("text"), EMAIL, F.col("text").contains("@")).alias("email"),
        F.col("text").rlike("[0-9]").alias("numbers"))
    found = found.select("*", _matches(F.col("text"), IP, F.col("numbers") & F.col("text").contains(".")).alias("ip"),
                         _matches(F.col("text"), CARD, F.col("numbers")).alias("card"),
                         _matches(F.col("text"), PHONE, F.col("text").contains("+")).alias("phone"),
                         _matches(F.col("text"), LOCAL_PHONE, F.col("numbers")).alias("local_phone"),
                         _matches(F.col("text"), PERSON, F.lit(True)).alias("person"),
                         _matches(F.col("text"), ADDRESS, F.col("numbers")).alias("address"),
                         _matches(F.col("text"), ORGANISATION, F.lit(True)).alias("organisation"))

    def long_number(value: Column) -> Column:
        return F.length(_digits(value)).between(12, 19)

    certain = F.concat(
        _spans(F.col("email"), "email", lambda value: F.lit(True)),
        _spans(F.col("ip"), "ip", lambda value: value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        _spans(F.col("card"), "card", lambda value: F.when(long_number(value), passes_luhn(_digits(value))).otherwise(False)),
        _spans(F.col("phone"), "phone", lambda value: F.length(_digits(value)).between(9, 15)))
    weak = F.concat(
        _votes(F.col("card"), "account", lambda value: F.when(long_number(value), ~passes_luhn(_digits(value))).otherwise(False)),
        _votes(F.col("local_phone"), "local_phone", lambda value: F.lit(True)),
        # Three words may end in what makes them an address or an organisation.
        _votes(F.col("person"), "person", lambda value: ~value.rlike(rf"\x20(?:{STREETS}|{COMPANIES}|{BODIES})$")),
        _votes(F.col("address"), "address", lambda value: F.lit(True)),
        _votes(F.col("organisation"), "organisation", lambda value: F.lit(True)))
    free = found.select("doc_id", certain.alias("certain"), weak.alias("weak"))
    apart = F.filter("weak", lambda one: ~F.exists("certain", lambda sure: (one["start"] < sure["end"]) & (sure["start"] < one["end"])))
    return free.select("doc_id", "certain", apart.alias("weak"))


def estimate_labels(patterns: list[Row]) -> list[float]:
    """Probability that one kind's candidates of each vote pattern are personal data, by expectation-maximisation.

    Each labeler is right with a reliability of its own when it votes. A
    reliability starts at 0.7 and is estimated from how often a labeler
    agrees with the current probabilities, with a pseudo-count on each side.
    """
    reliability, prior = dict.fromkeys(LABELERS, 0.7), 0.5
    chances = [0.5] * len(patterns)
    for _ in range(ROUNDS):
        for place, row in enumerate(patterns):
            odds = math.log(prior / (1 - prior)) + sum(
                row[name] * math.log(reliability[name] / (1 - reliability[name])) for name in LABELERS)
            chances[place] = 1 / (1 + math.exp(-odds))
        total = sum(row["count"] for row in patterns)
        prior = (1 + sum(row["count"] * chance for row, chance in zip(patterns, chances))) / (2 + total)
        for name in LABELERS:
            votes = [(row["count"], chance if row[name] > 0 else 1 - chance)
                     for row, chance in zip(patterns, chances) if row[name]]
            right = (7 + sum(count * agreed for count, agreed in votes)) / (10 + sum(count for count, _ in votes))
            reliability[name] = min(max(right, 0.5), 0.99)
    return chances


def train_classifier(patterns: list[Row], chances: list[float]) -> dict[str, float]:
    """Naive Bayes weights (log odds) of span features, trained on the estimated probabilities."""
    totals, features = [1.0, 1.0], defaultdict(lambda: [1.0, 1.0])
    for row, chance in zip(patterns, chances):
        for side, share in enumerate((1 - chance, chance)):
            totals[side] += row["count"] * share
            for name in FEATURES:
                features[f"{name}={str(row[name]).lower()}"][side] += row["count"] * share
    weights = {name: math.log(yes / totals[1]) - math.log(no / totals[0]) for name, (no, yes) in features.items()}
    return weights | {"bias": math.log(totals[1] / totals[0])}


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of personal data in every row's whole text.

    Emails, IP addresses, card and phone numbers that pass their strict check
    are always kept. Weaker candidates outside them (see ``SIGNS``) are kept
    if a labeler speaks for them and the classifier finds them likely. It is
    trained for each kind on counts of all candidates' vote patterns, a small
    table whatever the input. Null and empty texts
    have no spans; repeated rows are judged alike; other columns are not read.
    """
    folder = new_run_dir(documents.sparkSession, "personal-data")
    found = stored(candidates(documents), folder, "candidates")
    patterns = found.select(F.explode("weak").alias("one")).groupBy(
        *[F.col(f"one.{name}").alias(name) for name in ("kind", *FEATURES)]).count().orderBy("kind", *FEATURES).collect()
    weights = {}
    for kind in WEAK_KINDS:
        own = [row for row in patterns if row["kind"] == kind]
        weights |= {f"{kind} {name}": weight for name, weight in train_classifier(own, estimate_labels(own)).items()}
    table = F.create_map(*[F.lit(part) for pair in weights.items() for part in pair])

    def likely(one: Column) -> Column:
        parts = [F.lit("bias"), *[F.concat(F.lit(f"{name}="), one[name].cast("string")) for name in FEATURES]]
        odds = [F.coalesce(F.element_at(table, F.concat(one["kind"], F.lit(" "), part)), F.lit(0.0)) for part in parts]
        return (F.greatest(*[one[name] for name in LABELERS]) > 0) & (reduce(add, odds) >= math.log(ACCEPT / (1 - ACCEPT)))

    accepted = F.transform(F.filter("weak", likely), lambda one: F.struct(one["kind"], one["start"], one["end"]))
    order = F.create_map(*[F.lit(part) for place, kind in enumerate(BASE_KINDS + WEAK_KINDS) for part in (kind, place)])
    ordered = F.array_sort(F.transform(F.concat("certain", accepted), lambda one: F.struct(
        one["start"].alias("start"), F.element_at(order, one["kind"]).alias("place"), one["end"].alias("end"),
        one["kind"].alias("kind"))))
    return found.select("doc_id", F.transform(ordered, lambda one: F.struct(
        one["kind"].alias("kind"), one["start"].alias("start"), one["end"].alias("end"))).alias("spans"))


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and digest of the strict kinds, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[count_kind("spans", kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(span_list("spans", BASE_KINDS), 256).alias("base_sha256"), span_list("spans").alias("spans"))
