"""Personal data found by weakly supervised labelers, with Spark's own functions only.

Every text is searched for candidate spans.  Four kinds have an exact shape that
settles the matter: e-mail addresses, IP addresses, payment cards and telephone
numbers.  Names and secrets have no such shape, so three labelers each
propose candidates and vote on all: its form, a gazetteer and the words before it.  Expectation-
maximisation over the table of vote patterns estimates how reliable each labeler
is, and the resulting probabilities train a logistic classifier on the votes and
the span's features.  Both fits see only counts per pattern, a few hundred rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.common import read_table, spare_names
from storepulse.session import fresh_dir, shared_dir

# Matches begin at the start of a run or right after the match before, and nothing
# backtracks: one pass over the text, however long its runs are.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

TITLES = ["Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Madame", "Monsieur", "Señor", "Señora"]
GIVEN_NAMES = [
    "Alice", "Anna", "Anne", "Antonio", "Carlos", "Carmen", "Charles", "Claire", "David", "Elena", "Emma", "Eva",
    "Hans", "Isabel", "James", "Jean", "John", "Jose", "Juan", "Julia", "Karl", "Klaus", "Laura", "Louis", "Lucia",
    "Maria", "Marie", "Martin", "Mary", "Michael", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sophie", "Thomas",
    "William",
]
SECRET_WORDS = ["password", "passwd", "token", "secret", "api_key", "apikey", "key"]
PREFIXES = ["ghp_", "sk-", "AKIA", "xoxb-", "eyJ"]
NAME_CUES = ["name", "from", "by", "contact", "dear", "nom", "nombre", "von", "liebe", "m'appelle", "llamo", "heiße"]
# What stands right before a name or a secret; repeats are bounded, as a look behind needs.
NAME_CUE = rf"\b(?i:{'|'.join(NAME_CUES)})(?: is| ist| est| es)?[ :,]{{1,3}}"
SECRET_CUE = rf"(?i:{'|'.join(SECRET_WORDS)})[\"']?\s{{0,3}}[=:]\s{{0,3}}[\"']?"
# A capitalised word or an initial, and a run of further ones with the particles between them.
NAME_WORD = r"\p{Lu}(?:\.|['’]?\p{L}++(?:['’-]\p{L}++)*+)"
MORE_WORDS = rf"(?: (?:(?:de|del|la|di|da|van|von|der|den) )*+{NAME_WORD})"
NAME = rf"(?=\p{{Lu}})(?:\b(?:{'|'.join(TITLES + GIVEN_NAMES)})\b\.?{MORE_WORDS}++|(?<={NAME_CUE}){NAME_WORD}{MORE_WORDS}*+)"
# The value after a cue, whatever its length, or else any long run of key characters.
SECRET = (
    rf"(?<=[=:]\s{{0,3}}[\"']?)(?<={SECRET_CUE})[^\s\"',;]*[^\s\"',;.)\]}}]"
    r"|(?<![A-Za-z0-9])[A-Za-z0-9_-]{16,}+"
)
CONTEXT_CHARS = 24
# Candidates' worth of the belief that labelers start with.
BELIEF = 30
START_HIT, START_FALSE = 0.8, 0.1
# Candidates at least so likely are taken: a missed name costs more than a wrong one.
LEAST_CHANCE = 0.38

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "name", "secret"]
VOTES = ["form", "gazetteer", "context"]
FEATURES = [*VOTES, "long", "digits", "quoted"]

SPAN = "struct<kind:string,start:int,end:int," + ",".join(f"{f}:boolean" for f in FEATURES) + ">"


def _words(words: Iterable[str]) -> str:
    return "|".join(words)


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the payment-card checksum."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        # From the right, every second digit is doubled; above 9 its two digits are added up.
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(i % 2 == 0, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + value(i))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    """The checks a match of a base kind must pass besides its pattern."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _features(kind: str, match: Column, before: Column) -> list[Column]:
    cue = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    if kind == "name":
        # A title is part of a name's form and also announces the name after it.
        titled = match.rlike(rf"^(?:{_words(TITLES)})\b")
        form = titled | match.rlike(rf"^{NAME_WORD}{MORE_WORDS}")
        gazetteer = match.rlike(rf"\b(?:{_words(GIVEN_NAMES)})\b")
        context = titled | cue.rlike(rf"{NAME_CUE}$")
    elif kind == "secret":
        form = match.rlike("[0-9]") & match.rlike("[A-Za-z]")
        gazetteer = match.rlike(rf"^(?:{_words(PREFIXES)})")
        context = cue.rlike(rf"{SECRET_CUE}$")
    else:
        form = gazetteer = context = F.lit(True)
    return [
        form.alias("form"),
        gazetteer.alias("gazetteer"),
        context.alias("context"),
        (F.length(match) > 24).alias("long"),
        match.rlike("[0-9]").alias("digits"),
        before.rlike("[\"']$").alias("quoted"),
    ]


def locate(text: Column, kind: str, pattern: str) -> Column:
    """All non-overlapping matches of one kind as an array of spans in code points.

    Splitting by the pattern gives the texts between the matches; adding up the
    lengths of both gives the positions.
    """
    none = F.array().cast(f"array<{SPAN}>")
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, match: F.struct(before.alias("before"), match.alias("match")),
    )

    def add(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), *_features(kind, part["match"], part["before"]))
        keep = part["match"].isNotNull() & _valid(kind, part["match"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(span.cast(SPAN)))).otherwise(acc["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def candidates(text: Column) -> Column:
    """Candidate spans of every kind, by kind and then position; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    email = F.when(F.contains(text, F.lit("@")), locate(text, "email", EMAIL)).otherwise(F.array().cast(f"array<{SPAN}>"))
    phone = F.when(F.contains(text, F.lit("+")), locate(text, "phone", PHONE)).otherwise(F.array().cast(f"array<{SPAN}>"))
    return F.concat(
        email, locate(text, "ip", IP), locate(text, "card", CARD), phone, locate(text, "name", NAME), locate(text, "secret", SECRET)
    )


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def estimate_reliabilities(patterns: list[tuple[tuple[bool, ...], int]], rounds: int = 50) -> list[float]:
    """The probability that a candidate is real, per vote pattern, by expectation-maximisation.

    Labelers are taken as independent given the truth.  Each starts as somewhat
    better than chance, a belief worth ``BELIEF`` candidates, and can never count as
    likelier to vote for false candidates than for real ones: many false ones of a
    single labeler thus cannot turn the two classes round.
    """
    total, belief = sum(n for _, n in patterns) or 1, BELIEF
    prior, hit, false = 0.5, [START_HIT] * len(VOTES), [START_FALSE] * len(VOTES)
    real = [0.5] * len(patterns)
    for _ in range(rounds):
        for i, (votes, _) in enumerate(patterns):
            odds = math.log(prior / (1 - prior))
            for v, h, f in zip(votes, hit, false, strict=True):
                odds += math.log(h / f) if v else math.log((1 - h) / (1 - f))
            real[i] = _sigmoid(odds)
        yes = sum(n * p for (_, n), p in zip(patterns, real, strict=True))
        prior = (yes + 0.5 * belief) / (total + belief)
        for k in range(len(VOTES)):
            voted = [(n * p, n * (1 - p)) for (votes, n), p in zip(patterns, real, strict=True) if votes[k]]
            hit[k] = (sum(a for a, _ in voted) + START_HIT * belief) / (yes + belief)
            false[k] = min(hit[k], (sum(b for _, b in voted) + START_FALSE * belief) / (total - yes + belief))
    return real


def train_classifier(rows: list[tuple[tuple[bool, ...], float]], steps: int = 400, rate: float = 1.0) -> list[float]:
    """Weights (the last is the intercept) of a logistic model on feature patterns.

    Every pattern weighs the same, so that rare ones are learned as well as common ones.
    """
    weights = [0.0] * (len(FEATURES) + 1)
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for bits, target in rows:
            error = (_sigmoid(weights[-1] + sum(w for w, b in zip(weights, bits, strict=False) if b)) - target) / len(rows)
            for k, b in enumerate((*bits, True)):
                slope[k] += error * b
        weights = [w - rate * s for w, s in zip(weights, slope, strict=True)]
    return weights


def fit(found: DataFrame, column: str = "candidates") -> dict[str, list[float]]:
    """A classifier for each kind without an exact shape, from all candidate spans."""
    counts = (
        found.select(F.explode(column).alias("s"))
        .where(~F.col("s.kind").isin(BASE_KINDS))
        .groupBy("s.kind", *[F.col(f"s.{f}").alias(f) for f in FEATURES])
        .count()
        .collect()
    )
    model = {}
    for kind in KINDS[len(BASE_KINDS) :]:
        rows = sorted((tuple(r[f] for f in FEATURES), r["count"]) for r in counts if r["kind"] == kind)
        real = estimate_reliabilities([(bits[: len(VOTES)], n) for bits, n in rows])
        model[kind] = train_classifier([(bits, p) for (bits, _), p in zip(rows, real, strict=True)])
    return model


def accepted(spans: Column, model: dict[str, list[float]]) -> Column:
    """The candidates of the exact kinds, and of the others those the classifier believes."""

    def keep(span: Column) -> Column:
        result = span["kind"].isin(BASE_KINDS)
        for kind, weights in model.items():
            score = F.lit(weights[-1])
            for f, w in zip(FEATURES, weights, strict=False):
                score = score + F.when(span[f], F.lit(w)).otherwise(F.lit(0.0))
            result = result | ((span["kind"] == kind) & (score > math.log(LEAST_CHANCE / (1 - LEAST_CHANCE))))
        return result

    return F.filter(spans, keep)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans count once."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        parts = F.concat(acc["parts"], F.array(gap, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(fresh, parts).otherwise(acc["parts"]).alias("parts"))

    done = F.aggregate(ordered, begin, add, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace all personal data in ``text_col``; rows and other columns stay as they are.

    The texts are stored with their candidate spans, so that each is searched once.
    """
    (spans,), path = spare_names(docs, "spans"), fresh_dir(docs.sparkSession, "personal-data")
    docs.withColumn(spans, candidates(F.col(text_col))).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    marked = found.withColumn(spans, accepted(F.col(spans), fit(found, spans)))
    return marked.withColumn(text_col, redact(F.col(text_col), F.col(spans))).drop(spans)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and the position of every span."""
    shared_dir(spark)
    docs = read_table(spark, folder, "documents")
    # The spans are small; the texts need not be searched again once they are stored.
    found = docs.select("doc_id", candidates(F.col("text")).alias("candidates")).checkpoint()
    spans = found.select("doc_id", accepted(F.col("candidates"), fit(found)).alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))
    return spans.select("doc_id", *map(count, BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
