"""Personal data in texts, by rules and by labelers that vote.

Well-formed e-mail addresses, IP addresses, card and phone numbers are found by
rule.  What looks similar but breaks a rule, and credentials, are candidates.  Three
kinds of labelers vote on every candidate: patterns, word lists and the words
before it.  Expectation-maximisation estimates from the votes' agreement how
reliable each labeler is, and how likely each pattern of votes means personal data.
A logistic regression on what a span looks like is then trained on these estimates and
decides which candidates are added.

Everything runs as column expressions where the texts are read.  Only counts by vote
and by feature values reach the driver; there are at most a few thousand of these.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored, table

# Repetitions are possessive where nothing after them could need a character back: same
# matches, without a stack frame for each repetition on long runs.  An address starts where no digit stands before it, so a
# long number is tried once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BASE_KINDS = ("email", "ip", "card", "phone")

# Looser forms, for candidates.
LOCAL_PHONE = r"(?<![0-9+(])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
SPELLED_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
CREDENTIAL = r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,}+"
KINDS = (*BASE_KINDS, "secret")

# Words before a span that speak for it, first digits of card issuers, and how known keys begin.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write)\b",
    "ip": r"(?i)\b(?:ip|host|server|address)\b",
    "card": r"(?i)\b(?:card|visa|credit|account|payment)\b",
    "phone": r"(?i)\b(?:phone|tel|call|fax|mobile)\b",
    "secret": r"(?i)(?:key|token|secret|password|passwd|pwd)",
}
CONTEXT = 24
ISSUERS = r"^(?:4|5[1-5]|34|37|6011|65)"
KEY_STARTS = r"^(?:AKIA|ASIA|ghp|gho|AIza|xox)"
MAIL_NAMES = r"(?i)mail|example\.(?:com|org|net)$"

SPAN = "struct<kind:string,start:int,end:int,value:string,base:boolean,before:string>"


@dataclass(frozen=True)
class Search:
    """One pass over a text."""

    kind: str
    pattern: str
    # A string that every match holds, as a cheap test.
    holds: str
    # A pattern that is found in every base span and candidate, and quicker to look for: it starts with a rare character.
    sign: str
    # Whether matches that keep the kind's rule are base spans, and which others are candidates.
    base: bool
    candidate: str


NONE, ANY = r"(?!)", ""
SEARCHES = (
    Search("email", EMAIL, "@", ANY, True, NONE),
    Search("ip", IP, ".", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", True, NONE),
    Search("card", CARD, "", r"[0-9](?:[\x20-]?[0-9]){12}", True, r"\A(?:[\x20-]?[0-9]){13,19}\z"),
    Search("phone", PHONE, "+", ANY, True, NONE),
    Search("phone", LOCAL_PHONE, "", r"[0-9]{3}[\x20.-][0-9]{4}", False, ANY),
    Search("email", SPELLED_EMAIL, "at", r"[(\[]at[)\]]", False, ANY),
    Search("secret", CREDENTIAL, "", "[0-9](?:(?=[A-Za-z])|(?<=[A-Za-z][0-9]))", False, "[0-9][A-Za-z]|[A-Za-z][0-9]"),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.aggregate(
        F.transform(
            F.split(F.reverse(digits), ""),
            lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise((d.try_cast("int") * 2) % 10 + F.floor(d.try_cast("int") / 5).cast("int")),
        ),
        F.lit(0),
        lambda total, d: total + F.coalesce(d, F.lit(0)),
    )
    return doubled % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern also keeps its numeric rule."""
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
        return value.rlike(rf"\A{part}(?:\.{part}){{3}}\z")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _found(text: Column, pattern: str) -> tuple[Column, Column]:
    """The matches of a pattern, and the stretches of text between them."""
    return F.regexp_extract_all(text, F.lit(f"({pattern})"), 1), F.split(text, pattern, -1)


def _spans(text: Column, matches: Column, between: Column, search: Search) -> Column:
    """Matches as spans with their places in the text; base spans and candidates only."""
    placed = F.aggregate(
        F.arrays_zip(matches.alias("value"), F.slice(between, 1, F.size(matches)).alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,value:string>>").alias("found")),
        lambda state, x: F.struct(
            (state["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
            F.concat(state["found"], F.array(F.struct((state["at"] + F.length(x["gap"])).alias("start"), x["value"].alias("value")))).alias("found"),
        ),
        lambda state: state["found"],
    )

    def span(x: Column) -> Column:
        first = F.greatest(x["start"] - CONTEXT, F.lit(0))
        return F.struct(
            F.lit(search.kind).alias("kind"),
            x["start"].alias("start"),
            (x["start"] + F.length(x["value"])).alias("end"),
            x["value"].alias("value"),
            (_valid(search.kind, x["value"]) if search.base else F.lit(False)).alias("base"),
            F.substring(text, first + 1, x["start"] - first).alias("before"),
        )

    return F.filter(F.transform(placed, span), lambda s: s["base"] | s["value"].rlike(search.candidate))


def with_spans(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with one more column: all base spans and candidates, as an array of ``SPAN``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    steps = docs
    parts = []
    for i, search in enumerate(SEARCHES):
        # Cheap tests first: most texts need no pass with the whole pattern, and fewer still one for the places.
        has = text.contains(search.holds) & text.rlike(search.sign) & text.rlike(search.pattern)
        matches, between = _found(text, search.pattern)
        column = f"{name}_{i}"
        steps = steps.withColumn(column, F.when(has, F.struct(matches.alias("matches"), between.alias("between"))))
        spans = _spans(text, F.col(column)["matches"], F.col(column)["between"], search)
        parts.append(F.coalesce(spans.cast(f"array<{SPAN}>"), F.array().cast(f"array<{SPAN}>")))
    return steps.withColumn(name, F.concat(*parts)).drop(*(f"{name}_{i}" for i in range(len(SEARCHES))))


def _by_kind(span: Column, choose: Callable[[str], Column]) -> Column:
    chosen = F.lit(False)
    for kind in KINDS:
        chosen = F.when(span["kind"] == kind, choose(kind)).otherwise(chosen)
    return chosen


def votes(span: Column) -> list[Column]:
    """Each labeler's vote: whether it takes the span for personal data."""
    value, digits = span["value"], _digits(span["value"])
    form = {
        "email": value.rlike(r"\.[A-Za-z]{2,}$"),
        "ip": span["base"],
        "card": F.length(digits).between(14, 19) & passes_luhn(digits),
        "phone": F.length(digits).between(10, 15),
        "secret": value.rlike("^[A-Z0-9]{20}$|^[a-f0-9]{32,}$|^[A-Za-z0-9]{36,}$"),
    }
    listed = {
        "email": value.rlike(MAIL_NAMES),
        "ip": ~value.rlike(r"^(?:0|127|255)\."),
        "card": digits.rlike(ISSUERS),
        "phone": ~digits.rlike("^(?:000|123456)"),
        "secret": value.rlike(KEY_STARTS),
    }
    return [_by_kind(span, form.get), _by_kind(span, listed.get), _by_kind(span, lambda kind: span["before"].rlike(CUES[kind]))]


def features(span: Column) -> list[Column]:
    """What the final classifier sees of a span, each true or false."""
    value = span["value"]
    return [
        *(span["kind"] == kind for kind in KINDS),
        F.length(value) > 18,
        value.rlike("[a-z]"),
        value.rlike("[A-Z]"),
        value.rlike(r"[\x20().-]"),
        span["before"].rlike(r"[=:]\s*[\"']?$"),
        _by_kind(span, lambda kind: span["before"].rlike(CUES[kind])),
        F.length(_digits(value)) >= 10,
    ]


def label_model(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """The chance of personal data for each pattern of votes, by expectation-maximisation.

    Labelers are taken to err independently; each starts as right four times in five.
    """
    size = len(next(iter(counts), ()))
    share, yes, no = 0.5, [0.8] * size, [0.2] * size
    chance: dict[tuple[bool, ...], float] = {}
    for _ in range(rounds):
        for pattern in counts:
            a, b = share, 1 - share
            for vote, if_yes, if_no in zip(pattern, yes, no, strict=True):
                a *= if_yes if vote else 1 - if_yes
                b *= if_no if vote else 1 - if_no
            chance[pattern] = a / (a + b)
        good = sum(n * chance[p] for p, n in counts.items())
        bad = sum(counts.values()) - good
        share = (good + 1) / (good + bad + 2)
        yes = [(sum(n * chance[p] for p, n in counts.items() if p[i]) + 4) / (good + 5) for i in range(size)]
        no = [(sum(n * (1 - chance[p]) for p, n in counts.items() if p[i]) + 1) / (bad + 5) for i in range(size)]
    return chance


def span_classifier(rows: list[tuple[tuple[bool, ...], float, int]], steps: int = 300) -> list[float]:
    """Logistic-regression weights, the bias last, from ``(features, chance, count)``."""
    size = len(rows[0][0]) if rows else 0
    weights, total = [0.0] * (size + 1), sum(n for *_, n in rows) or 1
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        for seen, chance, n in rows:
            on = [i for i, x in enumerate(seen) if x] + [size]
            error = (1 / (1 + math.exp(-max(-30.0, min(30.0, sum(weights[i] for i in on))))) - chance) * n / total
            for i in on:
                slope[i] += error
        weights = [w - 2.0 * s for w, s in zip(weights, slope, strict=True)]
    return weights


@dataclass(frozen=True)
class SpanModel:
    """The trained classifier; without weights it adds nothing to the base spans."""

    weights: list[float] = field(default_factory=list)

    def adds(self, span: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        total = F.lit(self.weights[-1])
        for seen, weight in zip(features(span), self.weights, strict=False):
            total = total + F.when(seen, F.lit(weight)).otherwise(F.lit(0.0))
        return total >= 0


def learn_spans(found: DataFrame, name: str) -> SpanModel:
    """Train on every span in the column ``name``."""
    spans = found.select(F.explode(name).alias("span"))
    span = F.col("span")
    counts = spans.groupBy(F.array(*votes(span)).alias("votes"), F.array(*features(span)).alias("features")).count().collect()
    by_votes: dict[tuple[bool, ...], int] = {}
    for row in counts:
        by_votes[tuple(row[0])] = by_votes.get(tuple(row[0]), 0) + row[2]
    chance = label_model(by_votes)
    return SpanModel(span_classifier([(tuple(r[1]), chance[tuple(r[0])], r[2]) for r in counts]) if counts else [])


def decided(spans: Column, model: SpanModel) -> Column:
    """Base spans and the candidates that the model adds, by start and then kind; added ones overlap no base span."""
    base = F.filter(spans, lambda s: s["base"])
    free = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    added = F.filter(spans, lambda s: ~s["base"] & model.adds(s) & free(s))
    # Structs sort by their fields in turn.
    keyed = lambda s: F.struct(s["start"], _rank(s["kind"]).alias("rank"), s["end"], s["kind"], s["base"])
    return F.array_sort(F.transform(F.concat(base, added), keyed))


def _rank(kind: Column) -> Column:
    place = F.lit(len(KINDS))
    for i, name in enumerate(KINDS):
        place = F.when(kind == name, i).otherwise(place)
    return place


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: ``spans`` holds start, end (exclusive, in code points), kind and base.

    Null and empty texts have no spans.  Repeated rows are searched one by one.
    """
    found = with_spans(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", "found")
    found = stored(found.select("doc_id", "found"), "spans")
    return found.select("doc_id", decided(F.col("found"), learn_spans(found, "found")).alias("spans"))


def redact_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span in the text replaced by its kind in brackets, like ``[email]``.

    All other columns stay, except that ``n_chars``, where there is one, gives the new length.
    Overlapping spans are replaced as one, under the first one's kind.  A null text stays null.
    """
    name = "__spans"
    found = with_spans(docs, text_col, name)
    model = learn_spans(stored(with_spans(docs.select(F.col(text_col)), text_col, name).select(name), "spans"), name)
    text = F.col(text_col)
    done = F.aggregate(
        decided(F.col(name), model),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda state, s: F.when(
            s["start"] >= state["at"],
            F.struct(
                s["end"].alias("at"),
                F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.concat(F.lit("["), s["kind"], F.lit("]")))).alias("parts"),
            ),
        ).otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))),
        lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))),
    )
    clean = found.withColumn(text_col, F.when(F.size(name) > 0, done).otherwise(text)).drop(name)
    if "n_chars" in clean.columns:
        clean = clean.withColumn("n_chars", F.length(text_col).cast(clean.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def document_pii(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the base spans, and all spans."""
    found = find_pii(table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
