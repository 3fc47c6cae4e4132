"""Accepting or rejecting URLs by rules and, where none applies, by how they are spelled.

Two character models are trained on the URLs that the rules decide: one on the
allowed, one on the blocked.  Each predicts a character from up to ``ORDER``
characters before it, mixing the orders by how often and how variedly a context
was seen (Witten-Bell smoothing).  A URL's score is the difference of its two log
likelihoods per character; the threshold is the one that tells the two training
classes apart best.

Characters are folded to at most ``len(ALPHABET) + 2`` symbols, which bounds the model at
that number to the power ``ORDER + 1`` rows however many URLs there are, so it can be broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored, table

ORDER = 2
# Letters after lower-casing; digits become 0, any other character *.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_?=&#%:+~"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BINS = 400


@dataclass(frozen=True)
class Rule:
    """Applies to a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``struct(rule, verdict)``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _symbols(url: Column) -> Column:
    """The URL after its scheme in the folded alphabet, between start and end marks."""
    rest = F.translate(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)\A.*?://", ""), UPPER + "123456789", LOWER + "0" * 9)
    return F.concat(F.lit("^" * ORDER), F.regexp_replace(rest, r"[^a-z0./\-_?=&#%:+~]", "*"), F.lit("^"))


def _grams(urls: DataFrame, *columns: str) -> DataFrame:
    """A row for each character: its context of ``ORDER`` characters and itself."""
    places = F.sequence(F.lit(1), F.length("symbols") - ORDER)
    return urls.select(*columns, F.explode(F.transform(places, lambda i: F.substring("symbols", i, ORDER + 1))).alias("gram"))


def character_model(urls: DataFrame) -> DataFrame:
    """``gram, accepted, rejected``: log probabilities of a gram's last character.

    ``urls`` has ``symbols`` and ``allowed``.  Contexts shorten from the left to none; below
    the shortest lies an even spread over the alphabet.
    """
    counts = _grams(urls, "allowed").groupBy("gram").agg(
        F.count_if("allowed").alias("n_accepted"), F.count_if(~F.col("allowed")).alias("n_rejected")
    )
    # Every gram that the alphabet allows is scored, so unseen ones have a probability too.
    marks = F.explode(F.split(F.lit(ALPHABET + "*^"), ""))
    grams = urls.sparkSession.range(1).select(marks.alias("gram"))
    for _ in range(ORDER):
        grams = grams.select("gram", marks.alias("next")).select(F.concat("gram", "next").alias("gram"))
    model = grams.where(F.length("gram") == ORDER + 1)
    for name in ("accepted", "rejected"):
        model = model.withColumn(name, F.lit(1.0 / (len(ALPHABET) + 2)))
    for order in range(ORDER + 1):
        tail = F.substring("gram", ORDER + 1 - order, order + 1)
        seen = counts.groupBy(tail.alias("tail")).agg(
            *(F.sum(f"n_{name}").alias(f"n_{name}") for name in ("accepted", "rejected"))
        )
        contexts = seen.groupBy(F.substring("tail", 1, order).alias("context")).agg(
            *(F.sum(f"n_{name}").alias(f"all_{name}") for name in ("accepted", "rejected")),
            *(F.count_if(F.col(f"n_{name}") > 0).alias(f"kinds_{name}") for name in ("accepted", "rejected")),
        )
        model = model.withColumn("tail", tail).withColumn("context", F.substring("tail", 1, order))
        model = model.join(seen, "tail", "left").join(contexts, "context", "left")
        mixed = {}
        for name in ("accepted", "rejected"):
            count, total, kinds = (F.coalesce(F.col(f"{part}_{name}"), F.lit(0)) for part in ("n", "all", "kinds"))
            mixed[name] = F.when(total > 0, (count + kinds * F.col(name)) / (total + kinds)).otherwise(F.col(name))
        model = model.select("gram", *(value.alias(name) for name, value in mixed.items()))
    return model.select("gram", F.log("accepted").alias("accepted"), F.log("rejected").alias("rejected"))


def _threshold(scored: DataFrame) -> float:
    """The score that tells allowed from blocked training URLs with the least balanced error."""
    bins = scored.groupBy(F.round(F.greatest(F.lit(-2.0), F.least(F.lit(2.0), "score")) * (BINS / 4)).alias("bin"))
    rows = bins.agg(F.count_if("allowed"), F.count_if(~F.col("allowed"))).orderBy("bin").collect()
    good, bad = sum(r[1] for r in rows) or 1, sum(r[2] for r in rows) or 1
    best, threshold, lost, stopped = 1.0, 0.0, 0, 0
    for r in rows:
        error = lost / good + 1 - stopped / bad
        if error < best:
            best, threshold = error, (r[0] - 0.5) * 4 / BINS
        lost, stopped = lost + r[1], stopped + r[2]
    return threshold


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row.

    The verdict is the longest fitting rule's, else the models'.  A null URL counts as an
    empty one.  Rows may repeat an id and are judged one by one.  Without training URLs of both kinds all scores are
    near 0 and URLs without a rule are allowed.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"), _symbols(url).alias("symbols"))
    rows = rows.withColumn("found", matching_rule(rules)).withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "urls")
    ruled = rows.where("found IS NOT NULL").withColumn("allowed", F.col("found.verdict") == "allow")
    model = F.broadcast(stored(character_model(ruled), "url-model"))
    difference = F.avg(F.col("accepted") - F.col("rejected")).alias("score")
    scores = stored(_grams(rows, "row").join(model, "gram").groupBy("row").agg(difference), "url-scores")
    scored = rows.join(scores, "row")
    kinds = ruled.agg(F.count_if("allowed"), F.count_if(~F.col("allowed"))).first()
    least = _threshold(scored.where("found IS NOT NULL").select("score", (F.col("found.verdict") == "allow").alias("allowed"))) if all(kinds) else -1e9
    own = F.when(F.col("score") >= least, "allow").otherwise("block")
    return scored.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "score"
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL with its host, path, rule and verdict."""
    return judge_urls(table(spark, root, "pages"))
