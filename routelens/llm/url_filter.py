"""URL filter: host and path rules, and a character language model for the rest.

Two variable-order Markov models learn the characters of accepted and of rejected
URLs. A character's probability mixes the orders: what a long context has seen
counts as much as it has been seen, and shorter contexts fill in. A URL's score is
its log-likelihood under the accepted model less that under the rejected one, per
character. The score from which a URL is allowed is calibrated on labelled URLs
that the models haven't seen.

A null URL, or one without ``://``, has an empty host and path. Null and empty URLs
score 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routelens.llm.tables import written

#: Characters of context, and how often a sequence must occur to be kept.
ORDER, LEAST_COUNT = 5, 2

#: Distinct labelled URLs to learn from at most.
LABELLED = 50_000
STEPS = 400

_ABC = "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), _ABC.upper(), _ABC), F.lit(""))


def path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (like ``example.net/en/``) that fits the host or a
    parent domain of it and begins the path; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _learnt(url: Column) -> Column:
    """Whether a labelled URL trains the models; the others calibrate."""
    return F.pmod(F.xxhash64(url), F.lit(5)) != 0


@dataclass
class UrlModel:
    """Counts of character sequences in accepted and rejected URLs."""

    counts: dict[str, tuple[int, int]]
    characters: int
    threshold: float = 0.0

    def ratio(self, url: str | None) -> float:
        if not url:
            return 0.0
        text, total = "\x02" * ORDER + url + "\x03", 0.0
        none, counts = (0, 0), self.counts
        for i in range(ORDER, len(text)):
            good = bad = 1.0 / self.characters
            for n in range(ORDER + 1):
                seen = counts.get(text[i - n : i] + "\x00")
                if seen is None:
                    break
                both = counts.get(text[i - n : i + 1], none)
                good = (both[0] + 2.0 * good) / (max(seen[0], both[0]) + 2.0)
                bad = (both[1] + 2.0 * bad) / (max(seen[1], both[1]) + 2.0)
            total += math.log(good / bad)
        return total / (len(url) + 1)

    def score(self, url: Column) -> Column:
        def scored(urls: pa.Array) -> pa.Array:
            return pa.array([self.ratio(u.as_py()) for u in urls], pa.float64())

        return F.arrow_udf(scored, "double")(url)

    def allows(self, url: Column) -> Column:
        return self.score(url) >= self.threshold


def fit_url_model(labelled: DataFrame, most: int = LABELLED) -> UrlModel:
    """Learn from URLs (`url`) labelled `accepted` true or false.

    Each distinct URL counts once. Of more than `most`, those with the least hashes are
    taken, a sample that doesn't depend on how often or in which order URLs come. So the
    model that tasks receive stays small, and is the same for a table and copies of it.
    """
    labelled = labelled.where("url is not null and accepted is not null").select("url", "accepted").distinct()
    labelled = written(labelled.orderBy(F.xxhash64("url", F.lit("sample")), "url", "accepted").limit(most), "labelled-urls")
    text = F.concat(F.lit("\x02" * ORDER), "url", F.lit("\x03"))
    at = F.explode(F.sequence(F.lit(ORDER + 1), F.length("text")))
    positions = labelled.where(_learnt(F.col("url"))).select(text.alias("text"), "accepted").select("text", "accepted", at.alias("at"))
    # Each position counts its character after 0 to ORDER characters of context,
    # and the context itself, marked by a trailing zero.
    sequences = F.array(
        *(F.substr("text", F.col("at") - n, F.lit(n + 1)) for n in range(ORDER + 1)),
        *(F.concat(F.substr("text", F.col("at") - n, F.lit(n)), F.lit("\x00")) for n in range(ORDER + 1)),
    )
    counted = (
        positions.select(F.explode(sequences).alias("sequence"), "accepted")
        .groupBy("sequence")
        .agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    )
    kept = counted.where((F.col("good") + F.col("bad")) >= LEAST_COUNT).toArrow().to_pydict()
    counts = dict(zip(kept["sequence"], zip(kept["good"], kept["bad"])))
    model = UrlModel(counts, max(2, sum(len(s) == 1 and s != "\x00" for s in counts)))

    step = F.greatest(F.lit(-STEPS), F.least(F.lit(STEPS), F.round(model.score(F.col("url")) * 100))).cast("int")
    held = labelled.where(~_learnt(F.col("url"))).select("accepted", step.alias("step")).groupBy("accepted", "step").count().collect()
    total = {a: sum(n for b, _, n in held if b == a) for a in (True, False)}
    if min(total.values()):
        def balance(cut: int) -> float:
            return sum(n / total[a] for a, s, n in held if (s >= cut) == a)

        best = max(map(balance, range(-STEPS, STEPS + 2)))
        cuts = [c for c in range(-STEPS, STEPS + 2) if balance(c) == best]
        model.threshold = (cuts[len(cuts) // 2] - 0.5) / 100
    return model
