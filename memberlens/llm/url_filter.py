"""URL filter: host rules first, then a ratio of two character language models.

The urls that a rule decides train two smoothed variable-order Markov models,
one for accepted and one for rejected urls. Every other url is judged by the
difference of its log-likelihoods per character, against a threshold that is
calibrated on all ruled urls.

A model is a table of character runs with their counts, built by Spark from
every url and joined with the urls' own runs, so it may grow with the corpus.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.tables import corpus_table, written

CONTEXT = 5
SCORE_STEPS = 200  # histogram cells per unit of score when calibrating
ALLOW, BLOCK = "allow", "block"

SITE_RULES = [
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path``; both are empty where the url has no ``://``."""
    start = F.locate("://", F.col("url"))
    rest = F.when(start > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    address = F.regexp_extract(rest, r"^[^?#]*", 0)
    host = F.regexp_extract(address, r"^[^/]*", 0)
    return pages.withColumns(
        {
            "host": F.translate(host, ascii_uppercase, ascii_lowercase),
            "path": F.substring(address, F.char_length(host) + 1, F.char_length(address)),
        }
    )


def with_rule(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Adds ``rule`` and ``ruled`` (its verdict): the longest rule for the host, or a parent domain, and path."""
    rule = ruled = None
    for text, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, path = text.partition("/")
        fits = ((F.col("host") == domain) | F.endswith("host", F.lit(f".{domain}"))) & F.startswith("path", F.lit(slash + path))
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        ruled = F.when(fits, verdict) if ruled is None else ruled.when(fits, verdict)
    nothing = F.lit(None).cast("string")
    return pages.withColumns({"rule": nothing if rule is None else rule, "ruled": nothing if ruled is None else ruled})


def _runs(urls: DataFrame, context: int) -> DataFrame:
    """One row per character of each url: ``run``, the character with those before it."""
    padded = F.concat(F.lit(" " * context), F.lower("url"))
    places = F.sequence(F.lit(1), F.char_length("url"))
    return urls.withColumn("at", F.explode(F.when(F.char_length("url") > 0, places))).select(
        *urls.columns, F.substring(padded, F.col("at"), F.lit(context + 1)).alias("run")
    )


def run_scores(runs: DataFrame, context: int) -> DataFrame:
    """(run, score): log-likelihood of its last character among accepted less that among rejected urls.

    ``runs`` has (run, accepted, rejected), the counts of every run of
    ``context`` + 1 characters. Each order of the models is smoothed with the
    next lower one by the number of different characters seen after the same
    context (Witten and Bell); the lowest is uniform over 256 characters.
    """
    lower = None
    for order in range(context + 1):
        counts = runs.groupBy(F.expr(f"right(run, {order + 1})").alias("run")).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
        )
        before = F.expr(f"left(run, {order})").alias("before")
        totals = counts.groupBy(before).agg(
            *[F.sum(c).alias(f"all_{c}") for c in ("accepted", "rejected")],
            *[F.count(F.when(F.col(c) > 0, 1)).alias(f"kinds_{c}") for c in ("accepted", "rejected")],
        )
        joined = counts.select("*", before, F.expr(f"right(run, {order})").alias("shorter")).join(totals, "before")
        if lower is not None:
            joined = joined.join(lower, "shorter")

        def smoothed(kind: str, base: Column) -> Column:
            seen, kinds = F.col(f"all_{kind}"), F.col(f"kinds_{kind}")
            return F.when(seen == 0, base).otherwise((F.col(kind) + kinds * base) / (seen + kinds))

        uniform = F.lit(1 / 256)
        chances = [
            smoothed(kind, uniform if lower is None else F.col(f"p_{kind}")).alias(f"p_{kind}")
            for kind in ("accepted", "rejected")
        ]
        lower = written(joined.select(F.col("run").alias("shorter"), *chances), f"url-model-{order}")
    return lower.select(F.col("shorter").alias("run"), F.log(F.col("p_accepted") / F.col("p_rejected")).alias("score"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates accepted from rejected urls, both kinds weighing the same.

    ``scored`` has (score, ruled). Works on a histogram, whose size depends on
    the range of scores alone. Without both kinds nothing is rejected.
    """
    cells = scored.groupBy(F.floor(F.col("score") * SCORE_STEPS).alias("cell")).agg(
        *[F.count(F.when(F.col("ruled") == kind, 1)).alias(kind) for kind in (ALLOW, BLOCK)]
    )
    rows = sorted(cells.collect())
    allowed, blocked = sum(r[ALLOW] for r in rows), sum(r[BLOCK] for r in rows)
    if not allowed or not blocked:
        return float("-inf")
    best, threshold, balance = 0.0, float("-inf"), 0.0
    for row in rows:
        balance += row[BLOCK] / blocked - row[ALLOW] / allowed
        if balance > best:
            best, threshold = balance, (row["cell"] + 1) / SCORE_STEPS
    return threshold


def judged_urls(pages: DataFrame, rules: list[tuple[str, str]], context: int = CONTEXT) -> DataFrame:
    """A verdict on the url of every page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``score`` (accepted less rejected log-likelihood per character) and
    ``verdict``: that of the longest rule that fits, else ``block`` if the
    score is below the calibrated threshold and ``allow`` if not. ``rules``
    is a short list of (``domain/path``, verdict).

    A null or empty url has no score and is allowed. Equal urls are scored
    once. Other columns are not read.
    """
    parts = with_rule(with_host_and_path(pages.select(F.col("page_id").cast("long"), "url")), rules)
    urls = written(
        parts.where("url is not null").groupBy(F.xxhash64("url").alias("key"), "url").agg(F.first("ruled").alias("ruled")),
        "urls",
    )
    runs = _runs(urls, context)
    counted = runs.groupBy("run").agg(
        F.count(F.when(F.col("ruled") == ALLOW, 1)).alias("accepted"),
        F.count(F.when(F.col("ruled") == BLOCK, 1)).alias("rejected"),
    )
    scores = run_scores(written(counted, "url-runs"), context)
    scored = written(
        runs.select("key", "ruled", "run").join(scores, "run").groupBy("key").agg(
            F.avg("score").alias("score"), F.first("ruled").alias("ruled")
        ),
        "url-scores",
    )
    threshold = calibrated_threshold(scored.where("ruled is not null"))
    judged = F.when(F.col("score") < threshold, BLOCK).otherwise(ALLOW)
    return (
        parts.withColumn("key", F.xxhash64("url"))
        .join(scored.select("key", "score"), "key", "left")
        .select("page_id", "host", "path", "rule", "score", F.coalesce("ruled", judged).alias("verdict"))
    )


def judged_urls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judged_urls(corpus_table(spark, source_dir, "pages"), SITE_RULES)
