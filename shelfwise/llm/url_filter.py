"""URL filter: host and path rules, and a character language-model ratio for the rest.

The models learn from example URLs that the caller accepted or rejected. Without
such a table, URLs whose host has a word known from spam are the rejected
examples and all others the accepted ones. Rules only override verdicts: they
often stand for a whole country or language, whose endings say nothing about
other URLs. One
Markov model of characters is counted for each side. A character's probability
given its last characters is mixed with those given fewer of them, so rare
contexts fall back smoothly. The mean log ratio per character is compared with a
threshold taken from the accepted examples, or with 0 where that is lower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import ascii_lower, read_table, stored
from shelfwise.operators.broadcast import broadcast_if_small

#: (verdict, host and path). A rule fits its host and all subdomains where the path starts with the rule's.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
#: Whole words of a host, between characters that are no letters.
SPAM_WORDS = ("bets", "casino", "loans", "pills", "spam", "xxx")
#: Characters of context at most.
ORDER = 4
#: Weight of the shorter context's probability, in observations.
PRIOR = 2.0
#: Least share of accepted examples that the threshold lets through.
ACCEPTED_SHARE = 0.98


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of a URL; both empty for null or without ``://``."""
    whole = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(whole, pattern, 1)), F.regexp_extract(whole, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]], what: int) -> Column:
    """Verdict (``what`` 0) or text (1) of the longest rule that fits; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rest = rule[1].partition("/")
        fit = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(slash + rest))
        fits.append(F.when(fit, F.lit(rule[what])))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(texts: DataFrame, *keep: str) -> DataFrame:
    """Every character of ``text`` with the ``ORDER`` characters before it, as ``gram``."""
    padded = texts.select(*keep, F.concat(F.lit("\n" * ORDER), "text", F.lit("\n")).alias("padded"))
    places = F.sequence(F.lit(1), F.length("padded") - ORDER)
    return padded.select(*keep, F.explode_outer(F.transform(places, lambda i: F.substring("padded", i, F.lit(ORDER + 1)))).alias("gram"))


def character_ratios(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``ratio`` of every ``gram`` in ``texts`` (``text``, ``accepted``, ``rejected``: examples that it stands for).

    The ratio is the log-probability of the last character given the others in
    the rejected model, less that in the accepted model.
    """
    counts = _grams(texts, "accepted", "rejected").groupBy("gram").agg(F.sum("accepted").alias("a"), F.sum("rejected").alias("r"))
    table = stored(spark, counts, "grams").select("gram", *[F.lit(1 / 256).alias(f"p_{s}") for s in "ar"])
    counts = stored(spark, counts, "gram_counts")
    for order in range(ORDER + 1):
        gram, context = F.right("gram", F.lit(order + 1)), F.substring("gram", ORDER + 1 - order, order)
        seen = counts.groupBy(gram.alias("end")).agg(F.sum("a").alias("n_a"), F.sum("r").alias("n_r"))
        total = counts.groupBy(context.alias("context")).agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
        joined = table.withColumns({"end": gram, "context": context}).join(seen, "end").join(total, "context")
        mixed = [((F.col(f"n_{s}") + PRIOR * F.col(f"p_{s}")) / (F.col(f"all_{s}") + PRIOR)).alias(f"p_{s}") for s in "ar"]
        table = joined.select("gram", *mixed)
    return table.select("gram", F.log(F.col("p_r") / F.col("p_a")).alias("ratio"))


def has_word(host: Column, words: tuple[str, ...]) -> Column:
    """True where one of ``words`` stands in ``host`` as a whole word, so ``bets`` is not found in ``alphabets``."""
    parts = F.split(host, "[^a-z]+")
    return F.arrays_overlap(parts, F.array(*[F.lit(w) for w in words])) if words else F.lit(False)


def filter_urls(
    spark: SparkSession,
    pages: DataFrame,
    rules: list[tuple[str, str]] | None = None,
    spam_words: tuple[str, ...] = SPAM_WORDS,
    holdout: Column | None = None,
    examples: DataFrame | None = None,
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row of ``pages``.

    ``examples`` (``url``, ``accepted`` true or false) are what the models learn
    from. Without it they learn from ``pages``, judged by ``spam_words``, leaving
    out the rows that ``holdout`` marks. ``score`` is the mean log ratio per
    character less the threshold; where it is positive, the URL is blocked. A
    rule overrides it. Without accepted or without rejected examples no URL is
    blocked by its score. A null or broken url has an empty host and path and is
    judged as the empty text; examples with a null in either column are left out.
    """
    rules = rules or RULES
    host, path = url_parts(F.col("url"))
    learnt = F.lit(True) if holdout is None else ~F.coalesce(holdout, F.lit(False))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"), learnt.alias("learnt"))
    ruled = parted.withColumns(
        {
            "rule": longest_rule(F.col("host"), F.col("path"), rules, 1),
            "ruled": longest_rule(F.col("host"), F.col("path"), rules, 0),
            "text": F.concat("host", "path"),
        }
    )
    if examples is None:
        spam = has_word(F.col("host"), spam_words)
        marked = ruled.select("text", (F.col("learnt") & ~spam).alias("good"), (F.col("learnt") & spam).alias("bad"))
    else:
        given = examples.where(F.col("url").isNotNull() & F.col("accepted").isNotNull())
        given = given.select(F.concat(host, path).alias("text"), F.col("accepted").alias("good"), (~F.col("accepted")).alias("bad"))
        marked = given.unionByName(ruled.select("text", F.lit(False).alias("good"), F.lit(False).alias("bad")))
    examples = marked.groupBy("text").agg(
        F.sum(F.col("good").cast("long")).alias("accepted"), F.sum(F.col("bad").cast("long")).alias("rejected")
    )
    texts = stored(spark, examples, "urls")
    ratios = broadcast_if_small(character_ratios(spark, texts))
    scores = _grams(texts, "text", "accepted", "rejected").join(ratios, "gram").groupBy("text", "accepted", "rejected")
    scores = stored(spark, scores.agg(F.avg("ratio").alias("ratio")), "scores")
    limit = scores.where("accepted > 0").agg(F.percentile_approx("ratio", ACCEPTED_SHARE, F.lit(10_000)).alias("limit"))
    one_sided = scores.agg(F.coalesce(F.sum("rejected"), F.lit(0)).alias("n_rejected"))
    # Never below 0, where a URL is likelier accepted than rejected.
    two_sided = (F.col("n_rejected") > 0) & F.col("limit").isNotNull()
    at_least = F.when(two_sided, F.greatest("limit", F.lit(0.0)))
    threshold = F.broadcast(limit.crossJoin(one_sided).select(at_least.alias("limit")))
    judged = scores.select("text", "ratio").join(threshold)
    score = F.coalesce(F.col("ratio") - F.col("limit"), F.lit(0.0))
    by_score = F.when(F.col("score") > 0, "block").otherwise("allow")
    out = ruled.join(judged.select("text", score.alias("score")), "text")
    return out.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_score).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    return filter_urls(spark, read_table(spark, data_dir, "pages"))
