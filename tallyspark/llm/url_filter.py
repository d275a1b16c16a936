"""Allow or block urls: by rules where one fits, else by two character models.

A rule ``host/path`` fits urls on its host and all subdomains whose path starts with
the rule's; the longest fitting rule decides. The urls so decided teach two
variable-order Markov models, one for accepted and one for rejected urls. Each
character is predicted from the longest context, up to ``ORDER`` characters, in which it
has been seen, smoothed by the next shorter one. The score of a url is the difference of
its log-likelihoods under the two models, divided by its length. The threshold is the
one that best separates a fifth of the decided urls that the models have not seen.

Every string of characters in those urls is part of the model, so the model grows with
them. Only its most frequent strings are broadcast, the others are joined by a shuffle.
All steps are DataFrame functions.

Edge cases: a null url, or one without ``://``, has an empty host and path; an empty url
scores 0 and is judged like the others; repeated urls are judged alike and teach once;
while only one side, or none, has urls to learn from, every score is 0 and such urls are
allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.frames import lookup, saved

ORDER = 5
# Weight, in occurrences, of the prediction from the next shorter context.
BACK_OFF = 2.0
CALIBRATION_FOLDS = 5

# (host/path, whether such urls are allowed)
RULES = (("org/", True), ("example.org/es/", False), ("example.org/en/1", False), ("com/fr/", True), ("com/de/", False))

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, bool]]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _strings(urls: DataFrame, *keep: str) -> DataFrame:
    """For each character of ``text``, the strings of 1 to ORDER + 1 characters that end with it."""
    padded = F.concat(F.lit(" " * ORDER), F.col("text"))
    # An empty text still has one place, with strings that no model knows.
    ends = F.sequence(F.lit(ORDER + 1), F.greatest(F.length(padded), F.lit(ORDER + 1)))
    places = urls.select(*keep, padded.alias("padded"), F.explode(ends).alias("end"))
    strings = [F.substring(F.col("padded"), F.col("end") - F.lit(k), F.lit(k + 1)) for k in range(ORDER + 1)]
    return places.select(*keep, F.explode(F.array(*strings)).alias("string"))


def _smoothed(own: str, in_context: str, shorter: str) -> Column:
    return (F.col(own) + BACK_OFF * F.col(shorter)) / (F.col(in_context) + BACK_OFF)


def fit_characters(urls: DataFrame) -> DataFrame:
    """(string, gain): what a string of characters adds to the log-likelihood difference.

    ``urls`` has ``text`` and the boolean ``accepted``. The gains of all known strings
    that end with a character add up to the log ratio of its two predictions.
    """
    counts = _strings(urls, "accepted").groupBy("string").agg(
        F.count_if("accepted").cast("double").alias("yes"), F.count_if(~F.col("accepted")).cast("double").alias("no")
    )
    counts = saved(counts.withColumn("size", F.length("string")))
    sums = counts.groupBy("size").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    counts = counts.join(F.broadcast(sums), "size")  # one row for each length
    known = saved(counts.where("all_yes > 0 and all_no > 0").select("string", "size", "yes", "no"))

    context = Window.partitionBy(F.expr("substring(string, 1, size - 1)"))
    known = known.withColumns({"context_yes": F.sum("yes").over(context), "context_no": F.sum("no").over(context)})
    even = {"shorter_yes": F.lit(1 / 256), "shorter_no": F.lit(1 / 256), "shorter_ratio": F.lit(0.0)}
    levels: list[DataFrame] = []
    for size in range(1, ORDER + 2):
        level = known.where(F.col("size") == size)
        if levels:
            shorter = levels[-1].select(F.col("string").alias("suffix"), *[F.col(c).alias(f"shorter_{c}") for c in ("yes", "no", "ratio")])
            level = level.join(shorter, F.expr("substring(string, 2)") == F.col("suffix"))
        else:
            level = level.withColumns(even)
        fitted = level.select(
            "string", _smoothed("yes", "context_yes", "shorter_yes").alias("yes"), _smoothed("no", "context_no", "shorter_no").alias("no"), "shorter_ratio"
        ).withColumn("ratio", F.log(F.col("yes") / F.col("no")))
        levels.append(saved(fitted.withColumn("gain", F.col("ratio") - F.col("shorter_ratio"))))
    gains = levels[0]
    for level in levels[1:]:
        gains = gains.union(level)
    return gains.select("string", "gain")


def _scored(urls: DataFrame, gains: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the score of each row."""
    # Row numbers have to stay the same in all that follows.
    numbered = saved(urls.select("text", *keep).withColumn("row", F.monotonically_increasing_id()))
    strings = _strings(numbered, "row")
    # Strings that the model does not know are looked up too, so frequent ones are found out here.
    asked = strings.groupBy("string").agg(F.count(F.lit(1)).alias("times"))
    known = saved(asked.join(gains, "string", "left"))
    sums = lookup(strings, known, "string", "times").groupBy("row").agg(F.sum("gain").alias("total"))
    score = F.coalesce("total", F.lit(0.0)) / F.greatest(F.length("text"), F.lit(1))
    return numbered.join(sums, "row", "left").select(*keep, score.alias("score"))


def best_threshold(scored: DataFrame) -> float:
    """The score from which on urls are best taken for accepted; 0 without both kinds.

    Scores are put in bins of a hundredth, so only their range bounds the work here.
    """
    bins = scored.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    no, yes = (F.coalesce(F.sum(c).over(below), F.lit(0)) / F.nullif(F.sum(c).over(everything), F.lit(0)) for c in ("no", "yes"))
    best = bins.select("bin", (no - yes).alias("gain")).where("gain is not null").orderBy(F.desc("gain"), F.abs("bin")).first()
    return best.bin / 100 if best else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, bool]] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, score."""
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = parts.withColumns({"text": F.lower(F.concat("host", "path")), "rule": fitting_rule(F.col("host"), F.col("path"), rules)})
    allowed = F.col("rule").isin([rule for rule, allow in rules if allow])
    taught = urls.where("rule is not null").select("text", allowed.alias("accepted")).distinct()
    unseen = F.crc32(F.col("text").cast("binary")) % CALIBRATION_FOLDS == 0
    gains = fit_characters(taught.where(~unseen))
    threshold = best_threshold(_scored(taught.where(unseen), gains, "accepted"))
    by_rule = F.when(F.col("rule").isNotNull(), allowed)
    verdict = F.when(F.coalesce(by_rule, F.col("score") >= threshold), F.lit("allow")).otherwise(F.lit("block"))
    return _scored(urls, gains, "page_id", "host", "path", "rule").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
