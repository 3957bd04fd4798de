"""URL filtering: explicit rules first, mined association rules for all other URLs.

An explicit rule is a host and a path. It fits URLs of that host and its
subdomains whose path starts with the rule's, and the longest fitting rule
decides. The URLs so decided are the labels that FP-growth mines: which
combinations of URL tokens (scheme, subdomain, domain endings, path folders,
query keys) go with which verdict. Tokens that always occur together are mined
as one unit, since each further one would double the number of equal rules.
Mined rules are kept from a least support and confidence on. To judge a URL,
every mined rule is indexed under its rarest unit, looked up by the URL's tokens
and then checked in full, where one token of a unit is enough; of those that fit
the most confident decides, then the best supported, then the one with most of
the URL's tokens, then the last by name. A URL without a fitting rule is allowed.

Defined cases: a null URL and one without ``://`` have an empty host and path,
fit no explicit rule and have no tokens, so they are allowed; when the explicit
rules decide no URL, nothing is mined.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.sources.storage import stage

#: (pattern as ``host/path``, verdict).
RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.8
DEFAULT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def explicit_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, or null."""
    fitting = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, folder = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + folder)
        fitting.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a URL; runs of digits become ``#`` so that page numbers don't matter."""
    labels = F.split(host, r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(labels, i, 1000), "."))
    )
    folders = F.transform(
        F.filter(F.split(path, "/"), lambda s: s != ""),
        lambda s: F.concat(F.lit("folder:"), F.regexp_replace(s, "[0-9]+", "#")),
    )
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), 1), lambda k: F.concat(F.lit("key:"), k))
    scheme = F.array(F.concat(F.lit("scheme:"), F.substring_index(url, "://", 1)), F.concat(F.lit("first:"), labels[0]))
    return F.when(host != "", F.array_sort(F.array_distinct(F.concat(endings, folders, keys, scheme)))).otherwise(
        F.array().cast("array<string>")
    )


def merge_companions(sets: DataFrame, min_urls: float) -> DataFrame:
    """``token``, ``unit`` and ``urls`` of tokens in at least ``min_urls`` URLs.

    Tokens that always occur together share a unit, named after the first of
    them. They are told by their number of URLs and a 128-bit hash over the
    distinct token sets (``tokens``, ``urls``) that hold them.
    """
    found = sets.select(
        F.explode("tokens").alias("token"), "urls",
        F.xxhash64("tokens").alias("a"), F.xxhash64(F.lit("b"), "tokens").alias("b"),
    ).groupBy("token").agg(F.sum("urls").alias("urls"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    together = found.where(F.col("urls") >= min_urls).groupBy("urls", "a", "b").agg(F.collect_list("token").alias("members"))
    return together.select(F.explode("members").alias("token"), F.array_min("members").alias("unit"), "urls")


def repeated(sets: DataFrame, step: int = 10_000) -> DataFrame:
    """Every row as often as its ``urls`` says, a frequent one from several tasks."""
    parts = sets.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("urls") - 1, F.lit(step).cast("long"))))
    copies = F.array_repeat(F.lit(1), F.least(F.col("urls") - F.col("start"), F.lit(step)).cast("int"))
    return parts.repartition("start", "tokens").select("*", F.explode(copies))


def mine_rules(decided: DataFrame, min_support: float, min_confidence: float) -> tuple[DataFrame, DataFrame]:
    """Rules from units of ``tokens`` to ``verdict``, and the units.

    The rules have ``antecedent`` (units), ``verdict``, ``confidence``, ``support``
    and ``indexed``, the rarest unit; the units have ``token``, ``unit`` and ``urls``.
    Every choice of tokens from the same units has the same support, so mining
    the units finds each rule once instead of once per choice.
    """
    sets = stage(decided.groupBy("tokens", "verdict").agg(F.count("*").alias("urls")))
    total = sets.agg(F.coalesce(F.sum("urls"), F.lit(0))).first()[0]
    units = stage(merge_companions(sets.groupBy("tokens").agg(F.sum("urls").alias("urls")), min_support * total))
    named = (
        sets.select("tokens", F.explode("tokens").alias("token")).join(units, "token")
        .groupBy("tokens").agg(F.collect_set("unit").alias("units"))
    )
    verdict = F.array(F.concat(F.lit("verdict:"), "verdict"))
    items = repeated(sets.join(named, "tokens", "left")).select(
        F.when(F.col("units").isNull(), verdict).otherwise(F.concat("units", verdict)).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where("consequent[0] LIKE 'verdict:%'").select(
        "antecedent", F.substring(F.col("consequent")[0], 9, 1000).alias("verdict"), "confidence", "support"
    )
    rarest = (
        rules.select("antecedent", F.explode("antecedent").alias("unit")).distinct()
        .join(units.select("unit", "urls").distinct(), "unit")
        .groupBy("antecedent").agg(F.min(F.struct("urls", "unit"))["unit"].alias("indexed"))
    )
    return stage(rules.join(rarest, "antecedent")), units


def judge(
    pages: DataFrame,
    rules: list[tuple[str, str]] = RULES,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, the explicit ``rule`` that fits or null, and ``verdict``."""
    url = F.col("url")
    parts = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    parts = parts.withColumn("rule", explicit_rule(F.col("host"), F.col("path"), rules))
    given = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules], F.lit(None).cast("string"))
    parts = stage(parts.select(
        "page_id", "host", "path", "rule", given.alias("verdict"), url_tokens(url, F.col("host"), F.col("path")).alias("tokens")
    ))
    mined, units = mine_rules(parts.where("rule IS NOT NULL"), min_support, min_confidence)
    # Each combination of tokens is judged once, however many URLs have it. One token stands for its unit.
    open_sets = parts.where("rule IS NULL").select("tokens").distinct()
    held = (
        open_sets.select("tokens", F.explode("tokens").alias("token")).join(units, "token")
        .groupBy("tokens").agg(F.collect_list(F.struct("unit", "token")).alias("held"))
    )
    matched = F.array_sort(F.transform(F.filter("held", lambda h: F.array_contains("antecedent", h["unit"])), lambda h: h["token"]))
    best = F.max(F.struct("confidence", "support", F.size("matched").alias("size"), "matched", "verdict"))
    judged = (
        held.select("tokens", "held", F.explode(F.array_distinct("held.unit")).alias("indexed")).join(mined, "indexed")
        .where(F.size(F.array_except("antecedent", "held.unit")) == 0)
        .withColumn("matched", matched).groupBy("tokens").agg(best["verdict"].alias("mined"))
    )
    return parts.join(judged, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("rule").isNull(), F.col("mined")), F.lit(DEFAULT)).alias("verdict")
    )
