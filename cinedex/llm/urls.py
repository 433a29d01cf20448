"""URL filters: site rules first, then association rules mined from labelled urls."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedex.llm.batches import map_rows, read_table
from cinedex.session import materialize

# Site rules: host (with all its subdomains), start of the path, verdict.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
MIN_CONFIDENCE = 0.9
# Blocked urls that a mined rule must rest on, however many urls are labelled.
MIN_URLS = 20


def host_of(url: Column) -> Column:
    """Host in lower case; empty for a missing url or one without ``://``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty like ``host_of``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules: tuple = SITE_RULES) -> Column:
    """The longest fitting site rule as (rule, verdict); null when none fits."""
    found = F.lit(None)
    for of, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(of + start).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def query_of(url: Column) -> Column:
    """Query without its question mark and fragment; empty like ``host_of``."""
    return F.coalesce(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), F.lit(""))


def tokens(host: Column, path: Column, query: Column) -> Column:
    """What the miner sees of a url: host labels, path segments and query parameters.

    Digits count as one token, so page numbers don't make every url unique.
    """
    def named(mark: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(
            F.lit(mark), F.regexp_replace(p, "[0-9]+", "0")))

    return F.array_distinct(F.concat(named(".", F.split(host, r"\.")), named("/", F.split(path, "/")),
                                     named("?", F.split(query, "[&;]"))))


def longer_sets(rows: dict[str, list]) -> dict[str, list]:
    """Every set of one token more whose parts are all among a basket's ``sets``.

    ``least`` is the smallest number of allowed urls that any of the parts holds.
    """
    out: dict[str, list] = {"basket": [], "n": [], "blocked": [], "items": [], "least": []}
    for basket, n, blocked, sets in zip(rows["basket"], rows["n"], rows["blocked"], rows["sets"],
                                        strict=True):
        allowed = {tuple(s["items"]): s["allowed"] for s in sets}
        starts: dict[tuple, list] = {}
        for items in sorted(allowed):
            starts.setdefault(items[:-1], []).append(items[-1])
        for start, ends in starts.items():
            for pair in combinations(ends, 2):
                items = start + pair
                parts = [allowed.get(part) for part in combinations(items, len(items) - 1)]
                if None not in parts:
                    for name, value in zip(out, (basket, n, blocked, items, min(parts)), strict=True):
                        out[name].append(value)
    return out


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that mean block: items, and token, the rarest of them.

    ``labelled`` has tokens and blocked. At least ``min_urls`` blocked urls hold a
    rule's tokens, and ``min_confidence`` of all urls that hold them are blocked. A
    combination is left out when a part of it already is a rule.

    Combinations grow by one token at a time. One that is no rule grows on if
    enough blocked urls hold it and each of its tokens excludes some allowed url
    that the others let through: a token that excludes none could be left out of
    any rule. So tokens that always come together don't multiply.
    """
    baskets = materialize(labelled.groupBy(F.array_sort("tokens").alias("tokens")).agg(
        F.count("*").alias("n"), F.count_if("blocked").alias("blocked")).withColumn(
        "basket", F.monotonically_increasing_id()), "url-baskets")
    held = baskets.select("basket", "n", "blocked", F.explode("tokens").alias("token")).select(
        "basket", "n", "blocked", F.array("token").alias("items"), F.lit(None).cast("long").alias("least"))
    steps: list[DataFrame] = []
    while True:
        counts = materialize(held.groupBy("items").agg(
            F.sum("n").alias("n"), F.sum("blocked").alias("blocked"), F.first("least").alias("least")
        ).where(F.col("blocked") >= min_urls).select(
            "items", "n", (F.col("n") - F.col("blocked")).alias("allowed"), "least",
            (F.col("blocked") / F.col("n") >= min_confidence).alias("is_rule")), "url-sets")
        steps.append(counts)
        growing = counts.where(~F.col("is_rule") & (F.col("least").isNull() | (F.col("allowed") < F.col("least"))))
        if growing.isEmpty():
            break
        sets = held.join(growing.select("items", "allowed"), "items").groupBy("basket", "n", "blocked").agg(
            F.collect_list(F.struct("items", "allowed")).alias("sets"))
        held = materialize(map_rows(sets, longer_sets, {
            "basket": pa.int64(), "n": pa.int64(), "blocked": pa.int64(),
            "items": pa.list_(pa.string()), "least": pa.int64()}), "url-sets")
    rules = reduce(DataFrame.unionByName, steps).where("is_rule").select(
        "items", F.explode("items").alias("token"))
    alone = steps[0].select(F.col("items")[0].alias("token"), "n")
    return materialize(rules.join(alone, "token").groupBy("items").agg(
        F.min_by("token", F.struct("n", "token")).alias("token")), "url-rules")


def judge_urls(pages: DataFrame, labels: DataFrame, min_urls: int = MIN_URLS,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Allow or block every url.

    ``labels`` has page_id and blocked for some of the pages. Returns one row per
    page: page_id, host, path, rule, verdict. The longest fitting site rule
    decides where one fits; rule is null elsewhere, and the association rules
    mined from the labelled urls decide. A url that matches none is allowed, as
    is a missing url.
    """
    parsed = pages.select("page_id", "url", host_of(F.col("url")).alias("host"),
                          path_of(F.col("url")).alias("path"))
    seen = parsed.withColumn("tokens", tokens(F.col("host"), F.col("path"), query_of(F.col("url"))))
    rules = mine_rules(seen.join(labels, "page_id").select("tokens", "blocked"), min_urls, min_confidence)
    blocked = materialize(
        seen.select("url", "tokens", F.explode("tokens").alias("token")).join(rules, "token")
        .where(F.size(F.array_except("items", "tokens")) == 0).select("url").distinct(), "blocked-urls")
    mined = F.when(F.col("blocked"), "block").otherwise("allow")
    return (parsed.withColumn("site", site_rule(F.col("host"), F.col("path")))
            .join(blocked.withColumn("blocked", F.lit(True)), "url", "left")
            .select("page_id", "host", "path", F.col("site.rule").alias("rule"),
                    F.coalesce("site.verdict", mined).alias("verdict")))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url.

    A page is labelled by the row of ``labels`` with its id: one of low quality or
    toxic is to be blocked.
    """
    labels = read_table(spark, folder, "labels").groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    return judge_urls(read_table(spark, folder, "pages"), labels.where("blocked is not null"))
