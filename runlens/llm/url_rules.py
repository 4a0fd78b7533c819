"""Allow and block rules for URLs, looked up by hashed host and path expressions.

A URL is expanded into every host suffix combined with every path prefix that a
rule could name.  The expressions are joined with the rules on the first four
bytes of their SHA-256 digests; the full digests are then compared, and of the
rules that fit, the longest one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Verdict, host (with its subdomains) and path prefix of each rule.
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
DEFAULT_VERDICT = "allow"

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), *_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = DEFAULT_RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def _expressions(depths: Column) -> Column:
    """Host suffixes at dots, joined with path prefixes that end in a slash."""
    labels = F.split("host", r"\.")
    segments = F.split("path", "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), depths.host)),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."))
    # The last segment has no slash behind it; a path without a slash has no prefix.
    paths = F.when(F.size(segments) > 1, F.transform(
        F.sequence(F.lit(1), F.least(F.size(segments) - 1, depths.path)),
        lambda n: F.concat(F.array_join(F.slice(segments, 1, n), "/"), F.lit("/"))))
    return F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url",
               default_verdict: str = DEFAULT_VERDICT) -> DataFrame:
    """Judge every row's URL: its columns with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``.  A rule covers its host and
    all subdomains, where the URL's path starts with the rule's, which must begin
    and end with a slash (other rules are ignored).  The longest fitting rule wins;
    of equally long ones the one with the longer host, then ``block``.  Without a
    fitting rule, ``rule`` is null and the verdict is ``default_verdict``; so it is
    for null URLs and those without ``://``, whose host and path are empty.
    Columns of ``pages`` that have the names of new columns are replaced.
    Each different URL is judged once, however many rows have it.
    """
    rules = (rules.where("host IS NOT NULL AND path LIKE '/%' AND path LIKE '%/' AND verdict IS NOT NULL")
             .select("verdict", F.translate("host", *_LOWER).alias("rule_host"), F.col("path").alias("rule_path"))
             .withColumn("rule", F.concat("rule_host", "rule_path"))
             .withColumn("rule_digest", F.sha2("rule", 256))
             .withColumn("short", F.substring("rule_digest", 1, 8)))
    # Longer expressions than the rules have cannot match, so they are not made.
    depths = rules.agg(F.struct(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(1)).alias("host"),
        F.coalesce(F.max(F.size(F.split("rule_path", "/")) - 1), F.lit(1)).alias("path"))).first()[0]
    url = F.col("url")
    places = (pages.select(F.col(url_column).alias("url")).select(url_host(url).alias("host"), url_path(url).alias("path"))
              .where("host <> ''").distinct())
    judged = (places
              .withColumn("expression", F.explode(_expressions(F.struct(
                  F.lit(depths.host).alias("host"), F.lit(depths.path).alias("path")))))
              .withColumn("digest", F.sha2("expression", 256))
              .withColumn("short", F.substring("digest", 1, 8))
              .join(rules, "short").where("digest = rule_digest")
              .groupBy("host", "path")
              .agg(F.max(F.struct(F.length("rule").alias("size"), F.length("rule_host").alias("host_size"),
                                  (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")).alias("best"))
              .select(F.col("host").alias("judged_host"), F.col("path").alias("judged_path"), "best"))
    new = ("host", "path", "rule", "verdict")
    kept = [pages[c].alias(f"page_{i}") for i, c in enumerate(pages.columns)]
    names = [(f"page_{i}", c) for i, c in enumerate(pages.columns) if c not in new]
    rows = pages.select(*kept, url_host(pages[url_column]).alias("host"), url_path(pages[url_column]).alias("path"))
    return (rows.join(judged, (rows.host == judged.judged_host) & (rows.path == judged.judged_path), "left")
            .select(*(F.col(position).alias(name) for position, name in names), "host", "path",
                    F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default_verdict)).alias("verdict")))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page of the pages table by its URL."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")
