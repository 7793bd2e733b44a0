"""Allow and block decisions for URLs, shared by all URLs that lead to one page.

Rules name a host and the start of a path.  URLs that redirect to each other or name a
common canonical URL form a class, found as connected components; a URL that no rule fits
takes the decision of its class, in which an allow rule outweighs any block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.components import connected_components, stored
from martkit.operators.joins import bounded_broadcast
from martkit.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Host, start of the path, verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# "../" in a link is followed up to so many folders.
UPWARD_STEPS = 4


def _after_scheme(url: Column) -> Column:
    return F.coalesce(F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))), F.lit(""))


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def rule_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` of the longest rule that fits each URL; URLs without one are left out.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and every
    subdomain if the URL's path starts with the rule's.  Of equally long rules an allow
    wins.
    """
    rules = bounded_broadcast(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"))
    domains = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    asked = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).select("url", "path", F.explode(domains).alias("domain"))
    fits = asked.join(rules, (F.col("domain") == F.col("rule_host")) & F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allow"), rule.alias("rule"), "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def resolved_link(url: Column, link: Column) -> Column:
    """The address that ``link`` means on the page ``url``: absolute, or relative to its scheme, site, page or folder."""
    site, path = F.regexp_extract(url, "^[^:]*://[^/?#]*", 0), url_path(url)
    folder = F.concat(site, F.coalesce(F.nullif(F.regexp_extract(path, "^.*/", 0), F.lit("")), F.lit("/")))
    whole = (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(F.regexp_extract(url, "^[^:]*:", 0), link))
             .when(link.startswith("/"), F.concat(site, link)).when(link.startswith("?"), F.concat(site, path, link))
             .when(link.startswith("#"), url).otherwise(F.concat(folder, F.regexp_replace(link, "^([.]/)+", ""))))
    for _ in range(UPWARD_STEPS):
        whole = F.regexp_replace(whole, "(?<=[^/:]/)(?![.][.]/)[^/?#]+/[.][.]/", "")
    return whole


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, other)``: canonical links and refresh redirects that pages declare in their HTML."""
    html, url = F.col(html_col), F.col(url_col)
    canonical = F.regexp_extract(F.regexp_extract(html, "(?i)<link\\s[^>]*rel\\s*=\\s*[\"']?canonical[^>]*>", 0), "(?i)href\\s*=\\s*[\"']?([^\"'\\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, "(?i)<meta\\s[^>]*http-equiv\\s*=\\s*[\"']?refresh[^>]*>", 0), "(?i)url\\s*=\\s*[\"']?([^\"'\\s>]+)", 1)
    links = pages.select(url.alias("url"), F.explode(F.array(canonical, refresh)).alias("other")).where("other <> ''")
    return links.select("url", resolved_link(F.col("url"), F.replace("other", F.lit("&amp;"), F.lit("&"))).alias("other"))


def usual_redirects(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """``(url, other)``: where sites send the forms of an address.

    That is the https address without ``www.`` or ``m.``, campaign parameters, fragment and
    closing slash.
    """
    url = F.col(url_col)
    query = F.regexp_extract(_after_scheme(url), "^[^?#]*([?][^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, "(?<=[?&])utm_[^&]*(&|$)", ""), "[?&]$", "")
    other = F.concat(F.lit("https://"), F.regexp_replace(url_host(url), "^(www|m)[.]", ""), F.regexp_replace(url_path(url), "/$", ""), kept)
    return urls.where(F.locate("://", url) > 0).select(url.alias("url"), other.alias("other")).where("url <> other")


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame, default: str = "allow") -> DataFrame:
    """``(url, rule, verdict, inherited)`` for every distinct URL of ``urls``.

    ``links`` are pairs of URLs that lead to the same page.  Without a fitting rule of its
    own, a URL is allowed if any URL of its class is allowed by a rule, else blocked if any
    is blocked, else it gets ``default``.  Links with a null end count for nothing, and a
    null URL isn't judged.  Empty tables give no decisions.
    """
    urls = urls.select("url").where("url is not null").distinct()
    classes = stored(connected_components(links), "url_classes")
    ruled = stored(rule_verdicts(urls.union(classes.select("node")).distinct(), rules), "ruled_urls")
    decided = stored(
        classes.join(ruled, F.col("node") == F.col("url")).groupBy("component")
        .agg(F.max(F.col("verdict") == "allow").alias("allowed")), "decided_classes")
    inherited = classes.join(decided, "component").select(F.col("node").alias("alias"), F.when(F.col("allowed"), "allow").otherwise("block").alias("inherited"))
    return (urls.join(ruled, "url", "left").join(inherited, F.col("url") == F.col("alias"), "left")
            .select("url", "rule", F.coalesce("verdict", "inherited", F.lit(default)).alias("verdict"),
                    (F.col("verdict").isNull() & F.col("inherited").isNotNull()).alias("inherited")))


def run_page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL under ``RULES``, shared among redirects and canonical links."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    links = reduce(DataFrame.union, [declared_links(pages), usual_redirects(pages)])
    verdicts = stored(judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"), links), "url_verdicts")
    url = F.col("url")
    return pages.select("page_id", "url").join(verdicts, "url", "left").select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.coalesce("inherited", F.lit(False)).alias("inherited"))
