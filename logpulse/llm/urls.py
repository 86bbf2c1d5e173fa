"""URL filters: rules by host and path, spread over pages that are the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import read_table, settle
from logpulse.llm.components import connected_components

#: Verdict and rule; a rule is a host, which stands for its subdomains too, and the start of a path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LOCATION = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Host in lower case; empty without `://`."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _LOCATION, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Path without query and fragment; empty without `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _LOCATION, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits, as struct (length, rule, verdict); null if none does."""
    def fit(verdict: str, rule: str) -> Column:
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        return F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                     F.lit(verdict).alias("verdict")))

    return F.array_max(F.array(*[fit(verdict, rule) for verdict, rule in rules]))


def plain_url(url: Column) -> Column:
    """One spelling of a page's address.

    Scheme, `www.` or `m.`, fragment, a final `/` and `.html` are dropped:
    sites redirect these variants to one address.  The query stays, as it may name another page.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1)
    return F.concat(F.lit("https://"), host, F.regexp_replace(path_of(url), r"(\.html?)?/*$", ""), query)


def resolved(target: Column, url: Column) -> Column:
    """The address that a link on the page `url` leads to; null if the page has no address or the link no target."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(url), r"(?s)^(.*/)", 1)
    return (F.when((target == "") | target.rlike("(?i)^(mailto|javascript|data):"), None)
            .when(target.contains("://"), target)
            .when(site == "", None)
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(site, path_of(url), target))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))


def _node(url: Column) -> Column:
    return F.xxhash64(url)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, url: str = "url", html: str = "html",
               redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by rules, and by the rules that fit its aliases.

    Returns struct `page` (the columns of `pages` without `html`), host, path, rule and verdict.

    The longest rule that fits a page decides it.  Pages without a rule take the
    verdict of their aliases: allow if an allow rule fits any of them, else
    block if a block rule does, else allow.  Aliases are all addresses joined by
    redirects (optional table from_url, to_url), canonical links and refresh
    redirects in the html, relative ones included, and the plain spelling of an address.

    A null or malformed url has empty host and path, no rule and no alias, and
    is allowed.  Repeated pages are judged alike.  Addresses are
    nodes by their 64-bit hash.
    """
    address = F.col(url)
    targets = F.array(*[resolved(F.regexp_extract(html, link, 1), address) for link in (_CANONICAL, _REFRESH)])
    known = settle(
        pages.select(F.struct(*[F.col(c) for c in pages.columns if c != html]).alias("page"),
                     host_of(address).alias("host"), path_of(address).alias("path"),
                     _node(address).alias("node"), _node(plain_url(address)).alias("plain"),
                     F.transform(F.filter(targets, lambda t: t.isNotNull()),
                                 lambda t: F.array(_node(t), _node(plain_url(t)))).alias("targets"))
        .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)), "judged-urls")
    named = known.where(F.col("host") != "")
    links = named.select(F.col("node").alias("a"), F.explode(
        F.concat(F.array("plain"), F.flatten("targets"))).alias("b"))
    if redirects is not None:
        ends = redirects.select(F.col("from_url").alias("f"), F.col("to_url").alias("t"))
        links = links.union(ends.select(_node(F.col("f")), _node(F.col("t"))))
        links = links.union(ends.select(_node(F.col("f")), _node(plain_url(F.col("f")))))
        links = links.union(ends.select(_node(F.col("t")), _node(plain_url(F.col("t")))))
    labels = settle(connected_components(links), "aliases")
    labelled = known.join(labels, "node", "left")
    by_component = settle(
        labelled.where(F.col("fit").isNotNull() & F.col("component").isNotNull())
        .groupBy("component").agg(F.min("fit.verdict").alias("inherited")), "inherited-verdicts")
    verdict = F.coalesce("fit.verdict", "inherited", F.lit("allow"))
    return labelled.join(by_component, "component", "left").select(
        "page", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages).select("page.page_id", "host", "path", "rule", "verdict")
