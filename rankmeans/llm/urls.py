"""URL filtering by host and path rules and, where no rule fits, by a path-template tree.

Pages that rules decide are labelled by them, and all others by the quality of
their text.  Every host has a tree of
path segments.  Numbers and identifiers, and segments that hardly ever repeat,
become wildcards; branches whose labelled shares do not differ beyond chance
from their parent's are merged.  A template is rejected when its smoothed share
of blocked pages is high enough, and all its pages with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmeans.llm.common import read_table, saved
from rankmeans.llm.quality import fit_quality, quality_score

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What is known of some sites, as ``host/path`` with the verdict for all pages below.
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

#: Levels of the tree; what lies deeper belongs to the last one.
MAX_DEPTH = 8
#: A parent with more children than this, each seen fewer than four times on average, has variable children.
WIDE = 20
#: Labelled pages, half of them blocked, that every template starts from.
PRIOR_PAGES = 5.0
REJECT_SHARE = 0.8
#: Quality of a page's text below which the page counts as blocked for its template.
POOR = 0.5
#: What a page does not show as text.
MARKUP = r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule whose host is the page's or above it and whose path starts the page's, or null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        at, slash, below = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + below)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def shaped_segments(path: Column) -> Column:
    """Path segments with digits runs and long hexadecimal names written as ``#``."""
    plain = F.regexp_replace(path, r"(?<=/)(?=[^/]*[0-9])[0-9a-fA-F-]{16,}(?=[/.]|$)|[0-9]+", "#")
    parts = F.filter(F.split(plain, "/"), lambda s: s != "")
    rest = F.when(F.size(parts) > MAX_DEPTH, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>"))
    return F.concat(F.slice(parts, 1, MAX_DEPTH), rest)


def template_verdicts(pages: DataFrame) -> DataFrame:
    """Judge every template of ``host, segments`` from the pages' ``label`` (1 blocked, 0 allowed, null unknown).

    Returns ``host, segments, template, purity, rejected`` for each distinct
    pair.  A template without labelled pages has a purity of a half and stays.
    """
    blocked, labelled = F.sum("label").alias("blocked"), F.count("label").alias("labelled")
    tree = saved(
        pages.groupBy("host", "segments")
        .agg(F.count("*").alias("pages"), labelled, F.coalesce(blocked, F.lit(0)).alias("blocked"))
        .withColumn("template", F.lit("")),
        "url-tree",
    )
    totals = F.sum("pages").alias("pages"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")
    depth = tree.agg(F.max(F.size("segments"))).first()[0]
    siblings = Window.partitionBy("host", "template")
    for level in range(depth or 0):
        tree = tree.withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        children = tree.groupBy("host", "template", "segment").agg(*totals)
        of_parent = {c: F.sum(c).over(siblings) for c in ("pages", "labelled", "blocked")}
        n = F.count("*").over(siblings)
        variable = (n > WIDE) & (n * 4 > of_parent["pages"])
        expected = (of_parent["blocked"] + 1) / (of_parent["labelled"] + 2)
        chance = 2 * F.sqrt(expected * (1 - expected) / F.col("labelled"))
        alike = (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.col("labelled") - expected) <= chance)
        children = children.select(
            "host", "template", "segment",
            F.when(F.col("segment") == "", "").when(variable | alike, "*").otherwise(F.col("segment")).alias("name"),
        )
        tree = saved(
            tree.join(children, ["host", "template", "segment"])
            .withColumn("template", F.concat("template", F.lit("/"), "name"))
            .drop("segment", "name"),
            "url-tree",
        )
    of_template = tree.groupBy("host", "template").agg(*totals)
    purity = (F.col("blocked") + PRIOR_PAGES / 2) / (F.col("labelled") + PRIOR_PAGES)
    judged = of_template.select("host", "template", purity.alias("purity"))
    return tree.select("host", "segments", "template").join(judged, ["host", "template"]).withColumn(
        "rejected", F.col("purity") >= REJECT_SHARE
    )


def page_text(html: Column) -> Column:
    """The text that a page shows, without its menus."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), MARKUP, " "), r"\s+", " "))


def judge_urls(
    pages: DataFrame, id_col: str, url_col: str, rules: tuple[tuple[str, str], ...] = SITE_RULES, poor: Column | None = None
) -> DataFrame:
    """Allow or block each page's url.

    ``poor`` tells whether a page is bad by its content; templates learn from it
    where no rule fits.  Null means unknown.

    Returns ``id_col, host, path, rule, verdict, template, purity``, a row for
    each input row; other columns are looked at only by ``poor``.  Null urls and urls
    without ``://`` have an empty host and path and are judged like any others.
    """
    verdicts = F.create_map(*[F.lit(x) for pair in rules for x in pair]) if rules else F.create_map().cast("map<string,string>")
    poor = F.lit(None) if poor is None else poor
    page = pages.select(
        F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"), poor.cast("long").alias("poor")
    )
    page = page.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    page = page.withColumn("ruled", F.get(F.filter(F.array(verdicts[F.col("rule")]), lambda v: v.isNotNull()), F.lit(0)))
    page = page.withColumn("segments", shaped_segments(F.col("path")))
    label = F.coalesce((F.col("ruled") == "block").cast("long"), "poor").alias("label")
    learned = template_verdicts(page.select("host", "segments", label))
    return page.join(learned, ["host", "segments"], "left").select(
        id_col, "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
        "template", "purity",
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every crawled page."""
    net = fit_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    poor = None if net is None else quality_score(page_text(F.col("html")), net) < POOR
    return judge_urls(read_table(spark, data_dir, "pages"), "page_id", "url", poor=poor)
