"""Rules win over templates; templates learn from the pages that rules decide."""

from __future__ import annotations

from pyspark.sql import functions as F

from rankmeans.llm import urls

RULES = (("example.com/bad/", "block"), ("example.com/", "allow"), ("org/", "block"))


def judged(spark, pages, rules=RULES):
    table = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(pages)], "page_id long, url string, host string")
    return [tuple(r) for r in urls.judge_urls(table, "page_id", "url", rules).select("host", "path", "rule", "verdict").orderBy("page_id").collect()]


def test_hosts_paths_and_longest_rule(spark):
    pages = [
        "http://www.Example.COM/bad/1?q#f", "https://example.com/bad", "https://notexample.com/bad/", "x://a.org/?/z", "http://a.org",
        None, "", "no scheme", "http://", "http://example.com/bad/1", "http://example.com/bad/1",
    ]
    assert judged(spark, pages) == [
        ("www.example.com", "/bad/1", "example.com/bad/", "block"), ("example.com", "/bad", "example.com/", "allow"),
        ("notexample.com", "/bad/", None, "allow"), ("a.org", "/", "org/", "block"), ("a.org", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("example.com", "/bad/1", "example.com/bad/", "block"), ("example.com", "/bad/1", "example.com/bad/", "block"),
    ]


def test_templates_learn_from_content_where_no_rule_fits(spark):
    pages = [(k, f"http://a.example/{'junk' if k % 2 else 'news'}/{k}", k % 2 == 1 and k != 1) for k in range(80)]
    table = spark.createDataFrame(pages, "page_id long, url string, bad boolean")
    found = urls.judge_urls(table, "page_id", "url", (), F.col("bad")).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(1, 80, 2))


def test_page_text(spark):
    html = "<nav><a>menu</a></nav><!-- a > b --><script>var t='</p>';</script><p>One <b>two</b></p>"
    assert spark.range(1).select(urls.page_text(F.lit(html))).first()[0] == "One two"


def test_empty_table(spark):
    table = spark.createDataFrame([], "page_id long, url string")
    assert urls.judge_urls(table, "page_id", "url").count() == 0
