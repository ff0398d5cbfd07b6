"""URL verdicts: rules against a plain version, trees on held-out URLs."""

import random

from pyspark.sql import functions as F

from stockplan.llm import queries
from stockplan.llm.url_filter import (ALLOW, BLOCK, Rule, host_and_path, judge_pages, lexical_features, model_verdicts,
                                      train_url_model)

RULES = [Rule(ALLOW, "org", "/"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "com", "/de/")]
PAGES = "page_id bigint, url string"


def plain_verdict(url, rules=RULES):
    """Host, path and longest rule of a URL, by plain string operations."""
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_rules_equal_plain_version(spark):
    urls = ["http://Example.ORG/es/1", "https://a.example.org/en?x=/es/", "http://org/", "http://org", "http://xorg/",
            "http://badexample.org/es/", "http://b.com/de/#a://c.org/", "ftp://É.com/de", "no scheme", "", None, "://",
            "http://", "http://u.org?q=://x/y", "http://a.org/" + "long/" * 50_000, "http://a.org/\nx?y", "a://b://c.org/"]
    rows = spark.createDataFrame(list(enumerate(urls)) + [(None, urls[0]), (0, urls[0])], PAGES)
    rows = rows.withColumn("verdict", F.lit(1)).withColumn("host", F.lit("clash"))
    found = judge_pages(rows, RULES).collect()
    assert len(found) == len(urls) + 2
    for row in found:
        host, path, rule, verdict = plain_verdict(urls[row["page_id"] or 0])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] in ((verdict,) if verdict else (ALLOW, BLOCK))


def test_stored_pages_follow_the_crawl_rules(spark, tiny):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{tiny}/pages.parquet").collect()}
    found = queries.url_verdicts(spark, tiny).collect()
    assert len(found) == len(urls)
    for row in found:
        host, path, rule, verdict = plain_verdict(urls[row["page_id"]], queries.CRAWL_RULES)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule) and row["verdict"] in (verdict or (ALLOW, BLOCK))


def test_without_known_verdicts(spark):
    assert judge_pages(spark.createDataFrame([], PAGES), RULES).isEmpty()
    unknown = spark.createDataFrame([(1, "http://x.net/a"), (2, None)], PAGES)
    assert {row["verdict"] for row in judge_pages(unknown, RULES).collect()} == {ALLOW}
    only_blocked = unknown.union(spark.createDataFrame([(3, "http://x.com/de/")], PAGES))
    assert {row["verdict"] for row in judge_pages(only_blocked, RULES).collect()} == {BLOCK}


def test_features(spark):
    url = F.lit("http://a.b.org/x//y1?p=1&q#r")
    host, path = host_and_path(url)
    row = spark.range(1).select(*[c.alias(n) for n, c in lexical_features(url, host, path).items()]).first()
    assert (row["host_labels"], row["depth"], row["parameters"], row["url_length"]) == (3, 2, 2, 28)
    assert row["digit_ratio"] == 2 / 28 and 3.5 < row["entropy"] < 4.5


def test_every_suffix_keeps_its_own_statistics(spark):
    # Invented URLs on 30 sites of different size; the odd sites are blocked.
    rows = [(f"http://s{i}.net/{j}", f"s{i}.net", f"/{j}", BLOCK if i % 2 else ALLOW) for i in range(30) for j in range(i + 1)]
    urls = spark.createDataFrame(rows, "url string, host string, path string, verdict string")

    def scores(most):
        model = train_url_model(urls, suffixes=most, trees=2)
        return {r.url: r.block_score for r in model_verdicts(urls, model, ["url"]).collect()}

    few = scores(3)
    assert few == scores(100) and len(few) == len(rows)
    assert few["http://s1.net/0"] > few["http://s0.net/0"]


def test_trees_judge_held_out_urls(spark):
    # Invented URLs: the blocked ones have long queries and digits in place of words.
    rng = random.Random(5)
    rows = []
    for n in range(1200):
        word = "".join(rng.choice("abcdefgh") for _ in range(8))
        good = f"https://{word}.site.net/{word}/{word}"
        bad = f"https://{word}.site.net/{rng.randrange(10 ** 9)}?{'&'.join(f'k{i}={i}' for i in range(rng.randrange(2, 6)))}"
        rows.append((n, *rng.choice(((good, ALLOW), (bad, BLOCK)))))
    urls = spark.createDataFrame(rows, PAGES + ", truth string")
    host, path = host_and_path(F.col("url"))
    urls = urls.select("*", host.alias("host"), path.alias("path"))
    known = urls.withColumn("verdict", F.when(F.col("page_id") % 3 > 0, F.col("truth")))
    judged = model_verdicts(known, train_url_model(known, trees=5), ["truth", "verdict"]).where("verdict is null")
    assert judged.where("truth = model_verdict").count() >= 0.98 * judged.count() > 0
