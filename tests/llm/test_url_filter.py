"""URL parts and rules against plain Python; the model on URLs that no rule fits."""

from __future__ import annotations

import re

from roadlens.llm.url_filter import RULES, judge_urls

ODD_URLS = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/x?y#z", "a://b.com", "a://com/", "x://y://z/q", "x://h?://p/", "://net/fr/\n/k", "http://notcom/", "https://sub.example.com/en"]


def plain(url):
    head, sep, rest = (url or "").partition("://")
    if not sep:
        return "", "", None
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.translate({i: i + 32 for i in range(65, 91)})
    fits = []
    for rule in RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").select("page_id", "url")
    odd = spark.createDataFrame([(-i - 1, x) for i, x in enumerate(ODD_URLS)], "page_id long, url string")
    pages = pages.unionByName(odd)
    urls = dict(map(tuple, pages.collect()))
    found = judge_urls(pages.selectExpr("*", "'x' as host", "1 as label")).collect()
    assert len(found) == len(urls)
    for row in found:
        host, path, rule = plain(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == RULES[rule] if rule else row.verdict in ("allow", "block")


def test_model_learns_what_the_rules_have_in_common(spark):
    # Made-up hosts: the rules block those that sell pills, the model should too.
    rules = {f"pills{i}.com/": "block" for i in range(12)} | {f"school{i}.com/": "allow" for i in range(12)}
    urls = [f"http://{x}/a{i}" for x in (r[:-1] for r in rules) for i in range(4)]
    urls += ["http://pills77.org/b", "http://school77.org/b"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(urls)], "page_id long, url string")
    found = {x.host: x.verdict for x in judge_urls(rows, rules=rules).collect()}
    assert (found["pills77.org"], found["school77.org"]) == ("block", "allow")


def test_rules_of_one_kind_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "http://a.net/es/1"), (2, "http://b.org/")], "page_id long, url string")
    assert [x.verdict for x in judge_urls(rows).orderBy("page_id").collect()] == ["block", "block"]
    assert judge_urls(rows.limit(0)).count() == 0


def test_held_out_hosts_get_both_verdicts(spark):
    # Made-up hosts: nine in ten rules block, and hosts that no rule names resemble either kind.
    kinds = {"block": "cheap-pills", "allow": "city-school"}
    rules = {f"{kinds['block']}{i}.com/": "block" for i in range(45)} | {f"{kinds['allow']}{i}.com/": "allow" for i in range(5)}
    unseen = {f"{name}-{i}.org": verdict for verdict, name in kinds.items() for i in range(20)}
    urls = [f"http://{x.rstrip('/')}/a" for x in rules] + [f"http://{x}/b" for x in unseen]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {x.host: x.verdict for x in judge_urls(rows, rules=rules).collect() if not x.rule}
    right = sum(found[host] == verdict for host, verdict in unseen.items())
    assert right >= 36 and set(found.values()) == {"allow", "block"}
