"""Verdicts on made-up addresses and links."""

from __future__ import annotations

from starloom.llm.url_filter import host_reputation, judge_pages


def link(*hosts: str) -> str:
    return "".join(f"<p><a class=x HREF = 'https://{h}/a?b'>text</a>" for h in hosts)


def test_rules_hosts_and_paths(spark):
    pages = {
        "https://WWW.Example.com/en/1?x=/a#b": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://a.net/es/http://b.com/": ("a.net", "/es/http://b.com/", "net/es/", "block"),
        "https://a.net/ES/": ("a.net", "/ES/", None, "allow"),
        "https://b.com?q=/en/": ("b.com", "", None, "allow"),
        "https://É.org#/": ("É.org", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, None, "x") for i, url in enumerate(pages)]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string, rule string")).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(pages.values())


def test_hosts_that_link_to_bad_ones_are_blocked(spark):
    rows = [
        (1, "http://casino-x.org/", link("good.org")),
        (2, "http://ring.org/1", link("casino-x.org")),
        (3, "http://good.org/", link("fine.org", "Good.org")),
        (4, "http://www.ring.org/1", None),
        (5, "http://trusted.com/", link("both.org")),
        (6, "http://both.org/", link("casino-x.org", *(f"other{i}.org" for i in range(40)))),
        (6, "http://both.org/", ""),
        (None, None, link("ring.org") * 1000),
    ]
    got = {(r.page_id, r.host): r.verdict for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    blocked = {host for (_, host), verdict in got.items() if verdict == "block"}
    assert {"casino-x.org", "ring.org", "www.ring.org"} <= blocked and not blocked & {"good.org", "both.org", "trusted.com", ""}
    assert len(got) == 7


def test_hosts_are_blocked_however_many_link_to_the_same_bad_one(spark):
    rows = [(i, f"http://ring{i}.org/", link("casino-x.org")) for i in range(60)]
    rows += [(100 + i, f"http://list{i}.org/", link("casino-x.org", *(f"other{k}.org" for k in range(9)))) for i in range(5)]
    rows += [(200, "http://casino-x.org/", None)]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {*range(60), 200}


def test_only_links_and_blocked_seeds_count(spark):
    rows = [
        (1, "http://casino.shop.org/", None), (2, "http://books.shop.org/", None), (3, "http://shop.org/", None),  # no links between them
        (4, "http://half.net/es/1", None), (5, "http://half.net/en/1", None), (6, "http://fan.org/", link("half.net")),
        (7, "http://listed.org/", None), (8, "http://friend.org/", link("www.listed.org")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    listed = spark.createDataFrame([("Listed.org",)], "host string")
    got = {r.page_id for r in judge_pages(pages, bad_hosts=listed).collect() if r.verdict == "block"}
    assert got == {1, 4, 6, 7, 8}
    assert {r.page_id for r in judge_pages(pages).collect() if r.verdict == "block"} == {1, 4, 6}


def test_ranks_equal_a_plain_loop(spark):
    links = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "a"), ("d", "a")]
    ranks = {"a": 0.15}
    for _ in range(12):
        new = {"a": 0.15}
        for x, y in links:
            new[y] = new.get(y, 0) + 0.85 * ranks.get(x, 0) / sum(f == x for f, _ in links)
        ranks = new
    got = host_reputation(spark.createDataFrame(links, "a string, b string"), spark.createDataFrame([("a", "trust")], "host string, kind string"))
    assert {r.host: round(r.trust, 9) for r in got.collect() if r.trust} == {k: round(v, 9) for k, v in ranks.items() if v}


def test_empty_table(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
