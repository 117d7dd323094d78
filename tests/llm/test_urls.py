"""Page addresses: rules against a plain version, and templates on made-up hosts."""

from jobmart.llm.urls import Rule, judge_urls

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]

ODD = [
    None, "", "no address", "http://", "://", "HTTP://WWW.Example.COM/en/1?q=/es/", "http://a.example.com/en/1#x", "http://notexample.com/en/1",
    "http://example.com/en", "http://example.com?x=/en/", "x://y.net/es/://z.com/en/", "http://net/es/", "http://ÄB.net/ES/", "http://a.net/es/1", "http://a.net/es/1",
    "http://a.org/" + "s/" * 300, "http://a.org/\n/1", "http://b.com:80/en/", "http://b.com./",
]


def plain(url):
    """Host, path, rule and the rule's verdict, one rule after another."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules_on_odd_addresses(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(ODD)], "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    assert sorted(found) == list(range(len(ODD)))
    for i, url in enumerate(ODD):
        host, path, rule, verdict = plain(url)
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, verdict or "allow"), url
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_blocked_templates_reach_pages_without_a_rule(spark):
    """Rules know 40 of 200 made-up shops; the others are alike, and so is nothing else there."""
    rules = [Rule("block", "mall.org", f"/shop/{'abcdefghij'[i // 10]}{'klmnopqrst'[i % 10]}/") for i in range(40)]
    shops = [f"{a}{b}" for a in "abcdefghijABCDEFGHIJ" for b in "klmnopqrst"]
    urls = [f"http://mall.org/shop/{s}/{n}.html" for s in shops for n in (1, 22)]
    clean = [f"http://mall.org/{p}/{n}" for p in ("news", "help") for n in range(100)] + ["http://other.org/shop/zz/1.html"] * 3
    pages = spark.createDataFrame(list(enumerate(urls + clean)), "page_id long, url string").repartition(5)
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(found) == len(urls + clean)
    assert {found[i].verdict for i in range(len(urls))} == {"block"}
    assert {found[i].verdict for i in range(len(urls), len(found))} == {"allow"}
    assert {(r.template, r.rule is None) for r in found.values()} == {(None, True), (None, False), ("/shop/*/9.html", True)}


def test_mixed_templates_stay(spark):
    """Half of the judged pages are allowed, so the template says nothing."""
    names = [a + b for a in "abcdefghij" for b in "klmnopqrst"]
    rules = [Rule("block" if i % 2 else "allow", "mall.org", f"/{n}/") for i, n in enumerate(names[:60])]
    pages = spark.createDataFrame([(i, f"http://mall.org/{n}/1") for i, n in enumerate(names)], "page_id long, url string")
    assert all(r.verdict == "allow" for r in judge_urls(pages, rules).where("rule is null").collect())
