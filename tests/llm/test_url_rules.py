from blotter.llm.url_rules import CRAWL_RULES, judge_urls, split_url


def test_split():
    assert split_url("HTTP://WWW.Example.COM/En/x?q#f") == ("www.example.com", "/En/x")
    assert split_url("http://a.com#x/y") == ("a.com", "")
    assert split_url("http://a.com?x/y") == ("a.com", "")
    assert split_url("a.com/x") == split_url(None) == ("", "")


def plain(url, default):
    """The same verdict by trying every rule."""
    host, path = split_url(url)
    fit = [(len(h + p), h + p, v) for h, p, v in CRAWL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fit)[1:] if fit else (None, default)


def test_every_rule_tried_gives_the_same(spark):
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "badexample.com", "x.net", "net", "org", "", ".com", "a..net"]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en", "/en/a/b", "/es/x?y", "/fr/#z")] + [None, "", "example.com/en/"]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rows = judge_urls(df, CRAWL_RULES, default="block").collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.rule, r.verdict) == plain(r.url, "block"), r
    assert judge_urls(df, [], default="allow").where("verdict != 'allow'").count() == 0
