"""URL rules and vocabulary. All addresses are made up."""

from seqledger.llm.url_filter import judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
CASES = {
    "https://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
    "https://m.Example.COM/en/1?x=/fr/": ("m.example.com", "/en/1", "example.com/en/", "block"),
    "https://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "https://badexample.com/en/porn": ("badexample.com", "/en/porn", "com/", "allow"),
    "https://example.com": ("example.com", "", None, "allow"),
    "https://a.net/es/1#://b.com/": ("a.net", "/es/1", "net/es/", "block"),
    "https://a.net/ES/1": ("a.net", "/ES/1", None, "allow"),
    "https://a.net?q=XXX": ("a.net", "", None, "block"),
    "https://middlesex.org/hot": ("middlesex.org", "/hot", None, "allow"),
    "https://hot.org/hot-HOT": ("hot.org", "/hot-HOT", None, "allow"),
    "https://hot.org/casino_1": ("hot.org", "/casino_1", None, "block"),
    "https://pornography.org/": ("pornography.org", "/", None, "allow"),
    "a.net/porn": ("", "", None, "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_rules_come_before_terms(spark):
    rows = [(i, url, "x") for i, url in enumerate([*CASES, *CASES])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = judge_urls(pages, RULES).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in sorted(found)] == [*CASES.values(), *CASES.values()]


def test_without_rules_terms_or_rows(spark):
    pages = spark.createDataFrame([(1, "http://porn.org/")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, {}, strict=(), soft=()).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), RULES).isEmpty()


def test_long_address(spark):
    pages = spark.createDataFrame([(1, "http://a.org/" + "y/" * 500_000 + "porn")], "page_id long, url string")
    assert [(r.n_strict, r.verdict) for r in judge_urls(pages, RULES).collect()] == [(1, "block")]
