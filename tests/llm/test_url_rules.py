from payforge.llm.url_rules import SECTION_RULES, SITE_RULES, UrlRule, judge_urls


def verdicts(spark, urls, *rules):
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    return {urls[r.page_id]: r for r in judge_urls(df, *rules).collect()}


def test_host_path_and_longest_rule(spark):
    urls = [
        "https://www.Example.ORG/es/1?x=/en/", "http://example.org/en/14", "http://example.org/en/2#a", "x://example.org",
        "http://badexample.org/es/1", "http://a.b.com/fr/?q", "http://com/de/x", "http://b.com/DE/x", "http://b.com?/de/",
        "no scheme", "", None, "http://u.org:80/x", "HTTP://É.org/\n?",
    ]
    got = verdicts(spark, urls, SECTION_RULES)
    show = {u: (r.host, r.path, r.rule, r.verdict) for u, r in got.items()}
    assert show == {
        urls[0]: ("www.example.org", "/es/1", "example.org/es/", "block"),
        urls[1]: ("example.org", "/en/14", "example.org/en/1", "block"),
        urls[2]: ("example.org", "/en/2", "org/", "allow"),
        urls[3]: ("example.org", "", None, "allow"),
        urls[4]: ("badexample.org", "/es/1", "org/", "allow"),
        urls[5]: ("a.b.com", "/fr/", "com/fr/", "allow"),
        urls[6]: ("com", "/de/x", "com/de/", "block"),
        urls[7]: ("b.com", "/DE/x", None, "allow"),
        urls[8]: ("b.com", "", None, "allow"),
        urls[9]: ("", "", None, "allow"),
        urls[10]: ("", "", None, "allow"),
        urls[11]: ("", "", None, "allow"),
        urls[12]: ("u.org:80", "/x", None, "allow"),
        urls[13]: ("É.org", "/\n", "org/", "allow"),
    }


def test_other_rules_decide_only_where_no_first_rule_fits(spark):
    urls = ["http://casino-win.x.net/a", "http://casino-win.x.org/a", "http://mycasino-win.x.net/", "http://x.net/a/wp-login.php"]
    got = verdicts(spark, urls, SECTION_RULES, SITE_RULES)
    assert [got[u].verdict for u in urls] == ["block", "allow", "allow", "block"]


def test_index_finds_what_running_every_rule_finds(spark):
    rules = tuple(UrlRule(p, False) for p in ("a.net", "*a*/b", "b.net/x/*/z", "net/xy", "a.net/x/y/", "*/x*y/q/"))
    urls = [f"h://{h}{p}" for h in ("a.net", "b.net", "c.a.net", "ba.org") for p in ("", "/", "/b", "/xyz", "/x/y/z", "/x1y/q/")]
    import re

    got = verdicts(spark, urls, rules)
    for u in urls:
        fits = [r.pattern for r in rules if re.match(r.regex(), u[4:])]
        assert got[u].rule == (max(fits, key=len) if fits else None), u


def test_no_rows(spark):
    assert verdicts(spark, [], SECTION_RULES) == {}
