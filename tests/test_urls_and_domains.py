"""Edge cases of URL normalization, lexical features, labels and public-suffix domains."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hookline.functions.domains import SuffixRules
from hookline.operators import corpus, urls
from hookline.operators.domains import attach_domain
from hookline.operators.urls import lexical_features

# Small rule set covering normal, wildcard and exception rules.
RULES = ["com", "net", "org", "uk", "co.uk", "test", "co.test", "*.wild.test", "!www.wild.test",
         "// a comment", "", "   "]

LEXICAL_CASES = [
    ("example.com", 18, 0.0, 0.0, 3.614369, 0, 0, 0, 1),
    ("https://www.example.org", 23, 0.0, 0.0, 3.882045, 0, 0, 0, 0),
    ("http://192.0.2.7:8080/a?x=1", 27, 0.407407, 0.074074, 3.856196, 1, 0, 1, 1),
    ("https://user@login.example.co.uk/verify", 39, 0.0, 0.025641, 4.426177, 0, 1, 0, 0),
    ("http://1.2.3.4.example.net/", 27, 0.148148, 0.0, 3.722506, 1, 0, 0, 1),
]


def test_lexical_known_values(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(LEXICAL_CASES)], "row_id long, url string")
    got = {r["row_id"]: r for r in urls.lexical_features(df).collect()}
    for i, case in enumerate(LEXICAL_CASES):
        r = got[i]
        assert r["url_length"] == case[1]
        assert r["digit_ratio"] == pytest.approx(case[2], abs=1e-6)
        assert r["special_char_ratio"] == pytest.approx(case[3], abs=1e-6)
        assert r["url_entropy"] == pytest.approx(case[4], abs=1e-6)
        assert (r["has_ip_address"], r["has_at_symbol"], r["has_non_standard_port"], r["uses_http"]) == case[5:]
        assert r["extract_error"] is False


def test_unparseable_urls_fall_back(spark):
    bad = ["http://a.test:abc/", "http://a.test:70000/", "http://[::1/", None]
    ok = ["HTTP://A.TEST", "http://a.test:0/", "http://[::1]:80/x"]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(bad + ok)], "row_id long, url string")
    rows = {r["row_id"]: r for r in urls.extraction_fallback(df).collect()}
    for i in range(len(bad)):
        assert rows[i]["extract_error"] and rows[i]["url_length"] == 0 and rows[i]["domain_age_days"] == -1
    for i in range(len(bad), len(bad) + len(ok)):
        assert not rows[i]["extract_error"] and rows[i]["domain_age_days"] is None


def test_normalize_is_idempotent(spark):
    raw = [" a.test ", "HTTP://x", "ftp://x", "", "\thttps://b.test\r\n", None, "x" * 2100]
    df = spark.createDataFrame([(str(i), u) for i, u in enumerate(raw)], "request_id string, url string")
    once = urls.normalize_urls(df)
    twice = urls.normalize_urls(once.select("request_id", "url"))
    a = {r["request_id"]: r for r in once.collect()}
    b = {r["request_id"]: r for r in twice.collect()}
    assert a["1"]["url"] == "http://HTTP://x" and a["3"]["url"] == "http://"
    assert a["5"]["reject_reason"] == "missing" and a["6"]["reject_reason"] == "too_long"
    assert all(a[k]["url"] == b[k]["url"] for k in a)


def test_clean_labels(spark):
    raw = ["1", "0", "1.9", "-0.5", "2", "x", None, " 1", "0 ", "1.0", "phishing", ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "row_id long, label string")
    got = {r["row_id"]: r["label"] for r in corpus.clean_labels(df).collect()}
    assert got == {0: 1, 1: 0, 2: 1, 3: 0, 7: 1, 8: 0, 9: 1}


def test_domain_parts(spark):
    rules = SuffixRules.from_lines(RULES)
    hosts = ["http://www.login.example.co.uk/", "http://a.b.wild.test", "http://www.wild.test",
             "http://172.31.0.1/x", "http://intranet/", "http://co.uk/", None]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(hosts)], "row_id long, url string")
    got = {r["row_id"]: (r["registered_domain"], r["site_domain"], r["subdomain"])
           for r in attach_domain(df, rules).collect()}
    assert got[0] == ("example.co.uk", "example.co.uk", "login")
    assert got[1] == ("a.b.wild.test", "a.b.wild.test", "")
    assert got[2] == ("www.wild.test", "www.wild.test", "")
    assert got[3] == ("", "172.31.0.1", "")
    assert got[4] == ("", "intranet", "")
    assert got[5] == ("", "", "")
    assert got[6] == (None, None, None)


def test_merge_and_conflicts(spark):
    # Feed rows invented for the test.
    rows = [(1, "verified", " http://x.test/a ", None), (2, "list", "http://x.test/a", "0"),
            (3, "zip_rank", "https://y.test", None), (4, "line", "https://y.test", "1"),
            (5, "list", "https://z.test", "x"), (6, "verified", None, None), (7, "line", "http://x.test/a", None)]
    df = spark.createDataFrame(rows, "row_id long, feed string, url string, label string")
    merged = corpus.merge_feeds(corpus.tagged_feed_urls(df))
    m = {(r["url"], r["label"]): (r["first_row_id"], r["copies"]) for r in merged.collect()}
    assert m == {("http://x.test/a", 1): (1, 2), ("http://x.test/a", 0): (2, 1),
                 ("https://y.test", 0): (3, 1), ("https://y.test", 1): (4, 1)}
    resolved = corpus.resolve_label_conflicts(merged)
    assert corpus.count_conflicts(resolved) == 2
    assert {r["url"]: r["label"] for r in resolved.collect()} == {"http://x.test/a": 1, "https://y.test": 1}


def test_labels_must_be_decimal_numbers(spark):
    raw = ["1", " 0.0 ", "-0.5", "1.9", "1e0", "1d", "1f", "0F", "NaN", "2", "x", "", None, "."]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(raw)], "row_id int, label string")
    assert {r[0]: r[1] for r in corpus.clean_labels(rows).collect()} == {0: 1, 1: 0, 2: 0, 3: 1, 4: 1}


def test_url_indicators(spark):
    raw = ["https://login.secure.example.xyz/verify-account", "http://HTTP://A.TEST", "", "http://192.0.2.7/x",
           "http://a.test:99999/", "http://user@/x", "accountlogin.test", "http://999.1.1.1/"]
    df = spark.createDataFrame([(str(i), u) for i, u in enumerate(raw)], "request_id string, url string")
    got = {r["request_id"]: r for r in urls.url_indicators(df).collect()}
    r = got["0"]
    assert (r["is_https"], r["num_subdomains"], r["num_suspicious_words"], r["host_is_ipv4"],
            r["has_suspicious_tld"]) == (1, 2, 4, 0, 1)
    assert got["1"]["is_https"] == 0 and got["1"]["num_subdomains"] == 0
    for key in ("2", "4", "5", "7"):
        assert got[key]["is_https"] is None and got[key]["has_suspicious_tld"] is None
    assert got["3"]["host_is_ipv4"] == 1
    assert got["6"]["num_suspicious_words"] == 2 and got["6"]["url_length"] == len("http://accountlogin.test")


def test_hosts_are_read_like_in_a_browser(spark):
    # Expected: None for a host that no browser accepts, else (is an IPv4 address, subdomains).
    hosts = {"2130706433": (1, 2), "0x7f.1": (1, 2), "0x7F000001": (1, 2), "0177.0.0.01": (1, 2), "%31%32%37.0.0.1": (1, 2),
             "1.2.3.4.": (1, 2), "192.0.2.7:80": (1, 2), "\uff11\uff12\uff17\u30020.0.1": (1, 2), "0x": (1, 2), "4294967295": (1, 2),
             "4294967296": None, "256.1": None, "1.2.3.09": None, "1.2.3.4.5": None, "1.2.3.256": None, "1..2": None,
             "99999999999999999999": None, "a%zz.test": None, "a%20b.test": None, "a.1": None, "%": None,
             "ex%61mple.www.test": (0, 1), "a.0xg": (0, 0), "1.2.3.x4": (0, 2), "a+b.test": (0, 0), "[::1]": (0, 0), "so\u00adft.a.test": (0, 1)}
    df = spark.createDataFrame([(h, f"http://{h}/x") for h in hosts], "request_id string, url string")
    got = {r["request_id"]: r for r in urls.url_indicators(df).collect()}
    found = {h: None if r["is_https"] is None else (r["host_is_ipv4"], r["num_subdomains"]) for h, r in got.items()}
    assert found == hosts


def test_lexical_features_normalize_each_url_once(spark):
    rows = spark.createDataFrame([(1, "example.test/a"), (2, None)], "row_id long, url string")
    plan = lexical_features(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(?!https?://)") == 1
