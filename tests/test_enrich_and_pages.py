"""WHOIS, DNS, fetchability and page-content features on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from hookline.functions.html import parse_page
from hookline.functions.domains import SuffixRules
from hookline.operators import content, enrich
from hookline.operators.content import PAGES_AT_ONCE, _parse_batches

RULES = SuffixRules.from_lines(["com", "test", "co.test", "uk", "co.uk"])
UTC = dt.timezone.utc


def test_whois_days(spark):
    urls = spark.createDataFrame([(1, "a.test", False), (2, "b.test", False), (3, "", False), (4, "a.test", True)],
                                 "row_id long, site_domain string, extract_error boolean")
    whois = spark.createDataFrame([
        ("a.test", True, [dt.datetime(2023, 1, 1, 12, tzinfo=UTC)], [dt.datetime(2024, 1, 1, 12, tzinfo=UTC)]),
        ("b.test", True, [], [dt.datetime(2024, 1, 1, tzinfo=UTC)]),
    ], "domain string, ok boolean, created array<timestamp>, expires array<timestamp>")
    out = {r["row_id"]: r for r in enrich.whois_features(urls, whois, dt.datetime(2024, 2, 1, tzinfo=UTC)).collect()}
    r = out[1]
    assert (r["domain_age_days"], r["registration_length_days"], r["domain_expiry_proximity_days"],
            r["whois_data_available"]) == (395, 365, -1, 1)
    for i in (2, 3, 4):
        assert (out[i]["domain_age_days"], out[i]["whois_data_available"]) == (-1, 0)


def test_fetchable(spark):
    rows = [(1, "http://172.31.0.1/"), (2, "http://172.32.0.1/"), (3, "http://intranet/"), (4, "http://[::1]/"),
            (5, "http://"), (6, None), (7, "http://fd12:3456::1/"), (8, "http://ok.test/")]
    df = spark.createDataFrame(rows, "row_id long, url string")
    df = df.withColumn("extract_error", F.col("url").isNull())
    df = RULES.add_url_parts(df, "url", parts=("site_domain",), host_col="host")
    dns = spark.createDataFrame([("intranet", "A", "10.0.0.5"), ("ok.test", "A", "203.0.113.9")],
                                "name string, rtype string, value string")
    got = {r["row_id"]: r["fetchable"] for r in enrich.flag_fetchable(df, dns).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: False, 6: False, 7: True, 8: True}


# Page snippets invented for the test; every page was "fetched" from https://shop.test/.
PAGES = {
    "p1": ("<form><input TYPE=Password name=user_pin></form>", "https://shop.test/"),
    "p2": ('<input type="password">', "https://shop.test/"),
    "p3": ('<form><input name="pin_code"></form>', "https://shop.test/"),
    "p4": ('<form action="http://other.test/p"></form>', "https://shop.test/"),
    "p5": ('<form action="//other.test/p"></form>', "https://shop.test/"),
    "p6": ('<form action="/p"></form>', "http://other.test/"),
    "p7": ('<form action="#x"></form>', "http://shop.test/"),
    "p8": ('<!-- <form> --><script>"<form> login"</script>', "https://shop.test/"),
    "p9": ("<p>Your first order</p>", "https://shop.test/"),
    "p10": ('<iframe style="DISPLAY: none"></iframe>', "https://shop.test/"),
    "p11": ('<iframe width="0px"></iframe>', "https://shop.test/"),
}


def test_page_features(spark):
    rows = [(f"https://shop.test/{k}", True, 200, 0, final, html) for k, (html, final) in PAGES.items()]
    rows.append(("https://paypal.test/", True, 200, 0, "https://paypal.test/", "<p>google paypal</p>"))
    rows.append(("https://google.test/", True, 200, 0, "https://google.test/", "<p>google paypal</p>"))
    rows.append(("https://gone.test/", True, 404, 12, "https://gone.test/", None))
    fetches = spark.createDataFrame(rows, "url string, success boolean, status_code int, redirect_count int, "
                                          "final_url string, html string")
    got = {r["url"].rsplit("/", 1)[-1] or r["url"]: r for r in content.page_features(fetches, RULES).collect()}
    p = got
    assert (p["p1"]["num_forms"], p["p1"]["has_password_field"], p["p1"]["has_identity_field"],
            p["p1"]["has_sensitive_input"]) == (1, 1, 1, 1)
    assert p["p2"]["has_password_field"] == 0
    assert p["p3"]["has_sensitive_input"] == 0
    assert (p["p4"]["has_external_form_action"], p["p4"]["has_insecure_form_action"]) == (1, 1)
    assert (p["p5"]["has_external_form_action"], p["p5"]["has_insecure_form_action"]) == (1, 0)
    assert (p["p6"]["has_external_form_action"], p["p6"]["has_insecure_form_action"]) == (1, 1)
    assert (p["p7"]["has_external_form_action"], p["p7"]["has_insecure_form_action"]) == (0, 0)
    assert (p["p8"]["num_forms"], p["p8"]["credential_language_present"]) == (0, 0)
    assert p["p9"]["brand_domain_mismatch"] == 1
    assert got["https://paypal.test/"]["brand_domain_mismatch"] == 0
    assert got["https://google.test/"]["brand_domain_mismatch"] == 1
    assert p["p10"]["hidden_or_suspicious_iframe"] == 1 and p["p11"]["hidden_or_suspicious_iframe"] == 0


def test_retrieval_columns(spark):
    df = spark.createDataFrame([(True, 404, 12, "a.test", "a.test"), (False, 200, 1, "a.test", "b.test"),
                                (True, 302, 3, "a.test", "b.test")],
                               "s boolean, c int, r int, u string, f string")
    cols = enrich.retrieval_columns(F.col("s"), F.col("c"), F.col("r"), F.col("u"), F.col("f"))
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in cols.items()]).collect()]
    assert got == [(1, 3, 10, 0), (0, 0, 0, 0), (1, 2, 3, 1)]


def test_attributes_without_a_value_are_empty():
    page = parse_page("<form action><input name type=text></form><form></form><iframe width style=''>")
    assert page["forms"] == [{"action": "", "inputs": [{"type": "text", "name": "", "id": None}]}, {"action": None, "inputs": []}]
    assert page["iframes"] == [{"style": "", "width": "", "height": None}]


def test_pages_are_parsed_a_few_at_a_time():
    html = ["<title>a</title><form action='/b'><input name='c'></form>", None] * PAGES_AT_ONCE
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(html))), pa.array(html)], ["url", "html"])
    parts = list(_parse_batches(["url"])(iter([batch])))
    assert max(part.num_rows for part in parts) == PAGES_AT_ONCE
    rows = pa.Table.from_batches(parts).to_pylist()
    assert [r["url"] for r in rows] == list(range(len(html)))
    assert rows[0]["forms"] == [{"action": "/b", "inputs": [{"type": None, "name": "c", "id": None}]}] and rows[1]["forms"] is None
