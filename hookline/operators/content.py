"""Page-content features from the crawl snapshot.

Pages are parsed once per crawl row (``page_elements``) and reduced to ten
integer features per URL before anything is joined to the URL table, so the
HTML never crosses a shuffle.  Everything after the parse is JVM-side.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.functions.domains import SuffixRules, reference_host
from hookline.functions.html import PAGE_SCHEMA, PAGE_TYPES, parse_page
from hookline.functions.text import strip_ws
from hookline.operators.enrich import cut_html

# Brand names checked against page text, in matching order (first hit decides).
BRANDS = [
    "paypal", "apple", "google", "microsoft", "amazon", "facebook", "netflix", "instagram",
    "linkedin", "twitter", "chase", "wellsfargo", "citibank", "bankofamerica", "dropbox",
    "adobe", "dhl", "fedex", "usps", "irs", "outlook", "office365", "icloud", "yahoo", "ebay",
    "steam", "coinbase", "binance", "whatsapp", "telegram", "tiktok", "spotify", "allegro",
    "halifax", "barclays", "hsbc", "natwest", "lloyds", "santander",
]

# Phrases that ask a visitor for credentials.
CREDENTIAL_PHRASES = [
    "sign in", "signin", "log in", "login", "verify", "verify account", "confirm identity",
    "confirm your", "password", "security code", "enter your", "account suspended",
    "unusual activity", "verify now", "update your", "validate", "authenticate",
    "unlock your account", "reset password", "enter otp", "one-time password",
]

# Input type/name/id fragments that ask for identity data.
IDENTITY_WORDS = ["email", "user", "phone", "mobile"]

# Input type/name/id pattern for sensitive data ("." is any character but a newline).
SENSITIVE_FIELD_PATTERN = (
    r"(?iU)(card|cvv|cvc|otp|pin\b|ssn|social[^\n]?security|account[^\n]?number|"
    r"routing|iban|swift|passport|national[^\n]?id|tax[^\n]?id)"
)

PAGE_COLUMNS = ["url", "title", "text", "forms", "iframes"]


# Pages that a task holds in parsed form at a time. A page has up to half a megabyte of HTML.
PAGES_AT_ONCE = 64


def _parse_batches(passthrough):
    def run(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows, PAGES_AT_ONCE):
                rows = batch.slice(begin, PAGES_AT_ONCE)
                parsed = [parse_page(h) for h in rows.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in passthrough),
                     *(pa.array([p[key] for p in parsed], kind) for key, kind in PAGE_TYPES.items())],
                    [*passthrough, *PAGE_TYPES])
    return run


def parse_pages(fetches: DataFrame, keep: tuple = ("url",)) -> DataFrame:
    """Parse every row's HTML (cut to the byte budget); NULL HTML gives NULL parts.

    Columns in ``keep`` pass through, so no join is needed afterwards.
    """
    rows = fetches.select(*keep, cut_html(F.col("html")).alias("html"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "html")
    return rows.mapInArrow(_parse_batches(list(keep)), f"{kept}, {PAGE_SCHEMA}")


def page_elements(fetches: DataFrame) -> DataFrame:
    """Title, text, forms (with their inputs) and iframes of every page with HTML."""
    return parse_pages(fetches.filter(F.col("html").isNotNull()), keep=("url",))


def _inputs(forms: Column) -> Column:
    return F.flatten(F.transform(F.coalesce(forms, F.array()), lambda f: f["inputs"]))


def _combined(i: Column) -> Column:
    return F.lower(F.concat(F.coalesce(i["type"], F.lit("")), F.lit(" "),
                            F.coalesce(i["name"], F.lit("")), F.lit(" "),
                            F.coalesce(i["id"], F.lit(""))))


def form_input_columns(forms: Column) -> dict[str, Column]:
    inputs = _inputs(forms)
    identity = "|".join(IDENTITY_WORDS)
    return {
        "num_forms": F.coalesce(F.size(forms), F.lit(0)),
        "has_password_field": F.exists(inputs, lambda i: F.lower(i["type"]) == "password"),
        "has_identity_field": F.exists(inputs, lambda i: F.lower(i["type"]).isin("email", "tel")
                                       | _combined(i).rlike(identity)),
        "has_sensitive_input": F.exists(inputs, lambda i: _combined(i).rlike(SENSITIVE_FIELD_PATTERN)),
    }


def form_action_columns(rules: SuffixRules, forms: Column, own: Column, final_url: Column,
                        final_site: Column) -> dict[str, Column]:
    """External and plain-HTTP form submissions, actions resolved against the final URL.

    ``own`` is the submitted URL's site domain and ``final_site`` the final URL's.
    """
    final_scheme = F.lower(F.regexp_extract(final_url, "^([A-Za-z][A-Za-z0-9+.\\-]*):", 1))
    actions = F.transform(F.coalesce(forms, F.array()), lambda f: strip_ws(f["action"]))
    usable = F.filter(actions, lambda a: a.isNotNull() & (a != "") & ~a.startswith("#")
                      & ~a.startswith("javascript"))

    def external(a):
        site = rules.site_domain_expr(F.when(
            a.rlike("^[A-Za-z][A-Za-z0-9+.\\-]*:") | final_url.isNull() | a.startswith("//"),
            reference_host(a)))
        site = F.coalesce(site, final_site)
        return (site != "") & (site != own)

    def insecure(a):
        absolute = a.rlike("^[A-Za-z][A-Za-z0-9+.\\-]*:") | final_url.isNull()
        return F.when(absolute, a.startswith("http://")).otherwise(final_scheme == "http")

    return {
        "has_external_form_action": F.exists(usable, external),
        "has_insecure_form_action": F.exists(usable, insecure),
    }


def credential_column(text: Column) -> Column:
    t = F.lower(F.coalesce(text, F.lit("")))
    hit = F.lit(False)
    for phrase in CREDENTIAL_PHRASES:
        hit = hit | t.contains(phrase)
    return hit


def brand_mismatch_column(title: Column, text: Column, own_site: Column) -> Column:
    s = F.concat(F.lower(F.coalesce(title, F.lit(""))), F.lit(" "),
                 F.substring(F.lower(F.coalesce(text, F.lit(""))), 1, 3000))
    brand = None
    for b in BRANDS:
        brand = F.when(s.contains(b), F.lit(b)) if brand is None else brand.when(s.contains(b), F.lit(b))
    site = F.coalesce(own_site, F.lit(""))
    return brand.isNotNull() & ~F.instr(site, F.coalesce(brand, F.lit(""))).cast("boolean")


def iframe_columns(iframes: Column) -> dict[str, Column]:
    frames = F.coalesce(iframes, F.array())

    def hidden(f):
        style = F.replace(F.lower(F.coalesce(f["style"], F.lit(""))), F.lit(" "), F.lit(""))
        w = strip_ws(F.coalesce(f["width"], F.lit("")))
        h = strip_ws(F.coalesce(f["height"], F.lit("")))
        return (style.contains("display:none") | style.contains("visibility:hidden")
                | w.isin("0", "1") | h.isin("0", "1"))

    return {"num_iframes": F.size(frames), "hidden_or_suspicious_iframe": F.exists(frames, hidden)}


CONTENT_ORDER = ["num_forms", "has_password_field", "has_identity_field", "has_sensitive_input",
                 "has_external_form_action", "has_insecure_form_action", "credential_language_present",
                 "brand_domain_mismatch", "num_iframes", "hidden_or_suspicious_iframe"]


def page_features(fetches: DataFrame, rules: SuffixRules, extra: tuple = ()) -> DataFrame:
    """Ten content features per crawl row; failures and pages without HTML give 0.

    ``extra`` crawl columns pass through the parse unchanged.
    """
    j = parse_pages(fetches, keep=tuple(dict.fromkeys(("url", "success", "final_url") + tuple(extra))))
    j = rules.add_url_parts(j, "url", prefix="__own_", parts=("site_domain",))
    j = rules.add_url_parts(j, "final_url", prefix="__fin_", parts=("site_domain",))
    ok = F.coalesce(F.col("success"), F.lit(False)) & F.col("text").isNotNull()
    cols = {}
    cols.update(form_input_columns(F.col("forms")))
    cols.update(form_action_columns(rules, F.col("forms"), F.col("__own_site_domain"), F.col("final_url"),
                                    F.col("__fin_site_domain")))
    cols["credential_language_present"] = credential_column(F.col("text"))
    cols["brand_domain_mismatch"] = brand_mismatch_column(F.col("title"), F.col("text"), F.col("__own_site_domain"))
    cols.update(iframe_columns(F.col("iframes")))
    passthrough = [c for c in dict.fromkeys(("url",) + tuple(extra))]
    passthrough += [c for c in ("__own_site_domain", "__fin_site_domain") if extra]
    return j.select(*passthrough,
                    *[F.when(ok, cols[c].cast("int")).otherwise(F.lit(0)).alias(c) for c in CONTENT_ORDER])
