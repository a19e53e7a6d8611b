"""Whole-table checks of the domain and lookup jobs against plain-Python restatements."""

from __future__ import annotations

import datetime as dt
import ipaddress
import math
import random
import re

import pandas as pd
import pytest

from hookline.operators import metrics
from hookline.plans import jobs

from .conftest import data_dir

AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
PRIVATE = [ipaddress.ip_network(n) for n in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "127.0.0.0/8",
                                                "169.254.0.0/16", "::1/128", "fc00::/7")]


def normalize(url):
    s = url.strip()
    return s if s.startswith(("http://", "https://")) else "http://" + s


def authority(u):
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", u, re.S)
    return m.group(1) if m else ""


def hostname(u):
    info = authority(u).rpartition("@")[2]
    if "[" in info:
        return info.partition("[")[2].partition("]")[0].lower()
    return info.partition(":")[0].lower()


def parse_error(u):
    a = authority(u)
    if re.search(r"\[[^\]]*\Z", a) or re.search(r"\A[^\[]*\]", a):
        return True
    info = re.sub(r"\[[^\]]*\]", "", a.rpartition("@")[2])
    if ":" in info:
        port = info.partition(":")[2]
        if port and (not re.fullmatch(r"[0-9]+", port) or int(port) > 65535):
            return True
    return False


def is_ipv4(host):
    try:
        ipaddress.IPv4Address(host)
        return True
    except ValueError:
        return False


class Rules:
    def __init__(self, lines):
        self.rules = {x.strip() for x in lines if x and x.strip() and not x.strip().startswith("//")}

    def depth(self, labels):
        for i in range(len(labels)):
            cand = ".".join(labels[i:])
            d = len(labels) - i
            if "!" + cand in self.rules:
                return d - 1
            if cand in self.rules:
                return d
            if d >= 2 and "*." + ".".join(labels[i + 1:]) in self.rules:
                return d
        return None

    def parts(self, host):
        labels = host.split(".")
        d = self.depth(labels)
        ip = is_ipv4(host)
        reg = "" if ip or d is None or len(labels) <= d else ".".join(labels[len(labels) - d - 1:])
        site = reg or (host if ip else (labels[-1] if d is None else ""))
        k = len(site.split("."))
        rest = ".".join(labels[:len(labels) - k]) if site and not ip and len(labels) > k else ""
        sub = re.sub(r"^www(\.|$)", "", rest)
        return reg, site, sub


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def tables(spark, scale):
    root = data_dir(scale)
    read = lambda n: spark.read.parquet(f"{root}/{n}.parquet").toPandas()
    return root, {n: read(n) for n in ("url_feed", "suffix_rules", "whois_records", "dns_records")}


def _expected_domains(t):
    rules = Rules(t["suffix_rules"]["rule"])
    out = {}
    for row_id, url in zip(t["url_feed"]["row_id"], t["url_feed"]["url"]):
        if url is None:
            out[row_id] = (None, None, None, None, True)
            continue
        u = normalize(url)
        host = hostname(u)
        out[row_id] = (*rules.parts(host), host, parse_error(u))
    return out


def test_attach_domain(spark, tables):
    root, t = tables
    exp = _expected_domains(t)
    got = jobs.attach_domain(spark, root).toPandas()
    bad = [(r.row_id, (r.registered_domain, r.site_domain, r.subdomain), exp[r.row_id][:3])
           for r in got.itertuples() if (r.registered_domain, r.site_domain, r.subdomain) != exp[r.row_id][:3]]
    assert len(got) == len(exp) and not bad, bad[:5]


def _days(later, earlier):
    return max(math.floor((later - earlier).total_seconds() / 86400), -1)


def test_whois_and_dns(spark, tables):
    root, t = tables
    exp = _expected_domains(t)
    whois = {r.domain: r for r in t["whois_records"].itertuples()}
    dns = t["dns_records"]
    got = jobs.whois_features(spark, root).toPandas().set_index("row_id")
    got_dns = jobs.dns_features(spark, root).toPandas().set_index("row_id")
    for row_id, (_, site, _, _, err) in exp.items():
        w = whois.get(site) if site else None
        want = (-1, -1, -1, 0)
        empty = lambda a: a is not None and len(a) == 0
        first = lambda a: pd.Timestamp(a[0]).to_pydatetime() if a is not None and a[0] is not None else None
        if not err and w is not None and w.ok and not empty(w.created) and not empty(w.expires):
            c, e = first(w.created), first(w.expires)
            c = c.replace(tzinfo=dt.timezone.utc) if c is not None and c.tzinfo is None else c
            e = e.replace(tzinfo=dt.timezone.utc) if e is not None and e.tzinfo is None else e
            want = (_days(AS_OF, c) if c else -1, _days(e, c) if c and e else -1, _days(e, AS_OF) if e else -1, 1)
        assert tuple(got.loc[row_id, ["domain_age_days", "registration_length_days",
                                      "domain_expiry_proximity_days", "whois_data_available"]]) == want, row_id
        recs = dns[dns["name"] == site] if site and not err else dns.iloc[0:0]
        want_dns = (int(recs["rtype"].isin(["A", "AAAA"]).any()), int((recs["rtype"] == "NS").any()),
                    int((recs["rtype"] == "MX").any()), recs[recs["rtype"] == "NS"]["value"].nunique())
        assert tuple(got_dns.loc[row_id]) == want_dns, row_id


def _private(addr):
    try:
        ip = ipaddress.ip_address(addr)
    except ValueError:
        return False
    return any(ip.version == n.version and ip in n for n in PRIVATE)


def test_fetchable(spark, tables):
    root, t = tables
    exp = _expected_domains(t)
    dns = t["dns_records"]
    a = dns[dns["rtype"] == "A"]
    private_names = set(a[a["value"].map(_private)]["name"])
    got = jobs.flag_fetchable(spark, root).toPandas().set_index("row_id")["fetchable"]
    for row_id, (_, _, _, host, err) in exp.items():
        want = not (err or not host or _private(host) or host in private_names)
        assert bool(got.loc[row_id]) == want, (row_id, host)


def _clean(label):
    try:
        v = float(str(label).strip())
    except (TypeError, ValueError):
        return None
    if math.isnan(v) or math.isinf(v):
        return None
    t = int(v)
    return t if t in (0, 1) else None


def test_domain_profile(spark, tables):
    root, t = tables
    rules = Rules(t["suffix_rules"]["rule"])
    feed = t["url_feed"]
    rows = []
    for url, label in zip(feed["url"], feed["label"]):
        c = _clean(label) if label is not None else None
        if url is None or c is None:
            continue
        rows.append((rules.parts(hostname(normalize(url)))[0], url.strip(), c))
    df = pd.DataFrame(rows, columns=["d", "u", "c"])
    exp = df.groupby("d").agg(url_rows=("u", "size"), distinct_urls=("u", "nunique"), phishing_rows=("c", "sum"))
    got = jobs.domain_profile(spark, root).toPandas().set_index("registered_domain")
    assert len(got) == len(exp)
    for col in ("url_rows", "distinct_urls", "phishing_rows"):
        assert (got.loc[exp.index, col].to_numpy() == exp[col].to_numpy()).all(), col
    if "" in got.index:
        assert got.loc["", "domain_age_days"] == -1 and got.loc["", "num_name_servers"] == 0
    order = list(zip(-got["phishing_rows"], got.index))
    assert order == sorted(order)


def test_sketch_error_bounds(spark, tables):
    root, t = tables
    lex = jobs.lexical_features(spark, root).toPandas()
    lex = lex[~lex["extract_error"]]
    n = len(lex)
    for r in jobs.approx_feature_quantiles(spark, root).collect():
        values = lex[r["feature"]].sort_values().to_numpy()
        assert r["value"] in set(values)
        lo = (values < r["value"]).sum()
        hi = (values <= r["value"]).sum()
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["feature"], r["q"])
    rules = Rules(t["suffix_rules"]["rule"])
    feed = t["url_feed"].dropna(subset=["url"])
    doms = feed.assign(d=[rules.parts(hostname(normalize(u)))[0] for u in feed["url"]])
    exact = doms.groupby("feed")["d"].nunique().to_dict()
    exact[None] = doms["d"].nunique()
    for r in jobs.approx_distinct_domains(spark, root).collect():
        assert abs(r["distinct_domains"] - exact[r["feed"]]) <= 0.03 * exact[r["feed"]]
    hosts = []
    for u in feed["url"]:
        after = re.match(r"(?s)^.*?://([^/?#]*)", normalize(u))
        h = (after.group(1) if after else "").rpartition("@")[2].partition(":")[0].lower()
        labels = h.split(".")
        hosts.append(".".join(labels[-2:]) if len(labels) >= 2 else h)
    counts = pd.Series(hosts).value_counts()
    total = len(hosts)
    got = {r["host_key"]: r["approx_count"] for r in jobs.top_hosts_approx(spark, root).collect()}
    assert set(counts[counts >= 0.01 * total].index) <= set(got)
    assert all(counts[k] >= 0.005 * total and abs(got[k] - counts[k]) <= 0.001 * total for k in got)


def test_roc_area_with_crowded_scores(spark):
    rng = random.Random(8)
    # Most scores lie within a millionth of 0 or 1, and some repeat.
    rows = [(rng.choice([0.0, 1.0 - 1e-6]) + rng.randrange(900) * 1e-9, int(rng.random() < 0.4)) for _ in range(1500)]
    df = spark.createDataFrame([("m", "test", p, y) for p, y in rows], "model string, split string, probability double, label int")
    good, bad = [p for p, y in rows if y], [p for p, y in rows if not y]
    area = sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))
    assert abs(metrics.auc_only(df, ["model"]).first()["auc"] - area) < 1e-9
