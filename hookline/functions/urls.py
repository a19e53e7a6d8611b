"""URL normalization, parsing and lexical features as Spark column expressions.

All parsing is regex work inside the JVM, so it stays in whole-stage code
generation (the entropy step uses a higher-order function) and runs the same
on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.functions.text import (
    count_matches, decimal_class, digit_pattern, shannon_entropy, strip_ws, utf16_length,
)

MAX_SCORABLE_LENGTH = 2000

# Words the dashboard counts in a lower-cased URL, in its matching order.
SUSPICIOUS_URL_WORDS = [
    "login", "signin", "verify", "update", "secure", "account", "confirm",
    "banking", "password", "credential", "suspend", "authenticate", "validation",
    "wallet", "restore", "unlock", "alert", "notification", "unusual",
]

# Top-level domains the dashboard treats as suspicious.
SUSPICIOUS_TLDS = [
    "bar", "buzz", "cam", "cf", "click", "club", "ga", "gq", "icu", "info",
    "link", "ml", "monster", "rest", "surf", "tk", "top", "uno", "work", "xyz",
]

IPV4_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_STRICT = f"^{IPV4_OCTET}\\.{IPV4_OCTET}\\.{IPV4_OCTET}\\.{IPV4_OCTET}$"


def normalize_url(url: Column) -> Column:
    """Strip surrounding whitespace; prepend http:// unless the exact prefix is there.

    One regex per step, each input used once, so the expression stays small
    wherever it is embedded.
    """
    return F.regexp_replace(strip_ws(url), "^(?!https?://)", "http://")


def authority(u: Column) -> Column:
    """Text after the scheme's :// up to the first /, ? or #."""
    return F.regexp_extract(u, "(?s)^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)", 1)


def drop_userinfo(auth: Column) -> Column:
    return F.regexp_replace(auth, F.lit("(?s)^.*@"), F.lit(""))


def hostname(u: Column) -> Column:
    """Host of a normalized URL: no user info, port or brackets; lower case.

    With a '[' the host is the bracketed text, else the text before any ':'.
    """
    hostinfo = drop_userinfo(authority(u))
    return F.lower(F.regexp_replace(hostinfo, "(?s)^[^\\[]*\\[([^\\]]*).*$|^([^:]*).*$", "$1$2"))


def simple_host(u: Column) -> Column:
    """Host by plain text rules: after ://, before /?#, after the last @, before the first ':'."""
    after = F.regexp_extract(u, "(?s)^.*?://([^/?#]*)", 1)
    return F.lower(F.regexp_extract(drop_userinfo(after), "(?s)^([^:]*)", 1))


# Port text that is a valid port number (leading zeros allowed), and one that is a
# valid port other than 0, 80 and 443.
VALID_PORT = "^0*(?:[0-9]{1,4}|[1-5][0-9]{4}|6[0-4][0-9]{3}|65[0-4][0-9]{2}|655[0-2][0-9]|6553[0-5])$"
NON_STANDARD_PORT = ("^0*+(?!(?:80|443)$)(?:[1-9][0-9]{0,3}|[1-5][0-9]{4}|6[0-4][0-9]{3}|65[0-4][0-9]{2}"
                     "|655[0-2][0-9]|6553[0-5])$")


def port_text(u: Column) -> Column:
    """Text after the first ':' of the host part ('' when there is none)."""
    hostinfo = F.regexp_replace(drop_userinfo(authority(u)), "\\[[^\\]]*\\]", "")
    return F.regexp_extract(hostinfo, "(?s)^[^:]*:(.*)$", 1)


def parse_error(url: Column, u: Column, port: Column | None = None) -> Column:
    """True when the URL is NULL or its authority cannot be parsed.

    Unbalanced brackets, or a non-empty port that is not all ASCII digits or
    exceeds 65535, make a URL unparseable. ``port`` is ``port_text(u)``, if there already.
    """
    bad_brackets = authority(u).rlike("\\[[^\\]]*\\z|\\A[^\\[]*\\]")
    bad_port = (port_text(u) if port is None else port).rlike(f"(?s)^(?!{VALID_PORT[1:-1]}$).+$")
    return url.isNull() | F.coalesce(bad_brackets | bad_port, F.lit(False))


def is_ipv4(host: Column) -> Column:
    return F.coalesce(host.rlike(IPV4_STRICT), F.lit(False))


def with_lexical(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the eight lexical features and ``extract_error`` for a raw URL column.

    Rows that fail to parse keep their place with all eight set to 0. What several
    features need is a column of its own, so each row works it out once.
    """
    url, u, err = F.col(url_col), F.col("__u"), F.col("extract_error")
    df = df.withColumn("__u", normalize_url(url)).withColumn("__port", port_text(u))
    df = df.withColumn("extract_error", parse_error(url, u, F.col("__port")))
    n = F.length(u)
    denom = F.greatest(n, F.lit(1)).cast("double")
    d = decimal_class()
    ip_pattern = f"^https?://{d}{{1,3}}\\.{d}{{1,3}}\\.{d}{{1,3}}\\.{d}{{1,3}}"
    raw = {
        "url_length": n.cast("int"),
        "digit_ratio": count_matches(u, digit_pattern()) / denom,
        "special_char_ratio": count_matches(u, "[^A-Za-z0-9:/._\\-]") / denom,
        "url_entropy": shannon_entropy(u),
        "has_ip_address": u.rlike(ip_pattern).cast("int"),
        "has_at_symbol": u.contains("@").cast("int"),
        "has_non_standard_port": F.coalesce(F.col("__port").rlike(NON_STANDARD_PORT).cast("int"), F.lit(0)),
        "uses_http": u.startswith("http://").cast("int"),
    }
    out = {}
    for name, expr in raw.items():
        zero = F.lit(0.0) if name in ("digit_ratio", "special_char_ratio", "url_entropy") else F.lit(0)
        out[name] = F.when(err, zero).otherwise(expr)
    return df.withColumns(out).drop("__u", "__port")


def reject_reason(url: Column) -> Column:
    u = normalize_url(url)
    return (F.when(url.isNull(), F.lit("missing"))
            .when(F.length(u) > MAX_SCORABLE_LENGTH, F.lit("too_long")))


# --- Browser-style indicators -------------------------------------------------

_FORBIDDEN_HOST = "[\\x{0}-\\x{20}#%/:<>?@\\[\\\\\\]^|\\x{7f}\\x{fffd}]"

# Characters that browsers read as others in a host: full-width forms as ASCII, ideographic
# full stops as dots. Invisible ones are left out.
_WIDE = "".join(map(chr, range(0xFF01, 0xFF5F))) + "\u3002\uff61"
_NARROW = "".join(map(chr, range(0x21, 0x7F))) + ".."
_INVISIBLE = "\u00ad\u200b\u2060\ufeff"


def _decoded_host(host: Column) -> Column:
    """A host in lower case without percent escapes; NULL if an escape is malformed."""
    plain = F.when(host.contains("%"), F.try_url_decode(F.replace(host, F.lit("+"), F.lit("%2B")))).otherwise(host)
    return F.lower(F.translate(plain, _WIDE + _INVISIBLE, _NARROW))


def _ipv4_number(part: Column) -> Column:
    """The value of a decimal, octal (0...) or hexadecimal (0x...) part of an address; NULL if it is none."""
    def value(pattern: str, base: int) -> Column:
        digits = F.regexp_extract(part, pattern, 1)
        # Twelve digits exceed any address in every base, so longer ones need no exact value.
        return F.when(F.length(digits) > 12, F.lit(1 << 40)).otherwise(
            F.conv(F.concat(F.lit("0"), digits), base, 10).cast("long"))

    return (F.when(part.rlike("^0x[0-9a-f]*$"), value("^0x0*([0-9a-f]*)$", 16))
            .when(part.rlike("^0[0-7]*$"), value("^0*([0-7]*)$", 8))
            .when(part.rlike("^[1-9][0-9]*$"), value("^([0-9]*)$", 10)))


def _is_ipv4_address(host: Column) -> Column:
    """Whether one to four numbers form an address; the last one fills all bytes that are left."""
    numbers = F.transform(F.split(F.regexp_replace(host, "\\.$", ""), "\\."), _ipv4_number)
    n = F.size(numbers)
    leading = F.forall(F.slice(numbers, 1, F.greatest(n - 1, F.lit(0))), lambda v: F.coalesce(v <= 255, F.lit(False)))
    return (n <= 4) & leading & F.coalesce(F.element_at(numbers, -1) < F.pow(F.lit(256.0), 5 - n), F.lit(False))


def _whatwg_parts(u: Column):
    """Scheme, host, whether the host is an IPv4 address, and a validity flag, following browser URL rules.

    Only http and https URLs reach this (they are normalized first).  Extra
    slashes and backslashes after the scheme are skipped; the authority ends at
    /, \\, ? or #; user info ends at the last @.
    """
    clean = F.regexp_replace(u, F.lit("[\\t\\n\\r]"), F.lit(""))
    scheme = F.lower(F.regexp_extract(clean, "^([A-Za-z][A-Za-z0-9+.\\-]*):", 1))
    rest = F.regexp_extract(clean, "(?s)^[A-Za-z][A-Za-z0-9+.\\-]*:[/\\\\]*(.*)$", 1)
    auth = F.regexp_extract(rest, "(?s)^([^/\\\\?#]*)", 1)
    has_at = auth.contains("@")
    hostport = F.regexp_replace(auth, F.lit("(?s)^.*@"), F.lit(""))
    bracket = hostport.startswith("[")
    host_raw = F.when(bracket, F.regexp_extract(hostport, "^(\\[[^\\]]*\\]?)", 1)).otherwise(
        F.regexp_extract(hostport, "(?s)^([^:]*)", 1))
    port_part = F.when(bracket, F.regexp_extract(hostport, "(?s)^\\[[^\\]]*\\](.*)$", 1)).otherwise(
        F.regexp_extract(hostport, "(?s)^[^:]*(.*)$", 1))
    port_ok = port_part.rlike(f"^(?::(?:{VALID_PORT[1:-1]})?)?$")
    host = F.when(bracket, F.lower(host_raw)).otherwise(_decoded_host(host_raw))
    ends_in_number = ~bracket & host.rlike("(?:^|\\.)(?:[0-9]+|0x[0-9a-f]*)\\.?$")
    ipv6_ok = host.rlike("^\\[[0-9a-f:.]+\\]$")
    valid = (
        (scheme.isin("http", "https"))
        & (host != "")
        & ~(has_at & (hostport == ""))
        & port_ok
        & F.when(bracket, ipv6_ok).otherwise(~host.rlike(_FORBIDDEN_HOST))
        & F.when(ends_in_number, _is_ipv4_address(host)).otherwise(F.lit(True))
    )
    return scheme, host, ends_in_number, F.coalesce(valid, F.lit(False))


def indicator_columns(url: Column) -> dict[str, Column]:
    """The dashboard's quick indicators for a raw URL (see ``url_indicators``)."""
    u = normalize_url(url)
    scheme, host, is_address, valid = _whatwg_parts(u)
    words = "|".join(SUSPICIOUS_URL_WORDS)
    tlds = "|".join(SUSPICIOUS_TLDS)
    # An address in any notation is written as four numbers.
    n_labels = F.when(is_address, F.lit(4)).otherwise(F.size(F.split(host, "\\.")))

    def when_valid(expr):
        return F.when(valid, expr)

    return {
        "url_length": utf16_length(u).cast("int"),
        "is_https": when_valid((scheme == "https").cast("int")),
        "num_subdomains": when_valid(F.greatest(n_labels - 2, F.lit(0)).cast("int")),
        "num_suspicious_words": count_matches(F.lower(u), words).cast("int"),
        "host_is_ipv4": when_valid(is_address.cast("int")),
        "has_suspicious_tld": when_valid(host.rlike(f"(?i)\\.({tlds})$").cast("int")),
    }
