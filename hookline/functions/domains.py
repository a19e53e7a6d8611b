"""Public-suffix domain parsing as column expressions.

The rule table is small and bounded (a public-suffix list has about ten
thousand rules, and the job refuses more than ``MAX_RULES``), so it is read
once and turned into hash-set membership tests (``isin`` becomes ``InSet``).
Every URL row is then resolved in place: no join, no shuffle, and the same
expression works on streams.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.functions.text import strip_ws
from hookline.functions.urls import IPV4_STRICT, hostname, normalize_url

MAX_RULES = 200_000


@dataclass
class SuffixRules:
    """Normal, wildcard (``*.x``) and exception (``!a.x``) rules, by label depth."""

    normal: dict[int, list[str]] = field(default_factory=dict)
    wildcard: dict[int, list[str]] = field(default_factory=dict)   # stored without "*."
    exception: dict[int, list[str]] = field(default_factory=dict)  # stored without "!"

    @classmethod
    def from_lines(cls, lines) -> "SuffixRules":
        rules = cls()
        for raw in lines:
            if raw is None:
                continue
            line = raw.strip()
            if not line or line.startswith("//"):
                continue
            if line.startswith("!"):
                body = line[1:]
                rules.exception.setdefault(body.count(".") + 1, []).append(body)
            elif line.startswith("*."):
                body = line[2:]
                rules.wildcard.setdefault(body.count(".") + 2, []).append(body)
            else:
                rules.normal.setdefault(line.count(".") + 1, []).append(line)
        for group in (rules.normal, rules.wildcard, rules.exception):
            for depth in group:
                group[depth] = sorted(set(group[depth]))
        return rules

    @classmethod
    def from_table(cls, rules_df: DataFrame, column: str = "rule") -> "SuffixRules":
        """Read the rule table; it must hold at most MAX_RULES rows."""
        rows = rules_df.select(strip_ws(F.col(column)).alias("r")).limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"suffix rule table exceeds {MAX_RULES} rows")
        return cls.from_lines(r["r"] for r in rows)

    @property
    def max_depth(self) -> int:
        depths = list(self.normal) + list(self.wildcard) + list(self.exception)
        return max(depths) if depths else 0

    @staticmethod
    def label_count(host: Column) -> Column:
        return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1

    @staticmethod
    def tail(host: Column, d: int) -> Column:
        """The last ``d`` dot-separated labels of ``host`` (string work, no arrays)."""
        return F.regexp_extract(host, "(" + "[^.]*\\." * (d - 1) + "[^.]*)$", 1)

    def suffix_depth(self, host: Column, n: Column) -> Column:
        """Number of trailing labels forming the public suffix; NULL if no rule matches.

        The longest match wins; at equal length an exception beats a normal
        rule, which beats a wildcard.  An exception's suffix drops its first label.
        """
        expr = None
        for d in range(self.max_depth, 0, -1):
            checks = []
            if self.exception.get(d):
                checks.append((self.tail(host, d).isin(self.exception[d]), d - 1))
            if self.normal.get(d):
                checks.append((self.tail(host, d).isin(self.normal[d]), d))
            if self.wildcard.get(d) and d >= 2:
                checks.append((self.tail(host, d - 1).isin(self.wildcard[d]), d))
            for cond, depth in checks:
                cond = (n >= d) & cond
                expr = F.when(cond, F.lit(depth)) if expr is None else expr.when(cond, F.lit(depth))
        if expr is None:
            return F.lit(None).cast("int")
        return expr

    def _registered(self, host: Column, n: Column, depth: Column) -> Column:
        ip = F.coalesce(host.rlike(IPV4_STRICT), F.lit(False))
        pick = None
        for d in range(0, self.max_depth + 1):
            pick = (F.when(depth == d, self.tail(host, d + 1)) if pick is None
                    else pick.when(depth == d, self.tail(host, d + 1)))
        return (F.when(host.isNull(), F.lit(None).cast("string"))
                .when(ip | depth.isNull() | (n <= depth), F.lit(""))
                .otherwise(pick))

    def _site(self, host: Column, depth: Column, registered: Column) -> Column:
        ip = F.coalesce(host.rlike(IPV4_STRICT), F.lit(False))
        return (F.when(host.isNull(), F.lit(None).cast("string"))
                .when(registered != "", registered)
                .when(ip, host)
                .when(depth.isNull(), self.tail(host, 1))
                .otherwise(F.lit("")))

    @staticmethod
    def _subdomain(host: Column, site: Column) -> Column:
        ip = F.coalesce(host.rlike(IPV4_STRICT), F.lit(False))
        keep = F.length(host) - F.length(site) - 1
        rest = F.when((site != "") & ~ip & (keep > 0), F.substring(host, 1, keep)).otherwise(F.lit(""))
        return F.when(host.isNull(), F.lit(None).cast("string")).otherwise(
            F.regexp_replace(rest, "^www(\\.|$)", ""))

    def add_parts(self, df: DataFrame, host_col: str, prefix: str = "",
                  parts: tuple = ("registered_domain", "site_domain", "subdomain")) -> DataFrame:
        """Add domain part columns for a lower-case host column, one stage at a time.

        Staging keeps the rule chain a single expression per row (Catalyst
        does not re-inline a non-trivial column referenced several times).
        """
        host = F.col(host_col)
        out = (df.withColumn("__n", self.label_count(host))
               .withColumn("__dp", self.suffix_depth(host, F.col("__n")))
               .withColumn("__rd", self._registered(host, F.col("__n"), F.col("__dp")))
               .withColumn("__sd", self._site(host, F.col("__dp"), F.col("__rd"))))
        if "subdomain" in parts:
            out = out.withColumn("__sub", self._subdomain(host, F.col("__sd")))
        names = {"registered_domain": "__rd", "site_domain": "__sd", "subdomain": "__sub"}
        for part in parts:
            out = out.withColumnRenamed(names[part], prefix + part)
        return out.drop(*[c for c in ("__n", "__dp", "__rd", "__sd", "__sub") if c in out.columns])

    def add_url_parts(self, df: DataFrame, url_col: str, prefix: str = "",
                      parts: tuple = ("registered_domain", "site_domain", "subdomain"),
                      host_col: str | None = None) -> DataFrame:
        """Domain parts of a raw URL column (normalized first); NULL URL gives NULLs."""
        url = F.col(url_col)
        tmp = host_col or "__host"
        out = self.add_parts(df.withColumn(tmp, F.when(url.isNotNull(), hostname(normalize_url(url)))),
                             tmp, prefix, parts)
        return out if host_col else out.drop(tmp)

    def site_domain_expr(self, host: Column) -> Column:
        """Site domain of a host as one expression, for use inside lambdas.

        Each intermediate value is bound once (a one-element ``transform``)
        so the rule chain is not copied into every branch.
        """
        def let(value, body):
            return F.element_at(F.transform(F.array(value), body), 1)

        return let(host, lambda h: let(self.label_count(h), lambda n: let(
            self.suffix_depth(h, n), lambda d: let(
                self._registered(h, n, d), lambda r: self._site(h, d, r)))))

    def site_domain_of_reference(self, ref: Column) -> Column:
        """Site domain of any reference (absolute, scheme-relative or mail link).

        Removes a scheme, a leading //, everything after the host, user info
        and port, then applies the rules.
        """
        return self.site_domain_expr(reference_host(ref))


def same_domain(left: Column, right: Column) -> Column:
    """Join condition for two domain columns worked out from URLs.

    A plain comparison makes the optimizer drop nulls before the join, by a filter that repeats
    the whole rule chain several times over for every URL. Two nulls are equal here.
    """
    return left.eqNullSafe(right)


def reference_host(ref: Column) -> Column:
    """Lower-case host of a reference after dropping scheme, //, path, user info and port."""
    s = F.regexp_replace(ref, "^[A-Za-z][A-Za-z0-9+.\\-]*:", "")
    s = F.regexp_replace(s, "^//", "")
    s = F.regexp_extract(s, "(?s)^([^/?#]*)", 1)
    s = F.regexp_replace(s, "(?s)^.*@", "")
    return F.lower(F.when(s.startswith("["), F.regexp_extract(s, "^\\[([^\\]]*)", 1))
                   .otherwise(F.regexp_extract(s, "(?s)^([^:]*)", 1)))
