"""Finding personal data: fixed formats first, then what stands in the same contexts.

E-mail addresses, IP addresses, card numbers and phone numbers have formats that
expressions find exactly. These finds seed a bootstrapped search. The words in front
of a find are a lexical pattern, and patterns and identifier-like tokens form a
graph. Each round scores a pattern by the share of its tokens believed to be of a
kind, then a token by its best pattern. Patterns that end with high confidence and
enough different seeds mark further tokens that no fixed format covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.session import staged

_LOCAL = "A-Za-z0-9._%+-"
# Kinds in output order: a cheap test of the text, then the format. Possessive and
# anchored forms find the same matches as plain ones, in linear time and bounded stack.
FORMATS: dict[str, tuple[str, str]] = {
    "email": ("@", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": ("[0-9]", r"[0-9](?:[ -]?[0-9]){12,}+"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
# Any run of identifier characters with a digit in it.
TOKEN = (r"(?<![A-Za-z0-9@._+-])(?=[A-Za-z@._+-]*+[0-9])[A-Za-z0-9@._+-]{4,}[A-Za-z0-9]")
TOKEN_DIGITS = 4
CONTEXT_CHARS = 48
ROUNDS = 3
MIN_CONFIDENCE = 0.8
MIN_SEEDS = 5

SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def match_spans(text: Column | str, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` with their code-point positions (end exclusive).

    The pieces between matches and the matches alternate, so their lengths add up to positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(found, F.slice(F.split(text, pattern, -1), 1, F.size(found)),
                        lambda value, gap: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + F.length(piece["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(pieces, start, add, lambda done: done["spans"])


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (F.when(span["kind"] == "ip", span["value"].rlike(IP_PARTS))
            .when(span["kind"] == "card", (F.length(digits) <= 19) & F.call_function("luhn_check", digits))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15))
            .otherwise(True))


def format_spans(text: Column | str) -> Column:
    """Spans of the fixed formats that pass their checks, by kind in order, then by position."""
    none = F.array().cast(SPANS)
    found = [F.when(F.col(text).rlike(hint), F.filter(match_spans(text, pattern, kind), _valid)).otherwise(none)
             for kind, (hint, pattern) in FORMATS.items()]
    return F.concat(*found)


def _contexts(text: str, spans: str) -> Column:
    """Each span with the lexical patterns in front of it: the last word, and the last two."""
    def context(span: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(F.lit(1), span["start"] - CONTEXT_CHARS + 1),
                                     F.least(F.lit(CONTEXT_CHARS), span["start"])))
        words = F.regexp_extract_all(before, F.lit(r"\p{L}+"), F.lit(0))
        one, two = F.slice(words, F.greatest(F.lit(1), F.size(words)), 1), F.slice(
            words, F.greatest(F.lit(1), F.size(words) - 1), 2)
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        span["value"].alias("value"),
                        F.array_distinct(F.array(F.array_join(one, " "), F.array_join(two, " "))).alias("patterns"))
    return F.transform(spans, context)


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE,
                       min_seeds: int = MIN_SEEDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``base`` and ``spans``.

    ``base`` holds the spans of the fixed formats; ``spans`` adds those that contexts
    revealed, and is sorted by kind, then start. A null or empty text has none.
    Repeated rows each get their own result, and other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", text.alias("text")).select("doc_id", "text", format_spans("text").alias("base"))
    tokens = F.when(F.col("text").rlike("[0-9]"), F.filter(match_spans("text", TOKEN, ""), lambda t: (
        F.length(F.regexp_replace(t["value"], "[^0-9]", "")) >= TOKEN_DIGITS) & ~F.exists("base", lambda b: (
            b["start"] < t["end"]) & (t["start"] < b["end"])))).otherwise(F.array().cast(SPANS))
    rows = (base.withColumn("tokens", tokens)
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "base",
                    _contexts("text", "base").alias("seeds"), _contexts("text", "tokens").alias("tokens")))
    rows = staged(rows, "personal_data_rows")

    seeds, others = (rows.filter(F.size(c) > 0).select("row", F.explode(c).alias("span"))
                     .select("row", "span.*") for c in ("seeds", "tokens"))
    trusted = _trusted_patterns(seeds, others, rounds, min_confidence, min_seeds)
    # The best pattern decides the kind; ties go to the kind that comes first by name.
    new = (others.select("row", "start", "end", "value", F.explode("patterns").alias("pattern"))
           .join(trusted, "pattern").groupBy("row", "start", "end", "value")
           .agg(F.min_by("kind", F.struct(-F.col("confidence"), "kind")).alias("kind"))
           .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "value")).alias("new")))
    rank = F.create_map(*[x for i, k in enumerate(FORMATS) for x in (F.lit(k), F.lit(i))])
    merged = F.concat("base", F.coalesce("new", F.array().cast(SPANS)))
    ordered = F.transform(F.array_sort(F.transform(merged, lambda s: F.struct(
        F.element_at(rank, s["kind"]).alias("rank"), s["start"].alias("start"), s.alias("span")))), lambda s: s["span"])
    return (rows.select("row", "doc_id", "base").join(new, "row", "left")
            .select("doc_id", "base", F.when(F.col("new").isNull(), F.col("base")).otherwise(ordered).alias("spans")))


def _trusted_patterns(seeds: DataFrame, others: DataFrame, rounds: int, min_confidence: float,
                      min_seeds: int) -> DataFrame:
    """Patterns with a kind and a confidence, from rounds of scoring patterns by values and back."""
    links = staged(seeds.unionByName(others.withColumn("kind", F.lit(None).cast("string")))
                   .select("value", "kind", F.explode("patterns").alias("pattern")).filter("pattern != ''")
                   .groupBy("pattern", "value").agg(F.max("kind").alias("seed")), "pattern_links")
    # A pattern starts with enough different seeds of one kind; its size counts every value it meets.
    kinds = (links.filter("seed is not null").groupBy("pattern", F.col("seed").alias("kind"))
             .agg(F.count("*").alias("seeds")).filter(F.col("seeds") >= min_seeds))
    sizes = links.groupBy("pattern").agg(F.count("*").alias("size"))
    known = staged(kinds.join(sizes, "pattern"), "pattern_seeds")
    scored = known.select("pattern", "kind", (F.col("seeds") / (F.col("size") + 1)).alias("confidence"))
    open_links = links.filter("seed is null").select("pattern", "value")
    for _ in range(rounds - 1):
        scored = staged(scored, "pattern_scores")
        belief = open_links.join(scored, "pattern").groupBy("value", "kind").agg(F.max("confidence").alias("belief"))
        gained = (open_links.join(staged(belief, "value_scores"), "value")
                  .groupBy("pattern", "kind").agg(F.sum("belief").alias("gained")))
        scored = (known.join(gained, ["pattern", "kind"], "left")
                  .select("pattern", "kind", ((F.col("seeds") + F.coalesce("gained", F.lit(0.0)))
                                              / (F.col("size") + 1)).alias("confidence")))
    return staged(scored.filter(F.col("confidence") >= min_confidence), "trusted_patterns")
