"""Finds credentials in texts with a trigram index, by built-in functions only.

Every rule is a regular expression. From it follows a Boolean query of three-letter strings that any match contains. An
inverted index of those trigrams over all texts is intersected by the queries; only texts that pass are searched for the
rule itself. A rule without mandatory trigrams, such as a run of hex digits, is searched in every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.shared import read

try:
    from re import _constants as sre
    from re import _parser as sre_parser
except ImportError:  # before Python 3.11
    import sre_constants as sre
    import sre_parse as sre_parser


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds reported by count, in the order in which spans with the same start are listed.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: Further well-known credential formats.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("map_service", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

#: A class of characters or a choice with more strings than this ends a mandatory string.
MOST_STRINGS = 64

#: All of these alternatives' trigrams, for one of the alternatives, for each element of the query.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """What any match contains, lower-cased: for each element, all trigrams of at least one alternative."""
    query: Query = []

    def close(strings: set[str]) -> set[str]:
        if strings and min(map(len, strings)) >= 3:
            needs = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            # A text with all of one alternative's trigrams passes, so that longer alternatives add nothing.
            query.append(sorted((n for n in needs if not any(other < n for other in needs)), key=sorted))
        return {""}

    def strings_of(tree) -> set[str] | None:
        """Every string the tree matches, lower-cased, or None if they are too many."""
        held = {""}
        for kind, value in tree:
            if kind is sre.LITERAL:
                more = {chr(value).lower()}
            elif kind is sre.SUBPATTERN:
                more = strings_of(value[-1])
            elif kind is sre.BRANCH:
                each = [strings_of(x) for x in value[1]]
                more = None if None in each else set().union(*each)
            elif kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
                more = {chr(c).lower() for _, c in value}
            elif kind in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[1] <= 4:
                one = strings_of(value[2])
                more = one and {"".join(x) for n in range(value[0], value[1] + 1) for x in product(one, repeat=n)}
            else:
                more = None
            if more is None or len(held) * len(more) > MOST_STRINGS:
                return None
            held = {a + b for a in held for b in more}
        return held

    def walk(tree) -> None:
        held = {""}
        for item in tree:
            more = strings_of([item])
            if more is not None and len(held) * len(more) <= MOST_STRINGS:
                held = {a + b for a in held for b in more}
                continue
            held = close(held)
            if item[0] is sre.SUBPATTERN:
                walk(item[1][-1])
        close(held)

    walk(sre_parser.parse(pattern))
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, doc_id) for each of the trigrams that a text has, in either case."""
    there = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lowered"), t))
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    return lowered.select(F.explode(there).alias("trigram"), "doc_id")


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Intersect postings: for each document that passes a rule's query, the kinds to search for."""

    def passes(query: Query) -> Column:
        has_all = lambda need: F.size(F.array_except(F.array(*map(F.lit, sorted(need))), F.col("has"))) == 0
        met = F.lit(True)
        for element in query:
            one = F.lit(False)
            for need in element:
                one = one | has_all(need)
            met = met & one
        return met

    kinds = F.array_compact(F.array(*(F.when(passes(q), F.lit(kind)) for kind, q in queries.items())))
    found = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("has")).select("doc_id", kinds.alias("kinds"))
    return found.filter(F.size("kinds") > 0)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Places (start, order, end, kind) of a rule's leftmost matches, in code points; failing matches are dropped."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    steps = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), judged.alias("judged")
    )
    span = lambda start, end: F.struct(
        start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")
    )
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(held: Column, x: Column) -> Column:
        start = held["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["whole"]), F.lit(0))
        kept = F.coalesce(F.length(x["judged"]) >= rule.least, F.lit(False))
        return F.struct(
            end.alias("at"), F.when(kept, F.concat(held["out"], F.array(span(start, end)))).otherwise(held["out"]).alias("out")
        )

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda held: held["out"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Every rule's matches in every whole text.

    ``docs``: doc_id, text; other columns are ignored. One row per input row, repeated rows included: doc_id, secrets
    (array of start, order, end, kind; sorted by start, then the rules' order). Places are code points, the end is
    exclusive. A null text is empty and has none.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for element in q for need in element for t in need})
    text, listed = F.col("text"), []
    if queries:
        found = candidates(trigram_postings(docs, trigrams), queries).withColumnRenamed("doc_id", "found_id")
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    for order, rule in enumerate(rules):
        spans = rule_spans(text, rule, order)
        if rule.kind in queries:
            searched = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
            spans = F.when(searched, spans).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>"))
        listed.append(spans)
    return docs.select("doc_id", F.array_sort(F.concat(*listed)).alias("secrets"))


def secret_report(found: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their places, and all places as text (kind:start:end, comma-joined)."""
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *(of_kind(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(find_secrets(read(spark, folder, "documents")))
