"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regular expression is turned into a Boolean query over the
trigrams that every match must contain. The postings of those trigrams are
intersected to find candidate texts, and only those are searched with the
expression. A rule without mandatory trigrams searches every text. All in
DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common import let


@dataclass(frozen=True)
class Rule:
    """A kind of secret; matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")
MOST_STRINGS = 64


def _strings(items) -> set[str] | None:
    """All strings that a sequence of parsed items can match; None if too many to list."""
    found = {""}
    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            step = {chr(arg)}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            step = {chr(a) for _, a in arg}
        elif name == "SUBPATTERN":
            step = _strings(arg[-1])
        elif name == "BRANCH":
            parts = [_strings(branch) for branch in arg[1]]
            step = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and arg[1] == 1:
            inner = _strings(arg[2])
            step = None if inner is None else inner | ({""} if arg[0] == 0 else set())
        else:
            step = None
        if step is None or len(found) * len(step) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in step}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What every match of ``pattern`` contains, in lower case.

    A list of conditions that all hold; each is a list of alternatives, of which
    one holds; an alternative is a set of trigrams that all occur. An empty list
    means that nothing is mandatory.
    """
    conditions = []

    def close(strings: set[str]) -> None:
        options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in options:
            least = [o for o in options if not any(other < o for other in options)]
            conditions.append(sorted(least, key=sorted))

    run = {""}
    for item in regex_parser.parse(pattern):
        step = _strings([item])
        longer = None if step is None else {a + b.lower() for a in run for b in step}
        if longer is not None and len(longer) <= MOST_STRINGS:
            run = longer
        else:
            close(run)
            run = {""} if step is None else {b.lower() for b in step}
    close(run)
    return conditions


def _holds(conditions: list[list[frozenset[str]]], present: Column) -> Column:
    every = F.lit(True)
    for options in conditions:
        some = F.lit(False)
        for trigrams in options:
            wanted = F.array(*[F.lit(t) for t in sorted(trigrams)])
            some = some | (F.size(F.array_except(wanted, present)) == 0)
        every = every & some
    return every


def candidates(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(key, kinds): the rules whose trigram query a text satisfies.

    ``texts`` has the columns key and text. Only trigrams that some rule asks
    for are indexed.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    wanted = sorted({t for q in queries.values() for options in q for o in options for t in o})
    postings = texts.select(
        F.explode(let(F.lower("text"), lambda low: F.filter(
            F.array(*[F.lit(t) for t in wanted]), lambda t: F.contains(low, t)))).alias("trigram"),
        "key")
    present = postings.groupBy("key").agg(F.collect_set("trigram").alias("present"))
    kinds = F.array_compact(F.array(*[
        F.when(_holds(query, F.col("present")), F.lit(kind)) for kind, query in queries.items()]))
    return present.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches in a text: start and end in characters, leftmost, not overlapping."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    measured = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    # The text between matches gives their places.
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(found, F.char_length).alias("length"),
        F.transform(measured, F.char_length).alias("measured"))
    span = "struct<start:int,kind_order:int,end:int,kind:string>"

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(piece["length"], F.lit(0))
        new = F.array(F.struct(
            start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"),
            F.lit(rule.kind).alias("kind")))
        keep = piece["length"].isNotNull() & (piece["measured"] >= rule.least)
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], new))
                        .otherwise(state["spans"]).cast(f"array<{span}>").alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, step, lambda s: s["spans"]))


def find_secrets(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                 out_col: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, kind_order, end, kind), ordered by start, then rule.

    Offsets count characters, the end is exclusive, and spans of one kind never
    overlap. Null and empty texts have none. All rows and columns are kept; an
    existing ``out_col`` is replaced.
    """
    columns = [c for c in docs.columns if c != out_col]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    ).withColumn("key", F.xxhash64("row"))
    joined = rows.join(candidates(rows.select("key", "text"), rules), "key", "left")
    spans = []
    for i, rule in enumerate(rules):
        matches = _matches(F.col("text"), rule, i)
        if trigram_query(rule.pattern):
            matches = F.when(F.array_contains("kinds", rule.kind), matches)
        spans.append(F.coalesce(matches, F.array().cast(
            "array<struct<start:int,kind_order:int,end:int,kind:string>>")))
    return joined.select(
        *[F.col(f"row.`{c}`").alias(c) for c in columns], F.array_sort(F.concat(*spans)).alias(out_col))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
