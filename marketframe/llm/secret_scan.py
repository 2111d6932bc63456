"""Scans for secrets through a trigram index, all in DataFrame expressions.

From each rule's regular expression follows a Boolean query over trigrams: a
text can only match when it holds all trigrams of at least one clause. An
inverted index lists, per trigram of any query, the documents that hold it.
Intersecting these lists leaves few candidates per rule, and only their texts
are searched with the expression itself. A rule without mandatory trigrams is
searched for in every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned passwords and keys, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # Runs are taken whole, so asking for 24 characters at once finds what filtering all runs would.
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)

#: Private key blocks and prefixed access tokens.
ADDED_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z ]* )?PRIVATE KEY-----"),
    Rule("prefixed", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)

RULES = BASE_RULES + ADDED_RULES
SPAN = "struct<start:int,kind:int,end:int>"


def trigram_clauses(pattern: str) -> list[frozenset[str]]:
    """Trigrams in lower case, in clauses: every match of ``pattern`` holds all trigrams of at least one clause.

    An empty clause means that nothing is mandatory.
    """

    def extend(states: set[tuple[frozenset, str]], items) -> set[tuple[frozenset, str]]:
        """Follow ``items`` from states of (trigrams so far, last two characters if known)."""
        for kind, value in items:
            if kind is op.LITERAL:
                grown = ((found, tail + chr(value).lower()) for found, tail in states)
                states = {(found | {t} if len(t) == 3 else found, t[-2:]) for found, t in grown}
            elif kind is op.SUBPATTERN:
                states = extend(states, value[3])
            elif kind is op.BRANCH:
                states = set().union(*(extend(states, branch) for branch in value[1]))
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                states = states | extend(states, value[2])
            else:
                if kind is op.MAX_REPEAT and value[0] > 0:
                    states = extend(states, value[2])
                states = {(found, "") for found, _ in states}
        return states

    clauses = {found for found, _ in extend({(frozenset(), "")}, parser.parse(pattern))}
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: ``(trigram, doc_id)`` for each of ``trigrams`` and each document that holds it in any case."""
    wanted = F.array(*map(F.lit, trigrams))
    # The one-element array makes Spark lower a text once, not once per trigram.
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(wanted, lambda t: F.contains(text, t)))
    return docs.select("doc_id", F.explode(held[0]).alias("trigram"))


def match_spans(text: Column, rule: Rule, number: int) -> Column:
    """Spans of the leftmost non-overlapping matches of a rule, in code points, the end exclusive.

    Between the matches lie the pieces that splitting by the pattern gives,
    so adding up lengths yields the positions.
    """
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("checked"),
    )

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.coalesce(step["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end")).cast(SPAN)
        found = F.when(step["checked"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    first = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.aggregate(steps, first, add, lambda state: state["found"])


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``(doc, found)`` per row of ``docs``: the row itself as a struct, and the sorted spans of all rules in its text.

    A span has its start, the position of its rule in ``rules``, and its end.
    Null texts have no spans. Rows that share a doc_id share their candidates,
    but each text is searched on its own.
    """
    clauses = [trigram_clauses(rule.pattern) for rule in rules]
    trigrams = sorted(set().union(*(clause for query in clauses for clause in query)))
    bits = F.create_map(*(F.lit(x) for i, t in enumerate(trigrams) for x in (t, 1 << i))).cast("map<string,long>")
    held = (
        trigram_postings(docs, trigrams)
        .groupBy(F.col("doc_id").alias("held_id"))
        .agg(F.bit_or(bits[F.col("trigram")]).alias("held"))
    )
    whole = docs.select(F.struct("*").alias("doc"))
    joined = whole.join(held, F.col("doc.doc_id").eqNullSafe(F.col("held_id")), "left")
    text, found = F.col("doc.text"), []
    for number, (rule, query) in enumerate(zip(rules, clauses, strict=True)):
        masks = [sum(1 << trigrams.index(t) for t in clause) for clause in query]
        candidate = F.lit(False)
        for mask in masks:
            candidate |= F.coalesce(F.col("held"), F.lit(0)).bitwiseAND(F.lit(mask)) == F.lit(mask)
        matches = candidate & F.coalesce(text.rlike(rule.pattern), F.lit(False))
        found.append(F.when(matches, match_spans(text, rule, number)).otherwise(F.array().cast(f"array<{SPAN}>")))
    return joined.select("doc", F.array_sort(F.concat(*found)).alias("found"))


def written_spans(spans: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of base spans of each kind, a digest of the base spans, and all spans."""
    base = F.filter("found", lambda s: s["kind"] < len(BASE_RULES))
    counts = [
        F.size(F.filter("found", lambda s: s["kind"] == n)).cast("long").alias(f"n_{rule.kind}")
        for n, rule in enumerate(BASE_RULES)
    ]
    return find_secrets(docs).select(
        F.col("doc.doc_id").alias("doc_id"),
        *counts,
        F.sha2(written_spans(base), 256).alias("base_sha256"),
        written_spans(F.col("found")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; spans that overlap are replaced together."""

    def add(state: Column, span: Column) -> Column:
        between = F.substring(F.col("doc.text"), state["at"] + 1, span["start"] - state["at"])
        text = F.when(span["start"] >= state["at"], F.concat(state["text"], between, F.lit(mask))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), text.alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(F.col("doc.text"), state["at"] + 1, F.length("doc.text")))
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.when(F.size("found") > 0, F.aggregate("found", first, add, rest)).otherwise(F.col("doc.text"))
    columns = [masked.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    return find_secrets(docs).select(*columns)
