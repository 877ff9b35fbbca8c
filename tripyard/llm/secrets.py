"""Find secrets in texts with a trigram index over the rules' patterns.

Each rule is a regular expression. From its pattern follows a Boolean query:
runs of fixed characters give trigrams that every match must contain, and
alternatives give alternative sets of them. An inverted index maps the trigrams
that the rules ask for to the documents that contain them; intersecting its
postings leaves few candidates, and only these are searched with the pattern. A
rule without a mandatory trigram searches every text.

All work on the texts is SQL; Python only reads the rules' patterns. The index
is written to the shared folder and covers every row and whole texts.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.spans import matches, ordered
from tripyard.session import new_lake


class Rule(NamedTuple):
    """A kind of secret; ``pattern`` is possessive where it repeats, ``least`` bounds the length of its last run."""

    kind: str
    pattern: str
    least: int = 0


#: The last run of an assignment is its value.
RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""", 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}+"),
    Rule("chat_bot", r"xox[abp]-[A-Za-z0-9-]{10,}+"),
]
KINDS = [r.kind for r in RULES]
_VALUE = r"[A-Za-z0-9+/_.=-]*+$"
#: Fixed strings that are told apart before a run of them is closed.
_STRINGS = 64

Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """Trigrams of the lower-cased text that a match needs: of each part one alternative, of that all trigrams."""
    parts: Query = []

    def close(strings: set[str]) -> set[str]:
        alternatives = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in strings}
        if all(alternatives):
            parts.append(sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted))
        return {""}

    def options(item) -> set[str] | None:
        """All strings that one element of a pattern can stand for, or None if there are many."""
        name, value = str(item[0]), item[1]
        if name == "LITERAL":
            return {chr(value).lower()}
        if name == "IN" and all(str(x[0]) == "LITERAL" for x in value):
            return {chr(x[1]).lower() for x in value}
        if name == "SUBPATTERN":
            return sequence(value[-1])
        if name == "BRANCH":
            each = [sequence(branch) for branch in value[1]]
            return None if None in each else set().union(*each)
        if name == "MAX_REPEAT" and value[:2] == (0, 1):
            one = sequence(value[2])
            return None if one is None else one | {""}
        return {""} if name in ("AT", "ASSERT", "ASSERT_NOT") else None

    def sequence(items) -> set[str] | None:
        strings = {""}
        for item in items:
            more = options(item)
            if more is None or len(strings) * len(more) > _STRINGS:
                return None
            strings = {a + b for a, b in product(strings, more)}
        return strings

    strings = {""}
    for item in re._parser.parse(pattern):
        more = options(item)
        if more is None:
            strings = close(strings)
        elif len(strings) * len(more) > _STRINGS:
            close(strings)
            strings = more
        else:
            strings = {a + b for a, b in product(strings, more)}
    close(strings)
    return parts


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for every document that contains one of the trigrams in either case."""
    docs = docs.select("doc_id", F.lower(F.col("text").cast("string")).alias("text"))  # lower-cased once for all
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select("doc_id", F.explode(held).alias("trigram")).distinct()


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(doc_id, rules): the rules whose query the index answers for a document."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))

    def answered(query: Query) -> Column:
        one = lambda needed: reduce(Column.__and__, [F.array_contains("held", t) for t in sorted(needed)])
        return reduce(Column.__and__, [reduce(Column.__or__, map(one, part)) for part in query])

    rules = F.array_compact(F.array(*[F.when(answered(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("doc_id", rules.alias("rules")).filter(F.size("rules") > 0)


def _found(text: Column, rule: Rule) -> Column:
    spans = matches(text, rule.kind, rule.pattern)
    if not rule.least:
        return spans
    # the value is what follows the first sign of assignment and its quote
    value = lambda s: F.regexp_replace(s["found"], r"""^[^:=]*+[:=] *+["']?""", "")
    return F.filter(spans, lambda s: F.length(value(s)) >= rule.least)


def find(docs: DataFrame, carried: list[str], rules: list[Rule] = RULES) -> DataFrame:
    """Secrets in each text.

    ``docs`` needs doc_id and text. Returns one row per document: row (a struct of
    the ``carried`` columns) and spans, an array of kind, first, last and found in
    order. Null and empty texts have none; repeated rows and rows without a
    doc_id keep their own."""
    spark = docs.sparkSession
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for part in q for needed in part for t in needed})
    path = new_lake(spark, "trigrams")
    trigram_index(docs, trigrams).write.parquet(path)
    chosen_path = new_lake(spark, "candidates")
    candidates(spark.read.parquet(path), queries).write.parquet(chosen_path)
    chosen = spark.read.parquet(chosen_path).toDF("_doc", "_rules")
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    joined = own.join(chosen, own["doc_id"].eqNullSafe(chosen["_doc"]), "left")
    always = [r for r in rules if r.kind not in queries]
    none = F.filter(matches(F.lit(""), "", "x"), lambda s: F.lit(False))
    each = [_found(F.col("text"), r) for r in always]
    each += [F.when(F.array_contains("_rules", r.kind), _found(F.col("text"), r)).otherwise(none) for r in rules if r.kind in queries]
    return joined.select("row", ordered(F.concat(*each), [r.kind for r in rules]).alias("spans"))
