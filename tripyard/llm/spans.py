"""Where patterns match in a text, with SQL functions only.

Spark can list a pattern's matches and can split a text by the same pattern;
both together give the position of each match in code points. Patterns must be
possessive where they repeat and must not start anew within a run they have
already refused, so that very long texts cost no more per character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lengths that are added up together, so that a text with very many matches needs no quadratic time.
_TOGETHER = 256
_CONTEXT = 16


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost matches that don't overlap, as structs.

    Fields: kind, first (0-based), last (exclusive), found and before (the last
    characters between the match and the one before it)."""

    def placed(x: Column) -> Column:
        def one(found: Column, k: Column) -> Column:
            group = F.floor(k / _TOGETHER).cast("int")
            before = _total(F.slice(x["groups"], 1, group)) + _total(F.slice(x["steps"], group * _TOGETHER + 1, k % _TOGETHER))
            first = before + F.length(x["gaps"][k])
            return F.struct(
                F.lit(kind).alias("kind"),
                first.alias("first"),
                (first + F.length(found)).alias("last"),
                found.alias("found"),
                F.right(x["gaps"][k], F.lit(_CONTEXT)).alias("before"),
            )

        return F.transform(x["found"], one)

    def grouped(x: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor(F.size(x["steps"]) / _TOGETHER).cast("int"))
        groups = F.transform(starts, lambda g: _total(F.slice(x["steps"], g * _TOGETHER + 1, _TOGETHER)))
        return F.struct(x["found"].alias("found"), x["gaps"].alias("gaps"), x["steps"].alias("steps"), groups.alias("groups"))

    def measured(x: Column) -> Column:
        steps = F.transform(x["found"], lambda f, k: F.length(f) + F.length(x["gaps"][k]))
        return F.struct(x["found"].alias("found"), x["gaps"].alias("gaps"), steps.alias("steps"))

    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    return given(found, lambda a: given(measured(a), lambda b: given(grouped(b), placed)))


def written(spans: Column) -> Column:
    """kind:first:last of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"].cast("string"), s["last"].cast("string"))), ",")


def ordered(spans: Column, kinds: list[str]) -> Column:
    """The spans by first place, those that start together in the given order of kinds."""

    def keyed(s: Column) -> Column:
        rank = F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
        return F.struct(s["first"].alias("at"), rank.alias("rank"), s["last"].alias("to"), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, keyed)), lambda k: k["span"])


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
