"""Find personal data with generators of candidates and boosted trees.

Patterns with checks (the sum of a card number, the range of an address) find
what is certainly meant: e-mail and IP addresses, card and phone numbers. More
generous generators propose further, overlapping spans: numbers grouped in any
way, and addresses with a spelled-out at sign. Gradient-boosted trees score
these by their format and by what stands before them. They learn from all texts.
Certain spans are the positive examples, described without the sign that
makes them certain: numbers without their plus, also without the country's code,
and addresses as if their at sign could be spelled out. Candidates that are
neither certain nor grouped like a positive example are the negative ones, as
are numbers within IP addresses. A threshold calibrated on examples kept aside
selects what is added. Certain spans always stay.

Everything runs as DataFrame operations. Each text is scanned once; the spans
are written to the shared folder and all further steps work on these.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.spans import matches, ordered
from tripyard.session import new_lake

KINDS = ["email", "ip", "card", "phone"]
#: Share of selected candidates that must be right on the one in five examples kept aside.
PRECISION = 0.98

# Possessive forms; \G and the look behind keep a refused run from being tried again from each of its characters.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$"

_NUMBER = r"[0-9](?:[ ().-]{0,3}[0-9]){6,}+"
_AT = r" ?[(\[]at[)\]] ?"
_SPELLED = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+" + _AT + r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"

_FEATURES = ["digits", "signs", "groups", "dots", "brackets", "letters", "domain", "named"]
_CUES = r"(?i)(?:tel|phone|call|fax|mobile|card|visa|mail|contact|address|ip)[^A-Za-z]{0,4}$"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _card_sum(digits: Column) -> Column:
    """Luhn's sum: every second digit from the right counts double, with its digits added."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b)


def certain_spans(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers that pass their checks, in order."""
    size = lambda s: F.length(_digits(s["found"]))
    ips = F.filter(matches(text, "ip", _IP), lambda s: s["found"].rlike(_BYTE_PARTS))
    cards = F.filter(
        matches(text, "card", _CARD),
        lambda s: F.when(size(s).between(14, 19), _card_sum(_digits(s["found"])) % 10 == 0).otherwise(False),
    )
    phones = F.filter(matches(text, "phone", _PHONE), lambda s: size(s).between(10, 15))
    return ordered(F.concat(matches(text, "email", _EMAIL), ips, cards, phones), KINDS)


def _candidates(text: Column) -> Column:
    """Proposed spans; a number is proposed as a card if it passes a card's check, else as a phone number if short enough."""

    def kind(found: Column) -> Column:
        digits = _digits(found)
        card = F.when(F.length(digits).between(13, 19), _card_sum(digits) % 10 == 0).otherwise(False)
        return F.when(card, "card").when(F.length(digits) <= 15, "phone")

    numbers = F.transform(matches(text, "phone", _NUMBER), lambda s: s.withField("kind", kind(s["found"])))
    return F.concat(F.filter(numbers, lambda s: s["kind"].isNotNull()), matches(text, "email", _SPELLED))


def _plain(span: Column) -> Column:
    """What a certain span and a candidate of the same meaning have in common."""
    return F.when(span["kind"] == "email", F.regexp_replace(span["found"], _AT, "@")).otherwise(F.regexp_replace(span["found"], r"^\+", ""))


def _shape(kind: Column, plain: Column) -> Column:
    """How a number's digits are grouped, or whether an address has a whole domain."""
    address = F.regexp_replace(plain, r"^[^@]+@[^@.]+(?:\.[^@.]+)+$", "x@x.x")
    return F.when(kind == "email", address).otherwise(F.regexp_replace(F.regexp_replace(plain, "[^0-9]+", "-"), "[0-9]", "9"))


def _examples(certain: Column, proposed: Column) -> Column:
    """Spans with their plain form and label: 1 for certain ones, 0 for parts of IP addresses, null for those to decide."""
    example = lambda span, plain, label: F.struct(span.alias("span"), plain.alias("plain"), F.lit(label).cast("int").alias("label"))
    meets = lambda s: lambda c: (c["first"] < s["last"]) & (c["last"] > s["first"])
    undecided = F.filter(proposed, lambda s: ~F.exists(certain, meets(s)))
    of_ips = F.filter(proposed, lambda s: F.exists(F.filter(certain, lambda c: c["kind"] == "ip"), meets(s)))
    known = F.filter(certain, lambda c: c["kind"] != "ip")
    national = F.filter(certain, lambda c: (c["kind"] == "phone") & c["found"].rlike(r"^\+[0-9]{1,3}[ ().-]"))
    return F.concat(
        F.transform(undecided, lambda s: example(s, _plain(s), None)),
        F.transform(of_ips, lambda s: example(s, _plain(s), 0)),
        F.transform(known, lambda s: example(s, _plain(s), 1)),
        F.transform(national, lambda s: example(s, F.regexp_replace(s["found"], r"^\+[0-9]{1,3}[ ().-]+", ""), 1)),
    )


def _described(spans: DataFrame) -> DataFrame:
    """Format and context of each example, as columns of numbers."""
    left = lambda pattern: F.length(F.regexp_replace("plain", pattern, "")).cast("double")
    columns = {
        "digits": left("[^0-9]"),
        "signs": left("[A-Za-z0-9]"),
        "groups": F.size(F.split("plain", "[^0-9]+")).cast("double"),
        "dots": left(r"[^.]"),
        "brackets": left(r"[^()\[\]]"),
        "letters": left("[^A-Za-z]"),
        "domain": F.col("plain").rlike(r"@[^@.]+\.[^@.]").cast("double"),
        "named": F.col("span.before").rlike(_CUES).cast("double"),
    }
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(spans.withColumns(columns)).drop(*_FEATURES[:-1])


def _labelled(sample: DataFrame) -> DataFrame:
    """The examples without undecided spans that look like certain ones; the other undecided ones are negative.

    A number without any sign or telling word is grouped like too much else to be left out."""
    sample = sample.withColumn("shape", _shape(F.col("span.kind"), F.col("plain")))
    telling = (F.col("named") > 0) | F.col("plain").rlike("[^0-9]")
    shapes = sample.filter("label = 1").select("span.kind", "shape").distinct().withColumn("like", F.lit(True))
    sample = sample.withColumn("kind", F.col("span.kind")).join(shapes, ["kind", "shape"], "left")
    return sample.filter(F.col("label").isNotNull() | F.col("like").isNull() | ~telling).withColumn("label", F.coalesce("label", F.lit(0)))


def _selected(spans: DataFrame) -> DataFrame | None:
    """The undecided spans that the trees select, or None where there is nothing to learn."""
    aside = F.pmod(F.xxhash64("row_id", "span.first", "span.last"), F.lit(5)) == 0
    path = new_lake(spans.sparkSession, "examples")
    # examples that are described alike become one with their number as its weight
    alike = _labelled(_described(spans)).groupBy(vector_to_array("features").alias("described"), "label", aside.alias("aside"))
    alike.agg(F.count(F.lit(1)).cast("double").alias("n")).orderBy("described", "label", "aside").write.parquet(path)
    examples = spans.sparkSession.read.parquet(path).withColumn("features", array_to_vector("described"))
    taught = examples.filter("NOT aside")
    if taught.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1, weightCol="n").fit(taught)
    chance = vector_to_array("probability")[1]
    scored = model.transform(examples.filter("aside")).groupBy(chance.alias("p")).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right"))
    right, n, threshold = 0, 0, None
    for row in scored.orderBy(F.desc("p")).toLocalIterator():
        right, n = right + row.right, n + row.n
        if right >= PRECISION * n:
            threshold = row.p
    if threshold is None:
        return None
    return model.transform(_described(spans.filter("label IS NULL"))).filter(chance >= max(threshold, 0.5)).select("row_id", "span")


def find(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Personal data in each text.

    ``docs`` needs a column text. Returns one row per document: row (a struct of
    the ``carried`` columns), certain (spans that pass their checks) and spans
    (these and the added ones), each an array of kind, first, last and found in
    order. Null and empty texts have none; repeated rows keep their own."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    path = new_lake(spark, "personal-data")
    docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"),
        F.monotonically_increasing_id().alias("row_id"),
        F.when(text.rlike("[0-9@]"), certain_spans(text)).alias("certain"),
        F.when(text.rlike(r"[0-9]|[(\[]at[)\]]"), _candidates(text)).alias("proposed"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    none = F.array().cast(rows.schema["certain"].dataType)
    rows = rows.withColumn("certain", F.coalesce("certain", none))
    examples = _examples(F.col("certain"), F.coalesce("proposed", none))
    chosen = _selected(rows.select("row_id", F.explode(examples).alias("example")).select("row_id", "example.*"))
    if chosen is None:
        found = rows.withColumn("added", none)
    else:
        found = rows.join(chosen.groupBy("row_id").agg(F.collect_list("span").alias("added")), "row_id", "left")
    return found.select("row", "certain", ordered(F.concat("certain", F.coalesce("added", none)), KINDS).alias("spans"))
