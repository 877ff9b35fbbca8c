"""Column functions shared by the jobs. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment codes that carry a published label; every other code has none.
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Other",
}

# Full English month names, January first.
MONTH_NAMES: list[str] = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Trip-distance bands in miles: (label, exclusive lower bound, inclusive upper bound).
DISTANCE_BANDS: list[tuple[str, float, float]] = [
    ("0-1", 0.0, 1.0),
    ("1-2", 1.0, 2.0),
    ("2-5", 2.0, 5.0),
    ("5-10", 5.0, 10.0),
    ("10-20", 10.0, 20.0),
    ("20-100", 20.0, 100.0),
]


def as_int_code(column: Column | str) -> Column:
    """A numeric code as int: doubles truncate toward zero; NaN, overflow and
    unparsable values become null instead of failing the job."""
    c = F.col(column) if isinstance(column, str) else column
    return c.try_cast("int")


def payment_label(code: Column | str) -> Column:
    """Label of a payment code, null for codes without one."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for key, label in PAYMENT_LABELS.items():
        expr = (F.when(c == key, F.lit(label)) if expr is None
                else expr.when(c == key, F.lit(label)))
    return expr.otherwise(F.lit(None).cast("string"))


def hour_span(hour: Column | str) -> Column:
    """Three-hour span of an hour of day: 0-2 is '00-02', 21-23 is '21-23'."""
    h = F.col(hour) if isinstance(hour, str) else hour
    lo = h - F.pmod(h, F.lit(3))
    return F.when(h.isNotNull(), F.format_string("%02d-%02d", lo, lo + 2))


def span_start(span: Column | str) -> Column:
    """First two characters of a span label."""
    s = F.col(span) if isinstance(span, str) else span
    return F.substring(s, 1, 2)


def month_name(month: Column | str) -> Column:
    """Full English name of a month number 1-12, null otherwise."""
    m = F.col(month) if isinstance(month, str) else month
    return F.try_element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), m)


def distance_band(distance: Column | str) -> Column:
    d = F.col(distance) if isinstance(distance, str) else distance
    expr = F.when(d < 0, F.lit("negative")).when(d == 0, F.lit("0"))
    for label, lo, hi in DISTANCE_BANDS:
        expr = expr.when((d > lo) & (d <= hi), F.lit(label))
    return expr.when(d > DISTANCE_BANDS[-1][2], F.lit("100+"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end`` with fractions, from microsecond timestamps."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(60_000_000.0)


def months_index(year: Column, month: Column) -> Column:
    """Calendar month as one integer, year * 12 + month."""
    return year * 12 + month


# Landed monthly files are named raw/{fleet}_taxi/trip_{YYYY}_{MM}.parquet.
LANDED_FILE_PATTERN = r"^raw/([a-z]+)_taxi/trip_(\d{4})_(\d{2})\.parquet$"


def file_year(source_file: Column | str) -> Column:
    s = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(s, r"trip_(\d{4})_(\d{2})\.parquet$", 1).try_cast("int")


def file_month(source_file: Column | str) -> Column:
    s = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(s, r"trip_(\d{4})_(\d{2})\.parquet$", 2).try_cast("int")


# A comma splits CSV fields only when an even number of quotes follows it.
CSV_FIELD_SEPARATOR = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def csv_fields(line: Column | str) -> Column:
    """Raw CSV fields of a line, split on commas outside double quotes."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, CSV_FIELD_SEPARATOR, -1)


def csv_value(field: Column) -> Column:
    """A raw CSV field as text: quotes removed, a doubled quote inside quotes
    read as one quote, padding kept, and an empty unquoted field null."""
    unquoted = F.regexp_replace(field, r'"([^"]*+(?:""[^"]*+)*+)"', "$1")
    return F.when(field == "", F.lit(None).cast("string")).otherwise(
        F.regexp_replace(unquoted, '""', '"')
    )
