from pyspark.sql import functions as F

from tripyard.functions import (
    as_int_code,
    csv_fields,
    csv_value,
    distance_band,
    hour_span,
    month_name,
    payment_label,
    span_start,
)


def test_hour_span_bounds(spark):
    df = spark.createDataFrame([(0,), (2,), (3,), (23,), (None,)], "h int")
    got = [r[0] for r in df.select(hour_span("h")).collect()]
    assert got == ["00-02", "00-02", "03-05", "21-23", None]


def test_span_start_is_two_characters(spark):
    assert spark.range(1).select(span_start(F.lit("21-23"))).first()[0] == "21"


def test_payment_labels_and_unlabelled_codes(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,), (0,), (6,), (None,)], "c int")
    got = [r[0] for r in df.select(payment_label("c")).collect()]
    assert got == ["Credit card", "Cash", "No charge", "Dispute", "Other", None, None, None]


def test_int_code_truncates_and_nulls_bad_values(spark):
    df = spark.createDataFrame([(1.9,), (-1.9,), (float("nan"),), (1e20,), (None,)], "v double")
    assert [r[0] for r in df.select(as_int_code("v")).collect()] == [1, -1, None, None, None]
    text = spark.createDataFrame([("x",), ("7",)], "v string")
    assert [r[0] for r in text.select(as_int_code("v")).collect()] == [None, 7]


def test_month_names(spark):
    df = spark.createDataFrame([(1,), (12,), (13,)], "m int")
    assert [r[0] for r in df.select(month_name("m")).collect()] == ["January", "December", None]


def test_distance_bands(spark):
    values = [-1.0, 0.0, 0.5, 1.0, 1.5, 2.0, 5.0, 10.0, 20.0, 100.0, 100.5, None]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(distance_band("d")).collect()]
    assert got == ["negative", "0", "0-1", "0-1", "1-2", "1-2", "2-5", "5-10", "10-20", "20-100", "100+", None]


def test_csv_fields_respect_quotes(spark):
    line = '12,"Cedar Point, East","The ""Old"" Mill",,"",  pad  '
    df = spark.createDataFrame([(line,)], "line string")
    fields = df.select(csv_fields("line").alias("f")).first()["f"]
    assert fields == ["12", '"Cedar Point, East"', '"The ""Old"" Mill"', "", '""', "  pad  "]
    values = df.select(F.transform(csv_fields("line"), csv_value).alias("v")).first()["v"]
    assert values == ["12", "Cedar Point, East", 'The "Old" Mill', None, "", "  pad  "]


def test_exact_ranks_span_range_partitions(spark):
    import math
    import random

    from tripyard.plans.analytics import exact_rank_values

    random.seed(11)
    rows = [("big", float(random.randint(0, 500))) for _ in range(3000)]
    rows += [("small", float(v)) for v in (5, 1, 3)] + [(None, 2.0), (None, 9.0)]
    # Seventy values 0..69: the 90th percentile is the 63rd value, 62.
    rows += [("seventy", float(v)) for v in range(70)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_rank_values(df, ["g"], "v", {"p50": 0.5, "p90": 0.9, "p1": 0.01}, partitions=7).collect()}
    for group in ("big", "small", None, "seventy"):
        data = sorted(v for g, v in rows if g == group)
        n = len(data)
        assert got[group].n == n
        assert math.isclose(got[group].mean, sum(data) / n)
        for name, (num, den) in (("p50", (1, 2)), ("p90", (9, 10)), ("p1", (1, 100))):
            assert got[group][name] == data[(num * n + den - 1) // den - 1]
    assert got["seventy"]["p90"] == 62.0


def test_csv_fields_round_trip(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    field = st.text(alphabet=st.sampled_from(list('ab ,"Øé-x1')), min_size=0, max_size=12)
    lines = st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=40)

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(lines)
    def check(rows):
        # Every field is quoted, with inner quotes doubled, as a CSV writer would.
        text = [",".join('"' + f.replace('"', '""') + '"' for f in row) for row in rows]
        df = spark.createDataFrame([(i, t) for i, t in enumerate(text)], "i int, line string")
        parsed = df.select("i", F.transform(csv_fields("line"), csv_value).alias("v")).orderBy("i").collect()
        assert [r.v for r in parsed] == rows

    check()
