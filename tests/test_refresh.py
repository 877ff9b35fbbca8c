"""Refined reports kept up to date file by file, and what the zone lookup and contracts said before."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import raw_rows, ts
from tripyard.fleets import GREEN
from tripyard.operators.models import card_trips, log_losses, tip_probabilities
from tripyard.plans import refresh, trusted
from tripyard.plans import publish as snapshots
from tripyard.plans.analyst import named_as_of_pickup
from tripyard.plans.reports import REFINED_TABLES, read_report, refresh_from_facts
from tripyard.sources.trips import facts_of, standardized_fleet
from tripyard.sources.zones import parse_zone_lines


def _trips(spark, rows):
    data = [{"pickup_datetime": when and ts(when), "source_file": file, "payment_type": code} for file, when, code in rows]
    return facts_of({"Green": standardized_fleet(raw_rows(spark, GREEN, data), GREEN)})


def _reports(spark, root):
    return {name: sorted(map(str, read_report(spark, f"{root}/{name}", name).collect())) for name in REFINED_TABLES}


def test_any_order_of_deliveries_equals_a_full_refresh(spark, scratch):
    a = [("a", "2019-01-05 10:00:00", 1.0), ("a", "2019-01-05 10:00:00", 1.0), ("a", None, 2.0)]
    b = [("b", "2020-02-05 23:00:00", 7.0), ("b", "2021-02-05 10:00:00", 1.0)]
    nameless, corrected = [(None, "2019-03-01 00:00:00", None)], [("a", "2019-01-05 10:00:00", 1.0)]
    refresh_from_facts(spark, _trips(spark, corrected + b + nameless), f"{scratch}/full").collect()
    for number, deliveries in enumerate([[a, b, nameless, corrected], [b + a, corrected + nameless], [nameless, corrected, b, b, nameless]]):
        root = f"{scratch}/{number}"
        for delivered in deliveries:
            refresh.add_files(spark, _trips(spark, delivered), root).collect()
        assert _reports(spark, root) == _reports(spark, f"{scratch}/full")


def test_a_stopped_refresh_misses_and_doubles_nothing(spark, scratch, monkeypatch):
    a, b = [("a", "2019-01-05 10:00:00", 1.0)], [("b", "2020-02-05 23:00:00", 2.0)]
    root = f"{scratch}/refined"
    refresh.add_files(spark, _trips(spark, a), root).collect()
    before = _reports(spark, root)
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "publish_reports", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.add_files(spark, _trips(spark, b), root)
    assert _reports(spark, root) == before
    refresh.add_files(spark, _trips(spark, b), root).collect()
    refresh_from_facts(spark, _trips(spark, a + b), f"{scratch}/full").collect()
    assert _reports(spark, root) == _reports(spark, f"{scratch}/full")
    refresh.add_files(spark, _trips(spark, []), root, files=[("Green", "a")]).collect()
    assert {r.source_file for r in snapshots.read_version(spark, f"{root}/{refresh.COUNTS}").collect()} == {"b"}


def test_trips_are_named_as_of_their_month(spark, scratch):
    def lines(*names):
        return parse_zone_lines(spark.createDataFrame([(1, "header")] + [(k, f"{k},B,{n},S") for k, n in enumerate(names, 2)], "line_no long, line string"))

    trusted.load_zone_names(spark, lines("old two", "old three"), scratch, date(2019, 1, 31))
    names = trusted.load_zone_names(spark, lines("new two"), scratch, date(2019, 3, 5))
    rows = [("2018-12-31 23:59:59", 2, 3), ("2019-02-28 23:00:00", 2, 3), ("2019-03-01 00:00:00", 2, 3), (None, 2, 3), ("2030-01-01 00:00:00", None, 2)]
    data = [{"pickup_datetime": w and ts(w), "PULocationID": p, "DOLocationID": d} for w, p, d in rows]
    got = named_as_of_pickup(facts_of({"Green": standardized_fleet(raw_rows(spark, GREEN, data * 2), GREEN)}), names).collect()
    found = {str(r.pickup_datetime): (r.lookup_year, r.lookup_month, r.pickup_zone, r.dropoff_zone) for r in got}
    assert len(got) == 10 and found == {
        "2018-12-31 23:59:59": (None, None, None, None), "2019-02-28 23:00:00": (2019, 1, "old two", "old three"),
        "2019-03-01 00:00:00": (2019, 3, "new two", None), "None": (None, None, None, None), "2030-01-01 00:00:00": (2019, 3, None, "new two"),
    }


def _definition(**types):
    props = ", ".join(f'"{k}": {{"type": "string", "format": "date-time"}}' if t == "date-time" else f'"{k}": {{"type": "{t}"}}' for k, t in types.items())
    return f'{{"type": "object", "properties": {{{props}}}}}'


def test_tip_model_beats_the_constant_share(spark):
    rows = [("2019-05-01 10:00:00", fare, 1.0 if fare > 0 else 0.0) for fare in (-5.0, 9.0, 12.0, 30.0)] * 60
    rows += [("2020-05-01 10:00:00", fare, tip) for fare, tip in ((-4.0, 0.0), (10.0, 2.0), (None, None), (float("nan"), 1.0))] * 3
    data = [{"pickup_datetime": ts(w), "fare_amount": f, "tip_amount": t, "payment_type": 1.0} for w, f, t in rows]
    trips = card_trips(facts_of({"Green": standardized_fleet(raw_rows(spark, GREEN, data), GREEN)}))
    scored, share = tip_probabilities(trips, "2020-01-01")
    got = scored.select("fare_amount", "tip_given", "probability").collect()
    assert len(got) == 12 and all(0 <= r.probability <= 1 for r in got) and share == 0.75
    assert sum(r.tip_given is None for r in got) == 3
    loss = log_losses(scored, share).first()
    assert loss.trips == 9 and loss.log_loss < loss.constant_log_loss
    constant, share = tip_probabilities(trips.where(F.col("tip_given")), "2020-01-01")
    assert share == 1.0 and {round(r.probability, 3) for r in constant.collect()} == {0.995}
