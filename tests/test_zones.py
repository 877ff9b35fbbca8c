from tripyard.plans.quality import zone_rejects
from tripyard.sources.zones import parse_zone_lines, zone_attributes

# Made-up lookup lines covering the malformed shapes the parser must survive.
LINES = [
    (1, '"LocationID","Borough","Zone","service_zone"'),
    (2, '1,"Westmoor","Harbor Field","Airports"'),
    (3, '2,"North, Side","The ""Old"" Mill","Core Zone"'),
    (4, "x3,Eastfield,Pine,Outer"),
    (5, '4,"Isleton"'),
    (6, '5,"A","B","C","extra"'),
    (7, "   "),
    (8, '2,"Later","Copy","Core Zone"'),
    (9, "6,,,"),
    (10, "7, Padded ,  z  ,Outer"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "line_no bigint, line string")


def test_parse_binds_by_position(spark):
    rows = {r.line_no: r for r in parse_zone_lines(lines_df(spark)).collect()}
    assert 1 not in rows and 7 not in rows
    assert (rows[3].location_id, rows[3].borough, rows[3].zone) == (2, "North, Side", 'The "Old" Mill')
    assert rows[4].location_id is None and rows[4].borough == "Eastfield"
    assert (rows[5].zone, rows[5].service_zone) == (None, None)
    assert rows[6].service_zone == "C"
    assert (rows[9].borough, rows[9].zone, rows[9].service_zone) == (None, None, None)
    assert (rows[10].borough, rows[10].zone) == (" Padded ", "  z  ")


def test_lowest_line_wins_for_repeated_ids(spark):
    zones = {r.location_id: r for r in zone_attributes(parse_zone_lines(lines_df(spark))).collect()}
    assert zones[2].borough == "North, Side"
    assert None not in zones


def test_reject_reasons(spark):
    got = sorted((r.line_no, r.reason) for r in zone_rejects(lines_df(spark)).collect())
    assert got == [
        (3, "duplicate_id"),
        (4, "bad_id"),
        (5, "empty_field"),
        (5, "too_few_fields"),
        (6, "too_many_fields"),
        (7, "empty_line"),
        (8, "duplicate_id"),
        (9, "empty_field"),
    ]
