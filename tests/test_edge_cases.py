"""Hand-made rows for the rules that are easy to get wrong. All rows here
are made up for the tests."""

from placeloom.functions.coords import point_from_parts, point_parts
from placeloom.plans import catalog
from placeloom.sources.csv import read_csv_inferred, write_csv

POINT_CASES = [
    # label lat, label lon, geom lat, geom lon, expected point
    ("1.5", "2.5", "3", "4", (1.5, 2.5)),
    ("", "", "3", "4", (3.0, 4.0)),
    ("1.5", "", "3", "4", (3.0, 4.0)),
    ("0", "0", "3", "4", (0.0, 0.0)),
    ("bad", "2.5", "3", "4", (0.0, 0.0)),
    ("1.5", "2.5", "bad", "4", (1.5, 2.5)),
    ("", "", "bad", "4", (0.0, 0.0)),
    ("", "", "", "", (0.0, 0.0)),
    (None, None, "3", "4", (3.0, 4.0)),
    (" 1.5 ", "-2e1", "3", "4", (1.5, -20.0)),
    ("12,5", "1", "3", "4", (0.0, 0.0)),
    ("1.5.2", "1", "3", "4", (0.0, 0.0)),
    ("1.5d", "1", "3", "4", (0.0, 0.0)),
]


COORDS = "lbl_latitude string, lbl_longitude string, geom_latitude string, geom_longitude string"


def _points(spark, rows, clean):
    lat, lon = point_from_parts(clean)
    df = spark.createDataFrame(rows, COORDS)
    return [(r.lat, r.lon) for r in df.select("*", *point_parts()).select(lat.alias("lat"), lon.alias("lon")).collect()]


def test_document_point_rule(spark):
    assert _points(spark, [c[:4] for c in POINT_CASES], clean=False) == [c[4] for c in POINT_CASES]


def test_clean_point_skips_zero_and_bad_labels(spark):
    rows = [("0", "0", "3", "4"), ("bad", "1", "3", "4"), ("", "", "", ""), ("1", "2", "3", "4")]
    assert _points(spark, rows, clean=True) == [(3.0, 4.0), (3.0, 4.0), (None, None), (1.0, 2.0)]


def test_csv_append_doubles_rows_and_keeps_na(spark, scratch):
    df = spark.createDataFrame([(1, "NA", "Port "), (2, None, "#hash, comma")], "id int, iso string, name string")
    write_csv(df, scratch)
    write_csv(df, scratch)
    back = read_csv_inferred(spark, scratch)
    assert back.count() == 4
    assert back.where("iso = 'NA'").count() == 2
    assert back.where("name = 'Port '").count() == 2
    assert back.where("name = '#hash, comma'").count() == 2


def test_document_plans_stay_in_the_jvm(spark, sf001):
    for name in ("locality_places", "neighbourhood_places", "clean_place_documents"):
        plan = getattr(catalog, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_text_tables_are_conformed_by_name(spark):
    from placeloom.model import RAW_COLUMNS
    from placeloom.sources.tables import conform_raw

    # Columns out of order, all text, one missing: keys cast, text kept.
    df = spark.createDataFrame([("x", "7", "1.50")], "name string, id string, lbl_latitude string")
    out = conform_raw(df)
    assert tuple(out.columns) == RAW_COLUMNS
    row = out.first()
    assert (row.id, row.name, row.lbl_latitude, row.country_id) == (7, "x", "1.50", None)


def _plain_nearest(queries, cands, k):
    """Sort all candidates of every query."""
    import math

    def hav(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))

    want = []
    for rid, la, lo, r, layer in queries:
        hits = sorted((round(hav(la, lo, c[2], c[3]), 7), c[0]) for c in cands
                      if hav(la, lo, c[2], c[3]) <= r and (layer is None or c[1] == layer))[:k]
        want += [(rid, i + 1, h[1]) for i, h in enumerate(hits)]
    return sorted(want)
