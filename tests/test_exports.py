"""Exports read back equal the documents they were written from."""

from oracle import multiset
from placeloom.operators import places
from placeloom.plans import catalog
from placeloom.sources.tables import read_gazetteer


def _blank_to_null(rows):
    return [tuple(None if v == "" else v for v in r) for r in rows]


def test_layer_csv_export_round_trip(spark, odd):
    got = _blank_to_null(catalog.layer_csv_export(spark, odd).collect())
    want = _blank_to_null(catalog.country_places(spark, odd).collect())
    assert multiset(got) == multiset(want)


def test_validation_splits_every_row_once(spark, odd, scratch):
    from pyspark.sql import functions as F

    from placeloom.operators import audit, quality

    g = read_gazetteer(spark, odd)
    quality.write_validated(g, f"{scratch}/checked")
    checked = spark.read.parquet(f"{scratch}/checked")
    assert checked.count() == audit.all_layer_rows(g).count()
    assert checked.where(F.col("valid") != (F.size("reasons") == 0)).isEmpty()


def test_ancestor_closure_has_no_self_links(spark, odd):
    closure = catalog.ancestor_closure(spark, odd)
    assert closure.where("id = ancestor_id").isEmpty()
    assert closure.groupBy("id", "ancestor_id").count().where("count > 1").isEmpty()
