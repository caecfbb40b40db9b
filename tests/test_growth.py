"""What searches store and pass on grows no faster than the places and requests."""

import re

from pyspark.sql import functions as F

from placeloom.model import LAYER_TABLES, RAW_COLUMNS, RAW_SCHEMA
from placeloom.operators import  quality
from placeloom.sources.tables import Gazetteer

_DOC = "id long, layer string, label string, population_rank int, lat double, lon double"
_REQUEST = ("request_id long, query_text string, layer string, box_south double, box_north double, box_west double, box_east double")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _localities(spark, places):
    rows = spark.createDataFrame(places, "id long, name string, lbl_latitude string, lbl_longitude string")
    return rows.withColumns({"geom_latitude": F.lit(None).cast("string"), "geom_longitude": F.lit(None).cast("string")})


def test_repeated_ids_are_counted_without_whole_rows(spark):
    row = dict.fromkeys(RAW_COLUMNS) | {"id": 1, "placetype": "region", "lastmodified": 5}
    rows = [row, row, row | {"name": ""}, row | {"id": 2}]
    table = spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)
    found = quality.duplicate_ids(Gazetteer(**dict.fromkeys(LAYER_TABLES.values(), table.limit(0)) | {"regions": table}))
    assert not re.search(r"keys=\[[^\]]*geom_hash", _plan(found))
    assert [tuple(r) for r in found.collect()] == [(1, 3, 1, 1, 1)]


def _labels(spark):
    return spark.createDataFrame([(1, "locality", "Ode, Odessa", 3), (1, "locality", "Od", None), (2, "region", "Odessa", 9), (2, "region", "Odessa", 9)],
                                 "id long, layer string, label string, population_rank int")


def _rows_stored(monkeypatch, module):
    """How many rows the module stores from now on, by purpose."""
    rows, store = {}, module.stored

    def counted(df, purpose):
        kept = store(df, purpose)
        rows.setdefault(purpose, []).append(kept.count())
        return kept

    monkeypatch.setattr(module, "stored", counted)
    return rows
