"""Updates of the place index, lookups and map tiles against plain versions
over collected rows."""

import math
from collections import defaultdict

import pytest

from oracle import multiset
from placeloom.model import DOC_COLUMNS
from placeloom.operators import  places
from placeloom.plans import catalog
from placeloom.sources.tables import  read_table

SINCE = catalog.LAST_RELEASE


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_any_field_lookup(spark, folder):
    typed = {r.query_text for r in read_table(spark, folder, "search_requests").collect()} - {None, ""}
    want = {(str(r[f]), f, r.layer, r.id) for r in catalog.all_places(spark, folder).collect()
            for f in DOC_COLUMNS if f not in ("lat", "lon", "label") and r[f] is not None and str(r[f]) in typed}
    got = catalog.any_field_lookup(spark, folder).collect()
    assert want == {tuple(r) for r in got} and len(got) == len(want)


def test_map_label_tiles(spark, folder):
    tiles = defaultdict(dict)
    for r in catalog.clean_place_documents(spark, folder).collect():
        if r.lat is None or not (abs(r.lat) <= 85.0511 and -180 <= r.lon < 180):
            continue
        p = math.radians(r.lat)
        for zoom in range(13):
            n = 2.0 ** zoom
            tile = (zoom, math.floor((r.lon + 180) / 360 * n), math.floor((1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * n))
            rank = (-r.population_rank if r.population_rank is not None else 99, r.name is None, r.name or "")
            tiles[tile][r.id, r.layer] = min(rank, tiles[tile].get((r.id, r.layer), (100,)))
    want = {(*tile, i + 1, *key) for tile, found in tiles.items()
            for i, key in enumerate(sorted(found, key=lambda k: (found[k][0], *k))[:10])}
    got = catalog.map_label_tiles(spark, folder).collect()
    assert {(r.zoom, r.x, r.y, r.position, r.id, r.layer) for r in got} == want and len(got) == len(want)


def test_search_document_sinks(spark, folder):
    want = multiset(places.nest(catalog.all_places(spark, folder)).collect())
    got = catalog.search_document_sinks(spark, folder)
    for sink in ("json", "orc"):
        assert multiset(got.where(f"sink = '{sink}'").drop("sink").collect()) == want
