"""Documents stored along a curve over the map: nothing lost, equal files, small extents."""

import math
from collections import Counter, defaultdict

import pytest

from oracle import duckdb_rows, multiset
from placeloom.plans import catalog


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_export(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = catalog.places_curve_export(spark, folder).collect()
    assert multiset(tuple(r)[:-1] for r in rows) == multiset(catalog.clean_place_documents(spark, folder).collect())
    sizes = Counter(r.file for r in rows)
    assert max(sizes.values()) <= math.ceil(len(rows) / 32)
    points = defaultdict(list)
    for r in rows:
        if r.lat is not None and r.lon is not None and math.isfinite(r.lat) and math.isfinite(r.lon):
            points[r.file].append((r.lat, r.lon))
    extents = {f: (min(p)[0], max(p)[0], min(x for _, x in p), max(x for _, x in p)) for f, p in points.items()}
    boxes = duckdb_rows(folder, "SELECT DISTINCT request_id, box_south, box_north, box_west, box_east FROM search_requests "
                                "WHERE box_south + box_north + box_west + box_east IS NOT NULL")
    shares = []
    for _, south, north, west, east in boxes:
        sides = [(west, east)] if west <= east else [(west, 180), (-180, east)]
        met = [f for f, (s, n, w, e) in extents.items() if s <= north and n >= south and any(w <= b and e >= a for a, b in sides)]
        shares.append(sum(sizes[f] for f in met) / len(rows))
    assert sum(shares) / len(shares) <= 0.2
