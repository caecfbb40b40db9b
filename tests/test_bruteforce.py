"""Jobs without a SQL statement, checked against brute-force versions that
compare every pair (fine at this size), on the sf0.01 tables."""

from collections import defaultdict

import duckdb
import pytest

from oracle import duckdb_rows, multiset
from placeloom.plans import catalog

@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


HAV = """2 * 6371.0088 * asin(least(1.0, sqrt(
    pow(sin(radians({b_lat} - {a_lat}) / 2), 2)
    + cos(radians({a_lat})) * cos(radians({b_lat})) * pow(sin(radians({b_lon} - {a_lon}) / 2), 2))))"""


def _docs_rows(spark, folder, clean=False):
    fn = catalog.clean_place_documents if clean else catalog.all_places
    return fn(spark, folder).collect()


def _con(rows, name, cols):
    con = duckdb.connect()
    con.execute(f"CREATE TABLE {name} ({', '.join(cols)})")
    con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' * len(cols))})", rows)
    return con


def test_geo_distance_search_brute_force(spark, tables):
    got = catalog.geo_distance_search(spark, tables).collect()
    docs = [(r.id, r.layer, r.lat, r.lon) for r in _docs_rows(spark, tables)]
    con = _con(list(set(docs)), "docs", ["id BIGINT", "layer VARCHAR", "lat DOUBLE", "lon DOUBLE"])
    reqs = duckdb_rows(tables, "SELECT DISTINCT request_id, layer, lat, lon, radius_km FROM search_requests "
                             "WHERE lat IS NOT NULL AND lon IS NOT NULL AND radius_km IS NOT NULL")
    con.execute("CREATE TABLE req (request_id BIGINT, layer VARCHAR, lat DOUBLE, lon DOUBLE, radius_km DOUBLE)")
    con.executemany("INSERT INTO req VALUES (?, ?, ?, ?, ?)", reqs)
    d = HAV.format(a_lat="q.lat", a_lon="q.lon", b_lat="d.lat", b_lon="d.lon")
    want = con.execute(f"""
        SELECT request_id, position, id, layer, distance_km FROM (
          SELECT q.request_id, d.id, d.layer, {d} AS distance_km,
                 row_number() OVER (PARTITION BY q.request_id ORDER BY {d}, d.id, d.layer, d.lat, d.lon) AS position
          FROM req q, docs d
          WHERE {d} <= q.radius_km AND (q.layer IS NULL OR q.layer = d.layer)) x
        WHERE position <= 10""").fetchall()
    assert multiset(got) == multiset(want)
    assert len(want) > 0


def test_reverse_geocode_brute_force(spark, tables):
    got = catalog.reverse_geocode(spark, tables).collect()
    locs = {(r.id, r.name, r.lat, r.lon) for r in catalog.locality_places(spark, tables).collect()}
    con = _con(list(locs), "locs", ["id BIGINT", "name VARCHAR", "lat DOUBLE", "lon DOUBLE"])
    reqs = duckdb_rows(tables, "SELECT DISTINCT request_id, lat, lon FROM search_requests "
                             "WHERE lat IS NOT NULL AND lon IS NOT NULL")
    con.execute("CREATE TABLE req (request_id BIGINT, lat DOUBLE, lon DOUBLE)")
    con.executemany("INSERT INTO req VALUES (?, ?, ?)", reqs)
    d = HAV.format(a_lat="q.lat", a_lon="q.lon", b_lat="l.lat", b_lon="l.lon")
    want = con.execute(f"""
        SELECT request_id, id, name, distance_km FROM (
          SELECT q.request_id, l.id, l.name, {d} AS distance_km,
                 row_number() OVER (PARTITION BY q.request_id ORDER BY {d}, l.id, l.name, l.lat, l.lon) AS rn
          FROM req q, locs l WHERE isfinite(l.lat) AND isfinite(l.lon)) x
        WHERE rn = 1""").fetchall()
    assert multiset(got) == multiset(want)
    assert len(want) == len(reqs)


def _word_lists(labels):
    import regex

    word = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*")
    return {lab: [w for w in word.findall(lab.lower())] for lab in labels}


def test_autocomplete_search_brute_force(spark, tables):
    got = catalog.autocomplete_search(spark, tables).collect()
    cands = {(r.id, r.layer, r.label, r.population_rank)
             for r in _docs_rows(spark, tables, clean=True) if r.label is not None}
    words = _word_lists({c[2] for c in cands})
    reqs = duckdb_rows(tables, "SELECT DISTINCT request_id, query_text, layer FROM search_requests")
    want = []
    for rid, text, layer in reqs:
        q = sorted({w[:20] for w in _word_lists([text or ""])[text or ""]})
        if not q:
            continue
        hits = [c for c in cands
                if (layer is None or c[1] == layer)
                and all(any(w.startswith(x) for w in words[c[2]]) for x in q)]
        hits.sort(key=lambda c: (c[3] is None, -(c[3] or 0), c[0], c[2]))
        want += [(rid, i + 1, *c) for i, c in enumerate(hits[:10])]
    assert multiset(got) == multiset(want)
    assert len(want) > 0


def test_prefix_index_brute_force(spark, tables):
    got = multiset(catalog.autocomplete_index(spark, tables).collect())
    docs = _docs_rows(spark, tables, clean=True)
    words = _word_lists({r.label for r in docs if r.label is not None})
    want = set()
    for r in docs:
        if r.label is None:
            continue
        for w in words[r.label]:
            for n in range(1, min(20, len(w)) + 1):
                want.add((w[:n], r.id))
    assert got == multiset(want)


def test_duplicate_place_candidates_brute_force(spark, odd):
    got = catalog.duplicate_place_candidates(spark, odd).collect()
    pts = catalog.locality_places(spark, odd).limit(0)  # schema only
    assert pts is not None
    rows = duckdb_rows(odd, f"""
        WITH v AS (
          SELECT DISTINCT id, lower(trim(name)) AS nk,
            CASE WHEN coalesce(trim(lbl_latitude) <> '' AND trim(lbl_longitude) <> '', false)
                 THEN try_cast(trim(lbl_latitude) AS DOUBLE) ELSE try_cast(trim(geom_latitude) AS DOUBLE) END AS lat,
            CASE WHEN coalesce(trim(lbl_latitude) <> '' AND trim(lbl_longitude) <> '', false)
                 THEN try_cast(trim(lbl_longitude) AS DOUBLE) ELSE try_cast(trim(geom_longitude) AS DOUBLE) END AS lon
          FROM localities WHERE id IS NOT NULL AND name IS NOT NULL),
        p AS (SELECT * FROM v WHERE isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0))
        SELECT a.id, b.id, min({HAV.format(a_lat='a.lat', a_lon='a.lon', b_lat='b.lat', b_lon='b.lon')})
        FROM p a JOIN p b ON a.nk = b.nk AND a.id < b.id
        WHERE {HAV.format(a_lat='a.lat', a_lon='a.lon', b_lat='b.lat', b_lon='b.lon')} <= 2
        GROUP BY a.id, b.id""")
    assert multiset(got) == multiset(rows)


def test_orphan_repair_brute_force(spark, tables):
    got = catalog.orphan_neighbourhood_repair(spark, tables).collect()
    rows = duckdb_rows(tables, f"""
        WITH pt AS (
          SELECT *, CASE WHEN coalesce(trim(lbl_latitude) <> '' AND trim(lbl_longitude) <> '', false) THEN 'L'
                         WHEN coalesce(trim(geom_latitude) <> '' AND trim(geom_longitude) <> '', false) THEN 'G' END AS pick
          FROM (SELECT 'n' AS t, id, locality_id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM neighbourhoods
                UNION ALL SELECT 'l', id, locality_id, lbl_latitude, lbl_longitude, geom_latitude, geom_longitude FROM localities) u),
        xy AS (
          SELECT t, id, locality_id,
            CASE pick WHEN 'L' THEN try_cast(trim(lbl_latitude) AS DOUBLE) WHEN 'G' THEN try_cast(trim(geom_latitude) AS DOUBLE) END AS lat,
            CASE pick WHEN 'L' THEN try_cast(trim(lbl_longitude) AS DOUBLE) WHEN 'G' THEN try_cast(trim(geom_longitude) AS DOUBLE) END AS lon
          FROM pt),
        ok AS (SELECT * FROM xy WHERE isfinite(lat) AND isfinite(lon) AND NOT (lat = 0 AND lon = 0) AND id IS NOT NULL),
        orphan AS (SELECT * FROM ok WHERE t = 'n' AND (locality_id IS NULL OR locality_id NOT IN
                   (SELECT id FROM localities WHERE id IS NOT NULL))),
        pairs AS (SELECT o.id, l.id AS locality_id,
                  {HAV.format(a_lat='o.lat', a_lon='o.lon', b_lat='l.lat', b_lon='l.lon')} AS d
                  FROM orphan o, ok l WHERE l.t = 'l')
        SELECT id, arg_min(locality_id, (d, locality_id)), min(d) FROM pairs WHERE d <= 25 GROUP BY id""")
    assert multiset(got) == multiset(rows)
    assert len(rows) > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ancestor_closure_brute_force(spark, name):
    import os

    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = catalog.ancestor_closure(spark, sf001).collect()
    links = defaultdict(set)
    ids = set()
    for t in ("continents", "countries", "regions", "localities", "neighbourhoods", "boroughs"):
        ids |= {r[0] for r in duckdb_rows(sf001, f"SELECT id FROM {t} WHERE id IS NOT NULL")}
    region_ids = {r[0] for r in duckdb_rows(sf001, "SELECT id FROM regions WHERE id IS NOT NULL")}
    for i, p in duckdb_rows(sf001, "SELECT id, parent_id FROM countries"):
        links[i].add(p)
    for i, p in duckdb_rows(sf001, "SELECT id, country_id FROM regions"):
        links[i].add(p)
    for i, r, c in duckdb_rows(sf001, "SELECT id, region_id, country_id FROM localities"):
        links[i].add(r if r in region_ids else c)
    for t in ("neighbourhoods", "boroughs"):
        for i, p in duckdb_rows(sf001, f"SELECT id, locality_id FROM {t}"):
            links[i].add(p)
    want = []
    for start in list(links):
        if start is None:
            continue
        seen, frontier, depth = {}, {start}, 0
        while frontier:
            depth += 1
            nxt = set()
            for n in frontier:
                for p in links.get(n, ()):
                    if p is None or p not in ids or p == start or p in seen:
                        continue
                    seen[p] = depth
                    nxt.add(p)
            frontier = nxt
        want += [(start, a, d) for a, d in seen.items()]
    assert multiset(got) == multiset(want)


def test_approx_distinct_names_within_bounds(spark, tables):
    got = {r.country_id: r.distinct_names for r in catalog.approx_distinct_names_per_country(spark, tables).collect()}
    exact = dict(duckdb_rows(tables, """
        SELECT l.country_id, count(DISTINCT lower(trim(l.name))) FROM localities l
        WHERE l.country_id IN (SELECT id FROM countries) GROUP BY l.country_id"""))
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_top_query_words_exact(spark, tables):
    got = catalog.approx_top_query_words(spark, tables).collect()
    assert len(got) == 100
    import regex

    word = regex.compile(r"[\p{L}\p{M}\p{N}_]+(?:['’.][\p{L}\p{M}\p{N}_]+)*")
    freq = defaultdict(int)
    for rid, text in duckdb_rows(tables, "SELECT DISTINCT request_id, query_text FROM search_requests"):
        for w in set(word.findall((text or "").lower())):
            freq[w] += 1
    for r in got:
        assert freq[r.word] == r.frequency
    cutoff = min(r.frequency for r in got)
    assert all(w in {r.word for r in got} for w, f in freq.items() if f > cutoff)


def test_rank_model_held_out_error(spark, sf01):
    """The squared error on held-out places is less than half that of the best constant guess."""
    from pyspark.sql import functions as F

    from placeloom.operators import rank_model
    from placeloom.sources.tables import read_gazetteer, read_table

    census = read_table(spark, sf01, "place_statistics")
    feats = rank_model.place_features(read_gazetteer(spark, sf01), census).where(F.col("rank").isNotNull())
    train, test = feats.randomSplit([0.8, 0.2], seed=3)
    model = rank_model.rank_pipeline().fit(train)
    pred = model.transform(test).select("rank", "prediction").collect()
    mean = sum(r.rank for r in train.select("rank").collect()) / train.count()
    mse_model = sum((r.rank - r.prediction) ** 2 for r in pred) / len(pred)
    mse_const = sum((r.rank - mean) ** 2 for r in pred) / len(pred)
    assert mse_model < mse_const / 2
    imputed = catalog.rank_imputation(spark, sf01)
    assert imputed.where((F.col("population_rank") < 0) | (F.col("population_rank") > 18)).isEmpty()


def _rank_key(c):
    return (c[3] is None, -(c[3] or 0), c[0], c[2])


def test_label_tokens_and_posting_sizes(spark, tables):
    docs = _docs_rows(spark, tables, clean=True)
    words = _word_lists({r.label for r in docs if r.label is not None})
    want_tokens = {(r.id, r.label, i, w) for r in docs if r.label is not None
                   for i, w in enumerate(words[r.label])}
    assert multiset(catalog.label_tokens(spark, tables).collect()) == multiset(want_tokens)
    places = defaultdict(set)
    for r in docs:
        if r.label is None:
            continue
        for w in words[r.label]:
            for n in range(1, min(20, len(w)) + 1):
                places[w[:n]].add(r.id)
    want_sizes = {(t, len(ids), len(t)) for t, ids in places.items()}
    assert multiset(catalog.prefix_posting_sizes(spark, tables).collect()) == multiset(want_sizes)


def test_prefix_topk_brute_force(spark, tables):
    cands = {(r.id, r.layer, r.label, r.population_rank)
             for r in _docs_rows(spark, tables, clean=True) if r.label is not None}
    words = _word_lists({c[2] for c in cands})
    by_term = defaultdict(set)
    for c in cands:
        for w in words[c[2]]:
            for n in range(1, min(20, len(w)) + 1):
                by_term[w[:n]].add(c)
    want = []
    for t, cs in by_term.items():
        top = sorted(cs, key=_rank_key)[:10]
        want += [(t, i + 1, *c) for i, c in enumerate(top)]
    assert multiset(catalog.prefix_topk_suggestions(spark, tables).collect()) == multiset(want)


def test_autocomplete_within_box_brute_force(spark, tables):
    got = catalog.autocomplete_within_box(spark, tables).collect()
    cands = {(r.id, r.layer, r.label, r.population_rank, r.lat, r.lon)
             for r in _docs_rows(spark, tables, clean=True)
             if r.label is not None and r.lat is not None and r.lon is not None}
    words = _word_lists({c[2] for c in cands})
    reqs = duckdb_rows(tables, """SELECT DISTINCT request_id, query_text, layer, box_south, box_north, box_west, box_east
                                FROM search_requests WHERE query_text IS NOT NULL AND box_south IS NOT NULL
                                AND box_north IS NOT NULL AND box_west IS NOT NULL AND box_east IS NOT NULL""")
    want = []
    for rid, text, layer, s, n, w, e in reqs:
        q = sorted({x[:20] for x in _word_lists([text])[text]})
        if not q:
            continue

        def inside(lat, lon):
            in_lon = (w <= lon <= e) if w <= e else (lon >= w or lon <= e)
            return s <= lat <= n and in_lon

        hits = [c for c in cands if (layer is None or c[1] == layer) and inside(c[4], c[5])
                and all(any(x.startswith(y) for x in words[c[2]]) for y in q)]
        hits.sort(key=lambda c: (*_rank_key(c), c[4], c[5]))
        want += [(rid, i + 1, *c[:4]) for i, c in enumerate(hits[:10])]
    assert multiset(got) == multiset(want)
    assert len(want) > 0


def test_label_collisions_brute_force(spark, tables):
    ids = defaultdict(set)
    for r in _docs_rows(spark, tables, clean=True):
        if r.label is not None and r.id is not None:
            ids[(r.layer, r.label)].add(r.id)
    want = {(k[0], k[1], len(v), min(v), max(v)) for k, v in ids.items() if len(v) >= 2}
    assert multiset(catalog.label_collisions(spark, tables).collect()) == multiset(want)


def test_descendant_counts_match_closure(spark, sf001):
    closure = catalog.ancestor_closure(spark, sf001).collect()
    desc = defaultdict(set)
    kids = defaultdict(set)
    for i, a, d in closure:
        desc[a].add(i)
        if d == 1:
            kids[a].add(i)
    want = {(a, len(v), len(kids[a])) for a, v in desc.items()}
    assert multiset(catalog.descendant_counts(spark, sf001).collect()) == multiset(want)
