"""Census counts in the wrong unit, on made-up places of which the right counts are known."""

import math
import random

import pytest

from placeloom.operators.census import population_unit_errors
from placeloom.plans import catalog
from placeloom.sources.tables import read_table


def made_up(n, wrong):
    pick = random.Random(n)
    counts, ranks = [], []
    for i in range(n):
        rank = pick.randint(3, 15)
        population = int(math.exp(4 + 0.65 * rank + pick.gauss(0, 0.5)))
        households = int(population / 3 * math.exp(pick.gauss(0, 0.2))) if pick.random() < 0.7 else None
        area = math.exp(0.8 * math.log(population) - 6 + pick.gauss(0, 0.3)) if pick.random() < 0.7 else None
        in_thousands = i < wrong and population >= 1000
        counts.append((i, 2010 + i % 9, population // 1000 if in_thousands else population, households, area))
        ranks += [(i, rank), (i, rank - 1), (i, None)] if i % 4 else []
    return counts, ranks


COUNTS = "id long, counted_year int, population long, households long, built_up_km2 double"


@pytest.mark.parametrize("share", [0.01, 0.15])
def test_finds_counts_in_thousands(spark, share):
    n = 4000
    counts, ranks = made_up(n, int(share * n))
    counts += [(n, 2011, 0, 10, 1.0), (n + 1, 2011, None, 10, 1.0), (n + 2, 2011, 5, None, None), (n + 3, 2011, 2, 900, 0.0)]
    got = population_unit_errors(spark.createDataFrame(counts * 2, COUNTS), spark.createDataFrame(ranks, "id long, population_rank int")).collect()
    truth, _ = made_up(n, 0)
    wrong = {c[0] for c, t in zip(counts, truth, strict=False) if c[2] != t[2] and c[2] > 0 and (c[3] or c[4] or c[0] % 4)} | {n + 3}
    found = {r.id for r in got}
    assert len(got) == len(found)
    assert len(found & wrong) >= 0.98 * len(wrong) and len(found - wrong) <= 0.002 * n
    assert all(r.corrected_population == 1000 * r.population for r in got)
    near = [abs(math.log(r.expected_population / truth[r.id][2])) for r in got if r.id < n]
    assert sorted(near)[len(near) // 2] < 0.3


def test_no_counts(spark):
    none = spark.createDataFrame([], COUNTS)
    assert population_unit_errors(none, spark.createDataFrame([], "id long, population_rank int")).collect() == []


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = {(r.id, r.counted_year) for r in catalog.population_unit_errors(spark, folder).collect()}
    rows = {tuple(r) for r in read_table(spark, folder, "place_statistics").where("population > 0 and households > 0").select(
        "id", "counted_year", "population", "households").collect()}
    small = [r[:2] in got for r in rows if r[2] < r[3] / 10]
    plausible = [r[:2] in got for r in rows if r[2] >= r[3]]
    assert sum(small) >= 0.95 * len(small) > 0 and sum(plausible) <= 0.01 * len(plausible)
