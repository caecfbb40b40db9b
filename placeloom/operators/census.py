"""Census figures of places: counts recorded in thousands, and totals over the hierarchy."""

from __future__ import annotations

from collections.abc import Iterable
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.operators.revisions import latest_revisions
from placeloom.session import cut_lineage
from placeloom.sources.tables import Gazetteer

#: What tells how many people a place has. All but the rank count by their logarithm.
SIGNS = ("households", "built_up_km2", "population_rank")


def _known_signs(signs: int) -> list[int]:
    return [i for i in range(len(SIGNS)) if signs >> i & 1]


def _sums(rows: DataFrame, weight: Column) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The weighted normal equations of every combination of signs."""
    terms = [F.lit(1.0), *(F.col(f"x{i}") for i in range(len(SIGNS)))]
    products = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    found = rows.withColumn("w", weight).groupBy("signs").agg(
        *(F.sum(F.col("w") * terms[i] * terms[j]).alias(f"m{i}{j}") for i, j in products),
        *(F.sum(F.col("w") * term * F.col("y")).alias(f"b{i}") for i, term in enumerate(terms))).collect()
    out = {}
    for r in found:
        used = [0, *(i + 1 for i in _known_signs(r.signs))]
        out[r.signs] = (np.array([[r[f"m{min(i, j)}{max(i, j)}"] for j in used] for i in used]), np.array([r[f"b{i}"] for i in used]))
    return out


def _solved(equations: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[list[float]]:
    """The coefficients for every combination of signs: of 1 and of all signs, 0 for those it lacks."""
    out = [[0.0] * (len(SIGNS) + 1) for _ in range(1 << len(SIGNS))]
    for signs, (matrix, right) in equations.items():
        for i, value in zip([0, *(i + 1 for i in _known_signs(signs))], np.linalg.lstsq(matrix, right, rcond=1e-10)[0], strict=True):
            out[signs][i] = float(value)
    return out


def _fitted(coefficients: list[list[float]]) -> Column:
    """The logarithm of the population that a row's signs suggest."""
    own = F.element_at(F.lit(coefficients), F.col("signs") + 1)
    return sum((own[i + 1] * F.col(f"x{i}") for i in range(len(SIGNS))), own[0])


def population_relation(counts: DataFrame, rounds: int = 8) -> list[list[float]]:
    """How population follows from the signs, learnt robustly for every combination of known ones.

    counts: y, x0 to x2 and signs, as `with_signs` gives them. Least squares is
    repeated with weights that fall with a count's distance from the last
    solution, and become 0 beyond about five times the usual distance: counts in
    the wrong unit, which lie far off, then have no say. Each round is one
    aggregation over all counts; only its few sums come to the driver.
    """
    subsets = F.filter(F.sequence(F.lit(1), F.lit((1 << len(SIGNS)) - 1)), lambda s: s.bitwiseAND(F.col("signs")) == s)
    rows = counts.where("signs > 0").withColumn("signs", F.explode(subsets))
    for i in range(len(SIGNS)):
        rows = rows.withColumn(f"x{i}", F.when(F.getbit("signs", F.lit(i)) == 1, F.col(f"x{i}")).otherwise(0.0))
    rows = cut_lineage(rows.select("signs", "y", *(f"x{i}" for i in range(len(SIGNS)))))
    fitted = _solved(_sums(rows, F.lit(1.0)))
    for _ in range(3):
        fitted = _solved(_sums(rows, 1 / F.greatest(F.abs(F.col("y") - _fitted(fitted)), F.lit(0.01))))

    # The usual distance: half of the counts lie nearer, to a hundredth.
    apart = F.floor(F.abs(F.col("y") - _fitted(fitted)) * 100).alias("apart")
    seen: dict[int, list[tuple[int, int]]] = {}
    for r in rows.groupBy("signs", apart).count().collect():
        seen.setdefault(r.signs, []).append((r.apart, r["count"]))
    reach = [1.0] * (1 << len(SIGNS))
    for signs, counted in seen.items():
        distances, counts_at = np.array(sorted(counted)).T
        half = distances[np.searchsorted(counts_at.cumsum(), counts_at.sum() / 2)]
        reach[signs] = 4.685 * 1.4826 * (float(half) + 1) / 100
    for _ in range(rounds):
        off = (F.col("y") - _fitted(fitted)) / F.element_at(F.lit(reach), F.col("signs") + 1)
        fitted = _solved(_sums(rows, F.when(F.abs(off) < 1, F.pow(1 - off * off, 2)).otherwise(0.0)))
    return fitted


def with_signs(counts: DataFrame) -> DataFrame:
    """Counts with the logarithm of their population (y), their signs as numbers
    (x0 to x2, 0 if unknown) and a bit for each known one (signs)."""
    values = [F.when(F.col(s) > 0, F.log(F.col(s))) for s in SIGNS[:2]] + [F.col(SIGNS[2]).cast("double")]
    known = sum((F.when(v.isNotNull(), 1 << i).otherwise(0) for i, v in enumerate(values)), F.lit(0))
    return counts.select("*", F.log("population").alias("y"), known.alias("signs"),
                         *(F.coalesce(v, F.lit(0.0)).alias(f"x{i}") for i, v in enumerate(values)))


def population_unit_errors(statistics: DataFrame, ranks: DataFrame) -> DataFrame:
    """Counts that were recorded in thousands, with what they should be.

    A count is taken for one if its population times 1000 is nearer, by ratio,
    to what its households, built-up area and population rank suggest. Counts
    with none of the three are never reported; of several ranks the highest counts.
    """
    best = ranks.groupBy("id").agg(F.max("population_rank").alias("population_rank"))
    counts = statistics.where("population > 0").select("id", "counted_year", "population", *SIGNS[:2]).distinct()
    counts = cut_lineage(with_signs(counts.join(best, "id", "left")))
    expected = _fitted(population_relation(counts))
    wrong = F.col("expected") - F.col("y") > log(1000) / 2
    return counts.where("signs > 0").withColumn("expected", expected).where(wrong).select(
        "id", "counted_year", "population", F.exp("expected").alias("expected_population"),
        (F.col("population") * 1000).alias("corrected_population"))


def population_as_of(g: Gazetteer, statistics: DataFrame, years: Iterable[int]) -> DataFrame:
    """The population of every country, region and locality as of some years, beside the sum of its parts.

    A place's population as of a year is its latest count up to then. Parts are
    the localities of a country or region and the neighbourhoods of a locality,
    by the keys in their current rows. Places without a part have no row.

    Counts are first reduced to one row a place, with a value for each year, so
    that neither years nor repeated counts multiply what the joins move.
    """
    years = sorted(set(years))

    def as_of(year: int) -> Column:
        return F.max_by("population", F.when(F.col("counted_year") <= year, F.struct("counted_year", "population"))).alias(f"p{year}")

    figures = statistics.where("population is not null").groupBy("id").agg(*map(as_of, years))
    figures = figures.select(F.col("id").alias("of"), F.array(*(f"p{y}" for y in years)).alias("figures"))

    def rows(table: DataFrame, *keys: str) -> DataFrame:
        return latest_revisions(table.select("id", "lastmodified", "file_hash", *keys), ("id",)).select("id", *keys)

    localities = rows(g.localities, "country_id", "region_id")
    above = F.array(F.struct(F.lit("country").alias("layer"), F.col("country_id").alias("parent")),
                    F.struct(F.lit("region").alias("layer"), F.col("region_id").alias("parent")))
    parts = localities.select("id", F.inline(above)).unionByName(
        rows(g.neighbourhoods, "locality_id").select("id", F.lit("locality").alias("layer"), F.col("locality_id").alias("parent")))
    parts = parts.where("parent is not null").join(figures, F.col("id") == F.col("of"), "left")
    sums = parts.groupBy("layer", "parent").agg(F.count(F.lit(1)).alias("parts"), F.array(*(
        F.struct(F.count(F.col("figures")[i]).alias("counted"), F.sum(F.col("figures")[i]).alias("sum")) for i in range(len(years)))).alias("sums"))

    places = None
    for layer, table in (("country", g.countries), ("region", g.regions), ("locality", g.localities)):
        own = table.where("id is not null").select(F.lit(layer).alias("layer"), "id").distinct()
        places = own if places is None else places.unionByName(own)
    found = places.join(sums.withColumnRenamed("parent", "id"), ["layer", "id"]).join(figures, F.col("id") == F.col("of"), "left")
    each = F.array(*(F.struct(F.lit(y).alias("year"), F.col("figures")[i].alias("population"), F.col("sums")[i].alias("of_parts"))
                     for i, y in enumerate(years)))
    return found.select("layer", "id", "parts", F.inline(each)).select(
        "layer", "id", "year", "population", "parts", F.col("of_parts.counted").alias("parts_counted"),
        F.col("of_parts.sum").alias("parts_population"), (F.col("population") - F.col("of_parts.sum")).alias("gap"))
