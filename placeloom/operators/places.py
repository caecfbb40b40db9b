"""Place documents: each place joined to its ancestors and population rank,
given one coordinate and a display label, in one uniform record.

One builder serves all five document layers. Every layer first becomes rows
of a common intermediate shape (the place's own columns plus its ancestors'
names); the layers are then unioned and joined to the rank table once, so a
full run shuffles the rank table a single time.

Join rules:
  * country: every row.
  * region, locality: inner join to countries on country_id.
  * locality: left join to regions on region_id (a missing region keeps the row).
  * neighbourhood, borough: inner join to localities-with-ancestors on
    locality_id; their own country_id and region_id are ignored.
  * rank: left join on id; each matching rank row gives its own document.
Nothing is deduplicated: repeated rows and repeated keys multiply documents.

Countries (a fixed, small table) are joined by broadcast once Spark sees
their size; regions and localities grow with the data and are joined by
shuffle, with adaptive skew handling for hot keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.coords import point_from_parts, point_parts
from placeloom.functions.labels import clean_label, export_label
from placeloom.model import DOCUMENT_LAYERS, NESTED_DOC_COLUMNS
from placeloom.operators.revisions import latest_revisions
from placeloom.sources.tables import Gazetteer

_COORDS = ("lbl_latitude", "lbl_longitude", "geom_latitude", "geom_longitude")

# Intermediate shape shared by all layers before the rank join.
_ROW_COLUMNS = (
    "id", "name", *_COORDS, "parent_id", "layer",
    "p_country_id", "p_country", "p_country_a", "p_region", "p_locality",
)


def _countries(g: Gazetteer) -> DataFrame:
    return g.countries.select(
        F.col("id").alias("c_id"),
        F.col("name").alias("c_name"),
        F.col("iso_country").alias("c_iso"),
    )


def _regions(g: Gazetteer) -> DataFrame:
    return g.regions.select(F.col("id").alias("r_id"), F.col("name").alias("r_name"))


def localities_with_ancestors(g: Gazetteer) -> DataFrame:
    """Locality rows that have a country, with their country and (optional) region."""
    loc = g.localities.select(
        "id", "name", *_COORDS, "country_id", "region_id",
    )
    with_country = loc.join(_countries(g), loc.country_id == F.col("c_id"), "inner")
    return with_country.join(_regions(g), with_country.region_id == F.col("r_id"), "left")


def _own(df: DataFrame) -> list[Column]:
    return [F.col("id"), F.col("name"), *[F.col(c) for c in _COORDS]]


def layer_rows(g: Gazetteer, layer: str, loc_anc: DataFrame | None = None) -> DataFrame:
    """Rows of one layer joined to their ancestors, in the intermediate shape."""
    if layer == "country":
        c = g.countries
        return c.select(
            *_own(c),
            F.coalesce(F.col("parent_id"), F.lit(0)).cast("bigint").alias("parent_id"),
            F.lit("country").alias("layer"),
            F.col("id").alias("p_country_id"),
            F.col("name").alias("p_country"),
            F.col("iso_country").alias("p_country_a"),
            F.lit("").alias("p_region"),
            F.lit("").alias("p_locality"),
        )
    if layer == "region":
        r = g.regions.select("id", "name", *_COORDS, "country_id")
        j = r.join(_countries(g), r.country_id == F.col("c_id"), "inner")
        return j.select(
            *_own(j),
            F.col("c_id").alias("parent_id"),
            F.lit("region").alias("layer"),
            F.col("c_id").alias("p_country_id"),
            F.col("c_name").alias("p_country"),
            F.col("c_iso").alias("p_country_a"),
            F.col("name").alias("p_region"),
            F.lit("").alias("p_locality"),
        )
    loc_anc = loc_anc if loc_anc is not None else localities_with_ancestors(g)
    if layer == "locality":
        return loc_anc.select(
            *_own(loc_anc),
            F.col("c_id").alias("parent_id"),
            F.lit("locality").alias("layer"),
            F.col("c_id").alias("p_country_id"),
            F.col("c_name").alias("p_country"),
            F.col("c_iso").alias("p_country_a"),
            F.col("r_name").alias("p_region"),
            F.col("name").alias("p_locality"),
        )
    raise ValueError(f"not a country, region or locality layer: {layer}")


def rows_below_localities(g: Gazetteer, layers: list[str], loc_anc: DataFrame) -> DataFrame:
    """Rows of neighbourhoods and boroughs, joined to their ancestors together."""
    below = None
    for layer in layers:
        part = g.layer(layer).select("id", "name", *_COORDS, "locality_id", F.lit(layer).alias("layer"))
        below = part if below is None else below.unionByName(part)
    anc = loc_anc.select(
        F.col("id").alias("l_id"),
        F.col("name").alias("l_name"),
        "c_id", "c_name", "c_iso", "r_name",
    )
    j = below.join(anc, below.locality_id == F.col("l_id"), "inner")
    return j.select(
        *_own(j),
        F.col("l_id").alias("parent_id"),
        "layer",
        F.col("c_id").alias("p_country_id"),
        F.col("c_name").alias("p_country"),
        F.col("c_iso").alias("p_country_a"),
        F.col("r_name").alias("p_region"),
        F.col("l_name").alias("p_locality"),
    )


def place_rows(g: Gazetteer, layers: Iterable[str] = DOCUMENT_LAYERS) -> DataFrame:
    """Union of the intermediate rows of several layers. Neighbourhoods and
    boroughs share one join with the localities."""
    layers = list(layers)
    below = [l for l in layers if l in ("neighbourhood", "borough")]
    loc_anc = localities_with_ancestors(g) if below or "locality" in layers else None
    parts = [layer_rows(g, l, loc_anc) for l in layers if l not in below]
    if below:
        parts.append(rows_below_localities(g, below, loc_anc))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _label(clean: bool) -> Column:
    make = clean_label if clean else export_label
    args = (F.col("name"), F.col("p_locality"), F.col("p_region"), F.col("p_country"))
    expr = None
    for layer in DOCUMENT_LAYERS:
        branch = make(layer, *args)
        cond = F.col("layer") == F.lit(layer)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr


def with_rank(rows: DataFrame, g: Gazetteer) -> DataFrame:
    """Attach population ranks: one row per matching rank row, null when none."""
    ranks = g.ranks().withColumnRenamed("id", "rank_id")
    return rows.join(ranks, rows.id == F.col("rank_id"), "left").drop("rank_id")


def documents(
    g: Gazetteer,
    layers: Iterable[str] = DOCUMENT_LAYERS,
    clean: bool = False,
    keep_country_id: bool = False,
) -> DataFrame:
    """Flat place documents of the given layers.

    clean=False gives the export form: labels with their historical quirks,
    point 0, 0 when no usable pair, rank 0 when none. clean=True gives the
    search form: tidy labels, null point and null rank when unknown.
    """
    ranked = with_rank(place_rows(g, layers), g)
    parsed = ranked.select("*", *point_parts())
    lat, lon = point_from_parts(clean)
    rank = F.col("population_rank") if clean else F.coalesce(F.col("population_rank"), F.lit(0))
    out = parsed.select(
        "id",
        "name",
        lat.alias("lat"),
        lon.alias("lon"),
        F.col("parent_id").cast("bigint").alias("parent_id"),
        "layer",
        _label(clean).alias("label"),
        F.col("p_country").alias("country"),
        F.col("p_country_a").alias("country_a"),
        F.col("p_region").alias("region"),
        F.col("p_locality").alias("locality"),
        F.when(F.col("layer").isin("neighbourhood", "borough"), F.col("name"))
        .otherwise(F.lit(""))
        .alias("neighbourhood_borough"),
        rank.cast("int").alias("population_rank"),
        *([F.col("p_country_id").alias("country_id")] if keep_country_id else []),
    )
    return out


def current_points(layer: DataFrame, *keep: str) -> DataFrame:
    """id, the columns to keep, lat and lon of the latest revision of every place
    of a layer that has a clean point on the globe."""
    rows = latest_revisions(layer.select("id", "lastmodified", "file_hash", *keep, *_COORDS), ("id",))
    lat, lon = point_from_parts(clean=True)
    points = rows.select("id", *keep, *point_parts()).select("id", *keep, lat.alias("lat"), lon.alias("lon"))
    return points.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def nest(docs: DataFrame) -> DataFrame:
    """Fold lat and lon into one lat_lon point placed after name."""
    return docs.withColumn(
        "lat_lon", F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon"))
    ).select(*NESTED_DOC_COLUMNS)
