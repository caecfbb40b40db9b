"""Loss audits: which raw rows the document joins drop, why, and how the
source row counts compare with the documents produced.

All audits are anti/semi joins or grouped counts. The country table is
small and fixed, so its key set is broadcast once Spark sees its size; the
locality key set grows with the data and is joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.coords import (
    GEOMETRY_PAIR,
    LABEL_PAIR,
    pair_parses,
    pair_present,
    parse_number,
)
from placeloom.model import DOCUMENT_LAYERS, LAYER_TABLES, RAW_COLUMNS
from placeloom.operators import places
from placeloom.sources.tables import Gazetteer


def _country_ids(g: Gazetteer) -> DataFrame:
    return g.countries.select(F.col("id").alias("c_id")).where(F.col("c_id").isNotNull())


def kept_locality_ids(g: Gazetteer) -> DataFrame:
    """Ids of localities that have at least one row with a known country."""
    loc = g.localities.select("id", "country_id")
    return (
        loc.join(_country_ids(g), loc.country_id == F.col("c_id"), "left_semi")
        .select(F.col("id").alias("kept_id"))
        .where(F.col("kept_id").isNotNull())
    )


def dropped_rows(g: Gazetteer, layer: str) -> DataFrame:
    """Raw rows (all 26 columns, repeats kept) whose id yields no document.

    A null id never matches, so it is always listed; if any row of an id is
    kept, no row of that id is listed. Only rows whose own key fails, or whose
    id is null, can be listed; these few are compared with the kept ids.
    """
    if layer in ("region", "locality"):
        key, known = "country_id", _country_ids(g).select(F.col("c_id").alias("known"))
    elif layer in ("neighbourhood", "borough"):
        key, known = "locality_id", kept_locality_ids(g).select(F.col("kept_id").alias("known")).distinct()
    else:
        raise ValueError(f"no join drops rows of layer {layer}")
    raw = g.layer(layer).select(*RAW_COLUMNS)
    failing = raw.join(known, raw[key] == F.col("known"), "left_anti").unionByName(
        raw.where(F.col("id").isNull()).join(known, raw[key] == F.col("known"), "left_semi"))
    kept = g.layer(layer).select(F.col("id").alias("k_id"), F.col(key).alias("k_key"))
    kept = kept.join(known, F.col("k_key") == F.col("known"), "left_semi")
    return failing.join(kept, failing.id == F.col("k_id"), "left_anti")


def dropped_preview(g: Gazetteer, layer: str = "locality", limit: int = 1000) -> DataFrame:
    """The first `limit` dropped rows by id then name (nulls first): a top-k,
    planned as a per-partition top-k and one small merge."""
    return (
        dropped_rows(g, layer)
        .select("id", "name", "country_id", "region_id")
        .orderBy(F.col("id").asc_nulls_first(), F.col("name").asc_nulls_first())
        .limit(limit)
    )


def _layer_list(spark) -> DataFrame:
    return spark.createDataFrame([(l,) for l in DOCUMENT_LAYERS], "layer string")


def coverage_report(g: Gazetteer) -> DataFrame:
    """Source rows against documents for each of the five document layers."""
    source = None
    for layer in DOCUMENT_LAYERS:
        part = g.layer(layer).select(F.lit(layer).alias("layer"))
        source = part if source is None else source.unionByName(part)
    src = source.groupBy("layer").agg(F.count(F.lit(1)).alias("source_count"))
    idx = places.documents(g).groupBy("layer").agg(F.count(F.lit(1)).alias("indexed_count"))
    spark = g.countries.sparkSession
    return (
        _layer_list(spark)
        .join(src, "layer", "left")
        .join(idx, "layer", "left")
        .select(
            "layer",
            F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_count"),
            F.coalesce("indexed_count", F.lit(0)).cast("bigint").alias("indexed_count"),
        )
    )


def coverage_by_country(g: Gazetteer) -> DataFrame:
    """Per country and lower layer: raw rows whose own country key names the
    country, and documents whose country it is."""
    source = None
    for layer in ("region", "locality", "neighbourhood", "borough"):
        part = g.layer(layer).select(F.lit(layer).alias("layer"), "country_id")
        source = part if source is None else source.unionByName(part)
    src = (
        source.join(_country_ids(g), source.country_id == F.col("c_id"), "left_semi")
        .groupBy("country_id", "layer")
        .agg(F.count(F.lit(1)).alias("source_count"))
    )
    docs = places.documents(g, ["region", "locality", "neighbourhood", "borough"], keep_country_id=True)
    idx = docs.groupBy("country_id", "layer").agg(F.count(F.lit(1)).alias("indexed_count"))
    return src.join(idx, ["country_id", "layer"], "full").select(
        F.col("country_id").cast("bigint").alias("country_id"),
        "layer",
        F.coalesce("source_count", F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce("indexed_count", F.lit(0)).cast("bigint").alias("indexed_count"),
    )


def _locality_status(g: Gazetteer) -> DataFrame:
    """One row per locality id: whether any of its rows has a known country."""
    loc = g.localities.select("id", "country_id")
    j = loc.join(_country_ids(g), loc.country_id == F.col("c_id"), "left")
    return j.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("s_id")).agg(
        F.max(F.col("c_id").isNotNull()).alias("has_country")
    )


def drop_reasons(g: Gazetteer) -> DataFrame:
    """Dropped raw rows per layer, split by the first reason that applies."""
    out = None
    for layer in ("region", "locality"):
        raw = g.layer(layer).select("country_id")
        j = raw.join(_country_ids(g), raw.country_id == F.col("c_id"), "left")
        part = j.where(F.col("c_id").isNull()).select(
            F.lit(layer).alias("layer"),
            F.when(F.col("country_id").isNull(), "null_country")
            .when(F.col("country_id").isin(0, -1), "placeholder_country")
            .otherwise("unknown_country")
            .alias("reason"),
        )
        out = part if out is None else out.unionByName(part)
    status = _locality_status(g)
    for layer in ("neighbourhood", "borough"):
        raw = g.layer(layer).select("locality_id")
        j = raw.join(status, raw.locality_id == F.col("s_id"), "left")
        part = j.where(~F.coalesce(F.col("has_country"), F.lit(False))).select(
            F.lit(layer).alias("layer"),
            F.when(F.col("locality_id").isNull(), "null_locality")
            .when(F.col("locality_id").isin(0, -1), "placeholder_locality")
            .when(F.col("s_id").isNull(), "unknown_locality")
            .otherwise("locality_without_country")
            .alias("reason"),
        )
        out = out.unionByName(part)
    return out.groupBy("layer", "reason").agg(F.count(F.lit(1)).alias("rows"))


def _document_layer_rows(g: Gazetteer, cols: list[str]) -> DataFrame:
    out = None
    for layer in DOCUMENT_LAYERS:
        part = g.layer(layer).select(F.lit(layer).alias("layer"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


_COORD_COLS = ["lbl_latitude", "lbl_longitude", "geom_latitude", "geom_longitude"]


def invalid_coordinates(g: Gazetteer) -> DataFrame:
    """Rows whose chosen coordinate pair is present but does not parse."""
    raw = _document_layer_rows(g, ["id", *_COORD_COLS])
    chosen = F.when(pair_present(LABEL_PAIR), F.lit("label")).when(
        pair_present(GEOMETRY_PAIR), F.lit("geometry")
    )
    bad = (
        F.when(chosen == "label", ~pair_parses(LABEL_PAIR))
        .when(chosen == "geometry", ~pair_parses(GEOMETRY_PAIR))
        .otherwise(F.lit(False))
    )
    return (
        raw.where(bad)
        .select("layer", "id", *_COORD_COLS, chosen.alias("chosen"))
        .distinct()
    )


def origin_points(g: Gazetteer) -> DataFrame:
    """Why a place sits at 0, 0: no pair, an unparseable pair, or a recorded zero."""
    raw = _document_layer_rows(g, ["id", *_COORD_COLS])
    lbl_zero = (parse_number(LABEL_PAIR[0]) == 0) & (parse_number(LABEL_PAIR[1]) == 0)
    geo_zero = (parse_number(GEOMETRY_PAIR[0]) == 0) & (parse_number(GEOMETRY_PAIR[1]) == 0)
    reason = (
        F.when(pair_present(LABEL_PAIR),
               F.when(~pair_parses(LABEL_PAIR), "unparseable").when(lbl_zero, "zero_label"))
        .when(pair_present(GEOMETRY_PAIR),
              F.when(~pair_parses(GEOMETRY_PAIR), "unparseable").when(geo_zero, "zero_geometry"))
        .otherwise("missing")
    )
    return (
        raw.select("layer", "id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def unranked_places(g: Gazetteer) -> DataFrame:
    """Places of the document layers with no usable rank (so rank 0)."""
    raw = _document_layer_rows(g, ["id"]).where(F.col("id").isNotNull()).distinct()
    status = g.ranks().groupBy(F.col("id").alias("r_id")).agg(
        F.max(F.col("population_rank").isNotNull()).alias("has_value")
    )
    j = raw.join(status, raw.id == F.col("r_id"), "left")
    return j.where(~F.coalesce(F.col("has_value"), F.lit(False))).select(
        "layer", "id", F.col("r_id").isNotNull().alias("has_null_rank")
    )


def all_layer_rows(g: Gazetteer, cols: list[str] | None = None, with_table: bool = False) -> DataFrame:
    """Rows of all six raw layers (optionally tagged with their table's layer)."""
    cols = cols or list(RAW_COLUMNS)
    out = None
    for layer in LAYER_TABLES:
        part = g.layer(layer).select(*cols)
        if with_table:
            part = part.withColumn("table_layer", F.lit(layer))
        out = part if out is None else out.unionByName(part)
    return out
