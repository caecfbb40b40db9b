"""Data-quality reports on the raw gazetteer: repeated ids and rank rows,
dangling or inconsistent keys, label collisions, revisions, successors,
and row validation ahead of document building."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeloom.functions.coords import GEOMETRY_PAIR, LABEL_PAIR, pair_parses, pair_present
from placeloom.model import RAW_COLUMNS
from placeloom.operators.audit import all_layer_rows
from placeloom.sources.tables import Gazetteer


def duplicate_ids(g: Gazetteer) -> DataFrame:
    """Ids held by two or more raw rows across the six layers.

    Ids are counted first. Only rows of repeated ids are then compared, by a
    digest of all their columns: collapsed to distinct rows with a multiplicity,
    so that exact copies are counted without comparing rows pairwise.
    """
    values = (F.coalesce(F.concat(F.length(F.col(c).cast("string")), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in RAW_COLUMNS)
    rows = all_layer_rows(g).where(F.col("id").isNotNull()).select(
        "id", "placetype", "lastmodified", F.unhex(F.sha2(F.concat(*values), 256)).alias("digest"))
    repeated = all_layer_rows(g, ["id"]).where(F.col("id").isNotNull()).groupBy(F.col("id").alias("r_id")).agg(
        F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(repeated, rows.id == F.col("r_id"), "left_semi")
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("placetype").alias("layer_count"),
            F.countDistinct("lastmodified").alias("revision_count"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            "id",
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("layer_count").cast("bigint").alias("layer_count"),
            F.col("revision_count").cast("bigint").alias("revision_count"),
            (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
        )
    )


def duplicate_rank_ids(g: Gazetteer) -> DataFrame:
    """Ids with more than one rank row, and whether any layer holds the id."""
    dup = (
        g.ranks()
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("population_rank").alias("min_rank"),
            F.max("population_rank").alias("max_rank"),
        )
        .where(F.col("row_count") >= 2)
    )
    ids = all_layer_rows(g, ["id"]).where(F.col("id").isNotNull()).select(
        F.col("id").alias("p_id")
    ).distinct()
    return dup.join(ids, dup.id == F.col("p_id"), "left").select(
        "id",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("min_rank").cast("int").alias("min_rank"),
        F.col("max_rank").cast("int").alias("max_rank"),
        F.col("p_id").isNotNull().alias("in_places"),
    )


def dangling_region_refs(g: Gazetteer) -> DataFrame:
    """Localities whose region key names no region."""
    loc = g.localities.select("id", "region_id").where(F.col("region_id").isNotNull())
    reg = g.regions.select(F.col("id").alias("r_id")).where(F.col("r_id").isNotNull())
    return (
        loc.join(reg, loc.region_id == F.col("r_id"), "left_anti")
        .distinct()
        .select("id", "region_id", F.col("region_id").isin(0, -1).alias("placeholder"))
    )


def region_country_mismatch(g: Gazetteer) -> DataFrame:
    """Localities whose region belongs to another country."""
    loc = g.localities.select("id", "country_id", "region_id")
    reg = g.regions.select(F.col("id").alias("r_id"), F.col("country_id").alias("region_country_id"))
    j = loc.join(reg, loc.region_id == F.col("r_id"), "inner")
    return (
        j.where(
            F.col("country_id").isNotNull()
            & F.col("region_country_id").isNotNull()
            & (F.col("country_id") != F.col("region_country_id"))
        )
        .select("id", "country_id", "region_id", "region_country_id")
        .distinct()
    )


def inherited_key_conflicts(g: Gazetteer) -> DataFrame:
    """Neighbourhoods and boroughs whose own country or region key disagrees
    with their locality's (null equals null)."""
    loc = g.localities.select(
        F.col("id").alias("l_id"),
        F.col("country_id").alias("locality_country_id"),
        F.col("region_id").alias("locality_region_id"),
    )
    out = None
    for layer in ("neighbourhood", "borough"):
        raw = g.layer(layer).select(
            F.lit(layer).alias("layer"),
            "id",
            "locality_id",
            F.col("country_id").alias("own_country_id"),
            F.col("region_id").alias("own_region_id"),
        )
        out = raw if out is None else out.unionByName(raw)
    j = out.join(loc, out.locality_id == F.col("l_id"), "inner")
    differs = ~F.col("own_country_id").eqNullSafe(F.col("locality_country_id")) | ~F.col(
        "own_region_id"
    ).eqNullSafe(F.col("locality_region_id"))
    return (
        j.where(differs)
        .select(
            "layer", "id", "locality_id", "own_country_id", "locality_country_id",
            "own_region_id", "locality_region_id",
        )
        .distinct()
    )


def label_collisions(clean_docs: DataFrame) -> DataFrame:
    """Clean labels shared by two or more distinct places of one layer."""
    return (
        clean_docs.where(F.col("label").isNotNull() & F.col("id").isNotNull())
        .select("layer", "label", "id")
        .distinct()
        .groupBy("layer", "label")
        .agg(
            F.count(F.lit(1)).alias("places"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where(F.col("places") >= 2)
        .select("layer", "label", F.col("places").cast("bigint").alias("places"), "min_id", "max_id")
    )


def revision_changes(g: Gazetteer) -> DataFrame:
    """For places with several revisions: what changed from oldest to latest.

    Oldest and latest rows are picked by max_by over an ordering struct (a
    partial aggregate, so a place with many revisions never gathers them in
    one buffer); ties go to the greatest file_hash in both cases.
    """
    cols = ["name", "lbl_latitude", "lbl_longitude", "geom_latitude", "geom_longitude",
            "country_id", "region_id", "locality_id"]
    rows = None
    for layer in ("locality", "neighbourhood", "region"):
        part = g.layer(layer).select("placetype", "id", "lastmodified", "file_hash", *cols)
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.where(F.col("id").isNotNull() & F.col("lastmodified").isNotNull())
    val = F.struct(F.col("lastmodified").alias("lm"), *[F.col(c) for c in cols])
    agg = (
        rows.groupBy("placetype", "id")
        .agg(
            F.max_by(val, F.struct(-F.col("lastmodified"), F.col("file_hash"))).alias("first"),
            F.max_by(val, F.struct(F.col("lastmodified"), F.col("file_hash"))).alias("last"),
        )
        .where(F.col("first.lm") < F.col("last.lm"))
    )

    def changed(*names):
        cond = F.lit(False)
        for n in names:
            cond = cond | ~F.col(f"first.{n}").eqNullSafe(F.col(f"last.{n}"))
        return cond

    return agg.select(
        "placetype",
        "id",
        F.col("first.lm").alias("first_modified"),
        F.col("last.lm").alias("last_modified"),
        changed("name").alias("name_changed"),
        changed("lbl_latitude", "lbl_longitude", "geom_latitude", "geom_longitude").alias("point_changed"),
        changed("country_id", "region_id", "locality_id").alias("key_changed"),
    )


def superseded_places(g: Gazetteer) -> DataFrame:
    """Deprecated or superseded places with each successor and whether the
    successor exists in the same layer table."""
    rows = all_layer_rows(g, ["id", "placetype", "deprecated", "superseded_by"], with_table=True)
    flagged = rows.where(
        (F.col("deprecated").isNotNull() & (F.trim("deprecated") != ""))
        | (F.col("superseded_by").isNotNull() & (F.trim("superseded_by") != ""))
    )
    items = F.filter(
        F.transform(F.split(F.coalesce(F.col("superseded_by"), F.lit("")), ","), lambda s: F.trim(s)),
        lambda s: s.rlike(r"^[+-]?[0-9]+$"),
    )
    ids = F.transform(items, lambda s: s.try_cast("bigint"))
    succ = flagged.select(
        "table_layer", "placetype", "id", "deprecated",
        F.explode_outer(F.filter(ids, lambda x: x.isNotNull())).alias("successor_id"),
    ).distinct()
    known = all_layer_rows(g, ["id"], with_table=True).where(F.col("id").isNotNull()).select(
        F.col("table_layer").alias("k_layer"), F.col("id").alias("k_id")
    ).distinct()
    j = succ.join(
        known,
        (succ.table_layer == F.col("k_layer")) & (succ.successor_id == F.col("k_id")),
        "left",
    )
    return j.select(
        "placetype",
        "id",
        "deprecated",
        "successor_id",
        F.when(F.col("successor_id").isNotNull(), F.col("k_id").isNotNull()).alias("successor_exists"),
    ).distinct()


def validation_reasons(g: Gazetteer) -> DataFrame:
    """Every raw row of the six layers with the array of reasons it fails."""
    rows = all_layer_rows(g, with_table=True)
    parent_key = (
        F.when(F.col("table_layer").isin("region", "locality"), F.col("country_id").isNull())
        .when(F.col("table_layer").isin("neighbourhood", "borough"), F.col("locality_id").isNull())
        .otherwise(F.lit(False))
    )
    bad_coords = (
        F.when(pair_present(LABEL_PAIR), ~pair_parses(LABEL_PAIR))
        .when(pair_present(GEOMETRY_PAIR), ~pair_parses(GEOMETRY_PAIR))
        .otherwise(F.lit(False))
    )
    checks = [
        ("null_id", F.col("id").isNull()),
        ("blank_name", F.col("name").isNull() | (F.trim("name") == "")),
        ("bad_coordinates", bad_coords),
        ("no_coordinates", ~pair_present(LABEL_PAIR) & ~pair_present(GEOMETRY_PAIR)),
        ("missing_parent_key", parent_key),
        ("wrong_placetype", ~F.col("placetype").eqNullSafe(F.col("table_layer"))),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull()
    )
    return rows.withColumn("reasons", reasons)


def validation_failures(checked: DataFrame) -> DataFrame:
    """One row per distinct (layer, id, reason) of failing rows."""
    return (
        checked.where(F.size("reasons") > 0)
        .select(F.col("table_layer").alias("layer"), "id", F.explode("reasons").alias("reason"))
        .distinct()
    )


def write_validated(g: Gazetteer, folder: str) -> None:
    """Write all raw rows with the reasons they fail, once, as Parquet in the
    partitions valid=true (no reason) and valid=false (quarantine), each split
    by layer."""
    checked = validation_reasons(g).withColumn("valid", F.size("reasons") == 0)
    checked.write.mode("overwrite").partitionBy("valid", "table_layer").parquet(folder)
