"""Ready-to-run jobs over a folder of gazetteer tables.

Each function takes a SparkSession and the folder holding the tables (one
Parquet file or folder per table) and returns the job's result as a lazy
DataFrame. They are thin: the work lives in placeloom.operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.model import CENSUS_TABLE, REQUEST_TABLE
from placeloom.operators import (
    audit, autocomplete, census, geo_checks, hierarchy, index_updates, map_order, places, quality, rank_model, search, settlements, sketches, tiles,
)
from placeloom.plans import jobs
from placeloom.session import work_dir
from placeloom.sources.tables import read_gazetteer, read_table


def _docs(spark: SparkSession, folder: str, layer: str) -> DataFrame:
    return places.documents(read_gazetteer(spark, folder), [layer])


def country_places(spark: SparkSession, folder: str) -> DataFrame:
    """One flat document per country row and matching rank row."""
    return _docs(spark, folder, "country")


def region_places(spark: SparkSession, folder: str) -> DataFrame:
    """One flat document per region that has a country, per rank row."""
    return _docs(spark, folder, "region")


def locality_places(spark: SparkSession, folder: str) -> DataFrame:
    """One flat document per locality that has a country (region optional)."""
    return _docs(spark, folder, "locality")


def neighbourhood_places(spark: SparkSession, folder: str) -> DataFrame:
    """One flat document per neighbourhood whose locality has a country."""
    return _docs(spark, folder, "neighbourhood")


def borough_places(spark: SparkSession, folder: str) -> DataFrame:
    """One flat document per borough whose locality has a country."""
    return _docs(spark, folder, "borough")


def all_places(spark: SparkSession, folder: str) -> DataFrame:
    """Export documents of all five layers in one collection."""
    return places.documents(read_gazetteer(spark, folder))


def clean_place_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Search form of the documents: tidy labels, usable points, null unknown ranks."""
    return places.documents(read_gazetteer(spark, folder), clean=True)


# Loss audits ---------------------------------------------------------------

def dropped_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw region rows (all columns) lost because their country is missing."""
    return audit.dropped_rows(read_gazetteer(spark, folder), "region")


def dropped_localities(spark: SparkSession, folder: str) -> DataFrame:
    """Raw locality rows (all columns) lost because their country is missing."""
    return audit.dropped_rows(read_gazetteer(spark, folder), "locality")


def dropped_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Raw neighbourhood rows lost through a missing locality or country."""
    return audit.dropped_rows(read_gazetteer(spark, folder), "neighbourhood")


def dropped_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw borough rows lost through a missing locality or country."""
    return audit.dropped_rows(read_gazetteer(spark, folder), "borough")


def dropped_preview(spark: SparkSession, folder: str) -> DataFrame:
    """At most 1,000 dropped locality rows, smallest ids first."""
    return audit.dropped_preview(read_gazetteer(spark, folder))


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows against documents for each document layer."""
    return audit.coverage_report(read_gazetteer(spark, folder))


def coverage_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows and documents per country and lower layer."""
    return audit.coverage_by_country(read_gazetteer(spark, folder))


def drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped rows per layer and reason."""
    return audit.drop_reasons(read_gazetteer(spark, folder))


def invalid_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose chosen coordinate pair is present but unparseable."""
    return audit.invalid_coordinates(read_gazetteer(spark, folder))


def origin_points(spark: SparkSession, folder: str) -> DataFrame:
    """Why places sit at 0, 0."""
    return audit.origin_points(read_gazetteer(spark, folder))


def unranked_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places with no usable population rank."""
    return audit.unranked_places(read_gazetteer(spark, folder))


# Data quality --------------------------------------------------------------

def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids held by more than one raw row across the six layers."""
    return quality.duplicate_ids(read_gazetteer(spark, folder))


def duplicate_rank_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with more than one rank row."""
    return quality.duplicate_rank_ids(read_gazetteer(spark, folder))


def dangling_region_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Localities whose region key matches no region."""
    return quality.dangling_region_refs(read_gazetteer(spark, folder))


def region_country_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Localities whose region belongs to another country."""
    return quality.region_country_mismatch(read_gazetteer(spark, folder))


def inherited_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood and borough keys that disagree with their locality's."""
    return quality.inherited_key_conflicts(read_gazetteer(spark, folder))


def label_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean labels shared by different places of a layer."""
    return quality.label_collisions(places.documents(read_gazetteer(spark, folder), clean=True))


def revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between the oldest and latest revision of a place."""
    return quality.revision_changes(read_gazetteer(spark, folder))


def superseded_places(spark: SparkSession, folder: str) -> DataFrame:
    """Deprecated or superseded places with their successors."""
    return quality.superseded_places(read_gazetteer(spark, folder))


# Search --------------------------------------------------------------------

def _index(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns of documents that a search reads more than once, stored."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "search-columns")
    docs.select(*columns).distinct().write.parquet(path)
    return spark.read.parquet(path)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return places.documents(read_gazetteer(spark, folder), clean=True)


def _labels(spark: SparkSession, folder: str) -> autocomplete.LabelIndex:
    """The autocomplete index of all clean documents, stored."""
    return autocomplete.write_index(_clean(spark, folder), work_dir(spark, "label-index"))


def label_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every clean label, with positions."""
    return search.label_tokens(_clean(spark, folder))


def autocomplete_index(spark: SparkSession, folder: str) -> DataFrame:
    """Autocomplete postings: (term, place id)."""
    return search.autocomplete_index(_clean(spark, folder))


def prefix_posting_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Places per autocomplete term."""
    return search.prefix_posting_sizes(_clean(spark, folder))


def prefix_topk_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best places of every autocomplete term."""
    return search.prefix_topk_suggestions(_clean(spark, folder))


def autocomplete_search(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best label matches for every search request."""
    return autocomplete.complete(read_table(spark, folder, REQUEST_TABLE), _labels(spark, folder))


def autocomplete_typo_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best label matches for every search request, with a typing mistake forgiven in each word."""
    return autocomplete.complete_with_typos(read_table(spark, folder, REQUEST_TABLE), _labels(spark, folder))


def autocomplete_within_box(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best label matches inside every request's map box."""
    return search.autocomplete_within_box(read_table(spark, folder, REQUEST_TABLE), _clean(spark, folder))


def exact_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Places whose name equals the request text exactly."""
    docs = places.documents(read_gazetteer(spark, folder))
    return search.exact_name_lookup(read_table(spark, folder, REQUEST_TABLE), docs)


def field_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked (3..8) localities of countries coded NA."""
    return search.field_filter(places.documents(read_gazetteer(spark, folder), ["locality"]))


def geo_bbox_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Documents inside every request's box."""
    docs = places.documents(read_gazetteer(spark, folder))
    return search.geo_bbox_filter(read_table(spark, folder, REQUEST_TABLE), docs)


def geo_distance_search(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest documents within every request's radius."""
    docs = _index(places.documents(read_gazetteer(spark, folder)), "id", "layer", "lat", "lon")
    return search.geo_distance_search(read_table(spark, folder, REQUEST_TABLE), docs)


def reverse_geocode(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest locality for every request with a point."""
    docs = _index(places.documents(read_gazetteer(spark, folder), ["locality"]), "id", "name", "lat", "lon")
    return search.reverse_geocode(read_table(spark, folder, REQUEST_TABLE), docs)


# Spatial checks ------------------------------------------------------------

def duplicate_place_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Same-named localities within 2 km of each other."""
    return geo_checks.duplicate_place_candidates(read_gazetteer(spark, folder))


def point_outside_country_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """Localities outside their country's bounding box."""
    return geo_checks.point_outside_country_bbox(read_gazetteer(spark, folder))


def parent_distance_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhoods more than 50 km from their locality."""
    return geo_checks.parent_distance_outliers(read_gazetteer(spark, folder))


def orphan_neighbourhood_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest locality within 25 km for neighbourhoods with a dangling key."""
    return geo_checks.orphan_neighbourhood_repair(read_gazetteer(spark, folder))


def place_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per layer and one-degree cell."""
    return geo_checks.place_density_grid(places.documents(read_gazetteer(spark, folder)))


def settlement_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Localities that lie close together, grouped across borders."""
    return settlements.settlement_clusters(places.current_points(read_gazetteer(spark, folder).localities))


def region_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """The corners of every region's outline, stored together with the localities outside theirs."""
    stored = work_dir(spark, "region-outlines")
    jobs.store_region_outlines(read_gazetteer(spark, folder), stored)
    return spark.read.parquet(f"{stored}/outlines").select("region_id", "position", "lon", "lat")


# Hierarchy -----------------------------------------------------------------

def locality_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """One wide document per locality with continent, country and region."""
    return hierarchy.locality_hierarchy(read_gazetteer(spark, folder))


def hierarchy_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Hierarchy rows of countries named like a country coded NA."""
    g = read_gazetteer(spark, folder)
    return hierarchy.hierarchy_filter(hierarchy.locality_hierarchy(g), g.countries)


def ancestor_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every ancestor of every place, with its distance in levels."""
    return hierarchy.ancestor_closure(read_gazetteer(spark, folder))


def descendant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct descendants and direct children of every place."""
    return hierarchy.descendant_counts(read_gazetteer(spark, folder))


# Validation, revisions and exports ------------------------------------------

def raw_layer_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw rows into validated and quarantined partitions; return the
    quarantined (layer, id, reason) rows read back."""
    out = work_dir(spark, "validation")
    quality.write_validated(read_gazetteer(spark, folder), out)
    return quality.validation_failures(spark.read.parquet(out).where("not valid"))


def key_rule_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that nearly determine others in each raw layer, stored together with the rows that break these rules."""
    stored = work_dir(spark, "key-rules")
    jobs.store_key_rules(read_gazetteer(spark, folder), stored)
    return spark.read.parquet(f"{stored}/rules").select("layer", "determinant", "dependent", "row_count", "breaks")


def place_revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all raw layer rows into a current-places table."""
    rows = audit.all_layer_rows(read_gazetteer(spark, folder))
    return jobs.merge_latest_revisions(spark, work_dir(spark, "current-places"), rows)


def places_partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as Parquet partitioned by layer, read back."""
    table = work_dir(spark, "places-by-layer")
    docs = places.documents(read_gazetteer(spark, folder))
    jobs.export_partitioned(docs, table)
    return jobs.read_partitioned(spark, table)


def places_curve_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean documents stored by their place on the map, read back with the number of their file."""
    stored = work_dir(spark, "places-on-the-map")
    map_order.write_in_map_order(_clean(spark, folder), stored)
    return spark.read.parquet(stored)


def search_document_export(spark: SparkSession, folder: str) -> DataFrame:
    """Nested documents of all layers appended to one index folder, read back."""
    index = work_dir(spark, "search-index")
    jobs.export_search_documents(places.documents(read_gazetteer(spark, folder)), index)
    return jobs.read_search_documents(spark, index)


# Estimates and models ------------------------------------------------------

def approx_distinct_names_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct locality names per country."""
    g = read_gazetteer(spark, folder)
    return sketches.approx_distinct_names_per_country(g.localities, g.countries)


def approx_top_query_words(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most typed query words."""
    return sketches.top_query_words(read_table(spark, folder, REQUEST_TABLE))


def rank_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted population rank for places without one."""
    return rank_model.impute_ranks(read_gazetteer(spark, folder), read_table(spark, folder, CENSUS_TABLE))


def layer_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Country documents appended as quoted CSV with a header, read back."""
    out = work_dir(spark, "country-csv")
    jobs.write_layer_csv(country_places(spark, folder), out, mode="append")
    return jobs.read_layer_csv(spark, out)


def search_document_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Nested documents written as gzipped JSON lines and as ORC, both read back."""
    docs = places.documents(read_gazetteer(spark, folder))
    read = []
    for fmt, compression in (("json", "gzip"), ("orc", "zlib")):
        target = work_dir(spark, f"search-{fmt}")
        jobs.export_search_documents(docs, target, fmt, options={"compression": compression})
        read.append(jobs.read_search_documents(spark, target, fmt).select(F.lit(fmt).alias("sink"), "*"))
    return read[0].unionByName(read[1])


# Index updates ---------------------------------------------------------------

#: The last revision that the previous index release knew.
LAST_RELEASE = 1_690_000_000


def incremental_place_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the last release, stored, then brought up to date."""
    g = read_gazetteer(spark, folder)
    stored = work_dir(spark, "released-index")
    places.documents(index_updates.current(g, LAST_RELEASE)).write.parquet(stored)
    return index_updates.updated_index(spark.read.parquet(stored), g, LAST_RELEASE)


def index_release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that the revisions since the last release add, remove or change."""
    return index_updates.release_diff(read_gazetteer(spark, folder), LAST_RELEASE)


def successor_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """The places that finally replace every superseded id."""
    return hierarchy.successor_redirects(read_gazetteer(spark, folder))


def any_field_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """In which fields of which documents the typed texts stand as whole values."""
    return search.any_field_lookup(read_table(spark, folder, REQUEST_TABLE), places.documents(read_gazetteer(spark, folder)))


def unanswered_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Typed texts that autocomplete leaves without an answer."""
    return search.unanswered_queries(read_table(spark, folder, REQUEST_TABLE), _labels(spark, folder))


def map_label_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten places to label on every map tile, stored by zoom level."""
    stored = work_dir(spark, "label-tiles")
    tiles.label_tiles(_clean(spark, folder)).write.partitionBy("zoom").parquet(stored)
    return spark.read.parquet(stored).select("zoom", "x", "y", "position", "id", "layer", "name", "population_rank")


# Census figures --------------------------------------------------------------

def population_unit_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Census counts recorded in thousands instead of people, corrected."""
    return census.population_unit_errors(read_table(spark, folder, CENSUS_TABLE), read_gazetteer(spark, folder).ranks())


def population_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Population of countries, regions and localities in 2010, 2015 and 2020, beside the sum of their parts."""
    return census.population_as_of(read_gazetteer(spark, folder), read_table(spark, folder, CENSUS_TABLE), (2010, 2015, 2020))
