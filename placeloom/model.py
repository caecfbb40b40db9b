"""Data model of a gazetteer: the raw layer layout, the place document layout
and the fixed vocabulary (layer names, table names) shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The six place layers, from the top of the hierarchy down, with the table
# that holds each one. Layer names are singular, table names plural.
LAYER_TABLES = {
    "continent": "continents",
    "country": "countries",
    "region": "regions",
    "locality": "localities",
    "neighbourhood": "neighbourhoods",
    "borough": "boroughs",
}

# Layers that become place documents, in the order a full run writes them.
DOCUMENT_LAYERS = ("country", "region", "locality", "neighbourhood", "borough")

RANK_TABLE = "population_ranks"
REQUEST_TABLE = "search_requests"
CENSUS_TABLE = "place_statistics"

# The 26 columns of a raw layer row, in stored order.
RAW_COLUMNS = (
    "id", "bbox", "cessation", "country_id", "deprecated", "file_hash", "fullname",
    "geom_hash", "geom_latitude", "geom_longitude", "inception", "iso", "iso_country",
    "lastmodified", "lbl_latitude", "lbl_longitude", "locality_id", "name", "parent_id",
    "path", "placetype", "region_id", "source", "superseded_by", "supersedes", "wof_country",
)

_BIGINT_RAW = {"id", "country_id", "lastmodified", "locality_id", "parent_id", "region_id"}

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in _BIGINT_RAW else T.StringType()) for c in RAW_COLUMNS]
)

RANK_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("population_rank", T.IntegerType())]
)

POINT_TYPE = T.StructType(
    [T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())]
)

# Columns of a flat place document, in output order.
DOC_COLUMNS = (
    "id", "name", "lat", "lon", "parent_id", "layer", "label", "country", "country_a",
    "region", "locality", "neighbourhood_borough", "population_rank",
)

DOC_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_a", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("locality", T.StringType()),
    T.StructField("neighbourhood_borough", T.StringType()),
    T.StructField("population_rank", T.IntegerType()),
])

# Nested document for a search index: lat and lon folded into one point after name.
NESTED_DOC_COLUMNS = (
    "id", "name", "lat_lon", "parent_id", "layer", "label", "country", "country_a",
    "region", "locality", "neighbourhood_borough", "population_rank",
)

# Wide hierarchy document: four levels, each with id, name and point.
HIERARCHY_PREFIXES = ("con", "cou", "reg", "loc")
HIERARCHY_COLUMNS = tuple(
    f"{p}_{f}" for p in HIERARCHY_PREFIXES for f in ("id", "name", "lat_lon")
)
