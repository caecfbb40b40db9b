"""Population rank imputation: learn rank from place features on ranked
places and predict it for places without one, instead of defaulting to 0.

Features come from the census figures, the documents and the hierarchy, all
computed with DataFrame joins and aggregates: people, households and built-up
area, layer, number of direct children (a populous place has many
neighbourhoods), length and word count of the name, and whether the place has a
usable label point. The model is a Spark ML random forest, trained distributed
on the ranked places. Its trees look at all three census figures, so that one
that is missing, zero or in the wrong unit doesn't decide alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeloom.functions.text import words
from placeloom.operators import places
from placeloom.sources.tables import Gazetteer

FIGURES = ("population", "households", "built_up_km2")
FEATURES = ("log_children", "name_length", "name_words", "has_point", *FIGURES)

#: Stands for an unknown figure: below the logarithm of any known one.
_UNKNOWN = -20.0


def latest_figures(census: DataFrame) -> DataFrame:
    """(place, and the logarithm of each figure): the latest count above zero of each place and figure."""
    def latest(figure: str) -> Column:
        known = F.when(F.col(figure) > 0, F.struct("counted_year", F.col(figure).cast("double").alias("value")))
        return F.log(F.max(known)["value"]).alias(figure)

    return census.groupBy(F.col("id").alias("place")).agg(*map(latest, FIGURES))


def place_features(g: Gazetteer, census: DataFrame) -> DataFrame:
    """One row per distinct (id, layer) document place with its features and
    its known rank (the highest rank row when there are several).

    census: id, counted_year and the figures, any of which may be null.
    """
    docs = places.documents(g, clean=True)
    kids = None
    for layer, key in (("region", "country_id"), ("locality", "country_id"),
                       ("neighbourhood", "locality_id"), ("borough", "locality_id")):
        part = g.layer(layer).select(F.col(key).alias("parent"))
        kids = part if kids is None else kids.unionByName(part)
    children = kids.where(F.col("parent").isNotNull()).groupBy("parent").agg(
        F.count(F.lit(1)).alias("children")
    )
    base = docs.groupBy("id", "layer").agg(
        F.max("population_rank").alias("rank"),
        F.max(F.length("name")).alias("name_length"),
        F.max(F.size(words(F.col("name")))).alias("name_words"),
        F.max(F.col("lat").isNotNull().cast("int")).alias("has_point"),
    )
    known = base.join(children, base.id == F.col("parent"), "left")
    return known.join(latest_figures(census), known.id == F.col("place"), "left").select(
        "id", "layer", "rank",
        F.log1p(F.coalesce(F.col("children"), F.lit(0))).alias("log_children"),
        F.coalesce(F.col("name_length"), F.lit(0)).cast("double").alias("name_length"),
        F.coalesce(F.col("name_words"), F.lit(0)).cast("double").alias("name_words"),
        F.col("has_point").cast("double").alias("has_point"),
        *[F.greatest(F.coalesce(F.col(f), F.lit(_UNKNOWN)), F.lit(_UNKNOWN)).alias(f) for f in FIGURES],
    )


def rank_pipeline(seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="layer", outputCol="layer_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["layer_ix"], outputCols=["layer_vec"]),
        VectorAssembler(inputCols=["layer_vec", *FEATURES], outputCol="features"),
        RandomForestRegressor(labelCol="rank", featuresCol="features", numTrees=30,
                              maxDepth=6, seed=seed),
    ])


def impute_ranks(g: Gazetteer, census: DataFrame, seed: int = 7) -> DataFrame:
    """Predicted rank for every document place without a known rank. A forest
    averages known ranks, so predictions stay within their range."""
    feats = place_features(g, census)
    model = rank_pipeline(seed).fit(feats.where(F.col("rank").isNotNull()))
    pred = model.transform(feats.where(F.col("rank").isNull()))
    return pred.select(
        "id", "layer",
        F.round("prediction").cast("int").alias("population_rank"),
    )
