"""Loading the gazetteer tables (six place layers, ranks, search requests).

Tables are read lazily; nothing is cached, so every job gets column pruning
and filter pushdown down to the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeloom.model import LAYER_TABLES, RANK_TABLE, RAW_COLUMNS, RAW_SCHEMA
from placeloom.sources.csv import read_csv_text


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Location of one table inside a folder of tables."""
    suffix = "csv" if fmt == "csv" else fmt
    return f"{folder.rstrip('/')}/{table}.{suffix}"


def read_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of a folder of tables, as Parquet or as CSV with a header."""
    path = table_path(folder, table, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Text columns stay text (coordinates must reach the point rule
        # verbatim); keys are cast by name afterwards.
        return read_csv_text(spark, path)
    return spark.read.format(fmt).load(path)


def conform_raw(df: DataFrame) -> DataFrame:
    """Bring a raw layer to the 26-column layout with bigint keys and text
    coordinates (the point rule needs the raw text: a blank and a junk value
    behave differently). Columns already of the right type are kept as they
    are; others are cast by name, so a CSV read as text binds correctly."""
    types = dict(df.dtypes)
    cols = []
    as_is = True
    for field in RAW_SCHEMA.fields:
        name, want = field.name, field.dataType.simpleString()
        if types.get(name) == want:
            cols.append(name)
        else:
            as_is = False
            if name in types:
                cols.append(F.col(name).try_cast(field.dataType).alias(name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(name))
    if as_is and list(df.columns) == list(RAW_COLUMNS):
        return df
    return df.select(*cols)


class Gazetteer:
    """The seven input tables of the place jobs, raw and unprojected.

    Tables are opened on first use, so a job reads only the tables it needs.
    Any table may also be given directly (for example a stream of localities).
    """

    _TABLES = (*LAYER_TABLES.values(), RANK_TABLE)

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None,
                 fmt: str = "parquet", **tables: DataFrame):
        unknown = set(tables) - set(self._TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._spark, self._folder, self._fmt = spark, folder, fmt
        self._tables = dict(tables)

    def _get(self, table: str) -> DataFrame:
        if table not in self._tables:
            if self._folder is None:
                raise ValueError(f"table {table} was not given")
            df = read_table(self._spark, self._folder, table, self._fmt)
            self._tables[table] = df if table == RANK_TABLE else conform_raw(df)
        return self._tables[table]

    def replace(self, **tables: DataFrame) -> "Gazetteer":
        """A copy with some tables swapped for the given DataFrames."""
        out = Gazetteer(self._spark, self._folder, self._fmt, **self._tables)
        out._tables.update(tables)
        return out

    continents = property(lambda self: self._get("continents"))
    countries = property(lambda self: self._get("countries"))
    regions = property(lambda self: self._get("regions"))
    localities = property(lambda self: self._get("localities"))
    neighbourhoods = property(lambda self: self._get("neighbourhoods"))
    boroughs = property(lambda self: self._get("boroughs"))
    population_ranks = property(lambda self: self._get(RANK_TABLE))

    def layer(self, layer: str) -> DataFrame:
        return self._get(LAYER_TABLES[layer])

    def ranks(self) -> DataFrame:
        r = self.population_ranks
        if dict(r.dtypes) == {"id": "bigint", "population_rank": "int"}:
            return r.select("id", "population_rank")
        return r.select(
            F.col("id").try_cast("bigint").alias("id"),
            F.col("population_rank").try_cast("int").alias("population_rank"),
        )

    def register_views(self) -> None:
        """Expose the seven tables to SQL under their table names."""
        for layer, table in LAYER_TABLES.items():
            self.layer(layer).createOrReplaceTempView(table)
        self.ranks().createOrReplaceTempView(RANK_TABLE)


def read_gazetteer(spark: SparkSession, folder: str, fmt: str = "parquet") -> Gazetteer:
    """The six layers and the rank table of one folder, opened on first use."""
    return Gazetteer(spark, folder, fmt)


def read_earlier(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table that earlier runs may have written, empty if they have
    not. Any other fault is raised: an unreadable table is not an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
