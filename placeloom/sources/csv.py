"""CSV reading and writing with the conventions of gazetteer exports:
a header line, every field quoted, and lines starting with # skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_DEFAULTS = {"header": "true", "comment": "#"}


def read_csv_inferred(
    spark: SparkSession, path: str, header: bool = True, options: dict | None = None
) -> DataFrame:
    """Read CSV inferring column types (one extra pass over the file).

    Caller options are applied on top of the defaults, so a custom separator
    or header=False is honoured.
    """
    opts = dict(CSV_DEFAULTS, header=str(header).lower(), inferSchema="true")
    opts.update({k: str(v) for k, v in (options or {}).items()})
    return spark.read.options(**opts).csv(path)


def read_csv_text(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """Read CSV with a header, every column as text; columns bind by header name."""
    opts = dict(CSV_DEFAULTS)
    opts.update({k: str(v) for k, v in (options or {}).items()})
    return spark.read.options(**opts).csv(path)


def read_csv_schema(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = True,
    options: dict | None = None,
) -> DataFrame:
    """Read CSV with a declared schema; no inference pass.

    The schema binds by position, so it must list every column of the file.
    """
    opts = dict(CSV_DEFAULTS, header=str(header).lower())
    opts.update({k: str(v) for k, v in (options or {}).items()})
    return spark.read.schema(schema).options(**opts).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "append", single_file: bool = False) -> None:
    """Write CSV with a header and every field quoted.

    Appending is the default, so writing the same rows twice doubles them.
    single_file gathers the output into one part file; leave it off for large
    outputs, where it would funnel every row through one task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(
        header="true",
        quoteAll="true",
        # Keep text verbatim: labels end in a space and names may be padded.
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    ).csv(path)
