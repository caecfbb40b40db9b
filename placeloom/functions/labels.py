"""Display labels of place documents.

Two forms. The export form keeps the historical quirks of the index: a null
part prints as the text null, region and locality labels end in a space, and
borough and neighbourhood labels have no comma after the name. The clean form
drops null parts with their separator and has no trailing space; it is what
the search index tokenizes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def export_label(layer: str, name: Column, locality: Column, region: Column, country: Column) -> Column:
    if layer == "country":
        return name
    if layer == "region":
        return F.format_string("%s, %s ", name, country)
    if layer == "locality":
        return F.format_string("%s, %s, %s ", name, region, country)
    return F.format_string("%s %s, %s, %s", name, locality, region, country)


def clean_label(layer: str, name: Column, locality: Column, region: Column, country: Column) -> Column:
    if layer == "country":
        return name
    if layer == "region":
        parts = [name, country]
    elif layer == "locality":
        parts = [name, region, country]
    else:
        parts = [F.nullif(F.concat_ws(" ", name, locality), F.lit("")), region, country]
    return F.nullif(F.concat_ws(", ", *parts), F.lit(""))
