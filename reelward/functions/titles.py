"""Parse movie title and genre fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def premiere_year(title: Column) -> Column:
    """Extract the year from a ``(yyyy)`` suffix, ignoring trailing spaces, or null if absent."""
    return F.regexp_extract(title, r"\((\d{4})\) *\z", 1).try_cast("int")


def genre_list(genres: Column) -> Column:
    """Split pipe-delimited genres into distinct, non-empty names. Null gives an empty array."""
    return F.array_distinct(
        F.array_remove(F.split(F.coalesce(genres, F.lit("")), r"\|"), "")
    )
