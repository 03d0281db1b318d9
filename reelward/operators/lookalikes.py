"""Group rows that are identical for ranking purposes apart from their id.

Movies with identical features get the same score for any given user, and ties are broken by lowest
id. A ranking can therefore score each group once and fetch only the first few ids of its top
groups, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelward.operators.ranking import add_row_number

_PAGE_SIZE = 4_096


@dataclass(frozen=True)
class LookalikeIndex:
    """An index of rows ordered by group key, then by id.

    Attributes:
        members: Each row's id, group key and 1-based ``position`` in the overall order.
        groups: The group key, ``group_id`` (the group's lowest id), ``start`` (that member's
            position) and ``group_size``.
    """

    members: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, df: DataFrame, id_col: str, group_col: str) -> LookalikeIndex:
        """Build the index from rows with unique ids, grouped by the non-null ``group_col``."""
        members = add_row_number(
            df.select(id_col, group_col), [], [group_col, id_col], "position"
        )
        groups = members.groupBy(group_col).agg(
            F.expr(f"min({id_col}) AS group_id"),
            F.expr("min(position) AS start"),
            F.expr("count(*) AS group_size"),
        )
        return cls(members, groups)


def join_members_by_position(
    requests: DataFrame, members: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each request to ``take`` consecutive members, beginning at position ``start``.

    Ranges are exploded and equi-joined on ``position``, so no request scans the rest of a large
    group. Long ranges are first split into pages and repartitioned across tasks. If ``keys`` are
    given, positions are relative to each key.
    """
    pages = requests.filter("take > 0").selectExpr(
        "*", f"explode(sequence(start, start + take - 1, {_PAGE_SIZE}L)) AS _page"
    )
    position_expr = f"explode(sequence(_page, least(_page + {_PAGE_SIZE}, start + take) - 1)) AS position"
    return (
        pages.repartition(*pages.columns)
        .selectExpr("*", position_expr)
        .join(members, [*keys, "position"])
        .drop("start", "take", "_page", "position")
    )
