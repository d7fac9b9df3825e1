"""Aggregate child rows into array columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    flatten,
    sort_array,
    struct,
    transform,
)


def coalesce_to_empty_array(column: str) -> Column:
    """Replace null arrays, such as those from an outer join, with empty arrays."""
    return coalesce(column, array())


def repeat_codes(code_counts: Column, multiplier: Column | int = 1) -> Column:
    """Expand an array of ``(code, copies)``, repeating each code ``copies * multiplier`` times."""
    return flatten(
        transform(
            code_counts,
            lambda e: array_repeat(e["code"], (e["copies"] * multiplier).cast("int")),
        )
    )


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    link: dict[str, str],
    name: str,
    fields: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add a sorted array of child structs to each parent, empty if it has no children.

    ``link`` maps each parent key column to the child's foreign key column. Orphan rows are dropped
    before aggregation to avoid skew, since they often share a null or zero key.
    """
    join_keys = list(link)
    keyed_children = children.select(
        *(
            col(foreign_key).alias(parent_key)
            for parent_key, foreign_key in link.items()
        ),
        struct(*order).alias("_order"),
        struct(*fields).alias("_child"),
    )
    nested = (
        keyed_children.join(parents.select(*join_keys), join_keys, "left_semi")
        .groupBy(*join_keys)
        .agg(sort_array(collect_list(struct("_order", "_child")))["_child"].alias(name))
    )
    return parents.join(nested, join_keys, "left").withColumn(
        name, coalesce_to_empty_array(name)
    )
