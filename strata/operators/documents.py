"""Nesting, unnesting, first-row-per-key and relational division.

All operators aggregate in two phases (partial, then final), so a hot key is combined on the map side before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest(rows: DataFrame, key: str | Sequence[str], fields: Sequence[str], name: str) -> DataFrame:
    """Group ``rows`` by ``key`` into one array of ``struct(fields)`` per key.

    Repeats are kept and the array is sorted ascending by the fields in
    order, NULLs first, so the result does not depend on scan order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    element = F.struct(*[F.col(f) for f in fields])
    return rows.groupBy(*keys).agg(F.sort_array(F.collect_list(element)).alias(name))


def empty_array(element_ddl: str) -> Column:
    """A typed empty array, for documents without children."""
    return F.array().cast(f"array<{element_ddl}>")


def add_children(docs: DataFrame, key: str, children: DataFrame, child_key: str,
                 fields: Sequence[str], name: str) -> DataFrame:
    """Append new child rows onto the nested array ``name`` of existing documents.

    Children are gathered per key first (partial aggregation), then joined to
    the documents, so each document is rewritten once however many children
    arrive. The merged array stays sorted; a document that had no array and
    gets no child keeps NULL. Children whose key matches no document are
    dropped, as they create no document.
    """
    fresh = nest(children.where(F.col(child_key).isNotNull()), child_key, fields, "_new")
    joined = docs.join(fresh, docs[key] == fresh[child_key], "left")
    merged = F.when(F.col(name).isNull() & F.col("_new").isNull(), F.col(name)).otherwise(
        F.sort_array(F.concat(F.coalesce(F.col(name), F.slice(F.col("_new"), 1, 0)),
                              F.coalesce(F.col("_new"), F.slice(F.col(name), 1, 0)))))
    return joined.select(*[merged.alias(c) if c == name else docs[c] for c in docs.columns])


def unnest(docs: DataFrame, keep: Sequence[str], field: str) -> DataFrame:
    """One row per element of the array ``field``, its struct fields spread into columns.

    Documents whose array is empty or NULL give no row.
    """
    return docs.select(*[F.col(c) for c in keep], F.inline(field))


def lookup_nested(docs: DataFrame, key: str, value, field: str) -> DataFrame:
    """The elements of ``field`` in the documents whose ``key`` equals ``value``, as rows."""
    return docs.where(F.col(key) == F.lit(value)).select(F.inline(field))


def filter_elements(docs: DataFrame, field: str, keep) -> DataFrame:
    """Keep only the elements of the array ``field`` for which ``keep(element)`` holds.

    Order and repeats are kept; a document whose elements all fail keeps an
    empty array. ``keep`` maps an element ``Column`` to a boolean ``Column``.
    """
    return docs.withColumn(field, F.filter(F.col(field), lambda e: F.coalesce(keep(e), F.lit(False))))


def first_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row of every ``key`` under an ascending, NULLs-first order.

    ``order_by`` should cover every non-key column, so that only exact
    repeats can tie and the result is fully determined. Struct comparison in
    Spark is field by field with NULL lowest and strings in byte order.
    """
    columns = rows.columns
    rest = [c for c in columns if c != key and c not in order_by]
    best = F.min(F.struct(*[F.col(c) for c in list(order_by) + rest])).alias("_first")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"_first.{c}").alias(c) for c in columns if c != key]).select(*columns)


def divide(candidates: DataFrame, taught: DataFrame, required: DataFrame,
           who: str = "id", item: str = "code") -> DataFrame:
    """Relational division: candidates ``who`` related to every ``item`` of ``required``.

    ``taught`` holds ``(who, item)`` pairs, repeats allowed. With an empty
    ``required`` set every candidate qualifies (the subset test is vacuous).
    Written as a semi-join plus a per-candidate count compared with the size
    of the required set, a scalar subquery, so no candidate's list is ever
    gathered in one place.
    """
    need = required.select(item).distinct()
    n_need = need.agg(F.count(F.lit(1))).scalar()
    covered = (taught.select(who, item).join(need, item, "left_semi").distinct()
               .groupBy(who).agg(F.count(F.lit(1)).alias("_hits")))
    return (candidates.select(who).join(covered, who, "left")
            .where(F.coalesce(F.col("_hits"), F.lit(0)) == n_need)
            .select(who))


def divide_by_group(groups: DataFrame, candidates: DataFrame, taught: DataFrame,
                    required: DataFrame, group: str = "dept_id", who: str = "id",
                    item: str = "code") -> DataFrame:
    """Relational division for many divisors at once.

    ``required`` holds ``(group, item)``; the result holds ``(group, who)``
    for every group and candidate related to all of the group's items.
    Groups in ``groups`` without any item pair with every candidate; that
    product is part of the result.
    """
    need = required.select(group, item).distinct()
    sizes = need.groupBy(group).agg(F.count(F.lit(1)).alias("_need"))
    pairs = taught.select(who, item).distinct()
    hits = (pairs.join(need, item).groupBy(group, who).agg(F.count(F.lit(1)).alias("_hits"))
            .join(sizes, group).where(F.col("_hits") == F.col("_need")).select(group, who))
    empty = groups.select(group).join(sizes, group, "left_anti").distinct()
    return hits.unionByName(empty.crossJoin(candidates.select(who)))
