"""Finding out what differs between two states of a table, key by key.

The rows of a key are compared as a whole by their number and the sum of their
hashes, so row order does not matter, repeated rows count, and a key with very many
rows is aggregated before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Iterable[str]) -> Column:
    """A hash of the given columns that also tells which of them are NULL."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def hash_sum(hashed: Column) -> Column:
    """The sum of row hashes, which cannot overflow."""
    return F.sum(hashed.cast("decimal(20,0)"))


def digests(rows: DataFrame, key: str, ignore: Iterable[str] = ()) -> DataFrame:
    """Per non-NULL key: ``rows`` and a ``digest`` of their contents, without the columns to ignore."""
    columns = [c for c in rows.columns if c not in set(ignore)]
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), hash_sum(row_hash(columns)).alias("digest"))


def compare(before: DataFrame, after: DataFrame, key: str, ignore: Iterable[str] = ()) -> DataFrame:
    """Per key found before or after: change, previous_rows and current_rows.

    change is 'added', 'removed', 'unchanged' when both hold the same rows equally
    often, or else 'changed'.
    """
    old = digests(before, key, ignore).select(key, F.col("rows").alias("previous_rows"), F.col("digest").alias("old"))
    new = digests(after, key, ignore).select(key, F.col("rows").alias("current_rows"), F.col("digest").alias("new"))
    same = (F.col("previous_rows") == F.col("current_rows")) & (F.col("old") == F.col("new"))
    change = (
        F.when(F.col("previous_rows").isNull(), "added").when(F.col("current_rows").isNull(), "removed")
        .when(same, "unchanged").otherwise("changed")
    )
    return old.join(new, key, "full").select(
        key, change.alias("change"), F.coalesce("previous_rows", F.lit(0)).alias("previous_rows"),
        F.coalesce("current_rows", F.lit(0)).alias("current_rows"))
