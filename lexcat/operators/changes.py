"""Compare two versions of a table, and assemble its rows with those of its child tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that differ between two versions of a table with the same columns, unique by `keys`.

    Returns the keys, `change` (added, removed or changed) and `changed_fields`, in
    table order and empty unless the row changed.  NULLs equal each other.  The
    versions meet as digests; whole rows are fetched only where those differ.
    """
    fields = [c for c in before.columns if c not in keys]
    digest = F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)
    key = F.struct(*keys)

    def digests(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key.alias("key"), digest.alias(name))

    differing = digests(before, "old").join(digests(after, "new"), "key", "full").filter(~F.col("old").eqNullSafe(F.col("new"))).select("key")

    def whole(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key.alias("key"), F.struct(*fields).alias(name)).join(differing, "key", "left_semi")

    met = whole(before, "old").join(whole(after, "new"), "key", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differs = [F.when(~F.col(f"old.`{f}`").eqNullSafe(F.col(f"new.`{f}`")), F.lit(f)) for f in fields]
    names = F.when(change == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return met.select("key.*", change.alias("change"), names.alias("changed_fields"))


def with_children(rows: DataFrame, children: DataFrame, keys: Sequence[str], name: str, fields: Sequence[str]) -> DataFrame:
    """`rows` with the list `name` of their `children(id, ...)` in id order; an empty list without any.

    The list holds structs of `fields`, or plain values of a single one.  The
    children meet in one list per parent first, so no row is multiplied.
    """
    value = F.struct(*fields) if len(fields) > 1 else F.col(fields[0])
    listed = children.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("id", value.alias("value")))).alias("_all"))
    plain = listed.select(*keys, F.transform("_all", lambda child: child["value"]).alias(name))
    none = F.array().cast(plain.schema[name].dataType)
    return rows.join(plain, list(keys), "left").withColumn(name, F.coalesce(name, none)).select(*rows.columns, name)
