"""Tables that are cheap to compare: rows lie by ranges of their key's hash, with a tree of digests beside them.

Every leaf of the tree covers one range and holds its number of rows and a digest that does not depend on their
order. Digests add up, so the digests of a folder, and of coarser leaves, are sums. Two copies are compared from
the top: folders whose digests agree are not looked at again, and rows are read only where leaves differ.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sinks.versioned import VersionedTable, row_digest

LEAF_ROWS = 10_000
FOLDER_BITS = 10  # at most 1,024 folders, whose names the comparison collects
PLACE = ("_folder", "_leaf")


def leaf(key: str, bits: int) -> Column:
    return F.call_function("shiftrightunsigned", F.xxhash64(F.col(key)), F.lit(64 - bits)) if bits else F.lit(0).cast("long")


class ComparedTable:
    """A table of unique keys that can be compared with another copy of it."""

    def __init__(self, spark: SparkSession, root: str, key: str, leaf_rows: int = LEAF_ROWS):
        self.spark, self.key, self.leaf_rows = spark, key, leaf_rows
        self.data = VersionedTable(spark, f"{root}/rows")
        self.tree = VersionedTable(spark, f"{root}/tree")

    def publish(self, rows: DataFrame) -> None:
        """Replace the table. The digests are taken from the rows as they were written."""
        most = rows.count()
        bits = min(30, max(0, math.ceil(math.log2(max(most, 1) / self.leaf_rows))))
        folder = leaf(self.key, min(bits, FOLDER_BITS))
        placed = rows.withColumns({"_folder": folder, "_leaf": leaf(self.key, bits)})
        version = self.data.publish(placed.repartitionByRange("_leaf").sortWithinPartitions("_leaf"), partition_by=["_folder"])
        digests = self.data.read().groupBy(*PLACE).agg(F.count("*").alias("rows"), F.sum(row_digest(rows.columns)).alias("digest"))
        self.tree.publish(digests.withColumns({"bits": F.lit(bits), "version": F.lit(version)}))

    def read(self) -> DataFrame:
        return self.data.read().drop(*PLACE)

    def leaves(self) -> tuple[DataFrame, int]:
        """The digests of the current version, and how many bits of the hash name a leaf."""
        found = self.tree.read()
        about = found.select("bits", "version").first()
        if about is not None and about["version"] != self.data.current_version():
            raise RuntimeError(f"the digests of {self.data.root} belong to another version; publish it again")
        return found, about["bits"] if about else 0


def differing_leaves(left: ComparedTable, right: ComparedTable) -> tuple[DataFrame, int]:
    """``leaf`` of every range whose digests differ, at the coarser of the two tables' leaves."""
    (a, a_bits), (b, b_bits) = left.leaves(), right.leaves()
    bits = min(a_bits, b_bits) if a_bits and b_bits else 0

    def signed(tree: DataFrame, own: int, sign: int) -> DataFrame:
        at = F.shiftrightunsigned("_leaf", own - bits).alias("leaf")
        return tree.select(at, (F.col("rows") * sign).alias("rows"), (F.col("digest") * sign).alias("digest"))

    both = signed(a, a_bits, 1).unionByName(signed(b, b_bits, -1))
    top = F.shiftrightunsigned("leaf", max(0, bits - FOLDER_BITS))
    unequal = (F.sum("rows") != 0) | (F.sum("digest") != 0)
    folders = both.groupBy(top.alias("top")).agg(unequal.alias("differs")).filter("differs").select("top")
    leaves = both.join(F.broadcast(folders), top == F.col("top"), "left_semi").groupBy("leaf").agg(unequal.alias("differs"))
    return leaves.filter("differs").select("leaf"), bits


def rows_in(table: ComparedTable, leaves: DataFrame, bits: int) -> DataFrame:
    """The rows of ``table`` in ``leaves``; folders without one of them are not listed."""
    own_bits = table.leaves()[1]
    shared, folder_bits = min(bits, FOLDER_BITS), min(own_bits, FOLDER_BITS)
    wanted = [r[0] for r in leaves.select(F.shiftrightunsigned("leaf", bits - shared)).distinct().collect()]
    folders = [w << (folder_bits - shared) | k for w in wanted for k in range(1 << (folder_bits - shared))]
    rows = table.data.read().filter(F.col("_folder").isin(folders))
    at = F.shiftrightunsigned(F.col("_leaf"), own_bits - bits)
    return rows.join(leaves, at == F.col("leaf"), "left_semi").drop(*PLACE)


def differences(full: ComparedTable, other: ComparedTable) -> DataFrame:
    """``(key, difference, changed_columns)`` of every key that is not the same in both tables.

    ``missing``: only ``full`` has it; ``extra``: only ``other``; ``changed``: both, with the names of the
    columns that differ in ascending order. Null equals null and differs from any value.
    """
    leaves, bits = differing_leaves(full, other)
    key = full.key
    a, b = rows_in(full, leaves, bits).alias("a"), rows_in(other, leaves, bits).alias("b")
    values = sorted(c for c in full.read().columns if c != key)
    joined = a.withColumn("_in_a", F.lit(True)).alias("a").join(
        b.withColumn("_in_b", F.lit(True)).alias("b"), F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full_outer")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in values]))
    kind = F.when(F.col("_in_b").isNull(), "missing").when(F.col("_in_a").isNull(), "extra").when(F.size(changed) > 0, "changed")
    names = F.when(kind == "changed", changed).otherwise(F.array().cast("array<string>"))
    return joined.select(F.coalesce(f"a.{key}", f"b.{key}").alias(key), kind.alias("difference"), names.alias("changed_columns")).filter("difference is not null")
