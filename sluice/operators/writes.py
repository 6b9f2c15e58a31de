"""The five write modes as pure DataFrame plans.

Each function takes the stored table and an incoming batch and returns the new stored table.
They never touch storage; ``sluice.sinks.versioned`` publishes the result atomically. Keeping
them pure makes each mode easy to test against a brute-force replay and keeps Catalyst free to
plan the joins (anti and full outer joins shuffle on the business key only).

Modes:
  * ``scd1_upsert``      last record per key wins; matched keys take every non-key column.
  * ``guarded_upsert``   like scd1, but a stored row changes only when the incoming cursor is
                         at least the stored one (late rows never overwrite newer data).
  * ``snapshot_append``  append rows not already stored exactly (null-safe on every column).
  * ``scd2_apply``       keep history: close the current version on change, insert a new one.
  * replace              publish the batch as the whole new table (see ``VersionedTable``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.latest import latest_by

SCD2_COLUMNS = ("valid_from", "valid_to", "is_current")


class WriteModeError(ValueError):
    """The batch breaks a requirement of the write mode."""


def _require_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    if not keys:
        raise WriteModeError("a business key is required")
    missing = [k for k in keys if k not in batch.columns]
    if missing:
        raise WriteModeError(f"key columns missing from batch: {missing}")


def null_key_rows(batch: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def _with_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch itself; running it fails when a row has no key."""
    refused = F.raise_error(F.lit(f"null in a key column: {', '.join(keys)}")).cast("boolean")
    return batch.filter(F.when(null_key_rows(batch, keys), refused).otherwise(F.lit(True)))


def null_safe_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """All ``columns`` equal between two aliased sides, null equal to null."""
    terms = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns]
    return reduce(lambda a, b: a & b, terms, F.lit(True))


def scd1_upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], seq: Sequence[str | Column]) -> DataFrame:
    """SCD1: reduce the batch to its last record per key (by ``seq``), then overwrite matches.

    Target rows whose key is absent from the batch stay as they are. Rerunning the same batch
    gives the same table.
    """
    _require_keys(batch, keys)
    latest = latest_by(_with_keys(batch, keys), keys, seq, batch.columns)
    if target is None:
        return latest
    kept = target.join(latest.select(*keys), on=list(keys), how="left_anti")
    return kept.unionByName(latest.select(*target.columns))


def guarded_upsert(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    cursor: str,
    seq: Sequence[str | Column],
) -> DataFrame:
    """Incremental upsert with a cursor guard.

    Within the batch the greatest cursor wins per key, ties by ``seq``. A stored row is
    overwritten when its cursor is null or the incoming cursor is greater than or equal to it;
    unmatched keys are inserted. The caller quarantines null-cursor rows before calling.
    """
    _require_keys(batch, keys)
    latest = latest_by(_with_keys(batch, keys), keys, [cursor, *seq], batch.columns)
    if target is None:
        return latest
    cols = target.columns
    t, b = target.alias("t"), latest.alias("b")
    cond = [F.col(f"t.{k}") == F.col(f"b.{k}") for k in keys]
    joined = t.join(b, on=reduce(lambda x, y: x & y, cond), how="full_outer")
    take_batch = (
        F.col(f"t.{keys[0]}").isNull()
        | (F.col(f"b.{keys[0]}").isNotNull() & (F.col(f"t.{cursor}").isNull() | (F.col(f"b.{cursor}") >= F.col(f"t.{cursor}"))))
    )
    return joined.select(*[F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols])


def snapshot_append(
    target: DataFrame | None,
    batch: DataFrame,
    snapshot_col: str,
    partition_col: str | None = None,
) -> DataFrame:
    """Rows of ``batch`` not already stored exactly; exact duplicates in the batch collapse.

    Returns only the rows to append (the caller appends them to the touched partitions). When
    ``partition_col`` is given, only stored partitions the batch touches are compared.
    """
    if snapshot_col not in batch.columns:
        raise WriteModeError(f"snapshot column {snapshot_col!r} missing")
    fresh = batch.dropDuplicates()
    if target is None:
        return fresh
    stored = target
    if partition_col is not None:
        # As values in the filter they also keep Spark from listing and reading the other partitions.
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        stored = target.filter(F.col(partition_col).isin(touched) | (F.col(partition_col).isNull() & F.lit(None in touched)))
    cols = fresh.columns
    # Join on a hash of the whole row, then confirm column by column (null-safe), so the
    # shuffle is keyed by one long instead of every column.
    h = F.xxhash64(*[F.col(c) for c in cols])
    b = fresh.withColumn("_h", h).alias("b")
    t = stored.select(*cols).withColumn("_h", h).alias("t")
    on = (F.col("b._h") == F.col("t._h")) & null_safe_equal("b", "t", cols)
    return b.join(t, on=on, how="left_anti").drop("_h")


def scd2_apply(
    history: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    seq: Sequence[str | Column],
    effective_at: Column,
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Apply one batch to an SCD2 history table and return the new history.

    Per key the batch row with the greatest ``seq`` counts. A key whose row differs from its
    current version in any ``compare`` column (null equals null) closes that version at
    ``effective_at`` and opens a new one; a new key opens its first version; an identical row
    or an absent key changes nothing. ``compare`` defaults to every column but the keys and
    the named sequence columns.
    """
    reserved = [c for c in SCD2_COLUMNS if c in batch.columns]
    if reserved:
        raise WriteModeError(f"batch uses reserved history columns {reserved}")
    _require_keys(batch, keys)
    latest = latest_by(_with_keys(batch, keys), keys, seq, batch.columns)
    seq_names = {s for s in seq if isinstance(s, str)}
    compare = list(compare or [c for c in batch.columns if c not in keys and c not in seq_names])
    opened = (
        latest.withColumn("valid_from", effective_at)
        .withColumn("valid_to", F.lit(None).cast("timestamp"))
        .withColumn("is_current", F.lit(True))
    )
    if history is None:
        return opened
    current = history.filter(F.col("is_current"))
    on = reduce(lambda a, b: a & b, [F.col(f"c.{k}") == F.col(f"n.{k}") for k in keys])
    same = null_safe_equal("c", "n", compare)
    changed_or_new = opened.alias("n").join(current.alias("c"), on=on & same, how="left_anti")
    closing_keys = changed_or_new.select(*keys)
    to_close = current.join(closing_keys, on=list(keys), how="left_semi")
    eff = opened.select(*keys, "valid_from").withColumnRenamed("valid_from", "_eff")
    closed = (
        to_close.join(eff, on=list(keys), how="inner")
        .withColumn("valid_to", F.col("_eff"))
        .withColumn("is_current", F.lit(False))
        .drop("_eff")
    )
    untouched = history.filter(~F.col("is_current")).unionByName(
        current.join(closing_keys, on=list(keys), how="left_anti")
    )
    cols = history.columns
    return untouched.select(*cols).unionByName(closed.select(*cols)).unionByName(changed_or_new.select(*cols))
