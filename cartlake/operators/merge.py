"""Upsert operators for stored tables: matched keys are updated, new keys are inserted, and nothing is deleted.

Only rows with conflicting keys need to be shuffled. A large merge first identifies those keys by hash, and all other
rows, incoming or existing, are written directly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.names import named
from cartlake.functions.rules import case_when
from cartlake.operators.dedup import first_per_key
from cartlake.operators.joins import broadcast_if_small, lookup_join
from cartlake.operators.key_filter import KeyFilter, key_hash
from cartlake.operators.lineage import checkpoint
from cartlake.sources.table import Partitions, Progress, Table, Version

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# Up to this input size, a full shuffle is faster than scanning for conflicting keys first.
UNSEARCHED_BYTES = 32 << 20
# Rewritten partitions are compacted when they exceed this many files per partition and the files average under 1 MB.
MAX_SMALL_FILES = 16


@dataclass(frozen=True)
class _MergeConflicts:
    """The `keys` that may conflict in a merge and the stored `partitions` that contain them. None means all."""

    partitions: Partitions | None = None
    keys: KeyFilter | None = None

    def rivals(self, rows: DataFrame) -> DataFrame:
        return self.keys.candidates(rows) if self.keys else rows

    def unrivalled(self, rows: DataFrame) -> DataFrame:
        return self.keys.others(rows) if self.keys else rows.limit(0)


def detect_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the matching `target` values as `previous` and a `change_type` to `source`. Value comparison is null-safe."""
    values = F.struct(*(column for column in source.columns if column not in keys))
    cases = {INSERTED: F.col("previous").isNull(), UPDATED: values != F.col("previous")}
    existing = target.select(*keys, values.alias("previous"))
    return source.join(existing, list(keys), "left").withColumn(
        "change_type", case_when(cases, UNCHANGED)
    )


def upsert(
    table: Table,
    source: DataFrame,
    sparse: bool = False,
    progress: Progress | None = None,
) -> DataFrame:
    """Upsert `source` into `table`, creating the table if missing. Source keys must be unique and non-null.

    Only partitions with updated rows are rewritten, and a no-op merge writes no data. Set `sparse`
    when the source covers few of the table's keys: it is then compared only with candidate matches,
    but is read several times. Returns the changed rows in the format of `detect_changes`.
    """
    base = table.current()
    if base is None:
        table.publish(table.balanced(source), base, progress=progress)
        return detect_changes(source.limit(0), source, table.keys)

    source = _conform_to_schema(source, table, base)
    conflicts = _find_conflicts(table, base, source) if sparse else _MergeConflicts()
    existing = conflicts.rivals(table.read(base, conflicts.partitions))
    new = conflicts.unrivalled(source)
    changes = checkpoint(
        detect_changes(existing, conflicts.rivals(source), table.keys).filter(
            F.col("change_type") != UNCHANGED
        )
    )
    replaced = F.when(
        F.col("change_type") == UPDATED,
        F.struct(table.partition("previous.").alias("partition")),
    )
    _write_changes(
        table,
        base,
        conflicts,
        changes.select(*source.columns, replaced.alias("_replaced")),
        new,
        progress,
    )
    return _union(changes, new.withColumn("change_type", F.lit(INSERTED)))


def merge_versions(
    table: Table,
    versions: DataFrame,
    precedence: Sequence[Column],
    progress: Progress | None = None,
) -> None:
    """Merge `versions` into `table`, keeping the existing or incoming row that ranks first by `precedence` per key.

    If `precedence` has no ties, the merge is idempotent and independent of how the versions are batched
    or ordered. Ties keep the existing row, and only partitions with replaced rows are rewritten.
    `versions` is read several times and must not have null keys. Columns missing from either side are
    filled with null, so new columns extend the table schema.
    """
    base = table.current()
    conflicts = _find_conflicts(table, base, versions, may_repeat=True)
    deduplicated = first_per_key(conflicts.rivals(versions), table.keys, precedence)
    new = conflicts.unrivalled(versions)
    if base is None:
        table.publish(
            _prepare_for_write(table, conflicts, deduplicated, new),
            base,
            progress=progress,
        )
        return

    existing = conflicts.rivals(table.read(base, conflicts.partitions))
    existing = existing.withColumn(
        "_replaced", F.struct(table.partition().alias("partition"))
    )
    combined = _union(existing, deduplicated)
    # Each key now has at most two rows: the existing row and the top-ranked incoming version.
    key_window = Window.partitionBy(*table.keys).orderBy(
        *precedence, F.isnull("_replaced")
    )
    is_change = (F.row_number().over(key_window) == 1) & F.isnull("_replaced")
    flagged = combined.withColumns(
        {"_wins": is_change, "_replaced": F.lead("_replaced").over(key_window)}
    )
    _write_changes(
        table,
        base,
        conflicts,
        checkpoint(flagged.filter("_wins").drop("_wins")),
        new,
        progress,
    )


def append_new(table: Table, rows: DataFrame, identity: Sequence[str]) -> None:
    """Append the rows whose `identity` values, such as a load identifier, are not already in the table."""
    base = table.current()
    if base:
        new_rows = lookup_join(
            rows, table.read(base).select(*identity).distinct(), identity, "left_anti"
        )
        rows = checkpoint(_conform_to_schema(new_rows, table, base))
        if rows.isEmpty():
            return
    table.publish(rows.hint("rebalance"), base, replacing=())


def _write_changes(
    table: Table,
    base: Version,
    conflicts: _MergeConflicts,
    changes: DataFrame,
    new: DataFrame,
    progress: Progress | None,
) -> None:
    """Publish `changes` and the non-conflicting `new` rows. `_replaced` holds the partition of each overwritten row."""
    counts = dict(changes.groupBy("_replaced").agg(F.count("*")).collect())
    update_counts = {
        location.partition: count
        for location, count in counts.items()
        if location is not None
    }
    upserts = changes.drop("_replaced")
    if update_counts:
        partitions = update_counts if table.partition_column else None
        updated_keys = changes.filter(F.isnotnull("_replaced")).select(*table.keys)
        updated_keys = broadcast_if_small(updated_keys, sum(update_counts.values()))
        existing = table.read(base, partitions)
        shuffle_scope = (
            _MergeConflicts()
            if _is_fragmented(existing, len(update_counts))
            else conflicts
        )
        unchanged = shuffle_scope.rivals(existing).join(
            updated_keys, table.keys, "left_anti"
        )
        # These rows are already partitioned on disk, so they can be rewritten without a shuffle.
        copied = table.placed(shuffle_scope.unrivalled(existing))
        table.publish(
            _union(
                _prepare_for_write(table, conflicts, _union(upserts, unchanged), new),
                copied,
            ),
            base,
            partitions,
            progress,
        )
    elif counts or not new.isEmpty():
        table.publish(
            _prepare_for_write(table, conflicts, upserts, new),
            base,
            replacing=(),
            progress=progress,
        )
    else:
        table.annotate(base, upserts.schema, progress)


def _prepare_for_write(
    table: Table, conflicts: _MergeConflicts, resolved: DataFrame, new: DataFrame
) -> DataFrame:
    """Combine `resolved` and non-conflicting `new` rows for writing. `new` is shuffled only to avoid small files."""
    if conflicts.keys and not table.is_scattered(new):
        return _union(table.balanced(resolved), table.placed(new))
    return table.balanced(_union(resolved, new))


def _union(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.unionByName(second, allowMissingColumns=True)


def _conform_to_schema(rows: DataFrame, table: Table, version: Version) -> DataFrame:
    """Reorder columns to match the table schema. Raises ValueError if names or types differ."""
    stored_types = {
        field.name: field.dataType.simpleString() for field in version.schema
    }
    if dict(rows.dtypes) != stored_types:
        raise ValueError(
            f"{table.path} has the columns {stored_types}, not {dict(rows.dtypes)}"
        )
    return rows.select(*map(named, stored_types))


def _find_conflicts(
    table: Table, base: Version | None, rows: DataFrame, may_repeat: bool = False
) -> _MergeConflicts:
    """Find keys in `rows` that already exist in the table or, if `may_repeat` is set, are duplicated within `rows`.

    Only the buckets for those keys are scanned, and only key hashes are shuffled. Hash collisions are
    harmless: they only cause extra row comparisons or partition reads.
    """
    candidate_partitions = table.partitions_for(rows, base) if base else None
    existing = table.read(base, candidate_partitions) if base else rows.limit(0)
    if (
        max(_estimated_bytes(existing), _estimated_bytes(rows) if may_repeat else 0)
        <= UNSEARCHED_BYTES
    ):
        return _MergeConflicts(candidate_partitions)
    incoming_hashes = rows.groupBy(key_hash(table.keys)).count()
    existing_hashes = existing.select(
        key_hash(table.keys),
        F.struct(table.partition().alias("partition")).alias("place"),
    )
    conflicting = existing_hashes.join(incoming_hashes, "key_hash", "left_semi")
    if may_repeat:
        conflicting = _union(
            conflicting, incoming_hashes.filter(F.col("count") > 1).drop("count")
        )
    conflicting = checkpoint(conflicting)
    counts = dict(conflicting.groupBy("place").count().collect())
    partitions = {location.partition for location in counts if location is not None}
    return _MergeConflicts(
        partitions if table.partition_column else None,
        KeyFilter(conflicting, sum(counts.values()), table.keys),
    )


def _is_fragmented(existing: DataFrame, partition_count: int) -> bool:
    return len(existing.inputFiles()) > max(
        MAX_SMALL_FILES * partition_count, _estimated_bytes(existing) >> 20
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
