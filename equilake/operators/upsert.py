"""MERGE semantics (update when matched, insert otherwise) for plain DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from equilake.operators.columns import conform
from equilake.operators.key_filter import KeyFilter
from equilake.operators.keyed import (
    skew_join,
    find_hot_keys,
    is_small,
    null_safe_join,
    last_per_key,
    union_all,
)
from equilake.session import (
    bounded_tasks,
    is_plain_scan,
    materialize,
    materialize_large,
)


def deduplicate_updates(
    updates: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Keep the update with the highest `version` for each key.

    Without that column the updates are unordered, so conflicting updates for a key fail the job.
    """
    if version in updates.columns:
        return last_per_key(updates, key, [version])
    deduplicated = last_per_key(
        updates.distinct(), key, key, count("*").alias("_variants")
    )
    error_message = concat(lit("Conflicting updates for "), to_json(struct(*key)))
    has_no_conflict = assert_true(col("_variants") == 1, error_message).isNull()
    return deduplicated.filter(has_no_conflict).drop("_variants")


def cast_to_schema(updates: DataFrame, schema: StructType) -> DataFrame:
    """Cast updates to the target types, since equal keys need matching types to hash equally."""
    fields = StructType([schema[name] for name in updates.columns])
    types_match = all(
        field.dataType == updates.schema[field.name].dataType for field in fields
    )
    return updates if types_match else conform(updates, fields)


def upsert(
    target: DataFrame, updates: DataFrame, key: Sequence[str], version: str
) -> DataFrame:
    """Merge `updates`, a materialized DataFrame with one row per key, into `target`.

    Matched rows take the update's values, including nulls, and keep any columns missing from
    `updates`. Duplicate target rows are preserved, and null keys match. When both sides have a
    `version`, only a higher one applies, so replays are idempotent and stale updates are ignored.
    """
    updates = cast_to_schema(updates, target.schema)
    return Upsert.plan(
        target, updates, key, version, set_aside=is_plain_scan(target)
    ).apply(target)


@dataclass(frozen=True)
class Upsert:
    """A two-phase `upsert`: `plan` matches the target keys, then `apply` merges the full rows.

    A left join and an anti join replace a full outer join, whose hot keys can't be split. When the
    updates are too large to broadcast, only rows passing the `matched` Bloom filter are joined.
    `parts` holds the candidate and non-matching target rows, if `plan` has already split them.
    """

    updates: DataFrame
    key: Sequence[str]
    version: str
    matches: DataFrame
    matched: KeyFilter | None
    parts: tuple[DataFrame, DataFrame] | None = None

    @classmethod
    def plan(
        cls,
        target: DataFrame,
        updates: DataFrame,
        key: Sequence[str],
        version: str,
        places: Sequence[str] = (),
        set_aside: bool = False,
    ) -> "Upsert":
        """Match update keys against `target`. `places` lists the columns that locate each match.

        If `apply` will receive the same `target`, enable `set_aside` to materialize the candidate
        rows for both phases and save a scan.
        """
        can_broadcast = is_small(updates)
        version_cols = [version] if version in updates.columns else []
        parts = None
        if can_broadcast:
            # Broadcast the compact key hashes to prune non-matching target rows before any shuffle.
            hashes = broadcast(updates.select(xxhash64(*key).alias("_key_hash")))
            target = target.join(
                hashes, xxhash64(*key) == col("_key_hash"), "left_semi"
            )
        elif (key_filter := KeyFilter.of(updates, key)).is_full or not set_aside:
            target = key_filter.possible(target)
        else:
            parts = materialize_large(
                key_filter.possible(target, early=True)
            ), key_filter.ruled_out(target)
            target = parts[0]
        target_keys = target.groupBy(*key, *places, *version_cols).agg(
            count("*").alias("rows")
        )
        update_keys = updates.select(*key, struct(*version_cols).alias("_update"))
        matches = null_safe_join(
            target_keys,
            update_keys.hint("broadcast" if can_broadcast else "merge"),
            key,
        )
        should_update = _should_apply_update(updates, version).alias("applies")
        with bounded_tasks(matches):
            matches = materialize(matches.select(*key, *places, "rows", should_update))
        match_filter = None if can_broadcast else KeyFilter.of(matches, key)
        return cls(updates, key, version, matches, match_filter, parts)

    @property
    def is_small(self) -> bool:
        return self.matched is None

    @property
    def changed(self) -> DataFrame:
        """The keys and locations of the target rows to update."""
        return self.matches.filter("applies")

    @property
    def inserted(self) -> DataFrame:
        """The updates that match no target row."""
        if self.is_small:
            return null_safe_join(
                self.updates, self.matches.select(*self.key), self.key, "left_anti"
            )
        # Avoid an anti join: Catalyst would push it below the Bloom filter and shuffle all updates.
        matched_keys = self.matches.select(*self.key, lit(True).alias("_is_held")).hint(
            "merge"
        )
        joined = null_safe_join(
            self.matched.possible(self.updates), matched_keys, self.key, "left"
        )
        unmatched = joined.filter("_is_held IS NULL").drop("_is_held")
        return union_all(unmatched, self.matched.ruled_out(self.updates))

    def apply(self, target: DataFrame, passthrough_col: str | None = None) -> DataFrame:
        """Update `target`, which must contain all `changed` rows, and append the `inserted` rows.

        If any rows bypass the joins, and so keep their order, the optional `passthrough_col` is
        true for those rows and null for all others.
        """
        key = self.key
        value_cols = self.updates.drop(*self.key).columns
        source = self.updates.select(*key, struct(*value_cols).alias("_update"))
        if self.is_small:
            joined, passthrough = (
                null_safe_join(target, broadcast(source), key, "left"),
                [],
            )
        else:
            hot_keys = find_hot_keys(self.matches, key, weight=col("rows"))
            get_candidates = self.matched.possible
            get_unmatched = self.matched.ruled_out
            candidates, *passthrough = self.parts or (
                get_candidates(target),
                get_unmatched(target),
            )
            joined = skew_join(
                candidates, get_candidates(source), key, "left", hot=hot_keys
            )
        should_update = _should_apply_update(self.updates, self.version)
        update = col("_update")
        updated = joined.withColumns(
            {
                name: when(should_update, update[name]).otherwise(col(name))
                for name in value_cols
            }
        )
        if passthrough_col:
            passthrough = [
                df.withColumn(passthrough_col, lit(True)) for df in passthrough
            ]
        return union_all(updated.drop("_update"), *passthrough, self.inserted)


def _should_apply_update(updates: DataFrame, version: str) -> Column:
    is_matched = col("_update").isNotNull()
    if version not in updates.columns:
        return is_matched
    return is_matched & coalesce(col("_update")[version] > col(version), lit(True))
