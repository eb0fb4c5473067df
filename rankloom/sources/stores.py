"""Incremental state stores for vocabularies and running counts, updated by batch id.

Each batch commits one new directory and leaves earlier ones unchanged. Merges are idempotent, so
replaying a batch after a restart has no effect. Tiered compaction keeps both the directory count
and the write amplification logarithmic in the number of batches.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankloom.functions import sql
from rankloom.operators.lookup import TOKEN_KEY, SideTable
from rankloom.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    VocabularyStats,
    Vocabulary,
    build_reserved_entries,
    vocabulary_from_counts,
)
from rankloom.storage import (
    SUCCESS_MARKER,
    Location,
    ManagedFolder,
    materialize,
    publishing,
)
from rankloom.tasks import to_nullable_schema, create_local_df


def _read(
    spark: SparkSession, paths: Sequence[Location], schema: str | StructType
) -> DataFrame:
    if not paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(to_nullable_schema(schema)).parquet(*map(str, paths))


@dataclass(frozen=True)
class NumberedFolders:
    """Directories named `<label>=N` under one parent, zero-padded to sort in numeric order."""

    parent: Location
    label: str
    _made: dict[int, ManagedFolder] = field(
        default_factory=dict, init=False, compare=False
    )

    def __getitem__(self, number: int) -> Location:
        return self.parent / f"{self.label}={number:08d}"

    def finished(self) -> list[int]:
        markers = (self.parent / f"{self.label}=*" / SUCCESS_MARKER).matches()
        return [int(marker.path.split("/")[-2].partition("=")[2]) for marker in markers]

    def read(self, schema: str | StructType) -> DataFrame:
        """Read the Parquet data in all committed directories."""
        return _read(
            self.parent.spark, [self[number] for number in self.finished()], schema
        )

    def write(self, number: int, df: DataFrame) -> None:
        if not self[number].is_finished():
            with self.publishing(number) as staging_dir:
                df.write.parquet(str(staging_dir))

    @contextmanager
    def publishing(self, number: int) -> Iterator[Location]:
        with publishing(self[number]) as staging_dir:
            yield staging_dir
        self._made[number] = ManagedFolder(self.parent.spark, self[number])

    def discard(self, number: int) -> None:
        """Delete a superseded directory if this run created it. Earlier runs' output is kept."""
        if number in self._made:
            self._made.pop(number).remove()


class TieredBatches:
    """Batches stored in `tier<T>=<last batch id>` directories.

    Once a tier has `fold_every` directories, they are compacted into one in the next tier.
    """

    def __init__(self, root: Location, fold_every: int):
        self._folder, self._fold_every = root, fold_every
        self._series: dict[int, NumberedFolders] = {}

    def __getitem__(self, tier: int) -> NumberedFolders:
        return self._series.setdefault(
            tier, NumberedFolders(self._folder, f"tier{tier}")
        )

    def folders(self) -> list[Location]:
        """Return the live directories, oldest first, which cover each batch exactly once."""
        return [self[tier][batch_id] for batch_id, tier in self._live()]

    def last_delivery(self) -> int:
        return max((batch_id for batch_id, _ in self._live()), default=-1)

    def fold(self, compact_fn: Callable[[list[Location], Location], None]) -> None:
        """Compact each full tier into the next by calling `compact_fn(paths, target)`."""
        for tier in itertools.count():
            batch_ids = [
                batch_id for batch_id, batch_tier in self._live() if batch_tier == tier
            ]
            if len(batch_ids) < self._fold_every:
                return
            with self[tier + 1].publishing(batch_ids[-1]) as staging_dir:
                compact_fn(
                    [self[tier][batch_id] for batch_id in batch_ids], staging_dir
                )
            for batch_id in batch_ids:
                self[tier].discard(batch_id)

    def _live(self) -> list[tuple[int, int]]:
        names = (
            marker.path.split("/")[-2]
            for marker in (self._folder / "tier*" / SUCCESS_MARKER).matches()
        )
        committed = [
            tuple(map(int, name.removeprefix("tier").split("=")[::-1]))
            for name in names
        ]
        live = []
        for batch_id, tier in sorted(committed, reverse=True):
            if not live or tier >= live[-1][1]:
                live.append((batch_id, tier))
        return live[::-1]


class VocabularyStore:
    """Append-only vocabularies with stable token ids; only the unknown id shifts as they grow."""

    def __init__(self, root: Location, features: Sequence[str], fold_every: int = 16):
        self._spark = root.spark
        self._tiers = TieredBatches(root, fold_every)
        self.features = list(features)

    def merge(self, batch_id: int, counts_df: DataFrame) -> DataFrame:
        """Assign the next available ids to the new tokens in a (feature, token, cnt) DataFrame.

        Returns (feature, token, idx) for at least every input token. The store is scanned once.
        """
        self._tiers.fold(self._combine)
        history = self._history(self._tiers.folders())
        if batch_id not in history and batch_id < max(history, default=batch_id):
            raise ValueError(f"delivery {batch_id} comes after delivery {max(history)}")
        old_stats = self._latest_extents()
        existing_df = self._known(
            counts_df, sum(stats.n_bytes for stats in old_stats.values())
        )
        if batch_id in history:
            return existing_df
        delta_vocab = vocabulary_from_counts(
            counts_df.join(existing_df, TOKEN_KEY, "left_anti"), self.features
        )
        id_offset = sql.case(
            "feature", {name: str(s.unknown_id - 1) for name, s in old_stats.items()}
        )
        new_entries_df = sql.with_columns(
            delta_vocab.entries,
            {"idx": f"idx + {id_offset}", "added_in": str(batch_id)},
        )
        new_stats = {
            name: old_stats[name].followed_by(delta_vocab.extents[name])
            for name in self.features
        }
        with self._tiers[0].publishing(batch_id) as staging_dir:
            new_entries_df.write.parquet(str(staging_dir))
            snapshot = {name: asdict(stats) for name, stats in new_stats.items()}
            (staging_dir / "_extents.json").write_json({batch_id: snapshot})
        return existing_df.union(
            self._tokens([self._tiers[0][batch_id]]).select(existing_df.columns)
        )

    def extents(self, batch_id: int) -> dict[str, VocabularyStats]:
        """Return each vocabulary's size and unknown id as of the given batch."""
        snapshot = self._history(self._tiers.folders())[batch_id]
        return {name: VocabularyStats(**stats) for name, stats in snapshot.items()}

    def current(self) -> Vocabulary:
        """Return all entries; `added_in` is the batch that added a token, or 0 for reserved ids."""
        latest_stats = self._latest_extents()
        unknown_ids = {name: stats.unknown_id for name, stats in latest_stats.items()}
        reserved_df = build_reserved_entries(self._spark, unknown_ids).selectExpr(
            "*", "0"
        )
        return Vocabulary(
            self._tokens(self._tiers.folders()).union(reserved_df), latest_stats
        )

    def _known(self, tokens_df: DataFrame, n_bytes: int) -> DataFrame:
        """Return the stored entries, filtered to `tokens_df` if the store is too large to broadcast.

        For a small batch, this scans a large store without shuffling it.
        """
        entries_df = self._tokens(self._tiers.folders()).select(*TOKEN_KEY, "idx")
        if SideTable(entries_df, TOKEN_KEY, n_bytes).fits:
            return entries_df
        return materialize(SideTable(tokens_df, TOKEN_KEY).matching(entries_df))

    def _latest_extents(self) -> dict[str, VocabularyStats]:
        history = self._history(self._tiers.folders()[-1:])
        snapshot = (
            history[max(history)] if history else dict.fromkeys(self.features, {})
        )
        return {name: VocabularyStats(**stats) for name, stats in snapshot.items()}

    def _history(self, paths: Sequence[Location]) -> dict[int, dict]:
        documents = ((path / "_extents.json").read_json() for path in paths)
        return {
            int(batch_id): snapshot
            for doc in documents
            for batch_id, snapshot in doc.items()
        }

    def _tokens(self, paths: Sequence[Location]) -> DataFrame:
        return _read(self._spark, paths, f"{VOCABULARY_SCHEMA}, added_in int")

    def _combine(self, paths: Sequence[Location], target: Location) -> None:
        self._tokens(paths).write.parquet(str(target))
        (target / "_extents.json").write_json(self._history(paths))


class CountStore:
    """Running sums per key. Every column in `schema` other than the `keys` is summed.

    Each batch writes only its own partial sums, so its cost is independent of the table size.
    """

    def __init__(
        self,
        root: Location,
        schema: str | StructType,
        keys: Sequence[str],
        fold_every: int = 16,
    ):
        self._spark = root.spark
        self._tiers = TieredBatches(root, fold_every)
        self.schema = to_nullable_schema(schema)
        self.keys = list(keys)

    def merge(self, batch_id: int, counts_df: DataFrame) -> None:
        """Add a batch's counts, skipping ids at or below the last committed batch id."""
        if batch_id > self._tiers.last_delivery():
            self._tiers[0].write(batch_id, counts_df.to(self.schema))
        self._tiers.fold(
            lambda paths, target: self._sums(paths).write.parquet(str(target))
        )

    def read(self) -> DataFrame:
        """Return the totals across all batches."""
        return self._sums(self._tiers.folders())

    def _sums(self, paths: Sequence[Location]) -> DataFrame:
        sum_exprs = [
            f"sum({name}) AS {name}"
            for name in self.schema.names
            if name not in self.keys
        ]
        totals_df = sql.aggregate(
            _read(self._spark, paths, self.schema), self.keys, *sum_exprs
        )
        return totals_df.to(self.schema)
