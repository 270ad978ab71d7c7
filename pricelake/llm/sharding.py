"""Partition documents into byte-balanced shards using a fixed number of virtual slots.

A document's slot is a stable hash of its id, and a small map assigns slots to shards. When the
data or shard count changes, the map is rebalanced and saved as a new version, and only documents
in reassigned slots move. Only per-slot totals are collected to the driver.
"""

import heapq
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from pricelake.sources import files
from pricelake.sources.scratch import unique_name

DEFAULT_SLOTS = 8192
RECORD_OVERHEAD = 16


class SlotLoads(NamedTuple):
    """Byte size and row count of each slot."""

    sizes: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping: slot ``i`` belongs to shard ``shard_of[i]``."""

    version: int
    shard_of: np.ndarray

    @classmethod
    def balanced(cls, loads: SlotLoads, n_shards: int) -> "SlotMap":
        """Create the initial map, balanced across ``n_shards`` shards."""
        return cls(0, np.full(len(loads.sizes), n_shards)).rebalanced(loads, n_shards)

    def rebalanced(
        self, loads: SlotLoads, n_shards: int, tolerance: float = 0.01
    ) -> "SlotMap":
        """Return the next version, rebalanced for new loads or a new shard count.

        Slots from removed shards go to the least loaded shard, largest first. Slots then move from
        the most to the least loaded shard until the two differ by at most ``tolerance`` times the
        mean, or no move improves the balance. All other slots keep their assignment.
        """
        sizes = loads.sizes
        shard_of = self.shard_of.copy()
        if n_shards < 1 or len(sizes) != len(shard_of):
            raise ValueError(
                "A map needs at least one shard, and its number of slots is fixed"
            )
        is_assigned = shard_of < n_shards
        totals = np.bincount(shard_of[is_assigned], sizes[is_assigned], n_shards)
        heap = sorted(zip(totals.tolist(), range(n_shards)))
        for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -sizes[slot]):
            total, least_loaded = heap[0]
            shard_of[slot] = least_loaded if sizes[slot] else slot % n_shards
            heapq.heapreplace(heap, (total + sizes[slot], least_loaded))

        while True:
            totals = np.bincount(shard_of, sizes, n_shards)
            skew = np.ptp(totals)
            movable = np.flatnonzero(
                (shard_of == totals.argmax()) & (sizes > 0) & (sizes < skew)
            )
            if skew <= tolerance * totals.mean() or not len(movable):
                return SlotMap(self.version + 1, shard_of)
            target_size = min(totals.max() - totals.mean(), skew / 2)
            shard_of[movable[np.abs(sizes[movable] - target_size).argmin()]] = (
                totals.argmin()
            )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to ``folder`` atomically. Existing versions are never overwritten."""
        content = "\n".join(map(str, self.shard_of.tolist()))
        files.create_text(spark, f"{folder}/slots-{self.version:08d}", content)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load ``version`` (the latest by default) from ``folder``, or return None if missing."""
        version_glob = "*" if version is None else f"{version:08d}"
        path = files.last_glob_match(
            spark, f"{files.escape_glob(folder)}/slots-{version_glob}"
        )
        if path is None:
            return None
        shard_of = np.array(files.read_text(spark, path).split(), np.int64)
        return cls(int(path.rpartition("-")[2]), shard_of)


def compute_slot_loads(docs: DataFrame, slots: int = DEFAULT_SLOTS) -> SlotLoads:
    """Aggregate the byte size and row count of ``docs`` by slot."""
    totals = (
        docs.groupBy(_hash_slot(slots)).agg(F.sum(_record_size()), count("*")).collect()
    )
    loads = SlotLoads(np.zeros(slots, np.int64), np.zeros(slots, np.int64))
    for slot, size, n_rows in totals:
        loads.sizes[slot], loads.rows[slot] = size, n_rows
    return loads


def shard_documents(
    docs: DataFrame, n_shards: int, map_folder: str, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and ``position`` (contiguous from 0 per shard).

    The latest map in ``map_folder`` is rebalanced for ``docs`` and saved as the next version. If
    none exists, one is created with ``slots`` slots; use enough that each slot fits in one task.

    ``size`` is the UTF-8 byte length of ``text`` (0 for null) plus 16. Duplicate texts are spread
    like any other documents. Rows with the same ``doc_id`` are adjacent, and rows with a null id
    are hashed by text. With fewer rows than shards, some shards stay empty.
    """
    spark = docs.sparkSession
    prev_map = SlotMap.load(spark, map_folder)
    loads = compute_slot_loads(docs, len(prev_map.shard_of) if prev_map else slots)
    slot_map = (
        prev_map.rebalanced(loads, n_shards)
        if prev_map
        else SlotMap.balanced(loads, n_shards)
    )
    slot_map.save(spark, map_folder)

    temp_cols = slot_col, shard_col, offset_col = [
        unique_name(name) for name in ("slot", "shard", "first")
    ]
    lookup_data = [
        np.arange(len(loads.rows)),
        slot_map.shard_of,
        _slot_offsets(slot_map, loads),
    ]
    slot_lookup = broadcast(spark.createDataFrame(pa.table(lookup_data, temp_cols)))
    slot_window = Window.partitionBy("virtual_slot").orderBy("doc_id", xxhash64("text"))
    position = col(offset_col) + row_number().over(slot_window) - 1
    return (
        docs.withColumns(
            {"size": _record_size(), "virtual_slot": _hash_slot(len(loads.rows))}
        )
        .join(slot_lookup, col("virtual_slot") == col(slot_col))
        .withColumns({"shard": col(shard_col).cast("int"), "position": position})
        .drop(*temp_cols)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a range of positions per file."""
    repartitioned = sharded.repartitionByRange("shard", "position")
    repartitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _record_size() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD


def _hash_slot(slots: int) -> Column:
    return pmod(xxhash64("doc_id", when(isnull("doc_id"), col("text"))), lit(slots))


def _slot_offsets(slot_map: SlotMap, loads: SlotLoads) -> np.ndarray:
    """Return each slot's starting row offset within its shard."""
    order = np.argsort(slot_map.shard_of, kind="stable")
    shard_ids = slot_map.shard_of[order]
    starts = np.cumsum(loads.rows[order]) - loads.rows[order]
    offsets = np.empty_like(starts)
    offsets[order] = starts - starts[np.searchsorted(shard_ids, shard_ids)]
    return offsets
