"""Size-balanced sharding using a fixed set of virtual slots.

A record's slot is a hash of its content and never changes. Only the small slot-to-shard map depends on the data,
through the bytes per slot. When the data grows or the shard count changes, the map is rebalanced and saved as a new
version, and only the records in reassigned slots change shard.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldstack.llm.corpus import with_join_hint, text_or_empty
from foldstack.sources import storage
from foldstack.sources.tables import create_small_dataframe

SLOTS = 16_384
RECORD_OVERHEAD = 16
FILE_BYTES = 128 * 2**20


def record_size() -> Column:
    """Return the size of ``text`` in UTF-8 bytes (0 if null) plus a fixed per-record overhead."""
    return F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD


def virtual_slot(slots: int) -> Column:
    """Return a record's slot. Hashing both id and text avoids skew from duplicate texts and duplicate or null ids."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("bigint"), "text"), slots).cast("int")


@dataclass(frozen=True)
class SlotLoads:
    """Per-slot row counts (``rows``) and byte totals (``sizes``)."""

    rows: Sequence[int]
    sizes: Sequence[int]

    @classmethod
    def measure(cls, docs: DataFrame, slots: int = SLOTS) -> "SlotLoads":
        """Aggregate all of ``docs`` by slot. At most ``slots`` rows are collected, regardless of input size."""
        totals = docs.groupBy(virtual_slot(slots)).agg(
            F.count("*"), F.sum(record_size())
        )
        row_counts, sizes = [0] * slots, [0] * slots
        for slot, count, size in totals.collect():
            row_counts[slot], sizes[slot] = count, size
        return cls(row_counts, sizes)


def _rebalance_shards(
    shard_slots: Sequence[set[int]], sizes: Sequence[int], tolerance: float
) -> None:
    """Greedily move slots from the largest shard to the smallest, updating ``shard_slots`` in place.

    Each move picks the slot whose size best matches the smaller of the two shards' deviations from the mean load.
    """
    loads = {
        shard: sum(sizes[slot] for slot in slots)
        for shard, slots in enumerate(shard_slots)
    }
    while True:
        largest, smallest, mean_load = (
            max(loads, key=loads.get),
            min(loads, key=loads.get),
            sum(loads.values()) / len(loads),
        )
        gap, target_size = loads[largest] - loads[smallest], min(
            loads[largest] - mean_load, mean_load - loads[smallest]
        )
        if gap <= tolerance * mean_load:
            return
        candidates = [
            (abs(sizes[slot] - target_size), slot)
            for slot in shard_slots[largest]
            if 0 < sizes[slot] < gap
        ]
        if not candidates:
            del loads[largest]
            continue
        _, slot = min(candidates)
        shard_slots[largest].remove(slot)
        shard_slots[smallest].add(slot)
        loads[largest] -= sizes[slot]
        loads[smallest] += sizes[slot]


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from each slot to the shard that owns it, numbered 0 to ``shards - 1``."""

    shards: int
    owners: Sequence[int]
    version: int = 1

    @classmethod
    def balanced(cls, sizes: Sequence[int], n_shards: int) -> "SlotMap":
        """Build an initial balanced map for the given slot sizes."""
        return cls(0, [-1] * len(sizes), version=0).rebalanced(sizes, n_shards)

    def rebalanced(
        self,
        sizes: Sequence[int],
        n_shards: int | None = None,
        tolerance: float = 0.005,
    ) -> "SlotMap":
        """Return the next version of the map for new slot sizes or a new shard count, keeping data movement low.

        Unassigned slots go to the least loaded shard, largest first. Empty ones go to the shard with the fewest slots,
        so that future data spreads evenly. Slots then move from larger to smaller shards until their loads differ by
        at most ``tolerance`` times the mean, or no slot is small enough to reduce the imbalance.
        """
        n_shards = self.shards if n_shards is None else n_shards
        if len(sizes) != len(self.owners) or not 0 < n_shards <= len(sizes):
            raise ValueError(
                f"Can't deal {len(sizes)} slots to {n_shards} shards with a map of {len(self.owners)} slots"
            )
        shard_slots = [set() for _ in range(n_shards)]
        loads = [0] * n_shards
        unassigned_last = sorted(
            range(len(sizes)),
            key=lambda slot: (not 0 <= self.owners[slot] < n_shards, -sizes[slot]),
        )
        for slot in unassigned_last:
            if not 0 <= (shard := self.owners[slot]) < n_shards:
                costs = loads if sizes[slot] else list(map(len, shard_slots))
                shard = costs.index(min(costs))
            shard_slots[shard].add(slot)
            loads[shard] += sizes[slot]
        _rebalance_shards(shard_slots, sizes, tolerance)
        owners = {
            slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
        }
        return SlotMap(
            n_shards, [owners[slot] for slot in range(len(sizes))], self.version + 1
        )

    def moves_from(self, previous: "SlotMap") -> dict[int, tuple[int, int]]:
        """Return the old and new shard of each slot reassigned since ``previous``."""
        pairs = enumerate(zip(previous.owners, self.owners, strict=True))
        return {slot: (old, new) for slot, (old, new) in pairs if old != new}

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version under ``folder``. If two writers save the same version, the second write fails."""
        storage.write_json(spark, f"{folder}/v{self.version:08d}", asdict(self))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load a saved map, defaulting to the latest version."""
        path = (
            storage.get_current_version_path(spark, folder)
            if version is None
            else f"{folder}/v{version:08d}"
        )
        return cls(**storage.read_json(spark, path))


def _build_slot_table(
    spark: SparkSession, slot_map: SlotMap, loads: SlotLoads, file_bytes: int
) -> DataFrame:
    """Pack each shard's slots into files. A file is identified by ``file_start``, its row offset within the shard."""
    row_counts, current_bytes, file_start = ([0] * slot_map.shards for _ in range(3))
    table = []
    for slot, shard in enumerate(slot_map.owners):
        if current_bytes[shard] + loads.sizes[slot] > file_bytes:
            current_bytes[shard], file_start[shard] = 0, row_counts[shard]
        table.append((slot, shard, file_start[shard]))
        row_counts[shard] += loads.rows[slot]
        current_bytes[shard] += loads.sizes[slot]
    return with_join_hint(
        create_small_dataframe(
            spark, table, "virtual_slot int, shard int, file_start bigint"
        ),
        32 * len(table),
    )


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, loads: SlotLoads, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Return each row as ``record``, with its ``virtual_slot``, ``shard`` and ``position`` within the shard.

    Positions are contiguous and zero-based. ``loads`` must have been measured on the same rows. Each task sorts one
    file's worth of slots rather than a whole shard.
    """
    records = docs.select(
        virtual_slot(len(slot_map.owners)).alias("virtual_slot"),
        F.struct("*").alias("record"),
    )
    assigned = records.join(
        _build_slot_table(docs.sparkSession, slot_map, loads, file_bytes),
        "virtual_slot",
    )
    sort_keys = ["virtual_slot", "record.doc_id", F.xxhash64("record.text")]
    by_file = Window.partitionBy("shard", "file_start").orderBy(*sort_keys)
    position = F.col("file_start") + F.row_number().over(by_file) - 1
    return assigned.select(
        "record", "virtual_slot", position.alias("position"), "shard"
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    slots: int = SLOTS,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write ``docs`` to shards of near-equal byte size and return the stored output of :func:`assign_shards`.

    Rows are written to ``data/<version>/shard=<n>`` and the map to ``maps/<version>``. If ``folder`` already has a map,
    it is rebalanced rather than rebuilt, so most records keep their shard; earlier versions are left unchanged.
    Choose ``slots`` once, so that each slot is small enough for one task to sort. ``docs`` is read twice.

    Every row is written with all its columns, including duplicates and rows with a null id or text. Duplicate rows
    share a slot and get consecutive positions. Some shards may be empty if there are few rows.
    """
    spark = docs.sparkSession
    maps_path = f"{folder}/maps"
    loads = SlotLoads.measure(docs, slots)
    if storage.list_version_paths(spark, maps_path):
        slot_map = SlotMap.load(spark, maps_path).rebalanced(loads.sizes, n_shards)
    else:
        slot_map = SlotMap.balanced(loads.sizes, n_shards)
    slot_map.save(spark, maps_path)
    sharded = assign_shards(docs, slot_map, loads, file_bytes)
    data_path = f"{folder}/data/v{slot_map.version:08d}"
    with storage.publishing(spark, data_path) as staging:
        sharded.write.partitionBy("shard").parquet(staging, compression="zstd")
    return spark.read.schema(sharded.schema).parquet(data_path)
