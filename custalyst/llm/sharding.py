"""Spread documents over shards of near equal size through virtual slots.

Every record hashes by its id into one of a fixed number of virtual slots.
Bytes are summed per slot, and a small slot-to-shard table says which shard
holds each slot.  The table is stored in versions; rebalancing writes a new
version that moves only the slots it must, and records never rehash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..sources import read_table
from .storage import stored, work_folder

SLOTS = 4096
SHARDS = 40
RECORD_OVERHEAD = 16


def slotted_records(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus a fixed overhead), text_crc32 and virtual_slot."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int").alias("virtual_slot"))


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and records of every slot in use: at most one row per slot."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))


def balanced_slot_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """virtual_slot, shard, bytes, records: the slots dealt to ``shards`` shards.

    Without a ``current`` map all slots are dealt, largest first, each to the
    shard that holds least.  With one, every shard keeps its slots up to the
    new mean size and only the slots beyond it (or of shards that are gone,
    or new to the map) move.  The fold works on one row of at most as many
    elements as there are slots.
    """
    if current is None:
        placed = sizes.withColumn("home", F.lit(None).cast("int"))
    else:
        mean = sizes.agg(F.sum("bytes") / F.lit(shards)).scalar()
        in_shard = W.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
        placed = (
            sizes.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
            .withColumn("filled", F.sum("bytes").over(in_shard)).withColumn("mean", mean)
            .withColumn("home", F.when((F.col("shard") < shards) & (F.col("filled") <= F.col("mean")), F.col("shard")))
            .drop("shard", "filled", "mean"))
    kept = placed.where(F.col("home").isNotNull())
    moving = placed.where(F.col("home").isNull())
    loads = kept.groupBy("home").agg(F.sum("bytes").alias("load"))
    start = (
        sizes.sparkSession.range(0, shards, 1, 1).join(loads, F.col("id") == F.col("home"), "left")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("id", F.coalesce("load", F.lit(0)).alias("load")))),
                         lambda s: s["load"]).alias("loads")))
    queue = moving.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "records")), asc=False).alias("queue"))

    def place(state, item):
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, i: load + F.when(i == least, item["bytes"]).otherwise(F.lit(0)))
            .alias("loads"),
            F.concat(state["owners"], F.array(least)).alias("owners"))

    dealt = (
        queue.withColumn("loads", start.scalar())
        .select("queue", F.aggregate(
            "queue", F.struct(F.col("loads"), F.array().cast("array<int>").alias("owners")), place)["owners"].alias("owners"))
        .select(F.explode(F.arrays_zip("queue", "owners")).alias("slot"))
        .select("slot.queue.virtual_slot", F.col("slot.owners").alias("shard"), "slot.queue.bytes", "slot.queue.records"))
    return dealt.unionByName(kept.select("virtual_slot", F.col("home").alias("shard"), "bytes", "records"))


def store_slot_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Write ``slot_map`` as version ``version`` below ``folder`` and read it back."""
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")
    return load_slot_map(slot_map.sparkSession, folder, version)


def load_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder}/version={version}")


def rebalance(records: DataFrame, folder: str, version: int, shards: int) -> DataFrame:
    """Edit version ``version`` of the slot map for today's ``records`` and ``shards``, and store it as the next one.

    Earlier versions stay readable, so a reader that began with one of them
    can finish.  Storing a version that exists already is an error, so two
    rebalancings at once can't overwrite each other.
    """
    current = load_slot_map(records.sparkSession, folder, version)
    return store_slot_map(balanced_slot_map(slot_sizes(records), shards, current), folder, version + 1)


def placed_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` with shard and slot, the record's gapless place within its shard.

    Places follow from running record counts over the few slots of a shard
    plus a number within the record's own slot, so no task sorts a shard.
    """
    before = W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, -1)
    starts = slot_map.select(
        "virtual_slot", "shard", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first_place"))
    within = F.row_number().over(W.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    # The map has at most one row per virtual slot, so it is always small enough to broadcast.
    return (
        records.withColumn("within", within).join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", (F.col("first_place") + F.col("within") - 1).cast("long"))
        .drop("within", "first_place"))


def shard_documents(docs: DataFrame, map_folder: str, shards: int = SHARDS, slots: int = SLOTS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` shards of near equal bytes.

    Returns doc_id, size, text_crc32, virtual_slot, shard and slot (place in
    the shard, from 0 without gaps); version 1 of the slot map is written
    below ``map_folder``.  A missing text counts as empty.  Rows that repeat
    an id share its virtual slot and get places of their own; rows without
    an id share one slot.  An empty table gives an empty result.
    """
    records = stored(slotted_records(docs, slots, id_col, text_col), "slotted")
    slot_map = store_slot_map(balanced_slot_map(slot_sizes(records), shards), map_folder, 1)
    return placed_records(records, slot_map)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of near equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), work_folder(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
