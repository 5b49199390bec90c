"""Mixing sources to target weights by a low-discrepancy schedule.

The documents of each source are shuffled into one long stream of words, which is cut
into blocks of equal size. The points of the golden-ratio sequence, mapped through the
sources' cumulative targets, say which source fills each slot of the mix. A slot that is
its source's r-th takes that source's r-th block, and streams start again when they end.
Every stretch of the mix therefore holds the sources close to their target shares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.storage import brought_back, set_aside, stored
from keelson.tables import table

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0x9E3779B97F4A7C15
SHARDS = 1024
SLOTS_PER_CHUNK = 1 << 16


def source_targets(sizes: list[int], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words to take from each source.

    ``share`` times all words are dealt by weight, the weights repeating over the
    sources. A source gives at most ``most`` times its size; the excess is dealt again
    by weight to the others until none is above.
    """
    weight = [weights[k % len(weights)] for k in range(len(sizes))]
    target, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        per_weight = left / sum(weight[k] for k in free)
        full = {k for k in free if per_weight * weight[k] >= most * sizes[k]}
        for k in full or free:
            target[k] = most * sizes[k] if full else per_weight * weight[k]
        if not full:
            break
        left -= sum(target[k] for k in full)
        free -= full
    return target


def _placed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents with their size and place in their source's shuffled stream, and the sources' plan.

    The shuffle orders by a hash of ``doc_id``. Sources are split into shards by that
    hash, so that no task sorts a whole source.
    """
    sized = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    order = F.xxhash64("doc_id")
    sized = stored(sized.withColumn("order", order).withColumn("shard", F.pmod(order, F.lit(SHARDS))), "document-sizes")
    shards = sized.groupBy("source", "shard").agg(F.sum("size").alias("words"))
    sources = sorted(shards.groupBy("source").agg(F.sum("words")).collect(), key=lambda row: (row[0] is None, row[0] or ""))
    targets = source_targets([row[1] for row in sources])
    plan = docs.sparkSession.createDataFrame(
        [(k, row[0], row[1], target) for k, (row, target) in enumerate(zip(sources, targets))],
        "source_no int, source string, source_size long, target double",
    )
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    shards = shards.join(plan, shards["source"].eqNullSafe(plan["source"])).drop("source", "words")
    inside = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    numbered = placed.join(plan.select("source_no", F.col("source").alias("name")), F.col("source").eqNullSafe(F.col("name")))
    begin = (F.col("before") + F.col("inside")).alias("begin")
    return numbered.join(shards, ["source_no", "shard"]).select("doc_id", "source_no", "size", "source_size", "target", begin), plan


def slot_schedule(spark: SparkSession, slots_per_source: list[int]) -> DataFrame:
    """``slot``, ``source_no`` and the slot's ``rank`` among its source's slots, counted from 0.

    Slot i gets the source under the i-th point of the golden-ratio sequence, whose shares deviate from
    the exact ones by a few slots at most. A source gets exactly its ``slots_per_source``: slots beyond them stay
    empty, and those that the sequence lacks follow at the end.
    """
    total = sum(slots_per_source)
    bounds = np.cumsum(slots_per_source) / max(1, total)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (c for batch in batches for c in batch.column(0).to_pylist()):
            slot = np.arange(chunk * SLOTS_PER_CHUNK, min(total, (chunk + 1) * SLOTS_PER_CHUNK))
            points = (slot.astype(np.uint64) * np.uint64(GOLDEN)) / 2.0**64
            source = np.minimum(np.searchsorted(bounds, points, side="right"), len(bounds) - 1)
            order = np.argsort(source, kind="stable")
            counts = np.bincount(source, minlength=len(bounds))
            rank = np.empty(len(slot), np.int64)
            rank[order] = np.arange(len(slot)) - np.repeat(np.cumsum(counts) - counts, counts)
            columns = [np.full(len(slot), chunk), slot, source.astype(np.int32), rank]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["chunk", "slot", "source_no", "rank"])

    chunks = spark.range(-(-total // SLOTS_PER_CHUNK))
    slots = stored(chunks.mapInArrow(run, "chunk long, slot long, source_no int, rank long"), "slots")
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = slots.groupBy("source_no", "chunk").count()
    earlier = counts.withColumn("earlier", F.coalesce(F.sum("count").over(before), F.lit(0)))
    ranked = slots.join(earlier, ["source_no", "chunk"]).select("slot", "source_no", (F.col("rank") + F.col("earlier")).alias("rank"))
    wanted = spark.createDataFrame(list(enumerate(slots_per_source)), "source_no int, wanted long")
    given = counts.groupBy("source_no").agg(F.sum("count").alias("given"))
    lacking = wanted.join(given, "source_no", "left").where("wanted > coalesce(given, 0)").select(
        "source_no", F.explode(F.sequence(F.coalesce("given", F.lit(0)), F.col("wanted") - 1)).alias("rank")
    )
    added = lacking.select((F.lit(total) + F.col("rank")).alias("slot"), "source_no", "rank")
    return ranked.join(wanted, "source_no").where("rank < wanted").drop("wanted").unionByName(added)


def mix_sources(docs: DataFrame, block: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The documents' places, and the spans of them that the mix takes.

    The first frame has one row per row of ``docs``: ``doc_id``, ``source_no``,
    ``size`` (words), ``source_size``, ``target`` and ``begin``, its place in the
    source's stream. The second one has ``source_no`` and ``begin`` of a document,
    ``slot`` (the place in the mix), ``copy`` (0 for the first pass through the source)
    and ``skip`` and ``words``, the span of words taken. Each source gives its target,
    rounded down to whole words: its last block is cut there. Documents without
    words are in no span. A NULL source is a source of its own.
    """
    placed, plan = _placed(docs)
    blocks_per_pass = F.ceil(F.col("source_size") / block)
    spans = placed.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block)))
    )
    spans = spans.withColumn("copy", F.explode(F.sequence(F.lit(0), F.floor(F.col("target") / F.col("source_size")))))
    start = F.greatest("begin", F.col("block") * block)
    end = F.least(
        F.col("begin") + F.col("size"), (F.col("block") + 1) * block, F.floor("target") - F.col("copy") * F.col("source_size")
    )
    taken = spans.select(
        "source_no", "begin", F.col("copy").cast("int"), (start - F.col("begin")).alias("skip"), (end - start).alias("words"),
        (F.col("copy") * blocks_per_pass + F.col("block")).alias("rank"),
    ).where("words > 0")
    slots = [
        int(row.target // row.source_size) * -(-row.source_size // block) + -(-int(row.target % row.source_size) // block) if row.source_size else 0
        for row in plan.orderBy("source_no").collect()
    ]
    # The schedule grows with the documents, so it is never sent to every task.
    schedule = slot_schedule(docs.sparkSession, slots).hint("merge")
    return placed, taken.join(schedule, ["source_no", "rank"]).drop("rank")


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, beside its source's size and target.

    ``first_slot`` is where the document first stands in the mix, NULL if it is left out.
    """
    placed, spans = mix_sources(table(spark, folder, "documents"))
    taken = spans.groupBy("source_no", "begin").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    with_words = placed.withColumn("key", F.when(F.col("size") > 0, F.col("begin")))
    taken = taken.withColumnRenamed("begin", "key")
    return with_words.join(taken, ["source_no", "key"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as rows with the columns of ``docs``, a repeated document once per pass.

    A document that the mix takes only in part keeps the words taken, one space apart,
    and its ``n_chars`` follows. Documents that it does not take are left out. The rows are in the
    order of the schedule, so any stretch of them holds the sources close to their shares.
    """
    used, columns = ("doc_id", "text", "source", "n_chars"), docs.columns
    docs = set_aside(docs, used)
    placed, spans = mix_sources(docs)
    copies = spans.groupBy("source_no", "begin", "copy").agg(F.sum("words").alias("words"), F.min("skip").alias("skip"), F.min("slot").alias("slot"))
    taken = placed.join(copies, ["source_no", "begin"]).where("size > 0")
    taken = taken.groupBy(F.col("doc_id").alias("_doc_id"), F.col("size").alias("_taken_size")).agg(
        F.collect_list(F.struct("skip", "words", "slot")).alias("_spans")
    )
    same = docs.withColumn("_size", F.regexp_count("text", F.lit(WORD)).cast("long")).dropDuplicates(["doc_id", "_size"])
    rows = same.join(taken, (F.col("doc_id") == F.col("_doc_id")) & (F.col("_size") == F.col("_taken_size")))
    rows = rows.withColumn("_span", F.explode("_spans"))
    part = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("_span.skip").cast("int") + 1, F.col("_span.words").cast("int")), " ")
    rows = rows.withColumn("text", F.when(F.col("_span.words") == F.col("_size"), F.col("text")).otherwise(part))
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    return rows.repartitionByRange("_span.slot", "_doc_id").sortWithinPartitions("_span.slot", "_doc_id").select(*brought_back(rows, columns, used))
