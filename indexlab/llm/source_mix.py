"""Interleave the documents of several sources at target weights.

Every source is cut into blocks of equal size.  Proportionate-fair scheduling
gives each block a release time and a deadline from its source's weight, and the
released block with the earliest deadline comes next, so after any number of
blocks each source is less than one block from its share.  Times are exact
fractions, so this holds however long the mix gets.  The schedule is worked out up
to the first source that runs out and written to shared storage as it grows; the driver
keeps one counter per source.  Blocks look up their slot in it.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexlab.llm.rows import broadcast_if_small, read_rows, saved, without
from indexlab.session import fresh_folder

#: Characters of a block.
BLOCK_CHARS = 65_536
#: Slots of one source that are looked up in one row, and rows that are written at once.
ROW_SLOTS, WRITTEN_ROWS = 1000, 2000
#: A schedule of at most this many slots (eight bytes each) is broadcast.
BROADCAST_SLOTS = 1 << 22
#: Documents ordered in one task, on average.
BUCKET_ROWS = 50_000
#: Without given weights, a source weighs as its size to this power.
SIZE_POWER = 0.5


def fair_turns(weights: list[float], blocks: list[int]) -> Iterator[int]:
    """The source of each slot, up to the first slot that a source cannot fill.

    Block i of a source with a share of w is released at floor(i / w) and due by
    ceil((i + 1) / w).  A source of weight 0 gets no slots.
    """
    exact = [Fraction(w) for w in weights]
    unit = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * unit) for w in exact]
    whole = sum(parts)
    taken = [0] * len(parts)
    coming = [(0, source) for source, part in enumerate(parts) if part]  # by release
    waiting: list[tuple[int, int]] = []  # by deadline
    for slot in count():
        while coming and coming[0][0] <= slot:
            source = heapq.heappop(coming)[1]
            heapq.heappush(waiting, (-(-(taken[source] + 1) * whole // parts[source]), source))
        source = heapq.heappop(waiting)[1]
        if taken[source] == blocks[source]:
            return
        yield source
        taken[source] += 1
        heapq.heappush(coming, (taken[source] * whole // parts[source], source))


def _written(spark: SparkSession, turns: Iterator[int], sources: int) -> tuple[DataFrame, int]:
    """The slots of each source in rows of ``ROW_SLOTS``, and how many slots there are."""
    folder, schema = fresh_folder(spark, "mix"), "_planned long, _part long, _slots array<long>"
    own: list[list[int]] = [[] for _ in range(sources)]
    parts, rows, slot = [0] * sources, [], -1

    def finish(source: int) -> None:
        rows.append((source, parts[source], own[source]))
        own[source], parts[source] = [], parts[source] + 1

    def write() -> None:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
        rows.clear()

    for slot, source in enumerate(turns):
        own[source].append(slot)
        if len(own[source]) == ROW_SLOTS:
            finish(source)
            if len(rows) == WRITTEN_ROWS:
                write()
    for source in range(sources):
        finish(source)
    write()
    return spark.read.schema(schema).parquet(folder), slot + 1


def interleave(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
               id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> DataFrame:
    """Append ``mix_slot``, ``mix_row`` and ``on_target`` to every document.

    Sorted by slot and row the table is the mix.  Within a source, documents come
    in an order given by hashed ids, and a document belongs to the block in which
    it starts.  No document is dropped or repeated: ``on_target`` tells that no
    source has run out yet, and up to there the mix keeps to the weights; later
    slots hold what is left, by deadline, and sources of weight 0.  ``weights`` names
    every source (default: the square root of its characters).  A null source is a source of its own, null and empty
    texts take no room, repeated rows follow each other.  An empty table stays empty.
    """
    docs = without(docs, ["mix_slot", "mix_row", "on_target"])
    keyed = docs.select("*", F.col(source_col).alias("_source"),
                        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("_size"),
                        F.xxhash64(F.lit("mix"), id_col).alias("_order"))
    sources = keyed.groupBy("_source").agg(F.sum("_size"), F.count("*")).collect()  # one row a source
    sources.sort(key=lambda r: (r[0] is not None, r[0]))
    if not sources:
        return docs.select("*", F.lit(0).cast("long").alias("mix_slot"), F.lit(0).cast("long").alias("mix_row"),
                           F.lit(True).alias("on_target"))
    shares = [max(weights[r[0]] if weights else r[1] ** SIZE_POWER, 0) for r in sources]
    if not any(shares):
        shares = [1] * len(sources)
    blocks, whole = [r[1] // BLOCK_CHARS + 1 for r in sources], sum(shares)
    plan, dry = _written(docs.sparkSession, fair_turns(shares, blocks), len(sources))
    plan = F.broadcast(plan) if dry <= BROADCAST_SLOTS else plan
    # blocks left when a source has run out come by deadline, those of sources without weight after them
    last = max(n * whole / share for n, share in zip(blocks, shares) if share)
    kind = docs.schema[source_col].dataType.simpleString()
    pace = F.broadcast(docs.sparkSession.createDataFrame(  # one row a source
        [(r[0], i, float(whole / share) if share else 1.0, 0.0 if share else float(last))
         for i, (r, share) in enumerate(zip(sources, shares))],
        f"_paced {kind}, _rank long, _gap double, _wait double"))

    buckets = sum(r[2] for r in sources) // BUCKET_ROWS + 1
    high_bits = F.shiftrightunsigned("_order", 33)  # buckets follow each other in hash order
    keyed = keyed.withColumn("_bucket", F.shiftright(high_bits * buckets, 31))
    sums = keyed.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum"))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = broadcast_if_small(saved(sums.select(
        F.col("_source").alias("_from"), F.col("_bucket").alias("_nth"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))))
    within = Window.partitionBy("_source", "_bucket").orderBy("_order", id_col)
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    placed = (keyed.withColumns({"_before": F.coalesce(F.sum("_size").over(before), F.lit(0)),
                                 "mix_row": F.row_number().over(within)})
              .join(offsets, F.col("_source").eqNullSafe(F.col("_from")) & (F.col("_bucket") == F.col("_nth")))
              .join(pace, F.col("_source").eqNullSafe(F.col("_paced")))
              .withColumn("_block", F.floor((F.col("_offset") + F.col("_before")) / BLOCK_CHARS))
              .join(plan, (F.col("_rank") == F.col("_planned"))
                    & (F.floor(F.col("_block") / ROW_SLOTS) == F.col("_part")), "left"))
    turn = F.try_element_at("_slots", (F.col("_block") % ROW_SLOTS + 1).cast("int"))
    # blocks without a turn are due after the schedule's end; the rank keeps sources apart
    late = F.greatest(F.ceil(F.col("_wait") + (F.col("_block") + 1) * F.col("_gap")) - 1 - dry, F.lit(0))
    slot = F.coalesce(turn, dry + late * len(sources) + F.col("_rank"))
    # rows of a block that reaches over two buckets: the later bucket comes second
    row = F.col("_bucket") * (1 << 32) + F.col("mix_row")
    return (placed.withColumns({"mix_slot": slot, "mix_row": row})
            .select(*docs.columns, "mix_slot", "mix_row", (F.col("mix_slot") < dry).alias("on_target")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every row of ``documents`` in the mix of its sources."""
    docs = read_rows(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return interleave(docs).drop("text")
