"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The
Manhattan distance of two such count vectors never exceeds the Hamming distance
of the fingerprints, so fingerprints within four bits are within four there
too.  The segments form three parts; on some two of them such a pair is within
two steps, so both ends reach a common grid cell with one step each.  Cells are
joined by equality and every pair that meets in one is checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexlab.llm.components import connected_components
from indexlab.llm.rows import add_columns, read_rows, saved

#: The cells are laid out for links of at most this many differing bits.
MAX_BITS = 4
SHINGLE_WORDS = 4
#: First segments of the three parts, and the end.
PARTS = (0, 11, 22, 32)
#: Cells with more fingerprints than this are split by bit blocks, and those still
#: larger are linked through exact midpoints.
PAIRED_CELL = 64
#: Bits of the blocks: fingerprints within four bits agree on one of five.
BLOCKS = (0, 13, 26, 39, 52, 64)

_LOW_BITS = np.uint64(0x5555555555555555)
_ONE = np.uint64(1)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)  # odd, to spread bits


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the text's word shingles; 0 without words.

    Words are runs without ASCII white space, A-Z lower-cased.  A bit is set when
    it is set in more than half of the shingles' XXH64 hashes.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 65536):  # bounds the memory that a very long text takes
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(tokens[i:i + words]), 42)
                           for i in range(start, min(n, start + 65536))], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append ``fp``, the fingerprint as a signed 64-bit integer."""
    def compute(texts):
        return [pa.array(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))]

    return add_columns(docs, text_col, T.StructType([T.StructField("fp", T.LongType())]), compute)


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns.values()],
                                      names=list(columns))


def _fingerprints(batch: pa.RecordBatch, name: str = "fp") -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).view(np.uint64)


def segment_counts(fps: np.ndarray) -> np.ndarray:
    """Bit counts of the two-bit segments, each in two bits of the result."""
    return fps - ((fps >> _ONE) & _LOW_BITS)


def grid_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint's cells ``(cell, fp)``: its counts and those one step away,
    on each union of two parts."""
    for batch in batches:
        fps = _fingerprints(batch)
        counts = segment_counts(fps)
        for left_out in range(3):
            used = [j for j in range(32) if not PARTS[left_out] <= j < PARTS[left_out + 1]]
            mask = np.uint64(sum(3 << (2 * j) for j in used))
            own = counts & mask
            cells, owners = [own], [fps]
            for j in used:
                step, count = np.uint64(1 << (2 * j)), (own >> np.uint64(2 * j)) & np.uint64(3)
                for possible, moved in ((count < 2, own + step), (count > 0, own - step)):
                    cells.append(moved[possible])
                    owners.append(fps[possible])
            yield _batch(cell=np.concatenate(cells), fp=np.concatenate(owners))


def linked_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``(cell, u, v)`` between fingerprints of one cell, from rows sorted by cell.

    ``cell`` is 0 for links.  Members of cells above ``PAIRED_CELL`` come out as
    ``(cell, fp, fp)`` instead.
    """
    cells, fps, crowded = np.empty(0, np.uint64), np.empty(0, np.uint64), None
    for batch in _with_end(batches):
        last = batch is None
        if not last:
            cells = np.concatenate([cells, _fingerprints(batch, "cell")])
            fps = np.concatenate([fps, _fingerprints(batch)])
        if not len(cells):
            continue
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        sizes = np.diff(np.r_[starts, len(cells)])
        many = sizes > PAIRED_CELL
        if crowded is not None and cells[0] == crowded:
            many[0] = True
        keep = 0 if last or many[-1] else sizes[-1]  # an unfinished cell waits for the next batch
        crowded = cells[-1] if many[-1] else None
        done = len(cells) - keep
        alone = np.repeat(many, sizes)
        found = [np.stack([cells[alone], fps[alone], fps[alone]])]
        c, f = cells[:done][~alone[:done]], fps[:done][~alone[:done]]
        for gap in range(1, PAIRED_CELL):
            at = np.flatnonzero(c[gap:] == c[:-gap])
            if not len(at):
                break
            near = at[np.bitwise_count(f[at] ^ f[at + gap]) <= MAX_BITS]
            found.append(np.stack([np.zeros(len(near), np.uint64), f[near], f[near + gap]]))
        cells, fps = cells[done:], fps[done:]
        links = np.unique(np.concatenate(found, axis=1), axis=1)
        if links.size:
            yield _batch(cell=links[0].copy(), u=links[1].copy(), v=links[2].copy())


def block_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each member ``(cell, u)`` of a crowded cell by its bits in each block.

    The new cells are hashes; two that fall together only add pairs to check.
    """
    for batch in batches:
        cells, fps = _fingerprints(batch, "cell"), _fingerprints(batch, "u")
        split = []
        for i, (low, high) in enumerate(zip(BLOCKS, BLOCKS[1:])):
            bits = fps & np.uint64((1 << high) - (1 << low))
            key = (cells * _MIX[0] + np.uint64(i)) * _MIX[1] ^ bits * _MIX[0]
            split.append(key ^ key >> np.uint64(32))
        yield _batch(cell=np.concatenate(split), fp=np.tile(fps, len(split)))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def midpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All values within two bits of each fingerprint, as ``(cell, fp)``."""
    single = [1 << i for i in range(64)]
    flips = np.array([0, *single, *(a | b for i, a in enumerate(single) for b in single[:i])],
                     np.uint64)
    for batch in batches:
        fps = _fingerprints(batch)
        for part in np.array_split(fps, len(fps) // 256 + 1):
            yield _batch(cell=(part[:, None] ^ flips).ravel(), fp=np.repeat(part, len(flips)))


def linked_to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint of a cell to the cell's first, from rows sorted by cell."""
    cell, first = None, None
    for batch in batches:
        cells, fps = _fingerprints(batch, "cell"), _fingerprints(batch)
        if not len(cells):
            continue
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        heads = fps[starts]
        if cell is not None and cells[0] == cell:
            heads[0] = first
        head = np.repeat(heads, np.diff(np.r_[starts, len(cells)]))
        cell, first = cells[-1], head[-1]
        links = np.unique(np.stack([fps, head])[:, fps != head], axis=1)
        if links.size:
            yield _batch(u=links[0].copy(), v=links[1].copy())


def _by_cell(cells: DataFrame) -> DataFrame:
    return cells.repartition("cell").sortWithinPartitions("cell", "fp")


def near_links(fps: DataFrame) -> DataFrame:
    """Links ``(u, v)`` that connect all distinct ``fp`` within ``MAX_BITS`` bits.

    Two fingerprints within four bits always share a value within two bits of
    both, and all that share one are within four bits of each other.  Crowded cells
    are split by the bits of five blocks, on one of which such a pair agrees.
    Members of cells that are crowded even then, as true near copies are, are linked
    to the first at each value within two bits, which takes no pairs.
    """
    schema = "cell long, u long, v long"
    cells = fps.mapInArrow(grid_cells, "cell long, fp long")
    links = saved(_by_cell(cells).mapInArrow(linked_in_cells, schema).distinct())
    parts = links.where("u = v").select("cell", "u").mapInArrow(block_cells, "cell long, fp long")
    in_parts = saved(_by_cell(parts).mapInArrow(linked_in_cells, schema).select("u", "v").distinct())
    crowded = in_parts.where("u = v").select(F.col("u").alias("fp"))
    stars = (_by_cell(crowded.mapInArrow(midpoints, "cell long, fp long"))
             .mapInArrow(linked_to_first, "u long, v long"))
    return links.select("u", "v").union(in_parts).where("u <> v").union(stars)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most four bits are linked;
    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Equal texts share a fingerprint, so copies are grouped before any
    comparison and never paired.  Null and empty texts have fingerprint zero and
    are linked like any other.  Repeated rows each keep their row; null ids are
    passed over when the smallest is taken.  An empty table gives an empty result.
    """
    rows = saved(add_fingerprints(docs.select(F.col(id_col).alias("id"),
                                              F.col(text_col).alias("text")))
                 .select("id", "fp"))
    distinct = saved(rows.groupBy("fp").agg(F.min("id").alias("least")))
    parts = connected_components(near_links(distinct.select("fp")))
    labelled = (distinct.join(parts, F.col("fp") == F.col("node"), "left")
                .select("fp", "least", F.coalesce("component", "fp").alias("component")))
    named = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = labelled.join(named, "component").select("fp", "component_id")
    return (rows.join(groups, "fp")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Columns stay as they are.  Rows with a null id are kept, since no id can name
    them; repeated rows with one id stay or go together.
    """
    gone = (near_duplicates(docs, id_col, text_col).where(F.col(id_col) != F.col("component_id"))
            .select(F.col(id_col).alias("_gone")).distinct())
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicates(read_rows(spark, tables_dir, "documents"))
