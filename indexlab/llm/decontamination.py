"""Find and cut passages of benchmark items in documents.

Each task builds an FM-index over the words of one shard of documents and
searches all benchmark windows in it, so the documents are read once and never
shuffled.  The benchmark is searched in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexlab.llm.phrase_index import PhraseIndex
from indexlab.llm.rows import read_rows, without

WINDOW_WORDS = 10
#: Words of one shard; a longer document is a shard of its own.
SHARD_WORDS = 1_000_000
#: Benchmark characters searched in one pass over the documents.
BLOCK_CHARS = 4_000_000

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_SPANS = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("hit_items", T.ArrayType(T.StringType()))])


def words_of(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased: digits, a-z and all beyond ASCII."""
    return _WORDS.findall((text or "").encode().lower())


@dataclass
class Phrases:
    """Distinct windows of a block of items and the items that hold each."""

    vocabulary: dict[bytes, int]
    windows: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]]) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - WINDOW_WORDS + 1) if ids else 0):
                names = holders.setdefault(tuple(ids[i:i + WINDOW_WORDS]), set())
                if item is not None:
                    names.add(item)
        windows = np.zeros((len(holders), WINDOW_WORDS), np.int64)
        for row, window in zip(windows, holders):
            row[WINDOW_WORDS - len(window):] = window
        return cls(vocabulary, windows, [sorted(x) for x in holders.values()])


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching ``[first, end]`` spans joined, in order."""
    out: list[list[int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def search_shard(texts: list[list[int]], phrases: Phrases) -> dict[int, tuple[list, set]]:
    """Spans and items found, by document of the shard."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    symbols = np.zeros(starts[-1], np.int64)
    for start, text in zip(starts, texts):
        symbols[start:start + len(text)] = text
    phrase, position = PhraseIndex(symbols).locate(phrases.windows)
    length = (phrases.windows != 0).sum(axis=1)[phrase]
    doc = np.searchsorted(starts, position, "right") - 1
    found: dict[int, tuple[list, set]] = {}
    for d, first, size, p in zip(doc.tolist(), (position - starts[doc]).tolist(),
                                 length.tolist(), phrase.tolist()):
        spans, items = found.setdefault(d, ([], set()))
        spans.append([first, first + size])
        items.update(phrases.items[p])
    return found


def _search(docs: DataFrame, text_col: str, phrases: Phrases) -> DataFrame:
    """Add what one block of phrases finds to the columns of ``FOUND``."""
    kept = [c for c in docs.columns if c not in FOUND.names]
    types = [pa.int64(), pa.list_(pa.list_(pa.int32())), pa.list_(pa.string())]

    def flush(batches: list[pa.RecordBatch], texts: list[list[int]]) -> Iterator[pa.RecordBatch]:
        found, start = search_shard(texts, phrases), 0
        for batch in batches:
            spans = batch.column("hit_spans").to_pylist()
            items = batch.column("hit_items").to_pylist()
            for i in range(batch.num_rows):
                if start + i in found:
                    more, names = found[start + i]
                    spans[i] = merged(spans[i] + more)
                    items[i] = sorted(names.union(items[i]))
            counts = [len(t) for t in texts[start:start + batch.num_rows]]
            start += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept]
                + [pa.array(x, t) for x, t in zip((counts, spans, items), types)],
                names=kept + FOUND.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        texts: list[list[int]] = []
        size, known = 0, phrases.vocabulary.get
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                held.append(part)
                for text in part.column(text_col).to_pylist():
                    texts.append([known(w, 0) for w in words_of(text)])
                    size += len(texts[-1])
                if size >= SHARD_WORDS:
                    yield from flush(held, texts)
                    held, texts, size = [], [], 0
        if held:
            yield from flush(held, texts)

    return docs.mapInArrow(run, T.StructType([docs.schema[c] for c in kept] + list(FOUND)))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Append ``n_words``, ``hit_spans`` and ``hit_items`` to every document.

    A window is ten consecutive words of an item, or all of a shorter item.
    ``hit_spans`` are the merged ``[first, end)`` word ranges covered by windows
    that occur in the document; ``hit_items`` names the items they belong to.
    Null and empty texts have no words; items without words find nothing; an item
    with a null id marks words but is not named; repeated rows count once as items
    and each as documents.  Existing columns with these names are replaced.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    docs = without(docs, FOUND.names).select(
        "*", F.lit(0).cast("long").alias("n_words"),
        F.array().cast(FOUND["hit_spans"].dataType).alias("hit_spans"),
        F.array().cast(FOUND["hit_items"].dataType).alias("hit_items"))
    for block in range(blocks):
        rows = (benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                .select(F.col("item_id").cast("string"), "text").collect())
        docs = _search(docs, text_col, Phrases.of([tuple(r) for r in rows]))
    return docs


def cut_words(text: str, spans: list[list[int]]) -> str:
    """The text without the given word ranges and what stands between their words."""
    words = [m.span() for m in _SPANS.finditer(text)]
    out, at = [], 0
    for first, end in spans:
        out.append(text[at:words[first][0]])
        at = words[end - 1][1]
    return "".join([*out, text[at:]])


def cut_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Documents with all benchmark passages cut from the text; other rows as they were."""
    found, names = find_benchmark(docs, benchmark, text_col), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_words(t, s) if s else t for t, s in zip(
                batch.column(text_col).to_pylist(), batch.column("hit_spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if c == text_col else batch.column(c)
                 for c in names], names=names)

    return found.mapInArrow(run, docs.schema)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = find_benchmark(read_rows(spark, tables_dir, "documents").select("doc_id", "text"),
                           read_rows(spark, tables_dir, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("hit_items")), 256)
                        .alias("items_sha256"), (hit > 0).alias("contaminated"))
