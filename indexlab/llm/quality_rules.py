"""Quality rules whose thresholds follow each language and source.

Fixed base rules reject texts that are too short or repeat themselves.  The
other limits come from mergeable quantile sketches of every (language, source)
group, merged upwards into languages and the whole corpus.  These also bound the
limits of each group, so a source that is mostly junk does not set its own standard.
"""

from __future__ import annotations

import io
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexlab.llm.rows import add_columns, broadcast_if_small, read_rows, saved

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

#: Rates with an upper limit, and how far past its group's fence a text may go.
MARGINS = {"symbol_rate": 0.05, "upper_rate": 0.25, "dup_line_rate": 0.15, "word_length": 3.0}
#: How far past the fence of its language or the corpus a source's own limit may lie:
#: room for sources of code, tables or capitals.
SOURCE_MARGINS = {"symbol_rate": 1.0, "upper_rate": 0.5, "dup_line_rate": 0.3, "word_length": 8.0}
#: Word lengths differ by script, so only a text's own language bounds them.
BY_SCRIPT = {"word_length"}
#: Interquartile ranges between the upper quartile and the fence.
FENCE_RANGES = 3.0
#: A group's quartiles weigh as its documents do against so many of the wider group.
PRIOR_DOCUMENTS = 100.0

COUNTS = T.StructType([T.StructField(n, T.LongType()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")])


#: Bytes of a text that are split into words at a time.
PIECE_BYTES = 1 << 20
_WHITE = re.compile(rb"[ \t\n\v\f\r]")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word, so that a very long text never is a list of words."""
    hashes, start = [np.empty(0, np.int64)], 0
    while start < len(data):
        cut = _WHITE.search(data, start + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        words = data[start:end].split()  # bytes split at ASCII white space only
        hashes.append(np.fromiter(map(hash, words), np.int64, len(words)))
        start = end
    return np.concatenate(hashes).view(np.uint64)


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in windows of ``WINDOW_WORDS`` that occur twice or more."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW_WORDS):
        windows *= _ODD
        windows += words[i:i + n]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    del ordered
    found = twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW_WORDS):
        covered[i:i + n] |= found
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; a null text has no words."""
    text = text or ""
    data = text.encode()
    words = word_hashes(data)
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = np.fromiter((hash(x.rstrip(b"\n")) for x in io.BytesIO(data) if not x.isspace()), np.int64)
    return (len(words), word_chars, sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(np.unique(lines)), repeated_words(words),
            len(data) - len(data.translate(None, string.ascii_uppercase.encode())))


def add_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    def compute(texts):
        return [pa.array(x, pa.int64()) for x in zip(*map(text_counts, texts))] or [
            pa.array([], pa.int64())] * len(COUNTS)

    return add_columns(docs, text_col, COUNTS, compute)


def rates() -> dict[str, Column]:
    """The limited rates, from the counts of one document; null without words."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    return {"symbol_rate": F.col("n_symbols") / words,
            "upper_rate": F.col("n_upper") / F.nullif(F.col("word_chars"), F.lit(0)),
            "dup_line_rate": F.col("n_dup_lines") / words,
            "word_length": F.col("word_chars") / words}


def group_limits(counted: DataFrame) -> DataFrame:
    """``(lang, source, <rate>_limit ...)`` for every group that has words.

    A limit is the upper quartile plus ``FENCE_RANGES`` interquartile ranges and
    the rate's margin.  Quartiles of small groups lean on those of their language,
    and these on the whole corpus, in proportion to the documents behind them.
    No limit is above the fence of the language or the corpus plus the rate's source
    margin; that fence starts at the median, which junk moves only from half the
    documents on.
    """
    values = rates()
    groups = saved(counted.where("n_words > 0").groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(value).alias(name) for name, value in values.items()]))
    merge = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(x).alias(x) for x in values]]

    def quartiles(sketches: DataFrame, level: str) -> DataFrame:
        return sketches.select(
            *[c for c in ("lang", "source") if c in sketches.columns],
            F.col("n").alias(f"{level}_n"),
            *[F.kll_sketch_get_quantile_double(x, F.lit(q)).alias(f"{level}_{x}_{side}")
              for x in values for side, q in (("low", 0.25), ("mid", 0.5), ("high", 0.75))])

    own = quartiles(groups, "own")
    wide = quartiles(groups.groupBy("lang").agg(*merge), "wide").withColumnRenamed("lang", "_lang")
    found = quartiles(groups.agg(*merge).where("n > 0"), "whole").first()
    whole = found.asDict() if found else {}  # without words there are no groups either
    joined = own.join(wide, F.col("lang").eqNullSafe(F.col("_lang")))

    def leaning(level: str, name: str, wider: Column) -> Column:
        n = F.col(f"{level}_n")
        return (F.col(f"{level}_{name}") * n + wider * PRIOR_DOCUMENTS) / (n + PRIOR_DOCUMENTS)

    def limit(name: str) -> Column:
        low, high = (leaning("own", x, leaning("wide", x, F.lit(whole.get(f"whole_{x}"))))
                     for x in (f"{name}_low", f"{name}_high"))
        bounds = [mid + (mid - low) * 2 * FENCE_RANGES + SOURCE_MARGINS[name] for low, mid in (
            [F.col(f"wide_{name}_{x}") for x in ("low", "mid")],
            [F.lit(whole.get(f"whole_{name}_{x}")) for x in ("low", "mid")])]
        return F.least(high + (high - low) * FENCE_RANGES + MARGINS[name],
                       *bounds[:1 if name in BY_SCRIPT else 2])

    return joined.select("lang", "source", *[limit(x).alias(f"{x}_limit") for x in values])


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Append the counts, ``base_failed`` and ``kept`` to documents with lang and source.

    ``base_failed``: under ten words, or over a fifth of the words in repeated
    five-word windows.  ``kept``: neither that nor a rate above the limit of the
    document's language and source; null languages and sources are groups of their
    own.  Null and empty texts fail.  Every row, repeated or not, gets its verdict
    and counts in the quartiles; an empty table stays empty.
    """
    counted = add_counts(docs, text_col)
    limits = broadcast_if_small(saved(group_limits(counted))).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"),
        *[f"{x}_limit" for x in MARGINS])
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    within = F.lit(True)
    for name, value in rates().items():
        within = within & F.coalesce(value <= F.col(f"{name}_limit"), F.lit(True))
    names = [c for c in counted.columns if c.lower() not in ("base_failed", "kept")]
    return (counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                         & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*names, failed.alias("base_failed"), (~failed & within).alias("kept")))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with the columns they had."""
    return judge(docs, text_col).where("kept").select(*docs.columns)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``."""
    docs = read_rows(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept")
