"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit, over
hashed letter n-grams, tells the languages with the bit from those without.  The
text gets the language whose codeword loses least against the predicted bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexlab.llm.rows import add_columns, read_rows

BUCKET_BITS = 13
#: Up to so many languages, all ways to split them in two are used as bits.
ALL_SPLITS = 7
UNKNOWN = "und"
#: Predictions with a lower score are flagged as ambiguous.
AMBIGUOUS = 0.5
_PIECE = 1 << 20

PREDICTED = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("runner_up", T.StringType()), T.StructField("ambiguous", T.BooleanType())])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point that is a letter, as itself; all others as zero."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def gram_shares(text: str | None) -> np.ndarray | None:
    """Shares of the hashed one- to three-letter grams of a text; None without letters."""
    counts = np.zeros(1 << BUCKET_BITS)
    text = text or ""
    for start in range(0, len(text), _PIECE):  # bounds the memory that a very long text takes
        piece = text[start:start + _PIECE + 2].lower().encode("utf-32-le")
        points = _letters()[np.frombuffer(piece, "<u4")]
        if not points.any():
            continue
        points = np.r_[np.uint32(0), points, np.uint32(0)]
        points = points[(points != 0) | np.r_[True, points[:-1] != 0]]
        one = points * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(31) + one[1:]
        three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(37) + one[2:]
        for grams in (one[points != 0], two, three):
            hashed = (grams * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)
            counts += np.bincount(hashed, minlength=len(counts))
    total = counts.sum()
    return counts / total if total else None


def codewords(languages: int) -> np.ndarray:
    """A codeword of -1 and 1 for each language, far apart from each other."""
    if languages <= ALL_SPLITS:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.array([(splits >> i & 1) * 2 - 1 for i in range(languages)]).reshape(
            languages, len(splits))
    rng, bits = np.random.default_rng(0), 15 * int(np.ceil(np.log2(languages)))
    tries = [rng.integers(0, 2, (languages, bits)) * 2 - 1 for _ in range(50)]
    return max(tries, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(languages)))


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray     # language by bit
    weights: np.ndarray  # gram by bit
    trust: np.ndarray    # language by bit: how surely the bit is told for the language

    @classmethod
    def of(cls, languages: list[str], shares: np.ndarray) -> LanguageModel:
        """From the mean gram shares of each language."""
        code = codewords(len(languages))
        shares = (shares + 1e-6) / (shares + 1e-6).sum(axis=1, keepdims=True)
        side = lambda sign: np.stack([shares[c == sign].mean(axis=0) for c in code.T], axis=1)
        if not code.size:
            return cls(languages, code, np.zeros((shares.shape[1], 0)), code.astype(float))
        weights = np.log(side(1)) - np.log(side(-1))
        told = shares @ weights
        weights = weights / np.abs(told).mean(axis=0)
        trust = np.maximum(told / np.abs(told).mean(axis=0) * code, 1e-3)
        return cls(languages, code, weights, trust / trust.sum(axis=1, keepdims=True))

    def predict(self, text: str | None) -> tuple[str, float, str | None, bool]:
        """Language, score, second choice and whether the two are too close."""
        shares = gram_shares(text)
        if shares is None or not self.languages:
            return UNKNOWN, 0.0, None, False
        bits = np.clip(shares @ self.weights, -5, 5)
        loss = (self.trust * np.exp(-self.code * bits)).sum(axis=1)
        order = np.argsort(loss, kind="stable")
        odds = np.exp(4 * (loss[order[0]] - loss))
        score = float(1 / odds.sum())
        second = self.languages[order[1]] if len(order) > 1 else None
        return self.languages[order[0]], score, second, score < AMBIGUOUS


def fit_languages(labelled: DataFrame, text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Fit on every row with a language; each text with letters weighs the same.

    Tasks add up gram shares per language, so only sums are shuffled and the
    driver gets one row per language and gram.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                if (shares := gram_shares(text)) is not None:
                    sums.setdefault(lang, np.zeros(len(shares) + 1))[:-1] += shares
                    sums[lang][-1] += 1
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])],
                names=["lang", "gram", "total"])

    rows = (labelled.where(F.col(lang_col).isNotNull())
            .select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .mapInArrow(add_up, "lang string, gram long, total double")
            .groupBy("lang", "gram").agg(F.sum("total").alias("total")).toArrow())
    names, at = np.unique(np.array(rows["lang"].to_pylist(), object).astype(str),
                          return_inverse=True)
    totals = np.zeros((len(names), (1 << BUCKET_BITS) + 1))
    totals[at, rows["gram"].to_numpy()] = rows["total"].to_numpy()
    return LanguageModel.of(names.tolist(), totals[:, :-1] / np.maximum(totals[:, -1:], 1))


def add_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Append ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous``.

    Null texts and texts without a letter are ``und`` with score zero, as is every
    text when nothing was learned.  Only the text decides; existing columns with
    the new names are replaced and repeated rows are predicted alike.
    """
    def compute(texts):
        found = list(zip(*map(model.predict, texts))) or [()] * 4
        return [pa.array(x, t) for x, t in
                zip(found, (pa.string(), pa.float64(), pa.string(), pa.bool_()))]

    return add_columns(docs, text_col, PREDICTED, compute)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document's id puts it in the fold that is kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from four fifths of them."""
    docs = read_rows(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    return (add_language(docs.select("doc_id", "text", held_out().alias("held_out")), model)
            .select("doc_id", "held_out", *PREDICTED.names))
