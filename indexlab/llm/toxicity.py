"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

A linear classifier over words and word beginnings is trained with the
non-negative positive-unlabelled risk: unlabelled texts count as clean, the part
of them that must be toxic by the class prior is taken off again, and the
estimate for clean texts is never let below zero.
"""

from __future__ import annotations

import re
from binascii import crc32
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indexlab.llm.rows import add_columns, read_rows

#: Most documents that training takes: confirmed toxic ones, and any others.
TOXIC_SAMPLE = 3000
OPEN_SAMPLE = 9000
#: Features that the classifier weighs.
FEATURES = 1000
BEGINNING = 4
#: Toxic texts, copies aside, in which a feature must occur, and by how much (in
#: nats of a Poisson count) they must be more than chance.
MIN_TEXTS = 3
MIN_GAIN = 12.0
THRESHOLD = 0.3

_WORDS = re.compile(r"[^\W\d_]+")


def text_features(text: str | None) -> set[int]:
    """Hashes of the distinct words of a text, and of first letters that several of them share.

    One word that begins like an insult is often a harmless one; several seldom are.
    """
    words = set(_WORDS.findall((text or "").lower()))
    starts = Counter(w[:BEGINNING] for w in words if len(w) > BEGINNING)
    return {crc32(w.encode()) for w in words} | {crc32(f"^{s}".encode()) for s, times in starts.items() if times > 1}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def without_copies(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Texts that share less than half of their features with every earlier one.

    Else each odd word of a toxic text with copies would look like a sign of it.
    """
    table = np.zeros((len(texts), 8192), np.float32)
    for row, text in zip(table, texts):
        row[text % 8192] = 1
    size = table.sum(axis=1)
    shared = table @ table.T
    copies = np.tril(3 * shared > size[:, None] + size, -1).any(axis=1)
    return [t for t, copy in zip(texts, copies) if not copy]


def choose_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray],
                    prior: float) -> np.ndarray:
    """The features that tell toxic texts best, by the texts that hold them.

    The clean texts' share is what the unlabelled ones have beyond the toxic part.
    A feature is taken when chance would hardly bring it into so many toxic texts.
    """
    names, times = np.unique(np.concatenate([*toxic, np.empty(0, np.int64)]), return_counts=True)
    seen, open_times = np.unique(np.concatenate([*unlabelled, names]), return_counts=True)
    in_open = (open_times[np.searchsorted(seen, names)] - 1) / len(unlabelled)
    in_clean = np.maximum(in_open - prior * times / len(toxic), 0) / (1 - prior)
    chance = len(toxic) * (in_clean + 1 / len(unlabelled))
    gain = np.where(times > np.maximum(chance, MIN_TEXTS - 1),
                    times * np.log(times / chance) - times + chance, 0)
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    return names[np.sort(best[gain[best] > MIN_GAIN])]


def fit_weights(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Minimise the non-negative risk by gradient steps; the last weight is the bias.

    The features were chosen as signs of toxicity, so none may speak against it.
    The logistic loss of a text with margin z has slope ``sigmoid(z) - label``.
    """
    toxic, unlabelled = (np.c_[x, np.ones(len(x))].astype(np.float32) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1])
    weights[-1] = -2.0
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z_toxic, z_open = toxic @ weights, unlabelled @ weights
        p_toxic, p_open = _sigmoid(z_toxic), _sigmoid(z_open)
        clean_risk = np.logaddexp(0, z_open).mean() - prior * np.logaddexp(0, z_toxic).mean()
        clean = unlabelled.T @ p_open / len(p_open) - prior * (toxic.T @ p_toxic) / len(p_toxic)
        if clean_risk < 0:  # overfitted: step back on this part alone
            slope = -clean
        else:
            slope = prior * (toxic.T @ (p_toxic - 1)) / len(p_toxic) + clean
        slope = slope + decay * np.r_[weights[:-1], 0]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> tuple[dict[int, float], float]:
    """Weights by feature hash, and the bias.

    Takes the first ``TOXIC_SAMPLE`` confirmed toxic documents and the first
    ``OPEN_SAMPLE`` documents of any kind, in an order given by hashed ids.  The
    class prior is the toxic share of all labels.  Without a toxic label every
    text scores near zero.
    """
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    order = F.xxhash64(F.lit("toxicity"), id_col)
    key = F.col(id_col).alias("_id")
    toxic = labels.where("toxic = 1").orderBy(order, id_col).select(key).limit(TOXIC_SAMPLE)
    others = docs.orderBy(order, id_col).select(key).limit(OPEN_SAMPLE)
    chosen = (toxic.withColumn("_toxic", F.lit(True))
              .union(others.withColumn("_toxic", F.lit(False))).distinct())

    def compute(texts):
        return [pa.array([sorted(text_features(t)) for t in texts], pa.list_(pa.int64()))]

    # the two limits bound what is broadcast and what comes back
    rows = add_columns(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(chosen), "_id"), "_text",
        T.StructType([T.StructField("features", T.ArrayType(T.LongType()))]), compute
    ).select("_toxic", "features").toArrow()
    groups: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for is_toxic, features in zip(rows["_toxic"].to_pylist(), rows["features"]):
        groups[is_toxic].append(features.values.to_numpy())
    if not groups[True] or not groups[False] or not 0 < prior < 1:
        return {}, -5.0 if prior < 1 else 5.0
    names = choose_features(without_copies(groups[True]), groups[False], prior)

    def table(texts: list[np.ndarray]) -> np.ndarray:
        return np.stack([np.isin(names, t) for t in texts])

    weights = fit_weights(table(groups[True]), table(groups[False]), prior)
    return dict(zip(names.tolist(), weights[:-1].tolist())), float(weights[-1])


def add_toxicity(docs: DataFrame, weights: dict[int, float], bias: float,
                 text_col: str = "text") -> DataFrame:
    """Append ``score`` between 0 and 1 and ``predicted``, 1 from ``THRESHOLD`` on.

    Only the text decides.  Null and empty texts have no features and get the
    score of the bias; existing columns with the new names are replaced.
    """
    def compute(texts):
        weigh = weights.get
        margin = np.array([bias + sum(weigh(f, 0.0) for f in text_features(t)) for t in texts])
        score = _sigmoid(margin)
        return [pa.array(score, pa.float64()), pa.array((score >= THRESHOLD).astype(np.int32))]

    return add_columns(docs, text_col, T.StructType([
        T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]), compute)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's id puts it in the fold that is kept from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from three quarters of them."""
    docs = read_rows(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_rows(spark, tables_dir, "labels").select("doc_id", "toxic")
    weights, bias = fit_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    return (add_toxicity(docs.withColumn("held_out", held_out()), weights, bias)
            .select("doc_id", "held_out", "score", "predicted"))
