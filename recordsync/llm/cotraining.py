"""Document quality by co-training.

Two classifiers see different sides of a document: one its words, the other
what is known beside them (source, language, size, layout).  In each round,
each labels the unlabelled documents that it is sure of for the other to learn
from.  The classifiers are naive Bayes: all they learn are counts, which Spark
sums over all documents.  Labelled documents that are held out calibrate each
side and weigh the two in the final score.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.features import N_FEATURES, fit_logistic, layout_features, stacked, text_features
from recordsync.llm.tables import run_folder, table, written

SIDES = ("words", "layout")
FEATURES = "doc_id long, label int, words binary, layout binary"
CHUNK = 1024


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def side_weights(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """What each feature adds to the log-odds of good quality, from counts by class (poor, good)."""
    share = (counts + 0.5) / (totals[:, None] + 1)
    return np.log(share[1]) - np.log(share[0])


def evidence(rows: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Mean log-odds of the features of each row, so that long texts do not count for more."""
    places, owner = stacked(rows)
    return np.bincount(owner, weights[places], len(rows)) / np.sqrt(np.maximum(np.bincount(owner, minlength=len(rows)), 1))


def calibrated(rows: list[bytes], model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    weights, (slope, offset) = model
    return slope * evidence(rows, weights) + offset


def count_features(rows: DataFrame, models: list | None, sure: float) -> tuple[np.ndarray, np.ndarray]:
    """Counts by side, class and feature, and documents by side and class.

    A labelled document counts for both sides.  An unlabelled one counts for a
    side if the other side's model is sure of its class.
    """

    def count(found: Iterator[tuple]) -> Iterator[tuple]:
        counts, totals = np.zeros((2, 2, N_FEATURES)), np.zeros((2, 2))
        while chunk := list(islice(found, CHUNK)):
            label = np.array([-1 if r[2] is None else r[2] for r in chunk])
            for side in (0, 1):
                taught = label
                if models:
                    p = sigmoid(calibrated([r[1 - side] for r in chunk], models[1 - side]))
                    taught = np.where(label >= 0, label, np.where(p >= sure, 1, np.where(p <= 1 - sure, 0, -1)))
                places, owner = stacked([r[side] for r in chunk])
                for k in (0, 1):
                    counts[side, k] += np.bincount(places[taught[owner] == k], minlength=N_FEATURES)
                    totals[side, k] += (taught == k).sum()
        for at in np.flatnonzero(counts):
            yield int(at), float(counts.flat[at])
        for at in np.flatnonzero(totals):
            yield counts.size + int(at), float(totals.flat[at])

    size = 4 * N_FEATURES
    summed = map_rows(rows.select("words", "layout", "label"), count, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    flat = np.zeros(size + 4)  # as many rows as there are places at most
    flat[summed["at"].to_numpy()] = summed["n"].to_numpy()
    return flat[:size].reshape(2, 2, N_FEATURES), flat[size:].reshape(2, 2)


def score_quality(docs: DataFrame, labels: DataFrame, folder: str, rounds: int = 2, sure: float = 0.98,
                  held_out: int = 4000, max_labels: int = 100_000, min_quality: float = 0.5) -> DataFrame:
    """Score every row: ``doc_id, words_quality, layout_quality, quality, kept``.

    ``labels`` has ``doc_id, quality`` (0 or 1); rows without either are left
    out, and of several for a document the smallest counts.  At most
    ``max_labels`` of them are used, chosen by a hash of the id.  One labelled
    document in eight, ``held_out`` at most, calibrates and teaches nothing.
    Without labels of both classes every score is about what the labels say
    overall.  Null texts, languages and sources count as values of their own.
    Repeated rows get equal scores; other columns are ignored; an empty table
    gives an empty one.
    """

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, label, text, lang, source in rows:
            yield doc_id, label, text_features(text).tobytes(), layout_features(text, lang=lang, source=source).tobytes()

    chosen = docs.select(F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("text", "lang", "source")))
    known = (labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min(F.col("quality").cast("int")).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels))
    labelled = chosen.join(F.broadcast(known), "doc_id", "left").select("doc_id", "label", "text", "lang", "source")  # at most max_labels small rows
    rows = written(map_rows(labelled, describe, FEATURES, lambda row: 100 + len(row[2])), f"{folder}/features")
    test = F.col("label").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0)
    sample = rows.where(test).orderBy(F.xxhash64("doc_id", "words")).limit(held_out).select("words", "layout", "label").collect()
    truth = np.array([r[2] > 0 for r in sample], float)
    taught = rows.where(~test)

    models: list = []
    for k in range(rounds + 1):
        counts, totals = count_features(taught if k else taught.where("label is not null"), models, sure)
        weights = [side_weights(counts[side], totals[side]) for side in (0, 1)]
        models = [(w, fit_logistic(evidence([r[side] for r in sample], w), truth)) for side, w in enumerate(weights)]
    both = fit_logistic(np.column_stack([calibrated([r[side] for r in sample], models[side]) for side in (0, 1)]), truth)

    def score(found: Iterator[tuple]) -> Iterator[tuple]:
        while chunk := list(islice(found, CHUNK)):
            sides = np.column_stack([calibrated([r[1 + side] for r in chunk], models[side]) for side in (0, 1)])
            quality = sigmoid(sides @ both[:2] + both[2])
            for (doc_id, *_), (words, layout), q in zip(chunk, sigmoid(sides).tolist(), quality.tolist()):
                yield doc_id, words, layout, q, q >= min_quality

    return map_rows(rows.select("doc_id", "words", "layout"), score,
                    "doc_id long, words_quality double, layout_quality double, quality double, kept boolean")


def cotrained_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of all documents."""
    return score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), run_folder(spark, "cotrained_quality"))
