"""Quality rules: boosted trees over document statistics, after two plain limits.

The trees are fitted on a bounded sample of labelled documents and stored as
flat node arrays, so that a batch of documents descends all trees with array
operations.  Chosen statistics are monotonic: more symbols, repetition or
capitals can never raise a document's quality.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordsync.llm.batches import map_rows
from recordsync.llm.tables import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Documents that the trees score together.
SCORED_AT_ONCE = 1024
SYMBOLS = "#*$%&|<>"
MARKS = "!?.,;:"
CAPITAL = re.compile("[A-Z\u00C0-\u00DE\u0391-\u03AB\u0400-\u042F]")

#: Statistics the trees use, and the direction in which each may move the score
#: (1: more is never worse, -1: more is never better, 0: free).
FEATURES = {"log_words": 0, "mean_word_length": 0, "symbols_per_word": -1, "dup_line_share": -1,
            "repeat_word_share": -1, "distinct_word_share": 1, "capital_share": -1, "digit_share": 0, "mark_share": 0,
            "shouts_per_word": -1, "words_per_line": 0}

STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, features array<double>"


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, reach = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, reach)
            reach = at + 3
    return covered


def document_stats(text: str | None) -> tuple:
    """The statistics of one whole text; a null text counts as empty."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n, chars = len(words), sum(map(len, words))
    symbols, dup_lines, repeats = sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)
    per_word, per_char = 1 / max(n, 1), 1 / max(chars, 1)
    features = [np.log1p(n), chars * per_word, symbols * per_word, dup_lines / max(len(lines), 1), repeats * per_word,
                len(set(words)) * per_word, len(CAPITAL.findall(text)) * per_char, sum(map(text.count, "0123456789")) * per_char,
                sum(map(text.count, MARKS)) * per_char, text.count("!") * per_word, n / max(len(lines), 1)]
    return n, chars, symbols, dup_lines, repeats, [float(x) for x in features]


@dataclass
class Trees:
    """All trees in shared node arrays; a leaf is its own child, so descending stops there."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of good quality for each row of ``x``."""
        node = np.broadcast_to(self.roots, (len(x), len(self.roots)))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return self.base + self.value[node].sum(axis=1)


def fit_trees(x: np.ndarray, y: np.ndarray, monotonic: list[int], n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 48, min_weight: float = 2.0, ridge: float = 1.0) -> Trees:
    """Boost shallow trees on the logistic loss.

    Split values come from quantiles.  A split on a monotonic statistic is
    taken only if its two leaf values stand in the allowed order; both sides
    then keep to their side of the middle value, so the order holds for whole
    subtrees.  With one class only, the result is a constant.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T] if len(x) else []
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1) if len(x) else x
    score = np.full(len(x), base)

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows], weight[rows]
        place = len(nodes)
        value = float(np.clip(g.sum() / (h.sum() + ridge), low, high))
        nodes.append([0, 0.0, place, place, rate * value])
        best = (1e-6, None)
        for f in range(x.shape[1]) if level < depth else ():
            gs = np.cumsum(np.bincount(binned[rows, f], g, len(cuts[f]) + 1))
            hs = np.cumsum(np.bincount(binned[rows, f], h, len(cuts[f]) + 1))
            gl, hl, gr, hr = gs[:-1], hs[:-1], gs[-1] - gs[:-1], hs[-1] - hs[:-1]
            vl, vr = np.clip(gl / (hl + ridge), low, high), np.clip(gr / (hr + ridge), low, high)
            gain = gl * vl - (hl + ridge) * vl ** 2 / 2 + gr * vr - (hr + ridge) * vr ** 2 / 2 \
                - (gs[-1] * value - (hs[-1] + ridge) * value ** 2 / 2)
            gain[(hl < min_weight) | (hr < min_weight) | (monotonic[f] * (vr - vl) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, vl[k], vr[k]))
        if best[1]:
            f, k, vl, vr = best[1]
            middle, goes_left = (vl + vr) / 2, binned[rows, f] <= k
            below, above = ((low, middle), (middle, high)) if monotonic[f] > 0 else ((middle, high), (low, middle))
            if not monotonic[f]:
                below = above = (low, high)
            left = grow(rows[goes_left], level + 1, *below)
            right = grow(rows[~goes_left], level + 1, *above)
            nodes[place] = [f, float(cuts[f][k]), left, right, 0.0]
        return place

    def flat() -> Trees:
        f, t, l, r, v = (np.array(c) for c in zip(*nodes)) if nodes else (np.zeros(0) for _ in range(5))
        return Trees(f.astype(int), t, l.astype(int), r.astype(int), v, np.array(roots, int), depth, base)

    for _ in range(n_trees if len(set(y.tolist())) > 1 else 0):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        first = len(nodes)
        roots.append(grow(np.arange(len(x)), 0, -4.0, 4.0))
        tree = flat()
        tree.roots, tree.base = np.array([first]), 0.0
        score += tree.margin(x)
    return flat()


def with_stats(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each row's whole text."""

    def stats(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            yield doc_id, *document_stats(text)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(texts, stats, f"doc_id long, {STATS_SCHEMA}")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Documents with their label (``doc_id, text, label``) for at most ``max_rows`` ids, chosen by a hash of the id.

    Labels without an id or a value are left out; of several for one document the smallest counts.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(F.broadcast(chosen), "doc_id")  # at most max_rows small rows


def fit_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = 10_000) -> Trees:
    """Fit the trees on at most ``max_training_rows`` labelled documents."""

    def stats(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, label in rows:
            yield doc_id, document_stats(text)[-1], label

    found = map_rows(labelled_sample(docs, labels, "quality", max_training_rows), stats,
                     "doc_id long, features array<double>, label int")
    rows = found.groupBy("doc_id").agg(F.min("features"), F.min("label")).sort("doc_id").collect()
    x = np.array([r[1] for r in rows]).reshape(-1, len(FEATURES))
    return fit_trees(x, np.array([r[2] > 0 for r in rows], float), list(FEATURES.values()))


def judge_texts(trees: Trees, min_words: int = 50, max_repeat_percent: int = 50, min_quality: float = 0.5) -> Callable[[list], list[tuple]]:
    """A function that gives each text's counts, whether it fails the plain limits, whether it is kept, and its quality.

    The trees score all texts of a call together.
    """

    def judge(texts: list[str | None]) -> list[tuple]:
        stats = [document_stats(text) for text in texts]
        quality = 1 / (1 + np.exp(-trees.margin(np.array([features for *_, features in stats]).reshape(-1, len(FEATURES)))))
        failed = [n < min_words or 100 * repeats > max_repeat_percent * n for n, *_, repeats, _ in stats]
        return [(*counts, fails, not fails and q >= min_quality, q) for (*counts, _), fails, q in zip(stats, failed, quality.tolist())]

    return judge


def judge_quality(docs: DataFrame, trees: Trees, **limits: float) -> DataFrame:
    """Every row's statistics and verdict.

    A text fails the plain limits (``base_failed``) if it has too few words or
    too many of them stand in repeated three-word windows.  Others are kept if
    the trees give them a quality of at least ``min_quality``.  A null or empty
    text has no words and fails.  Repeated rows get equal verdicts; other
    columns are ignored; an empty table gives an empty one.
    """
    judge = judge_texts(trees, **limits)

    def verdicts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in batched(rows, SCORED_AT_ONCE):
            for (doc_id, _), verdict in zip(chunk, judge([text for _, text in chunk])):
                yield doc_id, *verdict

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_rows(texts, verdicts, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                     "n_repeat_words long, base_failed boolean, kept boolean, quality double")


def keep_quality(docs: DataFrame, trees: Trees, **limits: float) -> DataFrame:
    """The rows that the rules keep, with all their columns."""
    judge = judge_texts(trees, **limits)

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        found = [None if text is None or text != text else text for text in texts]
        return pd.Series([verdict[-2] for chunk in batched(found, SCORED_AT_ONCE) for verdict in judge(list(chunk))], dtype=bool)

    return docs.where(kept(F.col("text").cast("string")))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents with trees fitted on the quality labels."""
    docs = table(spark, tables_dir, "documents")
    return judge_quality(docs, fit_quality(docs, table(spark, tables_dir, "labels")))
