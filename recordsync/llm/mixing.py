"""Mixing documents so that domains reach target shares of all tokens.

A document belongs to every domain to some degree: a classifier fitted on a
table of labelled documents gives its probabilities.  Each document then gets a
rate, at least 0, such that the expected tokens of every domain add up to its
target.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from recordsync.llm.batches import in_chunks, map_rows
from recordsync.llm.features import distinct_places, fit_softmax, predict, word_features
from recordsync.llm.tables import run_folder, spare_name, table, written
from recordsync.llm.tokens import TokenCounter, counter, default_tokenizer, tokenizer_definition

#: Shares of all tokens by domain.
TARGETS = {"clean": 0.9, "poor": 0.05, "toxic": 0.05}
#: Characters of texts that a task reads together.
READ_CHARS = 32 << 20


def read_texts(texts: list[str], counter: TokenCounter) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's number of tokens and its features; a word is looked at once, however many of the texts hold it."""
    split = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
    coded, ends = split.flatten().dictionary_encode(), split.offsets.to_numpy()
    words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    tokens = np.fromiter(counter.count_words(words), np.int64, len(words))
    packed, sizes = array("H"), array("q")
    for found in map(word_features, words):
        packed.extend(found)
        sizes.append(len(found))
    flat, sizes = np.array(packed, "<u2"), np.array(sizes, np.int64)
    starts = np.cumsum(sizes) - sizes
    # Most words have up to three places; those of long runs are looked up one by one.
    places, long = np.stack([flat[starts], flat[starts + 1], flat[starts + sizes - 1]], axis=1), sizes > 3
    empty = words.index("") if "" in words else -1
    for text, start, end in zip(texts, ends[:-1].tolist(), ends[1:].tolist()):
        held = np.sort(codes[start:end])
        held = held[held != empty]
        distinct = held[np.diff(held, prepend=-1) > 0]
        found = [places[distinct].ravel(), *(flat[starts[k]:starts[k] + sizes[k]] for k in distinct[long[distinct]])]
        n_tokens = int(tokens[held].sum()) if counter.goes_by_word(text) else counter.count(text)
        yield n_tokens, distinct_places(np.concatenate(found), len(distinct), len(held))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from quality and toxicity labels."""
    domain = F.when(F.col("toxic") > 0, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") > 0, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def domain_posteriors(docs: DataFrame, labelled: DataFrame, domains: list[str], folder: str, tokenizer: str,
                      max_training_rows: int = 10_000) -> DataFrame:
    """``doc_id, text_hash, n_tokens, posterior`` for every row, in the order of ``domains``.

    The classifier is fitted on at most ``max_training_rows`` labelled
    documents, chosen by a hash.  Tokens are those of the tokenizer file, as in
    packing.
    """
    definition = tokenizer_definition(tokenizer)

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        for chunk in in_chunks(rows, READ_CHARS):
            read = read_texts([text or "" for _, text, _ in chunk], counter(definition))
            for (doc_id, _, text_hash), (n_tokens, places) in zip(chunk, read):
                yield doc_id, text_hash, n_tokens, places.tobytes()

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("text").cast("string")))
    rows = written(map_rows(texts, describe, "doc_id long, text_hash long, n_tokens long, words binary", lambda row: 100 + len(row[3])), f"{folder}/features")
    known = (labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains))
             .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("domain").alias("domain"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows))
    sample = rows.join(F.broadcast(known), "doc_id").groupBy("doc_id").agg(F.min("words"), F.min("domain")).sort("doc_id").collect()
    weights, offsets = fit_softmax([r[1] for r in sample], np.array([domains.index(r[2]) for r in sample], int), len(domains))

    def classify(found: Iterator[tuple]) -> Iterator[tuple]:
        while chunk := list(islice(found, 1024)):
            for row, p in zip(chunk, predict([r[3] for r in chunk], weights, offsets).tolist()):
                yield *row[:3], p

    return written(map_rows(rows, classify, "doc_id long, text_hash long, n_tokens long, posterior array<double>"), f"{folder}/posteriors")


def rate_after(steps: list[np.ndarray], n_domains: int) -> Column:
    """A document's rate after the given steps: from 1, each moves it against its domains' surplus, never below 0."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate - sum(F.col("posterior")[k] * float(step[k]) for k in range(n_domains)))
    return rate


def fit_rates(posteriors: DataFrame, shares: np.ndarray, max_steps: int = 20, tolerance: float = 1e-3) -> Column:
    """Rates that bring the domains' expected tokens to their shares.

    Projected-gradient least squares: every step sums the expected tokens by
    domain over all documents, moves each rate along the gradient, scaled by
    how much the domains overlap, and cuts it off at 0.  Only these sums reach
    the driver.  The whole amount is set so that the domain with the largest
    share is used once.
    """
    n, steps, goal = len(shares), [], None
    p = [F.col("posterior")[k] for k in range(n)]
    for _ in range(max_steps):
        rate = rate_after(steps, n)
        held = posteriors.select("n_tokens", "posterior", rate.alias("rate"))
        tokens = [F.sum(F.col("n_tokens") * F.col("rate") * p[k]) for k in range(n)]
        overlap = [F.sum(F.col("n_tokens") * p[j] * p[k]) for j in range(n) for k in range(n)]
        sums = np.array([x or 0.0 for x in held.agg(*tokens, *overlap).first()])
        if goal is None:
            main = int(shares.argmax())
            goal = shares * sums[main] / shares[main]
        surplus = sums[:n] - goal
        if np.abs(surplus).max() <= tolerance * max(goal.sum(), 1):
            break
        steps.append(np.linalg.lstsq(sums[n:].reshape(n, n), surplus, rcond=1e-9)[0])
    return rate_after(steps, n)


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every row's domains, rate and number of copies to take.

    Returns ``doc_id, text_hash, n_tokens, posterior, rate, copies``.
    ``copies`` is the rate rounded up or down by a hash of the document,
    however near a whole number it is, so that the tokens come out right on
    average and rare domains do not vanish.  Null and empty texts have no
    tokens and get a rate like others.  Repeated rows get equal rates.  A
    domain without documents stays empty.  Other columns are ignored; an empty
    table gives an empty one.
    """
    domains = sorted(targets)
    posteriors = domain_posteriors(docs, labelled, domains, folder, tokenizer or default_tokenizer())
    shares = np.array([targets[d] for d in domains]) / sum(targets.values())
    rated = posteriors.withColumn("rate", fit_rates(posteriors, shares))
    draw = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return rated.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def take_mixture(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], folder: str, tokenizer: str | None = None) -> DataFrame:
    """The documents as often as the mixture takes them, all columns kept."""
    mixed = mix_documents(docs, labelled, targets, folder, tokenizer)
    chosen = written(mixed.where("copies > 0").select(F.coalesce("doc_id", F.lit(0)).alias("mix_id"), F.col("text_hash").alias("mix_hash"), "copies")
                     .dropDuplicates(["mix_id", "mix_hash"]), f"{folder}/copies")
    columns, key, number, copies = docs.columns, spare_name(docs, "text_hash"), spare_name(docs, "number"), spare_name(docs, "copies")
    docs = docs.withColumns({key: F.xxhash64(F.col("text").cast("string")), number: F.coalesce(F.col("doc_id").cast("long"), F.lit(0))})
    taken = docs.join(chosen.withColumnRenamed("copies", copies), (F.col(key) == F.col("mix_hash")) & (F.col(number) == F.col("mix_id")))
    return taken.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(*(docs[c] for c in columns))


def mixed_documents(spark: SparkSession, tables_dir: str, targets: dict[str, float] | None = None) -> DataFrame:
    """Rates for all documents, with domains taken from the labels."""
    return mix_documents(table(spark, tables_dir, "documents"), label_domains(table(spark, tables_dir, "labels")),
                         targets or TARGETS, run_folder(spark, "mixed_documents"))
