"""Toxicity scores from a convolutional text classifier over hashed word embeddings.

Words are hashed into ``BUCKETS`` buckets. Those that at least ``LEAST_TEXTS`` training texts use have
an embedding; all other words share a blank one, so the net can't learn texts by their rare words. Filters one, two and three words wide slide over the
whole text; the strongest answer of each filter feeds one logistic unit. The net is trained in
numpy on a bounded sample of labelled rows, with ``HIDDEN_SHARE`` of the words blanked at each step. Scoring is a sum of table look-ups: each filter's
product with every embedding is computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.labelled_texts import AdaGrad, held_out, sigmoid, training_sample
from ledgerforge.llm.storage import read_table, stored, text_slices
from ledgerforge.llm.word_hashes import split_words

BUCKETS, LEAST_TEXTS, DIMENSIONS, FILTERS, WIDTHS = 1 << 20, 4, 12, 8, (1, 2, 3)
TRAINING_ROWS, STEPS, BATCH, RATE = 8000, 1500, 32, 0.1
HIDDEN_SHARE = 0.4
TEXTS_AT_ONCE = 200
#: A power of two, so that scores and thresholds compare as their bins do.
SCORE_BINS = 1024


def embedding_numbers(texts: pa.Array) -> np.ndarray:
    """For each bucket the number of its embedding, 0 (blank) if too few of the texts use it."""
    counts = np.zeros(BUCKETS, np.int32)
    for begin in range(0, len(texts), TEXTS_AT_ONCE):
        part = texts.slice(begin, TEXTS_AT_ONCE)
        words = split_words(part, loose=True)
        keyed = np.unique((words.hashes % np.uint64(BUCKETS)).astype(np.int64)
                          + BUCKETS * np.repeat(np.arange(len(part)), words.counts()))
        counts += np.bincount(keyed % BUCKETS, minlength=BUCKETS).astype(np.int32)
    used = counts >= LEAST_TEXTS
    return np.where(used, np.cumsum(used), 0).astype(np.int32)


def word_buckets(texts: pa.Array, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding numbers of all words, with two blanks (0) after each text, and where texts begin."""
    words = split_words(texts, loose=True)
    buckets = numbers[words.hashes % np.uint64(BUCKETS)]
    begins = words.first[:-1] + 2 * np.arange(len(texts))
    padded = np.zeros(len(buckets) + 2 * len(texts) + 2, np.int64)
    padded[np.arange(len(buckets)) + 2 * np.repeat(np.arange(len(texts)), words.counts())] = buckets
    return padded, begins


def train(texts: pa.Array, wanted: np.ndarray, steps: int = STEPS, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the net; returns its parameters by name. Without rows it answers one half for any text."""
    random = np.random.default_rng(seed)
    numbers = embedding_numbers(texts)
    net = {"embeddings": random.normal(0, 0.3, (int(numbers.max()) + 1, DIMENSIONS)).astype(np.float32),
           "output": random.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32), "bias": np.zeros(1, np.float32)}
    for width in WIDTHS:
        net[f"filters{width}"] = random.normal(0, 0.5, (width, DIMENSIONS, FILTERS)).astype(np.float32)
        net[f"floor{width}"] = np.zeros(FILTERS, np.float32)
    net["embeddings"][0] = 0
    if not len(wanted):
        return net | {"output": net["output"] * 0, "numbers": numbers}
    tokens = []
    for begin in range(0, len(texts), TEXTS_AT_ONCE):
        buckets, begins = word_buckets(texts.slice(begin, TEXTS_AT_ONCE), numbers)
        tokens += [part.copy() for part in np.split(buckets[:-2], begins[1:])]
    groups = [np.flatnonzero(wanted == value) for value in np.unique(wanted)]
    share = np.array([len(group) / len(wanted) for group in groups])
    optimiser = AdaGrad(net, RATE)
    for _ in range(steps):
        rows = np.concatenate([random.choice(group, BATCH // len(groups)) for group in groups])
        weight = np.repeat(share * len(groups), BATCH // len(groups)) / len(rows)
        pooled, places = np.zeros((len(rows), len(net["output"])), np.float32), []
        for number, row in enumerate(rows):
            own = np.append(tokens[row], [0, 0])
            own = np.where(random.random(len(own)) < HIDDEN_SHARE, 0, own)
            vectors, count, found = net["embeddings"][own], len(tokens[row]), []
            for at, width in enumerate(WIDTHS):
                answers = sum(vectors[o:o + count] @ net[f"filters{width}"][o] for o in range(width) if o < len(own))
                best = answers.argmax(axis=0)
                pooled[number, at * FILTERS:(at + 1) * FILTERS] = answers[best, np.arange(FILTERS)] + net[f"floor{width}"]
                found.append([np.take(own, best + o, mode="clip") for o in range(width)])
            places.append(found)
        active = np.maximum(pooled, 0)
        error = (sigmoid(active @ net["output"] + net["bias"]) - wanted[rows]) * weight
        back = (error[:, None] * net["output"] * (pooled > 0)).astype(np.float32)
        gradients = {"output": active.T @ error + 1e-5 * net["output"], "bias": np.array([error.sum()]),
                     "embeddings": np.zeros_like(net["embeddings"])}
        for at, width in enumerate(WIDTHS):
            best = np.array([found[at] for found in places]).transpose(1, 0, 2)
            own = back[:, at * FILTERS:(at + 1) * FILTERS]
            filters, change = net[f"filters{width}"], np.zeros_like(net[f"filters{width}"])
            for o in range(width):
                change[o] = np.einsum("nfd,nf->df", net["embeddings"][best[o]], own)
                np.add.at(gradients["embeddings"], best[o], own[:, :, None] * filters[o].T)
            gradients[f"filters{width}"], gradients[f"floor{width}"] = change, own.sum(axis=0)
        gradients["embeddings"][0] = 0
        optimiser.step(gradients)
    return net | {"numbers": numbers}


class Scorer:
    """Scores whole texts with trained parameters."""

    def __init__(self, net: dict[str, np.ndarray]):
        self.net = net
        self.answers = {width: [net["embeddings"] @ part for part in net[f"filters{width}"]] for width in WIDTHS}

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        buckets, begins = word_buckets(texts, self.net["numbers"])
        count, pooled = len(buckets) - 2, []
        for width in WIDTHS:
            total = self.answers[width][0][buckets[:count]]
            for o in range(1, width):
                total += self.answers[width][o][buckets[o:o + count]]
            pooled.append(np.maximum.reduceat(total, begins, axis=0) + self.net[f"floor{width}"])
        return sigmoid(np.maximum(np.hstack(pooled), 0) @ self.net["output"] + self.net["bias"])


def label_counts(scores: DataFrame, labels: DataFrame, trained: list[int]) -> pd.DataFrame:
    """Labelled rows outside the test fold by ``lang``, score ``bin`` and whether the net was ``trained`` on them.

    ``n_rows`` counts them and ``n_toxic`` those labelled toxic.
    """
    ids = scores.sparkSession.createDataFrame([(number,) for number in trained], "trained_id long")
    known = labels.where(~held_out() & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("wanted"))
    return known.join(scores, "doc_id").join(F.broadcast(ids), F.col("doc_id") == F.col("trained_id"), "left").groupBy(
        F.coalesce("lang", F.lit("")).alias("lang"), F.floor(F.col("score") * SCORE_BINS).cast("int").alias("bin"),
        F.col("trained_id").isNotNull().alias("trained")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("wanted").alias("n_toxic")).toPandas()


def language_thresholds(counts: pd.DataFrame, least_rows: int = 50) -> dict[str, float]:
    """For each language the score that separates its labelled rows with the best F1 measure.

    ``counts`` are those of ``label_counts``. Rows the net was trained on count only where the others are
    fewer than ``least_rows`` or have one label only; languages where all rows are use 0.5.
    """
    found = {}
    for name, own in counts.groupby("lang"):
        for rows in (own[~own["trained"]], own):
            bins = rows.groupby("bin")[["n_rows", "n_toxic"]].sum().sort_index(ascending=False)
            total, toxic = bins["n_rows"].sum(), bins["n_toxic"].sum()
            if total < least_rows or not 0 < toxic < total:
                continue
            measure = (2 * bins["n_toxic"].cumsum() / (bins["n_rows"].cumsum() + toxic)).to_numpy()
            best = np.flatnonzero(measure == measure.max())[-1]
            below = bins.index[best + 1] + 1 if best + 1 < len(bins) else 0
            found[str(name)] = float(bins.index[best] + below) / (2 * SCORE_BINS)
            break
    return found


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted``, ``threshold`` and ``toxic`` for every document.

    ``predicted`` compares the score with 0.5; ``toxic`` with the threshold calibrated for the
    document's language on all labelled rows outside the test fold. The score itself depends on nothing but the text; null and wordless
    texts all get the score of an empty text.
    """
    sample = training_sample(docs, labels, "toxic", rows)
    wanted = sample["wanted"].to_numpy()
    net = train(sample["text"].combine_chunks(), wanted)
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "lang": part.column("lang"),
                    "score": pa.array(scorer.scores(part.column("text")), pa.float64())})

    scores = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").mapInArrow(
        score, "doc_id long, lang string, score double"), "toxicity-scores")
    thresholds = language_thresholds(label_counts(scores, labels, sample["doc_id"].unique().to_pylist()))
    known = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair]) if thresholds else None
    threshold = F.lit(0.5) if known is None else F.coalesce(F.try_element_at(known, F.coalesce("lang", F.lit(""))), F.lit(0.5))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        threshold.alias("threshold"), (F.col("score") >= threshold).alias("toxic"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
