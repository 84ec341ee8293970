"""Document quality from a convolutional network over bytes.

Learned filters ``WIDTH`` bytes wide slide over the whole text in steps of ``STRIDE``. Their answers
are max-pooled inside overlapping chunks of ``2 * HALF`` steps, each chunk passes a small hidden
layer, and the mean and the maximum over all chunks give one probability. The hidden layer also sees
what a chunk lacks, such as the variety that repeated words don't have. Training is plain numpy on
a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.labelled_texts import AdaGrad, held_out, sigmoid, training_sample
from ledgerforge.llm.storage import free_name, read_table, text_slices
from ledgerforge.llm.word_hashes import text_bytes

WIDTH, STRIDE, HALF = 6, 3, 128
FILTERS, HIDDEN = 16, 12
TRAINING_ROWS, STEPS, BATCH, RATE = 6000, 1500, 24, 0.05
REJECT_BELOW = 0.3


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte windows (one row a step), where each half chunk begins, and each text's first half chunk.

    Texts are followed by ``WIDTH`` zero bytes, so every text has a window and none spans two texts.
    """
    data, offsets = text_bytes(texts)
    sizes = -(-(np.diff(offsets) + WIDTH) // STRIDE) * STRIDE
    begins = np.concatenate([[0], np.cumsum(sizes)])
    padded = np.zeros(begins[-1] + WIDTH, np.uint8)
    padded[np.arange(len(data)) + np.repeat(begins[:-1] - offsets[:-1], np.diff(offsets))] = data
    windows = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[:begins[-1]:STRIDE]
    steps = sizes // STRIDE
    halves = -(-steps // HALF)
    first = np.concatenate([[0], np.cumsum(halves)])
    inside = np.arange(first[-1]) - np.repeat(first[:-1], halves)
    return windows, np.repeat(begins[:-1] // STRIDE, halves) + inside * HALF, first


def _chunks(pooled: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join each half chunk with the next of the same text; also which of the two is stronger."""
    after = np.minimum(np.arange(1, len(pooled) + 1), np.repeat(first[1:] - 1, np.diff(first)))
    return np.maximum(pooled, pooled[after]), np.where(pooled >= pooled[after], np.arange(len(pooled))[:, None], after[:, None])


def _answers(net: dict[str, np.ndarray], windows: np.ndarray) -> np.ndarray:
    total = net["filters"][0][windows[:, 0]]
    for place in range(1, WIDTH):
        total += net["filters"][place][windows[:, place]]
    return total


def train(texts: pa.Array, wanted: np.ndarray, steps: int = STEPS, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the net; returns its parameters by name. Without rows it answers one half for any text."""
    random = np.random.default_rng(seed)
    net = {"filters": random.normal(0, 0.4, (WIDTH, 256, FILTERS)), "floor": np.zeros(FILTERS),
           "hidden": random.normal(0, 0.3, (FILTERS, HIDDEN)), "hidden_floor": np.zeros(HIDDEN) + 0.1,
           "output": random.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1)}
    net = {name: value.astype(np.float32) for name, value in net.items()}
    if not len(wanted):
        return net | {"output": net["output"] * 0}
    optimiser = AdaGrad(net, RATE)
    for _ in range(steps):
        rows = random.choice(len(wanted), min(BATCH, len(wanted)), replace=False)
        windows, begins, first = _windows(texts.take(pa.array(rows)))
        answers = _answers(net, windows)
        pooled = np.maximum.reduceat(answers, begins, axis=0)
        chunk, source = _chunks(pooled, first)
        active = np.tanh(chunk + net["floor"])
        hidden = np.maximum(active @ net["hidden"] + net["hidden_floor"], 0)
        counts, owner = np.diff(first), np.repeat(np.arange(len(rows)), np.diff(first))
        most = np.maximum.reduceat(hidden, first[:-1], axis=0)
        document = np.hstack([np.add.reduceat(hidden, first[:-1], axis=0) / counts[:, None], most])
        error = (sigmoid(document @ net["output"] + net["bias"]) - wanted[rows]) / len(rows)
        back = error[:, None] * net["output"]
        is_most = hidden == most[owner]
        ties = np.add.reduceat(is_most, first[:-1], axis=0, dtype=np.float32)
        to_hidden = (back[:, :HIDDEN] / counts[:, None])[owner] + np.where(is_most, (back[:, HIDDEN:] / ties)[owner], 0)
        to_hidden *= hidden > 0
        to_chunk = (to_hidden @ net["hidden"].T) * (1 - active * active)
        filters = np.zeros_like(net["filters"])
        ends = np.append(begins[1:], len(windows))
        chosen, column = np.nonzero(np.abs(to_chunk) > 1e-7)
        half = source[chosen, column]
        needed, where = np.unique(half, return_inverse=True)
        best = np.array([answers[begins[h]:ends[h]].argmax(axis=0) + begins[h] for h in needed]).reshape(-1, FILTERS)
        step = best[where, column]
        for place in range(WIDTH):
            np.add.at(filters[place], (windows[step, place], column), to_chunk[chosen, column])
        optimiser.step({"filters": filters, "floor": to_chunk.sum(axis=0), "hidden": active.T @ to_hidden,
                        "hidden_floor": to_hidden.sum(axis=0), "output": document.T @ error, "bias": np.array([error.sum()])})
    return net


def quality_scores(net: dict[str, np.ndarray], texts: pa.Array) -> np.ndarray:
    """Probability of good quality for each whole text; null is empty."""
    if not len(texts):
        return np.zeros(0)
    windows, begins, first = _windows(texts)
    chunk, _ = _chunks(np.maximum.reduceat(_answers(net, windows), begins, axis=0), first)
    hidden = np.maximum(np.tanh(chunk + net["floor"]) @ net["hidden"] + net["hidden_floor"], 0)
    document = np.hstack([np.add.reduceat(hidden, first[:-1], axis=0) / np.diff(first)[:, None],
                          np.maximum.reduceat(hidden, first[:-1], axis=0)])
    return sigmoid(document @ net["output"] + net["bias"])


def with_quality(docs: DataFrame, labels: DataFrame, score: str, rows: int = TRAINING_ROWS) -> DataFrame:
    """All columns of ``docs`` and the column ``score``: the probability that the text is good."""
    sample = training_sample(docs, labels, "quality", rows)
    net = train(sample["text"].combine_chunks(), sample["wanted"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(net)
    place = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(quality_scores(shared.value, part.column(place)), pa.float64())],
                    names=[*part.schema.names, score])

    return docs.mapInArrow(scored, docs.select("*", F.lit(0.0).alias(score)).schema)


def drop_poor(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents whose probability of good quality is at least ``REJECT_BELOW``, columns unchanged."""
    score = free_name(docs, "quality_score")
    return with_quality(docs, labels, score, rows).where(F.col(score) >= REJECT_BELOW).drop(score)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; ``predicted`` is 1 from ``REJECT_BELOW`` on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return with_quality(docs, read_table(spark, folder, "labels"), "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))
