"""Near-duplicate passages across documents, found through compact windows.

Under one hash function, all stretches of a text that share their smallest shingle form one compact
window: ``low <= begin <= at <= end <= high``, with the smallest shingle at ``at``. The windows are the
nodes of the Cartesian tree over the hashed shingles; only those wide enough for ``LEAST_SHINGLES`` are
kept, about ``2 / LEAST_SHINGLES`` of the text for each of ``HASHES`` functions. Windows with equal
smallest shingles meet, each is paired with the earliest, and pairs whose intervals agree under at least
``LEAST_HASHES`` functions are compared shingle by shingle.

The earliest window may belong to a mere variant of a passage that later documents repeat word for word.
So windows also carry fingerprints of ``RUN`` shingles around their smallest one. However a passage lies
around that shingle, one of these runs is wholly inside it. Windows that differ from the earliest in a
run are paired once more, with the earliest window that has the same run.

A passage counts if it has ``LEAST_SHINGLES`` shingles of five words (50 words) and a Jaccard similarity
of 0.8 to its source. A source is the document with the smallest ``doc_id`` that shares the windows or the
text around them; a passage that repeats several such documents has a row for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm.agreement import longest_agreement
from ledgerforge.llm.bit_filter import rows_with_ids
from ledgerforge.llm.storage import read_table, stored, text_slices
from ledgerforge.llm.word_hashes import mix, shingle_hashes, split_words

SHINGLE_WORDS = 5
LEAST_SHINGLES = 46
HASHES, LEAST_HASHES = 5, 2
#: At this cost a stretch counts if at least 8/9 of its shingles are shared: a Jaccard similarity of 0.8.
MISMATCH_COST = 8
DRIFT = 8
#: A run begins so many shingles before the window's smallest one; the longest such runs of which one always fits.
RUN_SHIFTS = (0, 15, 30)
RUN = LEAST_SHINGLES - 15
RUN_BITS = 21
_FUNCTION_BITS = np.uint64(7)
_FACTORS = np.random.default_rng(23).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)


def _sliding(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """``best`` over ``values[i:i + width]`` for every i, beyond the end filled up."""
    size = -(-(len(values) + width) // width) * width
    padded = np.full(size, fill, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = best.accumulate(blocks, axis=1).ravel()
    after = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(after[:len(values)], before[width - 1:width - 1 + len(values)])


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``low, at, high`` of all windows at least ``least`` wide; a value of 0 ends a text.

    An item owns such a window if it is the smallest of some stretch of that width. The neighbours
    that bound a window own windows too, so the tree is built over the owners alone. Of equal items
    closer than ``least`` (a word said over and over) the first stands for all.
    """
    smallest = _sliding(values, least, np.minimum, 0)
    reach = _sliding(smallest[::-1], least, np.maximum, 0)[::-1]
    owners = np.flatnonzero((reach == values) | (values == 0))
    found, stack = [], [(-1, -1)]
    for place, value in zip(owners.tolist(), values[owners].tolist()):
        while stack[-1][1] > value:
            at, _ = stack.pop()
            found.append((stack[-1][0] + 1, at, place - 1))
        if not value:
            stack = [(place, 0)]
        elif stack[-1][1] < value or place - stack[-1][0] >= least:
            stack.append((place, value))
    low, at, high = np.array(found, np.int64).reshape(-1, 3).T
    wide = high - low + 1 >= least
    return low[wide], at[wide], high[wide]


def run_prints(sums: np.ndarray, at: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the runs around ``at``, ``RUN_BITS`` bits each; 0 where a run leaves ``begin:end``.

    ``sums`` are running sums of the shingles' hashes.
    """
    packed = np.zeros(len(at), np.uint64)
    for number, shift in enumerate(RUN_SHIFTS):
        start = at - shift
        inside = (start >= begin) & (start + RUN <= end)
        start = np.where(inside, start, 0)
        print_ = mix(sums[np.where(inside, start + RUN, 0)] - sums[start]) >> np.uint64(64 - RUN_BITS)
        packed |= np.where(inside, np.maximum(print_, np.uint64(1)), np.uint64(0)) << np.uint64(RUN_BITS * number)
    return packed


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All compact windows; the lowest bits of ``key`` are the number of the hash function."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            tokens, first = shingle_hashes(split_words(part.column("text")), SHINGLE_WORDS)
            begins = first[:-1] + np.arange(len(part))
            spaced = np.zeros(len(tokens) + len(part), np.uint64)
            places = np.arange(len(tokens)) + np.repeat(np.arange(len(part)), np.diff(first))
            spaced[places] = tokens
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spaced, dtype=np.uint64)])
            for number, factor in enumerate(_FACTORS):
                spaced[places] = mix(tokens * factor) | np.uint64(1)
                low, at, high = compact_windows(spaced, LEAST_SHINGLES)
                owner = np.searchsorted(begins, at, side="right") - 1
                base = begins[owner]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array((spaced[at] & ~_FUNCTION_BITS | np.uint64(number)).view(np.int64)),
                    "doc_id": part.column("doc_id").take(pa.array(owner)),
                    "low": pa.array((low - base).astype(np.int32)), "at": pa.array((at - base).astype(np.int32)),
                    "high": pa.array((high - base).astype(np.int32)),
                    "runs": pa.array(run_prints(sums, at, base, base + np.diff(first)[owner]).view(np.int64))})


def _beside_earliest(batch: pa.RecordBatch, carried: pa.Table | None, group: str) -> tuple[pa.Table, pa.Table, pa.Table]:
    """Rows beside the first of their ``group``, where that is another document's, and the last group's first row.

    Rows come sorted by group, document and place; ``carried`` is the row that the batch before left.
    """
    rows = pa.Table.from_batches([batch])
    if carried is not None:
        rows = pa.concat_tables([carried, rows]).combine_chunks()
    if not len(rows):
        return rows, rows, carried
    value, doc_id = rows[group].to_numpy(), rows["doc_id"].to_numpy()
    first = np.maximum.accumulate(np.where(np.append(True, value[1:] != value[:-1]), np.arange(len(value)), 0))
    paired = np.flatnonzero(doc_id != doc_id[first])
    return rows.take(pa.array(paired)), rows.take(pa.array(first[paired])), rows.take(pa.array(first[-1:]))


def _pair_rows(own: pa.Table, source: pa.Table, function: pa.Array, run: np.ndarray) -> Iterator[pa.RecordBatch]:
    columns = {name: own[name] for name in ("doc_id", "low", "at", "high")} | {"function": function}
    columns |= {f"source_{name}": source[name] for name in ("doc_id", "low", "at", "high")}
    yield from pa.table(columns | {"run": pa.array(run.view(np.int64))}).combine_chunks().to_batches()


def _with_earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair windows with the first of their key (``run`` is 0).

    For each run in which they differ a further row, as yet without another source, holds a hash of key and run.
    """
    carried = None
    for batch in batches:
        own, source, carried = _beside_earliest(batch, carried, "key")
        key, runs, others = (column.to_numpy().view(np.uint64) for column in (own["key"], own["runs"], source["runs"]))
        function = (key & _FUNCTION_BITS).astype(np.int8)
        yield from _pair_rows(own, source, pa.array(function), np.zeros(len(own), np.uint64))
        for number in range(len(RUN_SHIFTS)):
            bits = np.uint64((1 << RUN_BITS) - 1 << RUN_BITS * number)
            apart = np.flatnonzero((runs & bits != 0) & (runs & bits != others & bits))
            run = mix(key[apart] + mix(runs[apart] & bits)) | np.uint64(1)
            rows = own.take(pa.array(apart))
            yield from _pair_rows(rows, rows, pa.array(function[apart]), run)


def _with_earliest_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on rows that have a source and pair the others with the first of their run."""
    carried = None
    for batch in batches:
        run = batch.column("run").to_numpy()
        yield batch.filter(pa.array(run == 0))
        own, source, carried = _beside_earliest(batch.filter(pa.array(run != 0)), carried, "run")
        yield from _pair_rows(own, source, own["function"], own["run"].to_numpy())


def _agreeing(windows: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches ``low, high, shift`` that windows of enough functions cover in both texts.

    ``windows`` has columns ``low, at, high, source_low, source_at, source_high, function``.
    """
    shift = windows[:, 1] - windows[:, 4]
    order = np.lexsort((windows[:, 1], shift))
    found, group = [], [order[0]]
    for row in [*order[1:], None]:
        if row is not None and shift[row] - shift[group[0]] <= DRIFT:
            group.append(row)
            continue
        own = windows[group]
        if len(set(own[:, 6])) >= LEAST_HASHES:
            found.append((int(own[:, 0].min()), int(own[:, 2].max()), int(np.median(shift[group]))))
        if row is not None:
            group = [row]
    return found


def shared_passages(own: np.ndarray, source: np.ndarray, low: int, high: int, shift: int) -> list[tuple[int, int, int]]:
    """``begin, length, shared`` of the stretches of ``own[low:high + 1]`` that ``source`` repeats."""
    places = np.arange(low, min(high + 1, len(own)))
    equal = np.zeros(len(places), bool)
    for drift in range(-DRIFT, DRIFT + 1):
        other = places - shift + drift
        inside = (other >= 0) & (other < len(source))
        equal[inside] |= own[places[inside]] == source[other[inside]]
    found, waiting = [], [(0, len(places))]
    while waiting:
        begin, end = waiting.pop()
        if end - begin < LEAST_SHINGLES:
            continue
        start, stop = longest_agreement(equal[begin:end], MISMATCH_COST, LEAST_SHINGLES)
        if stop - start < LEAST_SHINGLES:
            continue
        found.append((low + begin + start, stop - start, int(equal[begin + start:begin + stop].sum())))
        waiting += [(begin, begin + start), (begin + stop, end)]
    return found


def _verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in frames:
        found = []
        for begin in range(0, len(rows), 200):
            part = rows.iloc[begin:begin + 200]
            sides = [shingle_hashes(split_words(pa.array(part[name], pa.large_string())), SHINGLE_WORDS)
                     for name in ("text", "source_text")]
            for number, (doc_id, source_id, windows) in enumerate(zip(part["doc_id"], part["source_doc_id"], part["windows"])):
                own, source = (tokens[first[number]:first[number + 1]] for tokens, first in sides)
                for low, high, shift in _agreeing(np.array([list(one.values()) for one in windows])):
                    found += [(doc_id, first_shingle, length + SHINGLE_WORDS - 1, source_id, first_shingle - shift,
                               shared / (2 * length - shared))
                              for first_shingle, length, shared in shared_passages(own, source, low, high, shift)]
        yield pd.DataFrame(found, columns=["doc_id", "first_word", "n_words", "source_doc_id", "source_first_word", "similarity"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (``doc_id, text``) that near-repeat an earlier one.

    Columns: ``doc_id, first_word, n_words, source_doc_id, source_first_word, similarity``; words count
    from 0 and the source's place is exact up to a few inserted words. Null, empty and short texts
    have no passages, nor have rows without ``doc_id``.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    windows = docs.mapInArrow(_windows, "key long, doc_id long, low int, at int, high int, runs long")
    pair = ("doc_id long, low int, at int, high int, function byte, "
            "source_doc_id long, source_low int, source_at int, source_high int, run long")
    pairs = windows.repartition("key").sortWithinPartitions("key", "doc_id", "at").mapInArrow(_with_earliest, pair)
    pairs = pairs.sortWithinPartitions("run", "doc_id", "at").mapInArrow(_with_earliest_run, pair).drop("run")
    pairs = stored(pairs, "window-pairs").groupBy("doc_id", "source_doc_id").agg(
        F.count_distinct("function").alias("functions"), F.collect_set(F.struct(
            "low", "at", "high", "source_low", "source_at", "source_high", "function")).alias("windows"))
    pairs = stored(pairs.where(F.col("functions") >= LEAST_HASHES).drop("functions"), "document-pairs")
    ids = pairs.select(F.explode(F.array("doc_id", "source_doc_id")).alias("id")).distinct()
    texts = stored(rows_with_ids(docs, stored(ids, "paired-documents")).dropDuplicates(["doc_id"]), "paired-texts")
    sources = texts.select(F.col("doc_id").alias("source_doc_id"), F.col("text").alias("source_text"))
    return pairs.join(texts, "doc_id").join(sources, "source_doc_id").select(
        "doc_id", "source_doc_id", "windows", "text", "source_text").mapInPandas(
        _verify, "doc_id long, first_word int, n_words int, source_doc_id long, source_first_word int, "
                 "similarity double").distinct()


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that near-repeats an earlier one in any document."""
    return repeated_passages(read_table(spark, folder, "documents"))
