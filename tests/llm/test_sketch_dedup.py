"""Fast similarity sketches, and near copies found with them against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerforge.llm import sketch_dedup
from ledgerforge.llm.similarity_sketch import BINS, short_forms, sketches
from tests.llm.conftest import sentence


def test_every_bin_fills_and_equal_bins_estimate_the_similarity():
    draw = np.random.default_rng(3)
    sizes, shared = [1, 2, 30, 400, 5000], []
    for size in sizes:
        for part in (0.0, 0.5, 0.9, 1.0):
            common = draw.integers(0, 2**52, int(size * part), dtype=np.uint64)
            shared += [np.unique(np.concatenate([common, draw.integers(0, 2**52, size - len(common), dtype=np.uint64)]))
                       for _ in range(2)]
    found = sketches(np.concatenate(shared), np.concatenate([[0], np.cumsum([len(own) for own in shared])]))
    assert (found != np.uint64(2**64 - 1)).all()
    forms = short_forms(found)
    for place in range(0, len(shared), 2):
        a, b = shared[place:place + 2]
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((forms[place] == forms[place + 1]).sum() / BINS - true) < 0.15


@pytest.fixture(scope="module")
def family():
    """Made-up near copies of a few texts, at similarities on both sides of the threshold, in chains and with ties."""
    draw = random.Random(8)
    found = {}
    for start in range(0, 120, 40):
        words = sentence(draw, 160).split(" ")
        for number in range(start, start + 40):
            if number % 4:
                words = list(words)
                for place in draw.sample(range(len(words)), draw.randint(0, 5)):
                    words[place] = sentence(draw, 1)
            found[number] = " ".join(words) if number % 9 else " ".join(words).upper()
    return found | {200: None, 201: "", 202: " \n", 203: "one two", 204: "One\ttwo", 205: "one", 206: sentence(draw, 30000)}


def all_pairs(texts: dict) -> set[tuple]:
    sets = {}
    for number, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[number] = {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    label = {number: number for number in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {number: low if own == high else own for number, own in label.items()}
    return {(number, len(sets[number]), label[number], number == label[number]) for number in texts}


def test_classes_equal_all_pairs_also_in_small_blocks(spark, family, monkeypatch):
    rows = [(number, text, "x", 1) for number, text in family.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key string, source int").repartition(3)
    wanted = all_pairs(family)
    assert 3 < len({row[2] for row in wanted if row[0] < 120}) < 100
    assert {tuple(row) for row in sketch_dedup.near_copy_classes(frame).collect()} == wanted
    for name, size in {"BLOCK_SHINGLES": 900, "BLOCK_DOCUMENTS": 5, "CELL_SKETCHES": 3}.items():
        monkeypatch.setattr(sketch_dedup, name, size)
    assert {tuple(row) for row in sketch_dedup.near_copy_classes(frame).collect()} == wanted


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (9, "A b c d"), (8, "q")]
    found = sketch_dedup.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, None, True)] * 2 + [(7, 2, 7, True)] * 2 + [(9, 2, 7, False), (8, 1, 8, True)], key=str)


def test_no_documents(spark):
    assert sketch_dedup.near_copy_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
