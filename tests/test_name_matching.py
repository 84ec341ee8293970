"""Name matching against a comparison with every clean name."""

from __future__ import annotations

import random

from ledgerforge.operators.name_matching import match_people, trace_outcome


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_matches_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)

    def name():
        return draw.choice([None] + ["".join(draw.choices("aбX ", k=draw.randint(0, 4))) for _ in range(20)])

    people = [(number, name(), name(), name(), name()) for number in range(1000)]
    people += [(1000 + number, last, first, first, last) for number, first, last, *_ in people[:100]]
    frame = spark.createDataFrame(people, "id long, first_name string, last_name string, own_first string, own_last string")
    clean = {(own_first, own_last) for *_, own_first, own_last in people if own_first is not None and own_last is not None}
    names = frame.selectExpr("own_first AS first_name", "own_last AS last_name")
    found = match_people(frame, names).withColumn("outcome", trace_outcome("own_first", "own_last")).collect()
    assert len(found) == len(people)
    distances: dict = {}
    for row in found:
        key = (row.first_name, row.last_name)
        if key not in distances:
            distances[key] = [] if None in key else [
                (min(edits(key[0], a) + edits(key[1], b), edits(key[0], b) + edits(key[1], a)), (a, b)) for a, b in clean]
        least = min((distance for distance, _ in distances[key]), default=9)
        nearest = [pair for distance, pair in distances[key] if distance == least] if least < 2 else []
        assert (row.distance, row.candidates) == (least if nearest else None, len(nearest)), row
        wanted = ("unmatched" if not nearest else "ambiguous" if len(nearest) > 1
                  else "correct" if nearest[0] == (row.own_first, row.own_last) else "wrong")
        assert row.outcome == wanted
