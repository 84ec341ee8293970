"""Exact, near, line and passage duplicates against brute force."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ledgerforge.llm import exact_dedup, jaccard_join, line_dedup
from ledgerforge.llm.compact_windows import repeated_passages
from ledgerforge.llm.line_dedup import drop_repeated_lines
from tests.llm.conftest import sentence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def classes(texts):
    sets = {number: shingles(text) for number, text in texts.items()}
    label = {number: number for number in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {number: low if own == high else own for number, own in label.items()}
    return {(number, len(sets[number]), label[number]) for number in texts}


def test_copies_match_a_plain_grouping(docs, texts):
    groups = {}
    for number, text in texts.items():
        groups.setdefault((text or "").translate(LOWER), []).append(number)
    wanted = {(number, max(group), len(group), number == max(group)) for group in groups.values() for number in group}
    for bits in (exact_dedup.MAX_FILTER_BITS, 1 << 17):
        found = exact_dedup.find_copies(docs, bits).drop("digest").collect()
        assert {tuple(row) for row in found} == wanted and len(found) == len(texts)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(max(group) for group in groups.values())


def test_similarity_classes_match_all_pairs(docs, texts, monkeypatch):
    wanted = classes(texts)
    assert {tuple(row) for row in jaccard_join.similarity_classes(docs).collect()} == wanted
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 4)
    assert {tuple(row) for row in jaccard_join.similarity_classes(docs).collect()} == wanted


def test_repeated_lines_match_a_sequential_model(spark):
    base = ["a line that is long enough to count", "another line that many documents share"]
    rows = [(1, base[0]), (2, base[0][:-1] + "\nshort\n" + base[1]), (3, base[1] + "\n" + base[0]), (4, None),
            (5, base[1].replace("many", "mony") + "\nshort\n\nshirt\n"), (6, "an entirely different line of text"), (7, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("removed_lines", F.lit("taken"))
    found = {row.doc_id: (row.text, row[3]) for row in drop_repeated_lines(frame).collect()}
    assert found == {1: (base[0], 0), 2: ("short\n" + base[1], 1), 3: ("", 2), 4: (None, 0), 5: ("\nshirt\n", 2),
                     6: ("an entirely different line of text", 0), 7: ("", 0)}


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((place for place, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_random_lines_match_a_sequential_model(spark):
    draw, pool = random.Random(7), []
    for _ in range(60):
        pool.append("".join(draw.choices("aab é", k=draw.randint(15, 30))))
        for _ in range(draw.randint(0, 4)):
            line, place = draw.choice(pool[-3:]), draw.randint(0, 14)
            pool.append(line[:place] + draw.choice(["", "a", "x"]) + line[place + draw.randint(0, 1):])
    rows = [(draw.randint(0, 50), "\n".join(draw.choices(pool + [""], k=draw.randint(1, 6)))) for _ in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.xxhash64("text"))
    found = drop_repeated_lines(frame).collect()
    earlier, wanted = [], {}
    for doc_id, version, text in sorted({(row.doc_id, row.version, row.text) for row in frame.collect()}):
        kept = []
        for line in text.split("\n"):
            if not line or not any(line == other or min(len(line), len(other)) >= 20 and within_one_edit(line, other)
                                   for other in earlier):
                kept.append(line)
            earlier += [line] if line else []
        wanted[doc_id, version] = "\n".join(kept)
    assert len(found) == len(rows) and {(row.doc_id, row.version): row.text for row in found} == wanted


def test_only_lines_that_share_a_half_are_compared(spark, monkeypatch):
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcdefgh", k=40)) for _ in range(8000)]
    lines += [line[:-1] + "x" for line in lines[:2000]]
    compared, search = [], line_dedup._shared_variants
    monkeypatch.setattr(line_dedup, "_shared_variants", lambda texts: compared.append(texts.count()) or search(texts))
    frame = spark.createDataFrame([(number, "\n".join(lines[number::20])) for number in range(20)], "doc_id long, text string")
    assert sum(row.removed_lines for row in drop_repeated_lines(frame).collect()) == 2000
    assert compared == [4000]


def test_shared_passage_is_found_and_clean_texts_are_not(docs):
    found = repeated_passages(docs).collect()
    pairs = {(row.doc_id, row.source_doc_id) for row in found}
    assert (81, 80) in pairs and (91, 3) in pairs
    passage = next(row for row in found if row.doc_id == 81)
    assert passage.first_word == 0 and passage.n_words == 70 and passage.source_first_word == 30
    assert not {number for pair in pairs for number in pair} & ({*range(60), 96} - {3})


def test_passages_with_one_replaced_word_are_found_wherever_it_is(spark):
    draw = random.Random(5)
    rows = []
    for place in range(0, 60, 3):
        words = sentence(draw, 60).split(" ")
        changed = [*words[:place], "other", *words[place + 1:]]
        rows += [(2 * place, " ".join(words)), (2 * place + 1, " ".join(changed))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.source_doc_id) for row in found} == {(2 * place + 1, 2 * place) for place in range(0, 60, 3)}
    assert all(row.n_words >= 50 and row.similarity >= 0.8 for row in found)


def test_exact_repeats_are_found_behind_earlier_variants(spark):
    draw, rows, wanted = random.Random(6), [], set()
    for number in range(0, 40 * 12, 12):
        passage = sentence(draw, 60).split(" ")
        for variant in range(10):
            words = list(passage)
            for place in draw.sample(range(60), 4):
                words[place] = sentence(draw, 1)
            rows.append((number + variant, " ".join([sentence(draw, 40), *words, sentence(draw, 40)])))
        rows += [(number + later, " ".join([sentence(draw, 40), *passage, sentence(draw, 40)])) for later in (10, 11)]
        wanted.add((number + 11, number + 10))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {(row.doc_id, row.source_doc_id) for row in found if row.n_words == 60 and row.similarity == 1}
    assert whole <= wanted and len(whole) >= 0.9 * len(wanted)


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    for result in (exact_dedup.find_copies(none), exact_dedup.drop_copies(none), drop_repeated_lines(none),
                   jaccard_join.similarity_classes(none), repeated_passages(none)):
        assert result.count() == 0
