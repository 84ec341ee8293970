"""URL rules, benchmark overlaps and the two classifiers."""

from __future__ import annotations

import random

import pandas as pd

from ledgerforge.llm.decontamination import drop_contaminated, find_overlaps
from ledgerforge.llm.quality import with_quality
from ledgerforge.llm.toxicity import language_thresholds, score_toxicity
from ledgerforge.llm.url_filter import judge_urls
from tests.llm.conftest import sentence


def test_longest_rule_decides_and_models_judge_the_rest(spark):
    urls = ["http://a.example.net/en/1", "http://a.example.net/de/1", "http://net/x", "http://badnet/x", "http://x.net",
            "HTTP://WWW.Example.COM/de/1?q#f", "http://a.org/fr/", "http://a.org/FR/", None, "no scheme", "", "http://"]
    good = [f"http://calm.org/fr/{number}" for number in range(40)]
    bad = [f"http://casino.net/win/{number}" for number in range(40)]
    rows = list(enumerate([*urls, *good, *bad, "http://calm.org/en/7", "http://casino.com/win/7", urls[0]]))
    found = {row.page_id: row for row in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert len(found) == len(rows)
    assert [found[number].rule for number in range(12)] == [
        "example.net/en/", "net/", "net/", None, None, "example.com/de/", "org/fr/", None, None, None, None, None]
    assert (found[5].host, found[5].path) == ("www.example.com", "/de/1")
    assert [(found[number].host, found[number].path) for number in (8, 9, 10, 11)] == [("", "")] * 4
    assert found[len(urls) + 80].verdict == "allow" and found[len(urls) + 81].verdict == "block"


def test_leaks_with_replaced_words_are_found(spark, docs):
    draw = random.Random(9)
    items = [sentence(draw, size) for size in (12, 40, 60)]
    changed = items[2].split(" ")
    for place in (7, 21, 40):
        changed[place] = "other"
    leaks = [(200, "Before, " + items[0].upper() + "! after"), (201, " ".join(changed)), (202, items[1][:40]), (203, None)]
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, "short")], "item_id long, text string")
    frame = docs.select("doc_id", "text").unionByName(spark.createDataFrame(leaks, "doc_id long, text string"))
    assert {(row.doc_id, row.item_id) for row in find_overlaps(frame, benchmark).collect()} == {(200, 0), (201, 2)}
    assert drop_contaminated(frame, benchmark).count() == frame.count() - 2


def test_short_items_are_found_with_any_fifth_of_their_words_replaced(spark):
    draw = random.Random(3)
    items, leaks = [], []
    for size, count in ((10, 2), (15, 2), (15, 3), (20, 4)):
        for _ in range(60):
            words = sentence(draw, size).split(" ")
            items.append((len(items), " ".join(words)))
            for place in draw.sample(range(size), count):
                words[place] = "other"
            leaks.append((len(leaks), f"{sentence(draw, 12)} {' '.join(words)} {sentence(draw, 12)}"))
    found = find_overlaps(spark.createDataFrame(leaks, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(number, number) for number in range(len(items))}


def test_whole_short_items_are_found_like_by_a_plain_search(spark, docs):
    draw = random.Random(12)
    items = [(size, sentence(draw, size)) for size in range(1, 10)]
    leaks = [(300 + size, f"{sentence(draw, 3)} {text.title()}, {sentence(draw, 4)}") for size, text in items]
    leaks += [(400, " ".join(items[5][1].split(" ")[:-1])), (401, items[6][1]), (402, items[6][1] + "x")]
    frame = docs.select("doc_id", "text").unionByName(spark.createDataFrame(leaks, "doc_id long, text string"))
    texts = {row.doc_id: f" {row.text or ''} ".lower().replace(",", "") for row in frame.collect()}
    wanted = {(doc_id, size) for doc_id, text in texts.items() for size, item in items if size >= 5 and f" {item} " in text}
    found = find_overlaps(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id) for row in found} == wanted and len(wanted) == 6
    assert all(row.n_words == row.n_equal == row.item_length for row in found)


def labelled(spark, mark):
    """Made-up texts of which every third one holds the marked word or style."""
    draw = random.Random(2)
    texts = [(number, mark(sentence(draw, 40), number % 3 == 0), "en") for number in range(600)]
    docs = spark.createDataFrame([*texts, (900, None, None), (901, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(number, int(number % 3 == 0)) for number in range(600)], "doc_id long, label int")
    return docs, labels


def test_toxicity_is_learnt_from_words(spark):
    docs, labels = labelled(spark, lambda text, bad: text + " stupidword " + text[:20] if bad else text)
    rows = score_toxicity(docs, labels.withColumnRenamed("label", "toxic")).collect()
    tested = [row for row in rows if row.held_out and row.doc_id < 600]
    assert len(rows) == 602 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.predicted == (row.doc_id % 3 == 0) for row in tested) / len(tested) > 0.95


def test_thresholds_count_labelled_rows_beyond_the_training_sample(spark):
    docs, labels = labelled(spark, lambda text, bad: text + " stupidword " + text[:20] if bad else text)
    rows = score_toxicity(docs, labels.withColumnRenamed("label", "toxic"), rows=40).collect()
    assert {row.threshold for row in rows if row.doc_id < 600} != {0.5}


def test_thresholds_leave_out_trained_rows_where_others_suffice():
    columns = ["lang", "bin", "trained", "n_rows", "n_toxic"]
    rows = [("en", 900, True, 500, 500.0), ("en", 100, True, 500, 0.0), ("en", 300, False, 30, 30.0),
            ("en", 99, False, 30, 0.0), ("de", 900, True, 60, 60.0), ("de", 99, False, 20, 0.0), ("fr", 5, True, 9, 4.0)]
    assert language_thresholds(pd.DataFrame(rows, columns=columns)) == {"en": 400 / 2048, "de": 1000 / 2048}


def test_quality_is_learnt_from_bytes(spark):
    docs, labels = labelled(spark, lambda text, good: text if good else text.replace(" ", "$$ "))
    rows = with_quality(docs, labels.withColumnRenamed("label", "quality"), "score").collect()
    assert len(rows) == 602
    right = [(row.score >= 0.3) == (row.doc_id % 3 == 0) for row in rows if row.doc_id < 600]
    assert sum(right) / len(right) > 0.95
