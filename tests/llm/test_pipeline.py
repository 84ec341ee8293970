"""All stages in a row on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import sentence


def test_stages_keep_clean_documents_and_drop_the_others(spark, tmp_path):
    draw = random.Random(11)
    good = {number: sentence(draw, 60).capitalize() + "." for number in range(400)}
    poor = {number: "CLICK!!! $$$ " * draw.randint(5, 30) + sentence(draw, 3) for number in range(1000, 1400)}
    items = [(0, sentence(draw, 30)), (1, None)]
    copies = {2000: good[5].upper(), 2001: good[6] + " more", 2002: f"{sentence(draw, 40)} {items[0][1]} {sentence(draw, 40)}"}
    rows = [(number, text, "en", "web", 1, "x") for number, text in (good | poor | copies).items()]
    rows += [(3000, None, None, None, None, None), (3001, "", "en", "web", 0, "y"), rows[7]]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long, copy_digest_of string"),
        "labels": ([(number, int(number < 400), 0) for number in [*good, *poor]], "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id long, text string")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {row.doc_id for row in packed}
    assert not kept & {*poor, 2002} and len(kept & {5, 2000}) == len(kept & {6, 2001}) == 1
    assert len(kept & {*good}) >= 0.98 * len(good)
    for doc_id in kept & {*good}:
        own = [row for row in packed if row.doc_id == doc_id]
        assert sum(row.length for row in own) == own[0].doc_tokens
