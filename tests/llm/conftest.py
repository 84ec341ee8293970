"""Small document tables made up for the tests of the training-data operators."""

from __future__ import annotations

import random

import pytest

from ledgerforge.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(random_: random.Random, words: int) -> str:
    return " ".join("".join(random_.choice("abcdefghiklmnoprstuvw") for _ in range(random_.randint(3, 8)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts with copies, near copies, a shared passage, ties, nulls and a very long one."""
    draw = random.Random(4)
    found: dict[int, str | None] = {number: sentence(draw, draw.randint(20, 200)) for number in range(60)}
    base = sentence(draw, 150).split(" ")
    for number in range(60, 75):
        words = list(base)
        for place in draw.sample(range(150), draw.randint(0, 4)):
            words[place] = "changed"
        found[number] = " ".join(words)
    passage = sentence(draw, 70)
    found |= {80: sentence(draw, 30) + " " + passage, 81: passage + " " + sentence(draw, 40)}
    found |= {90: found[3].upper(), 91: found[3], 92: None, 93: "", 94: " \n\t ", 95: "Ünïcode  two\n\n spaces ",
              96: sentence(draw, 9000), 97: "one two", 98: "one  two"}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as ``documents`` with an extra column whose name operators might use themselves."""
    rows = [(number, text, "en", "web", len(text or "")) for number, text in texts.items()]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS digest", "source AS hash")
    return stored(frame.repartition(3), "test-documents")
