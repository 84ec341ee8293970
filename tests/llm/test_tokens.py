"""Packing and the token store against the tokenizers themselves."""

from __future__ import annotations

import os
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerforge.llm.coded_ids import CodedIds, encode_ids
from ledgerforge.llm.packing import packed_documents
from ledgerforge.llm.storage import stored
from ledgerforge.llm.token_store import encode_corpus, ids_crc32, read_documents, shard_starts, tokens_at
from ledgerforge.llm.tokens import text_encoder, tokenizer_file


def ids_of(name: str, texts: dict, end: int) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {number: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")
            for number, text in texts.items()}


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_coded_ids_round_trip_and_random_access(size):
    ids = np.random.default_rng(size).choice([3, 255, 256, 49_407, 65_536, 2**32 - 1], size).astype(np.uint32)
    coded = CodedIds(encode_ids(ids))
    assert len(coded) == size and (coded.all() == ids).all()
    assert [coded[place] for place in range(0, size, 7)] == ids[::7].tolist()


def test_store_returns_every_id_in_order(docs, texts):
    wanted, start = {}, 0
    for number, ids in sorted(ids_of("word_bpe_49k.json", texts, 1).items()):
        wanted[number] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    shards = stored(encode_corpus(docs, tokenizer_file("word_bpe_49k.json"), shard_tokens=3000), "test-store")
    assert shards.count() > 3
    found = read_documents(shards, "crc", "long", pa.int64(), ids_crc32).collect()
    assert {row.doc_id: tuple(row[1:]) for row in found} == wanted


def test_single_tokens_are_read_from_their_shards(docs, texts):
    ids = np.concatenate([own for _, own in sorted(ids_of("word_bpe_49k.json", texts, 1).items())])
    shards = stored(encode_corpus(docs, tokenizer_file("word_bpe_49k.json"), shard_tokens=3000), "test-store")
    places = [0, 1, 2999, 3000, len(ids) // 2, len(ids) - 1]
    starts = shard_starts(shards)
    assert tokens_at(shards, starts, [*places, len(ids), -1]) == {place: int(ids[place]) for place in places}
    assert tokens_at(shards, starts, []) == {}


def test_rows_without_id_are_stored_first(spark):
    rows = spark.createDataFrame([(5, "b"), (None, "a a"), (None, None)], "doc_id long, text string")
    shards = stored(encode_corpus(rows, tokenizer_file("word_bpe_49k.json")), "test-store")
    found = read_documents(shards, "crc", "long", pa.int64(), ids_crc32).orderBy("start").collect()
    assert [row.doc_id for row in found] == [None, None, 5] and sorted(row.n_tokens for row in found) == [1, 2, 3]


def test_known_words_are_not_encoded_again_at_line_ends(monkeypatch):
    encoder = text_encoder(tokenizer_file("word_bpe_49k.json"))
    tokenizer, seen = encoder.tokenizer, []
    first, = encoder.encode(["the cat sat ."])
    monkeypatch.setattr(encoder, "tokenizer", SimpleNamespace(
        model=tokenizer.model,
        encode_batch_fast=lambda texts, **options: seen.extend(texts) or tokenizer.encode_batch_fast(texts, **options)))
    assert encoder.encode(["The\ncat\n\nSat."]) == [first]
    assert seen == []


def test_pieces_encoded_together_equal_those_encoded_alone():
    letters = "abcİßéñжΩ漢ŉ'’.,;:!?)(-1²\u0301"
    draw = np.random.default_rng(5)
    text = " ".join("".join(draw.choice(list(letters), draw.integers(1, 7))) for _ in range(20000))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = text_encoder(tokenizer_file("word_bpe_49k.json")).encode([text])[0]
    assert np.frombuffer(found, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_id_once(docs, texts):
    wanted = ids_of("byte_bpe_50k.json", texts, 0)
    rows = packed_documents(docs).collect()
    seen, sequences = dict.fromkeys(texts, 0), {}
    for row in sorted(rows, key=lambda one: (one.doc_id, one.start)):
        ids = wanted[row.doc_id]
        assert row.start == seen[row.doc_id] and row.doc_tokens == len(ids)
        assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
        seen[row.doc_id] += row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert seen == {number: len(ids) for number, ids in wanted.items()}
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024
