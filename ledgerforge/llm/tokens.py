"""Token ids of whole texts from public tokenizer files, with encoded pieces remembered per worker.

A space before a character that isn't white space always begins a new piece in the tokenizers used
here, so texts are cut there and each piece is encoded once per worker. The joined ids equal those
of the whole text, at a fraction of the time. At most ``REMEMBERED`` pieces are held; others are
encoded again when they return.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

REMEMBERED = 1_000_000
#: How byte-level vocabularies given as ranks split a text before merging bytes.
RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_SPACE_BEFORE_SPACE = re.compile(r" \s| \Z")
#: A word of Latin or Cyrillic letters, and closing marks, which tokenizers with word ends split off as one more word.
_PLAIN_PIECE = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁҊ-ӿ]+)([!-&(-/:-@\\[-^`{-~]*)")
_SMALL_LETTERS = re.compile("[a-z]+")
_JOINED_WORDS = 500


class RankEncoder:
    """Encodes whole texts with a byte-level vocabulary given as lines of token and rank."""

    def __init__(self, definition: str):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, definition.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        return [self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes() if text else b""
                for text in texts]


class PieceEncoder:
    """Encodes texts with a tokenizer given as JSON, piece by piece."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.lead = " " if encoded(tokenizer, [" a"]) != encoded(tokenizer, ["a"]) else ""
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        cut = [(_BETWEEN_WORDS.split(text) if _SPACE_BEFORE_SPACE.search(text) else text.split(" "))
               if text else [""] for text in texts]
        begins = encoded(self.tokenizer, [pieces.pop(0) for pieces in cut])
        missing = list(set().union(*cut).difference(self.known))
        found = dict(zip(missing, encoded(self.tokenizer, [self.lead + piece for piece in missing])))
        if len(self.known) + len(found) <= REMEMBERED:
            self.known.update(found)
            find = self.known.__getitem__
        else:
            known = self.known
            find = lambda piece: found[piece] if piece in found else known[piece]
        return [begin + b"".join(map(find, pieces)) for begin, pieces in zip(begins, cut)]


class WordEncoder:
    """Encodes texts with a tokenizer given as JSON that marks word ends and drops white space.

    Arrow cuts the texts at white space and numbers the different pieces, so that Python handles each
    piece once for many texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        #: Ids of words and of pieces made of them, in one table to keep memory low.
        self.known: dict[str, bytes] = {}
        self.lower = encoded(tokenizer, ["A"]) == encoded(tokenizer, ["a"])
        self.ends_word = word_ends(tokenizer)
        self.plain_letters = tokenizer.normalizer is None or tokenizer.normalizer.normalize_str(ascii_lowercase) == ascii_lowercase
        self.plain_letters &= tokenizer.pre_tokenizer is not None and [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(ascii_lowercase)] == [ascii_lowercase]

    def _new_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words: the model takes small ASCII letters as they are, others go many at once, told apart by their word ends."""
        found = {}
        if self.plain_letters:
            tokenize = self.tokenizer.model.tokenize
            found = {word: np.array([token.id for token in tokenize(word)], "<u4").tobytes()
                     for word in filter(_SMALL_LETTERS.fullmatch, words)}
        others = [word for word in words if word not in found]
        groups = [others[at:at + _JOINED_WORDS] for at in range(0, len(others), _JOINED_WORDS)]
        for group, ids in zip(groups, encoded(self.tokenizer, [" ".join(group) for group in groups])):
            cuts = (4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 4).tolist()
            if len(cuts) == len(group):
                found.update(zip(group, [ids[begin:end] for begin, end in zip([0, *cuts], cuts)]))
        return found

    def _new_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces not seen before and of their words; pieces that differ only by case or closing marks share a word's."""
        plain = [(piece, *match.groups()) for piece in pieces if (match := _PLAIN_PIECE.fullmatch(piece))]
        if self.lower:
            plain = [(piece, word.lower(), marks) for piece, word, marks in plain]
        parts = {part for _, *parts in plain for part in parts if part}
        found = self._new_words(parts.difference(self.known))
        ids = {"": b""} | {part: self.known[part] for part in parts.intersection(self.known)} | found
        found.update((piece, ids[word] + ids[marks]) for piece, word, marks in plain if word in ids and marks in ids)
        others = [piece for piece in pieces if piece not in found]
        return found | dict(zip(others, encoded(self.tokenizer, others)))

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        ids = list(map(self.known.get, pieces))
        missing = [place for place, one in enumerate(ids) if one is None]
        found = self._new_pieces([pieces[place] for place in missing])
        for place in missing:
            ids[place] = found[pieces[place]]
        if len(self.known) + len(found) > REMEMBERED:
            self.known = {}
        if len(found) <= REMEMBERED:
            self.known.update(found)
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        column = pa.array(texts, pa.large_string()).fill_null("")
        if self.lower:
            # Beside other characters a capital may combine with an accent that its small letter joins.
            column = pc.if_else(pc.string_is_ascii(column), pc.ascii_lower(column), column)
        cut = pc.ascii_split_whitespace(column)
        coded = cut.flatten().dictionary_encode()
        ids, piece = self._piece_ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), coded.indices.to_numpy()
        sizes = np.array([len(one) // 4 for one in ids], np.int64)
        begins, size = (np.cumsum(sizes) - sizes)[piece], sizes[piece]
        ends = np.append(0, np.cumsum(size))
        joined = np.frombuffer(b"".join(ids), "<u4")[np.repeat(begins - ends[:-1], size) + np.arange(ends[-1])]
        cuts = ends[np.append(0, np.cumsum(pc.list_value_length(cut).to_numpy()))]
        return [joined[begin:end].tobytes() for begin, end in zip(cuts, cuts[1:])]


def encoded(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    """Ids of each text, encoded as a whole."""
    return [np.array(one.ids, "<u4").tobytes() for one in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def word_ends(tokenizer: Tokenizer) -> np.ndarray:
    """Whether each id of the vocabulary ends a word."""
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
    return ends


def json_encoder(definition: str) -> PieceEncoder | WordEncoder:
    """The encoder that suits how a tokenizer given as JSON treats white space."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    spaced, *alone = encoded(tokenizer, [" \ta \n\r\v\fb ", "a", "b"])
    return (WordEncoder if word_ends(tokenizer).any() and spaced == b"".join(alone) else PieceEncoder)(tokenizer)


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> PieceEncoder | WordEncoder | RankEncoder:
    """One encoder per worker process and tokenizer file."""
    return json_encoder(definition) if definition.lstrip().startswith("{") else RankEncoder(definition)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
