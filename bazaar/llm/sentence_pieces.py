"""Encoding and decoding with the pieces of a SentencePiece model.

An Aho-Corasick automaton over all pieces reads a word once.  At each position
it gives every piece that ends there, by its output links; each extends the
best split of the text before it, and the best score at the position is kept.
For a unigram model this is the Viterbi path of its scores.  In a BPE model a
piece may follow another only if merging their joint text gives the two again;
one path alone meets this throughout, and it is the one that merging gives.

No piece holds a space after another character, so words are split one by one
and kept: a word is worked out once per worker, not once per occurrence.  If no
piece of the model goes on after a letter with another character, words also
end there, which leaves fewer different ones.

A character that no piece holds becomes its UTF-8 bytes, as does a literal
U+2581, which stands for a space in pieces.  Every text is so decoded exactly.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from bazaar.llm.columns import annotate
from bazaar.llm.word_arrays import WordIds, letter_ends

MODEL = "piece_bpe_32k.model"
SPACE = "\u2581"
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
KEPT_WORDS = 400_000
KEPT_PAIRS = 500_000
NORMAL, BYTE, BPE = 1, 6, 2


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class Pairs(dict):
    """Whether a piece may follow another in a BPE model, by the ids of both; worked out when first asked for."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, pair: int) -> bool:
        self[pair] = follows = self.pieces.may_follow(pair >> 32, pair & 0xFFFFFFFF)
        return follows


class Pieces(WordIds):
    """The pieces of a model, an automaton over them, and the words split so far."""

    def __init__(self, path: str):
        super().__init__(KEPT_WORDS)
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.merges = model.trainer_spec.model_type == BPE
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.texts = [p.piece for p in model.pieces]
        self.scores = [p.score for p in model.pieces]
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.bytes = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in model.pieces]
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        over = re.compile(f"[{LETTERS}][^{LETTERS}]")
        self.cut_letters = not any(map(over.search, self.ids))
        self.pairs = Pairs(self)
        self.spelled = pa.array(self.bytes, pa.large_binary())

    def word_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data), bool)
        cut[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        if self.cut_letters:
            cut[1:] |= letter_ends(data)
        rows = bounds[:-1]
        cut[rows[rows < len(data)]] = True
        return np.flatnonzero(cut)

    def learn(self, new: dict[int, str]) -> None:
        literal = [self.byte_ids[b] for b in SPACE.encode()]
        if len(self.pairs) > KEPT_PAIRS:
            self.pairs.clear()
        for x, word in new.items():
            first, *rest = word.split(SPACE)
            ids = self.split(first.replace(" ", SPACE))
            for part in rest:
                ids += literal + self.split(part.replace(" ", SPACE))
            self.words[x] = array("I", ids).tobytes()

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids, without the space that encoding puts before it."""
        ids = lists.flatten()
        if ids.null_count:
            raise ValueError("an id is null")
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        # the bytes of all pieces lie in a row, so those of a text need no joining
        spelled = self.spelled.take(ids)
        bounds = np.frombuffer(spelled.buffers()[1], np.int64)[np.concatenate([[0], np.cumsum(sizes)])]
        texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), spelled.buffers()[2]])
        texts = pc.utf8_slice_codeunits(texts.cast(pa.large_string()), 1)
        return pc.if_else(pc.is_valid(lists), texts, pa.scalar(None, texts.type))

    def split(self, word: str) -> list[int]:
        """The ids of a word; characters without a piece of their own stand alone as bytes."""
        if self.characters.issuperset(word):
            return self.best_path(word)
        ids, start = [], 0
        for at, character in enumerate(word):
            if character not in self.characters:
                ids += self.best_path(word[start:at]) + [self.byte_ids[b] for b in character.encode()]
                start = at + 1
        return ids + self.best_path(word[start:])

    def best_path(self, word: str) -> list[int]:
        """The pieces of the best path to the end of a word, all of whose characters are pieces."""
        if self.merges:
            return self.merged_path(word)
        size = len(word) + 1
        best, last, lengths = [0.0] + [None] * (size - 1), [-1] * size, [0] * size
        scores = self.scores
        for end, (piece, length) in self.automaton.iter(word):
            end += 1
            before = best[end - length]
            if before is None:
                continue
            score = before + scores[piece]
            if best[end] is None or score > best[end]:
                best[end], last[end], lengths[end] = score, piece, length
        ids, at = [], size - 1
        while at:
            ids.append(last[at])
            at -= lengths[at]
        return ids[::-1]

    def merged_path(self, word: str) -> list[int]:
        """The path on which each piece may follow the one before it, as merging gives it."""
        last, pairs = [-1] * (len(word) + 1), self.pairs
        for end, (piece, length) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                start = end - length
                if not start or last[start] >= 0 and pairs[last[start] << 32 | piece]:
                    last[end] = piece
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= len(self.texts[last[at]])
        return ids[::-1]

    def may_follow(self, first: int, second: int) -> bool:
        pair = [self.texts[first], self.texts[second]]
        return self.merge("".join(pair)) == pair

    def merge(self, text: str) -> list[str]:
        """Neighbours joined by best score, leftmost first, for the text of two pieces."""
        parts = list(text)
        while True:
            joint = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not joint:
                return parts
            at = min(joint)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]


@cache
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _encode(path: str, piece: pa.RecordBatch) -> dict[str, pa.Array]:
    texts = piece.column("text")
    # a text begins with a space of its own, which decoding takes off again
    spaced = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
    ids, sizes = load_pieces(path).encode(spaced)
    cuts = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    found = pa.ListArray.from_arrays(cuts, pa.array(ids.astype(np.int32)), mask=pc.is_null(texts))
    return {"ids": found, "n_ids": pa.array(sizes)}


def _decode(path: str, column: str, piece: pa.RecordBatch) -> dict[str, pa.Array]:
    return {"decoded": load_pieces(path).decode(piece.column(column)).cast(pa.string())}


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` with the piece ``ids`` of each text and their number ``n_ids``.

    The empty text has no ids and a null text has null.  Columns of these names
    are replaced.  The model file is read by every worker at the same path.
    """
    return annotate(docs, "ids array<int>, n_ids long", partial(_encode, model or default_model()))


def decode_ids(encoded: DataFrame, model: str | None = None, column: str = "ids") -> DataFrame:
    """``encoded`` with the text that its ids stand for as ``decoded``."""
    return annotate(encoded, "decoded string", partial(_decode, model or default_model(), column), column)
