"""SentencePiece encoding by Viterbi over an Aho-Corasick automaton, and decoding.

The automaton holds all pieces of the vocabulary. One pass over a text
reports, at every position, each piece that ends there (the automaton's
output links), and each of them may improve the best score of a
segmentation up to that position. Characters outside the vocabulary are
spelled with byte pieces, so that decoding gives back every text exactly.

A byte-pair vocabulary scores its pieces by the order in which they were
merged, and such ranks can't be added up. The Viterbi pass reads them as
frequencies that fall with the rank, so a piece gains ``-log(100 + rank)``.
Its ids then differ from those of the merge order for some words, while texts
take no more pieces.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from agrilens.llm.common import texts_of

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_WORDS = 200_000


class Pieces(dict):
    """Encoder and decoder of one vocabulary file; as a dict, the ids of the words seen so far.

    No piece crosses the start of a word or a line break, so the best
    segmentation of a text is that of its words in a row.
    """

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.automaton = ahocorasick.Automaton()
        self.byte_ids = [0] * 256
        self.spelled: list[bytes] = []
        scores = [model.get_score(i) for i in range(model.get_piece_size())]
        if all(s <= 0 and s == int(s) for s in scores):  # merge ranks
            scores = [-math.log(100 - s) for s in scores]
        lowest, crossing = 0.0, False
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            self.spelled.append(piece.replace(SPACE, " ").encode())
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.spelled[i] = bytes([int(piece[3:5], 16)])
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.spelled[i] = b""
            else:
                self.automaton.add_word(piece, (i, len(piece), scores[i]))
                lowest = min(lowest, scores[i])
                crossing |= SPACE in piece.lstrip(SPACE) or "\n" in piece
        self.automaton.make_automaton()
        self.unknown = lowest - 10
        self.words = None if crossing else re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def best(self, word: str) -> list[int]:
        """The ids of the highest-scoring segmentation; ties go to the piece that starts first."""
        score = [0.0] + [-1e300] * len(word)
        back: list[tuple[int, int]] = [(0, -1)] * (len(word) + 1)
        at = 0  # positions up to here are final

        def spell(to: int) -> None:  # a character may always be spelled in bytes
            nonlocal at
            while at < to:
                at += 1
                if score[at - 1] + self.unknown > score[at]:
                    score[at], back[at] = score[at - 1] + self.unknown, (at - 1, -1)

        for end, (i, size, gain) in self.automaton.iter(word):
            if at < end:
                spell(end)
            start = end + 1 - size
            if score[start] + gain > score[end + 1]:
                score[end + 1], back[end + 1] = score[start] + gain, (start, i)
        spell(len(word))
        ids: list[int] = []
        end = len(word)
        while end:
            start, i = back[end]
            ids += [i] if i >= 0 else [self.byte_ids[b] for b in reversed(word[start:end].encode("utf-8", "replace"))]
            end = start
        return ids[::-1]

    def __missing__(self, word: str) -> bytes:
        found = np.array(self.best(word), np.int32).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids as native 32-bit integers. A text begins with a space that decoding removes."""
        if not text:
            return b""
        if SPACE in text:  # the mark for spaces itself must be spelled in bytes
            mark = np.array([self.byte_ids[b] for b in SPACE.encode()], np.int32).tobytes()
            return mark.join(self.joined(part) for part in (" " + text).split(SPACE))
        return self.joined(" " + text)

    def joined(self, text: str) -> bytes:
        text = text.replace(" ", SPACE)
        if self.words is None:
            return np.array(self.best(text), np.int32).tobytes()
        return b"".join(map(self.__getitem__, self.words.findall(text)))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


@functools.lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``ids``, ``n_ids`` and ``exact``: whether decoding
    the ids gives the text. A null or empty text has no ids. Repeated rows
    are encoded each, an empty table gives an empty result, and other
    columns are ignored.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model_path)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = texts_of(batch)
                coded = [vocabulary.encode(t) for t in texts]
                exact = [vocabulary.decode(np.frombuffer(c, np.int32).tolist()) == t for c, t in zip(coded, texts)]
                size = np.array([len(c) // 4 for c in coded], np.int32)
                ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32)),
                                               pa.array(np.frombuffer(b"".join(coded), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), ids, pa.array(size), pa.array(exact, pa.bool_())],
                    ["doc_id", "ids", "n_ids", "exact"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, ids array<int>, n_ids int, exact boolean")
