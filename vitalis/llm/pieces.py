"""Byte-pair encoding with a sentencepiece model, in time linear in the text."""

from __future__ import annotations

import os
import re
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: What a worker remembers: words with their ids, and pairs of pieces. A full
#: store starts anew, so neither memory nor results depend on the corpus.
KNOWN_WORDS = 1 << 17
KNOWN_PAIRS = 1 << 19
LONG_WORD = 64

NORMAL, UNUSED, USER_DEFINED, BYTE = 1, 5, 4, 6


class PieceEncoder:
    """Encodes and decodes exactly as the sentencepiece library does with the
    same merge-type (BPE) model, without begin or end ids.

    The encoding of a text ends in one particular piece, and what precedes
    that piece is the encoding of the text before it. So one pass finds the
    last piece of every prefix, among the vocabulary's matches that end there:
    it is the one that may follow the last piece of the prefix before it. The
    ids are then read backwards."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or any(p.type in (UNUSED, USER_DEFINED) for p in proto.pieces):
            raise ValueError("only merge-type models without unused or user-defined pieces are supported")
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.names = [p.piece for p in proto.pieces]
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if proto.trainer_spec.byte_fallback else None
        self.unknown_id = self.library.unk_id()
        self.alphabet = {p for p in self.ids if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # Unless a piece holds a space after another character, a text falls
        # at its spaces into words that are encoded apart.
        self.separable = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.spaced = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")
        self.runs = re.compile(f"([{re.escape(''.join(sorted(self.alphabet)))}]+)|(.)", re.S)
        self.follows: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """The definition of the encoding: merge the best-scored neighbours,
        the leftmost of equals, until none can be. For short texts."""
        parts, none = list(text), float("-inf")
        score = lambda k: self.scores.get(parts[k] + parts[k + 1], none)
        pairs = [score(k) for k in range(len(parts) - 1)]
        while pairs and (best := max(pairs)) > none:
            k = pairs.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            for changed in range(max(k - 1, 0), min(k + 1, len(pairs))):
                pairs[changed] = score(changed)
        return parts

    def may_follow(self, last: int, piece: int) -> bool:
        """Whether the two pieces side by side stay as they are."""
        pair = last * len(self.names) + piece
        if pair not in self.follows:
            if len(self.follows) >= KNOWN_PAIRS:
                self.follows.clear()
            a, b = self.names[last], self.names[piece]
            self.follows[pair] = self.merged(a + b) == [a, b]
        return self.follows[pair]

    def _encode_run(self, run: str) -> list[int]:
        """Ids of a run of characters that are all in the vocabulary."""
        last, sizes = [-1] * (len(run) + 1), [0] * (len(run) + 1)
        follows, width = self.follows, len(self.names)
        for end, (piece, size) in self.automaton.iter(run):
            end += 1
            if last[end] < 0:
                fits = end == size
                if not fits:
                    before = last[end - size]
                    fits = follows.get(before * width + piece)
                    if fits is None:
                        fits = self.may_follow(before, piece)
                if fits:
                    last[end], sizes[end] = piece, size
        ids, end = [], len(run)
        while end:
            ids.append(last[end])
            end -= sizes[end]
        return ids[::-1]

    def _encode_word(self, word: str) -> list[int]:
        if self.alphabet.issuperset(word):
            return self._encode_run(word)
        ids: list[int] = []
        for run, other in self.runs.findall(word):
            if run:
                ids += self._encode_run(run)
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in other.encode()]
            elif not ids or ids[-1] != self.unknown_id:
                ids.append(self.unknown_id)
        return ids

    def encode(self, text: str) -> list[int]:
        text = self.library.normalize(text)
        if not self.separable:
            return self._encode_word(text)
        first, *words = text.split(SPACE)
        if "" in words:
            words = self.spaced.findall(text)
        ids, known = self._encode_word(first), self.known
        for word in words:
            found = known.get(word)
            if found is None:
                found = tuple(self._encode_word(SPACE + word))
                if len(word) < LONG_WORD:
                    if len(known) >= KNOWN_WORDS:
                        known.clear()
                    known[word] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@cache
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each worker process and model."""
    return PieceEncoder(model)


def default_model_path(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_pieces(docs: DataFrame, model_path: str | None = None, text: str = "text",
                ids: str = "piece_ids", decoded: str = "decoded_text") -> DataFrame:
    """`docs` with each whole text's ids (array of int) and the text that
    those ids decode to; columns of these names are replaced.

    A null text counts as empty, and an empty text has no ids. The model file
    is read here and travels with the job, so executors need no copy of it."""
    with open(model_path or default_model_path(), "rb") as file:
        model = file.read()

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        encoded, texts_again = [], []
        for text in texts:
            found = encoder.encode(text.as_py() or "")
            texts_again.append(encoder.decode(found))
            encoded.append(np.array(found, np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(encoded, pa.list_(pa.int32())), pa.array(texts_again, pa.string())], ["ids", "decoded"]
        )

    found = "_pieces"
    return (
        docs.withColumn(found, pieces(F.col(text)))
        .withColumn(ids, F.col(f"{found}.ids")).withColumn(decoded, F.col(f"{found}.decoded")).drop(found)
    )
