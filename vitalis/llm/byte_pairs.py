"""Byte-level byte-pair encoding by ranks, in time linear in the text."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each match is encoded apart: contractions, then letters, digits or other
#: signs with at most one space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No match goes on past a space that follows something else, so long texts
#: are split a segment at a time.
BREAK = regex.compile(r"(?<=\S) ")
SEGMENT = 1 << 20
#: What a worker remembers: words with their ids, and pairs of tokens. A full
#: store starts anew, so neither memory nor results depend on the corpus.
KNOWN_WORDS = 1 << 19
KNOWN_PAIRS = 1 << 19
LONG_WORD = 64


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens with their ranks: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class BytePairEncoder:
    """Encodes and decodes exactly as the tiktoken library does with the same
    ranks and `SPLIT`, without special tokens. Ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        if missing := [b for b in range(256) if bytes([b]) not in ranks]:
            raise ValueError(f"the ranks lack {len(missing)} single bytes")
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.merged(token) == [token]:
                self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT).findall
        self.follows: dict[int, bool] = {}
        self.known = _KnownWords(self)

    def merged(self, data: bytes) -> list[bytes]:
        """The definition of the encoding: merge the neighbours of lowest rank,
        the leftmost of equals, until none can be. For short data."""
        parts, none = [data[k : k + 1] for k in range(len(data))], float("inf")
        rank = lambda k: self.ranks.get(parts[k] + parts[k + 1], none)
        pairs = [rank(k) for k in range(len(parts) - 1)]
        while pairs and (best := min(pairs)) < none:
            k = pairs.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            for changed in range(max(k - 1, 0), min(k + 1, len(pairs))):
                pairs[changed] = rank(changed)
        return parts

    def may_follow(self, last: int, token: int) -> bool:
        """Whether the two tokens side by side stay as they are."""
        if len(self.follows) >= KNOWN_PAIRS:
            self.follows.clear()
        a, b = self.tokens[last], self.tokens[token]
        found = self.follows[last << 32 | token] = self.merged(a + b) == [a, b]
        return found

    def encode_word(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        whole = self.ranks.get(data)
        return [whole] if whole is not None else Prefixes(self, data).ids()

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned 32-bit integers."""
        return b"".join(b"".join(map(self.known.__getitem__, self.split(part))) for part in _segments(text))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _KnownWords(dict):
    """Words with their packed ids; encodes those it doesn't hold."""

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encoder.encode_word(word.encode()), "<u4").tobytes()
        if len(word) < LONG_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Prefixes:
    """The last token of every prefix of some bytes that are encoded as one.

    The encoding of the bytes up to any place ends in one particular token,
    and what precedes that token is the encoding of the bytes before it. So
    the last token of a prefix is the one match of the vocabulary ending there
    that may follow the last token of the prefix before it, and ids are read
    backwards. Entries depend on earlier bytes only, so that appending keeps
    them all, and an edit changes them no further than its effect reaches."""

    def __init__(self, encoder: BytePairEncoder, data: bytes = b""):
        # The automaton reads text, so each byte stands as the character of its number.
        self.encoder, self.data = encoder, data.decode("latin-1")
        self.last, self.sizes = [-1], [0]
        self._fill(len(self.data))

    def _fill(self, stop: int) -> None:
        """Add the entries of the prefixes up to `stop` bytes."""
        last, sizes, follows, may_follow = self.last, self.sizes, self.encoder.follows, self.encoder.may_follow
        filled = len(last)
        for end, (token, size) in self.encoder.automaton.iter(self.data, max(filled - self.encoder.longest, 0), stop):
            if end + 1 == filled:
                if end >= size:
                    before = last[filled - size]
                    fits = follows.get(before << 32 | token)
                    if not (may_follow(before, token) if fits is None else fits):
                        continue
                last.append(token)
                sizes.append(size)
                filled += 1

    def append(self, data: bytes) -> None:
        self.data += data.decode("latin-1")
        self._fill(len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put `data` in the place of the bytes from `start` to before `stop`."""
        last, sizes, longest = self.last[stop + 1 :], self.sizes[stop + 1 :], self.encoder.longest
        self.data = self.data[:start] + data.decode("latin-1") + self.data[stop:]
        del self.last[start + 1 :], self.sizes[start + 1 :]
        edited = start + len(data)
        self._fill(edited)
        # Once as many entries as the longest token has bytes are what they
        # were, all later ones are too.
        for old in range(0, len(last), longest):
            self._fill(min(edited + old + longest, len(self.data)))
            if self.last[edited + old + 1 :] == last[old : old + longest]:
                self.last += last[old + longest :]
                self.sizes += sizes[old + longest :]
                return

    def ids(self) -> list[int]:
        ids, end = [], len(self.data)
        while end:
            ids.append(self.last[end])
            end -= self.sizes[end]
        return ids[::-1]


def _segments(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > SEGMENT and (cut := BREAK.search(text, start + SEGMENT)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@cache
def _encoder(ranks: bytes) -> BytePairEncoder:
    """One encoder for each worker process and rank file."""
    return BytePairEncoder(read_ranks(ranks))


def default_ranks_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_tokens(docs: DataFrame, ranks_path: str | None = None, text: str = "text",
                tokens: str = "tokens", decoded: str = "decoded_bytes") -> DataFrame:
    """`docs` with each whole text's ids and the bytes that those decode to;
    columns of these names are replaced.

    Ids are packed into binary as little-endian unsigned 32-bit integers, the
    form in which training reads them from files. A null text counts as empty,
    and an empty text has no ids. Every row is encoded by itself, so repeated
    rows, ties and long texts need nothing special. The rank file is read here
    and travels with the job, so executors need no copy of it."""
    with open(ranks_path or default_ranks_path(), "rb") as file:
        ranks = file.read()

    @F.arrow_udf("struct<ids: binary, decoded: binary>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = _encoder(ranks)
        ids = [encoder.encode(text.as_py() or "") for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())], ["ids", "decoded"]
        )

    found = "_encoded"
    return (
        docs.withColumn(found, encoded(F.col(text)))
        .withColumn(tokens, F.col(f"{found}.ids")).withColumn(decoded, F.col(f"{found}.decoded")).drop(found)
    )
