import hashlib
import random
import struct

import pytest
import tiktoken

from tests.llm.helpers import odd_documents
from vitalis.llm import byte_pairs, queries
from vitalis.llm.byte_pairs import BytePairEncoder, Prefixes, default_ranks_path, read_ranks, with_tokens


@pytest.fixture(scope="module")
def encoder():
    with open(default_ranks_path(), "rb") as file:
        return BytePairEncoder(read_ranks(file.read()))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})


def unpacked(ids: bytes) -> list[int]:
    return [i for (i,) in struct.iter_unpack("<I", ids)]


def test_ids_equal_the_librarys_on_random_texts(encoder, library):
    draw = random.Random(4)
    tokens = [t.decode("utf-8", "ignore") for t in encoder.ranks]
    texts = ["".join(draw.choice(tokens) for _ in range(draw.randint(0, 12))) for _ in range(3000)]
    texts += ["".join(draw.choice("aeth   n\n\téé漢😀'sx\x00\x1c\x85") for _ in range(draw.randint(0, 25))) for _ in range(3000)]
    texts += ["x" + " " * n + "the" + " " * n for n in range(40)] + ["ab" * 50_000]
    for text in texts:
        ids = encoder.encode(text)
        assert unpacked(ids) == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_long_texts_are_split_as_a_whole(encoder, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "SEGMENT", 5)
    draw = random.Random(5)
    for _ in range(500):
        text = "".join(draw.choice("ab1!'s   \n") for _ in range(60))
        assert unpacked(encoder.encode(text)) == library.encode_ordinary(text)


def test_a_vocabulary_with_tokens_that_no_merges_reach():
    # Made-up ranks: "abc" can't come from merges, and "bc" goes before "ab".
    ranks = {bytes([b]): b for b in range(256)} | {b"bc": 256, b"ab": 257, b"cab": 258, b"abab": 259, b"xabcx": 260}
    encoder = BytePairEncoder(ranks)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(6)
    for _ in range(2000):
        text = "".join(draw.choice("abcx ") for _ in range(draw.randint(0, 14)))
        assert unpacked(encoder.encode(text)) == library.encode_ordinary(text)


def test_appends_and_edits_equal_encoding_anew(encoder):
    draw = random.Random(7)
    some = lambda most: bytes(draw.choice(b"aeth inso'") for _ in range(draw.randint(0, most)))
    for _ in range(500):
        data = some(150)
        table = Prefixes(encoder, data)
        more = some(20)
        table.append(more)
        data += more
        for _ in range(3):
            start = draw.randint(0, len(data))
            stop = draw.randint(start, min(len(data), start + 9))
            new = some(9)
            table.replace(start, stop, new)
            data = data[:start] + new + data[stop:]
        anew = Prefixes(encoder, data)
        assert (table.ids(), table.last, table.sizes) == (anew.ids(), anew.last, anew.sizes)


def test_ranks_need_every_byte():
    with pytest.raises(ValueError, match="255 single bytes"):
        BytePairEncoder({b"a": 0})


def test_tokens_of_odd_documents(spark):
    docs = odd_documents(spark)
    rows = with_tokens(docs).collect()
    assert len(rows) == docs.count()
    assert all(bytes(r.decoded_bytes) == (r.text or "").encode() for r in rows)
    assert all(len(r.tokens) == 0 for r in rows if not r.text)
    assert with_tokens(docs.limit(0)).count() == 0


def test_documents_match_the_library(spark, odd, library):
    found = {r.doc_id: r for r in queries.byte_pair_documents(spark, odd).collect()}
    documents = spark.read.parquet(f"{odd}/documents.parquet").collect()
    assert len(found) == len(documents)
    for row in documents:
        ids = library.encode_ordinary(row.text or "")
        assert found[row.doc_id].n_tokens == len(ids)
        assert found[row.doc_id].ids_sha256 == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert found[row.doc_id].decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
