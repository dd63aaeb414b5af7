"""Byte-level BPE against the reference tokenizer library, and edits against encoding anew."""

import os
import random

import pytest
import tiktoken

from eventide.llm import bpe
from tests.llm.rows import ODD, documents, prose


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.vocabulary.ranks,
                             special_tokens={})


def noise(pick: random.Random, size: int) -> str:
    return "".join(pick.choice("abz 'sre  \n\t!?19é漢\x1c\x85\xa0") for _ in range(pick.randint(0, size)))


def test_random_texts_match_the_library(encoder, library):
    pick = random.Random(1)
    for text in [noise(pick, 30) for _ in range(5000)] + [prose(i) for i in range(50)]:
        assert encoder.encode(text) == library.encode_ordinary(text)


def test_common_words_are_worked_out_once(encoder, library, monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY", 50)
    asked, own = [], bpe.Encoder(encoder.vocabulary.ranks)
    whole = own.vocabulary.encode
    monkeypatch.setattr(own.vocabulary, "encode", lambda data: asked.append(data) or whole(data))
    for i in range(200):
        text = f" vorquelzan {prose(i, 20)} xq{'abcdefghij'[i % 10]}zz{'klmnopqrst'[i // 10 % 10]}vv"  # made-up words
        assert own.encode(text) == library.encode_ordinary(text)
    assert asked.count(b" vorquelzan") == 1


def test_long_pieces_match_the_library(encoder, library):
    pick = random.Random(4)
    for letters in ("ab", "thein", "漢字é", " \t", "=-"):
        text = "".join(pick.choice(letters) for _ in range(3000))
        assert encoder.encode(text) == library.encode_ordinary(text)


def test_edits_equal_encoding_anew(encoder, library):
    pick = random.Random(2)
    for _ in range(2000):
        text = bpe.EncodedText(encoder, noise(pick, 30))
        for _ in range(3):
            start = pick.randint(0, len(text.text))
            text.replace(start, pick.randint(start, len(text.text)), noise(pick, 4))
            assert text.tokens() == library.encode_ordinary(text.text)
        text.append(noise(pick, 5))
        assert text.tokens() == library.encode_ordinary(text.text)


def test_prefix_table_recomputes_only_near_an_edit(encoder):
    data = prose(3, 400).replace(" ", "").encode()
    table = bpe.PrefixTable(encoder.vocabulary, data)
    worked = table.replace(20, 22, b"the")
    assert table.last == bpe.PrefixTable(encoder.vocabulary, table.data).last
    assert worked < len(data)


def test_documents_round_trip(spark, encoder, library):
    texts = ODD + [prose(1)]
    docs = documents(spark, texts, clash=True)
    out = bpe.encode(docs, encoder).withColumn("bytes", bpe.decoded(spark, encoder, bpe.token_ids(spark, encoder)))
    rows = out.collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert bytes(r.bytes) == (r.text or "").encode()
    assert bpe.encode(documents(spark, []), encoder).count() == 0
