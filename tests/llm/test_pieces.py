import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from kopeck.llm import jobs, pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def made_up_texts(seed: int, count: int) -> list[str]:
    parts = ["a", "wa", "the", "ing", " ", "  ", "\n", "é", "中", "日本", "😀", "▁", "\0", "--", "Укра", "\t", "1", "<s>", "<0x0A>"]
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(count)]


@pytest.mark.parametrize("long_word", [pieces.LONG_WORD, 12])  # with 12, many words take the way of long ones
def test_ids_equal_the_library(library, monkeypatch, long_word):
    monkeypatch.setattr(pieces, "LONG_WORD", long_word)
    texts = made_up_texts(5, 3_000)
    assert [i.tolist() for i in pieces.Pieces(MODEL).encode(texts)] == [library.encode(t) + [2] for t in texts]


def test_few_remembered_words(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 20)
    monkeypatch.setattr(pieces, "GROUP", 200)
    texts = made_up_texts(6, 300)
    assert [i.tolist() for i in pieces.Pieces(MODEL).encode(texts)] == [library.encode(t) + [2] for t in texts]


def test_very_long_texts(library):
    rng = random.Random(7)
    texts = [" " * 100_000, "\n" * 300_000, "wa" * 50_000, "".join(rng.choices("abcdef", k=100_000)), "中" * 100_000]
    assert [i.tolist() for i in pieces.Pieces(MODEL).encode(texts)] == [library.encode(t) + [2] for t in texts]


def test_round_trip_of_odd_rows(odd_docs, no_docs, library):
    for row in odd_docs.select("text", pieces.encode_and_decode(MODEL).alias("p")).select("text", "p.*").collect():
        ids = library.encode(row["text"] or "") + [2]
        assert (row["ids"], row["decoded"]) == (ids, library.decode(ids))
    assert no_docs.select(pieces.encode_and_decode(MODEL)).count() == 0


def test_digests(spark, odd_docs, library, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for row in odd_docs.collect():
        ids = library.encode(row["text"] or "") + [2]
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        want.append((row["doc_id"], len(ids), *digests))
    assert sorted(map(tuple, jobs.pieces_round_trip(spark, str(tmp_path)).collect()), key=repr) == sorted(want, key=repr)
