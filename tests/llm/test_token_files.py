import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from kopeck.llm import token_files
from kopeck.llm.token_files import Encoder, read_tokens, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    plain = Tokenizer.from_file(PATH)
    plain.encode_special_tokens = True
    return plain


def test_pieces_encode_like_the_whole_text(tokenizer):
    encoder = Encoder(PATH)
    rng = random.Random(8)
    parts = ["word", "'s", ",", ".", "_", ":", " ", "  ", "\n", "\t", "x", "99", "!", "é", " ", " ", "\x1c", "<|endoftext|>", "漢字"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(20_000)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == whole(tokenizer, text), repr(text)


def test_few_remembered_pieces(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 30)
    monkeypatch.setattr(token_files, "GROUP", 50)
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["a", "b,", "c.d", "e!", "f\t", "g\n", "!,"], k=9)) for _ in range(500)]
    for text, ids in zip(texts, Encoder(PATH).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == whole(tokenizer, text), repr(text)


@pytest.mark.parametrize("text", ["a\n\u00a0\u00a0foo", "a\n \u00a0foo", "a\n\t\tfoo", "a\n\u3000\u3000foo", "a \u00a0\u00a0foo"])
def test_white_space_after_a_cut(tokenizer, text):
    assert np.frombuffer(next(Encoder(PATH).encode([text])), "<u2").tolist() == whole(tokenizer, text)


def test_files_give_back_all_ids_in_order(spark, odd_docs, tokenizer):
    folder = tempfile.mkdtemp(prefix="tokens-")
    index = write_tokens(odd_docs, f"file://{folder}", PATH, end_id=2)
    got = sorted(read_tokens(index, f"file://{folder}").collect(), key=lambda r: r["start"])
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    assert [r["doc_id"] for r in got] == sorted([r["doc_id"] for r in odd_docs.collect()], key=lambda i: (i is not None, i))
    at = 0
    for row in got:
        assert row["start"] == at
        assert row["ids"] == [*whole(tokenizer, texts[row["doc_id"]]), 2]
        at += len(row["ids"])
    few = read_tokens(index.filter("doc_id in (2, 11)"), f"file://{folder}").collect()
    assert {r["doc_id"] for r in few} == {2, 11}


def test_damage_is_noticed(spark, odd_docs):
    folder = tempfile.mkdtemp(prefix="tokens-")
    index = write_tokens(odd_docs.filter("doc_id = 0").coalesce(1), f"file://{folder}", PATH, end_id=2)
    row = index.collect()[0]
    with open(f"{folder}/{row['file']}", "r+b") as file:
        file.seek(row["offset"] + row["bytes"] - 2)
        byte = file.read(1)[0]
        file.seek(row["offset"] + row["bytes"] - 2)
        file.write(bytes([byte ^ 1]))
    with pytest.raises(Exception, match="damaged|decompress"):
        read_tokens(index, f"file://{folder}").collect()


def test_empty_table(no_docs):
    folder = tempfile.mkdtemp(prefix="tokens-")
    assert read_tokens(write_tokens(no_docs, f"file://{folder}", PATH, 2), f"file://{folder}").count() == 0
