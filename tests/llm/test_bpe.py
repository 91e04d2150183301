import os
import random

import regex

from kopeck.llm.bpe import PRE_TOKEN, decode, decode_ids, encode, encode_and_decode, encode_text, encoding, stitched_pieces

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_stitches_fall_on_pre_token_boundaries():
    pattern = regex.compile(PRE_TOKEN)
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a", "bc", " ", "  ", "\n", "'ll", "'", "l", "7", "!?", "é"]) for _ in range(200))
        pieces = list(stitched_pieces(pattern, text, chunk=20, overlap=rng.choice([5, 12])))
        assert "".join(pieces) == text
        assert [m for p in pieces for m in pattern.findall(p)] == pattern.findall(text)


def test_round_trip(odd_docs, no_docs):
    encoder, _ = encoding(RANKS)
    ids = odd_docs.select("text", encode(RANKS).alias("ids"))
    for row in ids.select("text", "ids", decode(RANKS, "ids").alias("bytes")).collect():
        assert row["ids"] == encoder.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]) == (row["text"] or "").encode()
    both = odd_docs.select("text", encode_and_decode(RANKS).alias("bpe")).select("text", "bpe.*")
    for row in both.collect():
        assert row["ids"] == encoder.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    assert no_docs.select(encode(RANKS), encode_and_decode(RANKS)).count() == 0


def test_very_long_white_space():
    """Runs are one pre-token but for the last character before a word; both halves are checked on their own."""
    encoder, _ = encoding(RANKS)
    for space in (" ", "\n", "\t "):
        run = space * (2_000_000 // len(space))
        ids = encode_text("a" + run + "b", RANKS)
        assert decode_ids(ids, RANKS) == ("a" + run + "b").encode()
        assert ids[0] == encoder.encode_ordinary("a")[0]
        assert ids[-1] == encoder.encode_ordinary((run[-1] + "b"))[-1]
    short = "a" + " " * 70_000 + "b" + "\n" * 70_000  # short enough for the encoder itself
    assert encode_text(short, RANKS).tolist() == encoder.encode_ordinary(short)
