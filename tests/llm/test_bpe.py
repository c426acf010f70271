"""Tree encoding against encoding in one piece, and the round trip."""

import hashlib
import os
import random

import pytest
import tiktoken

from cinelake.llm.bpe import SPLIT_PATTERN, TreeCodec, encoded, read_ranks, sha256_of_ids

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(VOCABULARY)


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


#: Parts whose seams are awkward: contractions, space runs, long runs, split characters.
PARTS = ["'s", "'ll", "'", " ", "  ", "\n", "\t", "a", "ll", "the ", "aaaa", "12", "3", "é", "漢字", "🙂", " ", " ", "...", "-", " 's", "x'", "don't", "\r\n", "ß", "é"]


@pytest.mark.parametrize("leaf,reach", [(1, 2), (2, 4), (3, 24), (7, 16), (16, 64)])
def test_any_cut_gives_the_tokens_of_the_whole(ranks, plain, leaf, reach):
    rng = random.Random(leaf)
    codec = TreeCodec(ranks, leaf=leaf, reach=reach)
    for _ in range(1500):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40)))
        assert codec.encode(text) == plain.encode_ordinary(text), text
        assert codec.decode(codec.encode(text)) == text.encode()


def test_long_runs_without_spaces(ranks, plain):
    rng = random.Random(5)
    codec = TreeCodec(ranks, leaf=32, reach=12)
    for letters in ("ab", "a", "eéè", "漢字語", "0123456789", "theandingof", " ", ".,-", "\n"):
        text = "x " + "".join(rng.choice(letters) for _ in range(5000)) + " y"
        assert codec.encode(text) == plain.encode_ordinary(text), letters


def test_rows_keep_their_columns_and_nulls_have_no_tokens(spark, plain):
    long_text = "Überall und 'll nowhere, 12345. " * 3000
    rows = [(1, None, "x"), (2, "", None), (3, "hello world", "y"), (3, "hello world", "y"), (4, long_text, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = sorted(encoded(docs, VOCABULARY).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == [1, 2, 3, 3, 4] and [r.n_tokens for r in got[:2]] == [0, 0]
    for r in got:
        assert r.n_tokens == len(r.token_ids)
        assert r.ids_sha256 == sha256_of_ids(plain.encode_ordinary(r.text or "")) == sha256_of_ids(r.token_ids)
        assert r.decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert encoded(docs.limit(0), VOCABULARY).count() == 0
