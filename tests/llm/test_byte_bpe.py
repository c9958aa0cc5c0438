"""Token ids against encoding each text as a whole, and round trips; all texts are made up."""

import os

import pytest
import tiktoken

from churnforge.llm.byte_bpe import PATTERN, _by_token, decode_tokens, encode_texts, read_ranks
from tests.llm.rows import documents, odd_texts, prose

RANKS = "byte_bpe_multi_50k.tiktoken"

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


@pytest.mark.parametrize("chunk, overlap", [(1 << 16, 1 << 11), (40, 12)])
def test_ids_equal_those_of_whole_texts(spark, chunk, overlap):
    ranks = read_ranks(RANKS)
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=_by_token(ranks), special_tokens={})
    rows = odd_texts() + [
        (20, "x" * 300 + " y" * 90), (21, "a\n\n\n b  \n c\t\t'sd 12 's" * 40), (22, "漢字かな" * 60), (22, "漢字かな" * 60), (23, " " * 500),
        (24, "<|endoftext|> it's " * 30), (25, "".join(map(chr, range(1, 0x3000, 7)))), (26, "w\x85 \x1c\x1d v  z " * 30), (27, "ab " * 27),
    ]
    rows = [(i, t if chunk > 100 or not t or len(t) < 50_000 else t[:5000]) for i, t in rows]
    encoded = encode_texts(documents(spark, rows), ranks, chunk_chars=chunk, overlap_chars=overlap)
    found = decode_tokens(encoded, ranks).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    want = sorted(((i, whole.encode_ordinary(t or "")) for i, t in rows), key=order)
    assert sorted(((r["id"], list(r["tokens"])) for r in found), key=order) == want
    texts = sorted(((r["id"], bytes(r["decoded"]).decode()) for r in found), key=order)
    assert texts == sorted(((i, t or "") for i, t in rows), key=order)


def test_empty_tables_and_unknown_ids(spark):
    ranks = read_ranks(RANKS)
    assert decode_tokens(encode_texts(documents(spark, [(1, prose(1, 9))]).limit(0), ranks), ranks).count() == 0
    rows = spark.createDataFrame([(1, None), (2, [])], "id long, tokens array<int>")
    assert {r["id"]: r["decoded"] for r in decode_tokens(rows, ranks).collect()} == {1: None, 2: b""}
    with pytest.raises(Exception, match="outside the vocabulary|out of bounds"):
        decode_tokens(spark.createDataFrame([(1, [10_000_000])], rows.schema), ranks).collect()
