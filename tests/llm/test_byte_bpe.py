import base64
import os
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteTokenizer,
    pack_token_ids,
    split_safely,
)
from rankloom.llm.queries import RANK_FILE
from rankloom.tasks import create_local_df
from tests.llm.support import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def encode(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(database=None, deadline=None, max_examples=300)
@given(st.text("ast'l19 \n\t\x1c\xa0　.,。漢é́😀", max_size=40), st.integers(1, 5))
def test_split_safely_preserves_token_ids(encode, text, length):
    segments = list(split_safely(text, length))
    assert "".join(segments) == text
    assert [i for segment in segments for i in encode(segment)] == encode(text)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, rank_file, encode):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "a\0b 😀",
        generate_text(1, 50_000),
        "漢字、" * 3000,
    ]
    texts += ["x" + " " * 5000 + "y", "x" + "\n" * 5000, "twice", "twice"]
    rows = [(None if i == 3 else min(i, 9), text) for i, text in enumerate(texts)]
    tokenizer = ByteTokenizer(spark, rank_file, segment_chars=100)
    tokens_df = tokenizer.encode(
        with_conflicting_columns(documents(spark, rows), "token_ids decoded")
    )
    results = (
        tokenizer.decode(tokens_df)
        .withColumn("packed", pack_token_ids("token_ids"))
        .collect()
    )
    assert len(results) == len(rows)
    for row in results:
        text = dict(rows)[row.doc_id] or ""
        assert (
            row.token_ids == encode(text) == np.frombuffer(row.packed, "<u4").tolist()
        )
        assert row.decoded == text.encode()


def test_packed_round_trip_uses_four_bytes_per_token_id(spark, rank_file, encode):
    texts = [None, "", "a\0b 😀", generate_text(1, 5000)]
    tokenizer = ByteTokenizer(spark, rank_file, segment_chars=100)
    results = sorted(
        tokenizer.round_trip(documents(spark, enumerate(texts)), packed=True).collect()
    )
    for row, text in zip(results, texts, strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encode(text or "")
        assert row.decoded == (text or "").encode()


def test_long_whitespace_run_does_not_overflow_regex_engine(spark, rank_file):
    text = " " * 1_200_000 + "x"
    tokenizer = ByteTokenizer(spark, rank_file)
    row = tokenizer.round_trip(documents(spark, [(1, text)])).select("decoded").first()
    assert row.decoded == text.encode()


def test_decode_returns_raw_bytes_or_null(spark, rank_file, encode):
    partial_char_ids = encode("\U0010fffd")[:1]
    rows = [(partial_char_ids,), (None,), ([1, None],), ([10**6],), ([-1],), ([],)]
    tokens_df = create_local_df(spark, rows, "token_ids array<int>")
    decoded = [
        row.decoded
        for row in ByteTokenizer(spark, rank_file).decode(tokens_df).collect()
    ]
    assert decoded == [b"\xf4", None, None, None, None, b""]


def test_empty_input_returns_no_tokens(spark, rank_file):
    tokenizer = ByteTokenizer(spark, rank_file)
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []
