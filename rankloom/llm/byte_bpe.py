"""Byte-level BPE using tiktoken and a local rank file. Encoding and decoding are shuffle-free."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from rankloom.llm.support import Batches, map_stream, or_empty, prepare_tasks
from rankloom.session import BROADCAST_BYTES
from rankloom.tasks import Columns

# Pre-tokenization: merges stay within contractions, letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
NO_SPLIT_PATTERN = r"(?s).+"

# No pre-token spans these boundaries, and SPLIT_PATTERN never looks ahead or behind across them.
SAFE_SPLIT_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[\p{L}\p{N}])(?=\p{P})"
)
# A whitespace pre-token long enough to risk a stack overflow in tiktoken's regex engine.
LONG_WHITESPACE = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{4096,})(?!\P{White_Space})"
)


@lru_cache(maxsize=4)
def _load_encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def split_safely(text: str, min_chars: int) -> Iterator[str]:
    """Split `text` at the first safe boundary after every `min_chars` characters."""
    start = 0
    while boundary := SAFE_SPLIT_BOUNDARY.search(text, start + min_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode(text: str, rank_file: bytes, segment_chars: int) -> np.ndarray:
    def encode_segment(segment: str, pattern: str) -> np.ndarray:
        return np.array(
            _load_encoding(rank_file, pattern).encode_ordinary(segment), np.int32
        )

    if len(text) <= segment_chars:
        return encode_segment(text, SPLIT_PATTERN)
    return np.concatenate(
        [
            encode_segment(part, NO_SPLIT_PATTERN if i % 2 else SPLIT_PATTERN)
            for segment in split_safely(text, segment_chars)
            for i, part in enumerate(LONG_WHITESPACE.split(segment))
        ]
    )


def _pack_ids(ids: np.ndarray) -> bytes:
    return ids.astype("<u4").tobytes()


def _decode(ids: pa.Array | None, encoding: tiktoken.Encoding) -> bytes | None:
    if ids is None or ids.null_count:
        return None
    try:
        return encoding.decode_bytes(ids.to_numpy().tolist())
    except (KeyError, OverflowError):
        return None


class ByteTokenizer:
    """Tokenizer backed by a `.tiktoken` rank file, which only needs to exist on the driver.

    Texts longer than `segment_chars` characters are encoded in segments. This bounds memory usage
    per call and never changes the token ids.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str | Path, segment_chars: int = 2**16
    ):
        path = Path(rank_file)
        if path.stat().st_size > BROADCAST_BYTES.default:
            raise ValueError(f"{path} is too large to be a rank file")
        prepare_tasks(spark)
        self._ranks = spark.sparkContext.broadcast(path.read_bytes())
        self._segment_chars = segment_chars

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Return (doc_id, token_ids) for every row, including duplicates and rows with a null id.

        Null or empty text produces no tokens. Strings that look like special tokens are encoded
        as plain text. Other columns are ignored.
        """
        return self._encode_rows(docs_df, and_back=False, packed=False)

    def round_trip(self, docs_df: DataFrame, packed: bool = False) -> DataFrame:
        """Compute `decode(encode(docs_df))` using one Python worker per task instead of two.

        If `packed` is true, `token_ids` has the binary format of `pack_token_ids`, not an array.
        """
        return self._encode_rows(docs_df, and_back=True, packed=packed)

    def decode(self, tokens_df: DataFrame) -> DataFrame:
        """Add or replace `decoded` with the raw bytes of `token_ids`, which may be invalid UTF-8.

        The result is null if the array is null or contains a null or out-of-vocabulary id.
        """
        ranks = self._ranks

        @arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            encoding = _load_encoding(ranks.value, SPLIT_PATTERN)
            return pa.array(
                [_decode(ids.values, encoding) for ids in id_lists], pa.binary()
            )

        return tokens_df.withColumn("decoded", decode_udf("token_ids"))

    def _encode_rows(
        self, docs_df: DataFrame, and_back: bool, packed: bool
    ) -> DataFrame:
        ranks = self._ranks
        segment_chars = self._segment_chars

        def encode_batches(batches: Batches) -> Iterator[Columns]:
            encoding = _load_encoding(ranks.value, SPLIT_PATTERN)
            for batch in batches:
                texts = batch["text"].to_pylist()
                ids = [_encode(text, ranks.value, segment_chars) for text in texts]
                id_lists = pa.array(ids, pa.list_(pa.int32()))
                decoded = (
                    [_decode(row.values, encoding) for row in id_lists]
                    if and_back
                    else None
                )
                tokens = list(map(_pack_ids, ids)) if packed else id_lists
                yield {
                    "doc_id": batch["doc_id"],
                    "token_ids": tokens,
                    "decoded": decoded,
                }

        schema = f"doc_id long, token_ids {'binary' if packed else 'array<int>'}"
        schema += ", decoded binary" if and_back else ""
        return map_stream(
            docs_df.select("doc_id", or_empty("text").alias("text")),
            encode_batches,
            schema,
        )


def pack_token_ids(token_ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32 bytes, the format that trainers memory-map."""

    @arrow_udf("binary")
    def packed(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [_pack_ids(ids.values.to_numpy()) for ids in id_lists], pa.binary()
        )

    return packed(token_ids)
