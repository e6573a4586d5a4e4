"""Byte-level BPE encoding and decoding, with long texts encoded in parallel and merged by tree reduction.

A long text is repeatedly halved, regardless of word boundaries, and tasks encode the chunks independently. Adjacent
encodings are then merged bottom-up by re-encoding a window around the chunk boundary. The window is doubled until
its new tokens exactly match the old ones at both ends. BPE and its pre-tokenization are local, so tokens beyond
the matching regions cannot change, and the result equals the encoding of the unsplit text.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from evenkeel.errors import InputError
from evenkeel.functions.keys import named
from evenkeel.llm.expressions import sanitize_text
from evenkeel.llm.workers import map_column
from evenkeel.operators.columns import require_columns

TOKEN_IDS = pa.list_(pa.int32())
CHUNK_CHARS = 2**15
# Pre-tokenization pattern for byte-level BPE. Merges never cross the resulting word boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Maximum context, in bytes on either side of a character, that determines whether it starts a word.
WORD_CONTEXT_BYTES = 16
# tiktoken produces the same ids as the tokenizers library five times as fast, but its regex engine overflows on a
# run of a million spaces. Texts above this limit (only expanded merge windows) fall back to tokenizers.
FAST_ENCODER_CHARS = 2**19
# Bytes that map to their own code point in a byte-level vocabulary. The rest are mapped in order from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TIMESTAMP_FORMAT_OPTIONS = dict.fromkeys(
    ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS[XXX]"
)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary, defined by the JSON contents of a ``tokenizers`` file."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer, checking that it encodes text unmodified and that its merges follow token id order."""
        with open(path, encoding="utf-8") as file:
            vocabulary = cls(file.read())
        if not vocabulary._is_plain():
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer")
        return vocabulary

    def __reduce__(self):
        """Serialize only the definition; each executor builds its own lookup tables."""
        return type(self), (self.definition,)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids. Special tokens in the text are recognized, but none are added."""
        if len(text) > FAST_ENCODER_CHARS:
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
        return self._fast_encoder.encode_to_numpy(text, allowed_special="all").view(
            np.int32
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        return self._bytes(ids[(ids >= 0) & (ids < len(self._token_bytes))]).decode(
            errors="replace"
        )

    def concatenate(self, chunks: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the encodings of consecutive chunks into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        left = self.concatenate(chunks[: len(chunks) // 2])
        right = self.concatenate(chunks[len(chunks) // 2 :])
        ids = np.concatenate([left, right])
        boundary = len(left)
        margin = self._margin
        while True:
            start = self._character_start(ids, max(boundary - 2 * margin, 0), -1)
            end = self._character_start(ids, min(boundary + 2 * margin, len(ids)), 1)
            window = self.encode(self._bytes(ids[start:end]).decode())
            left_matches = start == 0 or np.array_equal(
                window[:margin], ids[start : start + margin]
            )
            right_matches = end == len(ids) or np.array_equal(
                window[-margin:], ids[end - margin : end]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], window, ids[end:]])
            margin *= 2

    def _bytes(self, ids: np.ndarray) -> bytes:
        tokens = pa.ListArray.from_arrays([0, len(ids)], self._token_bytes.take(ids))
        return pc.binary_join(tokens, pa.scalar(b""))[0].as_py()

    def _character_start(self, ids: np.ndarray, position: int, direction: int) -> int:
        """Return the nearest token position in ``direction`` that falls on a UTF-8 character boundary."""
        while (
            0 < position < len(ids)
            and self._token_bytes[ids[position]].as_py()[0] & 0xC0 == 0x80
        ):
            position += direction
        return position

    def _is_plain(self) -> bool:
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            return False
        if (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        ):
            return False
        if any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        ):
            return False
        if any(
            next_token.startswith(token)
            for token, next_token in pairwise(sorted(self._special_tokens))
        ):
            return False
        # Token ids can serve as merge ranks if merges are in id order and every token encodes to itself.
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        regular_tokens = model["vocab"].keys() - self._special_tokens.keys()
        return merge_ids == sorted(merge_ids) and all(
            len(self._tokenizer.model.tokenize(token)) == 1 for token in regular_tokens
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast_encoder(self) -> tiktoken.Encoding:
        special_tokens = self._special_tokens
        reserved = {b"", *map(str.encode, special_tokens)}
        ranks = {
            token: rank
            for rank, token in enumerate(self._token_bytes.to_pylist())
            if token not in reserved
        }
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=WORD_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _special_tokens(self) -> dict[str, int]:
        return {
            token["content"]: token["id"]
            for token in json.loads(self.definition)["added_tokens"]
        }

    @cached_property
    def _margin(self) -> int:
        """Number of matching tokens needed to rule out chunk boundary effects, including a split special token."""
        return (
            WORD_CONTEXT_BYTES
            + max((len(token.encode()) for token in self._special_tokens), default=0)
            + 2
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._special_tokens.items()
        }
        for token, token_id in json.loads(self.definition)["model"]["vocab"].items():
            id_to_bytes[token_id] = id_to_bytes.get(token_id) or bytes(
                map(char_to_byte.get, token)
            )
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )


def encode_documents(
    df: DataFrame, vocabulary: ByteBpe, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` identical to the ``tokenizers`` library's encoding of the full text.

    Texts of up to ``chunk_chars`` code points are encoded without a shuffle; longer ones are chunked and shuffled.
    Null or empty text yields no tokens. Duplicate rows are preserved, and empty input yields empty output. Other
    columns pass through, including nulls, but an existing ``token_ids`` column is overwritten.
    """
    return map_encodings(
        df, vocabulary, "token_ids", lambda _, ids: ids, TOKEN_IDS, chunk_chars
    )


def decode_documents(df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into ``text`` with ``ByteBpe.decode``, treating null lists as empty and skipping null ids.

    Rows are decoded independently, without a shuffle. Any existing ``text`` is overwritten; other columns pass through.
    """
    require_columns(df, ["token_ids"])

    def decode(bpe: ByteBpe, ids: pa.ListScalar) -> str:
        return bpe.decode(ids.values.fill_null(-1).to_numpy())

    map_values = _make_vocabulary_mapper(df, vocabulary)
    return df.withColumn(
        "text", map_values(F.coalesce("token_ids", F.array()), decode, pa.string())
    )


def map_encodings(
    df: DataFrame,
    vocabulary: ByteBpe,
    output_column: str,
    func: Callable[[ByteBpe, np.ndarray], object],
    result_type: pa.DataType,
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Encode like ``encode_documents``, but store ``func(vocabulary, token_ids)`` in ``output_column``.

    ``func`` runs in the worker that produces the ids, so jobs that only count or validate them avoid transferring them.
    """
    require_columns(df, ["text"])
    if chunk_chars < 1:
        raise InputError("a piece needs at least one character")

    def process_text(bpe: ByteBpe, text: pa.StringScalar) -> object:
        return func(bpe, bpe.encode(text.as_py()))

    def process_chunks(bpe: ByteBpe, chunks: pa.ListScalar) -> object:
        return func(bpe, bpe.concatenate([ids.values.to_numpy() for ids in chunks]))

    map_values = _make_vocabulary_mapper(df, vocabulary)
    passthrough = F.struct(*map(named, df.drop("text", output_column).columns))
    texts_df = df.select(passthrough.alias("row"), sanitize_text().alias("text"))
    is_long = F.length("text") > chunk_chars
    short_df = texts_df.filter(~is_long).select(
        "row", map_values(F.col("text"), process_text, result_type).alias("result")
    )
    encoded_chunk = map_values(
        F.col("piece"), lambda bpe, text: bpe.encode(text.as_py()), TOKEN_IDS
    )
    long_df = (
        _reassemble_chunks(
            _pieces(texts_df.filter(is_long), chunk_chars).withColumn(
                "piece", encoded_chunk
            )
        )
        .withColumn("result", map_values(F.col("pieces"), process_chunks, result_type))
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return short_df.union(long_df.select("row", "result")).select(
        "row.*", F.col("result").alias(output_column)
    )


def _make_vocabulary_mapper(
    df: DataFrame, vocabulary: ByteBpe
) -> Callable[[Column, Callable, pa.DataType], Column]:
    """Broadcast the vocabulary and return a mapper that calls ``func(vocabulary, value)`` on each value of a column."""
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)

    def map_values(column: Column, func: Callable, result_type: pa.DataType) -> Column:
        def process_batch(values: pa.Array) -> list:
            return [func(broadcast_vocabulary.value, value) for value in values]

        return map_column(df.sparkSession, column, process_batch, result_type)

    return map_values


def _pieces(df: DataFrame, chunk_chars: int) -> DataFrame:
    """Halve texts into chunks of at most ``chunk_chars`` characters and distribute them across the cluster.

    Rows are identified by a content hash, which is deterministic across task retries. Duplicate rows therefore
    share their chunks, and reassembly never collects more than one text's chunks per group.
    """
    split_depth = F.ceil(F.log2(F.length("text") / chunk_chars))
    chunk_pattern = F.format_string(
        "(?s).{1,%d}+", F.ceil(F.length("text") / F.pow(2, split_depth))
    )
    return (
        df.withColumn(
            "identity",
            F.concat(
                F.sha2(F.to_json("row", _TIMESTAMP_FORMAT_OPTIONS), 256),
                F.sha2("text", 256),
            ),
        )
        .select(
            "identity",
            "row",
            F.posexplode(F.regexp_extract_all("text", chunk_pattern, 0)).alias(
                "piece_no", "piece"
            ),
        )
        .groupBy("identity", "piece_no")
        .agg(
            F.first(F.when(F.col("piece_no") == 0, F.col("row"))).alias("row"),
            F.first("piece").alias("piece"),
            F.count("*").alias("copies"),
        )
    )


def _reassemble_chunks(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.groupBy("identity").agg(
        F.first("row", ignorenulls=True).alias("row"),
        F.sort_array(F.collect_list(F.struct("piece_no", "piece")))["piece"].alias(
            "pieces"
        ),
        F.max("copies").alias("copies"),
    )
