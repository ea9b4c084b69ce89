"""Byte-level byte-pair encoding (BPE) with the ``tokenizers`` library, and lossless decoding."""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from tillhouse.llm.batches import (
    Columns,
    lengths_to_offsets,
    strings_to_buffers,
    lists,
    map_partitions,
    buffers_to_strings,
    slice_batches,
    text_slices,
)
from tillhouse.llm.columns import columns_except, select_id_and_text

# Pre-tokenizer pattern: contractions, letters, digits, other symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words are deduplicated within this many bytes of text, so each distinct word is encoded once.
_SHARED_BYTES = 12 << 20
_CHUNKS_PER_CALL = 4096


def _byte_characters() -> str:
    """Build the byte-to-character table: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in visible else next(fallback_code_points))
        for byte in range(256)
    )


BYTE_CHARACTERS = _byte_characters()


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens in the ``BYTE_CHARACTERS`` alphabet, ordered by id. A token's id is also its merge rank."""

    tokens: tuple[str, ...]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> "Vocabulary":
        """Load a file with one base64-encoded token and its rank per line. Only the driver needs access to it."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        by_rank = {int(rank): base64.b64decode(token) for token, _, rank in entries}
        return cls(
            tuple(
                by_rank[rank].decode("latin-1").translate(BYTE_CHARACTERS)
                for rank in range(len(by_rank))
            )
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with no special tokens that merges adjacent pairs, lowest-ranked result first."""
        ids = {token: rank for rank, token in enumerate(self.tokens)}
        splits = (
            (token[:i], token[i:])
            for token in self.tokens
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in ids and right in ids
        ]
        tokenizer = Tokenizer(models.BPE(ids, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return tokenizer

    def token_bytes(self) -> pa.Array:
        """Return the raw bytes of each token by inverting the byte-to-character table."""
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)
        }
        return pa.array(
            [token.translate(char_to_byte).encode("latin-1") for token in self.tokens],
            pa.binary(),
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Encode each document, returning ``doc_id``, ``token_ids``, ``token_starts`` and ``token_ends``.

    Offsets are in code points and end-exclusive. If a character is split across tokens, each token's span includes it.
    Null or empty text produces no tokens. Strings that look like special tokens are encoded as ordinary text.
    ``and_decode`` adds the ``decoded_bytes`` column of :func:`decode` without needing a second Python worker.
    """
    token_bytes = vocabulary.token_bytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = vocabulary.tokenizer()
        token_sizes = pc.binary_length(token_bytes).to_numpy()
        for batch in slice_batches(batches, _SHARED_BYTES):
            sub_batches = [batch[row_slice] for row_slice in text_slices(batch["text"])]
            chunked = pa.chunked_array(
                [_split_into_chunks(sub_batch["text"]) for sub_batch in sub_batches]
            ).dictionary_encode()
            ids_by_chunk = _encode_chunks(tokenizer, chunked.chunk(0).dictionary)
            for sub_batch, chunks in zip(sub_batches, chunked.chunks, strict=True):
                ids = ids_by_chunk.take(chunks.indices).flatten().to_numpy()
                columns = {
                    "doc_id": sub_batch["doc_id"],
                    **_group_tokens_by_text(sub_batch["text"], ids, token_sizes[ids]),
                }
                if and_decode:
                    columns["decoded_bytes"] = _join_token_bytes(
                        columns["token_ids"], token_bytes
                    )
                yield columns

    schema = "doc_id bigint, token_ids array<int>, token_starts array<int>, token_ends array<int>"
    return map_partitions(
        select_id_and_text(docs),
        encode_partition,
        schema + ", decoded_bytes binary" * and_decode,
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with the binary column ``decoded_bytes`` and the string column ``text``.

    Token bytes are concatenated before UTF-8 decoding, which restores characters split across tokens.
    An incomplete character, e.g. at the edge of a truncated sequence, becomes U+FFFD in ``text``. Both columns are
    null if ``token_ids`` is null or contains a null or out-of-vocabulary id.
    """
    input_df = encoded.select(*columns_except(encoded, ["decoded_bytes", "text"]))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_bytes = vocabulary.token_bytes()
        for sub_batch in (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            input_columns = dict(zip(sub_batch.schema.names, sub_batch.columns))
            yield {
                **input_columns,
                "decoded_bytes": _join_token_bytes(sub_batch["token_ids"], token_bytes),
            }

    schema = StructType([*input_df.drop("token_ids").schema]).add(
        "decoded_bytes", "binary"
    )
    decoded = map_partitions(input_df, decode_partition, schema)
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def _join_token_bytes(sequences: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    ids = sequences.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes))), ids, None
    )
    offsets = lengths_to_offsets(
        pc.list_value_length(sequences).fill_null(0).to_numpy()
    )
    return pc.if_else(
        sequences.is_valid(),
        pc.binary_join(lists(token_bytes.take(valid_ids), offsets), b""),
        None,
    )


def _split_into_chunks(texts: pa.Array) -> pa.Array:
    """Split the texts before each space that is adjacent to a visible ASCII character.

    ``SPLIT_PATTERN`` starts a new match at every such space, so the chunks encode to the same tokens as the full text.
    """
    data, offsets = strings_to_buffers(texts)
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), True)
    is_boundary[offsets] = True
    return buffers_to_strings(data, np.append(0, np.flatnonzero(is_boundary)))


def _encode_chunks(tokenizer: Tokenizer, chunks: pa.Array) -> pa.ListArray:
    ids = []
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        strings = (
            chunks[start : start + _CHUNKS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )
    return pa.concat_arrays(ids)


def _group_tokens_by_text(
    texts: pa.Array, ids: np.ndarray, sizes: np.ndarray
) -> Columns:
    """Group the flat token ``ids`` of all ``texts`` by text and compute code point offsets from their byte ``sizes``."""
    data, text_offsets = strings_to_buffers(texts)
    byte_offsets = lengths_to_offsets(sizes)
    list_offsets = np.searchsorted(byte_offsets, text_offsets)
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    base_offsets = np.repeat(char_offsets[text_offsets[:-1]], np.diff(list_offsets))
    starts = char_offsets[byte_offsets[:-1] + 1] - 1 - base_offsets
    ends = char_offsets[byte_offsets[1:]] - base_offsets
    return {
        "token_ids": lists(ids, list_offsets),
        "token_starts": lists(starts.astype(np.int32), list_offsets),
        "token_ends": lists(ends.astype(np.int32), list_offsets),
    }
