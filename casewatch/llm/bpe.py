"""BPE encoding and decoding of a corpus, matching the output of the tokenizers library.

Text is normalised and pre-tokenized as configured in the tokenizer file. `backtracking` computes the merges, and
decoding uses an offset table. Special tokens that appear in the text are recognised, but none are added, and there
is no truncation or padding.

Rows are processed independently, so duplicates are preserved. A null text or list is treated as empty. Other
columns pass through, unless they share a name with an output column, in which case they are overwritten.
"""

from __future__ import annotations

import json
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from casewatch.llm.arrays import (
    ragged_to_binary,
    ragged_to_lists,
    binary_to_ragged,
    lengths_to_offsets,
    lists_to_ragged,
)
from casewatch.llm.backtracking import BacktrackingEncoder
from casewatch.llm.chunks import (
    ChunkEncoder,
    EncodeFn,
    load_tokenizer,
    matches_verbatim,
)
from casewatch.llm.corpus import sanitize_text
from casewatch.llm.tasks import SMALL_SLICE_BYTES, kept, share, with_computed_columns

# The encoder's own lookup tables are large, which leaves less worker memory for the chunk cache.
CHUNK_CACHE_SIZE = 250_000


def encode(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full `text` column, adding `token_ids` and `n_tokens`."""
    definition = share(docs_df, Path(tokenizer_path).read_text("utf-8"))

    def encode_batch(texts: pa.Array) -> dict[str, object]:
        ids, offsets = kept(
            ChunkEncoder, definition.value, text_encoder, CHUNK_CACHE_SIZE
        )(texts)
        return {
            "token_ids": ragged_to_lists(ids, offsets),
            "n_tokens": np.diff(offsets),
        }

    return with_computed_columns(
        docs_df,
        sanitize_text(),
        encode_batch,
        "token_ids array<int>, n_tokens bigint",
        SMALL_SLICE_BYTES,
    )


def decode(tokens_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, keeping special tokens. Null and unknown ids are skipped."""
    definition = share(tokens_df, Path(tokenizer_path).read_text("utf-8"))

    def decode_batch(ids: pa.Array) -> dict[str, object]:
        return {"decoded": kept(OffsetDecoder, definition.value)(*lists_to_ragged(ids))}

    return with_computed_columns(
        tokens_df, array_compact("token_ids"), decode_batch, "decoded string"
    )


def round_trip(
    docs_df: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Run `encode` and `decode` in one pass. If `packed`, `token_ids` is binary (little-endian 32-bit integers)."""
    definition = share(docs_df, Path(tokenizer_path).read_text("utf-8"))

    def round_trip_batch(texts: pa.Array) -> dict[str, object]:
        ids, offsets = kept(
            ChunkEncoder, definition.value, text_encoder, CHUNK_CACHE_SIZE
        )(texts)
        return {
            "token_ids": (
                ragged_to_binary(ids.astype("<u4"), offsets)
                if packed
                else ragged_to_lists(ids, offsets)
            ),
            "n_tokens": np.diff(offsets),
            "decoded": kept(OffsetDecoder, definition.value)(ids, offsets),
        }

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint, decoded string"
    return with_computed_columns(
        docs_df, sanitize_text(), round_trip_batch, schema, SMALL_SLICE_BYTES
    )


def text_encoder(definition: str) -> EncodeFn:
    config = json.loads(definition)
    if not all(map(matches_verbatim, config["added_tokens"])):
        raise ValueError("added tokens must match as they are written")
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_pattern = (
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or "(?!)"
    )
    split_on_special = re.compile(f"({special_pattern})").split
    encode_piece = BacktrackingEncoder(config["model"]).encode

    tokenizer = load_tokenizer(
        json.dumps(config | {"model": {"vocab": {}, "merges": []}, "added_tokens": []})
    )
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode_text(text: str) -> bytes:
        ids: list[int] = []
        for part in split_on_special(text):
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for piece, _ in pre_tokenize(normalize(part)):
                    ids += encode_piece(piece)
        return array("i", ids).tobytes()

    return lambda texts: list(map(encode_text, texts))


class OffsetDecoder:
    """Decodes token ids by gathering bytes from a contiguous token buffer indexed by an offset table."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        # A tokenizer without a decoder joins the raw tokens with spaces.
        self._spaced = config["decoder"] is None
        if self._spaced:
            id_to_bytes = {
                token_id: f"{token} ".encode()
                for token_id, token in id_to_token.items()
            }
        elif config["decoder"]["type"] == "ByteLevel":
            id_to_bytes = {
                token_id: _token_to_bytes(token)
                for token_id, token in id_to_token.items()
            }
        else:
            raise ValueError(
                f"the decoder {config['decoder']['type']} is not supported"
            )
        entries = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        buffer = np.frombuffer(b"".join(entries), np.uint8)
        self._table = ragged_to_binary(
            buffer, lengths_to_offsets(np.array([len(entry) for entry in entries]))
        )

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        empty_index = len(self._table) - 1
        data, byte_offsets = binary_to_ragged(
            self._table.take(np.minimum(ids.astype(np.uint32), empty_index))
        )
        # Copy to bytes, because pyarrow never releases a memoryview that it has read a value from.
        bounds = byte_offsets[offsets].tolist()
        buffer = data.tobytes()
        texts = [
            buffer[start : max(start, end - self._spaced)]
            for start, end in zip(bounds, bounds[1:])
        ]
        if self._spaced:
            return pa.array(texts, pa.binary()).view(pa.string())
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())


# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if all(map(_CHAR_TO_BYTE.__contains__, token))
        else token.encode()
    )
