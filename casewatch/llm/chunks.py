"""Chunked text encoding with caching, so that repeated words are encoded only once.

Text is split only at guaranteed pre-tokenizer boundaries, so concatenating the token ids of the chunks gives
exactly the token ids of the full text.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casewatch.llm.arrays import ragged_to_binary, binary_to_ragged

# Each worker caches up to twice CHUNK_CACHE_SIZE chunks, each at most MAX_CACHED_CHUNK_LENGTH characters long.
CHUNK_CACHE_SIZE = 400_000
MAX_CACHED_CHUNK_LENGTH = 40

# The cache is stored in Arrow tables, as Python objects would use several times the memory.
_CACHE_SCHEMA = pa.schema({"chunk": pa.large_string(), "ids": pa.large_binary()})

# (normalizer, pre_tokenizer) configs with known piece boundaries: one preserves spaces, the other drops them.
_SPACE_PRESERVING_CONFIG = (
    None,
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
)
_SPACE_DROPPING_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

# Encodes a batch of texts, returning each text's token ids as packed 32-bit integers.
EncodeFn = Callable[[list[str]], list[bytes]]


def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def matches_verbatim(added_token: dict) -> bool:
    """Check whether an added token matches its literal text exactly, regardless of the surrounding context."""
    return not any(
        added_token[option]
        for option in ("lstrip", "rstrip", "single_word", "normalized")
    )


class ChunkEncoder:
    """Wraps an encoder with a chunk cache, which persists across calls and never affects results.
    If the tokenizer config is not recognised, each text is treated as a single chunk.
    """

    def __init__(
        self,
        definition: str,
        encoder_factory: Callable[[str], EncodeFn],
        remembered: int = CHUNK_CACHE_SIZE,
    ):
        self._encode = encoder_factory(definition)
        self._remembered = remembered
        self._recent = self._older = _CACHE_SCHEMA.empty_table()

        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        self._may_cut = (config["normalizer"], config["pre_tokenizer"]) in (
            _SPACE_PRESERVING_CONFIG,
            _SPACE_DROPPING_CONFIG,
        ) and all(
            matches_verbatim(token) and set(token["content"]).isdisjoint(" \n.,!")
            for token in added_tokens
        )
        self._is_letter = _build_byte_mask(ascii_letters.encode())
        self._starts_piece = ~_build_byte_mask(
            _WHITESPACE_LEAD_BYTES
            + b"".join(token["content"].encode()[:1] for token in added_tokens)
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array."""
        # The recent-chunk table outgrows its allocation on every call, so Arrow could not reuse the freed memory.
        pa.default_memory_pool().release_unused()
        data, offsets = binary_to_ragged(texts)
        boundaries = self._cuts(data, offsets)
        chunks = (
            ragged_to_binary(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids, byte_offsets = binary_to_ragged(
            self._recall(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the chunk boundaries: between texts, before a word's leading space, before a newline that follows
        visible ASCII, and between a letter and a period, comma or exclamation mark."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces] = self._starts_piece[data[spaces + 1]]
            before_punctuation = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(",")) | (data[1:] == ord("!"))
            )
            is_boundary[before_punctuation + 1] = self._is_letter[
                data[before_punctuation]
            ]
            before_newline = np.flatnonzero(data[1:] == ord("\n"))
            is_boundary[before_newline + 1] = (data[before_newline] > ord(" ")) & (
                data[before_newline] <= ord("~")
            )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Return token ids for distinct chunks, encoding cache misses. Entries unused for a generation are evicted."""
        if len(self._recent) > self._remembered:
            self._recent, self._older = _CACHE_SCHEMA.empty_table(), self._recent
        recent_hits, recent_misses = _lookup_cached_chunks(chunks, self._recent)
        older_hits, uncached = _lookup_cached_chunks(recent_misses, self._older)
        encoded = pa.array(
            self._encode(uncached.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        new_entries = pa.concat_tables(
            [older_hits, pa.table([uncached, encoded], schema=_CACHE_SCHEMA)]
        )
        cacheable = new_entries.filter(
            pc.less_equal(pc.utf8_length(new_entries["chunk"]), MAX_CACHED_CHUNK_LENGTH)
        )
        self._recent = pa.concat_tables([self._recent, cacheable]).combine_chunks()
        resolved = pa.concat_tables([recent_hits, new_entries])
        return (
            resolved["ids"]
            .combine_chunks()
            .take(pc.index_in(chunks, resolved["chunk"].combine_chunks()))
        )


def _lookup_cached_chunks(
    chunks: pa.Array, cache: pa.Table
) -> tuple[pa.Table, pa.Array]:
    """Return the matching `cache` rows (hits) and the chunks that are not cached (misses)."""
    hits = cache.filter(pc.is_in(cache["chunk"], chunks))
    return hits, chunks.filter(
        pc.invert(pc.is_in(chunks, hits["chunk"].combine_chunks()))
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
