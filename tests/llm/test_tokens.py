"""Tests for BPE encoding and token files, using the tokenizers library as the reference."""

import hashlib
import json
import random
import tracemalloc
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from casewatch.llm import bpe, queries, stream_vbyte
from casewatch.llm.chunks import ChunkEncoder
from casewatch.llm.corpus import get_tokenizer_path
from casewatch.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from casewatch.llm.token_files import (
    library_encoder,
    read_tokens,
    unpack_frame,
    write_tokens,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows_unchanged,
    documents,
    with_clashing_columns,
)
from tests.support.datasets import collect_dicts, collect_sorted_tuples

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)

# Text fragments that exercise edge cases in pre-tokenization, normalization and BPE merging.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,!'<|aAsé1İΣß\u0301\u00a0\u0085\u2028\u3000\x1c\u200b\U0001f600",
    "  ",
    "'ll",
    "the",
    "ing",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "</w>"]


@cache
def definition(name):
    return Path(get_tokenizer_path(name)).read_text("utf-8")


@cache
def library(name):
    return Tokenizer.from_str(definition(name))


@cache
def encoder(name):
    return ChunkEncoder(definition(name), bpe.text_encoder)


def expected_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(encode, name, texts):
    ids, offsets = encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == expected_ids(name, text), repr(text[:80])


@parametrize_tokenizers
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    assert_encoding_matches_reference(encoder(name), name, texts)


@parametrize_tokenizers
def test_encoding_matches_reference_for_full_vocabulary_and_long_runs(name):
    rng = random.Random(1)
    words = [
        token.removesuffix("</w>").replace("Ġ", " ")
        for token in sorted(library(name).get_vocab())
    ]
    concatenated = ["".join(rng.choices(words, k=3)) for _ in range(5000)]
    runs = [char * count for char in "a-.=!0é" for count in (*range(1, 70), 20_001)]
    assert_encoding_matches_reference(
        encoder(name),
        name,
        [" ".join(words), *concatenated, *runs, "".join(rng.choices("abe", k=50_000))],
    )


def test_unsupported_tokenizer_config_skips_chunking():
    config = json.loads(definition(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    ids, _ = ChunkEncoder(config_json, library_encoder)(pa.array(["one, two.\nthree"]))
    assert (
        ids.tolist() == Tokenizer.from_str(config_json).encode("one, two.\nthree").ids
    )


@parametrize_tokenizers
def test_decoding_matches_reference_for_arbitrary_ids(spark, name):
    rng = random.Random(2)
    id_lists = [
        [],
        [60_000, 5],
        *(
            [rng.randrange(rng.choice([400, 49_408])) for _ in range(12)]
            for _ in range(200)
        ),
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids in [*id_lists, None, [None, -1]]], "token_ids array<int>"
    )
    decoded = [
        row["decoded"]
        for row in collect_dicts(bpe.decode(tokens_df, get_tokenizer_path(name)))
    ]
    assert decoded == [
        *library(name).decode_batch(id_lists, skip_special_tokens=False),
        "",
        "",
    ]


def test_byte_level_round_trip_preserves_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS, partitions=1))
    path = get_tokenizer_path(BYTE_TOKENIZER)
    rows = collect_dicts(
        bpe.decode(bpe.encode(docs.selectExpr("*", "'old' AS token_ids"), path), path)
    )
    assert_rows_unchanged(rows, docs)
    assert all(
        row["decoded"] == (row["text"] or "")
        and row["n_tokens"] == len(row["token_ids"])
        for row in rows
    )
    assert bpe.round_trip(documents(spark, []), path).isEmpty()


def test_bpe_digests_match_reference(spark, corpus):
    expected = []
    for row in corpus["documents"]:
        ids = expected_ids(WORD_TOKENIZER, row["text"])
        parts = (
            np.array(ids, "<u4").tobytes(),
            library(WORD_TOKENIZER).decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(part).hexdigest() for part in parts),
            )
        )
    assert collect_sorted_tuples(queries.bpe_digests(spark, corpus.folder)) == sorted(
        expected
    )


def test_stream_vbyte_packs_all_four_byte_lengths():
    control, data = stream_vbyte.pack(np.array([255, 256, 65_536, 2**32 - 1, 7]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 255, 255, 255, 255, 7, 0, 0, 0]


@settings(deadline=None, database=None)
@given(numbers=st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trip(numbers):
    assert (
        stream_vbyte.unpack(
            *stream_vbyte.pack(np.array(numbers, np.uint32)), len(numbers)
        ).tolist()
        == numbers
    )


def test_edge_case_rows_are_written_in_id_order_and_read_back(spark, tmp_path):
    output_dir = tmp_path / "token files"
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    write_tokens(
        docs,
        str(output_dir),
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=70_000,
        file_tokens=30_000,
    )
    rows = sorted(
        collect_dicts(read_tokens(spark, str(output_dir))), key=lambda row: row["start"]
    )
    expected = [
        (doc_id, [*expected_ids(BYTE_TOKENIZER, text), 70_000])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(
        ((row["doc_id"], row["token_ids"]) for row in rows), key=repr
    ) == sorted(expected, key=repr)
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]

    file_contents = [
        file.read_bytes() for file in sorted((output_dir / "tokens").iterdir())
    ]
    stored_doc_ids = [
        doc_id
        for frame in file_contents
        if frame
        for doc_id in unpack_frame(frame)[0].to_pylist()
    ]
    assert len(file_contents) > 2
    assert (
        stored_doc_ids
        == [row["doc_id"] for row in rows]
        == [None, None, -(2**63), 1, 2, 3, 4, 5, 5, 6, 7, 7, 2**63 - 1]
    )
    occurrences = (
        pq.read_table(output_dir / "ranks").sort_by("rank")["occurrences"].to_pylist()
    )
    assert occurrences == sorted(occurrences, reverse=True)
    assert sum(map(len, file_contents)) < 1.3 * sum(occurrences)


def test_rejects_overwrite_and_detects_corruption(spark, tmp_path):
    docs = documents(spark, ["one text"])
    output_dir = tmp_path / "corpus"
    write_tokens(docs, str(output_dir), get_tokenizer_path(BYTE_TOKENIZER))
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(output_dir), get_tokenizer_path(BYTE_TOKENIZER))
    (file,) = (output_dir / "tokens").iterdir()
    file.write_bytes(file.read_bytes()[:-1] + b"\x09")
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, str(output_dir)).collect()


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_tokens(
        documents(spark, []), f"{tmp_path}/corpus", get_tokenizer_path(BYTE_TOKENIZER)
    )
    assert read_tokens(spark, f"{tmp_path}/corpus").isEmpty()


def test_token_file_contents_match_reference(spark, corpus):
    expected, start = [], 0
    for row in sorted(corpus["documents"], key=lambda row: row["doc_id"]):
        ids = [*expected_ids(BYTE_TOKENIZER, row["text"]), 0]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert (
        collect_sorted_tuples(queries.token_file_contents(spark, corpus.folder))
        == expected
    )


def test_decoding_does_not_leak_arrow_memory():
    decode = bpe.OffsetDecoder(definition(WORD_TOKENIZER))
    ids = np.arange(40_000, dtype=np.int32)
    baseline_bytes = pa.total_allocated_bytes()
    for _ in range(5):
        decode(ids, np.array([0, 100, len(ids)]))
    assert pa.total_allocated_bytes() <= baseline_bytes


def test_chunk_cache_has_low_memory_overhead():
    def make_stub_encoder(_):
        return lambda chunks: [chunk.encode("utf-32-le")[-8:] for chunk in chunks]

    encode = ChunkEncoder(definition(WORD_TOKENIZER), make_stub_encoder)
    words = pa.array([f"word{i}" for i in range(50_000)])
    encode(words[:1])
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    encode(words)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    assert retained_bytes < 60 * len(words)


def test_chunk_cache_eviction_does_not_change_token_ids():
    encode = ChunkEncoder(definition(WORD_TOKENIZER), bpe.text_encoder, remembered=8)
    rng = random.Random(3)
    for _ in range(40):
        assert_encoding_matches_reference(
            encode,
            WORD_TOKENIZER,
            [" ".join(rng.choices([*EDGE_CASE_FRAGMENTS, "long" * 20], k=9))],
        )
