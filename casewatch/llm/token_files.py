"""Read and write a corpus as compact binary files of token ids, in ascending `doc_id` order.

Token ids are replaced by their frequency rank in the corpus, so that most take one byte in `stream_vbyte` encoding.
A corpus directory contains:

    ranks/              Parquet: `rank`, `token_id`, `occurrences`
    tokens/<n>.svb      frames of whole documents; files are ordered by name
    index/              Parquet: `file`, `offset`, `n_bytes`, `n_tokens` and `start` of every frame; written last

Frame layout (little-endian): the header defined below, an int64 id per document, a uint32 token count per document,
a flag byte per document (1 if its id is null), the control bytes, and the data bytes.
"""

from __future__ import annotations

import os
import struct
import zlib
from array import array
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from casewatch.llm import stream_vbyte
from casewatch.llm.arrays import (
    ragged_to_binary,
    ragged_to_lists,
    binary_to_ragged,
    lengths_to_offsets,
)
from casewatch.llm.chunks import ChunkEncoder, EncodeFn, load_tokenizer
from casewatch.llm.corpus import sanitize_text
from casewatch.llm.tasks import Batches, kept, map_slices, share, distributed_bincount
from casewatch.operators.numbering import with_running_totals
from casewatch.sources.files import Files, unique_name
from casewatch.sources.scratch import materialize, new_scratch_path

TOKENS_PER_FILE = 1 << 24

# Magic bytes, document count, and CRC-32 of the frame body.
_HEADER = struct.Struct("<4sII")
_MAGIC = b"SVB1"


def write_tokens(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Encode each full `text` with the tokenizers library, append `end_id`, and write about `file_tokens` per file.

    `corpus_dir` must not exist yet and must be on a file system accessible to both Spark and PyArrow. Null or empty
    text is encoded as `end_id` alone. Null ids sort first. Rows with the same id are all written, ordered by a hash of
    their tokens. Other columns are ignored. Empty input produces a valid, empty corpus.
    """
    spark = docs.sparkSession
    files = Files(spark, corpus_dir)
    if files.exists(corpus_dir):
        raise FileExistsError(corpus_dir)
    definition = Path(tokenizer_path).read_text("utf-8")
    vocab_size = max(end_id, *load_tokenizer(definition).get_vocab().values()) + 1
    dtype = np.min_scalar_type(vocab_size - 1)

    encoded = _encode_and_materialize(docs, definition, end_id, dtype)
    counts = distributed_bincount(
        encoded.select("ids"),
        lambda batch: binary_to_ragged(batch["ids"])[0].view(dtype),
        vocab_size,
    )
    ids_by_rank = np.argsort(-counts, kind="stable")
    rank_table = pa.table(
        {
            "rank": np.arange(vocab_size),
            "token_id": ids_by_rank,
            "occurrences": counts[ids_by_rank],
        }
    )
    spark.createDataFrame(rank_table).coalesce(1).write.parquet(f"{corpus_dir}/ranks")

    files.make_folder(f"{corpus_dir}/tokens")
    tokens_uri = files.absolute(f"{corpus_dir}/tokens")
    ranks = share(docs, np.argsort(ids_by_rank).astype(np.uint32))
    sort_keys = [col("doc_id"), xxhash64("ids")]
    ordered = encoded.repartitionByRange(
        int(counts.sum()) // file_tokens + 1, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    frames = map_slices(
        ordered,
        lambda batches: _write_file(batches, tokens_uri, ranks.value, dtype),
        "file_no bigint, file string, offset bigint, n_bytes bigint, n_tokens bigint, start_in_file bigint",
    )
    _with_start_offsets(materialize(frames)).write.parquet(f"{corpus_dir}/index")


def read_tokens(
    spark: SparkSession, corpus_dir: str, packed: bool = False
) -> DataFrame:
    """Return `doc_id`, `start` (the token offset in the corpus), `n_tokens` and `token_ids` for each document.

    If `packed`, `token_ids` is binary: little-endian 32-bit integers. A corrupt frame raises an error.
    """
    index = spark.read.parquet(f"{corpus_dir}/index")
    ranks = spark.read.parquet(f"{corpus_dir}/ranks").toArrow().sort_by("rank")
    ids_by_rank = share(index, ranks["token_id"].to_numpy().astype("<i4"))
    tokens_uri = Files(spark, corpus_dir).absolute(f"{corpus_dir}/tokens")

    def read_frames(batches: Batches) -> Iterator[dict[str, object]]:
        fs, path = _resolve_file_system(tokens_uri)
        for frame in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{frame['file']}") as file:
                doc_ids, token_ranks, offsets = unpack_frame(
                    file.read_at(frame["n_bytes"], frame["offset"])
                )
            ids = ids_by_rank.value.take(token_ranks)
            yield {
                "doc_id": doc_ids,
                "start": frame["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": (
                    ragged_to_binary(ids, offsets).cast(pa.binary())
                    if packed
                    else ragged_to_lists(ids, offsets)
                ),
            }

    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        (index.agg(F.sum("n_tokens")).first()[0] or 0) // TOKENS_PER_FILE,
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_slices(
        index.repartitionByRange(n_partitions, "start").sortWithinPartitions("start"),
        read_frames,
        schema,
    )


def pack_frame(
    doc_ids: pa.Array, token_ranks: np.ndarray, offsets: np.ndarray
) -> bytes:
    sections = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        np.diff(offsets).astype("<u4"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        *stream_vbyte.pack(token_ranks),
    )
    body = b"".join(section.tobytes() for section in sections)
    return _HEADER.pack(_MAGIC, len(doc_ids), zlib.crc32(body)) + body


def unpack_frame(frame: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a frame into its document ids and a ragged array of their token ranks."""
    magic, n_docs, checksum = _HEADER.unpack_from(frame)
    body = np.frombuffer(frame, np.uint8, offset=_HEADER.size)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a frame of token ids is damaged")
    doc_ids, lengths, is_null, encoded = np.split(
        body, [8 * n_docs, 12 * n_docs, 13 * n_docs]
    )
    offsets = lengths_to_offsets(lengths.view("<u4"))
    control, data = np.split(encoded, [-(-offsets[-1] // 4)])
    doc_ids = pa.array(doc_ids.view("<i8").copy(), mask=is_null.astype(bool))
    return doc_ids, stream_vbyte.unpack(control, data, offsets[-1]), offsets


def library_encoder(definition: str) -> EncodeFn:
    # Spark gives a task one core, so the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = load_tokenizer(definition)
    return lambda texts: [
        array("i", encoding.ids).tobytes()
        for batch in batched(texts, 1024)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _encode_and_materialize(
    docs: DataFrame, definition: str, end_id: int, dtype: np.dtype
) -> DataFrame:
    """Encode documents as `doc_id` and packed `ids`, materialized because both counting and writing read them."""
    broadcast_definition = share(docs, definition)

    def encode(batches: Batches) -> Iterator[dict[str, object]]:
        for batch in batches:
            ids, offsets = kept(
                ChunkEncoder, broadcast_definition.value, library_encoder
            )(batch["text"])
            terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            yield {
                "doc_id": batch["doc_id"],
                "ids": ragged_to_binary(
                    terminated_ids, offsets + range(len(offsets))
                ).cast(pa.binary()),
            }

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    schema = "doc_id bigint, ids binary"
    scratch_dir = new_scratch_path(docs.sparkSession, "tokens")
    map_slices(texts, encode, schema).write.parquet(scratch_dir, compression="zstd")
    return docs.sparkSession.read.schema(schema).parquet(scratch_dir)


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _write_file(
    batches: Batches, tokens_uri: str, ranks: np.ndarray, dtype: np.dtype
) -> Iterator[dict[str, object]]:
    """Write one partition to a hidden temporary file and rename it, so that task retries are idempotent."""
    fs, path = _resolve_file_system(tokens_uri)
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:08d}.svb"
    temp_path = f"{path}/{unique_name('.draft')}"
    frame_sizes, token_counts = [], []
    with fs.open_output_stream(temp_path) as file:
        for batch in batches:
            data, offsets = binary_to_ragged(batch["ids"])
            token_ranks = ranks.take(data.view(dtype))
            frame_sizes.append(
                file.write(
                    pack_frame(batch["doc_id"], token_ranks, offsets // dtype.itemsize)
                )
            )
            token_counts.append(len(token_ranks))
    fs.move(temp_path, f"{path}/{file_name}")
    if frame_sizes:
        yield {
            "file_no": [partition_id] * len(frame_sizes),
            "file": [file_name] * len(frame_sizes),
            "offset": lengths_to_offsets(frame_sizes)[:-1],
            "n_bytes": frame_sizes,
            "n_tokens": token_counts,
            "start_in_file": lengths_to_offsets(token_counts)[:-1],
        }


def _with_start_offsets(frames: DataFrame) -> DataFrame:
    file_sizes = frames.groupBy(lit("all").alias("corpus"), "file_no").agg(
        F.sum("n_tokens").alias("size")
    )
    file_starts = with_running_totals(
        file_sizes, "corpus", "file_no", {"file_start": "size"}
    )
    return frames.join(file_starts, "file_no").selectExpr(
        "file", "offset", "n_bytes", "n_tokens", "file_start + start_in_file AS start"
    )
