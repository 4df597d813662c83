"""Read and write a corpus as binary token files that encode frequent tokens in one byte.

A store is a directory containing the Parquet table ``ranks`` (``rank``, ``token_id``,
``occurrences``) and the files ``shards/part-*``, numbered in document order. Each file is a
sequence of blocks with the following layout (all numbers are little-endian):

    magic ``FTK1``; as int64: document count, the block's token offset in the store, data byte count
    per document: id (int64), id validity flag (one byte), token count (uint32)
    the control bytes, then the data bytes, of the token ranks (:mod:`farestage.llm.varint`)
    one line feed
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, monotonically_increasing_id

from farestage.llm import varint
from farestage.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
)
from farestage.llm.documents import texts
from farestage.llm.layout import with_cumulative_offset
from farestage.llm.tokenizing import END_ID, Vocabulary
from farestage.scratch import materialize, scratch_scope

_MAGIC = b"FTK1"
_HEADER_DTYPE = np.dtype(
    [("magic", "S4"), ("documents", "<i8"), ("start", "<i8"), ("data_bytes", "<i8")]
)
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_RANKS_SCHEMA = "rank long, token_id long, occurrences long"
_BATCH_BYTES = 1 << 19


def write_token_store(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    *,
    end_id: int = END_ID,
    block_bytes: int = 1 << 19,
    blocks_per_file: int = 32,
    tokens_per_task: int = 1 << 24,
) -> None:
    """Write the documents' token ids to a new store at ``path``, in ascending ``doc_id`` order.

    Tokens are ranked by corpus frequency, with ties broken by token id. Every document ends with
    ``end_id`` (the only token for null or empty text) and is never split across blocks. All rows
    are written: null ids sort first, and rows with the same id are adjacent. Empty input produces
    a readable, empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        encoded = texts(docs).mapInArrow(
            partial(_tokenize, vocabulary, end_id),
            "doc_id long, n_tokens long, ids binary",
        )
        tokens = materialize(
            encoded.withColumn("row", monotonically_increasing_id()), compression="zstd"
        )
        ranks = _rank_tokens(tokens, vocabulary.id_type)
        spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
            f"{path}/ranks"
        )
        rank_of_token = np.zeros(max(vocabulary.size, end_id + 1), np.uint32)
        rank_of_token[ranks["token_id"].to_numpy()] = ranks["rank"].to_numpy()

        @arrow_udf("control binary, data binary")
        def compress(ids: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes(
                [pa.record_batch({"ids": ids})], "ids", _BATCH_BYTES
            )
            parts = [
                _compress(rank_of_token, vocabulary.id_type, batch["ids"])
                for batch in batches
            ]
            return pa.concat_arrays(parts)

        compressed = tokens.select(
            "doc_id", "row", "n_tokens", compress("ids").alias("coded")
        )
        with_offsets = with_cumulative_offset(
            compressed, ["doc_id", "row"], "n_tokens", tokens_per_task
        )
        blocks = with_offsets.select(
            "doc_id", "n_tokens", "position", "coded.*"
        ).mapInArrow(partial(_write_blocks, block_bytes), "block binary")
        # The text writer preserves raw bytes and only commits files from successful tasks.
        writer = blocks.select(col("block").cast("string")).write
        writer.option("maxRecordsPerFile", blocks_per_file).text(
            f"{path}/shards", "none", "\n"
        )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as one row per document. A corrupt file fails the job.

    The columns are ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens``
    and ``token_ids`` (the original tokenizer ids, as little-endian uint32).
    """
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    files = spark.read.format("binaryFile").load(f"{path}/shards").select("content")
    return files.mapInArrow(
        partial(_read_files, ranks["token_id"].to_numpy().astype("<u4")),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def read_blocks(content: bytes, token_of_rank: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Decode a shard file into one batch per block, with the schema of :func:`read_token_store`."""
    cursor = 0

    def read_array(dtype: np.dtype, count: int) -> np.ndarray:
        nonlocal cursor
        section = np.frombuffer(content, dtype, count, cursor)
        cursor += section.nbytes
        return section

    while cursor < len(content):
        magic, n_docs, start, data_bytes = read_array(_HEADER_DTYPE, 1).item()
        if magic != _MAGIC:
            raise ValueError(
                f"No token block starts at byte {cursor - _HEADER_DTYPE.itemsize}"
            )
        entries = read_array(_ENTRY_DTYPE, n_docs)
        token_counts = entries["n_tokens"].astype(np.int64)
        control = read_array(np.uint8, varint.control_sizes(token_counts).sum())
        ranks = varint.decode(
            control, read_array(np.uint8, data_bytes + 1)[:-1], token_counts
        )
        offsets = sizes_to_offsets(token_counts)
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": start + offsets[:-1],
                "n_tokens": token_counts,
                "token_ids": to_binary_column(token_of_rank.take(ranks), offsets),
            }
        )


def _tokenize(
    vocabulary: Vocabulary, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, ids, offsets in vocabulary.encode(batches, end_id):
        columns = [batch["doc_id"], np.diff(offsets), to_binary_column(ids, offsets)]
        yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids"])


def _rank_tokens(tokens: DataFrame, id_type: str) -> pa.Table:
    """Rank observed tokens by frequency. The collected result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in split_batches_by_bytes(batches, "ids", 8 * _BATCH_BYTES):
            counts = np.bincount(
                flatten_bytes(batch["ids"])[0].view(id_type), minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch({"token_id": seen_ids, "occurrences": totals[seen_ids]})

    partial_counts = tokens.select("ids").mapInArrow(
        count_tokens, "token_id long, occurrences long"
    )
    counts = partial_counts.groupBy("token_id").agg(
        F.sum("occurrences").alias("occurrences")
    )
    ranked = counts.toArrow().sort_by(
        [("occurrences", "descending"), ("token_id", "ascending")]
    )
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def _compress(rank_of_token: np.ndarray, id_type: str, ids: pa.Array) -> pa.Array:
    packed, byte_offsets = flatten_bytes(ids)
    offsets = byte_offsets // np.dtype(id_type).itemsize
    control, data, data_offsets = varint.encode(
        rank_of_token.take(packed.view(id_type)), offsets
    )
    control_offsets = sizes_to_offsets(varint.control_sizes(np.diff(offsets)))
    streams = [
        to_binary_column(control, control_offsets),
        to_binary_column(data, data_offsets),
    ]
    return pa.StructArray.from_arrays(streams, ["control", "data"])


def _write_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "data", block_bytes):
        entries = np.empty(len(batch), _ENTRY_DTYPE)
        entries["doc_id"] = batch["doc_id"].fill_null(0)
        entries["has_id"] = batch["doc_id"].is_valid()
        entries["n_tokens"] = batch["n_tokens"]
        control, data = (
            flatten_bytes(batch[stream])[0] for stream in ("control", "data")
        )
        header = np.array(
            (_MAGIC, len(batch), batch["position"][0].as_py(), len(data)), _HEADER_DTYPE
        )
        block = b"".join(
            section.tobytes() for section in (header, entries, control, data)
        )
        yield pa.record_batch({"block": [block]})


def _read_files(
    token_of_rank: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            yield from read_blocks(content.as_buffer(), token_of_rank)
