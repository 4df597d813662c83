"""Pack documents into training sequences in Hilbert curve order to keep similar ones together."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from farestage.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from farestage.llm.documents import texts
from farestage.llm.layout import with_cumulative_offset
from farestage.llm.tokenizing import END_ID, Vocabulary
from farestage.scratch import materialize

SEQUENCE_LENGTH = 1024

_KEY_BITS = 60
_ID_BYTES = 4
_BATCH_BYTES = 1 << 22


def pack_by_hilbert_order(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = 4,
    end_id: int = END_ID,
    tokens_per_task: int = 1 << 24,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences in Hilbert curve order.

    Each document's token counts are projected to ``dimensions`` dimensions by hashing. Documents
    are range-sorted by the Hilbert key of that projection, concatenated and split every
    ``sequence_length`` tokens, so only the final sequence can need padding.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, ``curve_key`` and ``token_ids``
    (little-endian uint32). Every document ends with ``end_id``, which is the only token for a null
    or empty text. Long documents span multiple sequences. All rows are packed, including
    duplicates and rows with null ids. Ties on the key are broken by id, nulls first. Empty input
    produces empty output.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"Need a positive sequence length and 2 to {_KEY_BITS} dimensions"
        )
    tokenized = texts(docs).mapInArrow(
        partial(_tokenize_with_hilbert_keys, vocabulary, dimensions, end_id),
        "doc_id long, curve_key long, doc_tokens long, ids binary",
    )
    materialized = materialize(
        tokenized.withColumn("row", monotonically_increasing_id()), compression="zstd"
    )
    docs_with_offsets = with_cumulative_offset(
        materialized, ["curve_key", "doc_id", "row"], "doc_tokens", tokens_per_task
    )
    return docs_with_offsets.mapInArrow(
        partial(_split_into_pieces, vocabulary.id_type, sequence_length),
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
        " curve_key long, token_ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and ``token_ids``.

    A sequence is padded with id 0 to ``sequence_length``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "token_ids"))).alias("pieces"),
    )
    token_ids = array_join(col("pieces.token_ids").cast("array<string>"), "").cast(
        "binary"
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, (padded_length * _ID_BYTES).cast("int"), lit(b"\0")).alias(
            "token_ids"
        ),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code: decode by XORing with the previous output bit.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


def _tokenize_with_hilbert_keys(
    vocabulary: Vocabulary,
    dimensions: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hashes = mix64(
        np.arange(max(vocabulary.size, end_id + 1) * dimensions, dtype=np.uint64)
    )
    projection = (hashes / 2.0**63 - 1).reshape(-1, dimensions)
    bits = _KEY_BITS // dimensions
    for batch, token_ids, offsets in vocabulary.encode(batches, end_id):
        points = np.empty((len(batch), dimensions))
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            tokens, counts = np.unique(
                token_ids[start:end].astype(np.int32), return_counts=True
            )
            points[row] = np.sqrt(counts / (end - start)) @ projection.take(
                tokens, axis=0
            )
        cells = np.minimum((np.tanh(points) + 1) * 2 ** (bits - 1), 2**bits - 1)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve_key": hilbert_keys(cells, bits),
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_column(token_ids, offsets),
            }
        )


def _split_into_pieces(
    id_type: str, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "ids", _BATCH_BYTES):
        doc_starts = batch["position"].to_numpy()
        doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
        piece_counts = (doc_ends - 1) // length - doc_starts // length + 1
        sequence_ids = concat_ranges(doc_starts // length, piece_counts)
        rows = np.repeat(np.arange(len(batch)), piece_counts)
        piece_starts = np.maximum(doc_starts[rows], sequence_ids * length)
        piece_lengths = (
            np.minimum(doc_ends[rows], (sequence_ids + 1) * length) - piece_starts
        )
        token_ids = flatten_bytes(batch["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": piece_starts - doc_starts[rows],
                "length": piece_lengths,
                "doc_tokens": batch["doc_tokens"].take(rows),
                "sequence_id": sequence_ids,
                "offset": piece_starts % length,
                "curve_key": batch["curve_key"].take(rows),
                "token_ids": to_binary_column(
                    token_ids, sizes_to_offsets(piece_lengths)
                ),
            }
        )
