"""Tests that sequence packing includes every token exactly once and clusters similar documents."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from farestage.llm import jobs
from farestage.llm.packing import (
    assemble_sequences,
    hilbert_keys,
    pack_by_hilbert_order,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_sample_rows


def sort_and_check_pieces(pieces, sequence_length: int) -> list:
    """Return the pieces sorted by position, asserting they are contiguous and in Hilbert order."""
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(sorted_pieces))
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_every_sample_token_exactly_once(spark, sample_dir, plain_ids):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in rows}
    packed_counts = defaultdict(int)
    for piece in sort_and_check_pieces(
        jobs.packed_pieces(spark, sample_dir).collect(), 1024
    ):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }


def test_edge_case_rows_round_trip(large_spark, vocabulary, plain_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 100_000)]),
        (None, "nameless"),
        *[(50, "again")] * 300,
    ]
    docs = documents(large_spark, rows)
    pieces_df = pack_by_hilbert_order(
        docs, vocabulary, sequence_length=100, tokens_per_task=30_000
    )
    reconstructed = []
    for piece in sort_and_check_pieces(pieces_df.collect(), 100):
        if piece.start == 0:
            reconstructed.append((piece.doc_id, []))
        reconstructed[-1][1].extend(np.frombuffer(piece.token_ids, "<u4").tolist())
    assert_same_rows(
        reconstructed, [(doc_id, plain_ids(text)) for doc_id, text in rows]
    )


def test_hilbert_order_clusters_documents_by_topic(spark, vocabulary):
    topics = ["abc", "def", "ghi", "jkl"]
    rows = [(seed, random_text(seed, 400, topics[seed % 4])) for seed in range(200)]
    pieces = sort_and_check_pieces(
        pack_by_hilbert_order(documents(spark, rows), vocabulary).collect(), 1024
    )
    assert sum(a.doc_id % 4 != b.doc_id % 4 for a, b in pairwise(pieces)) < 30


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0), (15, 0)])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, vocabulary, plain_ids, words, padding
):
    text = " the" * words
    pieces_df = pack_by_hilbert_order(
        documents(spark, [(1, text)]), vocabulary, sequence_length=8
    )
    sequences = sorted(assemble_sequences(pieces_df, 8).collect())
    packed_ids = np.frombuffer(b"".join(row.token_ids for row in sequences), "<u4")
    assert packed_ids.tolist() == plain_ids(text) + [0] * padding
    assert [row.n_tokens for row in sequences] == [8, words - 7]


def test_empty_input(spark, vocabulary):
    assert pack_by_hilbert_order(documents(spark, []), vocabulary).collect() == []
