"""Tests that token IDs match the tokenizers library and round-trip through the binary store."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farestage.llm import jobs, varint
from farestage.llm.arrays import flatten_bytes, sizes_to_offsets
from farestage.llm.token_store import read_blocks, read_token_store, write_token_store
from farestage.llm.tokenizing import CachingEncoder
from farestage.llm.word_memory import WordCache, build_word_keys
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_sample_rows

FRAGMENTS = [
    *" \n\t\r.,'asZ7é漢\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301",
    *("  ", "'ll", "the", "<|endoftext|>"),
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(tokenizer_file, name):
    tokenizer_json = tokenizer_file.with_name(name).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json, "<u2")
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @example(["\n\n", "0", " ", "a  ", "b", ".", " \n\n<|endoftext|>"])
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text()
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(*flatten_bytes(pa.array(texts, pa.string())))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_ids_match()
    rng = random.Random(1)
    large_batch = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(30_000)
    ]
    assert_ids_match.hypothesis.inner_test(large_batch)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 70_000))))
def test_varint_round_trip(lists):
    values = np.array([value for sublist in lists for value in sublist], np.uint32)
    counts = np.array([len(sublist) for sublist in lists], np.int64)
    control, data, _ = varint.encode(values, sizes_to_offsets(counts))
    assert varint.decode(control, data, counts).tolist() == values.tolist()


def test_word_cache_distinguishes_keys_and_skips_inserts_when_full():
    def make_keys(*words: bytes) -> np.ndarray:
        return build_word_keys(*flatten_bytes(pa.array(words)))

    cache = WordCache(np.dtype("<u2"), capacity=3)
    cache.add(make_keys(b"a", b"b" * 24, b"b" * 23), np.arange(6), np.array([1, 2, 3]))
    cache.add(make_keys(b"late"), np.array([9]), np.array([1]))
    starts, sizes = cache.find(
        make_keys(b"b" * 23, b"a", b"a\0", b"b" * 24, b"b" * 25, b"late")
    )
    cached_ids = [
        cache.ids[start : start + size].tolist() for start, size in zip(starts, sizes)
    ]
    assert cached_ids == [[3, 4, 5], [0], [], [], [], []]


def test_varint_encodes_known_values_to_expected_bytes():
    control, data, offsets = varint.encode(
        np.array([255, 256, 2**16, 2**24, 1]), np.array([0, 5])
    )
    assert control.tolist() == [0b11_10_01_00, 0] and offsets.tolist() == [0, 11]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 0, 0, 0, 1, 1]


def test_sample_documents_match_reference_tokenizer(spark, sample_dir, plain_ids):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    token_arrays = [np.array(plain_ids(text), "<u4") for _, text in rows]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, token_arrays)
    ]
    assert_same_rows(jobs.stored_tokens(spark, sample_dir).collect(), expected)


def test_edge_case_rows_round_trip_in_order_across_shards(
    large_spark, vocabulary, plain_ids, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 100_000),
        *(random_text(seed, 40) for seed in range(80)),
    ]
    rows = [
        (None, "nameless"),
        (-(2**63), "least"),
        *enumerate(texts),
        *[(2**62 + 1, "twice")] * 2,
    ]
    write_options = {
        "block_bytes": 500,
        "blocks_per_file": 2,
        "tokens_per_task": 50_000,
    }
    write_token_store(
        documents(large_spark, rows), vocabulary, str(tmp_path), **write_options
    )
    token_arrays = [np.array(plain_ids(text), "<u4") for _, text in rows]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(rows, starts, token_arrays)
    ]
    stored_rows = (
        read_token_store(large_spark, str(tmp_path)).orderBy("start").collect()
    )
    assert list(map(tuple, stored_rows)) == expected

    counts = Counter(np.concatenate(token_arrays).tolist())
    ids_by_rank = np.array(
        sorted(counts, key=lambda token: (-counts[token], token)), "<u4"
    )
    files = sorted(tmp_path.glob("shards/part-*"))
    blocks = [
        block for file in files for block in read_blocks(file.read_bytes(), ids_by_rank)
    ]
    assert len(files) > 10
    assert [
        tuple(row.values()) for block in blocks for row in block.to_pylist()
    ] == expected
    # Deliberately corrupt a shard by truncating it or prepending a byte.
    for corrupted in (files[0].read_bytes()[:-2], b"?" + files[0].read_bytes()):
        with pytest.raises(ValueError):
            list(read_blocks(corrupted, ids_by_rank))


def test_empty_input_writes_empty_store_and_overwrite_fails(
    spark, vocabulary, tmp_path
):
    write_token_store(documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(documents(spark, [(1, "text")]), vocabulary, str(tmp_path))
