"""Exact substring deduplication using a bucketed suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the minimum
hash of its short substrings. Equal windows have equal anchors regardless of position, so the anchor
is the bucket key. Adjacent windows usually share an anchor and are shuffled as one text *segment*.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from farestage.llm import arrays, spans
from farestage.llm.documents import (
    KEY,
    pack_key_columns,
    evaluate_once,
    select_keyed_texts,
    disable_broadcast,
    texts,
)
from farestage.llm.suffix_sort import WORD_BYTES, sort_suffixes
from farestage.scratch import keeps_only_result, materialize

MIN_LENGTH = 200

# Anchor length as a fraction of the window: the initial pass, then each split of skewed buckets.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.8, 1.0)
_SEGMENT_WINDOWS = 512
_SLAB_WINDOWS = 1 << 15
_BATCH_BYTES = 1 << 22
_SORTED_SEGMENTS = 1024
_SEGMENT_SCHEMA = "doc_id long, text_hash long, start int, length int, anchor long"


def remove_repeated_bytes(docs: DataFrame, **options) -> DataFrame:
    """Remove from each row the bytes found by :func:`repeated_spans` with ``options``.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (the maximal spans) and ``kept`` (the remaining
    bytes, which may contain partial UTF-8 characters). Null text is treated as empty.
    """
    annotated = spans.with_spans(texts(docs), repeated_spans(docs, **options))
    return annotated.select(
        "row.doc_id",
        coalesce(octet_length("row.text"), lit(0)).cast("long").alias("n_bytes"),
        "removed",
        spans.bytes_outside(col("row.text"), col("removed")).alias("kept"),
    )


def remove_repeated_text(docs: DataFrame, **options) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all other columns.

    A character is removed if any of its bytes is, and a document is dropped if all its text is
    removed. Rows without repeats, including those with null or empty text, are unchanged.
    """
    text = col("row.text")
    removed = col("removed")
    deduped = spans.bytes_outside(
        text, spans.expand_to_char_boundaries(text, removed)
    ).cast("string")
    output_texts = when(F.size(removed) == 0, array(text)).otherwise(
        array_remove(array(deduped), "")
    )
    annotated = spans.with_spans(docs, repeated_spans(docs, **options))
    result = annotated.select("row", explode(output_texts).alias("text"))
    return result.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


@keeps_only_result
def repeated_spans(
    docs: DataFrame, *, min_length: int = MIN_LENGTH, bucket_segments: int = 1024
) -> DataFrame:
    """Return, per document key, the ``removed`` spans that cover all repeated substrings.

    Substrings are ``min_length`` UTF-8 bytes within one text, may overlap, and are matched against
    the original input. All occurrences are removed, so no tie-breaking is needed. Null, empty and
    shorter texts have no spans. Each row is a separate document regardless of id, so every
    substring of a duplicate row is a repeat. Texts of any length are hashed in chunks, and empty
    input yields no spans.

    Only segments whose anchor occurs more than once are fetched, and identical segments are sorted
    once. Buckets with more than ``bucket_segments`` distinct segments are split by longer anchors.
    """
    if min_length < WORD_BYTES:
        raise ValueError(f"min_length must be at least {WORD_BYTES}")
    initial_length, *split_lengths = (
        max(WORD_BYTES, round(ratio * min_length)) for ratio in _ANCHOR_LENGTH_RATIOS
    )
    segments = _fetch_segments(select_keyed_texts(docs), min_length, initial_length)
    segments = _split_skewed_buckets(
        segments, min_length, split_lengths, bucket_segments
    )
    buckets = (
        segments.groupBy("anchor", "digest", "bytes")
        .agg(count("*").alias("copies"))
        .groupBy("anchor")
        .agg(collect_list(struct("digest", "bytes", "copies")).alias("segments"))
    )
    repeats = buckets.mapInArrow(
        partial(_find_repeats, min_length),
        "anchor long, digest long, first int, last int",
    )
    matches = segments.drop("bytes").join(materialize(repeats), ["anchor", "digest"])
    span = spans.span(
        col("start") + col("first"), col("start") + col("last") + min_length
    )
    return matches.groupBy(*KEY).agg(
        spans.merge_overlapping(sort_array(collect_set(span))).alias("removed")
    )


def _fetch_segments(keyed: DataFrame, window: int, anchor_length: int) -> DataFrame:
    def extract_segments(data: Column) -> Column:
        return transform(
            "places",
            lambda x: x.withField("bytes", data.substr(x["start"] + 1, x["length"])),
        )

    locations = disable_broadcast(
        pack_key_columns(_find_candidate_segments(keyed, window, anchor_length))
    )
    candidate_docs = pack_key_columns(keyed).join(locations, "key")
    segments = evaluate_once(col("text").cast("binary"), extract_segments)
    return _materialize_segments(candidate_docs.select("key.*", inline(segments)))


@keeps_only_result
def _find_candidate_segments(
    keyed: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Find each document's segments that may contain a repeat, shuffling only their locations."""
    full_texts = keyed.select(*KEY, lit(0).alias("start"), col("text").alias("bytes"))
    locations = materialize(
        full_texts.mapInArrow(
            partial(_locate_segments, window, anchor_length),
            f"{_SEGMENT_SCHEMA}, uses byte",
        )
    )
    anchor_counts = locations.groupBy("anchor").agg(F.sum("uses").alias("uses"))
    repeated_anchors = materialize(
        anchor_counts.filter(col("uses") > 1).select("anchor")
    )
    location = struct("start", "length", "anchor")
    candidates = locations.join(repeated_anchors, "anchor", "semi")
    return candidates.groupBy(*KEY).agg(collect_set(location).alias("places"))


def _split_skewed_buckets(
    segments: DataFrame, window: int, anchor_lengths: list[int], max_segments: int
) -> DataFrame:
    """Split skewed buckets by longer anchors. The last covers the full window, removing skew."""
    unskewed_dfs = []
    for anchor_length in anchor_lengths:
        sizes = segments.groupBy("anchor").agg(count_distinct("digest").alias("size"))
        skewed_anchors = materialize(
            sizes.filter(col("size") > max_segments).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        unskewed_dfs.append(segments.join(skewed_anchors, "anchor", "anti"))
        split = partial(_split_segments, window, anchor_length)
        skewed_df = segments.join(skewed_anchors, "anchor", "semi")
        segments = _materialize_segments(
            skewed_df.mapInArrow(split, f"{_SEGMENT_SCHEMA}, bytes binary")
        )
    return reduce(DataFrame.unionByName, unskewed_dfs, segments)


def _materialize_segments(segments: DataFrame) -> DataFrame:
    return materialize(segments.drop("length").withColumn("digest", xxhash64("bytes")))


def _locate_segments(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "bytes", _BATCH_BYTES):
        if result := _split_at_anchors(batch, window, anchor_length):
            segments, _, anchor_counts = result
            yield segments.append_column("uses", pa.array(anchor_counts))


def _split_segments(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(
        batches, "bytes", max(_BATCH_BYTES // window, 1)
    ):
        segments, starts, _ = _split_at_anchors(batch, window, anchor_length)
        sizes = segments["length"].to_numpy()
        data = arrays.flatten_bytes(batch["bytes"])[0][
            arrays.concat_ranges(starts, sizes)
        ]
        yield segments.append_column(
            "bytes", arrays.to_binary_column(data, arrays.sizes_to_offsets(sizes))
        )


def _split_at_anchors(
    batch: pa.RecordBatch, window: int, anchor_length: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray] | None:
    """Return a batch's segments, their byte offsets in the batch, and per-chunk anchor counts.

    An anchor whose substring recurs in a chunk counts as 2, since its segment may repeat internally.
    """
    data, offsets = arrays.flatten_bytes(batch["bytes"])
    if len(data) < window:
        return None
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    boundaries = np.concatenate((offsets, start_limits))
    chunks = [
        _segment_chunk(data, offset, boundaries, window, anchor_length)
        for offset in range(0, len(data) - window + 1, _SLAB_WINDOWS)
    ]
    starts, window_counts, anchors, anchor_counts = map(np.concatenate, zip(*chunks))
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts < start_limits[rows]
    starts, rows = starts[in_bounds], rows[in_bounds]
    segments = {
        **{name: batch[name].take(rows) for name in KEY},
        "start": (batch["start"].to_numpy()[rows] + starts - offsets[rows]).astype(
            np.int32
        ),
        "length": (window_counts[in_bounds] + window - 1).astype(np.int32),
        "anchor": anchors[in_bounds].view(np.int64),
    }
    return pa.record_batch(segments), starts, anchor_counts[in_bounds]


def _segment_chunk(
    data: np.ndarray,
    offset: int,
    boundaries: np.ndarray,
    window: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    words = arrays.sliding_uint64(data[offset : offset + _SLAB_WINDOWS + window - 1])
    word_hashes = arrays.mix64(words[: 1 - WORD_BYTES])
    hashes = arrays.widen_windows(word_hashes, WORD_BYTES, anchor_length, arrays.chain)
    hashes_per_window = window - anchor_length + 1
    anchors = arrays.widen_windows(hashes, 1, hashes_per_window, np.minimum)
    is_start = arrays.changes(anchors)
    is_start[
        boundaries[(boundaries >= offset) & (boundaries < offset + len(is_start))]
        - offset
    ] = True
    starts, window_counts = arrays.runs(is_start)
    is_oversized = window_counts > _SEGMENT_WINDOWS
    for start, size in zip(starts[is_oversized], window_counts[is_oversized]):
        is_start[start : start + size : _SEGMENT_WINDOWS] = True
    starts, window_counts = arrays.runs(is_start)
    segment_anchors = anchors[starts]
    sorted_hashes = np.sort(hashes[hashes <= segment_anchors.max()])
    anchor_counts = np.searchsorted(
        sorted_hashes, segment_anchors, "right"
    ) - np.searchsorted(sorted_hashes, segment_anchors)
    return (
        offset + starts,
        window_counts,
        segment_anchors,
        np.minimum(anchor_counts, 2).astype(np.int8),
    )


def _find_repeats(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the windows of complete buckets and yield each segment's runs of repeated windows."""
    for input_batch in batches:
        sizes = input_batch["segments"].value_lengths().to_numpy()
        for batch in arrays.split_batch(input_batch, sizes, _SORTED_SEGMENTS):
            segments, bucket_offsets = arrays.flatten_lists(batch["segments"])
            data, offsets = arrays.flatten_bytes(segments.field("bytes"))
            bucket_ids = np.repeat(np.arange(len(batch)), np.diff(bucket_offsets))
            window_counts = np.diff(offsets) - window + 1
            starts = arrays.concat_ranges(offsets[:-1], window_counts)
            suffixes, is_group_start = sort_suffixes(
                data, starts, np.repeat(bucket_ids, window_counts), window
            )
            is_repeat = np.zeros(len(data), bool)
            is_repeat[starts] = np.repeat(
                segments.field("copies").to_numpy() > 1, window_counts
            )
            is_repeat[suffixes[~(is_group_start & np.roll(is_group_start, -1))]] = True
            run_starts, run_ends = (
                np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
            )
            segment_ids = np.searchsorted(offsets, run_starts, "right") - 1
            yield pa.record_batch(
                {
                    "anchor": batch["anchor"].take(bucket_ids[segment_ids]),
                    "digest": segments.field("digest").take(segment_ids),
                    "first": (run_starts - offsets[segment_ids]).astype(np.int32),
                    "last": (run_ends - 1 - offsets[segment_ids]).astype(np.int32),
                }
            )
