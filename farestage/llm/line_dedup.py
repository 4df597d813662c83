"""Hash-based deduplication of lines or paragraphs across a corpus."""

import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from farestage.llm import arrays, spans
from farestage.llm.documents import KEY, select_keyed_texts, texts
from farestage.llm.shingles import hash_words
from farestage.scratch import keeps_only_result, materialize

# A line ends at a newline; a paragraph ends at a newline followed by one or more blank lines.
UNIT_DELIMITERS = {"line": rb"\n", "paragraph": rb"\n\s*\n"}

_SHINGLE_WIDTH_RATIO = 0.7
_BATCH_BYTES = 1 << 19
_UNIT_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "digest": pa.binary(),
        "short": pa.bool_(),
    }
)


def remove_repeated_units(
    docs: DataFrame,
    *,
    unit: str = "line",
    min_chars: int = 30,
    chance_count: int = 1,
    passage_words: int = 0,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate lines or paragraphs across the corpus, keeping the first occurrence of each.

    All non-blank units are compared after NFKC normalization, case folding and whitespace
    collapsing. Occurrences are ordered by ascending ``rank``, a numeric expression over the
    document's columns, with ties broken by id, text hash and offset. Null ranks and ids sort last.

    A unit shorter than ``min_chars`` characters is kept if it occurs at most ``chance_count``
    times in the corpus. By default, no duplicates are exempt.

    Line matching misses passages that were embedded in another line or rewrapped. Setting
    ``passage_words`` also treats shingles of 70% of that many words as units, ignoring whitespace
    and ASCII case. Shingle selection is content-defined, so every duplicate passage of that length
    is detected. For a 50-word passage, up to 15 words may remain at either end, or twice as many
    if the passage consists of a few repeating words.

    Returns one row per input row: ``doc_id``, the remaining ``text`` (not normalized), and
    ``removed``, the span of each removed unit and its trailing whitespace as UTF-8 byte offsets
    into the original text. Overlapping spans are merged. Null and empty texts are unchanged, and
    units have no length limit. Rows with the same id and text count as one document and get the
    same result. Empty input produces empty output.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_DELIMITERS)}")
    if passage_words < 0:
        raise ValueError("passage_words must not be negative")
    rank_col = lit(0) if rank is None else rank
    units = select_keyed_texts(docs, rank_col.cast("double").alias("rank")).mapInArrow(
        partial(
            _hash_units, re.compile(UNIT_DELIMITERS[unit]), min_chars, passage_words
        ),
        "doc_id long, text_hash long, rank double, start int, end int, digest binary, short boolean",
    )
    docs_with_spans = spans.with_spans(
        texts(docs), _find_duplicate_spans(units, chance_count)
    )
    text = col("row.text")
    removed = col("removed")
    remaining_text = when(
        size(removed) > 0, spans.bytes_outside(text, removed).cast("string")
    )
    return docs_with_spans.select(
        "row.doc_id", remaining_text.otherwise(text).alias("text"), removed
    )


@keeps_only_result
def _find_duplicate_spans(units: DataFrame, chance_count: int) -> DataFrame:
    repeated = _filter_repeated_units(units, chance_count)
    location = struct(*KEY, "start")
    first_location = min_by(
        location, struct(isnull("rank"), "rank", isnull("doc_id"), location)
    )
    first_occurrences = materialize(
        repeated.groupBy("digest").agg(first_location.alias("first"))
    )
    duplicates = repeated.join(first_occurrences, "digest").filter(
        location != col("first")
    )
    sorted_spans = spans.ascending(collect_set(struct("start", "end")))
    return duplicates.groupBy(*KEY).agg(
        spans.merge_overlapping(sorted_spans, min_overlap=1).alias("removed")
    )


@keeps_only_result
def _filter_repeated_units(units: DataFrame, chance_count: int) -> DataFrame:
    """Return units with a repeated digest. Most units are unique and can skip ranking."""
    units = materialize(units)
    counts = units.groupBy("digest", "short").count()
    max_occurrences = when(col("short"), chance_count).otherwise(1)
    repeated_digests = materialize(
        counts.filter(col("count") > max_occurrences).select("digest")
    )
    return units.drop("short").join(repeated_digests, "digest", "semi")


def _hash_units(
    unit_end: re.Pattern,
    min_chars: int,
    passage_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        whole_units = _extract_whole_units(batch["text"], unit_end, min_chars)
        for unit_batch in filter(
            None, (whole_units, _fingerprint_passages(batch["text"], passage_words))
        ):
            doc_fields = batch.drop_columns("text").take(unit_batch["row"])
            unit_fields = unit_batch.drop_columns("row")
            names = doc_fields.column_names + unit_fields.column_names
            yield pa.record_batch(doc_fields.columns + unit_fields.columns, names=names)


def _extract_whole_units(
    column: pa.Array, unit_end: re.Pattern, min_chars: int
) -> pa.RecordBatch | None:
    units = [
        (row, *unit)
        for row, text in enumerate(column.cast(pa.large_binary()).to_pylist())
        for unit in _iter_units(text or b"", unit_end, min_chars)
    ]
    return pa.record_batch(list(zip(*units)), schema=_UNIT_SCHEMA) if units else None


def _iter_units(
    text: bytes, unit_end: re.Pattern, min_chars: int
) -> Iterator[tuple[int, int, bytes, bool]]:
    ends = (match.end() for match in unit_end.finditer(text))
    for start, end in pairwise(chain([0], ends, [len(text)])):
        unit = unicodedata.normalize("NFKC", text[start:end].decode(errors="replace"))
        normalized = " ".join(unit.casefold().split())
        if normalized:
            yield start, end, xxh3_128_digest(normalized.encode()), len(
                normalized
            ) < min_chars


def _fingerprint_passages(
    column: pa.Array, passage_words: int
) -> pa.RecordBatch | None:
    if not passage_words:
        return None
    data, offsets = arrays.flatten_bytes(column)
    hashes, starts = hash_words(data, offsets)
    if len(hashes) < passage_words:
        return None
    doc_bounds = np.searchsorted(starts, offsets)
    width = round(_SHINGLE_WIDTH_RATIO * passage_words)
    rows, word_indices = _winnow(hashes, doc_bounds, width, passage_words)
    ends = np.minimum(
        np.append(starts, len(data))[word_indices + width], offsets[rows + 1]
    )
    hash_view = memoryview(hashes)
    digests = [xxh3_128_digest(hash_view[i : i + width]) for i in word_indices.tolist()]
    span_bounds = (
        positions - offsets[rows] for positions in (starts[word_indices], ends)
    )
    return pa.record_batch(
        [rows, *span_bounds, digests, np.zeros(len(rows), bool)], schema=_UNIT_SCHEMA
    )


def _winnow(
    hashes: np.ndarray, doc_bounds: np.ndarray, width: int, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and starting word index of the minimum-hash shingle in each passage window.

    Every copy of a passage selects the same shingle (Schleimer, Wilkerson and Aiken, 2003).
    """
    window_size = passage_words - width + 1
    shingle_hashes = arrays.widen_windows(hashes, 1, width, arrays.chain)
    window_minima = arrays.widen_windows(shingle_hashes, 1, window_size, np.minimum)
    rows = np.repeat(np.arange(len(doc_bounds) - 1), np.diff(doc_bounds))
    within_doc = rows[: len(window_minima)] == rows[passage_words - 1 :]
    max_of_minima = arrays.widen_windows(
        np.pad(window_minima * within_doc, window_size - 1), 1, window_size, np.maximum
    )
    word_indices = np.flatnonzero(shingle_hashes == max_of_minima)
    # In highly repetitive text all shingles tie, so keep only enough of them to cover it.
    buckets = (word_indices - doc_bounds[rows[word_indices]]) // window_size
    keep_mask = arrays.changes(shingle_hashes[word_indices]) | arrays.changes(
        rows[word_indices] << 32 | buckets
    )
    return rows[word_indices[keep_mask]], word_indices[keep_mask]
