"""Build word shingle sets and compare them using bottom-k sketches within a single task."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np

from farestage.llm import arrays

_UINT64_MAX = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are near duplicates if their sets of ``words``-word shingles have a Jaccard similarity of
    at least ``percent``. A sketch holds the ``sketch_size`` smallest hashes of a set.
    ``miss_chance`` is the sketch filter's allowed false-negative rate for pairs exactly at the
    threshold; more similar pairs are missed far less often.
    """

    percent: int = 80
    words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.words, self.sketch_size) < 1:
            raise ValueError(
                "Need a percent from 1 to 100, and positive shingle and sketch sizes"
            )

    def least_shared(self) -> int:
        """Return the minimum overlap in a full union sketch for a pair to proceed to verification."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))


def compute_shingle_sets(
    data: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> list[np.ndarray]:
    """Return sorted, distinct 64-bit shingle hashes for each UTF-8 text at ``offsets`` in ``data``.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    hashes, starts = hash_words(data, offsets)
    doc_bounds = np.searchsorted(starts, offsets).tolist()
    ngrams = [hashes]
    for shift in range(1, shingle_size):
        ngrams.append(arrays.chain(ngrams[-1][:-1], hashes[shift:]))
    shingle_sets = []
    for start, end in zip(doc_bounds, doc_bounds[1:]):
        size = min(max(end - start, 1), shingle_size)
        values = np.sort(ngrams[size - 1][start : end - size + 1].view(np.int64))
        shingle_sets.append(values[arrays.changes(values)])
    return shingle_sets


def merge_cluster_labels(
    values: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    rule: SimilarityConfig,
    min_overlap: int,
) -> np.ndarray:
    """Return the smallest label connected to each set through verified near duplicates.

    Sets with equal ``labels`` are already connected and are never compared. The first set should
    be a central one, because sets that join its cluster are skipped as probes.
    """
    unique_values, codes = np.unique(values, return_inverse=True)
    sizes, labels = np.diff(offsets), labels.copy()
    sketch_lengths = np.minimum(sizes, rule.sketch_size)
    sketches = np.full((len(sizes), rule.sketch_size), len(unique_values), np.int32)
    valid_mask = np.arange(rule.sketch_size) < sketch_lengths[:, None]
    sketches[valid_mask] = codes[arrays.concat_ranges(offsets[:-1], sketch_lengths)]
    is_pending = np.ones(len(sizes), bool)
    for probe in range(len(sizes)):
        if probe and labels[probe] == labels[0]:
            continue
        is_pending[probe] = False
        min_sizes = np.minimum(sizes, sizes[probe])
        max_sizes = np.maximum(sizes, sizes[probe])
        passes_size_filter = 100 * min_sizes >= rule.percent * max_sizes
        candidates = np.flatnonzero(
            is_pending & passes_size_filter & (labels != labels[probe])
        )
        if not len(candidates):
            continue
        overlaps, sample_sizes = _union_sketch_overlap(
            sketches[probe], sketches[candidates], len(unique_values)
        )
        candidates = candidates[
            overlaps * rule.sketch_size >= min_overlap * sample_sizes
        ]
        in_probe = np.zeros(len(unique_values), bool)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = True
        hits = np.flatnonzero(
            in_probe[
                codes[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
            ]
        )
        intersection_sizes = np.diff(
            np.searchsorted(hits, arrays.sizes_to_offsets(sizes[candidates]))
        )
        matches = candidates[
            100 * intersection_sizes
            >= rule.percent * (sizes[candidates] + sizes[probe] - intersection_sizes)
        ]
        labels_to_merge = labels[np.append(matches, probe)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _union_sketch_overlap(
    sketch: np.ndarray, candidate_sketches: np.ndarray, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of shared values and total values in each pair's union sketch."""
    combined = np.sort(
        np.hstack(
            (candidate_sketches, np.broadcast_to(sketch, candidate_sketches.shape))
        )
    )
    is_new = np.diff(combined, prepend=-1) > 0
    in_sample = (np.cumsum(is_new, axis=1) <= len(sketch)) & (combined != pad_value)
    return (in_sample & ~is_new).sum(axis=1), (in_sample & is_new).sum(axis=1)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash (summed over its 8-byte chunks) and starting byte offset."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    chunks = arrays.sliding_uint64(data | is_upper.view(np.uint8) << 5)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return arrays.mix64(
            arrays.chain(
                remaining,
                chunks[positions] & _UINT64_MAX >> 64 - 8 * np.minimum(remaining, 8),
            )
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * arrays.concat_ranges(
        np.ones_like(n_extra_chunks), n_extra_chunks
    )
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return hashes, starts
