"""Tokenize text with the ``tokenizers`` library, caching token ids to avoid re-encoding words."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from farestage.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from farestage.llm.word_memory import WordCache, build_word_keys

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

_BATCH_BYTES = 1 << 20
_WORDS_PER_CALL = 8192
_WORDS_PER_TEXT = 64
# Possible leading bytes of whitespace (control characters, U+0085, U+00A0, U+1680, U+2000 to U+205F
# and U+3000), plus the first byte of an added token, since the tokenizer splits the text there.
_MAY_EXTEND_WHITESPACE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the narrowest dtype that holds its token ids."""

    shipped: Broadcast
    size: int
    id_type: str

    def encode(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` in a task, yielding small batches with their token ids and row offsets.

        Null text is treated as empty, and ``end_id`` is appended to each row's ids.
        """
        # Workers retain broadcast values between tasks, so the word cache stored here is reused.
        state = self.shipped.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"], self.id_type)
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            ids, offsets = state["encoder"].encode(*flatten_bytes(batch["text"]))
            yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
        pa.default_memory_pool().release_unused()


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return _broadcast_vocabulary(spark.sparkContext, file.read_text(encoding="utf-8"))


class CachingEncoder:
    """Encoder with a per-word cache that produces the same ids as the underlying tokenizer.

    Texts are split only where the byte-level pre-tokenizer is guaranteed to split them too. For any
    other kind of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, definition: str, id_type: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.dtype(id_type)
        self._by_word = _can_split_at_spaces(json.loads(definition))
        self._token_bytes = _token_bytes(self._tokenizer)
        self._memory = WordCache(self._id_type)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and token offsets for the texts at ``offsets`` in UTF-8 ``data``."""
        bounds = (
            _find_word_boundaries(data, offsets)
            if self._by_word
            else np.unique(offsets)
        )
        keys = build_word_keys(data, bounds)
        starts, sizes = self._memory.find(keys)
        misses = np.flatnonzero(sizes == 0)
        words = to_binary_column(data, bounds).take(misses).dictionary_encode()
        new_words = words.dictionary.to_pylist()
        word_indices = words.indices.to_numpy()
        encoded_chunks = (
            self._ask_library(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, max(len(new_words), 1), _WORDS_PER_CALL)
        )
        new_ids, new_sizes = map(np.concatenate, zip(*encoded_chunks))

        sizes[misses] = new_sizes[word_indices]
        token_offsets = sizes_to_offsets(sizes)
        ids = self._memory.ids.take(concat_ranges(starts, sizes), mode="clip")
        new_id_indices = concat_ranges(
            sizes_to_offsets(new_sizes)[word_indices], sizes[misses]
        )
        ids[concat_ranges(token_offsets[misses], sizes[misses])] = new_ids[
            new_id_indices
        ]
        self._memory.add(
            keys[misses[np.unique(word_indices, return_index=True)[1]]],
            new_ids,
            new_sizes,
        )
        return ids, token_offsets[np.searchsorted(bounds, offsets)]

    def _ask_library(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``words`` and return their concatenated ids and per-word token counts."""
        words = [word.decode(errors="replace").encode() for word in words]
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64))
        data = b"".join(words)
        is_text_boundary = np.ones(len(offsets), bool)
        if self._by_word:
            # For speed, concatenate words that the tokenizer always splits from the preceding text.
            is_text_boundary = ~_whitespace_run_end_mask(
                np.frombuffer(data, np.uint8), offsets
            )[offsets]
            is_text_boundary[::_WORDS_PER_TEXT] = True
        texts = [
            data[start:end].decode()
            for start, end in pairwise(offsets[is_text_boundary])
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), self._id_type)
        if self._by_word:
            token_offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), offsets
            )
        else:
            token_offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return ids, np.diff(token_offsets)


@cache
def _broadcast_vocabulary(context: SparkContext, definition: str) -> Vocabulary:
    size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
    broadcast_state = context.broadcast({"definition": definition})
    return Vocabulary(broadcast_state, size, "<u2" if size <= 1 << 16 else "<u4")


def _can_split_at_spaces(definition: dict) -> bool:
    """Check for a plain byte-level tokenizer whose added tokens are unaffected by word splits."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            not added_token["content"].startswith("<")
            or set(added_token["content"]) & set(" \n.,")
            or any(added_token[flag] for flag in ("lstrip", "rstrip", "single_word"))
            for added_token in definition["added_tokens"]
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes. A byte-level vocabulary uses one character per byte."""
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    sizes = np.fromiter((len(token or "") for token in tokens), np.int32)
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(added_token.content.encode())
    return sizes


def _whitespace_run_end_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark spaces and line feeds known to be followed by non-whitespace within the same text."""
    is_run_end = np.zeros(len(data) + 1, bool)
    whitespace_indices = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_run_end[whitespace_indices] = ~_MAY_EXTEND_WHITESPACE[
        data[whitespace_indices + 1]
    ]
    is_run_end[offsets - 1] = False
    return is_run_end


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    Boundaries fall between texts, before the space or line feed that ends a whitespace run, and
    between a lowercase ASCII letter and a following ``.`` or ``,``.
    """
    is_boundary = _whitespace_run_end_mask(data, offsets)
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_boundary[1:-1] |= after_letter & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
