"""Language identification by sparse multinomial logistic regression on character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from farestage.llm.arrays import changes, runs
from farestage.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from farestage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LONGEST_NGRAM = 3
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLAB_CHARACTERS = 1 << 20
_CALIBRATION_FOLD = 5
_LOTS = 1 << 53
_BLANKED = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)


@dataclass(frozen=True)
class TfidfVectorizer:
    """L2-normalised TF-IDF over the hashed n-grams seen in training. Features start at column 1."""

    column_of_bucket: np.ndarray
    idf: np.ndarray

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return a sparse vector as (columns, values). Unseen n-grams map to zeros in column 0."""
        buckets, counts = count_ngrams(text)
        columns = self.column_of_bucket.take(buckets)
        values = (1 + np.log(counts)) * self.idf.take(columns)
        return columns, values / (np.sqrt(values @ values) or 1)


@dataclass(frozen=True)
class LanguageModel:
    """Temperature-scaled linear classifier for up to 2^17 features and ``MAX_LANGUAGES`` labels."""

    languages: tuple[str, ...]
    features: TfidfVectorizer
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: bytes) -> np.ndarray:
        """Return the uncalibrated score of each language for a full UTF-8 text."""
        columns, values = self.features.of(text)
        return values @ self.weights.take(columns, axis=0)

    def identify(self, text: Column) -> Column:
        """Return a struct of each full text's predicted ``language`` and probability (``score``).

        Ties are broken alphabetically. The result is ``und`` with score 0 if the text is null or
        has no letters, or if the model has no languages.
        """

        @arrow_udf("language string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            labels = [UNDETERMINED] * len(texts)
            scores = np.zeros(len(texts))
            for row, text in enumerate(texts):
                if text.is_valid and self.languages:
                    probabilities = softmax(
                        self.logits(text.as_py()) / self.temperature
                    )
                    best = probabilities.argmax()
                    labels[row], scores[row] = self.languages[best], probabilities[best]
            fields = [pa.array(labels, pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(fields, ["language", "score"])

        return predict(when(has_letter(text), text.cast("binary")))


def train_language_model(
    labelled: DataFrame,
    *,
    sample_per_language: int = 1500,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    epochs: int = 2,
    shards: int = 4,
) -> LanguageModel:
    """Train a model to predict ``lang`` from only the character 1- to 3-grams of the full ``text``.

    Document frequencies are computed over all labelled rows. Weights are fitted on at most
    ``sample_per_language`` distinct texts per language, sampled by text hash. Training uses
    iterative parameter mixing (McDonald, Hall and Mann, 2010): in each epoch, ``shards`` tasks run
    FTRL on their own partition and their states are averaged. A fifth of the sample is held out for
    temperature calibration.

    Rows with a null language or no letters are ignored; if none remain, the model has no languages.
    Duplicate texts are sampled once. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES``
    languages.
    """
    examples = labelled.filter(
        col("lang").isNotNull() & has_letter(col("text"))
    ).select(col("lang").cast("string"), col("text").cast("binary"))
    lang_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"More than {MAX_LANGUAGES} different values of lang")
    features = _fit_vectorizer(examples, sum(lang_counts.values()))
    model = LanguageModel(
        tuple(lang_counts), features, np.zeros((len(features.idf), len(lang_counts)))
    )
    if not lang_counts:
        return model
    with scratch_scope(labelled.sparkSession):
        sample = materialize(
            _sample_by_language(examples, lang_counts, sample_per_language)
        )
        held_out = col("rank") % _CALIBRATION_FOLD == 0
        weights = _fit_weights(
            sample.filter(~held_out), model, optimizer, epochs, shards
        )
        return _calibrate_model(
            replace(model, weights=weights), sample.filter(held_out)
        )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. Null texts and texts with no letters are
    always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    prediction = model.identify(col("text"))
    allowed = model.languages if languages is None else languages
    return docs.filter(
        prediction["language"].isin(*allowed) & (prediction["score"] >= min_score)
    )


def has_letter(text: Column) -> Column:
    """Check whether the text contains a letter in any script. Returns null for null input."""
    return text.rlike(r"\p{L}")


def count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets and counts of a text's n-grams.

    The text is lowercased and ASCII non-letters are replaced with spaces.
    """
    normalized = f" {text.translate(_BLANKED).decode(errors='replace').lower()} "
    if len(normalized) <= _SLAB_CHARACTERS:
        buckets = _ngram_buckets(normalized, 0)
        buckets.sort()
        run_starts, counts = runs(changes(buckets))
        return buckets[run_starts], counts
    chunks = (
        _ngram_buckets(normalized, start)
        for start in range(0, len(normalized), _SLAB_CHARACTERS)
    )
    counts = sum(np.bincount(buckets, minlength=_BUCKETS) for buckets in chunks)
    return np.flatnonzero(counts), counts[counts > 0]


def _ngram_buckets(text: str, start: int) -> np.ndarray:
    """Return the hash bucket of every n-gram that begins in the chunk at offset ``start``."""
    chunk = text[start : start + _SLAB_CHARACTERS + _LONGEST_NGRAM - 1]
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _LONGEST_NGRAM):
        hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER)
    return np.concatenate([h[:_SLAB_CHARACTERS] for h in hashes]) >> 32 - _BUCKET_BITS


def _fit_vectorizer(examples: DataFrame, n_examples: int) -> TfidfVectorizer:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts")).toArrow().sort_by("bucket")
    )
    buckets, doc_freqs = (column.to_numpy() for column in totals.columns)
    column_of_bucket = np.zeros(_BUCKETS, np.int32)
    column_of_bucket[buckets] = np.arange(1, len(buckets) + 1)
    return TfidfVectorizer(
        column_of_bucket, np.append(0, 1 + np.log((1 + n_examples) / (1 + doc_freqs)))
    )


def _sample_by_language(
    examples: DataFrame, lang_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Take a ranked, stratified sample, downsampling to about twice its size before the shuffle."""
    label = array_position(lit(list(lang_counts)), col("lang")).cast("int") - 1
    sample_rate = lit([2 * per_language / count for count in lang_counts.values()])[
        label
    ]
    sample_hash = pmod(xxhash64("text"), _LOTS)
    return (
        examples.filter(sample_hash / _LOTS < sample_rate)
        .select(label.alias("label"), sample_hash.alias("lot"), "text")
        .dropDuplicates(["label", "lot"])
        .withColumn(
            "rank", row_number().over(Window.partitionBy("label").orderBy("lot"))
        )
        .filter(col("rank") <= per_language)
    )


def _fit_weights(
    sample: DataFrame,
    model: LanguageModel,
    optimizer: FtrlOptimizer,
    epochs: int,
    shards: int,
) -> np.ndarray:
    shard_id = (col("lot") % shards).cast("int")
    partitioned = sample.repartitionById(shards, shard_id).sortWithinPartitions(
        "lot", "label"
    )
    state = optimizer.start(*model.weights.shape)
    for _ in range(epochs):
        broadcast_state = sample.sparkSession.sparkContext.broadcast(state)
        deltas = partitioned.mapInArrow(
            partial(_train_shard, model.features, optimizer, broadcast_state),
            "cell long, change double",
        )
        totals = deltas.groupBy("cell").agg(F.sum("change")).toArrow()
        broadcast_state.destroy()
        indices, delta_sums = (column.to_numpy() for column in totals.columns)
        state.flat[indices] += delta_sums / shards
    return optimizer.weights(state)


def _train_shard(
    features: TfidfVectorizer,
    optimizer: FtrlOptimizer,
    start: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    state = start.value.copy()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            optimizer.learn(state, *features.of(text.as_py()), label)
    state -= start.value
    indices = np.flatnonzero(state)
    yield pa.record_batch({"cell": indices, "change": state.flat[indices]})


def _calibrate_model(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    @arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.logits(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    scored = sample.select(compute_logits("text").alias("logits"), "label").toArrow()
    logits = scored["logits"].combine_chunks().flatten().to_numpy()
    temperature = fit_temperature(
        logits.reshape(-1, len(model.languages)), scored["label"].to_numpy()
    )
    return replace(model, temperature=temperature)
