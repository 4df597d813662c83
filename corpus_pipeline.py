"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names. Every stage accepts an empty
DataFrame.

The stages set the session's Arrow batch size to ``BATCH_SIZE`` unless it is already configured.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from farestage.llm import decontamination, language_id, minhash, packing, suffix_dedup
from farestage.llm.tokenizing import load_vocabulary
from farestage.scratch import LoopScratch, materialize
from farestage.sources.tables import read_table

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "2m"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on ``lang`` and keep texts over 50% likely to be in a known language.

    Texts that are null, empty or have no letters are dropped. Duplicate rows and rows with a null
    ``lang`` or id are classified like any other. If no row has a ``lang``, every text containing a
    letter is kept.
    """
    _configure_arrow_batch_size(spark)
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle overlap >= 80%), keeping each group's smallest id.

    Duplicate rows are kept once, and texts without words never count as near-duplicates. A row with
    a null id is kept only if none of its near-duplicates has an id.
    """
    _configure_arrow_batch_size(spark)
    return minhash.drop_near_duplicates(docs)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and update ``n_chars``.

    Documents that lose all their text, such as long duplicate rows, are dropped. Texts that were
    already null or empty are kept.
    """
    _configure_arrow_batch_size(spark)
    deduped_df = suffix_dedup.remove_repeated_text(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token ids and positions in 1024-token sequences.

    A null or empty text produces one chunk containing only the end-of-text token id.
    """
    _configure_arrow_batch_size(spark)
    chunks_df = packing.pack_by_hilbert_order(docs, load_vocabulary(spark))
    return chunks_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = LoopScratch(spark)
    for _, stage in STAGES:
        with scratch.step():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already sets it.

    Each batch has several off-heap copies, in buffers that outlive their stage. The setting is not
    restored because a stage's result is evaluated lazily, after the stage returns.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
