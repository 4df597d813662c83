"""Jobs that run the corpus operators on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline, lit, sha2, size

from farestage.functions.arithmetic import constant_array
from farestage.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    licenses,
    line_dedup,
    minhash,
    packing,
    spans,
    suffix_dedup,
    token_store,
    url_filter,
)
from farestage.llm.shingles import SimilarityConfig
from farestage.llm.tokenizing import load_vocabulary
from farestage.scratch import output_path
from farestage.sources.tables import read_table

# Manually curated allow and block rules, by host and path.
LISTED_URL_RULES = (
    {"host": "net", "path": "/", "verdict": url_filter.BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": url_filter.ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": url_filter.BLOCK},
    {"host": "org", "path": "/fr/", "verdict": url_filter.ALLOW},
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding a 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = language_id.train_language_model(docs.filter(~held_out)).identify(
        col("text")
    )
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence_length: int = packing.SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    pieces = packing.pack_by_hilbert_order(
        read_table(spark, data_dir, "documents"),
        load_vocabulary(spark, tokenizer_file),
        sequence_length=sequence_length,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write documents to binary token files, then read them back and list them with checksums."""
    path = output_path(spark, output_dir, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_token_store(docs, load_vocabulary(spark, tokenizer_file), path)
    stored = token_store.read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence. Licence inheritance requires a ``path`` column."""
    docs = read_table(spark, data_dir, "documents")
    files = docs if "path" in docs.columns else docs.withColumn("path", lit(None))
    return licenses.scan_licenses(files)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    Rules are mined from pages with a row in ``labels``; toxic or low-quality pages are unwanted.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select(
        col("doc_id").alias("page_id"),
        ((col("quality") == 0) | (col("toxic") == 1)).alias("unwanted"),
    )
    mined_rules = url_filter.mine_block_rules(pages.join(labels.distinct(), "page_id"))
    manual_rules = constant_array(
        LISTED_URL_RULES, "struct<host:string,path:string,verdict:string>"
    )
    return url_filter.classify_urls(
        pages, spark.range(0, 1, 1, 1).select(inline(manual_rules)), mined_rules
    )


def embedding_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_cosine: float = embedding_dedup.MIN_COSINE,
) -> DataFrame:
    """Assign each embedding to its near-duplicate group."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.near_duplicate_vectors(vectors, min_cosine=min_cosine)


def texts_without_repeated_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    unit: str = "line",
    passage_words: int = 50,
    chance_count: int = 1,
) -> DataFrame:
    """Remove lines or paragraphs that already appear in an earlier document.

    Duplicate passages of ``passage_words`` words are removed even when embedded in another line;
    0 disables this. Short lines are deduplicated like any other, unless they occur at most
    ``chance_count`` times in the corpus.
    """
    docs = read_table(spark, data_dir, "documents")
    cleaned = line_dedup.remove_repeated_units(
        docs, unit=unit, passage_words=passage_words, chance_count=chance_count
    )
    return cleaned.withColumn("n_removed", spans.total_length(col("removed")))


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, *, percent: int = 85
) -> DataFrame:
    """Assign each document to its near-duplicate group using MinHash."""
    docs = read_table(spark, data_dir, "documents")
    return minhash.near_duplicate_groups(docs, SimilarityConfig(percent)).drop(
        "text_hash"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with changed values."""
    return decontamination.flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def repeated_string_removal(
    spark: SparkSession, data_dir: str, *, min_length: int = suffix_dedup.MIN_LENGTH
) -> DataFrame:
    """Remove long repeated substrings and return per-document stats and a hash of the kept text."""
    docs = read_table(spark, data_dir, "documents")
    return suffix_dedup.remove_repeated_bytes(docs, min_length=min_length).select(
        "doc_id",
        "n_bytes",
        spans.total_length(col("removed")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
