"""Detect each file's license from its own notice, falling back to the nearest license file above it.

Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from farestage.functions.arithmetic import constant_array, max_by_weight
from farestage.llm.documents import (
    KEY,
    pack_key_columns,
    evaluate_once,
    select_keyed_texts,
    disable_broadcast,
)
from farestage.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from farestage.scratch import keeps_only_result, materialize

MAX_TEMPLATE_CHARACTERS = 5_000_000
# Only passages with one of these keywords (case-insensitive) are compared with the templates.
LICENSE_KEYWORD_PATTERN = "licen[sc]|rights|permission|redistribut|released under|distributed under|public domain"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][^/]*)?(?:\.(?:txt|md|rst))?$"
)
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/\*|\*|--|;)[^\n]*+\n?+)++"
_BLANK_LINES_PATTERN = r"\n[ \t\r]*+\n\s*+"
_WORD_PATTERN = r"\d++(?:\.\d++)++|[\p{L}\p{N}]++"


@keeps_only_result
def scan_licenses(
    files: DataFrame,
    *,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Detect each file's license from ``doc_id``, ``path`` (``/``-separated) and ``text``.

    Candidate passages are the lines, paragraphs and comment blocks anywhere in a text, plus the
    full text of license files. Those matching the ``cues`` regex are scored against the
    (license, text) ``templates`` by cosine similarity of TF-IDF vectors over word unigrams and
    bigrams, which downweights terms common to many licenses. A passage matches its nearest
    template if it scores at least ``min_similarity``. Each file uses its longest match, preferring
    any license grant to "all rights reserved" and breaking ties by license name. A file with no
    match inherits from the nearest ancestor directory with a recognized LICENSE or COPYING file.

    Returns one row per input row: ``doc_id``, ``path``, ``license``, ``similarity``, ``origin``
    (``own``, ``inherited`` or ``none``) and ``license_path``. The match columns are null when
    ``origin`` is ``none``. A file with null or empty text can only inherit a license, and one with
    a null path cannot inherit. Null ids and duplicate rows get no special handling. Empty input
    produces empty output.
    """
    path = col("path").cast("string")
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    keyed_files = select_keyed_texts(
        files, path.alias("path"), is_license_file.alias("governs")
    )
    declared = disable_broadcast(
        materialize(
            _detect_declared_licenses(keyed_files, templates, cues, min_similarity)
        )
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    directory = F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    file_licenses = pack_key_columns(keyed_files.drop("text")).join(
        pack_key_columns(declared), ["key", "governs"], "left"
    )
    license_match = struct("license", "similarity", col("path").alias("license_path"))
    file_licenses = materialize(
        file_licenses.select(
            "key.doc_id",
            "path",
            "governs",
            directory.alias("directory"),
            when(col("license").isNotNull(), license_match).alias("own"),
        )
    )
    origin = when(isnotnull("own"), "own").when(isnotnull("inherited"), "inherited")
    effective_license = coalesce("own", "inherited")
    inherited = disable_broadcast(
        materialize(_resolve_inherited_licenses(file_licenses))
    )
    return file_licenses.join(inherited, "directory", "left").select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        origin.otherwise("none").alias("origin"),
        effective_license["license_path"].alias("license_path"),
    )


def _detect_declared_licenses(
    keyed_files: DataFrame,
    templates: Sequence[tuple[str, str]],
    cues: str,
    min_similarity: float,
) -> DataFrame:
    """Return the license declared in each text. Passages are deduplicated before scoring."""
    segments = concat(
        split("text", "\n"),
        split("text", _BLANK_LINES_PATTERN),
        regexp_extract_all("text", lit(_COMMENT_BLOCK_PATTERN), 0),
        array(when(col("governs"), col("text"))),
    )
    candidates = array_distinct(
        F.filter(segments, lambda segment: segment.rlike(f"(?i){cues}"))
    )
    passages = materialize(
        keyed_files.filter(col("text").rlike(f"(?i){cues}"))
        .select(*KEY, "governs", explode(candidates).alias("wording"))
        .withColumn("passage", unhex(md5("wording")))
    )
    unique_passages = passages.select("passage", "wording").dropDuplicates(["passage"])
    nearest = _find_nearest_templates(unique_passages, templates).filter(
        col("similarity") >= min_similarity
    )
    matched = passages.join(disable_broadcast(materialize(nearest)), "passage")
    sort_key = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        -col("evidence"),
        "license",
        -col("similarity"),
    )
    best_match = min_by(struct("license", "similarity"), sort_key).alias("best")
    return (
        matched.groupBy(*KEY, "governs")
        .agg(best_match)
        .select(*KEY, "governs", "best.*")
    )


def _find_nearest_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the nearest template's ``license``, ``similarity`` and ``evidence`` per ``passage``.

    ``evidence`` is the scalar projection of the passage vector onto the template vector, so longer
    matches score higher.
    """
    n_licenses = len({name for name, _ in templates})
    postings = _build_template_postings(passages.sparkSession, templates, n_licenses)
    license_counts = postings.select("term", "licenses").distinct()
    weight = col("frequency") * _idf(coalesce("licenses", lit(0)), n_licenses)
    terms = _term_frequencies(passages, "passage").join(
        broadcast(license_counts), "term", "left"
    )
    vectors = materialize(terms.select("passage", "term", weight.alias("weight")))
    norms = vectors.groupBy("passage").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm")
    )
    dot_products = (
        vectors.join(broadcast(postings), "term")
        .groupBy("passage", "template", "license")
        .agg(F.round(F.sum(col("weight") * col("unit_weight")), 9).alias("evidence"))
    )
    nearest = dot_products.groupBy("passage").agg(
        max_by_weight("license", "evidence").alias("license"),
        F.max("evidence").alias("evidence"),
    )
    similarity = F.round(col("evidence") / col("norm"), 6)
    return nearest.join(disable_broadcast(norms), "passage").withColumn(
        "similarity", similarity
    )


def _build_template_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]], n_licenses: int
) -> DataFrame:
    """Index the templates' unit vectors by term. The size check makes them safe to broadcast."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"The templates exceed {MAX_TEMPLATE_CHARACTERS} characters")
    rows = [
        {"template": template_id, "license": name, "wording": text}
        for template_id, (name, text) in enumerate(templates)
    ]
    inlined_rows = inline(
        constant_array(rows, "struct<template:int,license:string,wording:string>")
    )
    terms = _term_frequencies(
        spark.range(0, 1, 1, 1).select(inlined_rows), "template", "license"
    )
    norm = sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    licenses_with_term = collect_set("license").over(Window.partitionBy("term"))
    return materialize(
        terms.withColumn("licenses", size(licenses_with_term))
        .withColumn("weight", col("frequency") * _idf(col("licenses"), n_licenses))
        .withColumn("unit_weight", col("weight") / norm)
        .drop("frequency", "weight")
    )


def _term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Return the log-scaled ``frequency`` of each ``term`` (unigram or bigram) in ``wording``."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    terms = evaluate_once(
        regexp_extract_all(lower("wording"), lit(_WORD_PATTERN), 0), append_bigrams
    )
    occurrences = df.select(*keys, explode(terms).alias("term")).groupBy(*keys, "term")
    return occurrences.agg((1 + log(count("*"))).alias("frequency"))


def _idf(doc_frequency: Column, n_licenses: int) -> Column:
    return 1 + log((1 + n_licenses) / (1 + doc_frequency))


def _resolve_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    """Return the nearest ancestor license for each ``directory`` with files that declare none."""
    sort_key = struct(
        col("own.license") == ALL_RIGHTS_RESERVED, -col("own.similarity"), "own"
    )
    licensed_dirs = (
        file_licenses.filter(col("governs") & isnotnull("own"))
        .groupBy(col("directory").alias("ancestor"))
        .agg(min_by("own", sort_key).alias("found"))
    )
    depths = sequence(lit(0), size("directory"))
    ancestors = transform(depths, lambda depth: F.slice("directory", 1, depth))
    return (
        file_licenses.filter(isnull("own") & isnotnull("directory"))
        .select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
        .join(disable_broadcast(materialize(licensed_dirs)), "ancestor")
        .groupBy("directory")
        .agg(max_by("found", size("ancestor")).alias("inherited"))
    )
