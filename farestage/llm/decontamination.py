"""Detect benchmark contamination, including copies with changed numbers, names or units.

Only built-in Spark functions are used.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    exists,
    explode,
    flatten,
    forall,
    initcap,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from farestage.llm.documents import KEY, pack_key_columns, select_keyed_texts, pack_rows
from farestage.operators.spreading import spread
from farestage.scratch import keeps_only_result, materialize

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Matches words in any script, and digit sequences with optional separators.
_TOKEN_PATTERN = r"[a-zA-Z\p{L}\p{M}]++|\p{Nd}++(?:[.,]\p{Nd}++)*+"
# A token sorts before this character if and only if it starts with 0-9.
_AFTER_DIGITS = ":"
# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and money that take -s in the plural.
_UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre pint gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()
# Unit abbreviations and units with irregular plurals.
_OTHER_UNITS = """
    mm cm km ft yd mg kg oz lb lbs ml sec min hr hrs mph kph usd eur gbp
    inch inches foot feet yen percent
""".split()
_UNITS = [*_UNIT_NOUNS, *(f"{noun}s" for noun in _UNIT_NOUNS), *_OTHER_UNITS]
# Common English sentence starters, which are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    a after an and as at but calculate each find for he her his how if in it of on she so that the
    their then there they this to we what when where which who why you
""".split()


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Flag the documents in which :func:`find_leaks` detects a benchmark item.

    Returns one row per input row with ``doc_id``, ``contaminated``, ``items`` (sorted ids of the
    matched items), ``coverage`` (the maximum over those items, or 0) and ``reparameterised``
    (whether any match has changed values). Null and empty texts are never flagged, and duplicate
    rows get the same result.
    """
    leaks_by_doc = (
        find_leaks(docs, benchmark, **options)
        .groupBy(*KEY)
        .agg(
            sort_array(collect_set("item_id")).alias("items"),
            F.max("coverage").alias("coverage"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    keys = pack_key_columns(select_keyed_texts(docs).drop("text"))
    return keys.join(pack_key_columns(leaks_by_doc), "key", "left").select(
        "key.doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("items", array()).alias("items"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents matched by :func:`find_leaks` and return the other rows unchanged."""
    leaks = pack_key_columns(find_leaks(docs, benchmark, **options))
    return pack_rows(docs).join(leaks, "key", "anti").select("row.*")


@keeps_only_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
    shortest_item: int = 4,
    hashes_per_pass: int = 4_000_000,
) -> DataFrame:
    """Find benchmark items in documents using seed-and-extend alignment.

    Returns one row per document key and matched ``item_id``, with ``coverage`` and
    ``reparameterised``.

    Both sides are normalised with :func:`templates`, and their sliding windows of ``window`` tokens
    are joined on hash. Matches at the same offset between item and document form an alignment. An
    alignment is accepted if its slot (placeholder) substitutions score at least
    ``min_consistency``, where 1 means a one-to-one mapping. An item is reported when accepted
    alignments cover at least ``min_tokens`` of its tokens, or all of them if it is shorter.

    A window that is mostly slots can extend an alignment on a template match, but needs a verbatim
    match to seed one. If an item has only such windows, those containing a number and a non-slot
    word can also seed on a template match. A sequence of only numbers or names does not match once
    all of its values have changed.

    Texts are searched in full, regardless of length, case and punctuation. Null and empty texts
    never match. Items with fewer than ``shortest_item`` tokens are skipped because they could match
    by chance. Null ids are preserved, duplicate rows count once, and either input may be empty.

    The corpus is never shuffled. Each pass filters it with a broadcast of up to roughly
    ``hashes_per_pass`` window hashes, so larger benchmarks need more passes.
    """
    items = benchmark.select(
        col("item_id").cast("long"), tokens(col("text")).alias("tokens")
    )
    items = items.filter(size("tokens") >= max(shortest_item, 1)).distinct()
    item_windows = materialize(_build_item_windows(items, window))
    n_hashes, widths = item_windows.agg(
        count_distinct("hash"), collect_set("width")
    ).first()
    n_passes = max(ceil(n_hashes / hashes_per_pass), 1)
    doc_windows = _build_document_windows(docs, sorted(widths) or [window])
    hashes = item_windows.select("hash").distinct()
    hits_per_pass = (
        doc_windows.join(
            broadcast(hashes.filter(pmod("hash", n_passes) == i)), "hash", "semi"
        )
        for i in range(n_passes)
    )
    words = F.slice("tokens", col("position") + 1, col("width")).alias("words")
    hits = materialize(
        reduce(DataFrame.union, hits_per_pass).select(*KEY, "position", "hash", words)
    )
    hits = hits.withColumn(
        "wording", _secondary_seed_key(col("words"), templates(col("words")))
    )
    alignments = _build_alignments(_match_windows(pack_key_columns(hits), item_windows))
    n_covered = size(array_distinct(flatten(collect_set("covered"))))
    has_changed_slot = exists("slots", lambda slot: slot.was != slot.now)
    leaks = (
        alignments.filter(_slot_consistency(col("slots")) >= min_consistency)
        .groupBy(*KEY, "item")
        .agg(
            n_covered.alias("covered"),
            bool_or(has_changed_slot).alias("reparameterised"),
        )
    )
    return leaks.filter(col("covered") >= least(lit(min_tokens), "item.size")).select(
        *KEY,
        "item.item_id",
        (col("covered") / col("item.size")).alias("coverage"),
        "reparameterised",
    )


def tokens(text: Column) -> Column:
    """Split text into word and number tokens, preserving case."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def templates(words: Column) -> Column:
    """Replace numbers, units and capitalised names with placeholders, and lowercase the rest."""

    def normalize_token(word: Column, lower: Column) -> Column:
        placeholder = when(lower.isin(_UNITS), UNIT).otherwise(NUMBER)
        return (
            when(lower.isin(_NUMBER_WORDS + _UNITS), placeholder)
            .when(word < _AFTER_DIGITS, NUMBER)
            .when(word == lower, word)
            .when(
                ~lower.isin(_SENTENCE_STARTERS) & word.rlike(r"^\p{Lu}\p{M}*\p{Ll}"),
                NAME,
            )
            .otherwise(lower)
        )

    return zip_with(words, _convert_case(words, F.lower), normalize_token)


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Build each item's sliding windows in original, lower, upper and title case.

    Names are detected only by capitalisation, so each case variant needs its own templates. The
    windows are many times larger than the items, so even a small benchmark is repartitioned across
    all tasks. ``written`` is the window's template in its original case. ``anchor`` marks windows
    that can seed an alignment when every window of the item is mostly slots.
    """
    item = struct(
        "item_id", size("tokens").alias("size"), xxhash64("tokens").alias("text")
    )
    variants = array(
        "tokens", *(_convert_case("tokens", fn) for fn in (F.lower, upper, initcap))
    )
    width = least(lit(window), "item.size")
    start = col("item_position") + 1
    positions = sequence(lit(0), col("item.size") - width)
    is_slot_dense = forall(
        positions, lambda i: _is_mostly_slots(F.slice("written", i + 1, width))
    )
    has_plain_word = exists("written", lambda token: ~_is_slot(token))
    return (
        # Partition by a hash: Spark would skip a shuffle on the same columns used by distinct().
        spread(items, xxhash64("item_id", "tokens"))
        .withColumns({"item": item, "written": templates(col("tokens"))})
        .withColumn("dense", is_slot_dense)
        .withColumn("cased", explode(array_distinct(variants)))
        .withColumn("templates", templates(col("cased")))
        .withColumn("item_position", explode(positions))
        .select(
            "item",
            "item_position",
            "dense",
            F.slice("written", start, width).alias("written"),
            F.slice("cased", start, width).alias("item_words"),
            F.slice("templates", start, width).alias("template"),
        )
        .withColumns({"hash": xxhash64("template"), "width": size("template")})
        .withColumn("wording", _secondary_seed_key(col("item_words"), col("template")))
        .withColumn(
            "anchor", col("dense") & has_plain_word & array_contains("written", NUMBER)
        )
        .drop("dense")
    )


def _build_document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Compute the template ``hash`` of the window at each token ``position`` and ``width``."""
    window_template = F.slice("templates", col("position") + 1, col("width"))
    return (
        select_keyed_texts(docs)
        .select(*KEY, tokens(col("text")).alias("tokens"))
        .withColumn("templates", templates(col("tokens")))
        .withColumn("width", explode(lit(widths)))
        # An outer explode stops Spark from tokenising a second time just to filter out empty texts.
        .select("*", posexplode_outer("templates").alias("position", "first"))
        .select(
            *KEY, "tokens", "position", "width", xxhash64(window_template).alias("hash")
        )
    )


def _match_windows(hits: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return window pairs that ``seed`` an alignment, plus extensions at the same ``offset``."""
    # In title case every word looks like a name, so only slots in the original text may differ.
    plain_words_match = forall(
        zip_with(
            "written", "words", lambda old, new: _is_slot(old) | (old == F.lower(new))
        ),
        lambda is_match: is_match,
    )
    slot_dense_hits = hits.filter(col("wording") != 0).drop("wording")
    anchor_seeds = slot_dense_hits.join(item_windows.filter("anchor"), "hash").filter(
        plain_words_match
    )
    seeds = (
        hits.join(item_windows, ["hash", "wording"])
        .unionByName(anchor_seeds)
        .withColumn("offset", col("position") - col("item_position"))
    )
    extensions = (
        seeds.select("key", "item", "offset")
        .distinct()
        .join(item_windows.filter(col("wording") != 0), "item")
        .withColumn("position", col("item_position") + col("offset"))
        .join(slot_dense_hits, ["key", "position", "hash"])
        .filter(plain_words_match)
        .withColumn("seed", lit(False))
    )
    return seeds.withColumn("seed", lit(True)).unionByName(extensions)


def _build_alignments(matches: DataFrame) -> DataFrame:
    """Aggregate ``covered`` positions and ``slots`` substitutions per document, item and offset.

    Each extended alignment is also emitted in a seed-only form, so that unrelated values next to a
    copied item cannot mask the match.
    """
    word_cols = {
        "was": _convert_case("item_words", F.lower),
        "now": _convert_case("words", F.lower),
    }
    token_pairs = matches.withColumns(word_cols).select(
        "key.*",
        "item",
        "item_position",
        "offset",
        "seed",
        posexplode(arrays_zip("template", "was", "now")).alias("step", "pair"),
    )

    def collect_alignment(condition: Column) -> Column:
        covered = collect_set(when(condition, col("item_position") + col("step")))
        slots = collect_set(
            when(condition & _is_slot(col("pair.template")), col("pair"))
        )
        return struct(sort_array(covered).alias("covered"), slots.alias("slots"))

    return (
        token_pairs.groupBy(*KEY, "item", "offset")
        .agg(
            array(collect_alignment(lit(True)), collect_alignment(col("seed"))).alias(
                "readings"
            )
        )
        .select(*KEY, "item", inline(array_distinct("readings")))
    )


def _slot_consistency(slots: Column) -> Column:
    """Return 1 if old and new slot values map one-to-one, and less as more pairs conflict."""
    n_distinct = least(
        *(size(array_distinct(slots[field])) for field in ("was", "now"))
    )
    return coalesce(try_divide(n_distinct, size(slots)), lit(1.0))


def _secondary_seed_key(words: Column, template: Column) -> Column:
    """Return an extra seed join key: a hash of the words if the window is mostly slots, else 0.

    Without it, every numeric sequence in the corpus would join with every one in the benchmark.
    """
    return when(
        _is_mostly_slots(template), xxhash64(_convert_case(words, F.lower))
    ).otherwise(0)


def _is_mostly_slots(template: Column) -> Column:
    return 2 * size(F.filter(template, _is_slot)) > size(template)


def _convert_case(words: Column | str, case_fn: Callable[[Column], Column]) -> Column:
    return transform(words, lambda word: case_fn(word))


def _is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)
