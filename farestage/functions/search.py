"""Search query parsing, term matching and n-gram extraction for index lookups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_union,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    transform,
    upper,
)

NGRAM_LENGTH = 3
_PHRASE_PATTERN = '"([^"]*)"'


def terms(typed: Column) -> Column:
    """Parse a query into distinct uppercase terms, sorted so equivalent queries compare equal.

    A double-quoted phrase is one term. The rest is split on spaces, with unpaired quotes removed.
    """
    query = upper(coalesce(typed, lit("")))
    phrases = regexp_extract_all(query, lit(_PHRASE_PATTERN), 1)
    words = split(replace(regexp_replace(query, _PHRASE_PATTERN, " "), lit('"')), " ")
    return sort_array(array_remove(array_union(phrases, words), ""))


def contains_all(name: Column, query_terms: Column) -> Column:
    """Return whether ``name`` contains every term as a literal substring, in any order."""
    return forall(query_terms, lambda term: name.contains(term))


def array_contains_all_terms(texts: Column, query_terms: Column) -> Column:
    """Return whether every term is a literal substring of at least one element of ``texts``."""
    return forall(
        query_terms, lambda term: exists(texts, lambda text: text.contains(term))
    )


def extract_name_ngrams(name: Column) -> Column:
    """Return a name's distinct n-grams up to ``NGRAM_LENGTH`` long, including the empty string."""
    ngrams_by_length = (
        _extract_ngrams(name, length) for length in range(1, NGRAM_LENGTH + 1)
    )
    return array_distinct(concat(lit([""]), *ngrams_by_length))


def extract_term_ngrams(query_terms: Column) -> Column:
    """Return n-grams that :func:`extract_name_ngrams` yields for any name containing all terms."""
    ngrams = flatten(
        transform(query_terms, lambda term: _extract_ngrams(term, NGRAM_LENGTH))
    )
    return array_union(ngrams, lit([""]))


def _extract_ngrams(text: Column, length: int) -> Column:
    """Return all substrings of the given length, or just the text itself if it is shorter."""
    starts = sequence(lit(1), greatest(F.length(text) - length + 1, lit(1)))
    return transform(starts, lambda start: text.substr(start, lit(length)))
