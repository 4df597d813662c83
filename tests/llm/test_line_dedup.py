"""Tests for line and paragraph deduplication against a single-pass, in-memory reference."""

import re
import textwrap
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from farestage.llm import jobs
from farestage.llm.line_dedup import remove_repeated_units
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, read_sample_rows

FIRST, SECOND, THIRD = (f"é {random_text(seed, 12)}" for seed in range(3))


def brute_force_dedup(rows) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in rows:
        kept_lines, removed_spans, offset = [], [], 0
        for line in re.findall("[^\n]*\n|[^\n]+", text or ""):
            normalized = " ".join(
                unicodedata.normalize("NFKC", line).casefold().split()
            )
            end = offset + len(line.encode())
            if normalized and normalized in seen:
                removed_spans.append((offset, end))
            else:
                kept_lines.append(line)
            seen.add(normalized)
            offset = end
        results.append((doc_id, text and "".join(kept_lines), removed_spans))
    return results


def plain(df) -> list[tuple]:
    return [
        (row.doc_id, row.text, list(map(tuple, row.removed))) for row in df.collect()
    ]


def find_repeated_byte_offsets(rows, length: int, margin: int) -> list[set[int]]:
    """Return each row's byte offsets in previously seen ``length``-word n-grams, less a word margin."""
    seen, results = set(), []
    for _, text in rows:
        matches = list(re.finditer(rb"(\S+)\s*", (text or "").encode().lower()))
        words, repeated_indices = [match[1] for match in matches], set()
        for start in range(len(matches) - length + 1):
            ngram = tuple(words[start : start + length])
            if ngram in seen:
                effective_margin = margin * (2 if len(set(ngram)) < 15 else 1)
                repeated_indices.update(
                    range(start + effective_margin, start + length - effective_margin)
                )
            seen.add(ngram)
        results.append(
            {
                offset
                for index in repeated_indices
                for offset in range(*matches[index].span())
            }
        )
    return results


def assert_duplicate_passages_removed(rows, result_df) -> None:
    """Assert that duplicate lines and duplicate passage interiors are removed and new text is kept."""
    actual_by_id = {doc_id: rest for doc_id, *rest in plain(result_df)}
    passage_bytes_removed = 0
    bounds = zip(
        rows,
        brute_force_dedup(rows),
        find_repeated_byte_offsets(rows, 50, 15),
        find_repeated_byte_offsets(rows, 35, 0),
    )
    for (doc_id, text), (*_, line_spans), lower_bound, upper_bound in bounds:
        actual_text, removed_spans = actual_by_id.pop(doc_id)
        line_offsets = {offset for span in line_spans for offset in range(*span)}
        removed_offsets = {offset for span in removed_spans for offset in range(*span)}
        assert (
            line_offsets | lower_bound <= removed_offsets <= line_offsets | upper_bound
        )
        assert removed_spans == sorted(removed_spans) and len(removed_offsets) == sum(
            b - a for a, b in removed_spans
        )
        kept_bytes = bytes(
            byte
            for offset, byte in enumerate((text or "").encode())
            if offset not in removed_offsets
        )
        assert actual_text == (text and kept_bytes.decode())
        passage_bytes_removed += len(removed_offsets - line_offsets)
    assert passage_bytes_removed and not actual_by_id


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    )
    assert any(removed_spans for *_, removed_spans in expected)
    deduped_df = jobs.texts_without_repeated_lines(spark, sample_dir, passage_words=0)
    assert_same_rows(plain(deduped_df), expected)


def test_removes_duplicate_passages_from_sample_documents(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    assert_duplicate_passages_removed(
        rows, jobs.texts_without_repeated_lines(spark, sample_dir)
    )


def test_removes_duplicate_passages_at_any_offset(large_spark):
    at_threshold = random_text(1, 50)
    too_short = random_text(2, 34)
    wrapped = random_text(3, 200)
    long_text = random_text(4, 30_000)
    words = random_text(5, 60).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"é{n} {random_text(n, n)} {at_threshold} {n} {too_short} {random_text(-n - 0.5, 9)}"
            for n in range(10, 40)
        ),
        *(
            at_threshold,
            wrapped,
            textwrap.fill(wrapped.upper(), 25),
            f"{FIRST}\n{wrapped}\nown",
        ),
        *(" ".join(words[:30]), " ".join(words[30:]), " ".join(words)),
        *(
            f"a {long_text}",
            f"b {long_text} c {long_text}",
            "la " * 5000,
            f"and {'ha ho ' * 300}",
        ),
    ]
    rows = [*enumerate(texts), (None, f"mine {at_threshold}")]
    docs = documents(large_spark, rows)
    assert_duplicate_passages_removed(
        rows, remove_repeated_units(docs, passage_words=50)
    )


def test_result_is_independent_of_partitioning_and_row_order(spark):
    rows = [
        (n, f"{random_text(n, n)} {random_text(0, 70)} {'la ' * 90}")
        for n in range(1, 30)
    ]
    docs = documents(spark, rows)
    layouts = (docs, docs.coalesce(1).sortWithinPartitions(desc("doc_id")))
    assert_same_rows(
        *(plain(remove_repeated_units(df, passage_words=50)) for df in layouts)
    )


def test_edge_cases_match_brute_force(large_spark):
    long_text = random_text(9, 100_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        f"{FIRST}\nYes.\n{FIRST}\nYes.",
        f"{SECOND}\n  {FIRST.upper()} \r\n\n{unicodedata.normalize('NFD', SECOND)}",
        *(long_text, f"{long_text}\n" + f"{THIRD}\n" * 5000),
    ]
    rows = [*enumerate(texts), (None, f"{SECOND}\nmine")]
    assert_same_rows(
        plain(remove_repeated_units(documents(large_spark, rows))),
        brute_force_dedup(rows),
    )


def test_removes_short_duplicate_lines_and_keeps_blank_lines(spark):
    rows = [(n, f"own {n}\n\nAll rights reserved.\n") for n in range(20)]
    docs = documents(spark, [*rows, (20, "x\n \nX")])
    expected = [rows[0], *((n, f"own {n}\n\n") for n in range(1, 20)), (20, "x\n \n")]
    assert_same_rows(
        remove_repeated_units(docs).select("doc_id", "text").collect(), expected
    )


def test_chance_count_exempts_only_short_infrequent_lines(spark):
    rows = [(1, f"Yes.\nMenu\n{FIRST}"), (2, f"Yes.\nMenu\n{FIRST}"), (3, "Menu")]
    deduped_df = remove_repeated_units(documents(spark, rows), chance_count=2)
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: rows[0][1],
        2: "Yes.\n",
        3: "",
    }


def test_documents_are_keyed_by_id_and_text(spark):
    rows = [(1, FIRST), (1, FIRST), (2, f"a\n{SECOND}"), (2, f"b\n{SECOND}")]
    texts = [
        row.text for row in remove_repeated_units(documents(spark, rows)).collect()
    ]
    assert texts.count(FIRST) == 2 and sum(SECOND in text for text in texts) == 1


def test_keeps_duplicate_paragraph_in_top_ranked_document(spark):
    paragraph = f"{FIRST}\n{SECOND}"
    rows = [
        (1, paragraph, None),
        (2, f"{paragraph}\n \n{FIRST}", 1),
        (3, paragraph, 5),
        (4, paragraph, 5),
    ]
    docs = documents(spark, rows, quality=pa.int32())
    deduped_df = remove_repeated_units(docs, unit="paragraph", rank=-col("quality"))
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        1: "",
        2: FIRST,
        3: paragraph,
        4: "",
    }


@pytest.mark.parametrize("passage_words", [0, 50])
def test_empty_input(spark, passage_words):
    assert (
        remove_repeated_units(
            documents(spark, []), passage_words=passage_words
        ).collect()
        == []
    )
