"""Test pagination of the stage-pair table against a pure-Python filter and sort."""

import random
from itertools import product
from operator import itemgetter

import pytest

from farestage.operators import browse
from tests import made_up
from tests.comparison import assert_same_rows

COLUMNS = ["from_stage", "to_stage", "passenger_count"]
STAGES = [
    "",
    *map(" ".join, product(["OLD", "NEW", "MILL"], ["MILL", "PIER", "OLD", "ÖL 5%"])),
]
TERMS = {
    "": [],
    "mill old": ["MILL", "OLD"],
    '"mill old"': ["MILL OLD"],
    "ö %": ["Ö", "%"],
}
TERMS |= {
    "nowhere": ["NOWHERE"],
    "3 pier": ["3", "PIER"],
    '5 "pier new"': ["5", "PIER NEW"],
}

rng = random.Random(3)
COUNTS = {
    pair: rng.randrange(4) for pair in product(STAGES, STAGES) if rng.random() < 0.8
}


@pytest.fixture(scope="module")
def table(large_spark):
    return made_up.make_pair_counts_df(large_spark, COUNTS).toDF(*COLUMNS)


def expected_page(
    from_text, to_text, sort_column, sort_desc, page_no, page_length, *global_texts
) -> list:
    global_terms = [term for text in global_texts for term in TERMS[text]]
    matches = sorted(
        (origin, destination, count)
        for (origin, destination), count in COUNTS.items()
        if all(term in origin for term in TERMS[from_text])
        and all(term in destination for term in TERMS[to_text])
        and all(term in f"{origin}|{destination}|{count}" for term in global_terms)
    )
    matches.sort(key=itemgetter(COLUMNS.index(sort_column)), reverse=sort_desc)
    return [
        (offset + 1, *row, len(matches))
        for offset, row in enumerate(matches)
        if page_length > 0 and offset // page_length == page_no
    ]


@pytest.mark.parametrize("block_rows", [1, 7])
def test_pagination_is_independent_of_block_boundaries(large_spark, table, block_rows):
    pages = [(0, 1), (1, 7), (3, 5), (9, 13), (0, 1000), (500, 10)]
    combinations = list(product(TERMS, TERMS, COLUMNS, [False, True], pages))
    searches = [
        (search_id, *criteria, *page)
        for search_id, (*criteria, page) in enumerate(
            random.Random(block_rows).sample(combinations, 350)
        )
    ]
    searches_df = made_up.make_df(large_spark, "pair_searches", searches)
    expected = [
        (search_id, *row)
        for search_id, *params in searches
        for row in expected_page(*params)
    ]
    assert_same_rows(browse.browse(table, searches_df, block_rows).collect(), expected)
    expected = [
        (search_id, *row)
        for search_id, from_text, to_text, *page_params in searches
        for row in expected_page("", "", *page_params, from_text, to_text)
    ]
    assert_same_rows(
        browse.search_all_columns(table, searches_df, block_rows).collect(), expected
    )


@pytest.mark.parametrize(
    "wish",
    [
        ("mill old", "", "passenger_count", True, 1, 6),
        ("ö %", '"mill old"', "to_stage", False, 0, 10),
        ("", "", "from_stage", False, -1, -10),
        ("", "", "from_stage", False, 2**31 - 1, 2**31 - 1),
        ("", "", "to_stage", True, 1, 4, "3 pier"),
        ("ö %", "", "from_stage", False, 0, 99, "mill old"),
    ],
)
def test_get_page_matches_reference(table, wish):
    assert_same_rows(browse.get_page(table, *wish).collect(), expected_page(*wish))


def test_get_page_rejects_unknown_sort_column(table):
    with pytest.raises(ValueError, match="sort_column"):
        browse.get_page(table, sort_column="id")
