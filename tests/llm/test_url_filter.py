"""Tests for URL filtering with listed and mined rules. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from farestage.llm import jobs
from farestage.llm.url_filter import classify_urls, mine_block_rules
from tests.comparison import assert_same_rows
from tests.llm.corpora import random_text, read_sample_rows, make_df

LISTED_RULES = [tuple(rule.values()) for rule in jobs.LISTED_URL_RULES]


def expected_rule_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in LISTED_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_labelled_urls() -> list[tuple[str, bool]]:
    """Generate URLs labelled unwanted for one host or one word pair, with 3% label noise."""
    rng, rows = random.Random(1), []
    for i in range(1500):
        site = rng.choice(["news", "shop", "wiki", "blog", "mail", "scam"])
        words = rng.sample(["free", "pills", "maps", "food", "cars", "art"], 2)
        is_unwanted = site == "scam" or set(words) == {"free", "pills"}
        url = f"http://{site}.test/{'/'.join(words)}/{i}"
        rows.append((url, is_unwanted != (rng.random() < 0.03)))
    return rows


def mine(spark, rows):
    return mine_block_rules(make_df(spark, rows, url=pa.string(), unwanted=pa.bool_()))


def run_url_filter(spark, rows, mined_rules_df, listed_rules=LISTED_RULES):
    listed_rules_df = make_df(
        spark, listed_rules, host=pa.string(), path=pa.string(), verdict=pa.string()
    )
    return classify_urls(
        make_df(spark, rows, page_id=pa.int64(), url=pa.string()),
        listed_rules_df,
        mined_rules_df,
    )


@pytest.fixture(scope="module")
def mined(large_spark):
    return mine(
        large_spark,
        [
            *make_labelled_urls(),
            *make_labelled_urls()[:9],
            (None, True),
            ("http://a.test", None),
        ],
    )


def test_sample_page_verdicts_match_reference(spark, sample_dir):
    urls = dict(read_sample_rows(sample_dir, "pages", "page_id", "url"))
    actual = jobs.url_verdicts(spark, sample_dir).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [(page_id, *expected_rule_match(url)) for page_id, url in urls.items()],
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(mined):
    url_counts, unwanted_counts = Counter(), Counter()
    for url, label in make_labelled_urls():
        site, domain, *words = re.findall("[a-z]+", url)[1:]
        tokens = sorted(
            [f"host:{site}", f"host:{domain}", *(f"path:{word}" for word in words)]
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        url_counts.update(itemsets)
        unwanted_counts.update(itemsets * label)
    candidates = [
        rule
        for rule, count in unwanted_counts.items()
        if count >= max(5, 0.8 * url_counts[rule])
    ]
    expected = [
        (list(rule), unwanted_counts[rule], unwanted_counts[rule] / url_counts[rule])
        for rule in candidates
        if not any(set(other) < set(rule) for other in candidates)
    ]
    assert sorted(row[0] for row in expected) == [
        ["host:scam"],
        ["path:free", "path:pills"],
    ]
    assert_same_rows(mined.drop("token").collect(), expected)


def test_listed_rules_take_precedence_over_mined_rules(large_spark, mined):
    cases = {
        "https://new.site/PILLS/for/free": (None, "block", "path:free path:pills"),
        f"https://new.site/{random_text(1, 20_000)}/free/pills": (
            None,
            "block",
            "path:free path:pills",
        ),
        "https://new.site/free/scam?pills": (None, "allow", None),
        "https://scam.org/fr/": ("org/fr/", "allow", "host:scam"),
    }
    result_df = run_url_filter(large_spark, enumerate(cases), mined).orderBy("page_id")
    assert result_df.select("rule", "verdict", "mined_rule").collect() == list(
        cases.values()
    )


def test_edge_case_urls_match_reference(large_spark, mined):
    urls = [
        *(
            None,
            "",
            "a.net/x",
            "://",
            "x://NET/",
            "http://a.net",
            "http://a.net?q=/",
            "ftp:///a",
        ),
        *(
            "http://internet/",
            "http://a.net:80/",
            "http://É.Example.NET/en/x#y",
            "http://.net/\n",
        ),
        *(
            "http://example.net/EN/",
            "http://myexample.net/en/",
            "a://b.example.com/de/?c://d.net/",
        ),
    ]
    rows = [*enumerate(urls), (None, urls[4]), (None, urls[4])]
    actual = run_url_filter(
        large_spark, rows, mined, [*LISTED_RULES, *LISTED_RULES, (None, "/", "block")]
    ).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [(page_id, *expected_rule_match(url)) for page_id, url in rows],
    )


def test_long_shared_path_does_not_cause_combinatorial_explosion(spark):
    path = random_text(1, 60).replace(" ", "/")
    rows = [(f"http://bad.test/{path}/{n}", True) for n in range(20)]
    assert {len(rule.tokens) for rule in mine(spark, rows).collect()} == {1}


def test_mines_all_rules_from_long_urls(spark):
    shared_path, unwanted_only_path = (
        random_text(seed, 14).replace(" ", "/") for seed in (1, 2)
    )
    unwanted_counts = {
        f"{shared_path}/zfree/zpills": 3,
        "zfree/zpills": 2,
        f"{shared_path}/zwin/zcash/znow": 5,
        unwanted_only_path: 5,
    }
    benign_paths = ["zfree", "zpills", "zwin/zcash", "zwin/znow", "zcash/znow"]
    rows = [
        (f"http://a.test/{path}/{n}", True)
        for path in unwanted_counts
        for n in range(unwanted_counts[path])
    ]
    rows += [
        (f"http://a.test/{path}/{n}", False) for path in benign_paths for n in range(40)
    ]
    rows += [
        (f"http://a.test/{shared_path}/{path}/{n}", False)
        for path in benign_paths
        for n in range(3)
    ]
    rules = [
        ["zfree", "zpills"],
        ["zcash", "znow", "zwin"],
        *([word] for word in unwanted_only_path.split("/")),
    ]
    expected = [([f"path:{word}" for word in rule], 5, 1.0) for rule in rules]
    assert_same_rows(mine(spark, rows).drop("token").collect(), expected)


def test_handles_empty_input_and_blocks_on_tied_rules(spark):
    empty_rules_df = mine(spark, [])
    pages = [(1, "http://a.b/")]
    assert (
        empty_rules_df.collect() == []
        and run_url_filter(spark, [], empty_rules_df, []).collect() == []
    )
    tied_rules = [("a.b", "/", "allow"), ("a.b", "/", "block")]
    assert (
        run_url_filter(spark, pages, empty_rules_df, tied_rules).first().verdict
        == "block"
    )
