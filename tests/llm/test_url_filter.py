import re

import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, settings, table
from tillhouse.llm.url_filter import drop_blocked, judge_urls

# All URLs are synthetic test data.
URL_RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("example.org", "/en/1", "block"),
    ("a.example.org", "/en", "allow"),
    ("tie.test", None, "allow"),
    ("tie.test", "", "block"),
    (None, "/", "block"),
    ("net", "/", None),
]
LONG_PATH = "/es/" + "x/" * 50_000
CASES = [
    (
        "https://example.org/es/1?q=/#f",
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "HTTP://B.EXAMPLE.Org/en/123",
        "b.example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    (
        "http://a.example.org/en/1",
        "a.example.org",
        "/en/1",
        "a.example.org/en",
        "allow",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org/es", "example.org", "/es", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    (
        "x://É.net/a\nb://example.org/es/",
        "É.net",
        "/a\nb://example.org/es/",
        None,
        "allow",
    ),
    ("http://tie.test", "tie.test", "", "tie.test", "block"),
    (
        f"http://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
CASES_WITH_IDS = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]


def create_pages_df(spark, cases=CASES_WITH_IDS):
    rows = [(page_id, case[0]) for page_id, case in cases]
    return add_conflicting_columns(table(spark, rows, "page_id long, url string"))


def create_rules_df(spark, rows=URL_RULES):
    return add_conflicting_columns(
        table(spark, rows, "host string, path string, verdict string")
    )


@pytest.mark.parametrize("prefix_bits, broadcast_limit", [(32, "10m"), (1, "-1")])
def test_longest_matching_rule_applies_despite_prefix_collisions(
    spark, prefix_bits, broadcast_limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        verdicts_df = judge_urls(
            create_pages_df(spark), create_rules_df(spark), prefix_bits=prefix_bits
        )
        assert_same_rows(
            verdicts_df, [(page_id, *case[1:]) for page_id, case in CASES_WITH_IDS]
        )
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(verdicts_df)
        )


def test_drops_blocked_and_unmatched_pages_when_default_is_block(spark):
    allowed_df = drop_blocked(
        create_pages_df(spark), create_rules_df(spark), default_verdict="block"
    )
    assert_same_rows(
        allowed_df, create_pages_df(spark).where("page_id BETWEEN 2 AND 5")
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        judge_urls(create_pages_df(spark, []), create_rules_df(spark)).collect() == []
    )
    verdicts_df = judge_urls(
        create_pages_df(spark, CASES_WITH_IDS[:1]), create_rules_df(spark, [])
    )
    assert_same_rows(verdicts_df, [(0, "example.org", "/es/1", None, "allow")])
