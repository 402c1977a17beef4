"""Tests for URL filtering. All URLs are synthetic and use reserved domains."""

from tests.llm.support import write_corpus
from tests.support import assert_rows_equal, get_executed_plan, create_df
from tillhouse.llm.queries import url_verdicts
from tillhouse.llm.urls import Rule, filter_urls

EXAMPLES_SCHEMA = "url string, blocked boolean"


def test_verdict_uses_longest_matching_rule_and_falls_back_to_model(spark, tmp_path):
    expected = {
        "https://casino.example.com/de/1": (
            "casino.example.com",
            "/de/1",
            "com/",
            "allow",
        ),
        "HTTP://A.Example.COM/en/X?to=http://b/#c": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://news.example.net/fr": ("news.example.net", "/fr", None, "allow"),
        "http://wiki.example.com?/en/": ("wiki.example.com", "", None, "allow"),
        "http://É.example.net:80/fr/": ("É.example.net:80", "/fr/", None, "allow"),
        "https://poker-jackpots.example.org/de/7": (
            "poker-jackpots.example.org",
            "/de/7",
            None,
            "block",
        ),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, "allow")),
    }
    verdicts_df = url_verdicts(
        spark,
        write_corpus(tmp_path, pages=[(*page, None) for page in enumerate(expected)]),
    )
    assert_rows_equal(
        verdicts_df.drop("block_score"),
        [(page_id, *row) for page_id, row in enumerate(expected.values())],
    )
    assert "Exchange" not in get_executed_plan(verdicts_df)


def test_model_distinguishes_host_tokens_from_path_tokens(spark):
    def make_examples(indices):
        blocked_examples = [(f"http://zork{i}.test/blim", True) for i in indices]
        return blocked_examples + [
            (f"http://blim{i}.test/zork", False) for i in indices
        ]

    held_out_df = create_df(spark, make_examples(range(50, 60)), EXAMPLES_SCHEMA)
    verdicts_df = filter_urls(
        held_out_df,
        create_df(
            spark,
            [*make_examples(range(20)), (None, True), ("http://a.test", None)],
            EXAMPLES_SCHEMA,
        ),
    )
    assert_rows_equal(
        verdicts_df.select("blocked", "verdict").distinct(),
        [(True, "block"), (False, "allow")],
    )


def test_only_rules_block_without_training_examples_and_block_wins_ties(spark):
    pages_df = create_df(
        spark, [("http://a.test/",), ("http://b.test/",)], "url string"
    )
    verdicts_df = filter_urls(
        pages_df,
        create_df(spark, [], EXAMPLES_SCHEMA),
        [Rule("allow", "a.test"), Rule("block", "a.test")],
    )
    assert_rows_equal(
        verdicts_df.select("host", "verdict", "block_score"),
        [("a.test", "block", 0.0), ("b.test", "allow", 0.0)],
    )
