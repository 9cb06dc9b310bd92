"""Test boilerplate removal against hand-computed results."""

from pyspark.sql.functions import col

from ledgerloom.llm.boilerplate import strip_boilerplate
from tests.comparison import assert_same_rows

PAGES_SCHEMA = "site string, text string"


def test_detects_boilerplate_lines_per_host(frame, assert_built_in_only):
    cases = [
        ("a", "Menu\nfirst\n\nMenu", "first\n", 4, 2),
        ("a", " Menu\t\r\nsecond \r\n\nhalf", "second \r\n\nhalf", 4, 1),
        ("a", "Menu", "", 1, 1),
        (
            "a",
            "Menu\n\nhalf\necho\necho\necho\necho",
            "\nhalf\necho\necho\necho\necho",
            7,
            1,
        ),
        ("a", "menu\n\nhalf", "menu\n\nhalf", 3, 0),
        ("a", None, None, 0, 0),
        ("small", "Menu", "Menu", 1, 0),
        ("small", "Menu\nmore", "Menu\nmore", 2, 0),
        *[(None, "same", "", 1, 1)] * 3,
        (None, "", "", 1, 0),
    ]
    pages_df = frame(PAGES_SCHEMA, *(case[:2] for case in cases))
    stripped_df = strip_boilerplate(pages_df, col("site"), max_ratio=0.5)
    assert_same_rows(
        stripped_df.collect(), [(site, *expected) for site, _, *expected in cases]
    )
    assert_built_in_only(stripped_df)


def test_handles_long_page_and_column_name_collisions(frame):
    content_lines = [f"line {i}" for i in range(50_000)]
    rows = [
        ("h", "\nFooter\n".join(content_lines), "x", 1),
        *[("h", "Footer", "y", None)] * 2,
    ]
    pages_df = frame("host string, text string, n_lines string, unwanted_ int", *rows)
    expected = [
        ("h", "\n".join(content_lines), 99_999, 1, 49_999),
        *[("h", "", 1, None, 1)] * 2,
    ]
    assert_same_rows(strip_boilerplate(pages_df, col("host")).collect(), expected)


def test_handles_empty_input(frame):
    assert strip_boilerplate(frame(PAGES_SCHEMA), col("site")).collect() == []
