from storepulse.llm import boilerplate
from tests.building import assert_rows, collect_tuples
from tests.llm.corpus import documents, make_edge_case_rows


def test_threshold_counts_distinct_sites_not_documents(spark):
    rows = [
        (1, "menu\nown\n\nmenu\ntwo sites", None, "a"),
        (2, " menu\r\nown\n", None, "a"),
        (3, "own\n\nMenu\n\tmenu", None, "a"),
        (4, "two sites\n\nmenu", None, "b"),
        (5, "menu", None, ""),
        (6, "two sites\n\nmenu", None, None),
    ]
    assert_rows(
        boilerplate.remove_boilerplate(documents(spark, rows), min_sites=3),
        [
            (1, 5, 2, "own\n\ntwo sites"),
            (2, 3, 1, "own\n"),
            (3, 4, 1, "own\n\nMenu"),
            (4, 3, 1, "two sites\n"),
            (5, 1, 1, ""),
            (6, 3, 1, "two sites\n"),
        ],
    )


def test_lines_near_the_threshold_are_counted_exactly(spark, as_if_large):
    site_counts = [*range(180, 221), 20, 600]
    rows = [
        (n, "\n".join(f"on {s}" for s in site_counts if n < s), None, f"s{n}")
        for n in range(600)
    ]
    lines_df = boilerplate.explode_lines(documents(spark, rows))
    result = collect_tuples(
        boilerplate.widespread_lines(lines_df, min_sites=200, precision=7)
    )
    assert sorted(sites for _, sites, is_exact in result if is_exact) == list(
        range(200, 221)
    )
    assert [400 < sites < 800 for _, sites, is_exact in result if not is_exact] == [
        True
    ]


def test_edge_case_rows_are_unchanged(spark):
    expected = [
        (n, text.count("\n") + 1 if text else 0, 0, text)
        for n, text, *_ in make_edge_case_rows()
    ]
    assert_rows(
        boilerplate.remove_boilerplate(documents(spark, make_edge_case_rows()), 2),
        expected,
    )


def test_handles_document_with_many_lines(spark):
    rows = [(1, "menu\nown\n" * 100_000, None, "a"), (1, "menu", None, "b")]
    expected = [(1, 200_001, 100_000, "own\n" * 100_000), (1, 1, 1, "")]
    assert_rows(boilerplate.remove_boilerplate(documents(spark, rows), 2), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(boilerplate.remove_boilerplate(documents(spark, [])), [])
