from collections import Counter

import pytest
from pyspark.sql import functions as F

from storepulse.llm import mixing, queries
from tests.building import assert_rows, table, collect_tuples
from tests.llm.corpus import documents, make_edge_case_rows, read_sample_rows


def weights(spark, weight_by_source: dict):
    return table(spark, "source string, weight double", weight_by_source.items())


def reference_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = [source for source in sizes if source not in capped]
        targets = {
            source: remaining * weight[source] / sum(map(weight.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not over_cap:
            return capped | targets
        capped |= over_cap


def assert_meets_targets(plan: list[tuple], rows: list[tuple]) -> None:
    doc_sizes = [
        (n, source, len((text or "").encode().split())) for n, text, _, source in rows
    ]
    assert Counter(row[:3] for row in plan) == Counter(doc_sizes)
    totals = {
        source: sum(row[2] for row in doc_sizes if row[1] == source)
        for _, source, _ in doc_sizes
    }
    for source, target in reference_targets(totals).items():
        _, _, sizes, source_sizes, actual_targets, copies = zip(
            *(r for r in plan if r[1] == source)
        )
        assert set(source_sizes) == {totals[source]}
        assert actual_targets == pytest.approx([target] * len(sizes))
        assert (
            abs(sum(a * b for a, b in zip(sizes, copies)) - target)
            <= max(sizes) / 2 + 1e-6
        )
        assert max(copies) <= min(2, min(copies) + 1)


def test_sample_mix_meets_source_targets(spark, sample_dir):
    rows = [
        tuple(row.values())[:4] for row in read_sample_rows(sample_dir, "documents")
    ]
    mixed_df = queries.source_mix(spark, sample_dir)
    assert mixed_df.filter("taken <> size * copies").isEmpty()
    plan_df = mixed_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )
    assert_meets_targets(collect_tuples(plan_df), rows)


def test_edge_case_mix_matches_plan_and_preserves_columns(spark, as_if_large):
    rows = make_edge_case_rows() + [
        (1, None, None, "silent"),
        (2, "a b", None, "Z"),
        (3, "a", None, "é"),
    ]
    docs_df = documents(spark, rows)
    plan = collect_tuples(mixing.plan_mix(docs_df, queries.build_mix_config(docs_df)))
    assert_meets_targets(plan, rows)
    mixed_df = mixing.mix_sources(
        docs_df.repartition(2), queries.build_mix_config(docs_df)
    )
    assert mixed_df.columns == docs_df.columns
    assert_rows(
        mixed_df.select("doc_id", "source"), [r[:2] for r in plan for _ in range(r[-1])]
    )


def test_banded_sampling_matches_full_sort(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(mixing, "BANDS", 8)
    rows = [
        (n, "word " * (n % 17), None, "hot" if n % 4 else "cold") for n in range(800)
    ]
    docs_df = documents(spark, rows)
    config = mixing.MixConfig(weights(spark, {"hot": 1, "cold": 1}), budget=0.8)
    sorted_rows = sorted(
        collect_tuples(docs_df.select(*mixing._sampling_columns(config))),
        key=lambda row: row[-1],
    )
    expected = []
    for source in ("hot", "cold"):
        source_docs = [
            (doc["doc_id"], size)
            for doc, group, size, _ in sorted_rows
            if group["source"] == source
        ]
        epochs, remaining = divmod(
            0.4 * sum(row[2] for row in sorted_rows),
            sum(size for _, size in source_docs),
        )
        for doc_id, size in source_docs:
            expected.append(
                (doc_id, epochs + (0 < remaining and size <= 2 * remaining))
            )
            remaining -= size
    assert {copies for _, copies in expected} == {0, 1, 2}
    assert_rows(mixing.plan_mix(docs_df, config).select("doc_id", "copies"), expected)


def test_higher_quality_documents_are_sampled_more_often(spark):
    docs_df = documents(
        spark, [(n, "word", None, "web" if n else "unlisted") for n in range(6000)]
    )
    quality = F.get(
        F.array(F.lit(4.0), F.lit(1.0), F.lit(None)), F.col("doc_id").cast("int") % 3
    )
    config = mixing.MixConfig(weights(spark, {"web": 1}), budget=0.1, quality=quality)
    sampled_rows = collect_tuples(
        mixing.mix_sources(docs_df, config).select("doc_id", "source")
    )
    tier_counts = Counter(
        doc_id % 3 for doc_id, source in sampled_rows if source == "web"
    )
    assert tier_counts[0] + tier_counts[1] == len(sampled_rows) == 600
    assert 2.8 < tier_counts[0] / tier_counts[1] < 4.8


def test_empty_input_returns_empty_plan(spark):
    docs_df = documents(spark, [])
    assert_rows(mixing.plan_mix(docs_df, queries.build_mix_config(docs_df)), [])
