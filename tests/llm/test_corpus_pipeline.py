from collections import Counter

import corpus_pipeline
from storepulse.session import written
from tests.building import table, collect_tuples
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.test_quality import LABELS, generate_labelled_docs
from tests.llm.test_token_files import plain_ids

QUESTION = generate_text(1000, 25)


def write_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, LABELS, labels).write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = table(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows, labels = generate_labelled_docs(60)
    long_text = generate_text(100, 5000)
    rows += [(100, long_text), (101, long_text), (102, f"{long_text} more")]
    rows += [(103, f"{generate_text(103, 40)} {QUESTION}")]
    edge_cases = make_edge_case_rows()
    labels += [(n, 1) for n in (100, 101, 102, 103, 905, 907, 908)]
    data_dir = write_tables(
        spark, tmp_path, [(*r, "en", f"s{r[0] % 3}") for r in rows] + edge_cases, labels
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns = docs_df.columns
    id_counts = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = written(stage(spark, docs_df, data_dir), "stage")
        assert docs_df.columns == columns
        id_counts.append(
            Counter(
                n
                for (n,) in collect_tuples(docs_df.select("doc_id"))
                if n in id_counts[0]
            )
        )
    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [set(range(0, 60, 4)), {101, 102}, {103}]
    assert set(id_counts[4]) <= set(id_counts[3]) and max(id_counts[4].values()) == 2

    mixed_rows = collect_tuples(docs_df.select("doc_id", "text"))
    expected = Counter((doc_id, len(plain_ids(text))) for doc_id, text in mixed_rows)
    result_df = corpus_pipeline.run(spark, data_dir)
    assert Counter(collect_tuples(result_df.select("doc_id", "n_tokens"))) == expected


def test_empty_input_produces_no_tokens(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
        )
        == []
    )
