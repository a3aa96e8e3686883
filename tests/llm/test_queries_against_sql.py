import pytest

from storepulse.llm import queries_sql
from storepulse.llm.__main__ import main
from tests.comparing import assert_equals_sql


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "benchmark_overlap", "without_boilerplate"]
)
def test_query_matches_reference_sql_on_sample(spark, sample_dir, tmp_path, name):
    main([name, f"--data={sample_dir}", f"--save={tmp_path}/result"], spark)
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_equals_sql(result_df, sample_dir, getattr(queries_sql, name.upper()))
