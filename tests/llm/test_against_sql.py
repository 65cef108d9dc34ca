"""Check that corpus queries with exact results match their reference SQL in DuckDB."""

import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.support import assert_matches_sql
from tierlake.llm import queries, sql
from tierlake.sources.tables import create_small_dataframe

SQL_BY_QUERY = {
    queries.near_duplicate_classes: sql.NEAR_DUPLICATE_CLASSES,
    queries.quality_verdicts: sql.QUALITY_VERDICTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, sample_tables, query):
    assert_matches_sql(query(spark, sample_tables), SQL_BY_QUERY[query], sample_tables)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql_on_edge_case_texts(spark, tmp_path, query):
    docs = create_small_dataframe(
        spark, enumerate(EDGE_CASE_TEXTS * 2), "doc_id bigint, text string"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(query(spark, str(tmp_path)), SQL_BY_QUERY[query], tmp_path)
