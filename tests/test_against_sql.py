"""Check that each query with reference SQL returns the same rows and types as DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from bestiary.queries import all_queries
from tests.support import assert_matches_sql, get_physical_plan, settings

NON_DEFAULT_SESSION_CONFIG = {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Tokyo",
}


def get_queries_with_sql():
    for name, query in all_queries().items():
        module_name = query.__module__.replace(".queries", ".sql")
        sql = (
            getattr(import_module(module_name), name.upper(), None)
            if find_spec(module_name)
            else None
        )
        if sql:
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(get_queries_with_sql()))
class TestStatedQueries:
    def test_matches_sql_with_non_default_session_config(
        self, spark, small_dir, query, sql
    ):
        with settings(spark, NON_DEFAULT_SESSION_CONFIG):
            assert_matches_sql(query(spark, small_dir), small_dir, sql)

    def test_matches_sql_on_edge_cases(self, spark, awkward_dir, query, sql):
        result_df = query(spark, awkward_dir)
        assert_matches_sql(result_df, awkward_dir, sql)
        for forbidden_operator in ("Python", "CartesianProduct", "NestedLoop"):
            assert forbidden_operator not in get_physical_plan(result_df)

    def test_matches_sql_with_large_data_plans(
        self, spark, as_if_large, awkward_dir, query, sql
    ):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
