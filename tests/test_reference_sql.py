"""Every job that has reference SQL returns exactly the rows the SQL returns."""

import pytest

from provena import jobs
from provena.plans import sql as reference_sql
from tests.helpers import assert_same_rows, duckdb_over

NAMES = [n for n in reference_sql.names() if hasattr(jobs, n)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(spark, root, tmp_path_factory):
    con = duckdb_over(root)
    for model in sorted({model for name in NAMES for model in reference_sql.supplied(name)}):
        path = f"{tmp_path_factory.mktemp('models')}/{model}"
        getattr(jobs, model)(spark, root).write.parquet(path)
        con.execute(f"CREATE VIEW {model} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, root, con, name):
    expected = con.execute(reference_sql.standalone(name)).df()
    assert_same_rows(getattr(jobs, name)(spark, root), expected)


def test_every_sql_file_is_standalone():
    for name in reference_sql.names():
        text = reference_sql.standalone(name)
        assert "-- uses:" not in text
