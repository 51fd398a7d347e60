"""Compare each named query with its pure-Python reference and, where available, its DuckDB SQL equivalent."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from driftload.plans.catalog import duckdb_sql, named_queries
from tests.expectations import check_rows
from tests.made_up import write_dataset
from tests.support import assert_same_rows, collect_tuples

QUERIES = named_queries()


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    sample_path = str(data_root / "sf0.001")
    return {
        "sample": sample_path,
        "hostile": write_dataset(
            tmp_path_factory.mktemp("hostile"), like=sample_path, seed=1
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), like=sample_path),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a (columns, rows) future per selected query. Queries run concurrently, as one leaves most cores idle."""

    def run_query(name, dataset):
        df = QUERIES[name](spark, folders[dataset])
        return df.columns, collect_tuples(df)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = dict.fromkeys(
        (params["name"], params["dataset"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(min(os.cpu_count(), 6))
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["sample", "hostile", "empty"])
def test_query_matches_brute_force_reference(results, folders, name, dataset):
    _, rows = results[name, dataset].result()
    check_rows(name, folders[dataset], rows)


@pytest.mark.parametrize("name", list(filter(duckdb_sql, QUERIES)))
@pytest.mark.parametrize("dataset", ["sample"])
def test_query_matches_duckdb_sql(results, folders, name, dataset):
    columns, rows = results[name, dataset].result()
    with duckdb.connect() as connection:
        for path in Path(folders[dataset]).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(duckdb_sql(name))
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
