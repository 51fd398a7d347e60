"""Validate each named query's output against its invariants or its brute-force reference implementation."""

from tests import laws
from tests.brute_force import feeds, loads, model, structure, upkeep
from tests.support import assert_same_rows


def check_rows(query_name, data_dir, rows):
    tables = model.load_tables(data_dir)
    if hasattr(laws, query_name):
        getattr(laws, query_name)(tables, rows)
    else:
        (module,) = (
            module
            for module in (feeds, loads, structure, upkeep)
            if hasattr(module, query_name)
        )
        assert_same_rows(rows, getattr(module, query_name)(tables))
