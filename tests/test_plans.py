"""Tests that each named query matches its reference SQL, where one is defined."""

import importlib
import inspect
import pkgutil

import pytest

from tests.checks import assert_matches_sql
from threadtone import plans


def queries_with_sql():
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql and query.__module__ == module.__name__ and not name.startswith("_"):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("archive", ["sample_folder", "odd_folder", "empty_folder"])
@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, request, archive, query, sql):
    folder = request.getfixturevalue(archive)
    assert_matches_sql(query(spark, folder), folder, sql)
