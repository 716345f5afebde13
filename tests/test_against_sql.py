"""Each job against its reference SQL, on the small, the odd and the medium tables.

A job ``name`` in a module of :mod:`fieldbook.plans` or :mod:`fieldbook.streaming` has reference SQL when
the module also defines ``NAME_SQL``.
"""

import importlib
import inspect
import pkgutil

import pytest

import fieldbook.plans
import fieldbook.streaming
from tests.oracle import compare, data_root, duck


def _modules():
    for package in (fieldbook.plans, fieldbook.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            yield importlib.import_module(f"{package.__name__}.{info.name}")


def _cases():
    cases = []
    for module in _modules():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                cases.append(pytest.param(fn, sql, id=name))
    return cases


@pytest.mark.parametrize("sf", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", _cases())
def test_job_matches_sql(spark, job, sql, sf):
    root = data_root(sf)
    problem = compare(job(spark, root), duck(root), sql)
    assert problem is None, problem
