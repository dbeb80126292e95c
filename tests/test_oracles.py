"""Every job that has a ``NAME_SQL`` statement beside it must return the same rows as that
statement run by DuckDB over the same tables."""

import importlib

import pytest

from .compare import assert_same

MODULES = ["purchases", "sql_workload", "accounts", "statements", "portfolio", "features", "regression", "text_jobs",
           "uploads", "linkage"]


def _cases():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"quarry.plans.{m}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = attr[:-4].lower()
                if hasattr(mod, fn):
                    out.append((m, fn))
    return out


CASES = _cases()


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m}.{n}" for m, n in CASES])
def test_matches_duckdb(spark, base, module, name):
    mod = importlib.import_module(f"quarry.plans.{module}")
    assert_same(getattr(mod, name)(spark, base), getattr(mod, name.upper() + "_SQL"), base)
