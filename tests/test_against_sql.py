"""Every job that has reference SQL, compared with DuckDB on the same tables.

A job ``<name>_job`` in a plans module is paired with the constant
``<NAME>_SQL`` of the same module when it exists.
"""

import importlib
import os

import pytest

from oracle import assert_same, duck

MODULES = ["measure", "training", "compare", "evaluate", "online", "models", "flows"]


def pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"tracecast.plans.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_job"):
                name = attr[: -len("_job")]
                sql = getattr(mod, f"{name.upper()}_SQL", None)
                if sql is not None:
                    out.append((mod_name, name))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,name", pairs())
def test_job_equals_sql(spark, data_root, folder, mod_name, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    mod = importlib.import_module(f"tracecast.plans.{mod_name}")
    df = getattr(mod, f"{name}_job")(spark, tables)
    # Correlations come from different summation orders in the two engines.
    tol = 1e-9 if name in {"leakage_screen", "window_profile", "scenario_kpi_summary", "feature_drift", "bottleneck_links"} else 0.0
    assert_same(df, duck(tables), getattr(mod, f"{name.upper()}_SQL"), tol=tol)
