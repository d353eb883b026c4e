"""Every job that has reference SQL beside its code returns what the SQL returns."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same, duck

MODULES = ["housing", "scores", "training", "tensors", "linear", "trees", "text", "vectors", "images", "knn", "streams"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"glasswing.plans.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[: -len("_SQL")].lower()
                out.append(pytest.param(m, job, attr, id=f"{m}.{job}"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,attr", _cases())
def test_job_matches_sql(spark, data_dir, folder, module, job, attr):
    mod = importlib.import_module(f"glasswing.plans.{module}")
    root = os.path.join(data_dir, folder)
    got = getattr(mod, job)(spark, root).toPandas()
    expected = duck(root).execute(getattr(mod, attr)).fetchdf()
    assert_same(got, expected)
