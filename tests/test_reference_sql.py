"""Every job with a reference SQL statement returns exactly its rows (DuckDB)."""

import pytest

from retailflow import plans
from retailflow.plans import alerts, dashboard, inventory, publishing, quality, sales
from tests import oracle

JOBS = {}
for module in (sales, inventory, dashboard, quality, publishing, alerts):
    for name in plans.reference_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_sql_has_a_job():
    assert sorted(JOBS) == plans.reference_sql_names()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    source = oracle.data_dir(scale)
    ok, msg = oracle.same_rows(JOBS[name](spark, source), source, plans.reference_sql(name))
    assert ok, msg
