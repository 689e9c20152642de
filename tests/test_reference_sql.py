"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from mercato.plans.reference_sql import available
from tests.compare import assert_same_rows
from tests.jobs import job

NAMES = available()
CORE = ["stg_orders", "source_tests"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    assert_same_rows(job(name)(spark, folder), folder, name)
