"""The approximate profiles stay within their stated error bounds on the odd tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from mercato.plans import quality
from mercato.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


def test_distinct_estimates_within_ten_percent(spark, odd):
    exact = {(r.table_name, r.column_name): r.distinct_values for r in quality.column_distinct_profile_job(spark, odd).collect()}
    approx = {(r.table_name, r.column_name): r.approx_distinct for r in quality.approx_distinct_profile_job(spark, odd).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n == 0:
            assert approx[key] == 0, key
        else:
            assert abs(approx[key] - n) <= 0.1 * n, (key, approx[key], n)


def test_quantile_estimates_are_values_of_nearby_rank(spark, odd):
    rows = quality.approx_numeric_profile_job(spark, odd).collect()
    assert len(rows) == 16
    for r in rows:
        df = read_table(spark, odd, r.table_name)
        col = F.col(r.column_name).cast("double")
        values = sorted(v[0] for v in df.select(col).where(col.isNotNull() & ~F.isnan(col)).collect())
        assert r.value_count == len(values)
        n = len(values)
        for p, est in ((0.25, r.approx_p25), (0.5, r.approx_median), (0.75, r.approx_p75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (r.table_name, r.column_name, p, est)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (r.table_name, r.column_name, p)
