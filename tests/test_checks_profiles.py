"""Edge cases of the data checks and profiles on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from mercato.operators import checks, profiling
from mercato.sources.schemas import source_rules


def test_unique_counts_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    assert checks.unique(df, "k").count() == 1


def test_accepted_values_are_case_sensitive_and_pass_null(spark):
    df = spark.createDataFrame([("delivered",), ("DELIVERED",), ("lost",), ("lost",), (None,)], "s string")
    bad = {r.s: r.rows for r in checks.accepted_values(df, "s", ["delivered"]).collect()}
    assert bad == {"DELIVERED": 1, "lost": 2}


def test_orphans_ignore_null_and_count_child_rows(spark):
    child = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("y",), ("y",)], "k string")
    assert [tuple(r) for r in checks.orphans(child, "k", parent, "k").collect()] == [("x", 2)]


def test_run_checks_and_fail_fast(spark):
    tables = {"t": spark.createDataFrame([("a", None), ("a", "x")], "k string, s string")}
    rules = [("t", "s", "not_null", None), ("t", "k", "unique", None), ("t", "s", "accepted_values", ("x",))]
    full = [tuple(r) for r in checks.run_checks(tables, rules).collect()]
    assert full == [("t", "s", "not_null", 1, False), ("t", "k", "unique", 1, False), ("t", "s", "accepted_values", 0, True)]
    fast = checks.run_checks(tables, rules, fail_fast=True).collect()
    assert len(fast) == 1 and fast[0].failures == 1
    rate = checks.pass_rate(checks.run_checks(tables, rules)).first()
    assert rate.pass_rate == pytest.approx(1 / 3)


def test_declared_rule_count():
    rules = source_rules()
    assert len(rules) == 42
    assert sum(r[2] == "not_null" for r in rules) == 35
    assert sum(r[2] == "unique" for r in rules) == 5


def test_duplicates_score_and_issues(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "y")], "a bigint, b string")
    dups = profiling.duplicate_profile(df, "t")
    assert tuple(dups.first()) == ("t", 4, 1, 25.0)
    nulls = profiling.null_profile(df, "t")
    score = profiling.quality_scores(nulls, dups).first()
    assert score.quality_score == pytest.approx(37.5)
    issues = {(r.column_name, r.issue) for r in profiling.quality_issues(nulls, dups).collect()}
    assert issues == {("b", "nulls"), (None, "duplicates")}


def test_nan_counts_as_null_and_nan_rows_are_copies(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (1.0,)], "v double")
    row = profiling.null_profile(df, "t").first()
    assert (row.non_null, row.null_count) == (1, 2)
    assert profiling.duplicate_profile(df, "t").first().duplicate_rows == 1


def test_numeric_profile_median_and_sample_std(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "v bigint")
    row = profiling.numeric_profile(df, "t").first()
    assert row.median == 1.5 and row.std_dev == pytest.approx(0.70710678)
    assert (row.min_value, row.max_value, row.mean) == (1.0, 2.0, 1.5)


def test_string_profile_counts_code_points(spark):
    # Made-up text: an emoji with a variation selector is two code points.
    df = spark.createDataFrame([("❤️",), ("",), ("  ",), (None,)], "s string")
    row = profiling.string_profile(df, "t").first()
    assert (row.min_length, row.max_length, row.empty_strings) == (0, 2, 1)


def test_empty_table_gives_null_percentages(spark):
    df = spark.createDataFrame([], "a bigint, b string")
    nulls = profiling.null_profile(df, "t").collect()
    assert all(r.null_percentage is None and r.non_null_percentage is None for r in nulls)
    dups = profiling.duplicate_profile(df, "t")
    assert tuple(dups.first()) == ("t", 0, 0, None)
    score = profiling.quality_scores(profiling.null_profile(df, "t"), dups).first()
    assert score.quality_score is None
    assert profiling.quality_issues(profiling.null_profile(df, "t"), dups).count() == 0
    assert profiling.numeric_profile(df, "t").first().median is None


def test_outlier_fences(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]], "v double")
    row = profiling.outlier_profile(df, "t").first()
    assert (row.q1, row.q3, row.lower_fence, row.upper_fence, row.outliers) == (2.0, 4.0, -1.0, 7.0, 1)


def test_approximate_profiles_stay_within_bounds(spark):
    df = spark.range(20000).select((F.col("id") % 5000).alias("a"), (F.col("id") * 1.0).alias("b"))
    approx = {r.column_name: r.approx_distinct for r in profiling.distinct_profile(df, "t", approx=True).collect()}
    assert abs(approx["a"] - 5000) <= 500 and abs(approx["b"] - 20000) <= 2000
    q = profiling.approx_numeric_profile(df, "t").where("column_name = 'b'").first()
    n = 20000
    for p, v in [(0.25, q.approx_p25), (0.5, q.approx_median), (0.75, q.approx_p75)]:
        rank = v + 1
        assert abs(rank - -(-p * n // 1)) <= 0.01 * n + 1


def test_profile_skips_unreadable_tables_and_fails_only_when_none_read(spark, sf0001, tmp_path):
    from mercato.plans.quality import profile_sources

    out = str(tmp_path / "profile")
    summary = profile_sources(spark, sf0001, out, tables=["sellers", "no_such_table"]).collect()
    assert [r.table_name for r in summary] == ["sellers"]
    skipped = spark.read.json(f"{out}/skipped").collect()
    assert [r.table_name for r in skipped] == ["no_such_table"]
    dataset = spark.read.json(f"{out}/dataset").first()
    assert dataset.total_tables == 1 and dataset.generated_at
    with pytest.raises(RuntimeError):
        profile_sources(spark, sf0001, str(tmp_path / "none"), tables=["no_such_table"])
