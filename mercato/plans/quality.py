"""Jobs that check, profile and type the raw source tables.

Each job takes a session and the source folder.  Jobs that must keep results
(typed copies, the quarantine of rejected rows, the saved profile) write them
below the session's shared folder or to an explicit ``out`` folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import checks, profiling, staging, typed
from mercato.plans.context import run_concurrently, source_job_dir
from mercato.sources.schemas import ACCEPTED_VALUES, RELATIONSHIPS, SCHEMAS, SOURCE_TABLES, UNIQUE_COLUMNS, source_rules
from mercato.sources.csv import read_inferred
from mercato.sources.tables import read_table, read_tables

NUMERIC_TABLES = ("order_items", "order_payments", "order_reviews", "products", "geolocation")


def _tables(spark: SparkSession, source_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, names)


def repeated_key_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values that repeat in the columns declared unique."""
    return checks.repeated_key_values(_tables(spark, source_dir), UNIQUE_COLUMNS)


def unaccepted_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and payment-type values outside their accepted lists."""
    return checks.unaccepted_values(_tables(spark, source_dir), ACCEPTED_VALUES)


def orphan_foreign_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values without a parent row, per relationship."""
    return checks.orphan_foreign_keys(_tables(spark, source_dir), RELATIONSHIPS)


def source_tests_job(spark: SparkSession, source_dir: str, fail_fast: bool = False) -> DataFrame:
    """The 42 declared source rules with their failures and pass flags."""
    return checks.run_checks(_tables(spark, source_dir), source_rules(), fail_fast=fail_fast)


def source_tests_pass_rate(results: DataFrame) -> DataFrame:
    """Suite pass rate: passed rules over all declared rules."""
    return checks.pass_rate(results, total_rules=len(source_rules()))


def source_test_pass_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: rules passed, rules declared and the pass rate of the source test suite."""
    return source_tests_pass_rate(source_tests_job(spark, source_dir))


def column_null_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every source: type, non-NULL and NULL counts and percentages."""
    return profiling.over_tables(profiling.null_profile, _tables(spark, source_dir))


def column_distinct_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every source: exact number of distinct non-NULL values."""
    return profiling.over_tables(profiling.distinct_profile, _tables(spark, source_dir))


def approx_distinct_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every source: estimated number of distinct non-NULL values."""
    return profiling.approx_distinct_profile(_tables(spark, source_dir))


def numeric_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric source column: mean, exact median, min, max and sample standard deviation."""
    return profiling.numeric_profile(_tables(spark, source_dir, NUMERIC_TABLES))


def approx_numeric_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric source column: value count and approximate quartiles."""
    return profiling.over_tables(profiling.approx_numeric_profile, _tables(spark, source_dir, NUMERIC_TABLES))


def outlier_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric source column: quartiles, 1.5 IQR fences and outlier count."""
    return profiling.outlier_profile(_tables(spark, source_dir, NUMERIC_TABLES))


def string_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text source column: shortest and longest length and empty strings."""
    return profiling.over_tables(profiling.string_profile, _tables(spark, source_dir))


def duplicate_row_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: whole-row copies beyond the first, count and percentage."""
    return profiling.over_tables(profiling.duplicate_profile, _tables(spark, source_dir))


def _null_and_duplicates(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = _tables(spark, source_dir)
    return (
        profiling.over_tables(profiling.null_profile, tables),
        profiling.over_tables(profiling.duplicate_profile, tables),
    )


def quality_issues_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns above 10% NULLs and tables above 5% duplicate rows."""
    return profiling.quality_issues(*_null_and_duplicates(spark, source_dir))


def dataset_quality_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tables profiled and their mean quality score."""
    return profiling.dataset_score(profiling.quality_scores(*_null_and_duplicates(spark, source_dir)))


def _store_profiles(tables: dict[str, DataFrame], out: str) -> tuple[DataFrame, DataFrame]:
    """Write the column statistics and repeated rows of the tables under ``out`` and read them back."""
    spark, keys = next(iter(tables.values())).sparkSession, ["table_name", "column_name"]
    columns = profiling.over_tables(profiling.column_profile, tables)
    numeric = profiling.numeric_profile(tables)
    if numeric is not None:
        columns = columns.join(numeric, keys, "left")
    dups = profiling.over_tables(profiling.duplicate_profile, tables)
    run_concurrently(
        [
            lambda: columns.orderBy(*keys).coalesce(1).write.mode("overwrite").json(f"{out}/columns"),
            lambda: dups.orderBy("table_name").coalesce(1).write.mode("overwrite").json(f"{out}/duplicates"),
        ]
    )
    return spark.read.schema(columns.schema).json(f"{out}/columns"), spark.read.schema(dups.schema).json(f"{out}/duplicates")


def _damage(df: DataFrame) -> str | None:
    """What goes wrong when all of a table is read, None if nothing does."""
    try:
        df.write.format("noop").mode("overwrite").save()
        return None
    except Exception as err:
        return str(err)


def profile_sources(
    spark: SparkSession, source_dir: str, out: str, tables=SOURCE_TABLES, generated_at: dt.datetime | None = None
) -> DataFrame:
    """Profile the sources, score their quality and save the profile under ``out``.

    Unreadable tables are skipped and listed in ``out/skipped``, also those with a
    damaged file that shows only when their rows are read; the job fails only when no
    table could be read.  Saved, as JSON ordered by table name:
    ``columns`` (per-column statistics) and ``duplicates``, computed once from
    the sources; then ``tables`` (per-table summary), ``dataset`` (score and
    generation time) and ``issues``, derived from the stored profile.  Returns
    the per-table summary.
    """
    readable: dict[str, DataFrame] = {}
    skipped: list[tuple[str, str]] = []
    for name in tables:
        try:
            df = read_table(spark, source_dir, name)
            if not df.columns:
                raise ValueError("no columns")
            readable[name] = df
        except Exception as err:
            skipped.append((name, str(err)))
    if not readable:
        raise RuntimeError(f"no source table could be profiled under {source_dir}")
    stamp = generated_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    try:
        stored_columns, stored_dups = _store_profiles(readable, out)
    except Exception:
        damaged = {name: damage for name, df in readable.items() if (damage := _damage(df))}
        if not damaged or len(damaged) == len(readable):
            raise
        skipped += damaged.items()
        stored_columns, stored_dups = _store_profiles({n: df for n, df in readable.items() if n not in damaged}, out)
    nulls = stored_columns.select("table_name", "column_name", "null_percentage")
    return write_profile(
        spark,
        profiling.profile_summary(nulls, stored_dups),
        profiling.quality_issues(nulls, stored_dups),
        skipped,
        out,
        stamp,
    )


def write_profile(
    spark: SparkSession, summary: DataFrame, issues: DataFrame, skipped: list[tuple[str, str]], out: str, generated_at
) -> DataFrame:
    """Save the per-table summary (tables in name order), the dataset score with its generation time,
    the issues and the skipped tables under ``out`` as JSON; return the saved summary."""
    summary.orderBy("table_name").coalesce(1).write.mode("overwrite").json(f"{out}/tables")
    saved = spark.read.schema(summary.schema).json(f"{out}/tables")
    dataset = profiling.dataset_score(saved).withColumn("generated_at", F.lit(generated_at).cast("timestamp_ntz"))
    skipped_df = spark.createDataFrame(skipped, "table_name string, reason string")
    run_concurrently(
        [
            lambda: dataset.coalesce(1).write.mode("overwrite").json(f"{out}/dataset"),
            lambda: issues.orderBy("table_name", "column_name").coalesce(1).write.mode("overwrite").json(f"{out}/issues"),
            lambda: skipped_df.coalesce(1).write.mode("overwrite").json(f"{out}/skipped"),
        ]
    )
    return saved


def profile_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile and score all nine sources, saving the profile to the shared folder."""
    return profile_sources(spark, source_dir, source_job_dir(spark, "profile", source_dir))


def typed_sources(spark: SparkSession, source_dir: str, out: str, tables=SOURCE_TABLES) -> DataFrame:
    """Write typed copies of the sources under ``out/<table>`` and report parse failures per column."""
    reports = run_concurrently(
        [lambda n=n: typed.write_typed(read_table(spark, source_dir, n), n, f"{out}/{n}") for n in tables]
    )
    return spark.createDataFrame([row for rows in reports for row in rows], typed.REPORT_SCHEMA)


def typed_source_parse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed copies of all nine sources in the shared folder, with per-column parse failures."""
    return typed_sources(spark, source_dir, source_job_dir(spark, "typed", source_dir))


def staging_rejects(spark: SparkSession, source_dir: str, out: str) -> DataFrame:
    """Count the rows each staging filter drops, per model and reason, and quarantine them.

    Rejected rows are written with their ``reject_reason`` to
    ``out/<model>`` (replacing earlier contents); the counts are read back from
    the quarantine, and every listed reason appears, with 0 when nothing was
    dropped for it.
    """
    listed = []
    jobs = []
    for model, (table, rules) in staging.reject_reasons().items():
        listed += [(model, reason, i) for i, (reason, _) in enumerate(rules)]
        rejected = (
            read_table(spark, source_dir, table)
            .withColumn("reject_reason", staging.reject_reason(rules))
            .where(F.col("reject_reason").isNotNull())
        )
        jobs.append(lambda df=rejected, m=model: df.write.mode("overwrite").parquet(f"{out}/{m}"))
    run_concurrently(jobs)
    counts = [
        spark.read.parquet(f"{out}/{model}")
        .groupBy(F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).cast("long").alias("rejected_rows"))
        .withColumn("model_name", F.lit(model))
        for model in staging.reject_reasons()
    ]
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    reasons = spark.createDataFrame(listed, "model_name string, reason string, _order int")
    return (
        reasons.join(all_counts, ["model_name", "reason"], "left")
        .select("model_name", "reason", F.coalesce("rejected_rows", F.lit(0)).cast("long").alias("rejected_rows"))
    )


def staging_rejects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows dropped by each staging filter, quarantined in the shared folder."""
    return staging_rejects(spark, source_dir, source_job_dir(spark, "quarantine", source_dir))


def quarantine_contents(spark: SparkSession, out: str) -> DataFrame:
    """The quarantined rows of all models under ``out``, each with its reason and its source row as delivered.

    Columns that a row's source table lacks are NULL.
    """
    columns, rows = ["model_name", "reason"], None
    for model in staging.reject_reasons():
        part = spark.read.parquet(f"{out}/{model}").withColumnRenamed("reject_reason", "reason").withColumn("model_name", F.lit(model))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    for schema in SCHEMAS.values():
        columns += [f.name for f in schema.fields if f.name in rows.columns and f.name not in columns]
    return rows.select(*columns)


def quarantine_contents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the rows that staging rejects and return them for review."""
    out = source_job_dir(spark, "reviewed_quarantine", source_dir)
    staging_rejects(spark, source_dir, out)
    return quarantine_contents(spark, out)


def inferred_csv_profile(spark: SparkSession, folder: str, tables=SOURCE_TABLES) -> DataFrame:
    """Profile CSV extracts ``<folder>/<table>.csv`` read with inferred column types.

    One row per column of each readable extract: the inferred type and the
    NULL profile, status 'ok'.  An extract that cannot be read gives one row
    with status 'error' and the reason, and the other extracts still run.
    """
    frames = []
    errors = []
    for name in tables:
        try:
            df = read_inferred(spark, f"{folder.rstrip('/')}/{name}.csv")
            if not df.columns:
                raise ValueError("no columns")
            frames.append(
                profiling.null_profile(df, name)
                .withColumnRenamed("data_type", "inferred_type")
                .withColumn("status", F.lit("ok"))
                .withColumn("message", F.lit(None).cast("string"))
            )
        except Exception as err:
            errors.append((name, None, None, None, None, None, None, "error", str(err)))
    schema = (
        "table_name string, column_name string, inferred_type string, non_null bigint, null_count bigint, "
        "null_percentage double, non_null_percentage double, status string, message string"
    )
    out = spark.createDataFrame(errors, schema)
    for f in frames:
        out = out.unionByName(f)
    return out
