"""Data-quality and profiling jobs over raw tables.

These replace print-for-a-person checks with tables: row counts, time spans,
distinct intervals and days, duplicate measurements and a repeatable preview.
Each is a single aggregate (or a top-k), so it scans the input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TIME_LIKE_WORDS = ("time", "date", "hour", "begin", "end", "start", "day")


def time_like_columns(columns: list[str]) -> list[str]:
    """Names whose lower-cased form contains a time word, in stored order."""
    return [c for c in columns if any(w in c.lower() for w in TIME_LIKE_WORDS)]


def time_bounds(df: DataFrame, begin: str = "begin", end: str = "end") -> DataFrame:
    """Earliest non-null begin and latest non-null end, each skipping nulls on its own."""
    return df.agg(F.min(begin).alias("min_begin"), F.max(end).alias("max_end"))


def time_coverage(df: DataFrame, begin: str = "begin", end: str = "end") -> DataFrame:
    """Rows, distinct (begin, end) pairs (a null is a value) and distinct days of begin."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(F.col(begin), F.col(end))).alias("distinct_intervals"),
        F.count_distinct(F.to_date(begin)).alias("distinct_days"),
    )


def _interval_order(begin: str, end: str) -> list:
    return [F.col(begin).asc_nulls_last(), F.col(end).asc_nulls_last()]


def first_intervals(df: DataFrame, n: int = 10, begin: str = "begin", end: str = "end") -> DataFrame:
    """The first ``n`` distinct (begin, end) pairs by begin then end, nulls last, ranked from 1."""
    order = _interval_order(begin, end)
    top = df.select(begin, end).distinct().orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      begin, end)


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a full ascending order (nulls first), ranked from 1.

    The order makes the preview repeatable; it is planned as a top-k, not a sort.
    """
    cols = order_by or df.columns
    order = [F.col(c).asc_nulls_first() for c in cols]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *df.columns)


def inspect_times(df: DataFrame, n: int = 10, begin: str = "begin", end: str = "end") -> DataFrame:
    """One row: rows, time-like columns, time bounds, distinct days and the first intervals."""
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(begin).alias("min_begin"),
        F.max(end).alias("max_end"),
        F.count_distinct(F.to_date(begin)).alias("distinct_days"),
    )
    firsts = first_intervals(df, n, begin, end).agg(
        F.sort_array(F.collect_list(F.struct("rank", begin, end))).alias("_f"))
    firsts = firsts.select(F.transform("_f", lambda s: F.struct(
        s[begin].alias("begin"), s[end].alias("end"))))
    time_like = F.array(*[F.lit(c) for c in time_like_columns(df.columns)]).cast("array<string>")
    # The first intervals are a scalar subquery: one small array beside the stats.
    return stats.select("rows", time_like.alias("time_like"), "min_begin", "max_end",
                        "distinct_days", firsts.scalar().alias("first_intervals"))


def duplicate_report(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows, distinct rows (null = null, NaN = NaN), repeated rows and keys on several rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*key).agg(F.sum("_n").alias("_rows"),
                                        F.count(F.lit(1)).alias("_distinct"))
    out = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(F.col("_rows") > 1, F.lit(1))).alias("repeated_keys"),
    )
    return out.select("rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                      "repeated_keys")


def profile_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per named Parquet table: rows, columns, time-like columns, or the read error.

    A table that can't be read to its end (missing path, unreadable footer,
    a corrupt part file) becomes a row with an error message and the others go
    on, so each table is counted by a job of its own.
    """
    schema = ("table STRING, rows BIGINT, columns ARRAY<STRING>, time_like ARRAY<STRING>, "
              "error STRING")
    report = []
    for name, path in paths.items():
        try:
            df = spark.read.parquet(path)
            report.append((name, df.count(), df.columns, time_like_columns(df.columns), None))
        except Exception as exc:
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            report.append((name, None, None, None, message))
    return spark.createDataFrame(report, schema)


def preview_tables(spark: SparkSession, paths: dict[str, str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of each named table, under a full ascending order, as JSON text.

    Each table's preview is a top-k, so no table is sorted in full; tables
    that fail to read are skipped (``profile_tables`` reports why).
    """
    parts: list[DataFrame] = []
    for name, path in paths.items():
        try:
            df = spark.read.parquet(path)
            _ = df.schema
        except Exception:
            continue
        ranked = preview_rows(df, n)
        parts.append(ranked.select(
            F.lit(name).alias("table"), "rank",
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                      {"ignoreNullFields": "false"}).alias("row")))
    result = spark.createDataFrame([], "table STRING, rank INT, row STRING")
    for part in parts:
        result = result.unionByName(part)
    return result
