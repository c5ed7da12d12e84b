"""Values that refer to another table without a match there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custalyst.sources import read_table

# Table and column that refer, table and column that must hold the value.
REFERENCES = (
    ("profile_lines", "branch", "branches", "branch_code"),
    ("profiles", "branch", "branches", "branch_code"),
    ("site_visits", "branch", "branches", "branch_code"),
    ("site_visits", "customer_id", "profiles", "customer_id"),
    ("campaign_contacts", "customer_id", "profiles", "customer_id"),
)


def unmatched_counts(rows: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """One row: ``total_rows, null_rows, missing_rows, missing_values`` of ``rows[column]`` against ``known``.

    Every value is counted before it is looked up, so a value that fills a
    third of the table is one row of the join.  Text must match exactly, and
    a null is never missing.  Empty tables give zeros.
    """
    values = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    matches = known.select(F.col(known_column).alias("value")).distinct().withColumn("known", F.lit(True))
    missing = F.col("value").isNotNull() & F.col("known").isNull()

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return values.join(matches, "value", "left").agg(
        rows_where(F.lit(True)).alias("total_rows"),
        rows_where(F.col("value").isNull()).alias("null_rows"),
        rows_where(missing).alias("missing_rows"),
        F.count_if(missing).alias("missing_values"))


def missing_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch codes and customer ids without a match, counted per column, so that joins don't lose rows unnoticed."""
    def audit(table: str, column: str, known_table: str, known_column: str) -> DataFrame:
        counts = unmatched_counts(
            read_table(spark, data_dir, table), column, read_table(spark, data_dir, known_table), known_column)
        return counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, [audit(*reference) for reference in REFERENCES])


MISSING_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
       count({column}) FILTER ({column} NOT IN (SELECT {known_column} FROM {known})) AS missing_rows,
       count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {known_column} FROM {known})) AS missing_values
FROM {table}""" for table, column, known, known_column in REFERENCES)
