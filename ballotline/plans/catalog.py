"""The election's tables in the session's catalog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas, session
from ballotline.plans.common import table
from ballotline.streaming.register import CATALOG_TABLES
from ballotline.streaming import register

# Where the rows of each catalog table are stored before the tables exist.
STORED = {"candidates": "candidates", "voters": "registered_voters", "votes": "ledger_votes"}


def described(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a catalog table: its position, type, default and number of non-NULL values."""
    rows = spark.table(name)
    columns = [F.struct(F.lit(name.rpartition(".")[2]).alias("table_name"), F.lit(position).alias("position"),
                        F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
                        F.lit(field.metadata.get("CURRENT_DEFAULT")).cast("string").alias("default_value"),
                        F.count(field.name).alias("filled"))
               for position, field in enumerate(rows.schema.fields, 1)]
    return rows.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the candidates, voters and votes tables, load the stored rows with SQL, and describe the tables."""
    session.configure(spark)
    root = session.fresh_work_dir(spark, "create_tables")
    database = session.database_of(root)
    register.create_tables(spark, root, database)
    for name, stored in STORED.items():
        columns = ", ".join(CATALOG_TABLES[name][1].fieldNames())
        spark.sql(f"INSERT INTO {database}.{name} ({columns}) SELECT {columns} FROM {{rows}}",
                  rows=table(spark, tables_dir, stored))
    register.create_tables(spark, root, database)
    return reduce(DataFrame.unionByName, [described(spark, f"{database}.{name}") for name in STORED])


def _described_sql(name: str, stored: str) -> str:
    types = {"voting_time": "timestamp"} | dict.fromkeys(schemas.INTEGER_FIELDS, "int")
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, {position} AS position, '{column}' AS column_name, "
        f"'{types.get(column, 'string')}' AS data_type, {repr('0') if column == 'vote' else 'NULL'} AS default_value, "
        f"COUNT({column}) AS filled FROM {stored}"
        for position, column in enumerate(CATALOG_TABLES[name][1].fieldNames(), 1))


CREATE_TABLES_SQL = " UNION ALL ".join(_described_sql(name, stored) for name, stored in STORED.items())
