"""Catalog tables over delimited text, and named views.

Tables live at an explicit location, so dropping one never deletes data
that another job reads, and loading replaces all earlier rows.  No Hive
metastore is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _quoted(name: str) -> str:
    """``table`` or ``database.table`` as SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")


def create_text_table(
    spark: SparkSession, name: str, columns: str, location: str, sep: str = ","
) -> None:
    """Drop ``name`` if it exists and create it over delimited text at ``location``.

    ``columns`` is a DDL column list such as ``"id BIGINT, follower_id BIGINT"``.
    """
    drop_table(spark, name)
    spark.sql(
        f"CREATE TABLE {_quoted(name)} ({columns}) USING csv "
        f"OPTIONS (sep {_literal(sep)}, header 'false') LOCATION {_literal(location)}"
    )


def load_overwrite(df: DataFrame, name: str) -> DataFrame:
    """Replace every row of table ``name`` with the rows of ``df``."""
    spark = df.sparkSession
    target = spark.table(_quoted(name))
    df.select(*target.columns).write.insertInto(_quoted(name), overwrite=True)
    return spark.table(_quoted(name))


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Define (or redefine) the session view ``name`` as SQL ``query``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_quoted(name)} AS {query}")


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop the view ``name``; no error when it does not exist."""
    spark.sql(f"DROP VIEW IF EXISTS {_quoted(name)}")
