"""Employee and department analyses (tables ``employees``, ``departments``).

Names and addresses are kept exactly as stored.  Departments do not grow,
but their size is still checked before the broadcast join relies on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.columns import join_names
from graphloom.operators import relational
from graphloom.session import input_key, job_dir
from graphloom.sources import sinks, tables

EMPLOYEE_DEPARTMENT_SQL = """
SELECT e.name, e.dno, e.address, d.name AS department_name
FROM employees e JOIN departments d ON e.dno = d.dno
"""

NAME_PAIRS_SQL = """
SELECT e.name AS employee_name, d.name AS department_name
FROM employees e JOIN departments d ON e.dno = d.dno
"""

NAME_ADDRESS_SQL = """
SELECT e.name AS employee_name, d.name AS department_name, e.address
FROM employees e JOIN departments d ON e.dno = d.dno
"""

LABELS_SQL = """
SELECT e.name AS employee_name, d.name AS department_name, e.name || ' ' || d.name AS label
FROM employees e JOIN departments d ON e.dno = d.dno
"""

LINES_SQL = """
SELECT coalesce(e.name, '') || ' ' || coalesce(d.name, '') AS line
FROM employees e JOIN departments d ON e.dno = d.dno
"""

TAGGED_SQL = """
SELECT 'employee' AS tag, dno, name, address FROM employees
UNION ALL SELECT 'department', dno, name, NULL FROM departments
"""

RECORDS_SQL = "SELECT dno, {'name': name, 'address': address} AS emp FROM employees"


def _pairs(spark: SparkSession, data_dir: str, strategy: str | None = None) -> DataFrame:
    emp = tables.employees(spark, data_dir)
    dep = tables.departments(spark, data_dir).select(
        F.col("name").alias("department_name"), "dno"
    )
    return relational.equi_join(emp, dep, "dno", strategy=strategy)


def employees_with_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner equi-join on department number, both sides' columns kept."""
    return _pairs(spark, data_dir).select("name", "dno", "address", "department_name")


def employee_department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee and department names, the small department side broadcast.

    The broadcast is requested only after counting that the department side
    is small; otherwise the join falls back to a sort-merge join.
    """
    return _pairs(spark, data_dir, strategy="broadcast").select(
        F.col("name").alias("employee_name"), "department_name"
    )


def employees_and_departments_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department number, all employee rows and all department names."""
    grouped = relational.cogroup(
        tables.employees(spark, data_dir),
        tables.departments(spark, data_dir),
        "dno",
        ["name", "address"],
        ["name"],
        left_name="employees",
        right_name="departments",
    )
    return grouped


def employees_and_departments_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tables as one dataset, each row tagged with its source."""
    tagged = relational.tagged_union(
        {
            "employee": tables.employees(spark, data_dir).select("dno", "name", "address"),
            "department": tables.departments(spark, data_dir).select("dno", "name"),
        }
    )
    return tagged.select("tag", "dno", "name", "address")


def employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's fields packed into a record keyed by department number."""
    return tables.employees(spark, data_dir).select(
        "dno", F.struct("name", "address").alias("emp")
    )


def employee_department_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match labelled with both names joined by one space."""
    pairs = employee_department_names(spark, data_dir)
    return pairs.select(
        "employee_name",
        "department_name",
        join_names("employee_name", "department_name").alias("label"),
    )


def employee_department_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One text line per match (``name department``), written and read back."""
    pairs = employee_department_names(spark, data_dir)
    line = F.concat(
        F.coalesce("employee_name", F.lit("")), F.lit(" "), F.coalesce("department_name", F.lit(""))
    )
    out = out_dir or job_dir(spark, "employee_department_lines", input_key(data_dir))
    sinks.write_lines(pairs, line, out)
    return sinks.read_lines(spark, out)


def employee_department_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole join job: typed reads, join, comma-separated text output.

    Values containing commas or quotes are quoted so the files read back to
    exactly the joined rows; a rerun replaces the output.
    """
    pairs = _pairs(spark, data_dir, strategy="broadcast").select(
        F.col("name").alias("employee_name"), "department_name", "address"
    )
    out = out_dir or job_dir(spark, "employee_department_job", input_key(data_dir))
    sinks.write_delimited(pairs, out, sep=",")
    return sinks.read_delimited_output(
        spark, out, "employee_name string, department_name string, address string", ","
    )
