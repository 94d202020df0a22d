"""Keyed measurements (table ``measurements``) and point arithmetic (``points``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators import relational
from graphloom.operators.medians import exact_medians
from graphloom.session import cut_lineage, input_key, job_dir
from graphloom.sources import sinks, staging, tables
from graphloom.sources.delimited import line_is_valid, parse_fields

GROUP_SUM_SQL = "SELECT measure_key, sum(value) AS total FROM measurements GROUP BY measure_key"

GROUP_AVG_SQL = "SELECT measure_key, avg(value) AS avg_value FROM measurements GROUP BY measure_key"

OUTLIERS_SQL = """
WITH r AS (SELECT measure_key, value FROM measurements WHERE isfinite(value)),
m AS (SELECT measure_key, median(value) AS median FROM r GROUP BY measure_key),
s AS (SELECT measure_key, median(abs(value - median)) AS spread FROM r JOIN m USING (measure_key) GROUP BY measure_key)
SELECT measure_key, value, median, spread FROM r JOIN m USING (measure_key) JOIN s USING (measure_key)
WHERE 0.6745::DOUBLE * abs(value - median) > 3.5::DOUBLE * spread
"""

POINT_ARITHMETIC_SQL = """
SELECT point_id, x + y AS s, x - y AS d, x * y AS p,
       CASE WHEN y = 0 THEN NULL ELSE x / y END AS q
FROM points
"""


def measurement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the non-NULL readings per key (NaN if any reading is NaN)."""
    return relational.group_sum(tables.measurements(spark, data_dir), "measure_key", "value")


def measurement_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-NULL readings per key."""
    return relational.group_avg(tables.measurements(spark, data_dir), "measure_key", "value")


def measurement_means_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average per key, written as ``key<TAB>mean`` text and read back.

    Doubles are written in Java's shortest round-tripping form, so reading
    back gives the same values bit for bit (NaN included).
    """
    out = out_dir or job_dir(spark, "average_per_key", input_key(data_dir))
    sinks.write_delimited(measurement_means(spark, data_dir), out, sep="\t")
    return sinks.read_delimited_output(spark, out, "measure_key int, avg_value double", "\t")


#: Makes the median deviation comparable with a standard deviation.
NORMAL_SCALE = 0.6745


def measurement_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Readings that lie far from the usual value of their key, repeats kept.

    ``median`` is a key's usual value and ``spread`` the median distance from
    it; unlike mean and standard deviation, the outliers themselves hardly move
    either.  With a spread of 0, every other value is an outlier.  Missing,
    infinite and NaN readings are left out.
    """
    finite = tables.measurements(spark, data_dir).where("value is not null and not isnan(value) and abs(value) < double('inf')")
    readings = finite.select(F.col("measure_key").alias("key"), "value")
    n = F.count(F.lit(1)).alias("n")
    counted = cut_lineage(readings.groupBy("key", "value").agg(n), "reading-counts")
    medians = cut_lineage(exact_medians(counted), "reading-medians")
    distance = F.abs(F.col("value") - F.col("median"))
    distances = counted.join(medians, "key").groupBy("key", distance.alias("value")).agg(F.sum("n").alias("n"))
    spreads = exact_medians(distances).withColumnRenamed("median", "spread")
    usual = cut_lineage(medians.join(spreads, "key"), "usual-readings")
    return (
        readings.join(usual, "key")
        .where(F.lit(NORMAL_SCALE) * distance > F.lit(float(threshold)) * F.col("spread"))
        .select(F.col("key").alias("measure_key"), "value", "median", "spread")
    )


MEASUREMENT_FIELDS = (("measure_key", "int"), ("value", "double"))


def measurement_load_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw measurement lines into a typed table and a quarantine table.

    Both are replaced on every run, and each line lands in exactly one of them.
    Returns the typed table as written.
    """
    base = out_dir or job_dir(spark, "measurement_lines_load", input_key(data_dir))
    lines = spark.read.parquet(tables.table_path(data_dir, "measurement_lines")).select("line_id", "line")
    ok = line_is_valid(MEASUREMENT_FIELDS)
    lines.where(~ok).write.mode("overwrite").parquet(f"{base}/quarantine")
    good = parse_fields(lines.where(ok), MEASUREMENT_FIELDS, on_bad="null", keep=["line_id"])
    return staging.stage(good, f"{base}/measurements")


def point_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per point row: sum, difference, product and quotient of its coordinates."""
    x, y = F.col("x"), F.col("y")
    return tables.points(spark, data_dir).select(
        "point_id",
        (x + y).alias("s"),
        (x - y).alias("d"),
        (x * y).alias("p"),
        F.when(y != 0, x / y).alias("q"),
    )
