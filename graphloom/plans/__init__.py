"""Named analyses over the landing tables.

Every function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame; jobs that write output put it
under the session's shared folder (``spark.checkpoint.dir``).  SQL constants
beside a function state the same result in plain SQL; the tests compare the
function with them.
"""
