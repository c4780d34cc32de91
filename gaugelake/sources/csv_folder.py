"""Read and write directories of CSV files, with headers, that round-trip losslessly.

Null is written as an empty field and an empty string as ``""``. Quotes are escaped by doubling, as
spreadsheets expect.
"""

from __future__ import annotations

import uuid
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugelake.functions.clock import MICROSECOND_FORMAT
from gaugelake.sources.storage import Location

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": MICROSECOND_FORMAT,
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable (each is read by a single task), so cap their size.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to ``path``, refusing to overwrite anything but a previous export."""
    for name in Location(df.sparkSession, path).names():
        if not fnmatchcase(name, "part-*.csv"):
            raise ValueError(
                f"{path} holds {name}, so it is no earlier export to replace"
            )
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).mode(
        "overwrite"
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by ``write_csv``, failing on malformed records."""
    # Spark reads any field equal to nullValue as null, even if quoted. Use a random sentinel that
    # matches no field so that only unquoted empty fields become null.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, schema=schema, mode="FAILFAST")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and read it back from the files to avoid recomputing it."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
