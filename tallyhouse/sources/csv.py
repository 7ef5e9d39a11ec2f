"""CSV files with a header row, written and read back without loss.

Spark's CSV writer trims leading and trailing blanks unless told not to, and
its default escape character is a backslash. Here values keep their blanks,
quotes are doubled as in RFC 4180, a null is an empty unquoted field and an
empty string is ``""``, so null and empty text survive a round trip apart.
Reading uses the declared schema (no inference) and allows quoted line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The reader compares every parsed field with its null marker. An unquoted empty
# field is parsed as the marker itself, while a quoted empty field stays "", so a
# marker that no text contains keeps null and empty text apart.
NULL_MARKER = "\u0000"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header row and no index column."""
    (df.write.mode(mode).options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").option("emptyValue", '""').option("nullValue", "")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV with the declared ``schema``."""
    return (spark.read.options(**_COMMON).schema(schema)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", NULL_MARKER).option("emptyValue", "")
            .csv(path))
