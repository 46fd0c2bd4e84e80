"""Read and write load files: ``|``-delimited UTF-8 text with every field quoted in ``^``.

A ``^`` inside a value is escaped by doubling, null is an empty field, and values may span lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from casewright.functions.times import format_time

QUOTE = "^"
SEPARATOR = "|"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
UNPARSED = "unparsed_record"

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "quote": QUOTE,
    "escape": QUOTE,
    "lineSep": "\n",
    "encoding": "UTF-8",
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_fields(records: DataFrame, time_format: str = TIME_FORMAT) -> list[Column]:
    """Format every column as a load file string, converting nulls to empty strings."""

    def format_field(name: str, dtype: str) -> Column:
        value = (
            format_time(name, time_format) if dtype == "timestamp_ntz" else F.col(name)
        )
        return F.coalesce(value.cast("string"), F.lit("")).alias(name)

    return [format_field(name, dtype) for name, dtype in records.dtypes]


def format_load_file_line(fields: Iterable[Column]) -> Column:
    """Quote, escape and join non-null string fields into one load file record."""
    quote = F.lit(QUOTE)
    quoted_fields = [
        F.concat(quote, F.replace(field, quote, F.lit(QUOTE * 2)), quote)
        for field in fields
    ]
    return F.concat_ws(SEPARATOR, *quoted_fields)


def write_load_file(records: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Write one volume (part file) per partition, each with a header. File names sort in row order.

    ``folders`` lists the partition columns, which set the output directory and are not in the files.
    """
    formatted = records.select(*folders, *format_fields(records.drop(*folders)))
    formatted.write.partitionBy(*folders).options(
        **_CSV_OPTIONS, quoteAll=True, emptyValue=""
    ).csv(path)


def read_load_file(
    spark: SparkSession, path: str, columns: Sequence[str], header: bool = True
) -> DataFrame:
    """Read a load file, or a directory of volumes, as string columns. Empty fields become null.

    With ``header``, the read fails unless each volume's header matches ``columns`` in order. A
    record with the wrong number of fields is preserved in the ``UNPARSED`` column. Records may span
    lines, so volumes are not splittable: they are read in parallel, but each by a single task.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in [*columns, UNPARSED]]
    )
    records = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=UNPARSED,
    ).csv(path, schema=schema, header=header)
    return records.select(
        [F.nullif(name, F.lit("")).alias(name) for name in records.columns]
    )
