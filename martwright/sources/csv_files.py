"""CSV I/O in the dialect of spreadsheets and databases: a header row, doubled quotes and no backslash escaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size to limit the work per read task.
_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV files, each with a header. Nulls and empty strings become empty fields."""
    writer = rows.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.csv(folder, mode="overwrite", emptyValue="", lineSep="\n", **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with an explicit schema, or infer one at the cost of a second pass.

    The read fails if a header does not match the schema or a value cannot be parsed as its type. If no field
    contains a line break, disable ``multi_line`` so that large files can be split across tasks.
    """
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        multiLine=multi_line,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
