"""Headered CSV: reading raw inputs by column name, and lossless export of tables.

Reading never infers types: every column is read as text, selected by its
header name (the file's column order does not matter), mapped to null when it
is one of the missing-value tokens, and cast to the declared type. Text
that fails to parse as a declared timestamp or number fails the job rather
than turning into null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from ..config import CSV_NULL_TOKENS, CSV_TIMESTAMP_FORMAT

# Options shared by the writer and the reader so that text round-trips exactly.
_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def _strict_cast(text: Column, name: str, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return text
    parsed = text.try_cast(dtype)
    message = F.concat(F.lit(f"column {name}: cannot read '"), text, F.lit(f"' as {dtype.simpleString()}"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed).cast(dtype)


def has_fields_over_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field holds a line break: the line on which it starts has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).filter(quotes % 2 == 1).isEmpty()


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType,
                       null_tokens: Iterable[str] = CSV_NULL_TOKENS, multi_line: bool | None = None) -> DataFrame:
    """Read headered CSV at ``path`` into ``schema``, binding columns by header name.

    A missing file or a missing column raises at once; every token in
    ``null_tokens`` becomes null in every column. ``multi_line`` allows quoted
    fields that span lines; each file is then one task. By default the lines are
    looked through first, and files without such fields are split.
    """
    if multi_line is None:
        multi_line = has_fields_over_lines(spark, path)
    raw = (spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false")
           .option("multiLine", str(multi_line).lower()).option("mode", "FAILFAST").csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}; found {raw.columns}")
    tokens = list(null_tokens)
    columns = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        text = F.when(text.isin(tokens), F.lit(None).cast("string")).otherwise(text)
        columns.append(_strict_cast(text, field.name, field.dataType).alias(field.name))
    return raw.select(*columns)


# A file whose fields may span lines is read by one task, so files are kept small.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the headered CSV folder at ``path`` with ``df`` (null as an empty field), in files of ``ROWS_PER_FILE`` rows at most."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


# A quoted empty field ("") is read as this private-use character, then turned
# back into empty text, so that empty text and null (an empty field) stay apart.
_QUOTED_EMPTY = "\ue000"


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a folder written by ``write_csv`` with its declared schema; no token mapping."""
    raw = (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST")
           .option("emptyValue", _QUOTED_EMPTY).option("enforceSchema", "false").schema(schema).csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields])
