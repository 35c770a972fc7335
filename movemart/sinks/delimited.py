r"""Lossless CSV extracts.

Strings are backslash-escaped, as in a warehouse unload, and then quoted as usual. Each record is
therefore one line, which keeps large files splittable. Literal backslashes are doubled, so the
null marker ``\N`` cannot be confused with a string value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, replace, split, transform, when
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Escape sequences for characters that a line-based reader would not preserve.
ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
BACKSLASH = "\\"


def write_extract(df: DataFrame, folder: str) -> None:
    """Write the DataFrame to a new folder as CSV files with headers."""
    escaped_df = df.withColumns(
        {name: _escape(col(name)) for name in _text_columns(df.schema)}
    )
    escaped_df.write.options(**CSV_OPTIONS).csv(folder)


def read_extract(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV extract. A header mismatch or malformed record fails the job that reads it."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, mode="FAILFAST", enforceSchema="false"
    )
    return reader.csv(folder).withColumns(
        {name: _unescape(col(name)) for name in _text_columns(schema)}
    )


def _text_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def _escape(text: Column) -> Column:
    for character, escape_sequence in {BACKSLASH: BACKSLASH * 2, **ESCAPES}.items():
        text = replace(text, lit(character), lit(escape_sequence))
    return text


def _unescape(text: Column) -> Column:
    """Unescape text, splitting on doubled backslashes first so any remaining one starts an escape."""

    def unescape_segment(segment: Column) -> Column:
        for character, escape_sequence in ESCAPES.items():
            segment = replace(segment, lit(escape_sequence), lit(character))
        return segment

    unescaped = array_join(transform(split(text, r"\\\\"), unescape_segment), BACKSLASH)
    return when(text.contains(BACKSLASH), unescaped).otherwise(text)
