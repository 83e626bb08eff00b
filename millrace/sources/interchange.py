"""Interchange files: UTF-8 CSV with a header, one file set per label or edge type.

Extracts are handed to the graph load as CSV, read back by header name with
every value as text. The options below make that hop lossless apart from one
documented effect: an empty string and NULL are both written as an empty
field, so ``''`` comes back as NULL.

Row order matters to some loads ("last row wins"), and Spark does not keep
file order, so :func:`read_interchange` adds an explicit ``_ord`` column
captured at the scan: file path, block start and a per-partition increasing
id. It orders rows exactly as they appear in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def as_interchange_text(df: DataFrame) -> DataFrame:
    """The rows as the interchange hop would deliver them: all text, '' as NULL.

    Lets a load consume an extract in memory with the same semantics as
    writing it to CSV and reading it back.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        type_name = field.dataType.typeName()
        if type_name in ("timestamp", "timestamp_ntz"):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif type_name == "date":
            text = F.date_format(c, "yyyy-MM-dd")
        else:
            text = c.cast("string")
        cols.append(F.nullif(text, F.lit("")).alias(field.name))
    return df.select(*cols)


def write_interchange(df: DataFrame, path: str) -> int:
    """Write ``df`` as header CSV at ``path`` and return the number of rows written.

    The count comes from an :class:`Observation` on the write itself, so the
    data is scanned once. An empty result still gets a file with its header.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)
    rows = int(obs.get["rows"])
    if rows == 0:
        _ensure_header(df, path)
    return rows


def _ensure_header(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    if not spark.read.options(**READ_OPTIONS).csv(path).columns:
        empty = spark.createDataFrame([tuple("" for _ in df.columns)], df.columns).limit(0)
        empty.coalesce(1).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_interchange(spark: SparkSession, path: str, with_order: bool = True) -> DataFrame:
    """Read header CSV by column name, every value as text, plus ``_ord``."""
    df = spark.read.options(**READ_OPTIONS).csv(path)
    if with_order:
        df = df.withColumn(
            "_ord",
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ),
        )
    return df
