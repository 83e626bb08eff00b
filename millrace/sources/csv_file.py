"""A table as one CSV file, for loaders that open a file by its name.

Many tasks write the lines, in order if one is asked for. The pieces then become one file: stores that can join files
do so without moving their bytes, for others the pieces are written compressed and unpacked one after another into the
file, through a small buffer.

The file follows RFC 4180. Every value stands in quotes, with quotes inside doubled, so delimiters, line breaks and
white space come back as they were. NULL is a field without quotes, an empty text is ``""``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parse import utc_text

JOINS_FILES = "fs.capability.paths.concat"
COPY_BUFFER = 1 << 20
PIECE_COMPRESSION = "lz4"


def csv_field(value: Column, type_name: str) -> Column:
    """A value as one field: dates and instants in ISO form, instants in UTC."""
    text = utc_text(value) if type_name == "timestamp" else value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(quoted, F.lit(""))


def write_csv_file(rows: DataFrame, path: str, work_dir: str, order: str | None = None) -> int:
    """Write ``rows`` as the CSV file ``path`` and return how many there were.

    With ``order`` the file is sorted by that column, which itself is not written. ``work_dir`` is a new folder on the
    same file system for the pieces.
    """
    counted = Observation()
    fields = [csv_field(F.col(f.name), f.dataType.typeName()) for f in rows.schema if f.name != order]
    ordered = rows if order is None else rows.orderBy(order)
    lines = ordered.select(F.concat_ws(",", *fields).alias("value")).observe(counted, F.count(F.lit(1)).alias("rows"))
    joins = _joins_files(rows.sparkSession, work_dir)
    lines.write.mode("errorifexists").text(work_dir, compression="none" if joins else PIECE_COMPRESSION, lineSep="\n")
    header = ",".join(name for name in rows.columns if name != order)
    _join_pieces(rows.sparkSession, f"{header}\n", work_dir, path, joins)
    return int(counted.get["rows"])


def _joins_files(spark: SparkSession, folder: str) -> bool:
    """Whether the store of ``folder`` can join files without moving their bytes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).hasPathCapability(path, JOINS_FILES)


def _join_pieces(spark: SparkSession, header: str, pieces_dir: str, path: str, joins: bool) -> None:
    jvm = spark.sparkContext._jvm
    hadoop, conf = jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    folder, target = hadoop.fs.Path(pieces_dir), hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    found = [s.getPath() for s in fs.listStatus(folder) if s.getLen() and s.getPath().getName().startswith("part-")]
    pieces = sorted(found, key=lambda p: int(p.getName().split("-")[1]))
    codecs = hadoop.io.compress.CompressionCodecFactory(conf)
    first = hadoop.fs.Path(folder, "header") if joins else target
    out = fs.create(first, False)
    try:
        out.write(header.encode())
        for piece in [] if joins else pieces:
            source = codecs.getCodec(piece).createInputStream(fs.open(piece))
            try:
                hadoop.io.IOUtils.copyBytes(source, out, COPY_BUFFER, False)
            finally:
                source.close()
    finally:
        out.close()
    if joins:
        if pieces:
            rest = spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(pieces))
            for i, piece in enumerate(pieces):
                rest[i] = piece
            fs.concat(first, rest)
        fs.mkdirs(target.getParent())
        if not fs.rename(first, target):
            raise FileExistsError(path)
