"""Readers. All are lazy: they return a ``DataFrame`` whose scan Catalyst can
prune (columns) and filter (pushed predicates) before any byte is read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ductile.operators.sets import union_by_position


def scan_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Parquet with the schema stored in the file footers."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``{folder}/{name}.parquet``."""
    return scan_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")


def _month_index(month: str) -> int:
    year, mon = month.split("-")
    y, m = int(year), int(mon)
    if not 1 <= m <= 12:
        raise ValueError(f"not a month: {month!r}")
    return y * 12 + (m - 1)


def month_paths(folder: str, start: str, end: str, template: str = "{month}.parquet") -> list[tuple[str, str]]:
    """``(month, path)`` for every month of an inclusive ``yyyy-MM`` range.

    ``template`` names a month's file or folder inside ``folder``, e.g.
    ``"trips_{month}.parquet"``. The range may cross a year; a start after
    the end is an error, not an empty range.
    """
    lo, hi = _month_index(start), _month_index(end)
    if lo > hi:
        raise ValueError(f"month range runs backwards: {start} > {end}")
    months = [f"{i // 12:04d}-{i % 12 + 1:02d}" for i in range(lo, hi + 1)]
    return [(m, f"{folder.rstrip('/')}/{template.format(month=m)}") for m in months]


def scan_month_range(
    spark: SparkSession, folder: str, start: str, end: str, template: str = "{month}.parquet"
) -> DataFrame:
    """Read the monthly Parquet files of an inclusive month range as one table.

    Each month is read on its own and tagged with ``file_month``; the parts
    are combined by column position, as monthly files of one feed share a
    layout. A missing month fails the read (``PATH_NOT_FOUND``), so a gap is
    never silently an empty month.
    """
    parts = [
        spark.read.parquet(path).withColumn("file_month", F.lit(month))
        for month, path in month_paths(folder, start, end, template)
    ]
    return union_by_position(parts)


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header row; quoted fields may hold commas, quotes and line breaks.

    Give ``schema`` in production: type inference reads the data twice.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv_positional(
    spark: SparkSession,
    path: str,
    names: Mapping[int, str],
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Headerless CSV: keep only the fields at the given positions, named.

    The first line is data, not a header. ``names`` maps 0-based field
    positions to column names; the other fields are dropped right after
    the scan, so column pruning keeps them out of later stages. Quoted fields
    may hold commas, quotes and line breaks.
    """
    df = spark.read.option("header", False).option("encoding", encoding).option("escape", '"').option("multiLine", True).csv(path)
    cols = df.columns
    return df.select([F.col(cols[i]).alias(n) for i, n in sorted(names.items())])


def scan_csv_multiline(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """UTF-8 CSV whose quoted fields may span lines; a leading BOM is dropped.

    An unquoted empty field reads as null and a quoted one (``""``) as the
    empty string, so files written by ``sink_csv`` read back unchanged.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", "\u0000")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", False)
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df


def scan_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path``, or give an empty table with ``schema`` when it does not exist.

    Only a missing path is forgiven; any other error is raised.
    """
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc.getCondition() or exc):
            raise
        return spark.createDataFrame([], schema)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``."""
    return spark.read.text(path)


def scan_csv_directory(
    spark: SparkSession, folder: str, schema: StructType | str, header: bool = True, file_col: str | None = None
) -> DataFrame:
    """Every CSV file of a folder (gzip or plain) as one table.

    Adds ``category``, the file name without its extensions, so the source
    file of each line is kept. A file that Spark wrote is a folder of parts;
    its parts count as one file under the folder's name. Lines that do not
    fit the schema come back with nulls, as the CSV reader pads short rows;
    empty fields are null too. ``file_col`` names a column for the file's path.
    """
    df = (
        spark.read.option("header", header)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .schema(schema)
        .csv(folder)
    )
    name = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/.]+)[^/]*(/part-[^/]*)?$", 1)
    if file_col:
        df = df.withColumn(file_col, F.col("_metadata.file_path"))
    # Paths are URL-encoded, and a plus sign in them stands for itself.
    return df.withColumn("category", F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))


def scan_json_map(spark: SparkSession, path: str, key_name: str = "group", member_name: str = "member") -> DataFrame:
    """A JSON object ``{group: [member, ...]}`` as long rows.

    Returns ``(group, group_pos, member, pos)``: key order and list order are
    both kept as positions, so a dimension built from the file stays ordered.
    """
    raw = spark.read.text(path, wholetext=True)
    parsed = raw.select(F.from_json("value", "map<string, array<string>>").alias("m"))
    groups = parsed.select(F.posexplode("m").alias("group_pos", key_name, "members"))
    return groups.select(
        key_name, "group_pos", F.posexplode("members").alias("pos", member_name)
    ).select(key_name, "group_pos", member_name, "pos")


def sql_over_tables(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``query`` over the given tables, registered as temporary views.

    Errors are raised to the caller, never swallowed.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
