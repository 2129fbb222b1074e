"""Writers. None of them deletes a folder it was given: a path that exists
already is an error unless the caller asks for append, and replacing a table
goes through the catalog that owns it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV part files with a header; fields with newlines or quotes are quoted.

    White space at the ends of fields is written as it is.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def sink_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per row; null fields are written as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def sink_json_map(df: DataFrame, key: str, values: str, path: str, mode: str = "errorifexists") -> None:
    """Write a small dimension as one JSON object ``{key: values, ...}``.

    This gathers the whole dimension into one row, so use it only for
    dimension-sized data (one entry per group, such as regions).
    """
    one = df.agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(values))))).alias(
            "value"
        )
    )
    one.coalesce(1).write.mode(mode).text(path)


def sink_text(
    df: DataFrame, path: str, key: str, value: str, sep: str = "\t", mode: str = "errorifexists"
) -> None:
    """``key<sep>value`` lines, part files in key order.

    A range-partitioned global sort: part file ``i`` holds keys before those
    of part ``i + 1`` and is sorted inside, so reading the parts in name
    order gives all lines sorted by key.
    """
    lines = df.orderBy(F.col(key)).select(
        F.concat_ws(sep, F.col(key).cast("string"), F.col(value).cast("string")).alias("value")
    )
    lines.write.mode(mode).text(path)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to a declared schema, by name and in its order.

    Missing columns, or values that do not fit the declared type, are errors
    (ANSI casts raise). A null in a non-nullable column is an error too.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared schema: {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null in non-nullable column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(cols)


def table_append(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Append rows to a table folder, creating it on first use. Nothing is
    de-duplicated: rows written twice are stored twice."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def table_replace(
    df: DataFrame,
    table: str,
    schema: StructType,
    location: str | None = None,
) -> int:
    """Replace a catalog table's contents with ``df`` under a declared schema.

    The rows are cast to ``schema`` first, so the stored types are the
    declared ones. Returns the stored row count, read back from the table.
    """
    typed = enforce_schema(df, schema)
    writer = typed.write.mode("overwrite").format("parquet")
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(table)
    return df.sparkSession.table(table).count()
