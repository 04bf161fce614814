"""Reading the raw CRM and ERP extracts.

Extracts arrive either as comma-separated files with one header row (the
format the source systems export) or as Parquet files already typed like
bronze. Either way each one is read with its declared schema, never an
inferred one, so a malformed file fails the load instead of silently
changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlayer.schemas import EXTRACTS, bronze_schema


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one comma-separated extract with the declared bronze schema.

    Columns bind by position and the header row is skipped, not matched.
    Quotes carry no meaning and padding is kept, exactly as a bulk load
    would store it. An empty field is NULL, and a timestamp may
    leave out its time. A row that does not fit the
    schema fails the read (``FAILFAST``) rather than turning into NULLs.
    """
    return (spark.read
            .schema(bronze_schema(table))
            .option("header", True)
            .option("enforceSchema", True)
            .option("sep", ",")
            .option("quote", "")
            .option("escape", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss]")
            .csv(path))


def read_typed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one Parquet extract with the declared schema.

    Columns bind by name; extra columns in the file are ignored and a
    narrower integer type is widened. A column of an incompatible type
    fails the read.
    """
    return spark.read.schema(bronze_schema(table)).parquet(path)


def extract_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Location of one extract below a landing folder."""
    return f"{root.rstrip('/')}/{table}.{fmt}"


def read_source(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract of a landing folder in the given format."""
    path = extract_path(root, table, fmt)
    if fmt == "csv":
        return read_extract(spark, path, table)
    if fmt == "parquet":
        return read_typed(spark, path, table)
    raise ValueError(f"unsupported extract format: {fmt}")


def read_sources(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six extracts of a landing folder, keyed by bronze table name."""
    return {table: read_source(spark, root, table, fmt) for table in EXTRACTS}
