"""Writers: headed pair CSV, quarantine and versioned tables.

Versioned tables give "update in place" with plain Parquet: a table is a
folder of numbered versions, each written completely by a Spark job (which
leaves ``_SUCCESS`` on commit) before readers see it.  Writing a new version
never touches the one readers are using, so publication is atomic and a
failed write leaves the previous version current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNSAFE_CSV = r'[,"\r\n]'


def checked_csv_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Fail at write time on a value that would need CSV quoting."""
    cols = list(cols or df.columns)
    return df.select(*[checked_value(df, c) for c in cols])


def checked_value(df: DataFrame, c: str):
    return (F.when(F.col(c).rlike(UNSAFE_CSV),
                   F.raise_error(F.concat(F.lit(f"value of {c} needs quoting: "), F.col(c))))
            .otherwise(F.col(c)).alias(c))


def write_pair_csv(df: DataFrame, path: str, mode: str = "overwrite",
                   partition_by: Sequence[str] = (), line_end: str = "\n") -> str:
    """Headed, unquoted CSV folder; values are written exactly (no trimming)."""
    value_cols = [c for c in df.columns if c not in partition_by]
    checked = df.select(*[checked_value(df, c) for c in value_cols], *partition_by)
    writer = (checked.write.mode(mode).option("header", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("emptyValue", "").option("quoteAll", False).option("lineSep", line_end))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_quarantine(quarantine: DataFrame, path: str) -> str:
    """Store malformed input lines as a Parquet table."""
    quarantine.write.mode("overwrite").parquet(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark job finished writing ``path`` (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def table_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    fs, jpath, jvm = _fs(spark, table)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and committed(spark, str(st.getPath())):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The current version of a versioned table (or the one ``before`` a version), or None."""
    versions = [v for v in table_versions(spark, table) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/v={versions[-1]:08d}")


def write_next_version(df: DataFrame, table: str, version: int | None = None) -> int:
    """Write ``df`` as the next (or the given) version and return its number."""
    spark = df.sparkSession
    if version is None:
        versions = table_versions(spark, table)
        version = (versions[-1] + 1) if versions else 1
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/v={version:08d}")
    return version
