"""Writers for reports and typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_report(df: DataFrame, path: str, order_by: Sequence[Column | str] = (),
                 single_file: bool = True) -> None:
    """Write a CSV report with a header line, replacing any earlier report at ``path``.

    With ``single_file`` the rows are shuffled to one writer task and sorted
    there, so the folder holds one part file in report order; the upstream
    plan stays fully parallel.  Without it each task writes its own sorted
    part, for reports too large for one writer.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                replace_partitions: bool = True) -> None:
    """Write a Parquet table.

    With ``partition_by`` and ``replace_partitions`` only the partitions
    present in ``df`` are replaced (dynamic partition overwrite), so rerunning
    one day or month replaces exactly that partition and keeps the others.
    """
    w = df.write.format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
        if replace_partitions:
            w = w.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            w = w.mode("overwrite")
    else:
        w = w.mode("overwrite")
    w.save(path)


def partition_folder(path: str, column: str, value: str | None) -> str:
    """The folder of one partition of a table, named as Spark names it."""
    if not value:
        return f"{path}/{column}=__HIVE_DEFAULT_PARTITION__"
    special = "\"#%'*/:=?\\{[]^\x7f"
    return f"{path}/{column}=" + "".join(f"%{ord(c):02X}" if c in special or c < " " else c for c in value)
