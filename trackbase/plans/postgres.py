"""Loading the target tables into PostgreSQL from files: text in its COPY format, and the script that reads it.

A database that Spark can't reach, or that should change in one transaction however
many tasks wrote the rows, is loaded by ``psql`` from these files instead of over JDBC.
"""

from __future__ import annotations

from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.operators.dedupe import extract_targets
from trackbase.plans.normalize import ENTRY_VALUE_COLUMNS, quarantine_reason
from trackbase.plans.sinks import TARGET_COLUMNS, TARGET_ORDER, jdbc_ddl, write_together
from trackbase.sources.archive import _open

#: Characters that stand for themselves nowhere in COPY text; the backslash is replaced first.
ESCAPES = [("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")]
SCRIPT = "load.sql"


def copy_field(value: Column) -> Column:
    """A non-null value as COPY text."""
    return reduce(lambda text, pair: F.replace(text, *map(F.lit, pair)), ESCAPES, value.cast("string"))


def copy_lines(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``line`` of each row: its fields in that order, with tabs between."""
    return rows.select(F.concat_ws("\t", *(copy_field(F.col(c)) for c in columns)).alias("line"))


def unstorable_reason() -> Column:
    """Why PostgreSQL can't take a clean row: values that are null or hold a NUL character; null if it can."""
    nul = [F.when(F.contains(F.col(c).cast("string"), F.lit("\0")), f"nul_character_in_{c}") for c in ENTRY_VALUE_COLUMNS]
    return F.nullif(F.concat_ws(",", quarantine_reason(), *nul), F.lit(""))


def load_script(files: dict[str, list[str]]) -> str:
    """A ``psql`` script that replaces the four tables by the rows of ``files``, all or nothing.

    File names are relative to the folder that ``psql`` is started in.
    """
    create = jdbc_ddl("jdbc:postgresql:")
    lines = ["\\set ON_ERROR_STOP on", "BEGIN;",
             *(f"DROP TABLE IF EXISTS {name};" for name in ("edges", "tracks", "playlists", "artists"))]
    for name in TARGET_ORDER:
        columns = ", ".join(f'"{c}"' for c in TARGET_COLUMNS[name])
        lines += [f"{create[name]};", *(f"\\copy {name} ({columns}) FROM '{f}' WITH (FORMAT text, ENCODING 'UTF8')"
                                        for f in files.get(name, []))]
    return "\n".join([*lines, "COMMIT;", ""])


def export_targets(spark: SparkSession, clean: DataFrame, folder: str) -> DataFrame:
    """Write the target tables of clean rows as load files under ``folder``, with ``load.sql`` beside them.

    Rows that PostgreSQL can't store go to ``set_aside`` with their reason.  Start
    ``psql -f load.sql`` in the folder to load the rest.  Returns ``table_name, line``
    of all rows as written.
    """
    judged = clean.withColumn("reason", unstorable_reason())
    judged.where("reason is not null").write.parquet(f"{folder}/set_aside")
    tables = extract_targets(judged.where("reason is null").drop("reason"))

    def write(name: str, rows: DataFrame) -> str:
        copy_lines(rows, TARGET_COLUMNS[name]).write.option("compression", "none").text(f"{folder}/{name}")
        return f"{folder}/{name}"

    written = {name: spark.read.option("lineSep", "\n").text(path) for name, path in write_together(write, tables).items()}
    script = load_script({name: sorted(f"{name}/{PurePosixPath(f).name}" for f in lines.inputFiles())
                          for name, lines in written.items()})
    fs, path = _open(f"{folder}/{SCRIPT}")
    with fs.open_output_stream(path) as out:
        out.write(script.encode())
    return reduce(DataFrame.unionAll, (lines.select(F.lit(name).alias("table_name"), F.col("value").alias("line"))
                                       for name, lines in written.items()))
