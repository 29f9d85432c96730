"""Writers: partitioned Parquet, catalog tables and JDBC databases.

Target tables are written through a small ``Target`` interface with two
implementations: Parquet folders that change together (``SparkTarget``) and
a relational database reached over JDBC that enforces the constraints itself
(``JdbcTarget``).  Rows are staged, checked, and then replace a target's content
or are appended to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.plans.commits import CommittedTables
from trackbase.session import work_dir

TARGET_ORDER = ["artists", "playlists", "tracks", "edges"]
TARGET_COLUMNS = {
    "artists": ["id", "name"],
    "tracks": ["id", "name", "artist_id"],
    "playlists": ["id", "name"],
    "edges": ["track_id", "playlist_id"],
}


def write_partitioned(df: DataFrame, path: str, by: str = "dataset",
                      overwrite: str = "dynamic") -> None:
    """Overwrite Parquet partitioned by ``by``.

    ``dynamic`` replaces only the partitions present in ``df``; ``static``
    replaces the whole folder, deleting every other partition.  Rows are dealt
    out by partition first, so that the number of files follows the size of each.
    """
    if overwrite not in ("dynamic", "static"):
        raise ValueError(f"overwrite must be 'dynamic' or 'static', not {overwrite!r}")
    (df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", overwrite)
     .partitionBy(by).parquet(path))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               num_partitions: int = 8, batch_size: int = 5000) -> None:
    """Append ``df`` to an existing database table.

    Never replaces the table (an overwrite through the writer drops and
    recreates it without its constraints).  Columns are matched by name.  At
    most ``num_partitions`` connections write at once, each in batches of
    ``batch_size`` rows.
    """
    writer = (df.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("numPartitions", str(num_partitions))
              .option("batchsize", str(batch_size))
              .option("isolationLevel", "READ_COMMITTED"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def write_together(write, tables: dict[str, DataFrame]) -> dict[str, str]:
    """``write`` every table at once, as concurrent Spark jobs; returns where each went."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(write, name, df) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


class SparkTarget:
    """Target tables as Parquet folders under one location, which change together."""

    def __init__(self, spark: SparkSession, location: str, key_columns: list[str] | None = None):
        self.spark = spark
        self.key_columns = key_columns or []
        self.tables = CommittedTables(spark, location)

    def schema(self, name: str) -> str:
        number = {("playlists", "id"), ("edges", "playlist_id")}
        return ", ".join(f"{c} {'int' if (name, c) in number else 'string'}"
                         for c in self.key_columns + TARGET_COLUMNS[name])

    def stage(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write tables next to the current ones without showing them yet; returns their folders."""
        def write(name: str, df: DataFrame) -> str:
            return self.tables.write(df.select(*self.key_columns, *TARGET_COLUMNS[name]))

        return write_together(write, tables)

    def staged(self, folders: dict[str, str]) -> dict[str, DataFrame]:
        return {name: self.tables.open(folder, schema=self.schema(name)) for name, folder in folders.items()}

    def replace(self, folders: dict[str, str]) -> None:
        """Make staged tables the target's content, all at once and without copying them."""
        self.tables.commit(folders, replace=True)

    def append(self, name: str, df: DataFrame) -> None:
        self.append_staged(self.stage({name: df}))

    def append_staged(self, folders: dict[str, str]) -> None:
        """Add staged rows to their tables, all at once."""
        self.tables.commit(folders)

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name, self.schema(name))


def derby_memory_url(name: str | None = None) -> str:
    """URL of an in-process Derby database held in memory.

    Every task of a local-mode session shares the driver JVM and so sees the
    same database.  On a cluster, pass the URL of a real server instead.
    """
    return f"jdbc:derby:memory:{name or 'trackbase_' + uuid.uuid4().hex[:10]};create=true"


def text_type(url: str) -> str:
    """Text has no length limit, except in Derby, which can only index text of a declared length."""
    return "VARCHAR(32672)" if url.startswith("jdbc:derby:") else "TEXT"


def jdbc_ddl(url: str) -> dict[str, str]:
    """Statements that create the target model in the database behind ``url``.

    Names are quoted in lower case so that Spark's inserts, matched by name,
    find the columns.
    """
    text = text_type(url)
    return {
        "artists": f'CREATE TABLE artists ("id" {text} NOT NULL PRIMARY KEY, "name" {text} NOT NULL)',
        "playlists": f'CREATE TABLE playlists ("id" INTEGER NOT NULL PRIMARY KEY, "name" {text} NOT NULL)',
        "tracks": f'CREATE TABLE tracks ("id" {text} NOT NULL PRIMARY KEY, "name" {text} NOT NULL, '
                  f'"artist_id" {text} NOT NULL REFERENCES artists ("id"))',
        "edges": f'CREATE TABLE edges ("track_id" {text} NOT NULL REFERENCES tracks ("id"), '
                 '"playlist_id" INTEGER NOT NULL REFERENCES playlists ("id"), '
                 'PRIMARY KEY ("track_id", "playlist_id"))',
    }


def key_columns(table: str) -> list[str]:
    return TARGET_COLUMNS[table] if table == "edges" else ["id"]


def insert(table: str, source: str, change: str | None = None) -> str:
    """SQL that adds the rows of ``source``, or those of one kind of change."""
    columns = ", ".join(f'"{c}"' for c in TARGET_COLUMNS[table])
    return f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {source}" + (f" WHERE \"change\" = '{change}'" if change else "")


def _changed(table: str, source: str, change: str) -> str:
    return f"FROM {source} s WHERE s.\"change\" = '{change}'" + "".join(
        f' AND s."{k}" = {table}."{k}"' for k in key_columns(table))


def updates(table: str, source: str) -> list[str]:
    """SQL that gives each changed row its new values."""
    values = [c for c in TARGET_COLUMNS[table] if c != "id"]
    match = _changed(table, source, "update")
    return [f"UPDATE {table} SET " + ", ".join(f'"{c}" = (SELECT s."{c}" {match})' for c in values) + f" WHERE EXISTS (SELECT 1 {match})"]


def delete(table: str, source: str) -> str:
    return f"DELETE FROM {table} WHERE EXISTS (SELECT 1 {_changed(table, source, 'delete')})"


class JdbcTarget:
    """Target tables in a relational database that enforces the constraints."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 num_partitions: int = 8, batch_size: int = 5000):
        self.spark = spark
        self.url = url
        self.properties = properties or {}
        self.num_partitions = num_partitions
        self.batch_size = batch_size

    def transaction(self, *statements: str) -> None:
        """Run statements on one connection of the driver; all of them take effect, or none."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap({**self.properties, "url": self.url, "dbtable": TARGET_ORDER[0]}))
        connection = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        finally:
            connection.close()

    def _table_exists(self, name: str) -> bool:
        try:
            self.read(name).limit(0).collect()
            return True
        except Exception as exc:
            if "does not exist" in str(exc):
                return False
            raise

    def create(self) -> None:
        """Create those of the four tables that the database lacks, parents first."""
        self.transaction(*(jdbc_ddl(self.url)[name] for name in TARGET_ORDER if not self._table_exists(name)))

    def reset(self) -> None:
        """Drop the four tables, children first, and create them parents first, in one transaction."""
        self.transaction(*(f"DROP TABLE {name}" for name in ["edges", "tracks", "playlists", "artists"] if self._table_exists(name)),
                         *(jdbc_ddl(self.url)[name] for name in TARGET_ORDER))

    def stage(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write tables to the checkpoint folder, so that checks and inserts read the same rows."""
        def write(name: str, df: DataFrame) -> str:
            path = work_dir(self.spark, f"staged-{name}")
            df.select(*TARGET_COLUMNS[name]).write.parquet(path)
            return path

        return write_together(write, tables)

    def staged(self, folders: dict[str, str]) -> dict[str, DataFrame]:
        return {name: self.spark.read.parquet(path) for name, path in folders.items()}

    @contextmanager
    def beside(self, tables: dict[str, DataFrame]) -> Iterator[dict[str, str]]:
        """Fill new tables without constraints from many tasks; gives their names and drops them afterwards."""
        text, token = text_type(self.url), uuid.uuid4().hex[:10]
        names = {name: f"{name}_{token}" for name in tables}
        kinds = {"int": "INTEGER", "string": text}
        made = []
        try:
            for name, rows in tables.items():
                columns = ", ".join(f'"{c}" {kinds[kind]}' for c, kind in rows.dtypes)
                self.transaction(f"CREATE TABLE {names[name]} ({columns})")
                made.append(names[name])
                write_jdbc(rows, self.url, names[name], self.properties, self.num_partitions, self.batch_size)
            yield names
        finally:
            for name in made:
                self.transaction(f"DROP TABLE {name}")

    def replace(self, folders: dict[str, str]) -> None:
        """Make staged rows the content of the four tables.

        Many tasks fill tables beside them; one transaction then swaps the rows, so
        readers and a run that stops at any point find the old content or the new.
        """
        self.create()
        with self.beside(self.staged(folders)) as new:
            self.transaction(*(f"DELETE FROM {name}" for name in ["edges", "tracks", "playlists", "artists"]),
                             *(insert(name, new[name]) for name in TARGET_ORDER if name in new))

    def apply(self, changes: dict[str, DataFrame]) -> None:
        """Insert, update and delete rows of the four tables, all in one transaction.

        ``changes`` has each table's columns and ``change`` (insert, update or delete).
        Parents are added before their children and removed after them.
        """
        columns = {name: [F.coalesce(F.col(c), F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in rows.dtypes]
                   for name, rows in changes.items()}  # the values of deleted rows, which not every database takes as null
        with self.beside({name: rows.select(*columns[name]) for name, rows in changes.items()}) as new:
            parents = [name for name in TARGET_ORDER if name != "edges"]
            self.transaction(*(f"CREATE INDEX {new[name]}_key ON {new[name]} ({', '.join(f'"{k}"' for k in key_columns(name))})"
                               for name in TARGET_ORDER))
            self.transaction(
                *(s for name in parents for s in (insert(name, new[name], "insert"), *updates(name, new[name]))),
                delete("edges", new["edges"]), insert("edges", new["edges"], "insert"),
                *(delete(name, new[name]) for name in reversed(parents)))

    def append(self, name: str, df: DataFrame) -> None:
        write_jdbc(df.select(*TARGET_COLUMNS[name]), self.url, name, self.properties,
                   self.num_partitions, self.batch_size)

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", name)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader.load()


def table_counts(target, names: list[str] | None = None) -> DataFrame:
    """``table_name, n_rows`` for the target tables, read back from the target."""
    names = names or TARGET_ORDER
    parts = [target.read(n).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
