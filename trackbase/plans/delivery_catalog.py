"""A playlist catalog from which a delivery can be taken back.

The catalog keeps each delivery's say: its latest version of every playlist, and the
tracks and artists in its entries.  What the catalog shows is worked out from the
deliveries that count now.  So withdrawing one only changes which deliveries count:
one small commit, after which its playlists stand as the others left them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.functions.records import version_rank_key
from trackbase.plans.commits import CommittedTables

VERSIONS = ("pid long, version struct<key: struct<m: long, l: long, s: string, n: int, nn: boolean, name: string, f: long>, "
            "name: string, track_ids: array<string>>, load string, dataset string")
IDS = "kind string, id string, load string, dataset string"
LOADS = "dataset string, load string, at long"
COUNTS = ["n_removed", "n_added", "n_reverted", "n_rows"]


def present(field: str) -> Column:
    """The distinct non-null values of an entry field."""
    return F.array_distinct(F.filter(f"tracks.{field}", lambda x: x.isNotNull()))


def empty(array: Column) -> Column:
    return F.coalesce(array, F.expr("cast(array() as array<string>)"))


class DeliveryCatalog:
    """Tables ``playlists``, ``edges``, ``tracks`` and ``artists`` over all deliveries that count."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = CommittedTables(spark, root)

    def _loads(self) -> DataFrame:
        """``dataset, load`` of the deliveries that count: the last one of each name, unless withdrawn."""
        last = self.tables.read("loads", LOADS).groupBy("dataset").agg(F.max_by("load", "at").alias("load"))
        return last.where("load is not null")

    def _commit(self, loads: DataFrame, folders: dict[str, str]) -> None:
        at = self.tables.read("loads", LOADS).agg(F.coalesce(F.max("at"), F.lit(-1))).first()[0] + 1
        self.tables.commit({**folders, "loads": self.tables.write(loads.withColumn("at", F.lit(at)))})

    def _current(self, name: str, schema: str) -> DataFrame:
        return self.tables.read(name, schema).join(self._loads(), ["dataset", "load"], "left_semi")

    def add(self, records: DataFrame) -> None:
        """Take in the deliveries in ``records``; one that is there already is replaced.

        Records without a ``pid`` are ignored.  All of it shows in one commit.
        """
        load = uuid.uuid4().hex
        known = records.where(F.col("pid").isNotNull())
        version = F.struct(version_rank_key().alias("key"), "name", present("track_uri").alias("track_ids"))
        versions = known.groupBy("dataset", "pid").agg(F.min_by(version, version_rank_key()).alias("version"))
        fields = F.array(*(F.struct(F.lit(kind).alias("kind"), present(field).alias("ids")) for kind, field in (
            ("tracks", "track_uri"), ("artists", "artist_uri"))))
        ids = (known.select("dataset", F.inline(fields)).select("dataset", "kind", F.explode("ids").alias("id")).distinct())
        folders = {name: self.tables.write(rows.withColumn("load", F.lit(load)))
                   for name, rows in (("versions", versions), ("ids", ids))}
        self._commit(records.select("dataset").distinct().withColumn("load", F.lit(load)), folders)

    def read(self, name: str) -> DataFrame:
        """A table as it is now: ``pid, name, dataset``, ``pid, track_id``, or the ``id`` of tracks or artists."""
        if name in ("tracks", "artists"):
            return self._current("ids", IDS).where(F.col("kind") == name).select("id").distinct()
        best = self._current("versions", VERSIONS).groupBy("pid").agg(
            F.min_by(F.struct("version.name", "dataset", "version.track_ids"), "version.key").alias("v"))
        if name == "edges":
            return best.select("pid", F.explode("v.track_ids").alias("track_id"))
        return best.select("pid", "v.name", "v.dataset")

    def withdraw(self, dataset: str) -> DataFrame:
        """Take a delivery out; returns what that changes and leaves, per table.

        ``table_name, n_removed, n_added, n_reverted, n_rows``: a playlist that came from
        the delivery reverts to its latest other version or goes, and its edges
        with it; tracks and artists go that no other delivery has.  A delivery that is
        not there changes nothing.
        """
        own = F.col("dataset") == F.lit(dataset)
        sides = [F.min(F.when(side, F.col("version"))).alias(name) for name, side in (("gone", own), ("stays", ~own))]
        pids = self._current("versions", VERSIONS).groupBy("pid").agg(*sides)
        led = F.col("gone").isNotNull() & (F.col("stays").isNull() | (F.col("gone.key") < F.col("stays.key")))
        before, after = F.when(led, empty(F.col("gone.track_ids"))), empty(F.col("stays.track_ids"))
        none = F.lit(0).cast("long")

        def row(name: str, *counts: Column) -> Column:
            return F.struct(F.lit(name).alias("table_name"), *(F.coalesce(c, none).alias(n) for c, n in zip(counts, COUNTS)))

        playlists = pids.agg(F.array(
            row("playlists", F.count_if(F.col("stays").isNull()), none, F.count_if(led & F.col("stays").isNotNull()),
                F.count_if(F.col("stays").isNotNull())),
            row("edges", F.sum(F.when(led, F.size(F.array_except(before, after)))),
                F.sum(F.when(led, F.size(F.array_except(after, before)))), none, F.sum(F.size(after)))).alias("report"),
        ).select(F.inline("report"))
        kinds = self.spark.createDataFrame([("tracks",), ("artists",)], "table_name string")
        ids = (self._current("ids", IDS).groupBy(F.col("kind").alias("table_name"), "id").agg(F.bool_and(own).alias("only"))
               .groupBy("table_name").agg(F.count_if("only").alias("n_removed"), F.count_if(~F.col("only")).alias("n_rows")))
        others = kinds.join(ids, "table_name", "left").select(
            "table_name", F.coalesce("n_removed", none).alias("n_removed"), none.alias("n_added"), none.alias("n_reverted"),
            F.coalesce("n_rows", none).alias("n_rows"))
        folder = self.tables.write(playlists.unionAll(others))
        if not self._loads().where(own).isEmpty():
            self._commit(self.spark.createDataFrame([(dataset, None)], "dataset string, load string"), {})
        return self.tables.open(folder)
