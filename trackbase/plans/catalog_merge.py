"""A persistent playlist catalog that takes each new delivery as an upsert.

Instead of dropping and reloading the target for every dataset, the catalog
logs playlist versions.  A merge writes only the versions that win over the
stored ones, and the tracks and artists they bring along, and shows all of it in
one commit; no earlier file is touched.  The latest version of a playlist is
the current one and holds its edges.  Merging the same delivery twice changes
nothing, and neither does a merge that stops before its commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.functions.records import version_rank_key
from trackbase.plans.commits import CommittedTables

VERSION = ("pid long, name string, dataset string, slice_path string, modified_at long, landed_at timestamp, "
           "vkey struct<m: long, l: long, s: string, n: int, nn: boolean, name: string, f: long>, "
           "track_ids array<string>, artist_ids array<string>")


def latest(versions: DataFrame) -> DataFrame:
    """The version with the smallest order key of each pid."""
    columns = [c for c in versions.columns if c != "pid"]
    return (versions.groupBy("pid").agg(F.min_by(F.struct(*columns), "vkey").alias("v"))
            .select("pid", "v.*"))


def versions_of(records: DataFrame) -> DataFrame:
    """Latest version per pid with its order key and distinct tracks and artists."""
    return latest(records.where(F.col("pid").isNotNull()).select(
        "pid", "name", "dataset", "slice_path", "modified_at", "landed_at",
        version_rank_key().alias("vkey"),
        F.array_distinct(F.filter("tracks.track_uri", lambda x: x.isNotNull())).alias("track_ids"),
        F.array_distinct(F.filter("tracks.artist_uri", lambda x: x.isNotNull())).alias("artist_ids")))


class PlaylistCatalog:
    def __init__(self, spark: SparkSession, root: str):
        self.tables = CommittedTables(spark, root)

    def read(self, name: str) -> DataFrame:
        """``playlists``, ``edges``, ``tracks`` or ``artists`` as they are now."""
        if name in ("tracks", "artists"):
            return self.tables.read(name, "id string")
        current = latest(self.tables.read("versions", VERSION))
        if name == "edges":
            return current.select("pid", F.explode("track_ids").alias("track_id"))
        return current.drop("track_ids", "artist_ids")

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert the latest versions in ``records``; returns per-table change counts."""
        incoming = versions_of(records)
        stored = latest(self.tables.read("versions", VERSION).select("pid", "vkey", "track_ids")).select(
            "pid", F.col("vkey").alias("old_key"), F.col("track_ids").alias("old_tracks"))
        won = (incoming.join(stored, "pid", "left").where("old_key is null or vkey < old_key")
               .withColumn("replaces", F.col("old_key").isNotNull())
               .withColumn("new_edges", F.size(F.array_except("track_ids", F.coalesce(
                   "old_tracks", F.expr("cast(array() as array<string>)"))))).drop("old_key", "old_tracks"))
        folders = {"versions": self.tables.write(won)}
        applied = self.tables.open(folders["versions"])
        for name, ids in (("tracks", "track_ids"), ("artists", "artist_ids")):
            new = applied.select(F.explode(ids).alias("id")).distinct().join(self.read(name), "id", "left_anti")
            folders[name] = self.tables.write(new)
        self.tables.commit(folders)

        now = latest(self.tables.read("versions", VERSION).select("pid", "vkey", F.size("track_ids").alias("n")))
        zero, one = F.lit(0), F.lit(1)
        report = changes("playlists", applied.select((~F.col("replaces")).cast("int"), F.col("replaces").cast("int"), zero),
                         now.select(zero, zero, one))
        report = report.unionAll(changes("edges", applied.select("new_edges", zero, zero), now.select(zero, zero, "n")))
        for name in ("tracks", "artists"):
            new = self.tables.open(folders[name], schema="id string")
            report = report.unionAll(changes(name, new.select(one, zero, zero), self.read(name).select(zero, zero, one)))
        return report


def changes(table: str, applied: DataFrame, held: DataFrame) -> DataFrame:
    """``table_name, n_inserted, n_replaced, n_rows``: sums over rows of these three numbers."""
    columns = ["n_inserted", "n_replaced", "n_rows"]
    return (applied.unionAll(held).toDF(*columns)
            .agg(*(F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in columns))
            .select(F.lit(table).alias("table_name"), *columns))


def merge_dataset_into_catalog(spark: SparkSession, records: DataFrame, root: str,
                               dataset: str) -> DataFrame:
    """Build the catalog from every dataset but ``dataset``, then merge ``dataset`` into it."""
    catalog = PlaylistCatalog(spark, root)
    catalog.merge(records.where(F.col("dataset") != F.lit(dataset)))
    return catalog.merge(records.where(F.col("dataset") == F.lit(dataset)))
