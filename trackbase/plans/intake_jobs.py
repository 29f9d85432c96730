"""Intake jobs: archives to landed slices, slices to records, each as ``job(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackbase.functions.records import clean_rows, entries, n_entries, playlist_id
from trackbase.operators import nested
from trackbase.plans import normalize
from trackbase.plans.commits import CommittedTables
from trackbase.plans.lake import Lake
from trackbase.plans.sinks import SparkTarget
from trackbase.session import work_dir
from trackbase.sources import archive, cut_slices, slices
from trackbase.sources import zip_files as deliveries
from trackbase.sources.tables import archive_members, slice_files, zip_files, zip_manifest


def select_archive_slices(spark: SparkSession, root: str, limit: int = 3) -> DataFrame:
    """The first ``limit`` slice members of each archive in archive order, with their rank."""
    return archive.select_archive_slices(archive_members(spark, root), limit)


def ingest_archive(spark: SparkSession, root: str, limit: int = -1,
                   lake_root: str | None = None) -> DataFrame:
    """Land every slice member's bytes under ``raw/dataset=<archive name>/`` of a lake.

    Names escaping ``data/`` are written to ``<lake>/reports/escaped`` instead.
    Returns one row per landed file.
    """
    lake_root = lake_root or work_dir(spark, "ingest")
    members = archive_members(spark, root)
    archive.escaping_members(members).write.mode("errorifexists") \
        .parquet(f"{lake_root}/reports/escaped")
    landed = archive.land_members(archive.landing_members(members, limit), lake_root)
    landed.write.mode("errorifexists").parquet(f"{lake_root}/reports/landed")
    return spark.read.parquet(f"{lake_root}/reports/landed")


def read_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Playlist objects read straight out of archive slice members."""
    return archive.read_archive_records(archive_members(spark, root)).select(
        "archive", "member_name", "slice_pos", "pid", "name", "tracks")


def normalize_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archives to loaded targets: land, read the landed files, flatten, quarantine, check, load.

    Each archive is one dataset; all of them go through one set of jobs into
    targets keyed by dataset.
    """
    lake = Lake(spark, work_dir(spark, "from_archive"))
    landed = ingest_archive(spark, root, -1, lake.root)
    files = archive.read_landed_members(landed.repartition("path"), lake.root)
    records, invalid = slices.read_json_slices(files)
    invalid.write.mode("errorifexists").parquet(f"{lake.root}/reports/invalid_files")
    records = records.withColumnRenamed("path", "slice_path")
    target = SparkTarget(spark, f"{lake.root}/target", key_columns=["dataset"])
    return normalize.normalize_all_datasets(spark, records, lake, target)


def read_json_slices(spark: SparkSession, root: str) -> DataFrame:
    """Records of every valid landed slice; paths of invalid files go to a quarantine list."""
    records, invalid = slices.read_json_slices(slice_files(spark, root))
    folder = work_dir(spark, "slices")
    invalid.write.mode("errorifexists").parquet(f"{folder}/invalid_files")
    return records


def validate_slice_files(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: readable slice or not, playlist count, declared size check."""
    return slices.validate_slice_files(slice_files(spark, root))


def relationalize_slices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split the documents of all valid slice files into flat tables, one per array at any depth.

    Every field counts, also ones that no schema knows.  The tables are written as
    Parquet under ``out``, each in a folder of its name.  Returns the rows and values of each column.
    """
    files = slice_files(spark, root).where(slices.is_valid_slice(slices.parse_body("body")))
    documents = files.select("path", F.parse_json(slices.strip_bom("body")).alias("document"))
    folder = out or work_dir(spark, "relationalize")
    written = {}
    for name, table in nested.relationalize(documents, "path", "document").items():
        table.write.parquet(f"{folder}/{name}")
        written[name] = spark.read.parquet(f"{folder}/{name}")
    return nested.value_counts(written)


#: Bytes of landed files that one task reads.
READ_BYTES = 64 << 20


def zip_archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Every member of the delivered ZIP files, compared with what the sender lists."""
    return deliveries.compare_with_manifest(zip_files(spark, root), zip_manifest(spark, root))


def landing_path(archive_name: str, member: str) -> str:
    """``raw/dataset=<archive without folder and .zip>/<member without data/>``."""
    dataset = archive_name.rsplit("/", 1)[-1].removesuffix(".zip")
    return f"raw/dataset={dataset}/{member.removeprefix('data/')}"


def load_zip_deliveries(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """From delivered ZIP files to raw files and clean partitions, one dataset per archive.

    An archive lands whole or not at all.  Loading it again replaces its clean
    partition; other datasets' partitions stay.  Returns one row per landed slice
    with its playlists and clean rows (null if it is no playlist slice), and one row
    with the dataset alone for each archive that is damaged.
    """
    lake = Lake(spark, lake_root or work_dir(spark, "zip_deliveries"))
    report = work_dir(spark, "landed-slices")
    deliveries.land_slices(zip_files(spark, root), lake.root, landing_path).write.parquet(report)
    path = F.concat(F.lit("raw/dataset="), archive.dataset_of_archive(), F.lit("/"), F.expr("substring(member_name, 6)"))
    landed = spark.read.parquet(report).withColumn("dataset", archive.dataset_of_archive()).withColumn("path", path)
    whole = landed.where("member_name is not null")

    total = whole.agg(F.coalesce(F.sum("size_bytes"), F.lit(0))).first()[0]
    tasks = total // READ_BYTES + spark.sparkContext.defaultParallelism
    files = archive.read_landed_members(whole.repartition(int(tasks), "path"), lake.root)
    parsed = files.select("path", "dataset", slices.parse_body("body").alias("parsed"))
    records = slices.explode_playlists(parsed, ["path", "dataset"])
    lake.clear_clean(whole.select("dataset").distinct())
    lake.write_clean(clean_rows(records))

    rows = records.groupBy("path").agg(F.sum(n_entries()).alias("n_rows"))
    counts = parsed.where(slices.is_valid_slice(F.col("parsed"))).select("path", F.size("parsed.playlists").alias("n_playlists"))
    counts = counts.join(rows, "path", "left").select(
        "path", "n_playlists", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_clean_rows"))
    return landed.join(counts, "path", "left").select("dataset", "path", "size_bytes", "n_playlists", "n_clean_rows")


RECOVERED = ("path string, dataset string, slice_pos int, entry_pos int, playlist_id int, playlist_name string, track_id string, "
             "track_name string, artist_id string, artist_name string")


def recover_cut_slices(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Clean the playlists that are still whole in slice files cut off during transfer.

    Clean rows and the list of cut files (``recovered``: path and number of whole
    playlists) are tables under ``state_dir`` that change in one commit; files on the
    list are passed over, so a second run adds nothing.  Returns the rows added.
    """
    tables = CommittedTables(spark, state_dir or work_dir(spark, "recovered"))
    files = slice_files(spark, root).select("path", "dataset", "body")
    new = files.join(tables.read("recovered", "path string, n_playlists int"), "path", "left_anti")
    cut = cut_slices.cut_files(new).join(files.select("path", "dataset"), "path")
    objects = slices.explode_playlists(cut, ["path", "dataset"])
    rows = entries(objects, ["path", "dataset", "slice_pos", "pid", "name"], ["track_uri", "track_name", "artist_uri", "artist_name"])
    folders = {
        "clean": tables.write(rows.select(
            "path", "dataset", "slice_pos", F.col("idx").alias("entry_pos"), playlist_id("pid").alias("playlist_id"),
            F.col("name").alias("playlist_name"), F.col("track_uri").alias("track_id"), "track_name",
            F.col("artist_uri").alias("artist_id"), "artist_name")),
        "recovered": tables.write(cut.select("path", F.expr("int(size(filter(parsed.playlists, p -> p like '{%')))").alias("n_playlists")))}
    tables.commit(folders)
    return tables.open(folders["clean"], schema=RECOVERED)
