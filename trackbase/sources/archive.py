"""Delivered ZIP archives: listing members, choosing slices, landing them, reading them.

Member bytes never pass through the driver.  Archives are listed by tasks
(one per archive, reading only the central directory); members are then
spread over tasks that each open the archive on shared storage and inflate
just their member.  Landing writes happen on executors too.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackbase.functions.paths import stays_inside
from trackbase.sources.slices import explode_playlists, is_valid_slice, parse_body

MEMBER_SCHEMA = ("archive string, ordinal int, member_name string, is_dir boolean, "
                 "size_bytes bigint, content binary")


def _open(path: str):
    """Filesystem and path for a local path or any URI pyarrow understands (hdfs, s3, gs, ...)."""
    import pyarrow.fs as pafs
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def list_archive_members(spark: SparkSession, archive_paths: list[str] | DataFrame,
                         read_content: bool = True, partitions: int | None = None) -> DataFrame:
    """Members of ZIP archives as rows ``archive, ordinal, member_name, is_dir, size_bytes, content``.

    ``ordinal`` is the position in the archive's central directory.  With
    ``read_content`` the member rows are repartitioned and inflated in
    parallel, one member at a time per task.
    """
    paths = (archive_paths if isinstance(archive_paths, DataFrame)
             else spark.createDataFrame([(p,) for p in archive_paths], "archive string"))

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                fs, rel = _open(archive)
                with fs.open_input_file(rel) as fh, zipfile.ZipFile(fh) as zf:
                    infos = zf.infolist()
                    yield pd.DataFrame({
                        "archive": archive, "ordinal": list(range(len(infos))),
                        "member_name": [i.filename for i in infos],
                        "is_dir": [i.is_dir() for i in infos],
                        "size_bytes": [None if i.is_dir() else i.file_size for i in infos],
                        "content": [None] * len(infos)})

    members = paths.repartition(partitions or spark.sparkContext.defaultParallelism).mapInPandas(
        listing, MEMBER_SCHEMA)
    if not read_content:
        return members

    def inflate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = []
            for archive, ordinal, is_dir in zip(batch["archive"], batch["ordinal"], batch["is_dir"]):
                if is_dir:
                    data.append(None)
                    continue
                fs, rel = _open(archive)
                with fs.open_input_file(rel) as fh, zipfile.ZipFile(fh) as zf:
                    data.append(zf.read(zf.infolist()[int(ordinal)]))
            yield batch.assign(content=data)

    n = partitions or spark.sparkContext.defaultParallelism
    return members.repartition(n, "archive", "ordinal").mapInPandas(inflate, MEMBER_SCHEMA)


def slice_members(members: DataFrame, folder: str = "data") -> DataFrame:
    """Members that are slices: not directories, under ``folder/`` and not escaping it."""
    return members.where(~F.col("is_dir") & stays_inside("member_name", folder))


def select_archive_slices(members: DataFrame, limit: int | None = None) -> DataFrame:
    """Slice members with their 0-based ``rank`` in archive order, the first ``limit`` per archive.

    Only member metadata is ranked (no bytes).  With a limit, Spark plans the
    ranking filter as a per-task group limit, so at most ``limit`` members per
    archive and task are shuffled.
    """
    meta = slice_members(members.select("archive", "ordinal", "member_name", "is_dir"))
    w = Window.partitionBy("archive").orderBy("ordinal")
    ranked = meta.select("archive", "ordinal", "member_name", F.row_number().over(w).alias("_n"))
    if limit is not None and limit >= 0:
        ranked = ranked.where(F.col("_n") <= limit)
    return ranked.select("archive", "ordinal", "member_name", (F.col("_n") - 1).cast("int").alias("rank"))


def dataset_of_archive(archive: str = "archive") -> F.Column:
    """Archive file name without folder and ``.zip``."""
    return F.regexp_extract(F.col(archive), r"([^/]+?)(\.zip)?$", 1)


def landing_members(members: DataFrame, limit: int | None = None) -> DataFrame:
    """Slice members to land: the first ``limit`` per archive, a repeated name once (larger ordinal).

    Carries ``dataset`` and ``path`` = ``raw/dataset=<dataset>/<name without data/>``.
    """
    chosen = slice_members(members)
    if limit is not None and limit >= 0:
        picked = select_archive_slices(members, limit).select("archive", "ordinal")
        chosen = chosen.join(picked, ["archive", "ordinal"], "left_semi")
    last = chosen.groupBy("archive", "member_name").agg(F.max("ordinal").alias("ordinal"))
    chosen = chosen.join(last, ["archive", "member_name", "ordinal"], "left_semi")
    dataset = dataset_of_archive()
    return chosen.select(
        "archive", "ordinal", "member_name", dataset.alias("dataset"),
        F.concat(F.lit("raw/dataset="), dataset, F.lit("/"),
                 F.regexp_replace("member_name", "^data/", "")).alias("path"),
        "content")


def escaping_members(members: DataFrame, folder: str = "data") -> DataFrame:
    """Members named under ``folder/`` whose resolved path leaves it; reported, never landed."""
    return members.where(~F.col("is_dir") & F.col("member_name").startswith(folder + "/")
                         & ~stays_inside("member_name", folder)) \
        .select("archive", "ordinal", "member_name")


def land_members(landing: DataFrame, lake_root: str) -> DataFrame:
    """Write each member's bytes unchanged to ``<lake_root>/<path>`` on the executors.

    Returns ``archive, member_name, path, size_bytes`` of what was written.  A
    member that cannot be written fails its task and so the job.  Rewriting
    the same bytes on a retried task is harmless.
    """
    root = lake_root.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = []
            for path, content in zip(batch["path"], batch["content"]):
                if content is None:
                    raise ValueError(f"member for {path} has no content")
                fs, rel = _open(f"{root}/{path}")
                fs.create_dir(rel.rsplit("/", 1)[0], recursive=True)
                with fs.open_output_stream(rel) as out:
                    out.write(content)
                sizes.append(len(content))
            yield pd.DataFrame({"archive": batch["archive"], "member_name": batch["member_name"],
                                "path": batch["path"], "size_bytes": sizes})

    return landing.mapInPandas(write, "archive string, member_name string, path string, size_bytes bigint")


def read_landed_members(landed: DataFrame, lake_root: str) -> DataFrame:
    """The files that ``land_members`` reported, as ``path, dataset, landed_at, body``.

    They are opened by name, one at a time, so names that Spark's file readers
    pass over (``_x.json``) are read as well.
    """
    root = lake_root.rstrip("/")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, dataset in zip(batch["path"], batch["dataset"]):
                fs, rel = _open(f"{root}/{path}")
                with fs.open_input_file(rel) as fh:
                    body = fh.read().decode("utf-8", "replace")
                yield pd.DataFrame({"path": [path], "dataset": [dataset],
                                    "landed_at": [fs.get_file_info(rel).mtime], "body": [body]})

    return landed.select("path", dataset_of_archive().alias("dataset")).mapInPandas(
        read, "path string, dataset string, landed_at timestamp, body string")


def read_archive_records(members: DataFrame) -> DataFrame:
    """Playlist objects of every slice member, parsed straight from the member bytes.

    A slice member that is not a JSON object with a ``playlists`` array fails
    the job, naming it.
    """
    chosen = slice_members(members)
    last = chosen.groupBy("archive", "member_name").agg(F.max("ordinal").alias("ordinal"))
    chosen = chosen.join(last, ["archive", "member_name", "ordinal"], "left_semi")
    parsed = chosen.select("archive", "member_name", parse_body(F.decode("content", "UTF-8")).alias("parsed"))
    checked = parsed.withColumn("parsed", F.when(is_valid_slice(F.col("parsed")), F.col("parsed")).otherwise(
        F.raise_error(F.concat(F.lit("not a playlist slice: "), "archive", F.lit(" "), "member_name"))
        .cast(parsed.schema["parsed"].dataType)))
    return explode_playlists(checked, ["archive", "member_name"])
