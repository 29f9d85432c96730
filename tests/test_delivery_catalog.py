"""Withdrawing a delivery leaves the catalog that the other deliveries give."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.sql_check import data_root
from trackbase.plans import etl_jobs
from trackbase.plans.delivery_catalog import DeliveryCatalog
from trackbase.sources.tables import playlist_records

TABLES = ["playlists", "edges", "tracks", "artists"]


def content(catalog):
    return {name: sorted(map(tuple, catalog.read(name).collect()), key=repr) for name in TABLES}


def keys_of(rows):
    """Playlists with their version, edges, tracks and artists of plain records."""
    rows = [r for r in rows if r["pid"] is not None]
    order = lambda r: (r["modified_at"] is None, -(r["modified_at"] or 0), -r["landed_at"].timestamp(), r["slice_path"],
                       -len(r["tracks"] or []), r["name"] is None, r["name"] or "", -(r["num_followers"] or 0))
    best = {}
    for r in sorted(rows, key=order):
        best.setdefault(r["pid"], r)
    entries = [t for r in rows for t in r["tracks"] or []]
    return {"playlists": {(p, order(r)) for p, r in best.items()},
            "edges": {(p, t["track_uri"]) for p, r in best.items() for t in r["tracks"] or [] if t["track_uri"] is not None},
            "tracks": {t["track_uri"] for t in entries} - {None}, "artists": {t["artist_uri"] for t in entries} - {None}}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_withdrawal_equals_never_having_had_the_delivery(spark, scratch, scale):
    records = playlist_records(spark, data_root(scale))
    catalog, without = DeliveryCatalog(spark, f"{scratch}/all"), DeliveryCatalog(spark, f"{scratch}/without")
    without.add(records.where("dataset <> 'first-10'"))
    catalog.add(records.where("dataset <> 'first-10'").sample(0.5, seed=1))
    catalog.add(records)
    full = content(catalog)
    report = {r[0]: tuple(r)[1:] for r in catalog.withdraw("first-10").collect()}
    assert content(catalog) == content(without) != full

    plain = pq.read_table(f"{data_root(scale)}/playlist_records.parquet").to_pylist()
    before, after = keys_of(plain), keys_of([r for r in plain if r["dataset"] != "first-10"])
    pids = {p for p, _ in after["playlists"]}
    want = {name: (len(before[name] - after[name]), len(after[name] - before[name]), 0, len(after[name])) for name in TABLES}
    want["playlists"] = (len({p for p, _ in before["playlists"]} - pids), 0, len(after["playlists"] - before["playlists"]), len(pids))
    assert report == want

    again = {r[0]: tuple(r)[1:] for r in catalog.withdraw("first-10").collect()}
    assert again == {name: (0, 0, 0, want[name][3]) for name in TABLES}
    catalog.add(records.where("dataset = 'first-10'"))
    assert content(catalog) == full


def test_catalog_without_deliveries(spark, scratch):
    catalog = DeliveryCatalog(spark, scratch)
    assert all(tuple(r)[1:] == (0, 0, 0, 0) for r in catalog.withdraw("x").collect())
    assert content(catalog) == {name: [] for name in TABLES}
    records = playlist_records(spark, data_root("odd"))
    catalog.add(records.where(F.col("pid").isNull()))
    assert content(catalog) == {name: [] for name in TABLES}


def test_registered_job(spark, scratch):
    assert etl_jobs.withdraw_dataset_from_catalog(spark, data_root("odd")).count() == 4
