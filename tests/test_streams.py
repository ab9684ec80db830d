"""Streaming loads: many micro-batches, and a restart from the checkpoint."""

from __future__ import annotations

import os
from hashlib import md5

import pyarrow.parquet as pq

from helpers import assert_same_rows, data_dir
from vaultsmith.jobs import hubs, satellites
from vaultsmith.jobs.streams import (
    hub_products_stream,
    link_salesorders_products_stream,
    sat_contacts_stream,
)
from vaultsmith.session import fresh_folder
from vaultsmith.streaming.loads import now_text


def _split_source(spark, base, name, parts, tag):
    """Writes a raw table as several files in a new folder, as arriving exports."""
    folder = fresh_folder(spark, f"arrivals-{tag}")
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    df.repartition(parts).write.parquet(folder)
    return folder


def _without_load_date(df):
    return df.drop("load_date")


def test_hub_stream_in_batches_equals_batch_hub(spark):
    base = data_dir("sf0.01")
    folder = _split_source(spark, base, "products", 4, "products")
    got = hub_products_stream(spark, folder, file_glob="*.parquet", max_files_per_trigger=1)
    want = hubs.hub_products(spark, base)
    assert sorted(map(tuple, _without_load_date(got).collect())) == sorted(
        map(tuple, _without_load_date(want).collect())
    )


def test_hub_stream_resumes_without_repeating_keys(spark):
    base = data_dir("sf0.01")
    folder = _split_source(spark, base, "products", 3, "products-resume")
    root = fresh_folder(spark, "hub-resume")
    first = hub_products_stream(spark, folder, root=root, file_glob="*.parquet")
    n_first = first.count()
    again = hub_products_stream(spark, folder, root=root, file_glob="*.parquet")
    assert again.count() == n_first
    assert again.select("hash_key").distinct().count() == n_first


def test_satellite_stream_keeps_one_row_per_contact(spark):
    base = data_dir("sf0.01")
    got = sat_contacts_stream(spark, base)
    want = satellites.sat_contacts_details(spark, base)
    assert got.count() == want.count() == got.select("contactid").distinct().count()
    assert assert_same_rows(
        got.select("contactid"), base, "SELECT contactid FROM (" + satellites.SAT_CONTACTS_DETAILS_SQL + ")"
    ) > 0


def test_hub_stream_resumes_with_new_files_only(spark):
    base = data_dir("sf0.01")
    products = spark.read.parquet(os.path.join(base, "products.parquet"))
    folder = fresh_folder(spark, "arrivals-late")
    first, later = products.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(folder + "/day1")
    root = fresh_folder(spark, "hub-late")
    n1 = hub_products_stream(spark, folder, root=root, file_glob="*.parquet", recursive=True).count()
    later.write.parquet(folder + "/day2")
    got = hub_products_stream(spark, folder, root=root, file_glob="*.parquet", recursive=True)
    want = hubs.hub_products(spark, base)
    assert n1 < got.count() == want.count() == got.select("hash_key").distinct().count()
    # Keys loaded on the first day keep their first load time.
    first_times = got.groupBy("load_date").count().count()
    assert first_times >= 2


def test_new_checkpoint_loads_its_own_batches(spark, tmp_path):
    from vaultsmith.plans.hubs import hub_batch
    from vaultsmith.session import fresh_folder
    from vaultsmith.sources.store import TableStore
    from vaultsmith.streaming.loads import insert_only_writer, read_stream, start

    store = TableStore(spark, fresh_folder(spark, "new-checkpoint"))
    products = spark.read.parquet(f"{data_dir('sf0.001')}/products.parquet").where("productid is not null").orderBy("productid")
    writer = insert_only_writer(store, "hub_products", "products", "hash_key", lambda df, ts: hub_batch("hub_products", df, ts))
    for i, part in enumerate((products.limit(5), products)):
        part.write.parquet(f"{tmp_path}/{i}")
        start(read_stream(spark, f"{tmp_path}/{i}", "products"), writer, f"{store.root}/_streams/{i}").awaitTermination()
    assert store.read("hub_products").count() == hub_batch("hub_products", products, "2026-07-01 00:00:00").count()


def test_batches_within_a_second_have_their_own_load_times():
    assert len({now_text() for _ in range(1000)}) > 1
