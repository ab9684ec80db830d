"""Jobs keep their tables in a store, and see sources that change."""

from __future__ import annotations

import shutil

import pytest
from helpers import data_dir

from vaultsmith.jobs import hubs, streams, vault
from vaultsmith.session import fresh_folder

LATER = "2026-07-02 00:00:00"


def test_streams_read_a_table_of_part_files(spark, tmp_path):
    products = spark.read.parquet(f"{data_dir('sf0.001')}/products.parquet")
    products.repartition(3).write.parquet(f"{tmp_path}/products.parquet")
    want = sorted(r[0] for r in hubs.hub_products(spark, str(tmp_path)).select("business_key").collect())
    root = fresh_folder(spark, "stream")
    found = streams.hub_products_stream(spark, str(tmp_path), root=root, max_files_per_trigger=1)
    assert sorted(r[0] for r in found.select("business_key").collect()) == want


def test_stream_of_an_empty_table_gives_an_empty_table(spark, tmp_path):
    products = spark.read.parquet(f"{data_dir('sf0.001')}/products.parquet")
    products.limit(0).write.parquet(f"{tmp_path}/products.parquet")
    assert streams.hub_products_stream(spark, str(tmp_path)).count() == 0


def test_full_load_sees_changed_sources(spark, tmp_path):
    for name in vault.CORE_SOURCES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    count = lambda: {r[0]: r[1] for r in vault.vault_full_load(spark, str(tmp_path)).collect()}["hub_users"]
    before = count()
    shutil.copyfile(f"{data_dir('sf0.01')}/users.parquet", tmp_path / "users.parquet")
    assert count() > before
