"""Tests for concurrent writes to the same warehouse."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from caretally.model import EXTRACT
from caretally.plans.loading.tolerant import load
from caretally.plans.quality import checks
from caretally.sources import turns
from caretally.sources.warehouse import Warehouse
from tests.builders import make_extract_row, make_df, settings


def test_concurrent_loads_assign_unique_ids_and_load_each_file_once(spark, tmp_path):
    def load_file(file_id):
        rows = [
            make_extract_row(
                file_id, line, estabelecimento_cnes=f"{file_id}{line:06d} Posto"
            )
            for line in range(3)
        ]
        load(Warehouse(spark, str(tmp_path)), make_df(spark, EXTRACT, rows))

    with ThreadPoolExecutor() as pool:
        list(pool.map(load_file, [1, 2, 2]))
    warehouse = Warehouse(spark, str(tmp_path))
    assert sorted(row.atendimento_id for row in warehouse.facts().collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert checks.find_duplicate_keys(warehouse.star()).isEmpty()
    assert not list(tmp_path.glob("*_writer-*"))


def test_active_writer_holds_lock_past_lease_timeout(spark, tmp_path):
    lock_acquired = threading.Event()

    def run_second_writer():
        with turns.turn(spark, str(tmp_path)):
            lock_acquired.set()

    with settings(
        spark, {turns.LEASE_TIMEOUT_SETTING: "2"}
    ), ThreadPoolExecutor() as pool:
        with turns.turn(spark, str(tmp_path)):
            future = pool.submit(run_second_writer)
            assert not lock_acquired.wait(4.5)
        future.result(timeout=30)
    assert lock_acquired.is_set()


def test_stale_lock_file_is_ignored_but_not_deleted(spark, tmp_path):
    stale_lock = tmp_path / "_writer-dead"
    expired_mtime = time.time() - turns.LEASE_TIMEOUT_SECONDS - 5
    stale_lock.touch()
    os.utime(stale_lock, (expired_mtime, expired_mtime))
    with turns.turn(spark, str(tmp_path)):
        assert len(list(tmp_path.glob("_writer-*"))) == 2
    assert list(tmp_path.iterdir()) == [stale_lock]
