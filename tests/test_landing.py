"""Tests for landing zone CSV files: lossless round trips, repeated extracts and bad records."""

import csv
import random
from datetime import date
from pathlib import Path

import pytest

from tallyhouse.plans.archive import landing_validation, stage_landed_orders
from tallyhouse.sources.schemas import OFFICES, ORDERS, PAYMENTS
from tallyhouse.sources.table import Table
from tests.support.compare import to_multiset
from tests.support.dirty import EDGE_CASE_STRINGS
from tests.support.tables import timestamp_at, day


def generate_edge_case_offices():
    rng = random.Random(2)
    fragments = [*EDGE_CASE_STRINGS, "\x00", "\ufeff", "\u2028", "x" * 20_000]

    def generate_text():
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=3))] * 4])

    return [
        (*(generate_text() for _ in range(9)), None, timestamp_at(n / 7))
        for n in range(400)
    ]


def write_landing_csv(root, table, body):
    landing_dir = Path(root, "landing", table.name, day().isoformat())
    landing_dir.mkdir(parents=True)
    (landing_dir / f"{table.name}.csv").write_bytes(
        f"{','.join(table.columns)}\r\n{body}".encode()
    )


def test_invalid_archived_records_are_quarantined_with_reason(spark, dirty_dir, root):
    validation_df = landing_validation(spark, dirty_dir, root)
    quarantine_df = Table(spark, f"{root}/quarantine").read()
    assert to_multiset(validation_df, "sum(bad_count)") == to_multiset(
        [(quarantine_df.count(),)]
    )
    reasons = {reason for (reason,) in to_multiset(quarantine_df, "reason")}
    expected = {
        "broken quoting",
        "5 fields instead of 6",
        "ordernumber is not a valid bigint",
    }
    assert expected < reasons


def test_rejected_archive_files_are_recorded(spark, dirty_dir, root):
    stage_landed_orders(spark, dirty_dir, root)
    rejected_df = Table(spark, f"{root}/rejected_files/orders").read()
    assert to_multiset(rejected_df, "object_key") == to_multiset(
        [("orders/2022-12-02/orders.csv",)]
    )
