"""A small daily batch avoids a full source scan and does not shuffle its target tables."""

import re
from datetime import date

from tallyhouse.operators import sizing
from tallyhouse.plans.control import plan_initial_loads, scheduled
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.schemas import (
    OFFICES,
    PAYMENTS,
    SOURCE_TABLES,
    UPDATE_TIMESTAMP,
)
from tallyhouse.sources.table import Table
from tests.support.compare import to_multiset, get_executed_plan
from tests.support.tables import day, version


def load(warehouse, changes, batch):
    staged = {table.name: changes.versions(table) for table in SOURCE_TABLES}
    warehouse.load(batch, staged, list(staged))


def test_small_batch_path_avoids_shuffle_and_matches_large_batch_path(
    spark, dirty_dir, root, monkeypatch
):
    initial_load, incremental_load = plan_initial_loads(*scheduled(spark, dirty_dir))
    optimized = Warehouse(spark, f"{root}/few")
    baseline = Warehouse(spark, f"{root}/many")
    load(optimized, *initial_load)
    load(baseline, *initial_load)
    with monkeypatch.context() as patch:
        patch.setattr(sizing, "FEW_ROWS", 0, raising=False)
        load(baseline, *incremental_load)
    plans, original_replace = [], Table.replace

    def replace_spy(table, df, *args, **kwargs):
        if table.path.endswith(("/customers", "/products")):
            plans.append(get_executed_plan(df))
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", replace_spy)
    load(optimized, *incremental_load)
    assert len(plans) == 2 and not re.search(r"\bExchange ", "".join(plans))
    for table in SOURCE_TABLES:
        assert optimized.read(table.name).dtypes == baseline.read(table.name).dtypes
        assert to_multiset(optimized.read(table.name)) == to_multiset(
            baseline.read(table.name)
        )
