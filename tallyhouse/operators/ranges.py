"""Globally ordered operations without a single-partition window.

The sort order is split into ranges of similar size. Each range is its own window partition, and one
small summary row per range carries state between them. A row's range depends only on its values,
so a task retried after executor loss produces the same result.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

VALUES_PER_RANGE = 20_000
MAX_RANGES = 8192
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class Ranges:
    """Ranges defined by ascending cut points (`cuts`) over the sort columns in `order`."""

    order: StructType
    cuts: list[Row]

    @classmethod
    def over(
        cls, rows: DataFrame, order_by: Sequence[str], size: int = VALUES_PER_RANGE
    ) -> Self:
        """Split the distinct sort keys into ranges of about `size`, capped at about `MAX_RANGES`.

        Cut points come from a hash-based sample of a few values per range, which bounds the data
        collected to the driver. They affect only balance, so `rows` can be any DataFrame
        distributed similarly to the one being ordered.
        """
        values = rows.select(*order_by)
        count = values.count()
        if count <= size:
            return cls(values.schema, [])
        size = max(size, count // MAX_RANGES)
        step = min(_SAMPLES_PER_RANGE, size)
        is_sampled = (
            f"xxhash64({', '.join(order_by)}) / pow(2, 64) + 0.5 <= {step / size}"
        )
        sample = values.filter(is_sampled).distinct().collect()
        sample.sort(key=lambda row: [(value is not None, value) for value in row])
        return cls(values.schema, sample[step::step])

    def place(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's range index as column `name`: the number of cut points at or below it.

        Uses a binary search with one projection per step, so that it stays within codegen.
        """
        bounds = {
            field.name: _array_literal(
                [cut[field.name] for cut in self.cuts], field.dataType
            )
            for field in self.order
        }
        rows = rows.withColumn(name, F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            probe_index = F.expr(f"least({name} + {1 << bit}, {len(self.cuts)})")
            cut = F.struct(
                *(F.element_at(bounds[c], probe_index).alias(c) for c in bounds)
            )
            is_at_or_above = cut <= F.struct(*bounds)
            rows = rows.withColumn(
                name, F.when(is_at_or_above, probe_index).otherwise(F.col(name))
            )
        return rows


def _array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal, passed to Spark as one JSON string rather than value by value."""
    strings = F.from_json(F.lit(json.dumps(values, default=str)), "array<string>")
    return strings.cast(ArrayType(element_type))


def number_rows(
    rows: DataFrame, ranges: Ranges, name: str, after: int = 0
) -> DataFrame:
    """Number `rows` consecutively from `after + 1`. They must be unique on `ranges.order`."""
    bucketed = ranges.place(rows, "_range")
    sizes = dict(bucketed.groupBy("_range").count().collect()) if ranges.cuts else {}
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(len(ranges.cuts))), initial=after
    )
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*ranges.order.names)
    )
    return bucketed.withColumn(name, offset + row_number).drop("_range")
