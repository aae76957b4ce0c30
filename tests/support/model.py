"""Row-by-row reference implementation of the warehouse load in plain Python."""

from collections import defaultdict
from datetime import date

from tallyhouse.sources.schemas import SOURCE_TABLES, UPDATE_TIMESTAMP

_FOREIGN_KEYS = {
    "employees": {"officecode": "offices"},
    "payments": {"customernumber": "customers"},
    "orders": {"customernumber": "customers"},
    "products": {"productline": "productlines"},
    "orderdetails": {"ordernumber": "orders", "productcode": "products"},
}
_IMMUTABLE_COLUMNS = {
    "customers": ("customername", "create_timestamp"),
    "orders": ("orderdate", "customernumber"),
}


def _multiply_or_none(quantity, price):
    return None if None in (quantity, price) else quantity * price


def _sum_or_none(values):
    values = [value for value in values if value is not None]
    return sum(values) if values else None


class ReferenceWarehouse:
    """In-memory warehouse in which each of the `tables` maps keys to rows.

    Each row stores the batch that last wrote it in `batch` and its monetary amounts in `money`.
    """

    def __init__(self):
        self.tables = defaultdict(dict)

    def load(self, batch_number: int, day: date, staged: dict[str, list[dict]]) -> None:
        for table in SOURCE_TABLES:
            rows = staged.get(table.name, [])
            rows = [
                {c: None if r.get(c) == "" else r.get(c) for c in table.columns}
                for r in rows
            ]
            self._upsert(table, rows, batch_number)
        self._track("customer_history", "customers", "creditlimit", batch_number)
        self._track("product_history", "products", "msrp", batch_number)
        for entity, iter_events in (
            ("customer", self._customer_events),
            ("product", self._products),
        ):
            self._summarize(entity, iter_events(), batch_number, day)

    def audit(self, table_name: str, batch_number: int) -> tuple:
        batch_rows = [
            row
            for row in self.tables[table_name].values()
            if row["batch"] == batch_number
        ]
        total_amount = sum(
            amount or 0 for row in batch_rows for amount in row["money"].values()
        )
        return len(self.tables[table_name]), len(batch_rows), total_amount

    def _upsert(self, table, rows, batch_number):
        target = self.tables[table.name]
        rows.sort(
            key=lambda r: [
                (r[c] is not None, r[c]) for c in (UPDATE_TIMESTAMP, *table.columns)
            ]
        )
        latest_by_key = {
            tuple(r[c] for c in table.key) or (batch_number, n): r
            for n, r in enumerate(rows)
        }
        for key, row in latest_by_key.items():
            foreign_keys = (
                {}
                if table.name == "orders" and key in target
                else _FOREIGN_KEYS.get(table.name, {})
            )
            if None not in key and all(
                (row[c],) in self.tables[t] for c, t in foreign_keys.items()
            ):
                immutable_values = {
                    c: target.get(key, row)[c]
                    for c in _IMMUTABLE_COLUMNS.get(table.name, ())
                }
                amounts = {c: row.get(c) for c in ("creditlimit", "msrp", "amount")}
                amounts["line"] = _multiply_or_none(
                    row.get("quantityordered"), row.get("priceeach")
                )
                target[key] = (
                    row | immutable_values | {"batch": batch_number, "money": amounts}
                )

    def _track(self, history_table, dimension, column, batch_number):
        history = self.tables[history_table]
        for key, row in self.tables[dimension].items():
            active_row = history.get((key, "active"))
            if active_row and None not in (active_row["money"][column], row[column]):
                if active_row["money"][column] != row[column]:
                    history[key, batch_number] = history.pop((key, "active")) | {
                        "batch": batch_number
                    }
            history.setdefault(
                (key, "active"), {"batch": batch_number, "money": {column: row[column]}}
            )

    def _lines(self):
        for (order_number, product_code), line in self.tables["orderdetails"].items():
            prices = self.tables["products"][product_code,] | line
            amounts = [
                _multiply_or_none(line["quantityordered"], prices[c])
                for c in ("priceeach", "msrp", "buyprice")
            ]
            yield self.tables["orders"][order_number,], product_code, amounts

    def _products(self):
        for order, product_code, amounts in self._lines():
            yield order["orderdate"], product_code, "order", amounts[:2]
            yield order["cancelleddate"], product_code, "cancel", amounts[:2]

    def _customer_events(self):
        for order, _, amounts in self._lines():
            yield order["orderdate"], order["customernumber"], "order", amounts
            yield order["cancelleddate"], order["customernumber"], "cancel", amounts[:1]
            if order["status"] == "Shipped":
                yield order["shippeddate"], order["customernumber"], "ship", amounts[:1]
        for row in self.tables["payments"].values():
            yield row["paymentdate"], row["customernumber"], "pay", [row["amount"]]
        for (customer_number,), row in self.tables["customers"].items():
            yield row["create_timestamp"] and row[
                "create_timestamp"
            ].date(), customer_number, "new", []

    def _summarize(self, entity, events, batch_number, start_date):
        daily, monthly = (
            self.tables[f"{grain}_{entity}_summary"] for grain in ("daily", "monthly")
        )
        daily_groups = defaultdict(lambda: defaultdict(list))
        for day, key, activity, amounts in events:
            if day and day >= start_date:
                daily_groups[day, key][activity].append(amounts)
        for (day, key), activities in daily_groups.items():
            totals = {
                (a, n): _sum_or_none(c)
                for a, rows in activities.items()
                for n, c in enumerate(zip(*rows))
            }
            if len(activities) > 1:
                totals = {
                    measure: max(amount or 0, 0) for measure, amount in totals.items()
                }
            daily[day, key, batch_number] = {"batch": batch_number, "money": totals}
        monthly_groups = defaultdict(list)
        for (day, key, _), row in daily.items():
            if day >= start_date or (day.replace(day=1), key) not in monthly:
                monthly_groups[day.replace(day=1), key].append(row["money"])
        for key, rows in monthly_groups.items():
            totals = monthly.get(key, {"money": {}})["money"]
            for measure in set().union(*rows):
                subtotals = totals.get(measure, 0), _sum_or_none(
                    row.get(measure, 0) for row in rows
                )
                totals[measure] = None if None in subtotals else sum(subtotals)
            monthly[key] = {"batch": batch_number, "money": totals}
