"""Jobs that load a warehouse table and its required parents through the scheduled batch.

An empty warehouse is first loaded with all versions updated before the batch date, as batch 0.
Rows are read directly from the source, bypassing CSV staging. In the results, `updated` indicates
whether a load has overwritten the row since it was inserted.

Each job skips the optional parent tables it doesn't need, so each requires its own `out_dir`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.history import ACTIVE_FLAG
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.upsert import UPDATED_AT
from tallyhouse.plans import model
from tallyhouse.plans.control import plan_initial_loads, scheduled
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources import schemas

_AUDIT_COLUMNS = (
    "src_create_timestamp",
    "src_update_timestamp",
    "etl_batch_no",
    "etl_batch_date",
)
_UPSERT_AUDIT_COLUMNS = (*_AUDIT_COLUMNS, f"{UPDATED_AT} IS NOT NULL AS updated")


def load_warehouse(
    spark: SparkSession, source_dir: str, out_dir: str | None, tables: Sequence[str]
) -> Warehouse:
    """Load the initial and scheduled batches into `tables`; return the warehouse in `out_dir`."""
    warehouse = Warehouse(spark, resolve_output_dir(spark, out_dir))
    for changes, batch in plan_initial_loads(*scheduled(spark, source_dir)):
        staged = {
            t.name: changes.versions(t)
            for t in schemas.SOURCE_TABLES
            if t.name in tables
        }
        warehouse.load(batch, staged, tables)
    return warehouse


def load_offices(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the office dimension."""
    offices = load_warehouse(spark, source_dir, out_dir, ["offices"]).read("offices")
    return offices.selectExpr(
        "dw_office_id",
        "officecode",
        *schemas.OFFICES.attributes,
        *_UPSERT_AUDIT_COLUMNS,
    )


def load_employees(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the employees of known offices, and resolve each manager to a surrogate id.

    If the manager is null or not loaded, the employee keeps the previously resolved manager id.
    """
    employees = load_warehouse(
        spark, source_dir, out_dir, ["offices", "employees"]
    ).read("employees")
    enriched = _with_employee_number(
        employees, employees, "dw_reporting_employee_id", "manager_number"
    )
    return enriched.selectExpr(
        "dw_employee_id",
        "employeenumber",
        *schemas.EMPLOYEES.attributes,
        "dw_office_id",
        "dw_reporting_employee_id",
        "manager_number",
        *_UPSERT_AUDIT_COLUMNS,
    )


def load_customers(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the customer dimension. The name is never updated, and the sales rep is optional."""
    warehouse = load_warehouse(
        spark, source_dir, out_dir, ["offices", "employees", "customers"]
    )
    enriched = _with_employee_number(
        warehouse.read("customers"),
        warehouse.read("employees"),
        "dw_sales_employee_id",
        "sales_employee_number",
    )
    return enriched.selectExpr(
        "dw_customer_id",
        "src_customernumber",
        *schemas.CUSTOMERS.attributes,
        "dw_sales_employee_id",
        "sales_employee_number",
        *_UPSERT_AUDIT_COLUMNS,
    )


def load_payments(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append all payments from known customers, including duplicates and corrections."""
    payments = load_warehouse(
        spark, source_dir, out_dir, ["customers", "payments"]
    ).read("payments")
    return payments.select(
        "dw_customer_id",
        "src_customernumber",
        "checknumber",
        "paymentdate",
        "amount",
        *_AUDIT_COLUMNS,
    )


def load_orders(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new orders from known customers and update existing orders.

    Updates overwrite the status and the required, shipped and cancelled dates.
    """
    orders = load_warehouse(spark, source_dir, out_dir, ["customers", "orders"]).read(
        "orders"
    )
    return orders.selectExpr(
        "dw_order_id",
        "dw_customer_id",
        "src_ordernumber",
        "orderdate",
        "requireddate",
        "shippeddate",
        "cancelleddate",
        "status",
        "src_customernumber",
        *_UPSERT_AUDIT_COLUMNS,
    )


def load_productlines(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the product line dimension."""
    product_lines = load_warehouse(spark, source_dir, out_dir, ["productlines"]).read(
        "productlines"
    )
    return product_lines.selectExpr(
        "dw_product_line_id", "productline", *_UPSERT_AUDIT_COLUMNS
    )


def load_products(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the products of known product lines."""
    products = load_warehouse(
        spark, source_dir, out_dir, ["productlines", "products"]
    ).read("products")
    return products.selectExpr(
        "dw_product_id",
        "src_productcode",
        *schemas.PRODUCTS.attributes,
        "dw_product_line_id",
        *_UPSERT_AUDIT_COLUMNS,
    )


def load_orderdetails(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the order details whose order and product are both loaded."""
    tables = ["customers", "orders", "productlines", "products", "orderdetails"]
    details = load_warehouse(spark, source_dir, out_dir, tables).read("orderdetails")
    return details.selectExpr(
        "dw_order_id",
        "dw_product_id",
        *model.ORDERDETAILS.key,
        *schemas.ORDERDETAILS.attributes,
        *_UPSERT_AUDIT_COLUMNS,
    )


def load_customer_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 history of customer credit limits."""
    warehouse = load_warehouse(
        spark, source_dir, out_dir, ["customers", "customer_history"]
    )
    return _history_by_natural_key(warehouse, model.CUSTOMER_HISTORY)


def load_product_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 history of product list prices."""
    warehouse = load_warehouse(
        spark, source_dir, out_dir, ["productlines", "products", "product_history"]
    )
    return _history_by_natural_key(warehouse, model.PRODUCT_HISTORY)


def warehouse_load_all(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all fourteen tables and return the denormalized order details."""
    return order_detail_star(
        load_warehouse(spark, source_dir, out_dir, model.ALL_TABLES)
    )


def order_detail_star(warehouse: Warehouse) -> DataFrame:
    """Join each order detail to its order, dimensions and active history rows.

    The dimensions are product, product line, customer, sales rep and office.
    """

    def read_with_id(target: model.Target, *columns: str) -> DataFrame:
        return warehouse.read(target.name).selectExpr(target.id_column, *columns)

    def join_active_history(df: DataFrame, history: model.HistorySpec) -> DataFrame:
        join_key = history.dimension.id_column
        return df.join(
            warehouse.active_rows(history).select(join_key, history.tracked), join_key
        )

    employees = read_with_id(model.EMPLOYEES, "employeenumber", "dw_office_id")
    employees = lookup(
        employees, read_with_id(model.OFFICES, "officecode"), "dw_office_id"
    )
    customers = read_with_id(
        model.CUSTOMERS,
        "src_customernumber AS customernumber",
        "dw_sales_employee_id AS dw_employee_id",
    )
    customers = join_active_history(customers, model.CUSTOMER_HISTORY)
    customers = lookup(customers, employees, "dw_employee_id", "left")
    orders = read_with_id(
        model.ORDERS, "src_ordernumber AS ordernumber", "orderdate", "dw_customer_id"
    )
    orders = lookup(orders, customers, "dw_customer_id")
    products = read_with_id(
        model.PRODUCTS, "src_productcode AS productcode", "dw_product_line_id"
    )
    products = join_active_history(products, model.PRODUCT_HISTORY)
    products = lookup(
        products, read_with_id(model.PRODUCTLINES, "productline"), "dw_product_line_id"
    )
    details = lookup(warehouse.read("orderdetails"), products, "dw_product_id")
    return lookup(details, orders, "dw_order_id").select(
        "ordernumber",
        "productcode",
        "orderdate",
        "quantityordered",
        "priceeach",
        "productline",
        "msrp",
        "customernumber",
        "creditlimit",
        "employeenumber",
        "officecode",
    )


def _with_employee_number(
    df: DataFrame, employees: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    employee_numbers = employees.select("dw_employee_id", "employeenumber").toDF(
        id_column, output_column
    )
    return lookup(df, employee_numbers, id_column, "left")


def _history_by_natural_key(
    warehouse: Warehouse, history: model.HistorySpec
) -> DataFrame:
    dimension = history.dimension
    key_map = warehouse.read(dimension.name).select(dimension.id_column, *dimension.key)
    key_map = key_map.toDF(dimension.id_column, *dimension.source.key)
    joined = warehouse.read(history.name).join(key_map, dimension.id_column)
    return joined.select(
        *dimension.source.key,
        history.tracked,
        "effective_from_date",
        "effective_to_date",
        ACTIVE_FLAG,
        "create_etl_batch_no",
        "update_etl_batch_no",
        "update_etl_batch_date",
    )
