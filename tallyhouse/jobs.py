"""Registry of the jobs that the CLI can run by name.

A job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that write
tables also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.models import (
    cancellation,
    demand,
    recommendations,
    repurchase,
    segments,
)
from tallyhouse.plans import (
    archive,
    audits,
    backfill,
    control,
    ingest,
    integrity,
    keys,
    loads,
    rejects,
    replay,
    run,
    summaries,
)
from tallyhouse.reports import backlog, customers, estimates, finance, products, staff
from tallyhouse.streaming import orders as order_streams
from tallyhouse.streaming import payments as payment_streams
from tallyhouse.streaming import products as product_streams
from tallyhouse.streaming import warehouse as warehouse_stream

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        run.batch_run_end_to_end,
        run.batch_restart_after_stop,
        replay.warehouse_daily_replay,
        replay.warehouse_reload_from_landing,
        ingest.extract_all_to_landing,
        ingest.stage_all_from_landing,
        loads.warehouse_load_all,
        control.batch_open,
        control.batch_close,
        ingest.ingest_offices,
        ingest.ingest_employees,
        ingest.ingest_customers,
        ingest.ingest_payments,
        ingest.ingest_orders,
        ingest.ingest_productlines,
        ingest.ingest_products,
        ingest.ingest_orderdetails,
        loads.load_offices,
        loads.load_employees,
        loads.load_customers,
        loads.load_payments,
        loads.load_orders,
        loads.load_productlines,
        loads.load_products,
        loads.load_orderdetails,
        loads.load_customer_history,
        loads.load_product_history,
        summaries.daily_customer_summary,
        summaries.daily_product_summary,
        summaries.monthly_customer_summary,
        summaries.monthly_product_summary,
        summaries.monthly_customer_rebuild,
        summaries.monthly_product_rebuild,
        summaries.daily_summary_restatement,
        summaries.monthly_product_drift,
        archive.stage_landed_orders,
        archive.stage_landed_customers,
        archive.landing_validation,
        keys.surrogate_key_assignment,
        rejects.lookup_rejects,
        audits.stage_change_detection,
        audits.source_quality_report,
        audits.duplicate_payments,
        audits.missed_changes,
        audits.source_warehouse_reconciliation,
        integrity.warehouse_integrity_check,
        backfill.orders_daily_catch_up,
        backfill.customer_history_backfill,
        backfill.product_history_backfill,
        backfill.customer_attribute_history,
        backfill.order_status_history,
        backfill.late_dimension_retry,
        products.sales_at_historic_prices,
        finance.credit_limit_breaches,
        finance.receivables_aging,
        finance.new_customer_first_payment,
        staff.territory_sales_rollup,
        staff.order_fulfilment_by_office,
        backlog.daily_order_backlog,
        products.top_products_by_line,
        customers.customer_cohort_retention,
        products.product_stock_cover,
        products.product_pair_affinity,
        staff.employee_reporting_chain,
        staff.manager_sales_rollup,
        customers.customer_duplicate_groups,
        payment_streams.stream_landing_to_stage,
        order_streams.stream_orders_upsert,
        product_streams.stream_product_price_history,
        payment_streams.stream_daily_payments,
        order_streams.stream_order_details_join,
        product_streams.stream_monthly_product_sales,
        warehouse_stream.stream_warehouse_load,
        estimates.approx_monthly_product_buyers,
        estimates.approx_order_value_quantiles,
        estimates.approx_hot_keys,
        cancellation.order_cancellation_risk,
        repurchase.customer_repurchase_score,
        demand.product_demand_forecast,
        segments.customer_segments,
        recommendations.product_recommendations,
    )
}
