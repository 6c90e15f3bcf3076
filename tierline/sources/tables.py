"""Warehouse table names and groupings. Names have the form ``layer.table``."""

LAYERS = ("bronze", "silver", "gold")

BRONZE_CUSTOMERS = "bronze.customers_raw"
BRONZE_ORDERS = "bronze.orders_raw"
BRONZE_ORDER_STREAM = "bronze.orders_stream"

# Each record is stored once with its validation result. The clean and quarantine tables are views
# over these validated tables.
VALIDATED_CUSTOMERS = "silver.judged_customers"
VALIDATED_ORDERS = "silver.judged_orders"
CUSTOMERS = "silver.customers"
CUSTOMERS_QUARANTINE = "silver.customers_quarantine"
ORDERS = "silver.orders"
ORDERS_QUARANTINE = "silver.orders_quarantine"
CUSTOMER_CHANGES = "silver.customer_changes"
ORDER_CHANGES = "silver.order_changes"
CUSTOMER_HISTORY = "silver.customer_history"
ROUTED_ORDERS = "silver.routed_orders"
ROUTED_ORDERS_QUARANTINE = "silver.routed_orders_quarantine"

CUSTOMER_SALES = "gold.customer_sales"
CITY_REVENUE = "gold.city_revenue"
DAILY_REVENUE = "gold.daily_revenue"
CUSTOMER_SALES_CHANGES = "gold.customer_sales_changes"
CITY_REVENUE_CHANGES = "gold.city_revenue_changes"
DAILY_REVENUE_CHANGES = "gold.daily_revenue_changes"
DAILY_CITY_REVENUE = "gold.daily_city_revenue"
BUYER_SKETCHES = "gold.buyer_sketches"
REVENUE_FORECAST = "gold.city_revenue_forecast"
QUALITY_REPORT = "gold.data_quality_report"
AUDIT_LOG = "gold.audit_log"
HEALTH_PREDICTIONS = "gold.pipeline_health_predictions"
INCIDENTS = "gold.incidents"
METRIC_ALERTS = "gold.metric_alerts"
LOGIN_ALERTS = "gold.failed_login_alerts"
COUNT_ANOMALIES = "gold.count_anomalies"

FAILURE_MODEL = "models.run_failure_weights"
FAILURE_MODEL_QUALITY = "models.run_failure_quality"
FORECAST_QUALITY = "models.revenue_forecast_quality"
SEGMENT_MODEL = "models.customer_segments"

SERVICE_CUSTOMERS = "service.customers"
SERVICE_ORDERS = "service.orders"
ACTION_LOG = "service.action_log"
REQUEST_OUTCOMES = "service.request_outcomes"
LOGGED_REQUESTS = "service.logged_requests"
WRITE_JOURNAL = "service.write_journal"
STREAMED_ORDERS = "service.streamed_orders"
REJECTED_ORDER_REQUESTS = "service.rejected_order_requests"

BRONZE_TABLES = (BRONZE_CUSTOMERS, BRONZE_ORDERS)
SILVER = (CUSTOMERS, CUSTOMERS_QUARANTINE, ORDERS, ORDERS_QUARANTINE)
QUARANTINE_TABLES = (CUSTOMERS_QUARANTINE, ORDERS_QUARANTINE)
MART_TABLES = (CUSTOMER_SALES, CITY_REVENUE, DAILY_REVENUE)
AUDITED_TABLES = BRONZE_TABLES + SILVER + MART_TABLES


def get_governed_customers_view_name(group: str) -> str:
    """Return the name of the clean customers view with the access policy applied for ``group``."""
    return f"governed.customers_for_{group}"
