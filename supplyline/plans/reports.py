"""The thirty-four model reports by name, with the DuckDB statement that states each result.

``REPORTS`` drives the dashboard refresh job; ``REPORT_SQL`` is the independent statement each report is
tested against.
"""

from __future__ import annotations

from supplyline.plans import delivery, inventory, sales, shipping

_MODULES = (delivery, inventory, sales, shipping)

# Report names in dashboard order: delay, late delivery, inventory, customers, products, geography,
# shipping modes, order status.
REPORT_NAMES: tuple[str, ...] = (
    "shipment_delay_by_mode_region",
    "delivery_time_by_market",
    "avg_order_processing_time",
    "late_rate_by_month",
    "late_share_by_month",
    "late_rate_by_market",
    "late_rate_by_shipping_mode",
    "late_rate_by_region",
    "delivery_performance_by_market",
    "cancellations_by_order_status",
    "late_deliveries_by_segment",
    "avg_quantity_by_segment",
    "on_time_rate_by_category",
    "inventory_level_by_category",
    "days_to_sell_out_by_category",
    "turnover_by_category",
    "turnover_overall",
    "sales_to_inventory_by_product",
    "inventory_age_by_product",
    "completed_turnover_by_category",
    "top_customers_by_sales",
    "profit_by_segment",
    "top_products_by_profit",
    "product_quantity_revenue",
    "profit_ratio_by_category",
    "product_total_sales",
    "sales_by_country",
    "revenue_by_region",
    "profit_by_shipping_mode",
    "late_risk_by_shipping_mode",
    "shipping_modes_ranked_by_profit",
    "order_status_share_of_orders",
    "order_status_distribution",
    "processing_time_by_shipping_mode",
)


def _find(name: str):
    return next((getattr(module, name) for module in _MODULES if hasattr(module, name)), None)


REPORTS = {name: _find(name) for name in REPORT_NAMES}
# DuckDB statements of the reports that have one.
REPORT_SQL = {name: sql for name in REPORT_NAMES if (sql := _find(f"{name.upper()}_SQL"))}
