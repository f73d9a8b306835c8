"""The shop star schema: six dimensions and two fact tables."""

from datetime import date

from martsmith.functions.numbers import MONEY
from martsmith.operators.dimensions import UNKNOWN_KEY, Dimension
from martsmith.sources.table import Table

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2030, 12, 31)

# A null ``effective_end_date`` marks the current version.
_VALIDITY_COLUMNS = {
    "effective_start_date": "timestamp_ntz",
    "effective_end_date": "timestamp_ntz",
}


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


DIM_DATE = Dimension(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        **_string_columns("day_name", "month_name"),
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
        "is_holiday": "boolean",
    },
    key=("full_date",),
)
DIM_CURRENCY = Dimension(
    "dim_currency",
    {
        "currency_key": "bigint",
        "currency_id": "bigint",
        **_string_columns("currency_code", "currency_name"),
    },
    key=("currency_id",),
)
DIM_PAYMENT_METHOD = Dimension(
    "dim_payment_method",
    {
        "payment_method_key": "bigint",
        "method_id": "bigint",
        "method_name": "string",
        "is_active": "boolean",
    },
    key=("method_id",),
    unknown={
        "method_id": UNKNOWN_KEY,
        "method_name": "Unknown / No Payment",
        "is_active": False,
    },
)
DIM_BRANCH = Dimension(
    "dim_branch",
    {
        "branch_key": "bigint",
        "branch_id": "bigint",
        **_string_columns("branch_name", "city", "location_details", "manager_name"),
        **_VALIDITY_COLUMNS,
    },
    key=("branch_id",),
)
DIM_CUSTOMER = Dimension(
    "dim_customer",
    {
        "customer_key": "bigint",
        "user_id": "bigint",
        **_string_columns(
            "full_name", "email", "phone", "address", "preferred_currency_code"
        ),
        **_VALIDITY_COLUMNS,
    },
    key=("user_id",),
)
DIM_PRODUCT = Dimension(
    "dim_product",
    {
        "product_key": "bigint",
        "product_id": "bigint",
        **_string_columns(
            "product_name",
            "brand_name",
            "country_of_origin",
            "category_name",
            "parent_category_name",
        ),
        **_VALIDITY_COLUMNS,
    },
    key=("product_id",),
)

FACT_SALES = Table(
    "fact_sales",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "order_status": "string",
        "date_key": "int",
        "customer_key": "bigint",
        "branch_key": "bigint",
        "currency_key": "bigint",
        "product_key": "bigint",
        "payment_method_key": "bigint",
        "quantity": "int",
        "unit_sale_price_local": MONEY,
        "unit_purchase_price_local": MONEY,
        "sales_amount_local": MONEY,
        "cost_amount_local": MONEY,
        "net_profit_local": MONEY,
        "allocated_tax_amount_local": MONEY,
        "sales_amount_base": MONEY,
        "cost_amount_base": MONEY,
        "net_profit_base": MONEY,
        "order_year": "int",
    },
    key=("order_item_id",),
    partition_by=("order_year",),
)
FACT_INVENTORY_SNAPSHOT = Table(
    "fact_inventory_snapshot",
    {
        "date_key": "int",
        "product_key": "bigint",
        "stock_quantity": "int",
        "min_stock_level": "int",
        "is_below_min_stock": "boolean",
    },
    key=("date_key", "product_key"),
    partition_by=("date_key",),
)

VERSIONED_DIMENSIONS = (DIM_BRANCH, DIM_CUSTOMER, DIM_PRODUCT)
DIMENSIONS = (DIM_DATE, DIM_CURRENCY, DIM_PAYMENT_METHOD, *VERSIONED_DIMENSIONS)
FACTS = (FACT_SALES, FACT_INVENTORY_SNAPSHOT)
