"""The marketplace star schema: eight dimensions and five fact tables.

Every fact table also stores ``source_time``, the event time used for its watermark, and is partitioned
by the year of that timestamp.
"""

from datetime import date

from martsmith.functions.numbers import MONEY
from martsmith.operators.dimensions import UNKNOWN_KEY, Dimension
from martsmith.plans.marketplace.source import MILESTONES, PRODUCT_MEASURES
from martsmith.sources.table import Table

# Inclusive range of the date dimension. A product's first version is effective from FIRST_DAY.
FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2020, 12, 31)

UNKNOWN_CODE = "UNKNOWN"

DIM_DATE = Dimension(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day_of_week": "int",
        "day_of_month": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
    },
    key=("full_date",),
    unknown={"month_name": "Unknown"},
)
DIM_PAYMENT_TYPE = Dimension(
    "dim_payment_type",
    {
        "payment_type_key": "bigint",
        "payment_type_code": "string",
        "payment_type_desc": "string",
    },
    key=("payment_type_code",),
    unknown={"payment_type_code": UNKNOWN_CODE, "payment_type_desc": "Unknown"},
)
DIM_LOCATION = Dimension(
    "dim_location",
    {
        "location_key": "bigint",
        "zip_code_prefix": "int",
        "city": "string",
        "state": "string",
    },
    key=("zip_code_prefix", "city", "state"),
    unknown={"zip_code_prefix": 0, "city": "Unknown", "state": "Unknown"},
)
DIM_REVIEW_COMMENT = Dimension(
    "dim_review_comment",
    {
        "review_comment_key": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "has_comment": "boolean",
    },
    key=("review_comment_title", "review_comment_message"),
    unknown={
        "review_comment_title": "Unknown",
        "review_comment_message": "No Comment",
        "has_comment": False,
    },
)
DIM_CUSTOMER = Dimension(
    "dim_customer",
    {
        "customer_key": "bigint",
        "customer_unique_id": "string",
        "current_location_key": "bigint",
    },
    key=("customer_unique_id",),
)
DIM_SELLER = Dimension(
    "dim_seller",
    {
        "seller_key": "bigint",
        "seller_id": "string",
        "business_segment": "string",
        "lead_type": "string",
        "business_type": "string",
        "current_location_key": "bigint",
    },
    key=("seller_id",),
    unknown={
        **dict.fromkeys(
            ("seller_id", "business_segment", "lead_type", "business_type"),
            UNKNOWN_CODE,
        ),
        "current_location_key": UNKNOWN_KEY,
    },
)
DIM_LEAD = Dimension(
    "dim_lead",
    {
        "lead_key": "bigint",
        "mql_id": "string",
        "landing_page_id": "string",
        "origin": "string",
        "business_segment": "string",
        "lead_type": "string",
        "lead_behaviour_profile": "string",
        "has_company": "boolean",
        "has_gtin": "boolean",
        "average_stock": "string",
        "business_type": "string",
        "catalog_size_band": "string",
        "revenue_band": "string",
    },
    key=("mql_id",),
)
DIM_PRODUCT = Dimension(
    "dim_product",
    {
        "product_key": "bigint",
        "product_id": "string",
        "product_category_name": "string",
        "product_category_name_english": "string",
        **dict.fromkeys(PRODUCT_MEASURES, "double"),
        "effective_from_date": "date",
        "effective_to_date": "date",
        "is_current": "boolean",
        "dimensions_complete": "boolean",
        "snapshot_date": "date",
    },
    key=("product_id", "effective_from_date"),
    unknown={
        **dict.fromkeys(
            ("product_id", "product_category_name", "product_category_name_english"),
            UNKNOWN_CODE,
        ),
        "effective_from_date": FIRST_DAY,
        "is_current": False,
        "dimensions_complete": False,
    },
)

# Gapless customer keys for downstream consumers that need them. The dimension's surrogate keys may have gaps.
CUSTOMER_KEYS = Table(
    "customer_keys",
    {"customer_unique_id": "string", "customer_key": "bigint", "load_no": "int"},
    key=("customer_unique_id",),
)

# Fact rows are mostly random identifiers, which compress poorly with the default codec.
FACT_CODEC = "zstd"


def _define_fact_table(
    name: str, key_columns: dict[str, str], columns: dict[str, str]
) -> Table:
    time_columns = {"source_time": "timestamp_ntz", "source_year": "int"}
    return Table(
        name,
        {**key_columns, **columns, **time_columns},
        tuple(key_columns),
        ("source_year",),
        {"compression": FACT_CODEC},
    )


FACT_SALES = _define_fact_table(
    "fact_sales",
    {"order_id": "string", "order_item_id": "bigint"},
    {
        "purchase_date_key": "int",
        "order_customer_id": "string",
        "customer_key": "bigint",
        "seller_key": "bigint",
        "product_key": "bigint",
        "origin_location_key": "bigint",
        "destination_location_key": "bigint",
        "price": MONEY,
        "freight_value": MONEY,
    },
)
FACT_FULFILLMENT = _define_fact_table(
    "fact_fulfillment",
    {"order_id": "string"},
    {
        "customer_key": "bigint",
        "destination_location_key": "bigint",
        "order_status": "string",
        **{f"{milestone}_date_key": "int" for milestone in MILESTONES},
        "days_to_carrier": "int",
        "days_to_customer": "int",
        "days_late": "int",
        "is_delivered": "boolean",
        "is_on_time": "boolean",
    },
)
FACT_PAYMENTS = _define_fact_table(
    "fact_payments",
    {"order_id": "string", "payment_sequential": "bigint"},
    {
        "customer_key": "bigint",
        "payment_type_key": "bigint",
        "payment_installments": "int",
        "payment_value": MONEY,
        "is_zero_value": "boolean",
    },
)
FACT_REVIEWS = _define_fact_table(
    "fact_reviews",
    {"review_id": "string", "order_id": "string"},
    {
        "customer_key": "bigint",
        "review_creation_date_key": "int",
        "review_answer_date_key": "int",
        "review_score": "int",
        "review_comment_key": "bigint",
    },
)
FACT_LEADS = _define_fact_table(
    "fact_leads",
    {"mql_id": "string"},
    {
        "lead_key": "bigint",
        "first_contact_date_key": "int",
        "won_date_key": "int",
        "seller_key": "bigint",
        "is_closed": "boolean",
        "days_to_close": "int",
        "declared_product_catalog_size": "double",
        "declared_monthly_revenue": "double",
    },
)

DIMENSIONS = (
    DIM_DATE,
    DIM_PAYMENT_TYPE,
    DIM_LOCATION,
    DIM_REVIEW_COMMENT,
    DIM_CUSTOMER,
    DIM_SELLER,
    DIM_LEAD,
    DIM_PRODUCT,
)
FACTS = (FACT_SALES, FACT_FULFILLMENT, FACT_PAYMENTS, FACT_REVIEWS, FACT_LEADS)
