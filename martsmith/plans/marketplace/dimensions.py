"""Build and incrementally load the marketplace dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsmith.functions.numbers import (
    label_range,
    finite_or_null,
    parse_flag,
    parse_number,
)
from martsmith.functions.text import code_to_label, strip, map_value
from martsmith.operators.dedupe import first_per_key, last_per_key
from martsmith.operators.dimensions import (
    UNKNOWN_KEY,
    build_calendar,
    insert_members,
    merge_snapshots,
    upsert_members,
    lookup_surrogate_key,
)
from martsmith.operators.joins import lookup, union_all
from martsmith.operators.numbering import max_assigned_id, number_rows
from martsmith.operators.quarantine import find_incomplete_rows
from martsmith.plans.marketplace import schema
from martsmith.plans.marketplace.source import (
    CUSTOMERS,
    PAYMENTS,
    PRODUCT_MEASURES,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Source,
)
from martsmith.sources.store import Store

# Maps the source's unaccented city names, lowercased, to their canonical spelling.
CITY_SPELLINGS = {"sao paulo": "São Paulo", "sao": "São"}

# English names of the categories that the source doesn't translate.
CATEGORY_TRANSLATIONS = {
    "pc_gamer": "Gaming PC",
    "portateis_cozinha_e_preparadores_de_alimentos": "Portable Kitchen & Food Preparers",
}

# Bands for a lead's self-reported values: the middle band's bounds, followed by the three labels.
CATALOG_SIZE_BANDS = (50, 500, ("< 50", "50 - 500", "> 500"))
REVENUE_BANDS = (10_000, 50_000, ("< $10k", "$10k - $50k", "> $50k"))

PARCEL_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

_ADDRESS_COLUMNS = {
    CUSTOMERS: ("customer_zip_code_prefix", "customer_city", "customer_state"),
    SELLERS: ("seller_zip_code_prefix", "seller_city", "seller_state"),
}


def build_dates(spark: SparkSession) -> DataFrame:
    """Build the date dimension. Weeks start with Sunday as day 0."""
    return build_calendar(spark, schema.FIRST_DAY, schema.LAST_DAY).selectExpr(
        "*",
        "dayofweek(full_date) - 1 AS day_of_week",
        "dayofmonth(full_date) AS day_of_month",
        "month(full_date) AS month",
        "dayname(full_date) IN ('Sat', 'Sun') AS is_weekend",
    )


def build_payment_types(source: Source) -> DataFrame:
    """Return each distinct payment type code with a readable label."""
    codes = (
        source.raw(PAYMENTS)
        .selectExpr("payment_type AS payment_type_code")
        .dropna()
        .distinct()
    )
    return codes.withColumn("payment_type_desc", code_to_label("payment_type_code"))


def extract_addresses(source: Source) -> DataFrame:
    """Return complete customer and seller addresses with normalized city names, including duplicates."""
    raw_addresses = union_all(
        source.raw(table).select(*columns).toDF(*schema.DIM_LOCATION.key)
        for table, columns in _ADDRESS_COLUMNS.items()
    )
    addresses = raw_addresses.dropna().withColumn("city", strip("city"))
    return addresses.withColumn(
        "city", F.coalesce(map_value(F.lower("city"), CITY_SPELLINGS), "city")
    )


def incomplete_addresses(source: Source) -> DataFrame:
    """Return quarantine rows for customers and sellers with a missing address field."""
    return union_all(
        find_incomplete_rows(table, source.raw(table), columns)
        for table, columns in _ADDRESS_COLUMNS.items()
    )


def get_canonical_zip_locations(locations: DataFrame) -> DataFrame:
    """Return the canonical location for lookups on each zip prefix: the first by city, then state."""
    return first_per_key(locations, ["zip_code_prefix"], "city", "state")


def with_location_key(df: DataFrame, locations: DataFrame, role: str) -> DataFrame:
    """Add ``<role>_location_key`` by looking up ``<role>_zip`` in the location dimension."""
    location_keys = get_canonical_zip_locations(locations).selectExpr(
        f"zip_code_prefix AS {role}_zip", f"location_key AS {role}_location_key"
    )
    return lookup_surrogate_key(
        df, location_keys, f"{role}_zip", f"{role}_location_key"
    )


def build_customers(
    source: Source, extra_customers: DataFrame | None = None
) -> DataFrame:
    """Return one row per customer visible in the source or in ``extra_customers``, with their all-time maximum zip."""
    by_customer = source.touched(
        CUSTOMERS, "customer_unique_id", extra_customers
    ).groupBy("customer_unique_id")
    return by_customer.agg(F.expr("max(customer_zip_code_prefix) AS current_zip"))


def build_sellers(source: Source) -> DataFrame:
    """Return one row per seller, enriched with attributes from their latest closed deal."""
    latest_deals = last_per_key(
        source.closed_leads(), ["seller_id"], "received_at", "mql_id"
    )
    return (
        source.raw(SELLERS)
        .selectExpr("seller_id", "seller_zip_code_prefix AS current_zip")
        .join(
            latest_deals.select(
                "seller_id", "business_segment", "lead_type", "business_type"
            ),
            "seller_id",
            "left",
        )
    )


def leads(source: Source) -> DataFrame:
    """Return one row per qualified lead with its deal attributes, banding declared catalog size and revenue."""
    enriched_leads = source.leads().withColumns(
        {
            "has_company": parse_flag("has_company"),
            "has_gtin": parse_flag("has_gtin"),
            "catalog_size_band": label_range(
                parse_number("declared_product_catalog_size"), *CATALOG_SIZE_BANDS
            ),
            "revenue_band": label_range(
                parse_number("declared_monthly_revenue"), *REVENUE_BANDS
            ),
        }
    )
    return enriched_leads.select(
        *(name for name in schema.DIM_LEAD.columns if name != "lead_key")
    )


def build_product_snapshots(source: Source) -> DataFrame:
    """Return all product snapshot rows with missing category names filled in, including duplicates."""
    category = F.expr("nullif(product_category_name, '')")
    category_en = F.coalesce(
        "product_category_name_english",
        map_value(category, CATEGORY_TRANSLATIONS),
        category,
    )
    snapshots = source.raw(PRODUCTS).select(
        "product_id",
        "snapshot_date",
        F.coalesce(category, F.lit(schema.UNKNOWN_CODE)).alias("product_category_name"),
        F.when(category.isNull(), schema.UNKNOWN_CODE)
        .otherwise(category_en)
        .alias("product_category_name_english"),
        *(
            finite_or_null(source_column).alias(measure)
            for measure, source_column in PRODUCT_MEASURES.items()
        ),
    )
    all_positive = " AND ".join(f"{measure} > 0" for measure in PARCEL_MEASURES)
    return snapshots.withColumn(
        "dimensions_complete", F.expr(f"({all_positive}) IS TRUE")
    )


def load_dates(source: Source, store: Store) -> None:
    """Populate the date dimension if it has no dates, and add the Unknown member if it is missing."""
    has_dates = has_unknown = False
    if store.exists(schema.DIM_DATE):
        is_unknown = f"date_key = {UNKNOWN_KEY}"
        existing_dates = store.read(schema.DIM_DATE)
        has_dates, has_unknown = existing_dates.selectExpr(
            f"any(NOT {is_unknown})", f"any({is_unknown})"
        ).first()
    missing_members = (
        [] if has_dates else [schema.DIM_DATE.conform(build_dates(store.spark))]
    )
    missing_members += (
        [] if has_unknown else [schema.DIM_DATE.unknown_member(store.spark)]
    )
    if missing_members:
        store.append(schema.DIM_DATE, union_all(missing_members))


def load_payment_types(source: Source, store: Store) -> None:
    """Upsert payment types and their labels."""
    upsert_members(store, schema.DIM_PAYMENT_TYPE, build_payment_types(source))


def load_locations(source: Source, store: Store) -> None:
    """Insert normalized addresses that are not yet in the location dimension."""
    insert_members(store, schema.DIM_LOCATION, extract_addresses(source).distinct())


def load_review_comments(source: Source, store: Store) -> None:
    """Insert new (title, message) pairs. Matching is null-safe, and null is distinct from ''."""
    comments = source.raw(REVIEWS).select(*schema.DIM_REVIEW_COMMENT.key).distinct()
    has_comment = F.expr(
        "(review_comment_title != '' OR review_comment_message != '') IS TRUE"
    )
    insert_members(
        store,
        schema.DIM_REVIEW_COMMENT,
        comments.withColumn("has_comment", has_comment),
    )


def load_customers(source: Source, store: Store) -> None:
    """Upsert customers with their current location key. Locations must be loaded first.

    A customer with no new source record is also updated when the canonical location for their zip changes.
    """
    locations = store.read(schema.DIM_LOCATION)
    canonical_keys = get_canonical_zip_locations(locations).selectExpr(
        f"nullif(location_key, {UNKNOWN_KEY}) AS current_location_key"
    )
    stale_customers = lookup(
        store.read(schema.DIM_CUSTOMER),
        canonical_keys,
        "current_location_key",
        "left_anti",
    )
    customers = with_location_key(
        build_customers(source, stale_customers), locations, "current"
    ).drop("current_zip")
    upsert_members(store, schema.DIM_CUSTOMER, customers)


def load_sellers(source: Source, store: Store) -> None:
    """Upsert sellers. Locations must be loaded first."""
    sellers = with_location_key(
        build_sellers(source), store.read(schema.DIM_LOCATION), "current"
    ).drop("current_zip")
    upsert_members(store, schema.DIM_SELLER, sellers)


def load_leads(source: Source, store: Store) -> None:
    """Upsert leads, updating those whose deal has changed."""
    upsert_members(store, schema.DIM_LEAD, leads(source))


def load_products(source: Source, store: Store) -> None:
    """Merge unprocessed snapshots into the SCD Type 2 product dimension."""
    merge_snapshots(
        store, schema.DIM_PRODUCT, build_product_snapshots(source), schema.FIRST_DAY
    )


def assign_customer_keys(source: Source, store: Store, load_no: int) -> None:
    """Assign the next sequential surrogate keys to new customers, ordered by ``customer_unique_id``."""
    key_map = store.read(schema.CUSTOMER_KEYS)
    new_ids = (
        build_customers(source)
        .select("customer_unique_id")
        .join(key_map, "customer_unique_id", "left_anti")
    )
    new_keys = number_rows(
        new_ids,
        ["customer_unique_id"],
        "customer_key",
        max_assigned_id(key_map, "customer_key") + 1,
    )
    store.append(schema.CUSTOMER_KEYS, new_keys.withColumn("load_no", F.lit(load_no)))


LOADERS = {
    schema.DIM_DATE: load_dates,
    schema.DIM_PAYMENT_TYPE: load_payment_types,
    schema.DIM_LOCATION: load_locations,
    schema.DIM_REVIEW_COMMENT: load_review_comments,
    schema.DIM_CUSTOMER: load_customers,
    schema.DIM_SELLER: load_sellers,
    schema.DIM_LEAD: load_leads,
    schema.DIM_PRODUCT: load_products,
}
