"""Data access layer for reports, providing fact rows and dimension attributes.

Reports return the same results with ``WarehouseMarts``, which joins the stored star schema, and
``SourceMarts``, which reads the source tables directly without a warehouse. Attributes are added on
demand, so a report runs only the joins it needs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from martsmith.operators.dimensions import Dimension, snapshots_to_scd2
from martsmith.operators.joins import lookup, lookup_as_of
from martsmith.plans.marketplace import dimensions, facts, schema
from martsmith.plans.marketplace.source import Source
from martsmith.sources.folders import materialize
from martsmith.sources.store import Store


@dataclass(frozen=True)
class WarehouseMarts:
    """Marts backed by the warehouse fact tables, with dimension attributes joined on surrogate keys."""

    store: Store

    def sales(self) -> DataFrame:
        return self.store.read(schema.FACT_SALES)

    def fulfillment(self) -> DataFrame:
        return self.store.read(schema.FACT_FULFILLMENT)

    def payments(self) -> DataFrame:
        return self.store.read(schema.FACT_PAYMENTS)

    def reviews(self) -> DataFrame:
        return self.store.read(schema.FACT_REVIEWS)

    def leads(self) -> DataFrame:
        """Return the leads fact with each lead's ``origin`` and ``business_segment``."""
        return self._attach(
            self.store.read(schema.FACT_LEADS),
            schema.DIM_LEAD,
            "origin",
            "business_segment",
        )

    def customer_places(self) -> DataFrame:
        """Return each ``customer_unique_id`` with its ``current_city`` and ``current_state``."""
        return self.with_place(self.store.read(schema.DIM_CUSTOMER), "current")

    def with_customer(self, df: DataFrame) -> DataFrame:
        """Add ``customer_unique_id``."""
        return self._attach(df, schema.DIM_CUSTOMER, "customer_unique_id")

    def with_seller(self, df: DataFrame) -> DataFrame:
        """Add ``seller_id``."""
        return self._attach(df, schema.DIM_SELLER, "seller_id")

    def with_payment_type(self, df: DataFrame) -> DataFrame:
        """Add ``payment_type_code``."""
        return self._attach(df, schema.DIM_PAYMENT_TYPE, "payment_type_code")

    def with_comment(self, df: DataFrame) -> DataFrame:
        """Add the review title, message and ``has_comment``."""
        return self._attach(
            df, schema.DIM_REVIEW_COMMENT, *schema.DIM_REVIEW_COMMENT.key, "has_comment"
        )

    def with_product(self, sales: DataFrame) -> DataFrame:
        """Add ``product_id``, ``category`` and ``product_from_date`` from the product version that was sold."""
        attributes = (
            "product_category_name_english AS category",
            "effective_from_date AS product_from_date",
        )
        return self._attach(sales, schema.DIM_PRODUCT, "product_id", *attributes)

    def with_place(self, df: DataFrame, role: str) -> DataFrame:
        """Add ``<role>_zip``, ``<role>_city`` and ``<role>_state`` for 'origin', 'destination' or 'current'."""
        locations = self.store.read(schema.DIM_LOCATION)
        role_locations = locations.selectExpr(
            f"location_key AS {role}_location_key", *_alias_location_columns(role)
        )
        return lookup(df, role_locations, f"{role}_location_key")

    def _attach(
        self, df: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        dimension_df = self.store.read(dimension).selectExpr(
            dimension.surrogate_key, *attributes
        )
        return lookup(df, dimension_df, dimension.surrogate_key)


@dataclass(frozen=True)
class SourceMarts:
    """Marts computed directly from the source tables.

    Fact rows retain their customer, seller and payment type natural keys, so those need no join.
    """

    source: Source
    stored_orders: DataFrame | None = None

    @classmethod
    def for_two_facts(cls, source: Source) -> "SourceMarts":
        """Create marts for a report that joins two facts, materializing their shared orders once."""
        return cls(source, materialize(source.customer_orders()))

    def sales(self) -> DataFrame:
        return facts.sales(self.source, self._dated_orders())

    def fulfillment(self) -> DataFrame:
        return facts.build_fulfillment_rows(self._dated_orders())

    def payments(self) -> DataFrame:
        return facts.payments(self.source, self._dated_orders())

    def reviews(self) -> DataFrame:
        return facts.filter_after_watermark(facts.reviews(self.source, self._orders()))

    def leads(self) -> DataFrame:
        return facts.filter_after_watermark(facts.leads(self.source))

    def customer_places(self) -> DataFrame:
        return self.with_place(dimensions.build_customers(self.source), "current")

    def with_customer(self, df: DataFrame) -> DataFrame:
        return df

    def with_seller(self, df: DataFrame) -> DataFrame:
        return df

    def with_payment_type(self, df: DataFrame) -> DataFrame:
        return df

    def with_product(self, sales: DataFrame) -> DataFrame:
        snapshots = dimensions.build_product_snapshots(self.source).selectExpr(
            "product_id", "snapshot_date", "product_category_name_english AS category"
        )
        product_versions = snapshots_to_scd2(
            snapshots.distinct(), "product_id", schema.FIRST_DAY
        )
        joined_df = lookup_as_of(
            sales, product_versions, "product_id", "to_date(source_time)"
        )
        return joined_df.selectExpr(
            "* EXCEPT (product_id, category)",
            f"nvl2(category, product_id, '{schema.UNKNOWN_CODE}') AS product_id",
            f"coalesce(category, '{schema.UNKNOWN_CODE}') AS category",
        )

    def with_place(self, df: DataFrame, role: str) -> DataFrame:
        unknown_location = schema.DIM_LOCATION.unknown_member(
            self.source.tables.spark
        ).drop("location_key")
        locations = dimensions.get_canonical_zip_locations(
            dimensions.extract_addresses(self.source).unionByName(unknown_location)
        )
        joined_df = lookup(
            df, locations.selectExpr(*_alias_location_columns(role)), f"{role}_zip"
        )
        return joined_df.fillna(
            {
                f"{role}_{attribute}": schema.DIM_LOCATION.unknown[attribute]
                for attribute in ("city", "state")
            }
        )

    def _orders(self) -> DataFrame:
        return (
            self.source.customer_orders()
            if self.stored_orders is None
            else self.stored_orders
        )

    def _dated_orders(self) -> DataFrame:
        return facts.filter_after_watermark(self._orders(), time="purchase_time")


Marts = WarehouseMarts | SourceMarts


def _alias_location_columns(role: str) -> tuple[str, ...]:
    return (
        f"zip_code_prefix AS {role}_zip",
        f"city AS {role}_city",
        f"state AS {role}_state",
    )
