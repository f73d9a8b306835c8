"""Order payment reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsmith.functions.numbers import money_sum, rounded_mean
from martsmith.plans.marketplace.marts import Marts


def payment_type_usage(marts: Marts) -> DataFrame:
    """Return usage, amount and installment metrics per payment type. An order counts under each type it used."""
    return (
        marts.with_payment_type(marts.payments())
        .groupBy("payment_type_code")
        .agg(
            F.expr("count(*) AS transaction_count"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            money_sum("payment_value").alias("total_amount"),
            rounded_mean("payment_installments", 1)
            .cast("double")
            .alias("avg_installments"),
            rounded_mean("payment_value").alias("avg_transaction_value"),
        )
    )


def installment_distribution(marts: Marts, payment_type: str) -> DataFrame:
    """Return transaction count and value by number of installments for a payment type."""
    return (
        marts.with_payment_type(marts.payments())
        .filter(F.col("payment_type_code") == payment_type)
        .groupBy("payment_installments")
        .agg(
            F.expr("count(*) AS transaction_count"),
            money_sum("payment_value").alias("total_value"),
            rounded_mean("payment_value").alias("avg_value"),
        )
    )


def order_payment_balance(marts: Marts) -> DataFrame:
    """Reconcile billed and paid amounts per order. Sales and payments are unioned to avoid join fan-out."""
    charges = marts.sales().selectExpr("order_id", "price + freight_value AS billed")
    payments = marts.payments().selectExpr("order_id", "payment_value AS paid")
    return (
        charges.unionByName(payments, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.expr("count(billed) AS item_count"),
            money_sum("coalesce(billed, 0)").alias("billed_amount"),
            F.expr("count(paid) AS payment_count"),
            money_sum("coalesce(paid, 0)").alias("paid_amount"),
            money_sum("coalesce(paid, -billed)").alias("balance"),
        )
    )
