"""Product shipping measurements."""

from pyspark.sql import DataFrame

from martsmith.operators.dedupe import last_per_key

_PARCEL_EXPRESSIONS = {
    "diagonal_cm": "sqrt(pow(product_length_cm, 2) + pow(product_height_cm, 2) + pow(product_width_cm, 2))",
    "tube_volume_cm3": "pi() * pow(product_width_cm / 2, 2) * product_length_cm",
    "whole_litres": "floor(product_length_cm * product_height_cm * product_width_cm / 1000)",
    "billed_kg": "ceil(product_weight_g / 1000)",
}

# 20! is the largest factorial that fits in a bigint.
_VALID_PHOTO_COUNT = (
    "product_photos_qty BETWEEN 0 AND 20 AND product_photos_qty % 1 = 0"
)


def compute_parcel_measures(snapshots: DataFrame) -> DataFrame:
    """Compute parcel measurements from each product's latest snapshot.

    The measurements are null unless weight, length, height and width are all known.
    """
    return last_per_key(snapshots, ["product_id"], "snapshot_date").selectExpr(
        "product_id",
        "dimensions_complete",
        *(
            f"if(dimensions_complete, {expr}, NULL) AS {name}"
            for name, expr in _PARCEL_EXPRESSIONS.items()
        ),
        f"if({_VALID_PHOTO_COUNT}, factorial(int(product_photos_qty)), NULL) AS photo_orderings",
    )
