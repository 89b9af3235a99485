"""Screening of order lines before the fact is built.

Reports lose some lines without a word: the order join drops lines of unknown orders, grouped
product reports drop lines without a categorized product, and sums skip lines without a price or
discount. Screening names these lines and why each is at fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.operators.model import product_dim
from starline.sources.tables import Sources


def screen_order_lines(src: Sources) -> DataFrame:
    """Every order line, repeats included, with ``reasons``: its faults joined by commas, or NULL.

    Faults are ``unknown_order``, ``unknown_product`` (also a product without a known category),
    ``missing_price`` and ``missing_discount``. Zero and negative quantities are corrections, not
    faults, and neither is repetition.
    """
    orders = src.order_headers.select("order_id").distinct().withColumn("known_order", F.lit(True))
    products = product_dim(src).select("product_id").distinct().withColumn("known_product", F.lit(True))
    faults = {
        "unknown_order": F.col("known_order").isNull(),
        "unknown_product": F.col("known_product").isNull(),
        "missing_price": F.col("unit_price").isNull(),
        "missing_discount": F.col("discount").isNull(),
    }
    reasons = F.concat_ws(",", *(F.when(fault, name) for name, fault in faults.items()))
    lines = src.order_details
    return (
        lines.join(products, "product_id", "left")
        .join(orders, "order_id", "left")
        .select(*lines.columns, F.nullif(reasons, F.lit("")).alias("reasons"))
    )
