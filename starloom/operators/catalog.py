"""Seller catalogue flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_catalog(company_products: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Seller listings with the product's name and its category's name.

    Inner joins: listings of unknown products, or of products whose category
    is unknown, are left out.  Names are kept exactly as delivered.  Repeated
    listing rows (exact copies) count once.
    """
    listings = company_products.dropDuplicates(["company_cuit", "product_id"])
    prods = products.select("product_id", "product_name", F.col("product_category").alias("category_id"))
    cats = categories.select("category_id", F.col("category_name").alias("product_category"))
    named = prods.join(cats, "category_id", "inner").drop("category_id")
    return listings.join(named, "product_id", "inner").select(
        "company_cuit", "product_id", "product_name", "product_category", "uom",
        "stock_quantity", "price",
    )
