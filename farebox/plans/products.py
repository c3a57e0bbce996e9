"""Product documents: JSON arrays of products turned into rows, and mean price per brand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.time import month_start_date
from farebox.operators.aggregate import group_rounded_avg
from farebox.operators.relational import keep_columns, sort_desc
from farebox.sources.files import read_table

# Fields of a product record and their types.
PRODUCT_SCHEMA = "id bigint, title string, category string, brand string, price double, rating double, stock bigint"

# Brand of a product whose record has no brand key.
ABSENT_BRAND = "N/A"


def read_json_records(docs: DataFrame, body_col: str = "body", records_key: str | None = "products") -> DataFrame:
    """One row per element of the array under ``records_key`` (or of a top-level array).

    Keeps the source row's other columns, the element's 0-based ``position``
    and its JSON text ``record``.  A document that is not valid JSON fails the job.
    """
    schema = f"struct<{records_key}:array<string>>" if records_key else "array<string>"
    parsed = F.from_json(F.col(body_col), schema, {"mode": "FAILFAST"})
    arr = parsed.getField(records_key) if records_key else parsed
    others = [c for c in docs.columns if c != body_col]
    return docs.select(*others, F.posexplode(arr).alias("position", "record"))


def product_records(docs: DataFrame) -> DataFrame:
    """Flat product rows; ``brand`` is ``N/A`` when the key is absent and null when it is JSON null."""
    records = read_json_records(docs)
    fields = F.from_json("record", PRODUCT_SCHEMA)
    has_brand = F.array_contains(F.json_object_keys("record"), "brand")
    return records.select(
        "doc_id", F.col("position").cast("bigint").alias("position"),
        fields.id.alias("product_id"), fields.title.alias("title"), fields.category.alias("category"),
        F.when(has_brand, fields.brand).otherwise(F.lit(ABSENT_BRAND)).alias("brand"),
        fields.price.alias("price"), fields.rating.alias("rating"), fields.stock.alias("stock"),
    )


def brand_avg_price(products: DataFrame) -> DataFrame:
    """Mean price per brand rounded to cents, highest first (nulls last)."""
    kept = keep_columns(products, {"brand": "string", "price": "double"})
    return sort_desc(group_rounded_avg(kept, "brand", "price", 2, "avg_price"), ["avg_price"])


def price_observations(docs: DataFrame) -> DataFrame:
    """One price per product and fetch time; the highest document and its last element win."""
    fields = F.from_json("record", "id bigint, price double")
    priced = read_json_records(docs).select(
        "fetched_at", "doc_id", "position", fields.id.alias("product_id"), fields.price.alias("price")
    )
    # The texts NaN and Infinity parse as doubles but are no prices.
    numeric = priced.where(F.col("product_id").isNotNull() & (F.abs("price") < F.lit(float("inf"))))
    return numeric.groupBy("product_id", "fetched_at").agg(F.max_by("price", F.struct("doc_id", "position")).alias("price"))


def _price_starts(prices: DataFrame, within: list[str]) -> DataFrame:
    """Observations whose price differs from the one before them in the same group."""
    before = F.lag("price").over(Window.partitionBy(*within).orderBy("fetched_at"))
    return prices.withColumn("__before", before).where(F.col("__before").isNull() | (F.col("__before") != F.col("price"))).drop("__before")


def price_history(docs: DataFrame) -> DataFrame:
    """Every price a product has had, with the time it held: ``[valid_from, valid_to)``.

    Repeated prices are dropped within each month first, so that a product observed very
    often reaches the window over its whole history with its price changes only.
    """
    monthly = price_observations(docs).withColumn("month", month_start_date("fetched_at"))
    starts = _price_starts(_price_starts(monthly, ["product_id", "month"]), ["product_id"])
    following = F.lead("fetched_at").over(Window.partitionBy("product_id").orderBy("fetched_at"))
    versions = starts.select("product_id", "price", F.col("fetched_at").alias("valid_from"), following.alias("valid_to"))
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def run_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated price history of every product in the fetched documents."""
    return price_history(read_table(spark, data_dir, "product_docs"))


def run_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per product in the fetched product documents."""
    return product_records(read_table(spark, data_dir, "product_docs"))


def run_brand_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean product price per brand, highest first."""
    return brand_avg_price(product_records(read_table(spark, data_dir, "product_docs")))
