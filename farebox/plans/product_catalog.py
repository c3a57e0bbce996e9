"""One current record per product, folded from all descriptions ever fetched.

Documents are stored with their body as a ``VARIANT``: the text is parsed once, and fields are
read by path afterwards.  Unlike a declared schema, a variant tells an absent field from a
cleared one, and a text ``"5"`` from the number 5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_work_dir
from farebox.sources.files import read_table

# Fields of a product, their types, and the JSON types whose values they take.
FIELDS = {
    "title": ("string", "STRING"), "category": ("string", "STRING"), "brand": ("string", "STRING"), "description": ("string", "STRING"),
    "price": ("double", "BIGINT|DECIMAL.*|DOUBLE"), "rating": ("double", "BIGINT|DECIMAL.*|DOUBLE"), "stock": ("bigint", "BIGINT"),
}


def store_documents(docs: DataFrame, path: str, body: str = "body") -> DataFrame:
    """Write documents with their JSON text parsed into a variant, and read them back; broken JSON fails the job.

    Values are stored as they are: split into typed columns, a whole number beside fractions would become a decimal.
    """
    docs.withColumn(body, F.parse_json(body)).write.option("spark.sql.variant.inferShreddingSchema", "false").parquet(path)
    return docs.sparkSession.read.parquet(path)


def is_json_type(value: Column, types: str) -> Column:
    """Whether a variant's value has one of the JSON ``types`` (a pattern); false for an absent one."""
    return F.coalesce(F.regexp_like(F.schema_of_variant(value), F.lit(f"^({types})$")), F.lit(False))


def product_descriptions(documents: DataFrame) -> DataFrame:
    """One row per description of a product with an integer id: ``product_id``, its order and the described fields."""
    elements = F.try_variant_get("body", "$.products", "array<variant>")
    described = documents.select("fetched_at", "doc_id", F.posexplode(elements).alias("position", "product"))
    identity = F.try_variant_get("product", "$.id", "variant")
    return described.where(is_json_type(identity, "BIGINT")).select(
        F.variant_get("product", "$.id", "bigint").alias("product_id"), F.struct("fetched_at", "doc_id", "position").alias("described"), "product")


def product_catalog(documents: DataFrame) -> DataFrame:
    """Each product's fields as the last description that gave or cleared them left them."""
    folded = []
    for name, (kind, types) in FIELDS.items():
        value = F.try_variant_get("product", f"$.{name}", "variant")
        told = is_json_type(value, f"{types}|VOID")
        # A row whose order is null takes no part; a cleared field is a null that does.
        given = F.struct(F.when(is_json_type(value, types), F.try_variant_get("product", f"$.{name}", kind)).alias("value"))
        folded.append(F.max_by(given, F.when(told, F.col("described")))["value"].alias(name))
    return product_descriptions(documents).groupBy("product_id").agg(
        *folded, F.count(F.lit(1)).alias("description_count"), F.max("described.fetched_at").alias("last_seen"))


def run_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every product in the fetched documents."""
    return product_catalog(store_documents(read_table(spark, data_dir, "product_docs"), new_work_dir(spark, "product-documents")))


def _last(name: str, kind: str, types: str) -> str:
    value = f"json_type(product, '$.{name}')"
    return f"""arg_max({{'v': CASE WHEN {value} IN ({types}) THEN CAST(json_extract_string(product, '$.{name}') AS {kind}) END}},
       (fetched_at, doc_id, position)) FILTER ({value} IN ({types}, 'NULL')).v AS {name}"""


_INTEGER, _NUMBER = "'UBIGINT', 'BIGINT'", "'UBIGINT', 'BIGINT', 'DOUBLE'"
PRODUCT_CATALOG_SQL = f"""
WITH elements AS (
  SELECT fetched_at, doc_id, unnest(json_extract(body, '$.products[*]')) AS product,
         generate_subscripts(json_extract(body, '$.products[*]'), 1) AS position
  FROM product_docs
)
SELECT CAST(json_extract_string(product, '$.id') AS BIGINT) AS product_id,
       {", ".join(_last(name, "VARCHAR", "'VARCHAR'") for name in ("title", "category", "brand", "description"))},
       {_last("price", "DOUBLE", _NUMBER)}, {_last("rating", "DOUBLE", _NUMBER)}, {_last("stock", "BIGINT", _INTEGER)},
       count(*) AS description_count, max(fetched_at) AS last_seen
FROM elements WHERE json_type(product, '$.id') IN ({_INTEGER}) GROUP BY 1
"""
