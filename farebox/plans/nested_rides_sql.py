"""Reference SQL (DuckDB dialect) for nested rides and product documents."""

_FLAT = """record_hash, vendor_name, "time".pickup AS time__pickup, "time".dropoff AS time__dropoff,
       coordinates."start".lon AS coordinates__start__lon, coordinates."start".lat AS coordinates__start__lat,
       coordinates."end".lon AS coordinates__end__lon, coordinates."end".lat AS coordinates__end__lat"""

NORMALIZE_RIDES_ROOT_VALUES_SQL = f"SELECT {_FLAT}, updated_at FROM nested_rides"

LATEST_RIDES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_hash ORDER BY updated_at DESC) AS rn FROM nested_rides
) WHERE rn = 1
"""

RIDES_MERGE_UPSERT_SQL = f"SELECT {_FLAT}, passengers, updated_at FROM ({LATEST_RIDES_SQL})"

PASSENGER_RATING_BY_VENDOR_SQL = f"""
WITH r AS (
  SELECT vendor_name,
         coalesce(len(passengers), 0) AS n,
         coalesce(len(list_filter(passengers, lambda x: x.rating IS NOT NULL)), 0) AS k,
         coalesce(list_sum(list_transform(list_filter(passengers, lambda x: x.rating IS NOT NULL), lambda x: x.rating)), 0.0) AS s
  FROM ({LATEST_RIDES_SQL})
)
SELECT vendor_name, count(*) AS rides, CAST(sum(n) AS BIGINT) AS passengers, CAST(sum(k) AS BIGINT) AS rated_passengers,
       CASE WHEN sum(k) > 0 THEN sum(s) / sum(k) END AS avg_rating
FROM r GROUP BY vendor_name
"""

PRODUCT_RECORDS_SQL = """
WITH a AS (SELECT doc_id, CAST(json_extract(body, '$.products') AS JSON[]) AS arr FROM product_docs),
e AS (SELECT doc_id, generate_subscripts(arr, 1) - 1 AS position, unnest(arr) AS rec FROM a)
SELECT doc_id, CAST(position AS BIGINT) AS position, TRY_CAST(rec->>'id' AS BIGINT) AS product_id,
       rec->>'title' AS title, rec->>'category' AS category,
       CASE WHEN json_exists(rec, '$.brand') THEN rec->>'brand' ELSE 'N/A' END AS brand,
       TRY_CAST(rec->>'price' AS DOUBLE) AS price, TRY_CAST(rec->>'rating' AS DOUBLE) AS rating,
       TRY_CAST(rec->>'stock' AS BIGINT) AS stock
FROM e
"""

BRAND_AVG_PRICE_SQL = f"""
SELECT brand, round(avg(price), 2) AS avg_price FROM ({PRODUCT_RECORDS_SQL}) GROUP BY brand
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH observed AS (
  SELECT product_id, fetched_at, arg_max(price, (doc_id, position)) AS price
  FROM ({PRODUCT_RECORDS_SQL}) JOIN product_docs USING (doc_id)
  WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id, fetched_at
), marked AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at) AS before FROM observed
), starts AS (SELECT * FROM marked WHERE before IS DISTINCT FROM price)
SELECT product_id, price, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY product_id ORDER BY fetched_at) IS NULL AS is_current
FROM starts
"""

# Child rows without their opaque ids: list position, name and rating per passenger.
NORMALIZE_RIDES_PASSENGERS_VALUES_SQL = """
WITH e AS (SELECT generate_subscripts(passengers, 1) - 1 AS _list_idx, unnest(passengers) AS p FROM nested_rides)
SELECT CAST(_list_idx AS BIGINT) AS _list_idx, p.name AS name, p.rating AS rating FROM e
"""
