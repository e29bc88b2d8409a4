"""Reference SQL (DuckDB) for the catalogue reports, over ``book_pages`` as a view.

The catalogue rows are rebuilt from the page text with DuckDB's JSON
functions under the same rules as the Spark jobs. The run-time ingestion
stamp is not part of these results.
"""

from tessera.functions.text import CATALOGUE_BASE_URL

PAGES = r"""
pages AS (
  SELECT path, landed_at, content,
         string_split(path, '/')[-2] AS folder,
         regexp_replace(string_split(path, '/')[-1], '\.[^.]*$', '') AS stem
  FROM book_pages),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(folder, '\d{4}-\d{2}-\d{2}')
                 THEN CAST(TRY_STRPTIME(folder, '%Y-%m-%d') AS DATE) END AS source_date,
         nullif(TRY_CAST(nullif(regexp_extract(stem, '(\d+)', 1), '') AS INTEGER), 0) AS page_number,
         json_valid(content) AS ok_json
  FROM pages),
dated_ok AS (SELECT * FROM dated WHERE source_date IS NOT NULL),
readable AS (SELECT * FROM dated_ok WHERE ok_json AND json_type(content::JSON) = 'ARRAY'),
recs AS (
  SELECT path, landed_at, source_date, page_number,
         unnest(json_transform(content::JSON, '["JSON"]')) AS r,
         unnest(range(CAST(json_array_length(content::JSON) AS BIGINT))) AS position
  FROM readable)
"""

CATALOG = PAGES + rf""",
fields AS (
  SELECT *, coalesce(json_extract_string(r, '$.link'), json_extract_string(r, '$.url')) AS link FROM recs),
cat AS (
  SELECT TRY_CAST(regexp_extract(list_filter(string_split(link, '/'), lambda x: contains(x, '_'))[1], '_([^_]*)$', 1)
                  AS INTEGER) AS book_id,
         json_extract_string(r, '$.title') AS title,
         TRY_CAST(nullif(regexp_replace(json_extract_string(r, '$.price'), '[^0-9.]', '', 'g'), '') AS DOUBLE) AS price,
         CASE json_extract_string(r, '$.rating') WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3
              WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 ELSE 0 END AS rating,
         CASE WHEN contains(lower(json_extract_string(r, '$.availability')), 'in stock') THEN 1 ELSE 0 END
           AS availability,
         '{CATALOGUE_BASE_URL}' || regexp_replace(replace(link, 'catalogue/', ''), '^(\.\./|/)+', '') AS url,
         page_number, source_date, landed_at, position
  FROM fields),
bounds AS (SELECT min(price) AS lo, max(price) AS hi FROM cat),
filt AS (
  SELECT cat.* FROM cat, bounds
  WHERE (lo IS NULL OR lo = hi OR price BETWEEN lo AND hi) AND rating >= 1)
"""

CATALOG_OVERVIEW_SQL = "WITH " + CATALOG + """
SELECT count(*) AS book_count, avg(price) AS avg_price, CAST(avg(rating) AS DOUBLE) AS avg_rating,
       100 * avg(availability) AS pct_in_stock
FROM filt
"""

RATING_COUNTS_SQL = "WITH " + CATALOG + "SELECT rating, count(*) AS book_count FROM filt GROUP BY rating"

PRICE_TIERS_SQL = "WITH " + CATALOG + """
, tiers AS (SELECT * FROM (VALUES ('Budget', 0), ('Mid-Range', 1), ('Premium', 2)) t(tier, i)),
tiered AS (SELECT CASE WHEN price > 0 AND price <= 20 THEN 'Budget' WHEN price > 20 AND price <= 40 THEN 'Mid-Range'
                       WHEN price > 40 THEN 'Premium' END AS tier FROM filt)
SELECT t.tier, count(x.tier) AS book_count FROM tiers t LEFT JOIN tiered x ON x.tier = t.tier GROUP BY t.tier, t.i
"""

PRICE_HISTOGRAM_SQL = "WITH " + CATALOG + """
, priced AS (SELECT price FROM filt WHERE price IS NOT NULL),
pb AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 20 AS w FROM priced),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(20, CAST(floor((price - lo) / w) AS INTEGER) + 1) END AS bin
           FROM priced, pb),
grid AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 21) t(b))
SELECT g.bin, lo + (g.bin - 1) * w AS lower_edge, lo + g.bin * w AS upper_edge,
       (SELECT count(*) FROM binned x WHERE x.bin = g.bin) AS book_count
FROM grid g, pb WHERE lo IS NOT NULL
"""

TOP_RATED_BOOKS_SQL = "WITH " + CATALOG + """
SELECT CAST(row_number() OVER (ORDER BY rating DESC, price DESC NULLS LAST, book_id ASC NULLS LAST, source_date,
                                        page_number NULLS LAST, title) AS INTEGER) AS position,
       title, price, rating, availability, url
FROM filt
ORDER BY rating DESC, price DESC NULLS LAST, book_id ASC NULLS LAST, source_date, page_number NULLS LAST, title
LIMIT 10
"""

CURRENT_BOOK_CATALOG_SQL = "WITH " + CATALOG + """
SELECT book_id, title, price, rating, availability, url, source_date FROM cat
WHERE book_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY source_date DESC, landed_at DESC, position DESC) = 1
"""

REJECTED_PAGES_SQL = "WITH " + PAGES + """
SELECT path, CASE WHEN NOT ok_json THEN 'invalid_json' ELSE 'not_array' END AS reason
FROM dated_ok WHERE NOT ok_json OR json_type(content::JSON) <> 'ARRAY'
"""

_FIELD_TYPES = r"""
, kv AS (SELECT r, unnest(json_keys(r)) AS field FROM recs),
typed AS (
  SELECT field, CASE json_type(r, '$."' || field || '"')
                  WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                  WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN NULL ELSE 'number' END AS json_type
  FROM kv),
mixed AS (
  SELECT field, list_sort(list(DISTINCT json_type)) AS types FROM typed WHERE json_type IS NOT NULL
  GROUP BY field HAVING count(DISTINCT json_type) >= 2)
"""

MIXED_TYPE_FIELDS_SQL = "WITH " + PAGES + _FIELD_TYPES + "SELECT field, types FROM mixed"

_RECORD_FIELDS = ["title", "price", "availability", "rating", "link", "url"]
_TEXT = ",\n         ".join(
    f"CASE WHEN json_type(r, '$.{f}') IS NULL OR json_type(r, '$.{f}') = 'NULL' THEN NULL "
    f"ELSE CAST(json_extract(r, '$.{f}') AS VARCHAR) END AS {f}"
    for f in _RECORD_FIELDS
)
_NULL_ROWS = "\nUNION ALL ".join(
    f"SELECT 'nulls' AS \"check\", '{f}' AS field, CAST(count(*) FILTER (WHERE {f} IS NULL) AS VARCHAR) AS value, "
    f"count(*) FILTER (WHERE {f} IS NULL) AS n FROM six"
    for f in _RECORD_FIELDS
)

VALIDATE_BOOK_RECORDS_SQL = "WITH " + PAGES + _FIELD_TYPES + f"""
, six AS (SELECT {_TEXT} FROM recs),
null_rows AS ({_NULL_ROWS})
SELECT "check", field, value FROM null_rows WHERE n > 0
UNION ALL
SELECT 'duplicates', NULL, CAST(coalesce(sum(c - 1), 0) AS VARCHAR)
FROM (SELECT count(*) AS c FROM six GROUP BY {", ".join(_RECORD_FIELDS)})
UNION ALL
SELECT 'mixed_types', field, array_to_string(types, ',') FROM mixed
"""
