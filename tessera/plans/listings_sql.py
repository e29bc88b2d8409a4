"""Reference SQL (DuckDB) for the listing consolidation, over ``listing_rows`` as a view."""

_TITLE = (
    "array_to_string(list_transform(regexp_extract_all({s}, '(\\p{{L}}+|\\P{{L}}+)'), "
    "lambda p: upper(p[1]) || lower(p[2:])), '')"
)
_FIRST_NUMBER = "TRY_CAST(nullif(regexp_extract({s}, '(\\d+(?:\\.\\d+)?)', 1), '') AS DECIMAL(38,10))"
_NO_THOUSANDS = "regexp_replace(regexp_replace({s}, '(\\d),(\\d{{3}})', '\\1\\2', 'g'), '(\\d),(\\d{{3}})', '\\1\\2', 'g')"

PARSED_LISTINGS = f"""
parsed AS (
  SELECT CASE WHEN len(string_split(split_part(source_file, '.', 1), '-')) < 2 THEN 'Unknown'
              ELSE {_TITLE.format(s="replace(string_split(split_part(source_file, '.', 1), '-')[-2], '_', ' ')")}
         END AS category_name,
         coalesce(goods_title_link__jump, goods_title_link) AS product_title,
         coalesce(TRY_CAST(nullif(regexp_extract(rank_title, '(\\d+)', 1), '') AS INTEGER), 0) AS rank,
         coalesce(regexp_replace(rank_sub, '^(?i:top|rated|in)\\s+', ''), 'Unknown') AS rank_category,
         CAST({_FIRST_NUMBER.format(s=_NO_THOUSANDS.format(s="price"))} AS FLOAT) AS price_usd,
         TRY_CAST(floor(CASE WHEN regexp_matches(selling_proposition, '^[^0-9]*\\d+(?:\\.\\d+)?[kK]')
                             THEN {_FIRST_NUMBER.format(s="selling_proposition")} * 1000
                             ELSE {_FIRST_NUMBER.format(s="selling_proposition")} END) AS INTEGER) AS qty_sold,
         CAST(coalesce({_FIRST_NUMBER.format(s="discount")}, 0) AS FLOAT) AS pct_discount,
         CASE WHEN regexp_full_match(trim(color_count), '[+-]?\\d+') THEN TRY_CAST(trim(color_count) AS INTEGER) END
           AS color_count
  FROM listing_rows)
"""

CONSOLIDATE_LISTINGS_SQL = "WITH " + PARSED_LISTINGS + "SELECT DISTINCT * FROM parsed"

LISTING_STAGE_COUNTS_SQL = "WITH " + PARSED_LISTINGS + """
SELECT 'loaded' AS stage, (SELECT count(*) FROM listing_rows) AS row_count, 10 AS column_count
UNION ALL SELECT 'transformed', (SELECT count(*) FROM listing_rows), 8
UNION ALL SELECT 'deduplicated', (SELECT count(*) FROM (SELECT DISTINCT * FROM parsed)), 8
"""
