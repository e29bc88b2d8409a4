"""Catalogue reports against DuckDB reference SQL over the page table."""

import os

import pytest

from tessera.plans import catalog as C
from tessera.plans import catalog_sql as S
from tests.oracle import assert_same_rows

CASES = [
    ("catalog_overview", C.run_catalog_overview, S.CATALOG_OVERVIEW_SQL),
    ("rating_counts", C.run_rating_counts, S.RATING_COUNTS_SQL),
    ("price_tiers", C.run_price_tiers, S.PRICE_TIERS_SQL),
    ("price_histogram", C.run_price_histogram, S.PRICE_HISTOGRAM_SQL),
    ("top_rated_books", C.run_top_rated_books, S.TOP_RATED_BOOKS_SQL),
    ("current_book_catalog", C.run_current_book_catalog, S.CURRENT_BOOK_CATALOG_SQL),
    ("rejected_pages", C.run_rejected_pages, S.REJECTED_PAGES_SQL),
    ("mixed_type_fields", C.run_mixed_type_fields, S.MIXED_TYPE_FIELDS_SQL),
    ("validate_book_records", C.run_validate_book_records, S.VALIDATE_BOOK_RECORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_catalog_matches_sql(spark, data_dir, folder, name, job, sql):
    base = os.path.join(data_dir, folder)
    assert assert_same_rows(job(spark, base), base, sql) > 0
