"""Column-to-Column text parsers for scraped and exported fields.

All are native Spark expressions (regular expressions, ``try_cast``,
higher-order array functions), so they run inside whole-stage code generation
and never fail a job on bad input: unparseable text gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating words of the catalogue pages and their star counts (case-sensitive).
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

# Public catalogue address that relative book links are resolved against.
CATALOGUE_BASE_URL = "http://books.toscrape.com/catalogue/"


def title_case(s: Column) -> Column:
    """Capitalise the first letter after any non-letter, lower-case the rest.

    ``initcap`` only capitalises after spaces; here the text is split into runs
    of letters and non-letters, and each letter run is capitalised.
    """
    pieces = F.regexp_extract_all(s, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))), "")


def category_from_filename(name: Column) -> Column:
    """Base name up to the first '.', second-last '-' token, '_' to space, title case.

    Fewer than two tokens gives 'Unknown'.
    """
    stem = F.substring_index(name, ".", 1)
    tokens = F.split(stem, "-")
    token = F.when(F.size(tokens) >= 2, F.element_at(tokens, -2))
    return F.coalesce(title_case(F.translate(token, "_", " ")), F.lit("Unknown"))


def first_digits_int(s: Column) -> Column:
    """The first run of digits as an int, else NULL."""
    return F.nullif(F.regexp_extract(s, r"(\d+)", 1), F.lit("")).try_cast("int")


def strip_rank_prefix(s: Column) -> Column:
    """Remove one leading 'top', 'rated' or 'in' (any case) and the spaces after it.

    The word must be followed by whitespace, so 'Inflatables' is kept whole.
    """
    return F.regexp_replace(s, r"^(?i)(top|rated|in)\s+", "")


def first_decimal(s: Column, thousands: bool = True) -> Column:
    """First unsigned decimal number in the text (thousands commas removed first)."""
    text = F.regexp_replace(s, r"(?<=\d),(?=\d{3})", "") if thousands else s
    return F.nullif(F.regexp_extract(text, r"(\d+(?:\.\d+)?)", 1), F.lit("")).try_cast("decimal(38,10)")


def quantity_sold(s: Column) -> Column:
    """First number, times 1000 when 'k' or 'K' directly follows it, truncated to int."""
    number = F.nullif(F.regexp_extract(s, r"(\d+(?:\.\d+)?)", 1), F.lit("")).try_cast("decimal(38,10)")
    # 'k' must follow the first number itself, not a later one.
    thousands = F.regexp_extract(s, r"^[^0-9]*\d+(?:\.\d+)?([kK])", 1) != ""
    scaled = F.when(thousands, number * F.lit(1000)).otherwise(number)
    return F.floor(scaled).try_cast("int")


def integer_text(s: Column) -> Column:
    """The value as an int if the whole (trimmed) text is an integer, else NULL."""
    t = F.trim(s)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def digits_to_price(s: Column) -> Column:
    """Delete everything but digits and '.', read as double; empty or malformed is NULL."""
    cleaned = F.regexp_replace(s, r"[^0-9.]", "")
    return F.when(cleaned != "", cleaned.try_cast("double"))


def rating_from_word(s: Column) -> Column:
    """'One'..'Five' give 1..5 (exact case); anything else, null included, gives 0."""
    pairs = [x for k, v in RATING_WORDS.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), s), F.lit(0)).cast("int")


def in_stock_flag(s: Column) -> Column:
    """1 when the text contains 'in stock' in any case (so does 'Not in stock'), else 0."""
    return F.when(F.lower(s).contains("in stock"), 1).otherwise(0).cast("int")


def id_from_link(s: Column) -> Column:
    """In the first '/'-segment containing '_', the integer after its last '_'."""
    segment = F.try_element_at(F.filter(F.split(s, "/"), lambda p: p.contains("_")), F.lit(1))
    return F.substring_index(segment, "_", -1).try_cast("int")


def absolute_url(link: Column, base: str = CATALOGUE_BASE_URL) -> Column:
    """``base`` + link, with every 'catalogue/' and all leading '../' and '/' removed."""
    relative = F.regexp_replace(F.replace(link, F.lit("catalogue/"), F.lit("")), r"^(\.\./|/)+", "")
    return F.concat(F.lit(base), relative)


def normalize_key(s: Column) -> Column:
    """Trim surrounding whitespace (tabs included) and lower-case."""
    return F.lower(F.regexp_replace(s.cast("string"), r"^\s+|\s+$", ""))


def path_segment(path: Column, index: int) -> Column:
    """The index-th (1-based) '/'-separated segment of a path."""
    return F.try_element_at(F.split(path, "/"), F.lit(index))


def file_stem(path: Column) -> Column:
    """File name of a path without its last extension."""
    name = F.substring_index(path, "/", -1)
    return F.when(name.contains("."), F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)
