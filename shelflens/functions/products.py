"""Derive catalog columns from nested marketplace product records and page paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat_ws,
    format_string,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    sha1,
    substring,
    substring_index,
    transform,
    when,
)

from shelflens.functions.text import strip

# Price fields in order of precedence: size-level first, then product-level. All are in hundredths of a currency unit.
SIZE_PRICE_FIELDS = ("total", "product", "basic")
PRODUCT_PRICE_FIELDS = ("salePriceU", "priceU")

UNKNOWN_BRAND = "unknown"


def extract_price(product: Column) -> Column:
    """Return the first non-null, non-zero price, converted to major currency units."""

    def coalesce_nonzero(record: Column, fields: tuple[str, ...]) -> Column:
        return coalesce(*[when(record[field] != 0, record[field]) for field in fields])

    size_prices = transform(
        product["sizes"],
        lambda size: coalesce_nonzero(size["price"], SIZE_PRICE_FIELDS),
    )
    return (
        coalesce(
            get(array_compact(size_prices), 0),
            coalesce_nonzero(product, PRODUCT_PRICE_FIELDS),
        )
        / 100
    )


def extract_color_names(product: Column) -> Column:
    """Return the product's color names, excluding nulls and empty strings."""
    return coalesce(
        F.filter(product["colors"]["name"], lambda name: name != ""), array()
    )


def catalog_columns(product: Column, category: Column) -> list[Column]:
    """Flatten a nested product struct into the twelve catalog columns."""
    colors = extract_color_names(product)
    return [
        product["id"].alias("nm_id"),
        product["name"].alias("name"),
        product["brand"].alias("brand"),
        category.alias("category"),
        product["subjectId"].alias("subject_id"),
        extract_price(product).alias("price"),
        coalesce(product["reviewRating"], product["rating"], lit(0.0)).alias("rating"),
        coalesce(product["feedbacks"], lit(0)).alias("n_reviews"),
        coalesce(product["pics"], lit(0)).alias("n_photos"),
        array_join(colors, "; ").alias("colors"),
        F.size(colors).alias("n_colors"),
        product["supplier"].alias("supplier"),
    ]


def clean_brand(brand: Column | str) -> Column:
    return coalesce(nullif(strip(brand), lit("")), lit(UNKNOWN_BRAND))


def title_length(name: Column | str) -> Column:
    return coalesce(length(name), lit(0))


def search_folder(
    category: str = "category",
    query_text: str = "query_text",
    sort_order: str = "sort_order",
) -> Column:
    """Return the directory for a search's pages: ``<category>/<first ten hex digits of SHA-1(query|sort)>``."""
    return concat_ws(
        "/", category, substring(sha1(concat_ws("|", query_text, sort_order)), 1, 10)
    )


def page_path(folder: Column | str, page_no: Column | str) -> Column:
    return format_string("%s/page_%03d.json", folder, page_no)


def page_folder(path: Column | str) -> Column:
    return substring_index(path, "/", 2)


def page_category(path: Column | str) -> Column:
    return substring_index(path, "/", 1)


def page_tag(path: Column | str) -> Column:
    return substring_index(page_folder(path), "/", -1)


def page_number(path: Column | str) -> Column:
    return regexp_extract(path, r"/page_([0-9]+)\.json$", 1).try_cast("int")
