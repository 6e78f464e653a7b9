"""Expressions for labels and page URL paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column

PRODUCT_PAGE_PREFIX = "/p/"


def normalize_label(label: ColumnOrName) -> Column:
    """Normalize a label by trimming spaces, applying Unicode NFC and lowercasing independently of locale."""
    # Spark has no built-in Unicode normalization function, so call its bundled ICU library.
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    nfc_label = F.reflect(normalizer, F.lit("compose"), F.trim(label), F.lit(False))
    lowercase_label = F.collate(F.lower(F.collate(nfc_label, "UNICODE")), "UTF8_BINARY")
    return F.when(as_column(label).isNotNull(), lowercase_label)


def is_product_page(page: ColumnOrName = "page") -> Column:
    """Return true where the path starts with the product page prefix."""
    return as_column(page).startswith(PRODUCT_PAGE_PREFIX)


def extract_product(page: ColumnOrName = "page") -> Column:
    """Extract the product from a product page path by taking everything after the prefix."""
    return F.substr(page, F.lit(len(PRODUCT_PAGE_PREFIX) + 1))
