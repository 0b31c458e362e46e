"""Cleaning and normalization of taxon names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    reflect,
    regexp_replace,
    substring,
    trim,
    when,
)

WHITESPACE_PATTERN = "[ \t\r\n\N{NO-BREAK SPACE}]+"

# Normalized placeholder values that sources use for a missing name.
PLACEHOLDERS = ["", "na", "null"]


def clean_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, then collapse and trim whitespace.

    Spark SQL has no normalization function, so this calls the bundled ICU library via reflection.
    The call is slow and is skipped for ASCII names, which don't need it.
    """
    nfc_name = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), name, lit(False)
    )
    nfc_name = when(octet_length(name) > length(name), nfc_name).otherwise(name)
    return trim(regexp_replace(nfc_name, WHITESPACE_PATTERN, " "))


def normalize_name(name: Column) -> Column:
    """Clean and lowercase a name. The collation makes this independent of the JVM's locale."""
    return collate(lower(collate(clean_name(name), "UNICODE")), "UTF8_BINARY")


def canonicalize_name(name: Column) -> Column:
    """Normalize a taxon name and capitalize its first letter. Placeholders become null."""
    normalized = normalize_name(name)
    capitalized = overlay(normalized, initcap(substring(normalized, 1, 1)), 1, 1)
    return when(~normalized.isin(PLACEHOLDERS), capitalized)
