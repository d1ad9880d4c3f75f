"""Normalization, validation and parsing of usernames, champion names and version strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Warehouse placeholder for an empty item slot, an unmapped id or a missing lane opponent.
UNKNOWN = "Unknown"


def normalize_name(name: Column | str) -> Column:
    """Normalize an account name by trimming spaces and lowercasing it."""
    return F.lower(F.trim(name))


def is_non_empty(name: Column | str) -> Column:
    """Return a predicate that excludes null and empty names."""
    return _to_column(name) != ""


def is_known(name: Column | str) -> Column:
    """Return a predicate that excludes null and empty names and the 'Unknown' placeholder."""
    return ~_to_column(name).isin("", UNKNOWN)


def extract_patch(version: Column | str) -> Column:
    """Extract the patch (major.minor) from a version, e.g. '14.6' from '14.6.568.1'."""
    return F.substring_index(version, ".", 2)


def patch_sort_key(version: Column | str) -> Column:
    """Return a numeric sort key (14.9 before 14.10), or null if major or minor is not an integer."""
    patch = extract_patch(version)
    parts = F.split(patch, r"\.").try_cast("array<decimal(38,0)>")
    return F.when(patch.rlike(r"\A[0-9]+\.[0-9]+\z"), parts)


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
