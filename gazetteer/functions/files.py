"""What a release file's name says: its kind and its region."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_PREFIX = "ADDROB"
HOUSE_PREFIX = "HOUSE"


def region_after(source_file: Column | str, prefix: str) -> Column:
    """The two characters after ``prefix`` in a file name, kept as text."""
    return F.substring(F.col(source_file) if isinstance(source_file, str) else source_file,
                       len(prefix) + 1, 2)


def file_kind(source_file: Column) -> Column:
    """'address' or 'house' from the name's prefix (any case), else NULL."""
    upper = F.upper(source_file)
    return (F.when(upper.startswith(ADDRESS_PREFIX), F.lit("address"))
            .when(upper.startswith(HOUSE_PREFIX), F.lit("house")))


def file_region(source_file: Column) -> Column:
    """Region code of an address or house file; NULL for other names."""
    upper = F.upper(source_file)
    return (F.when(upper.startswith(ADDRESS_PREFIX), region_after(source_file, ADDRESS_PREFIX))
            .when(upper.startswith(HOUSE_PREFIX), region_after(source_file, HOUSE_PREFIX)))
