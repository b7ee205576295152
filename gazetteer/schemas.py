"""Column lists, widths and result types of the registry tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 39 registry columns of an address record, in file order.
ADDRESS_COLUMNS = [
    "aoid", "aoguid", "parentguid", "previd", "nextid", "formalname", "offname",
    "shortname", "aolevel", "regioncode", "autocode", "areacode", "citycode",
    "ctarcode", "placecode", "plancode", "streetcode", "extrcode", "sextcode",
    "plaincode", "code", "currstatus", "actstatus", "livestatus", "centstatus",
    "operstatus", "ifnsfl", "terrifnsfl", "ifnsul", "terrifnsul", "okato", "oktmo",
    "postalcode", "startdate", "enddate", "updatedate", "normdoc", "cadnum", "divtype",
]

# The 23 columns of a house file record, in file order.
HOUSE_COLUMNS = [
    "houseid", "houseguid", "aoguid", "housenum", "buildnum", "strucnum",
    "strstatus", "eststatus", "statstatus", "ifnsfl", "ifnsul", "terrifnsfl",
    "terrifnsul", "okato", "oktmo", "postalcode", "startdate", "enddate",
    "updatedate", "normdoc", "counter", "cadnum", "divtype",
]

DATE_COLUMNS = ["startdate", "enddate", "updatedate"]

# Declared widths (characters) of the registry's text columns.
TEXT_WIDTHS = {
    "aoid": 36, "aoguid": 36, "parentguid": 36, "previd": 36, "nextid": 36,
    "normdoc": 36, "houseid": 36, "houseguid": 36,
    "offname": 120, "formalname": 120,
    "shortname": 10,
    "regioncode": 2,
    "autocode": 1,
    "areacode": 3, "citycode": 3, "ctarcode": 3, "placecode": 3, "sextcode": 3,
    "streetcode": 4, "plancode": 4, "extrcode": 4,
    "ifnsfl": 4, "ifnsul": 4, "terrifnsfl": 4, "terrifnsul": 4,
    "postalcode": 6,
    "okato": 11, "oktmo": 11,
    "plaincode": 15,
    "code": 17,
    "cadnum": 100,
    "housenum": 20,
    "buildnum": 50, "strucnum": 50,
}

GUID_COLUMNS = ["aoid", "aoguid", "parentguid", "previd", "nextid", "normdoc",
                "houseid", "houseguid"]

# Columns whose excess width sends a record to quarantine instead of the table.
ADDRESS_QUARANTINE_WIDTHS = {c: TEXT_WIDTHS[c] for c in ADDRESS_COLUMNS
                             if c in GUID_COLUMNS or c in ("offname", "formalname", "shortname")}
HOUSE_QUARANTINE_WIDTHS = {c: TEXT_WIDTHS[c] for c in HOUSE_COLUMNS
                           if c in GUID_COLUMNS or c in ("housenum", "buildnum", "strucnum")}

ADDRESS_PART = T.StructType([
    T.StructField("aolevel", T.IntegerType()),
    T.StructField("aoguid", T.StringType()),
    T.StructField("shortname", T.StringType()),
    T.StructField("offname", T.StringType()),
    T.StructField("regioncode", T.StringType()),
])
ADDRESS_PATH = T.ArrayType(ADDRESS_PART)

HOUSE_PART = T.StructType([
    T.StructField("aoguid", T.StringType()),
    T.StructField("housenum", T.StringType()),
    T.StructField("buildnum", T.StringType()),
    T.StructField("strucnum", T.StringType()),
])

# Public columns of every search result.
RESULT_COLUMNS = ["search_name", "addr_strucs", "house_struc"]

# The deepest parent chain a walk accepts; deeper means a cycle.
MAX_DEPTH = 32

# Sort key of a house number that is not plain digits.
CATCH_ALL_HOUSE_KEY = 99999
