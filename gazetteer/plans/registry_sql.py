"""Reference SQL (DuckDB dialect) for the registry's derived tables.

Written independently of the DataFrame code, directly from the rules, over
the raw tables registered as views under their own names.  Tests run it next
to the Spark jobs and compare the results.  ``REGISTRY_CTES`` defines, as
common table expressions: ``address_load``, ``house_load``, ``dict`` (first
dictionary entry per abbreviation), ``active``, ``nodes`` (active rows with
their formatted part), ``closure``, ``paths``, ``address_search``,
``house_dedup`` and ``house_search``.
"""

_DATES = """
    CASE WHEN startdate = '1000-00-00' THEN DATE '1970-01-01' ELSE CAST(startdate AS DATE) END AS startdate,
    CASE WHEN enddate = '1000-00-00' THEN DATE '1970-01-01' ELSE CAST(enddate AS DATE) END AS enddate,
    CASE WHEN updatedate = '1000-00-00' THEN DATE '1970-01-01' ELSE CAST(updatedate AS DATE) END AS updatedate"""

HOUSE_LABEL_SQL_EXPR = """CASE WHEN housenum IS NULL OR housenum = '' THEN ''
      ELSE 'д ' || housenum
        || CASE WHEN buildnum IS NULL OR buildnum = '' THEN '' ELSE ' к ' || buildnum END
        || CASE WHEN strucnum IS NULL OR strucnum = '' THEN '' ELSE ' стр ' || strucnum END END"""

HOUSE_SORT_SQL_EXPR = """CASE WHEN regexp_full_match(housenum, '[0-9]+')
           AND TRY_CAST(housenum AS HUGEINT) <= 2147483647
      THEN CAST(housenum AS INTEGER) ELSE 99999 END"""

REGISTRY_CTES = f"""
WITH RECURSIVE
bad_files AS (
  SELECT DISTINCT release_id, source_file FROM addrobj
  WHERE NOT is_deleted AND (regioncode IS NULL OR regioncode <> substr(source_file, 7, 2))
),
address_load AS (
  SELECT aoid, aoguid, parentguid, previd, nextid, formalname, offname, shortname, aolevel, regioncode,
    autocode, areacode, citycode, ctarcode, placecode, plancode, streetcode, extrcode, sextcode,
    plaincode, code, currstatus, actstatus, livestatus, centstatus, operstatus, ifnsfl, terrifnsfl,
    ifnsul, terrifnsul, okato, oktmo, postalcode, {_DATES}, normdoc, cadnum, divtype, release_id
  FROM addrobj a
  WHERE NOT is_deleted
    AND NOT EXISTS (SELECT 1 FROM bad_files b WHERE b.release_id = a.release_id AND b.source_file = a.source_file)
    AND NOT (livestatus IS NOT NULL AND actstatus IS NOT NULL AND livestatus <> 1 AND actstatus <> 1)
    AND coalesce(length(aoid), 0) <= 36 AND coalesce(length(aoguid), 0) <= 36
    AND coalesce(length(parentguid), 0) <= 36 AND coalesce(length(previd), 0) <= 36
    AND coalesce(length(nextid), 0) <= 36 AND coalesce(length(normdoc), 0) <= 36
    AND coalesce(length(offname), 0) <= 120 AND coalesce(length(formalname), 0) <= 120
    AND coalesce(length(shortname), 0) <= 10
),
house_load AS (
  SELECT houseid, houseguid, aoguid, housenum, buildnum, strucnum, strstatus, eststatus, statstatus,
    ifnsfl, ifnsul, terrifnsfl, terrifnsul, okato, oktmo, postalcode, {_DATES}, normdoc, counter,
    cadnum, divtype, substr(source_file, 6, 2) AS regioncode, release_id
  FROM house
  WHERE NOT is_deleted
    AND coalesce(length(houseid), 0) <= 36 AND coalesce(length(houseguid), 0) <= 36
    AND coalesce(length(aoguid), 0) <= 36 AND coalesce(length(normdoc), 0) <= 36
    AND coalesce(length(housenum), 0) <= 20 AND coalesce(length(buildnum), 0) <= 50
    AND coalesce(length(strucnum), 0) <= 50
),
dict AS (
  SELECT scname, level AS dict_level, socrname AS dict_socrname
  FROM (SELECT *, row_number() OVER (PARTITION BY scname ORDER BY recno) AS rn FROM socrbase)
  WHERE rn = 1
),
active AS (SELECT * FROM address_load WHERE livestatus = 1 AND actstatus = 1),
nodes AS (
  SELECT a.aoguid, a.parentguid, a.aolevel, a.shortname, a.offname, a.regioncode,
    CASE WHEN a.shortname IN ('г', 'г.') THEN 'г ' || a.offname
         WHEN a.shortname IN ('ул', 'ул.') THEN 'ул ' || a.offname
         WHEN d.dict_level IN (1, 2) THEN a.offname
         ELSE lower(d.dict_socrname) || ' ' || a.offname END AS formatted
  FROM active a LEFT JOIN dict d ON a.shortname = d.scname
),
closure(seed_aoguid, depth, aoguid, parentguid, aolevel, shortname, offname, regioncode, formatted) AS (
  SELECT aoguid, 0, aoguid, parentguid, aolevel, shortname, offname, regioncode, formatted FROM nodes
  UNION ALL
  SELECT c.seed_aoguid, c.depth + 1, n.aoguid, n.parentguid, n.aolevel, n.shortname, n.offname,
         n.regioncode, n.formatted
  FROM closure c JOIN nodes n ON n.aoguid = c.parentguid
  WHERE c.depth < 40
),
paths AS (
  SELECT seed_aoguid,
    CASE WHEN count(formatted) > 0 THEN string_agg(formatted, ', ' ORDER BY aolevel ASC NULLS LAST,
      depth DESC, aoguid ASC NULLS LAST, shortname ASC NULLS LAST, offname ASC NULLS LAST,
      regioncode ASC NULLS LAST) END AS search_name,
    list({{'aolevel': aolevel, 'aoguid': aoguid, 'shortname': shortname, 'offname': offname,
           'regioncode': regioncode}} ORDER BY aolevel ASC NULLS LAST, depth DESC, aoguid ASC NULLS LAST,
      shortname ASC NULLS LAST, offname ASC NULLS LAST, regioncode ASC NULLS LAST) AS addr_struc
  FROM closure GROUP BY seed_aoguid
),
address_search AS (
  SELECT p.search_name, p.addr_struc AS addr_strucs, a.aoguid, a.regioncode, a.aolevel
  FROM active a JOIN paths p ON p.seed_aoguid = a.aoguid
),
house_dedup AS (
  SELECT aoguid, regioncode, housenum, buildnum, strucnum, count(*) AS record_count
  FROM house_load GROUP BY aoguid, regioncode, housenum, buildnum, strucnum
),
house_search AS (
  SELECT CASE WHEN h.housenum IS NULL OR h.housenum = '' THEN a.search_name
              ELSE a.search_name || ', ' || ({HOUSE_LABEL_SQL_EXPR.replace('housenum', 'h.housenum').replace('buildnum', 'h.buildnum').replace('strucnum', 'h.strucnum')}) END AS search_name,
    a.addr_strucs,
    {{'aoguid': h.aoguid, 'housenum': h.housenum, 'buildnum': h.buildnum, 'strucnum': h.strucnum}} AS house_struc,
    a.aoguid, a.regioncode, a.aolevel,
    {HOUSE_SORT_SQL_EXPR.replace('housenum', 'h.housenum')} AS house_sort
  FROM address_search a JOIN house_dedup h ON h.aoguid = a.aoguid
  UNION ALL
  SELECT a.search_name, a.addr_strucs,
    {{'aoguid': NULL::VARCHAR, 'housenum': NULL::VARCHAR, 'buildnum': NULL::VARCHAR, 'strucnum': NULL::VARCHAR}},
    a.aoguid, a.regioncode, a.aolevel, NULL::INTEGER
  FROM address_search a
  WHERE NOT EXISTS (SELECT 1 FROM house_dedup h WHERE h.aoguid = a.aoguid)
)
"""


def like_sql(text: str, pattern_sql: str) -> str:
    """Case-insensitive whole-text LIKE with backslash escapes."""
    return f"lower({text}) LIKE lower({pattern_sql}) ESCAPE '\\'"


def _wide(widths: dict[str, int]) -> str:
    return " OR ".join(f"coalesce(length({c}), 0) > {w}" for c, w in widths.items())


def _first_wide(widths: dict[str, int]) -> str:
    return "CASE " + " ".join(f"WHEN coalesce(length({c}), 0) > {w} THEN '{c}'" for c, w in widths.items()) + " END"


def _stage_ctes() -> str:
    from gazetteer.schemas import ADDRESS_QUARANTINE_WIDTHS, HOUSE_QUARANTINE_WIDTHS

    return f"""
WITH
bad_files AS (
  SELECT DISTINCT release_id, source_file FROM addrobj
  WHERE NOT is_deleted AND (regioncode IS NULL OR regioncode <> substr(source_file, 7, 2))
),
addr_stages AS (
  SELECT a.*, substr(source_file, 7, 2) AS file_region,
    CASE WHEN is_deleted THEN 'deleted'
         WHEN EXISTS (SELECT 1 FROM bad_files b WHERE b.release_id = a.release_id
                      AND b.source_file = a.source_file) THEN 'rejected'
         WHEN livestatus IS NOT NULL AND actstatus IS NOT NULL AND livestatus <> 1 AND actstatus <> 1
           THEN 'purged'
         WHEN {_wide(ADDRESS_QUARANTINE_WIDTHS)} THEN 'quarantined'
         ELSE 'loaded' END AS stage,
    {_first_wide(ADDRESS_QUARANTINE_WIDTHS)} AS wide_column
  FROM addrobj a
),
house_stages AS (
  SELECT h.*, substr(source_file, 6, 2) AS file_region,
    CASE WHEN is_deleted THEN 'deleted'
         WHEN {_wide(HOUSE_QUARANTINE_WIDTHS)} THEN 'quarantined'
         ELSE 'loaded' END AS stage,
    {_first_wide(HOUSE_QUARANTINE_WIDTHS)} AS wide_column
  FROM house h
)
"""


# Stage of every raw record: addr_stages and house_stages, with file_region,
# stage and the first too-wide column.
LOAD_STAGE_CTES = _stage_ctes()

STAGE_COUNTS_SQL = """count(*) AS rows_read,
  count(*) FILTER (WHERE stage = 'deleted') AS rows_deleted,
  count(*) FILTER (WHERE stage = 'rejected') AS rows_rejected,
  count(*) FILTER (WHERE stage = 'purged') AS rows_purged,
  count(*) FILTER (WHERE stage = 'quarantined') AS rows_quarantined,
  count(*) FILTER (WHERE stage = 'loaded') AS rows_loaded"""
