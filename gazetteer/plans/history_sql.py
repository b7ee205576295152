"""Reference SQL (DuckDB dialect) for the jobs of :mod:`gazetteer.plans.history`.

Brute force: every release has search tables of its own, built from all rows
loaded by then. See :mod:`gazetteer.plans.registry_sql`.
"""

from gazetteer.plans.registry_sql import HOUSE_LABEL_SQL_EXPR, HOUSE_SORT_SQL_EXPR, LOAD_STAGE_CTES, REGISTRY_CTES, like_sql

_PART_ORDER = """aolevel ASC NULLS LAST, depth DESC, aoguid ASC NULLS LAST, shortname ASC NULLS LAST,
      offname ASC NULLS LAST, regioncode ASC NULLS LAST"""

_FORMATTED = """CASE WHEN a.shortname IN ('г', 'г.') THEN 'г ' || a.offname
         WHEN a.shortname IN ('ул', 'ул.') THEN 'ул ' || a.offname
         WHEN d.dict_level IN (1, 2) THEN a.offname
         ELSE lower(d.dict_socrname) || ' ' || a.offname END AS formatted"""

# address_at and house_at: both search tables of every release r.
RELEASE_TABLE_CTES = REGISTRY_CTES + f""",
nodes_at AS (
  SELECT r.release_id AS r, a.aoguid, a.parentguid, a.aolevel, a.shortname, a.offname, a.regioncode, {_FORMATTED}
  FROM release_log r JOIN active a ON a.release_id <= r.release_id LEFT JOIN dict d ON a.shortname = d.scname
),
closure_at AS (
  SELECT r, aoguid AS seed, 0 AS depth, aoguid, parentguid, aolevel, shortname, offname, regioncode, formatted FROM nodes_at
  UNION ALL
  SELECT c.r, c.seed, c.depth + 1, n.aoguid, n.parentguid, n.aolevel, n.shortname, n.offname, n.regioncode, n.formatted
  FROM closure_at c JOIN nodes_at n ON n.r = c.r AND n.aoguid = c.parentguid
),
paths_at AS (
  SELECT r, seed, string_agg(formatted, ', ' ORDER BY {_PART_ORDER}) AS search_name,
    list({{'aolevel': aolevel, 'aoguid': aoguid, 'shortname': shortname, 'offname': offname,
           'regioncode': regioncode}} ORDER BY {_PART_ORDER}) AS addr_strucs
  FROM closure_at GROUP BY r, seed
),
address_at AS (
  SELECT p.r, p.search_name, p.addr_strucs, n.aoguid, n.regioncode, n.aolevel
  FROM nodes_at n JOIN paths_at p ON p.r = n.r AND p.seed = n.aoguid
),
houses_at AS (
  SELECT DISTINCT r.release_id AS r, aoguid, h.regioncode, housenum, buildnum, strucnum
  FROM release_log r JOIN house_load h ON h.release_id <= r.release_id
),
house_at AS (
  SELECT a.r, CASE WHEN housenum IS NULL OR housenum = '' THEN search_name
                   ELSE search_name || ', ' || ({HOUSE_LABEL_SQL_EXPR}) END AS search_name, addr_strucs,
    {{'aoguid': h.aoguid, 'housenum': housenum, 'buildnum': buildnum, 'strucnum': strucnum}} AS house_struc,
    a.aoguid, a.regioncode, {HOUSE_SORT_SQL_EXPR} AS house_sort
  FROM address_at a JOIN houses_at h ON h.r = a.r AND h.aoguid = a.aoguid
  UNION ALL
  SELECT r, search_name, addr_strucs,
    {{'aoguid': NULL::VARCHAR, 'housenum': NULL::VARCHAR, 'buildnum': NULL::VARCHAR, 'strucnum': NULL::VARCHAR}},
    aoguid, regioncode, NULL::INTEGER
  FROM address_at a WHERE NOT EXISTS (SELECT 1 FROM houses_at h WHERE h.r = a.r AND h.aoguid = a.aoguid)
)"""

TRIGRAM_INDEX_REFRESH_SQL = RELEASE_TABLE_CTES + """,
texts AS (SELECT DISTINCT 'address_search' AS table_name, r, search_name FROM address_at
          UNION SELECT DISTINCT 'house_search', r, search_name FROM house_at),
postings AS (SELECT DISTINCT table_name, r, substr(lower(search_name), i, 3) AS trigram, search_name
             FROM texts, generate_series(1, length(search_name) - 2) AS g(i)),
steps AS (SELECT release_id, (SELECT max(b.release_id) FROM release_log b WHERE b.release_id < a.release_id) AS before, table_name
          FROM release_log a, (VALUES ('address_search'), ('house_search')) AS t(table_name)),
totals AS (SELECT table_name, r, count(*) AS n FROM postings GROUP BY ALL),
kept AS (SELECT s.release_id, s.table_name, count(*) AS n FROM steps s
         JOIN postings p ON p.table_name = s.table_name AND p.r = s.release_id
         JOIN postings o ON o.table_name = s.table_name AND o.r = s.before AND o.trigram = p.trigram AND o.search_name = p.search_name
         GROUP BY ALL)
SELECT s.release_id, s.table_name, coalesce(t.n, 0) - coalesce(k.n, 0) AS postings_added,
  coalesce(b.n, 0) - coalesce(k.n, 0) AS postings_removed, coalesce(t.n, 0) AS postings_total
FROM steps s LEFT JOIN totals t ON t.table_name = s.table_name AND t.r = s.release_id
LEFT JOIN totals b ON b.table_name = s.table_name AND b.r = s.before
LEFT JOIN kept k ON k.table_name = s.table_name AND k.release_id = s.release_id"""

SEARCH_AS_OF_REQUEST_SQL = RELEASE_TABLE_CTES + f""",
reqs AS (
  SELECT q.*, (SELECT max(release_id) FROM release_log l WHERE l.published_at <= q.requested_at) AS release_id,
    regexp_replace(pattern, '(\\\\[%_\\\\])|\\\\([^%_\\\\])', '\\1\\2', 'g') AS norm
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS delivery FROM search_requests) q
  WHERE delivery = 1 AND NOT regexp_matches(pattern, '(^|[^\\\\])(\\\\\\\\)*\\\\$') AND (max_rows IS NULL OR max_rows >= 0)
),
asked AS (SELECT DISTINCT release_id AS r, norm FROM reqs),
addresses AS (
  SELECT q.norm, a.*, row_number() OVER (PARTITION BY q.r, q.norm ORDER BY regioncode ASC NULLS LAST, aolevel ASC NULLS LAST,
    search_name ASC NULLS LAST, aoguid ASC NULLS LAST) AS pos
  FROM asked q JOIN address_at a ON a.r = q.r AND {like_sql('a.search_name', 'q.norm')}),
found AS (SELECT r, norm, count(*) AS n FROM addresses GROUP BY ALL),
houses AS (
  SELECT q.norm, h.*, row_number() OVER (PARTITION BY q.r, q.norm ORDER BY regioncode ASC NULLS LAST, house_sort ASC NULLS LAST,
    search_name ASC NULLS LAST, aoguid ASC NULLS LAST, house_struc.housenum ASC NULLS LAST, house_struc.buildnum ASC NULLS LAST,
    house_struc.strucnum ASC NULLS LAST) AS pos
  FROM asked q JOIN house_at h ON h.r = q.r AND {like_sql('h.search_name', 'q.norm')})
SELECT request_id, release_id, CAST(pos AS INTEGER) AS rank, 0 AS tier, search_name, addr_strucs,
  NULL::STRUCT(aoguid VARCHAR, housenum VARCHAR, buildnum VARCHAR, strucnum VARCHAR) AS house_struc
FROM reqs q JOIN addresses a ON a.r = q.release_id AND a.norm = q.norm WHERE max_rows IS NULL OR pos <= max_rows
UNION ALL
SELECT request_id, release_id, CAST(pos + coalesce(f.n, 0) AS INTEGER), 1, search_name, addr_strucs, house_struc
FROM reqs q JOIN houses h ON h.r = q.release_id AND h.norm = q.norm LEFT JOIN found f ON f.r = q.release_id AND f.norm = q.norm
WHERE pos + coalesce(f.n, 0) <= max_rows"""

ADDRESS_TEXT_HISTORY_SQL = LOAD_STAGE_CTES.replace("WITH", "WITH RECURSIVE", 1) + f""",
dict AS (
  SELECT scname, level AS dict_level, socrname AS dict_socrname
  FROM (SELECT *, row_number() OVER (PARTITION BY scname ORDER BY recno) AS rn FROM socrbase) WHERE rn = 1
),
states AS (
  SELECT r.release_id AS r, a.*, row_number() OVER (PARTITION BY r.release_id, aoid ORDER BY a.release_id DESC) AS rn
  FROM release_log r JOIN addr_stages a ON a.release_id <= r.release_id
  WHERE stage = 'loaded' OR (stage = 'purged' AND wide_column IS NULL)
),
nodes AS (SELECT r, aoguid, parentguid, aolevel, shortname, offname, regioncode, {_FORMATTED}
          FROM states a LEFT JOIN dict d ON a.shortname = d.scname WHERE rn = 1 AND livestatus = 1 AND actstatus = 1),
closure AS (
  SELECT r, aoguid AS seed, 0 AS depth, * EXCLUDE (r) FROM nodes
  UNION ALL
  SELECT c.r, c.seed, c.depth + 1, n.* EXCLUDE (r) FROM closure c JOIN nodes n ON n.r = c.r AND n.aoguid = c.parentguid
),
texts AS (SELECT r, seed, string_agg(formatted, ', ' ORDER BY {_PART_ORDER}) AS search_name FROM closure GROUP BY r, seed),
numbered AS (
  SELECT t.*, l.n, lag(l.n) OVER w AS before, lag(search_name) OVER w AS old
  FROM texts t JOIN (SELECT release_id, row_number() OVER (ORDER BY release_id) AS n FROM release_log) l ON l.release_id = t.r
  WINDOW w AS (PARTITION BY seed ORDER BY r)
),
runs AS (SELECT *, sum(CASE WHEN before = n - 1 AND old IS NOT DISTINCT FROM search_name THEN 0 ELSE 1 END)
                     OVER (PARTITION BY seed ORDER BY r) AS run FROM numbered)
SELECT seed AS aoguid, min(r) AS from_release, max(r) AS to_release, any_value(search_name) AS search_name
FROM runs GROUP BY seed, run"""

# Every search is asked again at the moment at which each release was published.
RELEASE_SEARCH_IMPACT_SQL = f"""
WITH search_requests AS (
  SELECT row_number() OVER (ORDER BY pattern, max_rows, release_id) AS request_id, pattern, max_rows,
    published_at AS requested_at, published_at AS received_at
  FROM (SELECT DISTINCT pattern, max_rows FROM main.search_requests), main.release_log),
answers AS (
  SELECT pattern, max_rows AS n, release_id AS r, rank, concat_ws('|', tier, coalesce(search_name, '-'), addr_strucs, house_struc) AS line
  FROM ({SEARCH_AS_OF_REQUEST_SQL}) JOIN search_requests USING (request_id)),
steps AS (SELECT release_id, lag(release_id) OVER (ORDER BY release_id) AS before FROM main.release_log),
sides AS (
  SELECT release_id, pattern, n, rank, line, true AS new FROM answers JOIN steps ON r = release_id WHERE before IS NOT NULL
  UNION ALL SELECT release_id, pattern, n, rank, line, false FROM answers JOIN steps ON r = before),
lines AS (SELECT release_id, pattern, n, line, count(*) FILTER (NOT new) AS old, count(*) FILTER (new) AS now FROM sides GROUP BY ALL),
lists AS (
  SELECT release_id, pattern, n, coalesce(list(line ORDER BY rank) FILTER (NOT new), []) AS old,
    coalesce(list(line ORDER BY rank) FILTER (new), []) AS now
  FROM sides GROUP BY ALL)
SELECT a.release_id, a.pattern, a.n, sum(b.old) AS rows_before, sum(b.now) AS rows_after,
  sum(greatest(b.old - b.now, 0)) AS rows_lost, sum(greatest(b.now - b.old, 0)) AS rows_gained
FROM lists a JOIN lines b ON b.release_id = a.release_id AND b.pattern = a.pattern AND b.n IS NOT DISTINCT FROM a.n
WHERE a.old <> a.now GROUP BY a.release_id, a.pattern, a.n"""
