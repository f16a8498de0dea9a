"""Reference SQL (DuckDB) stating what the staging build returns for the
'minimal' template (Seller, Seller2, Seller3, Tags) and five sellers."""

from __future__ import annotations

from leadsmith.functions import sql as S
from leadsmith.operators.reference_sql import (
    RANK_CONTACTS_SQL,
    RANK_SQL_ORDER,
    best_per_name_cte,
    property_lines_cte,
    sanitize,
    skiptrace_fields_cte,
    strip_zip,
)


def _contact_sellers_cte(source: str = "lead_contacts") -> str:
    """CTE ``cs``: per (company, key) the names of the first five survivors."""
    return f"""{best_per_name_cte(source)},
cs AS (SELECT company_id, addr_key, list(name ORDER BY {RANK_SQL_ORDER})[1:5] AS names FROM ck GROUP BY company_id, addr_key)"""


def _staging_select(source: str) -> str:
    """Final projection of the build over ``source`` (columns company_id, fa,
    ext, st, ca, ph, names)."""
    return f"""SELECT company_id, ext AS external_id, fa AS full_address,
  '' AS property_street, '' AS property_city, '' AS property_state, '' AS property_zip,
  coalesce(nullif(st, ''), 'New') AS status, coalesce(nullif(ca, ''), 'Vendor') AS campaign,
  coalesce(nullif(ph, ''), 'Lead') AS phase,
  coalesce(names[1], '') AS seller, coalesce(names[2], '') AS seller2, coalesce(names[3], '') AS seller3,
  CASE WHEN len(names) > 3 THEN 'extra_sellers:' || array_to_string(names[4:5], ', ') ELSE '' END AS tags
FROM {source}"""


BUILD_STAGING_SQL = f"""WITH {_contact_sellers_cte()},{property_lines_cte()},
pf AS (SELECT * FROM pl WHERE fa <> '' QUALIFY row_number() OVER (PARTITION BY company_id, fa ORDER BY file_id, line_no) = 1),
ps AS (SELECT company_id, fa, list(sname ORDER BY file_id, line_no)[1:5] AS names FROM pk GROUP BY company_id, fa),
m AS (
  SELECT pf.company_id, pf.fa, {S.clean('pf.external_id')} AS ext, {S.clean('pf.status')} AS st,
    {S.clean('pf.campaign')} AS ca, {S.clean('pf.phase')} AS ph,
    coalesce(cs.names, ps.names) AS names
  FROM pf
  LEFT JOIN cs ON cs.company_id = pf.company_id AND cs.addr_key = {S.addr_key('pf.fa')}
  LEFT JOIN ps ON ps.company_id = pf.company_id AND ps.fa = pf.fa)
{_staging_select('m')}"""

def contacts_only_sql(source: str = "lead_contacts", prefix: str = "") -> str:
    """The contacts-only build over ``source`` (a table or a CTE defined in
    ``prefix``, a list of CTEs without WITH)."""
    head = f"WITH {prefix}," if prefix else "WITH"
    return f"""{head} {_contact_sellers_cte(source)},
ca0 AS (SELECT DISTINCT company_id, {S.clean('associated_property_address_full')} AS fa FROM {source}),
m AS (
  SELECT ca0.company_id, ca0.fa, '' AS ext, '' AS st, '' AS ca, '' AS ph,
    coalesce(cs.names, ['Unknown']) AS names
  FROM ca0 LEFT JOIN cs ON cs.company_id = ca0.company_id AND cs.addr_key = {S.addr_key('ca0.fa')}
  WHERE ca0.fa <> '')
{_staging_select('m')}"""


BUILD_STAGING_CONTACTS_ONLY_SQL = contacts_only_sql()

MATCH_CONTACTS_SQL = f"""WITH {_contact_sellers_cte()},{property_lines_cte()},
pa AS (SELECT DISTINCT company_id, fa FROM pl WHERE fa <> ''),
ps AS (SELECT company_id, fa, list(sname ORDER BY file_id, line_no)[1:5] AS names FROM pk GROUP BY company_id, fa)
SELECT pa.company_id, pa.fa AS full_address, {S.addr_key('pa.fa')} AS addr_key,
  CASE WHEN cs.names IS NOT NULL THEN 'contacts' ELSE 'property' END AS source,
  CAST(len(coalesce(cs.names, ps.names)) AS INTEGER) AS seller_count,
  coalesce(cs.names, ps.names) AS seller_names
FROM pa
LEFT JOIN cs ON cs.company_id = pa.company_id AND cs.addr_key = {S.addr_key('pa.fa')}
LEFT JOIN ps ON ps.company_id = pa.company_id AND ps.fa = pa.fa"""


def _sellers_struct_ctes() -> str:
    """CTEs ``cs2`` and ``ps2``: first five sellers per contact key and per
    property address as lists of (name, emails, phones)."""
    return f"""{_contact_sellers_cte()},{property_lines_cte()},
cs2 AS (SELECT company_id, addr_key, list({{'name': name, 'emails': emails, 'phones': phones}} ORDER BY {RANK_SQL_ORDER})[1:5] AS sel
        FROM ck GROUP BY company_id, addr_key),
ps2 AS (SELECT company_id, fa, list({{'name': sname, 'emails': semails, 'phones': sphones}} ORDER BY file_id, line_no)[1:5] AS sel
        FROM pk GROUP BY company_id, fa),
ckeys AS (SELECT company_id, addr_key, count(*) AS n, count(*) FILTER (WHERE likely_owner) AS o FROM cn
          WHERE addr_key <> '' GROUP BY company_id, addr_key)"""


SELLER_SUMMARY_SQL = f"""WITH {_sellers_struct_ctes()},
pa AS (SELECT DISTINCT company_id, fa FROM pl WHERE fa <> ''),
m AS (SELECT pa.company_id, pa.fa, {S.addr_key('pa.fa')} AS k, coalesce(cs2.sel, ps2.sel) AS sel
      FROM pa LEFT JOIN cs2 ON cs2.company_id = pa.company_id AND cs2.addr_key = {S.addr_key('pa.fa')}
      LEFT JOIN ps2 ON ps2.company_id = pa.company_id AND ps2.fa = pa.fa)
SELECT m.company_id, m.fa AS full_address, CAST(len(sel) AS BIGINT) AS seller_count_selected,
  array_to_string(list_filter(list_transform(sel, lambda x: x.name), lambda n: n <> ''), ' | ') AS seller_names_grouped,
  array_to_string({S.ordered_distinct('flatten(list_transform(sel, lambda x: x.emails))', ignore_case=True)}, ' | ') AS seller_emails_grouped,
  array_to_string({S.ordered_distinct('flatten(list_transform(sel, lambda x: x.phones))')}, ' | ') AS seller_phones_grouped,
  coalesce(ckeys.n, 0) AS contacts_rows_for_address, coalesce(ckeys.o, 0) AS likely_owner_contacts_for_address
FROM m LEFT JOIN ckeys ON ckeys.company_id = m.company_id AND ckeys.addr_key = m.k"""


def _staging_ctes() -> str:
    """CTEs ``st`` (staging rows with their key and match flag) and ``pst``
    (per-company property statistics)."""
    return f"""st0 AS ({BUILD_STAGING_SQL}),
ckey AS (SELECT DISTINCT company_id, {S.addr_key('associated_property_address_full')} AS k FROM lead_contacts),
st AS (SELECT st0.*, {S.addr_key('st0.full_address')} AS addr_key,
        EXISTS (SELECT 1 FROM ckey WHERE ckey.company_id = st0.company_id AND ckey.k = {S.addr_key('st0.full_address')}
                AND ckey.k <> '') AS matched FROM st0),
pl1 AS (SELECT DISTINCT * FROM property_leads),
pst AS (SELECT company_id, count(*) AS property_rows, count(DISTINCT full_address) AS unique_addresses,
        count(DISTINCT coalesce(full_address, chr(0) || 'null')) AS vals FROM pl1 GROUP BY company_id)"""


SELLER_COVERAGE_SQL = f"""WITH {_staging_ctes()}
SELECT company_id, count(*) AS staging_rows,
  {S.pct("count(*) FILTER (WHERE seller <> '')", 'count(*)')} AS seller_pct,
  {S.pct("count(*) FILTER (WHERE seller2 <> '')", 'count(*)')} AS seller2_pct,
  {S.pct("count(*) FILTER (WHERE seller3 <> '')", 'count(*)')} AS seller3_pct
FROM st GROUP BY company_id"""

MATCH_RATE_SQL = f"""WITH {_staging_ctes()}
SELECT company_id, count(*) AS total, count(*) FILTER (WHERE matched) AS matched,
  count(*) FILTER (WHERE NOT matched) AS unmatched, {S.pct('count(*) FILTER (WHERE matched)', 'count(*)')} AS pct
FROM st GROUP BY company_id"""

MATCHED_ADDRESSES_SQL = f"""WITH {_staging_ctes()}
SELECT company_id, full_address, addr_key FROM st WHERE matched"""

UNMATCHED_ADDRESSES_SQL = f"""WITH {_staging_ctes()}
SELECT company_id, full_address, addr_key, seller FROM st WHERE NOT matched"""

QUALITY_GATE_SQL = f"""WITH {_staging_ctes()},
g AS (SELECT company_id, {S.pct('count(*) FILTER (WHERE matched)', 'count(*)')} AS match_pct,
        count(*) FILTER (WHERE seller = '') AS missing_sellers FROM st GROUP BY company_id)
SELECT company_id,
  CASE WHEN match_pct < 95.0 OR missing_sellers >= 1 THEN 'WARN' ELSE 'OK' END AS status,
  list_filter([CASE WHEN match_pct < 95.0 THEN 'match_pct<95.0: ' || CAST(match_pct AS VARCHAR) END,
               CASE WHEN missing_sellers >= 1 THEN 'missing_seller_count=' || CAST(missing_sellers AS VARCHAR) END],
              lambda x: x IS NOT NULL) AS reasons,
  match_pct, missing_sellers
FROM g"""

DUPLICATE_STATS_SQL = f"""WITH {_staging_ctes()},
b AS (SELECT company_id, count(*) AS n, count(DISTINCT full_address) AS u FROM st GROUP BY company_id)
SELECT pst.company_id, property_rows, unique_addresses, property_rows - unique_addresses AS duplicate_rows_eliminated,
  property_rows - vals AS duplicated_rows, coalesce(b.n, 0) AS staging_rows, coalesce(b.u, 0) AS staging_unique_addresses
FROM pst LEFT JOIN b USING (company_id)"""

DEBUG_METRICS_SQL = f"""WITH {_staging_ctes()},
cl1 AS (SELECT company_id, count(*) AS n FROM (SELECT DISTINCT * FROM lead_contacts) GROUP BY company_id),
b AS (SELECT company_id, count(*) AS n, count(*) FILTER (WHERE seller <> '') AS s1, count(*) FILTER (WHERE seller2 <> '') AS s2,
        count(*) FILTER (WHERE seller3 <> '') AS s3, count(*) FILTER (WHERE seller = '') AS miss,
        count(*) FILTER (WHERE matched) AS mt FROM st GROUP BY company_id)
SELECT pst.company_id, property_rows, CAST(17 AS BIGINT) AS property_columns, unique_addresses AS distinct_raw_addresses,
  property_rows - unique_addresses AS duplicate_rows, coalesce(cl1.n, 0) AS contact_rows, coalesce(b.n, 0) AS staging_rows,
  {S.pct('coalesce(b.s1, 0)', 'coalesce(b.n, 0)')} AS seller_pct, {S.pct('coalesce(b.s2, 0)', 'coalesce(b.n, 0)')} AS seller2_pct,
  {S.pct('coalesce(b.s3, 0)', 'coalesce(b.n, 0)')} AS seller3_pct, coalesce(b.miss, 0) AS missing_seller_rows,
  coalesce(b.mt, 0) AS matched, {S.pct('coalesce(b.mt, 0)', 'coalesce(b.n, 0)')} AS match_pct
FROM pst LEFT JOIN cl1 USING (company_id) LEFT JOIN b USING (company_id)"""


_MINIMAL_COLUMNS = ("external_id", "full_address", "property_street", "property_city", "property_state",
                    "property_zip", "status", "campaign", "phase", "seller", "seller2", "seller3", "tags")


def _import_cleanup(c: str) -> str:
    v = sanitize(c)
    if c == "full_address":
        v = strip_zip(v)
    return f"{v} AS {c}"


def run_build_sql(with_zip_strip: bool = True) -> str:
    """Every company's build (property rows, else contacts only) after the
    import cleanup; ids are left null because their values are open."""
    cols = ", ".join(
        "CAST(NULL AS VARCHAR) AS external_id" if c == "external_id"
        else (_import_cleanup(c) if with_zip_strip or c != "full_address" else f"{sanitize(c)} AS {c}")
        for c in _MINIMAL_COLUMNS
    )
    return f"""WITH fb AS ({BUILD_STAGING_SQL}),
derived AS (SELECT * FROM ({BUILD_STAGING_CONTACTS_ONLY_SQL})
            WHERE company_id NOT IN (SELECT company_id FROM property_leads)),
b AS (SELECT * FROM fb UNION ALL SELECT * FROM derived)
SELECT company_id, {cols} FROM b"""


RUN_BUILD_SQL = run_build_sql()

STAGE_COUNTS_SQL = f"""WITH b AS ({RUN_BUILD_SQL}),
co AS (SELECT company_id, count(*) AS n FROM b GROUP BY company_id),
pl AS (SELECT company_id, count(*) AS n FROM (SELECT DISTINCT * FROM property_leads) GROUP BY company_id),
cl AS (SELECT company_id, count(*) AS n FROM (SELECT DISTINCT * FROM lead_contacts) GROUP BY company_id),
dp AS (SELECT company_id, count(*) AS n FROM (
         SELECT DISTINCT company_id, {S.clean('associated_property_address_full')} AS a FROM lead_contacts)
       WHERE a <> '' AND company_id NOT IN (SELECT company_id FROM property_leads) GROUP BY company_id)
SELECT co.company_id, 'load_desired' AS stage, pl.n AS rows, 17 AS cols FROM co JOIN pl USING (company_id)
UNION ALL SELECT co.company_id, 'load_contacts', coalesce(cl.n, 0), 13 FROM co LEFT JOIN cl USING (company_id)
UNION ALL SELECT co.company_id, 'derive_properties_from_contacts', dp.n, 9 FROM co JOIN dp USING (company_id)
UNION ALL SELECT co.company_id, 'load_template', 0, 13 FROM co
UNION ALL SELECT co.company_id, 'build_staging', co.n, 13 FROM co"""

EXPORT_TENANT_FILES_SQL = f"""WITH b AS ({RUN_BUILD_SQL}),
n AS (SELECT company_id, full_address, (row_number() OVER (PARTITION BY company_id ORDER BY full_address) - 1) // 1048575 + 1 AS seq FROM b)
SELECT company_id, CAST(seq AS INTEGER) AS seq, count(*) AS rows, min(full_address) AS first_address, max(full_address) AS last_address
FROM n GROUP BY company_id, seq"""


_PREVIEW_HEAD = f"""lc AS (SELECT DISTINCT * FROM lead_contacts),
hd AS (SELECT * FROM lc QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY file_id, line_no) <= 2500),
fa1 AS (SELECT company_id, {S.clean('associated_property_address_full')} AS a, file_id, line_no FROM hd
        WHERE {S.clean('associated_property_address_full')} <> ''
        QUALIFY row_number() OVER (PARTITION BY company_id, a ORDER BY file_id, line_no) = 1),
keep AS (SELECT company_id, a FROM fa1 QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY file_id, line_no) <= 50),
src AS (SELECT hd.* FROM hd JOIN keep ON keep.company_id = hd.company_id
        AND keep.a = {S.clean('hd.associated_property_address_full')})"""

MAPPING_PREVIEW_SQL = f"""WITH p AS ({contacts_only_sql("src", _PREVIEW_HEAD)})
SELECT company_id, CAST(NULL AS VARCHAR) AS external_id,
  {", ".join(f"{sanitize(c)} AS {c}" for c in _MINIMAL_COLUMNS if c != "external_id")}
FROM p"""


# Sellers of an address: its contacts, else persons found by skip tracing, else its own.
SKIPTRACE_BACKFILL_SQL = f"""WITH {_sellers_struct_ctes()},{skiptrace_fields_cte()},
sn AS (SELECT *, {S.addr_key("concat_ws(' ', street, city, state)")} AS k FROM sp WHERE name <> ''
       QUALIFY row_number() OVER (PARTITION BY company_id, k, lower(name) ORDER BY file_id, line_no) = 1),
st3 AS (SELECT company_id, k, list({{'name': name, 'emails': emails, 'phones': list_transform(phones, lambda x: {S.phone('x')})}}
               ORDER BY file_id, line_no)[1:5] AS sel FROM sn WHERE k <> '' GROUP BY company_id, k),
pa AS (SELECT DISTINCT company_id, fa FROM pl WHERE fa <> ''),
m AS (SELECT pa.company_id, pa.fa, CASE WHEN cs2.sel IS NOT NULL THEN 'contacts' WHEN st3.sel IS NOT NULL THEN 'skiptrace' ELSE 'property' END AS source,
        coalesce(cs2.sel, st3.sel, ps2.sel) AS sel
      FROM pa LEFT JOIN cs2 ON cs2.company_id = pa.company_id AND cs2.addr_key = {S.addr_key('pa.fa')}
      LEFT JOIN st3 ON st3.company_id = pa.company_id AND st3.k = {S.addr_key(f"regexp_replace(pa.fa, '{S.WS}*[0-9]{{5}}(-[0-9]{{4}})?{S.WS}*$', '')")}
      LEFT JOIN ps2 ON ps2.company_id = pa.company_id AND ps2.fa = pa.fa)
SELECT company_id, fa AS full_address, source, list_transform(sel, lambda x: x.name) AS seller_names,
  {S.ordered_distinct("list_filter(flatten(list_transform(sel, lambda x: x.phones)), lambda v: v <> '')")} AS seller_phones,
  {S.ordered_distinct("list_filter(flatten(list_transform(sel, lambda x: x.emails)), lambda v: v <> '')", ignore_case=True)} AS seller_emails
FROM m"""


_PLACE = r"regexp_replace({0}, ' [0-9]{{5}}( [0-9]{{4}})?$', '')"
_FINAL_ZIP = r"regexp_extract({0}, ' ([0-9]{{5}})( [0-9]{{4}})?$', 1)"
_NUMBERS = r"list_filter(string_split({0}, ' '), lambda w: regexp_matches(w, '[0-9]'))"


def _key_parts(rows: str) -> str:
    """Rows with an ``addr_key`` and its place, ZIP and words with digits."""
    place = _PLACE.format("addr_key")
    return f"SELECT *, {place} AS place, {_FINAL_ZIP.format('addr_key')} AS zip, {_NUMBERS.format(place)} AS numbers FROM ({rows})"


SUGGEST_ADDRESS_MATCHES_SQL = f"""WITH
k AS (SELECT company_id, {S.addr_key('associated_property_address_full')} AS addr_key, count(DISTINCT (file_id, line_no)) AS n
      FROM lead_contacts GROUP BY ALL),
c AS ({_key_parts("SELECT * FROM k WHERE addr_key <> ''")}),
w AS ({_key_parts(f"SELECT company_id, full_address, addr_key FROM ({MATCH_CONTACTS_SQL}) WHERE source = 'property' AND addr_key <> ''")}),
p AS (SELECT w.company_id, w.full_address, c.addr_key AS suggested_key, levenshtein(w.place, c.place) AS d, c.n
      FROM w JOIN c ON w.company_id = c.company_id AND w.numbers = c.numbers
        AND (w.zip = c.zip OR w.zip = '' OR c.zip = '') AND levenshtein(w.place, c.place) <= 2),
b AS (SELECT *, count(*) OVER (PARTITION BY company_id, full_address) AS candidates,
        row_number() OVER (PARTITION BY company_id, full_address ORDER BY d, n DESC, suggested_key) AS r FROM p)
SELECT w.company_id, w.full_address, w.addr_key, CAST(coalesce(b.candidates, 0) AS BIGINT) AS candidates, b.suggested_key,
  CAST(b.d AS INTEGER) AS distance, CAST(b.n AS BIGINT) AS contact_lines, s.name AS seller
FROM w LEFT JOIN b ON b.company_id = w.company_id AND b.full_address = w.full_address AND b.r = 1
LEFT JOIN ({RANK_CONTACTS_SQL}) s ON s.company_id = b.company_id AND s.addr_key = b.suggested_key AND s.rank = 1"""
