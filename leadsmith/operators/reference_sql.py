"""Reference SQL (DuckDB) stating what the contact and property operators return.

Each constant is one SELECT over the raw tables registered as views under
their table names.  Tests run them next to the Spark jobs and compare rows.
"""

from __future__ import annotations

from leadsmith.functions import sql as S
from leadsmith.functions.text import WHITESPACE as WS

RANK_SQL_ORDER = "likely_owner DESC, reachable DESC, sort_id, file_id, line_no"


def contact_fields_cte(source: str = "lead_contacts") -> str:
    """CTE ``cn``: distinct contact lines of ``source`` with their normalized fields."""
    return f"""
cl AS (SELECT DISTINCT * FROM {source}),
cn0 AS (
  SELECT file_id, line_no, company_id,
    {S.addr_key('associated_property_address_full')} AS addr_key,
    {S.zip5('associated_property_address_full')} AS zip,
    {S.contact_name('first_name', 'last_name', 'contact_id')} AS name,
    coalesce(TRY_CAST(trunc(TRY_CAST({S.nonblank('contact_id')} AS DOUBLE)) AS BIGINT), 0) AS sort_id,
    {S.likely_owner('contact_flags')} AS likely_owner,
    {S.emails3('email_address_1', 'email_address_2', 'email_address_3')} AS emails,
    {S.phones3('phone_1', 'phone_2', 'phone_3')} AS phones
  FROM cl),
cn AS (SELECT *, len(phones) > 0 OR len(emails) > 0 AS reachable FROM cn0)"""


def best_per_name_cte(source: str = "lead_contacts") -> str:
    """CTE ``ck``: the best line per (company, key, lower-cased name), blank keys dropped."""
    return f"""{contact_fields_cte(source)},
ck AS (
  SELECT * FROM cn WHERE addr_key <> ''
  QUALIFY row_number() OVER (PARTITION BY company_id, addr_key, lower(name) ORDER BY {RANK_SQL_ORDER}) = 1)"""


NORMALIZE_CONTACTS_SQL = f"""WITH {contact_fields_cte()}
SELECT file_id, line_no, company_id, addr_key, zip, name, sort_id, likely_owner, emails, phones, reachable FROM cn"""

CONTACT_POINTS_LONG_SQL = f"""WITH cl AS (SELECT DISTINCT * FROM lead_contacts),
cells AS (
  SELECT file_id, line_no, company_id, 'phone' AS kind, 1 AS position, {S.phone('phone_1')} AS value, associated_property_address_full AS a, first_name, last_name FROM cl
  UNION ALL SELECT file_id, line_no, company_id, 'phone', 2, {S.phone('phone_2')}, associated_property_address_full, first_name, last_name FROM cl
  UNION ALL SELECT file_id, line_no, company_id, 'phone', 3, {S.phone('phone_3')}, associated_property_address_full, first_name, last_name FROM cl
  UNION ALL SELECT file_id, line_no, company_id, 'email', 1, {S.email('email_address_1')}, associated_property_address_full, first_name, last_name FROM cl
  UNION ALL SELECT file_id, line_no, company_id, 'email', 2, {S.email('email_address_2')}, associated_property_address_full, first_name, last_name FROM cl
  UNION ALL SELECT file_id, line_no, company_id, 'email', 3, {S.email('email_address_3')}, associated_property_address_full, first_name, last_name FROM cl)
SELECT file_id, line_no, company_id, kind, CAST(position AS INTEGER) AS position, value,
  {S.addr_key('a')} AS addr_key,
  concat_ws(' ', {S.nonblank('first_name')}, {S.nonblank('last_name')}) AS name
FROM cells WHERE value <> ''"""

RANK_CONTACTS_SQL = f"""WITH {best_per_name_cte()}
SELECT company_id, addr_key,
  CAST(row_number() OVER (PARTITION BY company_id, addr_key ORDER BY {RANK_SQL_ORDER}) AS INTEGER) AS rank,
  name, emails, phones, likely_owner, file_id, line_no
FROM ck"""


def property_lines_cte() -> str:
    """CTEs ``pl`` (distinct property lines, cleaned address ``fa`` and seller
    name ``sname``) and ``pk`` (first line per address and seller name)."""
    return f"""
pl0 AS (SELECT DISTINCT * FROM property_leads),
pl AS (SELECT *, {S.clean('full_address')} AS fa,
         coalesce({S.nonblank('seller')}, 'Unknown') AS sname,
         {S.emails3('seller_email', 'seller_email2', 'seller_email3')} AS semails,
         {S.phones3('seller_phone', 'seller_phone2', 'seller_phone3')} AS sphones
       FROM pl0),
pk AS (SELECT * FROM pl WHERE fa <> ''
       QUALIFY row_number() OVER (PARTITION BY company_id, fa, lower(sname) ORDER BY file_id, line_no) = 1)"""


PROPERTY_SELLERS_SQL = f"""WITH {property_lines_cte()}
SELECT company_id, fa AS full_address,
  CAST(row_number() OVER (PARTITION BY company_id, fa ORDER BY file_id, line_no) AS INTEGER) AS rank,
  sname AS name, semails AS emails, sphones AS phones
FROM pk"""


def _parts(a: str) -> str:
    return f"list_filter(list_transform(string_split({a}, ','), lambda p: {S.clean('p')}), lambda p: p <> '')"


def _tokens(a: str) -> str:
    return f"list_filter(regexp_split_to_array({a}, '{WS}+'), lambda t: t <> '')"


def parsed_address_columns(a: str) -> str:
    """street, city, state, zip of a cleaned address expression ``a``."""
    parts = _parts(a)
    return f"""CASE WHEN len({parts}) >= 3 THEN {parts}[1] ELSE '' END AS street,
  CASE WHEN len({parts}) >= 3 THEN {parts}[2] ELSE '' END AS city,
  CASE WHEN len({parts}) >= 3 THEN coalesce({_tokens(parts + '[3]')}[1], '')
       WHEN len({_tokens(a)}) >= 3 THEN {_tokens(a)}[-2] ELSE '' END AS state,
  {S.zip5(a)} AS zip"""


PARSE_PROPERTY_ADDRESSES_SQL = f"""WITH pl AS (SELECT DISTINCT *, {S.clean('full_address')} AS a FROM property_leads),
pp AS (SELECT file_id, line_no, company_id, property_zip, {parsed_address_columns('a')} FROM pl)
SELECT file_id, line_no, company_id, street, city, state, zip,
  coalesce({S.nonblank('property_zip')}, zip) AS zip_code
FROM pp"""

PROPERTIES_FROM_CONTACTS_SQL = f"""WITH ca AS (
  SELECT DISTINCT company_id, {S.clean('associated_property_address_full')} AS a FROM lead_contacts),
cp AS (SELECT company_id, a, {parsed_address_columns('a')} FROM ca WHERE a <> '')
SELECT company_id, '' AS external_id, a AS full_address, street AS property_street, city AS property_city,
  state AS property_state, zip AS property_zip, 'New' AS status, 'Vendor' AS campaign, 'Lead' AS phase
FROM cp"""


def sanitize(x: str) -> str:
    s = f"regexp_replace(coalesce(CAST({x} AS VARCHAR), ''), '(,|{WS})+', ' ', 'g')"
    return f"regexp_replace({s}, '\\A +| +\\z', '', 'g')"


def strip_zip(x: str) -> str:
    s = f"regexp_replace({x}, '{WS}+[0-9]{{5}}(-[0-9]{{4}})?{WS}*\\z', '')"
    return f"regexp_replace({s}, '[, ]+\\z', '')"


_PROPERTY_COLUMNS = (
    "external_id", "full_address", "property_street", "property_city", "property_state",
    "property_zip", "status", "campaign", "phase", "seller", "seller_email", "seller_email2",
    "seller_email3", "seller_phone", "seller_phone2", "seller_phone3", "tags",
)


def _cleanup_column(c: str) -> str:
    v = S.phone(c) if "phone" in c else c
    v = sanitize(v)
    if c == "full_address":
        v = strip_zip(v)
    return f"{v} AS {c}"


IMPORT_CLEANUP_SQL = (
    "WITH pl AS (SELECT DISTINCT * FROM property_leads)\nSELECT file_id, line_no, company_id,\n  "
    + ",\n  ".join(_cleanup_column(c) for c in _PROPERTY_COLUMNS)
    + "\nFROM pl"
)

ADDRESS_VARIANTS_SQL = f"""WITH pl AS (SELECT DISTINCT * FROM property_leads),
k AS (SELECT company_id, {S.clean('full_address')} AS spelling, {S.addr_key('full_address')} AS addr_key FROM pl)
SELECT company_id, addr_key, CAST(count(DISTINCT spelling) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows,
  list_sort(list(DISTINCT spelling)) AS spellings_list
FROM k WHERE addr_key <> '' GROUP BY company_id, addr_key HAVING count(DISTINCT spelling) >= 2"""


ADDRESS_COLLISIONS_SQL = f"""WITH cl AS (SELECT DISTINCT * FROM lead_contacts),
l AS (SELECT company_id, {S.addr_key('associated_property_address_full')} AS addr_key,
        lower(concat_ws(' ', {S.nonblank('first_name')}, {S.nonblank('last_name')})) AS name,
        {S.likely_owner('contact_flags')} AS owner FROM cl),
k AS (SELECT company_id, addr_key, count(*) AS contacts_rows, count(DISTINCT nullif(name, '')) AS names,
        count(*) FILTER (WHERE owner) AS likely_owner_contacts FROM l WHERE addr_key <> '' GROUP BY company_id, addr_key),
pts AS ({CONTACT_POINTS_LONG_SQL}),
pv AS (SELECT company_id, addr_key, kind, value, count(*) AS n FROM pts WHERE addr_key <> '' GROUP BY ALL),
ps AS (SELECT company_id, addr_key, kind, count(*) AS uniq, count(*) FILTER (WHERE n >= 2) AS dups,
        coalesce(string_agg(value, '|' ORDER BY value) FILTER (WHERE n >= 2), '') AS dup_list FROM pv GROUP BY ALL)
SELECT k.company_id, k.addr_key, k.contacts_rows,
  CASE WHEN k.names > 0 THEN k.names ELSE k.contacts_rows END AS unique_contact_names_est,
  k.likely_owner_contacts,
  coalesce(p.uniq, 0) AS unique_phones, coalesce(p.dups, 0) AS duplicate_phones_count, coalesce(p.dup_list, '') AS duplicate_phones,
  coalesce(e.uniq, 0) AS unique_emails, coalesce(e.dups, 0) AS duplicate_emails_count, coalesce(e.dup_list, '') AS duplicate_emails
FROM k
LEFT JOIN ps p ON p.company_id = k.company_id AND p.addr_key = k.addr_key AND p.kind = 'phone'
LEFT JOIN ps e ON e.company_id = k.company_id AND e.addr_key = k.addr_key AND e.kind = 'email'"""


def reuse_sql(kind: str) -> str:
    """Phones or e-mails seen at two or more non-blank contact addresses."""
    return f"""WITH pts AS ({CONTACT_POINTS_LONG_SQL}),
p AS (SELECT * FROM pts WHERE kind = '{kind}'),
a AS (SELECT company_id, value, count(DISTINCT nullif(addr_key, '')) AS address_count, count(*) AS occurrences,
        count(DISTINCT nullif(name, '')) AS unique_names FROM p GROUP BY company_id, value),
ak AS (SELECT DISTINCT company_id, value, addr_key FROM p WHERE addr_key <> ''),
asamp AS (SELECT company_id, value, string_agg(addr_key, '|' ORDER BY addr_key) AS s FROM (
          SELECT *, row_number() OVER (PARTITION BY company_id, value ORDER BY addr_key) AS rn FROM ak) WHERE rn <= 10
          GROUP BY company_id, value),
nk AS (SELECT DISTINCT company_id, value, name FROM p WHERE name <> ''),
nsamp AS (SELECT company_id, value, string_agg(name, '|' ORDER BY name) AS s FROM (
          SELECT *, row_number() OVER (PARTITION BY company_id, value ORDER BY name) AS rn FROM nk) WHERE rn <= 10
          GROUP BY company_id, value)
SELECT a.company_id, a.value AS {kind}, a.address_count, a.occurrences, a.unique_names,
  asamp.s AS addresses_sample, coalesce(nsamp.s, '') AS names_sample
FROM a JOIN asamp ON asamp.company_id = a.company_id AND asamp.value = a.value
LEFT JOIN nsamp ON nsamp.company_id = a.company_id AND nsamp.value = a.value
WHERE a.address_count >= 2"""


PHONE_REUSE_SQL = reuse_sql("phone")
EMAIL_REUSE_SQL = reuse_sql("email")

CLEANUP_SUMMARY_SQL = f"""WITH pl AS (SELECT DISTINCT * FROM property_leads),
p AS (SELECT company_id, count(*) AS r, count(DISTINCT full_address) AS u FROM pl GROUP BY company_id),
cl AS (SELECT DISTINCT * FROM lead_contacts),
c AS (SELECT company_id, count(*) AS r,
        count(DISTINCT nullif({S.addr_key('associated_property_address_full')}, '')) AS k FROM cl GROUP BY company_id),
ac AS ({ADDRESS_COLLISIONS_SQL}),
a AS (SELECT company_id, count(*) FILTER (WHERE duplicate_phones_count > 0) AS pc,
        count(*) FILTER (WHERE duplicate_emails_count > 0) AS ec FROM ac GROUP BY company_id),
co AS (SELECT company_id FROM p UNION SELECT company_id FROM c)
SELECT co.company_id,
  CAST(coalesce(p.r, 0) AS BIGINT) AS desired_outcome_rows,
  CAST(coalesce(p.u, 0) AS BIGINT) AS desired_outcome_unique_addresses,
  CAST(coalesce(p.r - p.u, 0) AS BIGINT) AS desired_outcome_duplicate_rows_eliminated,
  CAST(coalesce(c.r, 0) AS BIGINT) AS contacts_rows,
  CAST(coalesce(c.k, 0) AS BIGINT) AS contacts_unique_addresses,
  CAST(coalesce(a.pc, 0) AS BIGINT) AS addresses_with_phone_collisions,
  CAST(coalesce(a.ec, 0) AS BIGINT) AS addresses_with_email_collisions
FROM co LEFT JOIN p ON p.company_id = co.company_id LEFT JOIN c ON c.company_id = co.company_id
LEFT JOIN a ON a.company_id = co.company_id"""

CLIENT_ROLLUP_SQL = f"""WITH cs AS ({CLEANUP_SUMMARY_SQL}),
ac AS ({ADDRESS_COLLISIONS_SQL}),
a AS (SELECT company_id, sum(likely_owner_contacts) AS o, count(*) FILTER (WHERE contacts_rows > 1) AS m FROM ac GROUP BY company_id),
ph AS (SELECT company_id, count(*) AS n FROM ({PHONE_REUSE_SQL}) GROUP BY company_id),
em AS (SELECT company_id, count(*) AS n FROM ({EMAIL_REUSE_SQL}) GROUP BY company_id)
SELECT cs.*, CAST(coalesce(a.o, 0) AS BIGINT) AS total_likely_owners, CAST(coalesce(a.m, 0) AS BIGINT) AS addresses_multi_contact,
  CAST(coalesce(ph.n, 0) AS BIGINT) AS reused_phones, CAST(coalesce(em.n, 0) AS BIGINT) AS reused_emails
FROM cs LEFT JOIN a USING (company_id) LEFT JOIN ph USING (company_id) LEFT JOIN em USING (company_id)"""

TOP_OFFENDERS_SQL = f"""WITH ac AS ({ADDRESS_COLLISIONS_SQL}),
ph AS ({PHONE_REUSE_SQL}), em AS ({EMAIL_REUSE_SQL}),
u AS (
  SELECT company_id, 'address' AS report, addr_key AS item, contacts_rows AS score1, duplicate_phones_count AS score2,
    duplicate_emails_count AS score3 FROM ac
  UNION ALL SELECT company_id, 'phone', phone, address_count, occurrences, 0 FROM ph
  UNION ALL SELECT company_id, 'email', email, address_count, occurrences, 0 FROM em),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, report ORDER BY score1 DESC, score2 DESC, score3 DESC, item) AS rank FROM u)
SELECT company_id, report, CAST(rank AS INTEGER) AS rank, item, score1, score2 FROM r WHERE rank <= 10"""

OWNER_COUNTS_SQL = """WITH pl AS (SELECT DISTINCT * FROM property_leads),
c AS (SELECT company_id, full_address, count(*) AS rows FROM pl WHERE full_address IS NOT NULL GROUP BY ALL)
SELECT company_id, full_address, rows, rows = max(rows) OVER (PARTITION BY company_id) AS is_max FROM c"""

SHAPE_SUMMARY_SQL = """SELECT 'lead_contacts' AS table_name, company_id, count(*) AS rows,
  count(DISTINCT (file_id, line_no)) AS distinct_lines, CAST(16 AS BIGINT) AS columns FROM lead_contacts GROUP BY company_id
UNION ALL SELECT 'property_leads', company_id, count(*), count(DISTINCT (file_id, line_no)), 20 FROM property_leads GROUP BY company_id
UNION ALL SELECT 'skiptrace_rows', company_id, count(*), count(DISTINCT (file_id, line_no)), 24 FROM skiptrace_rows GROUP BY company_id"""


def skiptrace_fields_cte() -> str:
    """CTE ``sp``: distinct skip-trace lines with cells, key, name, phones, e-mails."""
    cc = S.clean_cell
    phone_head = f"CASE WHEN {cc('phone')} <> '' THEN [{S.digits(cc('phone'))}] ELSE [] END"
    phone_extra = f"list_filter(list_transform({S.split_multi('all_phones')}, lambda x: {S.digits('x')}), lambda x: x <> '')"
    email_head = f"CASE WHEN {cc('email')} <> '' THEN [{cc('email')}] ELSE [] END"
    pair = S.clean(f"concat_ws(' ', {cc('first_name')}, {cc('last_name')})")
    return f"""
sl AS (SELECT DISTINCT * FROM skiptrace_rows),
sp AS (SELECT file_id, line_no, company_id,
  {cc('input_address')} AS street, {cc('input_city')} AS city, {cc('input_state')} AS state, {cc('input_zip')} AS zip_code,
  lower(regexp_replace(concat_ws(' ', nullif({cc('input_address')}, ''), nullif({cc('input_city')}, ''),
        nullif({cc('input_state')}, ''), nullif({cc('input_zip')}, '')), '{WS}+', ' ', 'g')) AS key,
  CASE WHEN {pair} <> '' THEN {pair} ELSE {cc('full_name')} END AS name,
  {S.ordered_distinct(f"list_concat({phone_head}, {phone_extra})")}[1:5] AS phones,
  {S.ordered_distinct(f"list_concat({email_head}, {S.split_multi('all_emails')})")}[1:5] AS emails,
  {S.truthy('phone_do_not_call')} AS do_not_call, {S.truthy('phone_is_connected')} AS connected,
  nullif(lower({S.clean('phone_type')}), '') AS phone_type,
  {S.clean('input_address')} <> '' AS is_data
FROM sl)"""


SKIPTRACE_CONTACT_POINTS_SQL = f"""WITH {skiptrace_fields_cte()}
SELECT file_id, line_no, company_id, key, name, phones, emails, do_not_call, connected, phone_type FROM sp"""


def first_persons_cte() -> str:
    """CTEs ``sf`` (first three lines per company and key, with ``slot``) and
    ``sg`` (keys whose first line has a street or city)."""
    return f"""{skiptrace_fields_cte()},
sf AS (SELECT *, row_number() OVER (PARTITION BY company_id, key ORDER BY file_id, line_no) AS slot FROM sp WHERE key <> ''
       QUALIFY slot <= 3),
sg AS (SELECT company_id, key FROM sf WHERE slot = 1 AND (street <> '' OR city <> ''))"""


SKIPTRACE_FIRST_PERSONS_SQL = f"""WITH {first_persons_cte()}
SELECT sf.company_id, sf.key, CAST(sf.slot AS INTEGER) AS slot, sf.file_id, sf.line_no, sf.name
FROM sf JOIN sg ON sg.company_id = sf.company_id AND sg.key = sf.key"""

SKIPTRACE_INPUT_STATS_SQL = f"""WITH {skiptrace_fields_cte()}
SELECT company_id, count(*) AS input_rows, count(*) FILTER (WHERE is_data) AS data_rows,
  count(*) FILTER (WHERE NOT is_data) AS skipped FROM sp GROUP BY company_id"""

PHONE_FLAG_STATS_SQL = f"""WITH {skiptrace_fields_cte()}
SELECT company_id, count(*) AS data_rows, count(*) FILTER (WHERE do_not_call) AS do_not_call,
  count(*) FILTER (WHERE connected) AS connected, count(*) FILTER (WHERE NOT connected) AS disconnected
FROM sp WHERE is_data GROUP BY company_id"""

PHONE_TYPE_COUNTS_SQL = f"""WITH sl AS (SELECT DISTINCT * FROM skiptrace_rows)
SELECT company_id, lower({S.clean('phone_type')}) AS phone_type, count(*) AS lines
FROM sl WHERE {S.clean('input_address')} <> '' AND phone_type IS NOT NULL GROUP BY ALL"""


def converted_sql(as_of: str = "current_date") -> str:
    """Converted skip-trace rows (ids left null: their values are open)."""
    cols = []
    for k, p in enumerate(("seller", "seller2", "seller3")):
        cols.append(f"coalesce(p{k}.name, '') AS {p}")
        for j, s in enumerate(("", "2", "3", "4", "5")):
            e = f"seller_email{s}" if p == "seller" else f"{p}_email{s}"
            cols.append(f"coalesce(p{k}.emails[{j + 1}], '') AS {e}")
        for j, s in enumerate(("", "2", "3", "4", "5")):
            ph = f"seller_phone{s}" if p == "seller" else f"{p}_phone{s}"
            cols.append(f"coalesce(p{k}.phones[{j + 1}], '') AS {ph}")
    joins = "\n".join(
        f"LEFT JOIN sf p{k} ON p{k}.company_id = sg.company_id AND p{k}.key = sg.key AND p{k}.slot = {k + 1}"
        for k in range(3)
    )
    full = f"concat_ws(' ', nullif(p0.street, ''), nullif(p0.city, ''), nullif(p0.state, ''))"
    stripped = S.clean(f"regexp_replace({full}, '{WS}*[0-9]{{5}}(-[0-9]{{4}})?{WS}*\\z', '')")
    return f"""WITH {first_persons_cte()}
SELECT sg.company_id, CAST(NULL AS VARCHAR) AS external_id, {stripped} AS full_address,
  p0.street, p0.city, p0.state, p0.zip_code, 'New' AS status, 'Skip Trace' AS campaign, '' AS phase,
  'Skip Trace' AS lead_origin, strftime({as_of}, '%Y-%m-%d') AS creation_date,
  {", ".join(cols)}
FROM sg {joins}"""


CONVERT_SKIPTRACE_SQL = converted_sql()

CONTACT_COVERAGE_SQL = f"""WITH c AS ({CONVERT_SKIPTRACE_SQL}),
a AS (SELECT company_id, count(*) AS n,
  count(*) FILTER (WHERE seller <> '') AS s1, count(*) FILTER (WHERE seller2 <> '') AS s2,
  count(*) FILTER (WHERE seller3 <> '') AS s3,
  count(*) FILTER (WHERE seller_phone <> '') AS p1, count(*) FILTER (WHERE seller_phone2 <> '') AS p2,
  count(*) FILTER (WHERE seller_email <> '') AS e1, count(*) FILTER (WHERE seller_email2 <> '') AS e2
  FROM c GROUP BY company_id)
SELECT company_id, n AS output_rows, s1 AS seller_filled, s2 AS seller2_filled, s3 AS seller3_filled,
  s1 + s2 + s3 AS sellers_total, p1 AS phone1_filled, n - p1 AS phone1_missing, p2 AS phone2_filled,
  n - p2 AS phone2_missing, e1 AS email1_filled, n - e1 AS email1_missing, e2 AS email2_filled,
  n - e2 AS email2_missing, {S.pct('p1', 'n')} AS with_phone_pct, {S.pct('e1', 'n')} AS with_email_pct
FROM a"""

MISSING_SELLERS_SQL = f"""SELECT company_id, full_address, street, city, state, zip_code
FROM ({CONVERT_SKIPTRACE_SQL}) WHERE seller = ''"""


CALL_LIST_SQL = f"""WITH {contact_fields_cte()},
ph AS (SELECT cn.*, {S.clean('cl.associated_property_address_full')} AS fa, unnest(cn.phones) AS phone
       FROM cn JOIN cl ON cl.file_id = cn.file_id AND cl.line_no = cn.line_no),
dnc AS (SELECT DISTINCT company_id, {S.phone('phone')} AS phone FROM skiptrace_rows WHERE {S.truthy('phone_do_not_call')}),
ok AS (SELECT * FROM ph WHERE length(phone) = 10 AND len(list_distinct(string_split(phone, ''))) > 1
       AND NOT EXISTS (SELECT 1 FROM dnc WHERE dnc.company_id = ph.company_id AND dnc.phone = ph.phone)),
n AS (SELECT company_id, phone, count(DISTINCT nullif(addr_key, '')) AS addresses FROM ok GROUP BY ALL)
SELECT ok.company_id, ok.phone, name, likely_owner, fa AS full_address, addresses
FROM ok JOIN n ON n.company_id = ok.company_id AND n.phone = ok.phone
QUALIFY row_number() OVER (PARTITION BY ok.company_id, ok.phone ORDER BY likely_owner DESC, sort_id, file_id, line_no) = 1"""
