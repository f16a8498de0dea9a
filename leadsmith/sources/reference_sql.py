"""Reference SQL (DuckDB) for the file listing, templates and upload previews."""

from __future__ import annotations

from leadsmith.functions import sql as S

TEMPLATE_COLUMNS_SQL = """WITH h AS (SELECT DISTINCT template_id, company_id, position, column_name FROM template_headers),
t AS (SELECT template_id, first(company_id) FILTER (WHERE company_id IS NOT NULL) AS company_id,
        list(column_name ORDER BY position) AS columns FROM h GROUP BY template_id),
norm AS (SELECT template_id, lower(trim(column_name)) AS n, count(*) AS k FROM h GROUP BY ALL)
SELECT t.template_id, t.company_id, CAST(len(columns) AS INTEGER) AS n_columns, columns,
  list_filter(['Seller', 'Seller2', 'Seller3', 'Seller4', 'Seller5'], lambda s: list_contains(columns, s)) AS seller_slots,
  list_contains(columns, 'Tags') AS has_tags,
  coalesce((SELECT count(*) FROM norm WHERE norm.template_id = t.template_id AND k > 1), 0) = 0 AS valid,
  coalesce((SELECT list(n ORDER BY n) FROM norm WHERE norm.template_id = t.template_id AND k > 1), []) AS problems
FROM t"""

CLASSIFY_FILES_SQL = f"""WITH f AS (SELECT * FROM file_listing WHERE NOT contains(path, '/runs/')),
h AS (SELECT *, regexp_replace(coalesce(header_line, ''), '^\\x{{FEFF}}', '') AS h0 FROM f),
c AS (SELECT *, CASE WHEN length(h0) >= 2 AND starts_with(h0, '"') AND ends_with(h0, '"')
                     THEN substr(h0, 2, length(h0) - 2) ELSE h0 END AS hdr FROM h),
r AS (SELECT file_id, company_id, path,
        (list_contains(list_transform(string_split(hdr, ','), lambda x: {S.clean('x')}), 'associated_property_address_full')
         OR contains(lower(file_name), 'contacts')) AS is_c,
        contains(lower(file_name), 'desired-outcome') AS is_p,
        ends_with(lower(file_name), '.csv') AS csv FROM c),
role AS (SELECT file_id, company_id, path,
  CASE WHEN csv AND is_c AND NOT is_p THEN 'contacts' WHEN csv AND is_p AND NOT is_c THEN 'properties' ELSE 'unknown' END AS role FROM r)
SELECT file_id, company_id, path, role,
  role <> 'unknown' AND row_number() OVER (PARTITION BY company_id, role ORDER BY path, file_id) = 1 AS chosen
FROM role"""

SOURCE_LABEL_SQL = """WITH s AS (SELECT file_id, regexp_replace(coalesce(file_name, ''), '\\.[^.]*$', '') AS stem FROM file_listing),
t AS (SELECT file_id, list_filter(regexp_split_to_array(lower(stem), '[^a-z0-9]+'), lambda x: x <> '') AS toks FROM s),
k AS (SELECT file_id, toks,
        coalesce(list_max(list_filter(list_transform(toks, lambda x, i: CASE WHEN regexp_full_match(x, '[0-9]*') THEN 0 ELSE i END), lambda i: i > 0)), 0) AS keep
      FROM t)
SELECT file_id, CASE WHEN least(keep, 6) > 0 THEN array_to_string(toks[1:least(keep, 6)], '-') ELSE 'export' END AS label FROM k"""

PREVIEW_FILE_SQL = """WITH b AS (SELECT * FROM export_lines WHERE line_no > 1 AND regexp_replace(text, '\\r$', '') <> '')
SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS INTEGER) AS row, line_no, text
FROM b QUALIFY row <= 5"""
