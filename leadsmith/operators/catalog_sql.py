"""Reference SQL (DuckDB) for the run catalogue, over the ``run_records`` and
``file_listing`` views.  ``as_of`` is an SQL timestamp expression standing
for creation times that are blank or unreadable."""

from __future__ import annotations

from leadsmith.functions import sql as S

ROOT = "/srv/leadclean/uploads/"


def _rel(p: str) -> str:
    return f"CASE WHEN starts_with({p}, '{ROOT}') THEN substr({p}, {len(ROOT) + 1}) ELSE {p} END"


def fields_cte(as_of: str) -> str:
    """CTE ``rf``: typed fields of every run read."""
    company = "list_filter(inputs, lambda e: e.key = 'company_id')[-1].value"
    name = "list_filter(inputs, lambda e: e.key = 'company_name')[-1].value"
    failed = "list_transform(list_filter(coalesce(steps, []), lambda s: s.status = 'fail'), lambda s: s.name)"
    status = S.clean("summary.overall_status")
    return f"""rr AS (SELECT DISTINCT * FROM run_records
  WHERE NOT ends_with(run_json_path, '.mapping.json')
    AND NOT (run_id IS NULL AND created_at IS NULL AND inputs IS NULL AND outputs IS NULL AND summary IS NULL AND steps IS NULL)),
rf AS (SELECT run_json_path, batch,
  coalesce({S.nonblank('run_id')}, regexp_replace(regexp_extract(run_json_path, '([^/]*)$', 1), '\\.json$', '')) AS run_id,
  {S.nonblank(company)} AS company_id, {S.nonblank(name)} AS company_name,
  coalesce(CAST(TRY_CAST({S.nonblank('created_at')} AS TIMESTAMPTZ) AS TIMESTAMP), {as_of}) AS created_at,
  {S.clean('app_version')} AS app_version,
  CAST(coalesce(len(steps), 0) AS INTEGER) AS step_count,
  {failed} AS failed_steps,
  CASE WHEN {status} <> '' THEN {status} WHEN len({failed}) > 0 THEN 'FAIL' ELSE 'OK' END AS status,
  CASE WHEN {status} <> '' THEN coalesce(CAST(summary.overall_reasons AS VARCHAR[]), [])
       ELSE list_transform({failed}, lambda n: 'step_failed:' || n) END AS reasons,
  inputs, outputs
FROM rr)"""


def read_run_records_sql(as_of: str) -> str:
    return f"""WITH {fields_cte(as_of)}
SELECT run_json_path, batch, run_id, company_id, company_name, created_at, app_version, step_count, failed_steps FROM rf"""


RUN_STATUS_SQL = f"""WITH {fields_cte('current_timestamp')}
SELECT run_json_path, batch, status, reasons FROM rf"""


def upsert_runs_sql(as_of: str) -> str:
    return f"""WITH {fields_cte(as_of)},
w AS (SELECT * FROM rf QUALIFY row_number() OVER (
        PARTITION BY company_id, run_id ORDER BY batch DESC, created_at DESC, run_json_path DESC) = 1)
SELECT company_id, run_id AS id, created_at, app_version, status AS overall_status,
  to_json(reasons)::VARCHAR AS overall_reasons, {_rel('run_json_path')} AS run_json_path FROM w"""


def upsert_companies_sql(as_of: str) -> str:
    return f"""WITH {fields_cte(as_of)},
f AS (SELECT * FROM rf WHERE company_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY company_id ORDER BY batch, created_at, run_json_path) = 1),
n AS (SELECT * FROM rf WHERE company_id IS NOT NULL AND company_name IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY company_id ORDER BY batch DESC, created_at DESC, run_json_path DESC) = 1)
SELECT f.company_id AS id, coalesce(n.company_name, '') AS name, f.created_at
FROM f LEFT JOIN n ON n.company_id = f.company_id"""


def upsert_artifacts_sql(as_of: str) -> str:
    suffixes = [(".log", "log"), (".summary.md", "summary_md"), (".debug.md", "debug_md"), (".debug.json", "debug_json")]
    diag = " UNION ALL ".join(
        f"SELECT company_id, run_id, batch, created_at, run_json_path, 'diagnostic' AS role, '{k}' AS key, "
        f"regexp_replace(run_json_path, '\\.json$', '') || '{s}' AS path FROM rf"
        for s, k in suffixes
    )
    return f"""WITH {fields_cte(as_of)},
io AS (SELECT company_id, run_id, batch, created_at, run_json_path, 'input' AS role, e.key AS key, e.value AS path
         FROM (SELECT *, unnest(inputs) AS e FROM rf)
       UNION ALL
       SELECT company_id, run_id, batch, created_at, run_json_path, 'output', e.key, e.value
         FROM (SELECT *, unnest(outputs) AS e FROM rf)),
dg AS (SELECT d.* FROM ({diag}) d WHERE d.path IN (SELECT path FROM file_listing)),
en AS (SELECT * FROM io UNION ALL SELECT * FROM dg),
ok AS (SELECT * FROM en WHERE {S.clean('key')} <> '' AND {S.clean('path')} <> '')
SELECT company_id, run_id, role, key, {_rel('path')} AS path FROM ok
QUALIFY row_number() OVER (PARTITION BY company_id, run_id, role, key ORDER BY batch DESC, created_at DESC, run_json_path DESC) = 1"""


def recent_runs_sql(as_of: str) -> str:
    return f"""WITH r AS ({upsert_runs_sql(as_of)})
SELECT company_id, CAST(row_number() OVER (PARTITION BY company_id ORDER BY id DESC) AS INTEGER) AS rank, id, created_at, overall_status
FROM r QUALIFY rank <= 20"""


def run_status_trend_sql(as_of: str) -> str:
    return f"""WITH r AS ({upsert_runs_sql(as_of)})
SELECT company_id, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS runs,
  count(*) FILTER (WHERE overall_status = 'OK') AS ok, count(*) FILTER (WHERE overall_status = 'WARN') AS warn,
  count(*) FILTER (WHERE overall_status = 'FAIL') AS fail,
  count(*) FILTER (WHERE overall_status NOT IN ('OK', 'WARN', 'FAIL') OR overall_status IS NULL) AS other
FROM r GROUP BY ALL"""


UPSERT_ARTIFACTS_SQL = upsert_artifacts_sql("current_timestamp")


TENANT_OVERVIEW_SQL = f"""WITH r AS ({upsert_runs_sql('current_timestamp')}),
last AS (SELECT company_id, count(*) AS runs, arg_max(id, id) AS last_run_id, arg_max(overall_status, id) AS last_run_status
         FROM r WHERE company_id IS NOT NULL GROUP BY company_id),
c AS (SELECT company_id, count(DISTINCT (file_id, line_no)) AS n FROM lead_contacts GROUP BY company_id),
p AS (SELECT company_id, count(DISTINCT (file_id, line_no)) AS n FROM property_leads GROUP BY company_id),
s AS (SELECT company_id, count(DISTINCT (file_id, line_no)) AS n FROM skiptrace_rows GROUP BY company_id)
SELECT t.company_id, {S.clean('t.name')} AS name, t.created_at,
  coalesce(c.n, 0) AS contact_lines, coalesce(p.n, 0) AS property_lines, coalesce(s.n, 0) AS skiptrace_lines,
  coalesce(last.runs, 0) AS runs, last.last_run_id, last.last_run_status
FROM tenants t LEFT JOIN c USING (company_id) LEFT JOIN p USING (company_id) LEFT JOIN s USING (company_id)
LEFT JOIN last USING (company_id)"""
