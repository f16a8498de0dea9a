"""The per-company batch build: inputs -> import table, reports, run record.

``build_run`` stores the matched addresses and returns every output of a run as
DataFrames covering all companies at once; ``write_run`` writes them partitioned by company, so a
re-run overwrites exactly the companies it built and nothing else.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators import reports
from leadsmith.operators.ids import assign_external_ids, draw_seed
from leadsmith.operators.linkage import match_properties
from leadsmith.operators.properties import (
    DEFAULT_VENDOR_LABEL,
    derived_property_groups,
    properties_from_contacts,
    property_groups,
    sanitize_for_import,
)
from leadsmith.operators.sequence import number_rows, top_rows
from leadsmith.plans import quality, staging
from leadsmith.sources.tables import lines
from leadsmith.storage import stored

IMPORT_ID_DIGITS = 10
MANIFEST_SAMPLE_ROWS = 500
MANIFEST_EXAMPLE_WIDTH = 80
PREVIEW_CONTACT_LINES = 2_500
PREVIEW_ADDRESSES = 50
PROPERTY_BUSINESS_COLUMNS = 17
CONTACT_BUSINESS_COLUMNS = 13
DERIVED_PROPERTY_COLUMNS = 9
WORKBOOK_DATA_ROWS = 1_048_575

ADDRESS_PART_COLUMNS = ("Full Address", "Street", "City", "State", "Zip Code")
DEFAULT_COLUMNS = ("Status", "Campaign", "Phase")
SELLER_NAME_SLOTS = ("Seller", "Seller2", "Seller3", "Seller4", "Seller5")


def split_by_property_rows(props: DataFrame, contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contacts of companies with property rows, and of those without.

    The company list is one row per company; the join is planned by its
    size at run time."""
    with_props = props.select("company_id").distinct()
    return (
        contacts.join(with_props, "company_id", "left_semi"),
        contacts.join(with_props, "company_id", "left_anti"),
    )


def match_all(
    props: DataFrame, contacts: DataFrame, max_sellers: int = 5, vendor_label: str = DEFAULT_VENDOR_LABEL
) -> DataFrame:
    """The addresses of every company with their selected sellers: those of its
    property rows when it has some, else those of its contacts.

    Both kinds of addresses meet one ranking of all contacts."""
    if max_sellers < 1:
        raise ValueError("max_sellers must be at least 1")
    _, contacts_only = split_by_property_rows(props, contacts)
    groups = property_groups(props, max_sellers).unionByName(derived_property_groups(contacts_only, vendor_label))
    return match_properties(groups, contacts, max_sellers)


def build_all(
    props: DataFrame, contacts: DataFrame, template: Sequence[str], max_sellers: int = 5,
    vendor_label: str = DEFAULT_VENDOR_LABEL,
) -> DataFrame:
    """The staging build of every company (see ``match_all``)."""
    return staging.fill_template(match_all(props, contacts, max_sellers, vendor_label), template, max_sellers, vendor_label)


def cleanup_for_import(staged: DataFrame) -> DataFrame:
    """Every column made import-safe; the full address loses a final ZIP."""
    cols = []
    for c in staged.columns:
        if c == "company_id":
            cols.append(F.col(c))
            continue
        v = sanitize_for_import(c)
        if c == "full_address":
            v = T.strip_zip_from_address(v)
        cols.append(v.alias(c))
    return staged.select(*cols)


def with_import_ids(
    staged: DataFrame, seed: int, digits: int = IMPORT_ID_DIGITS, scope: Sequence[str] = ("company_id",)
) -> DataFrame:
    """New random ``external_id`` per row, distinct within the scope (company)."""
    return assign_external_ids(staged, ["full_address"], list(scope), digits=digits, seed=seed)


def run_build(
    props: DataFrame, contacts: DataFrame, template: Sequence[str], max_sellers: int = 5,
    seed: int | None = None, vendor_label: str = DEFAULT_VENDOR_LABEL,
) -> DataFrame:
    """The finished import table of every company: build, new ids, cleanup."""
    seed = draw_seed() if seed is None else seed
    return cleanup_for_import(with_import_ids(build_all(props, contacts, template, max_sellers, vendor_label), seed))


def first_lines(contacts: DataFrame, n_lines: int) -> DataFrame:
    """The first ``n_lines`` distinct lines of each company in file order.

    Line keys alone tell where a company's head ends, so only the lines of the heads
    are shuffled; there is one such key per company."""
    place = F.struct("file_id", "line_no")
    keys = contacts.select("company_id", "file_id", "line_no").distinct()
    ends = top_rows(keys, ["company_id"], [F.col("file_id"), F.col("line_no")], n_lines, out="_n").groupBy("company_id").agg(
        F.max(place).alias("_end"))
    heads = contacts.join(F.broadcast(ends), "company_id").where(place <= F.col("_end")).select(contacts.columns)
    return top_rows(heads, ["company_id", "file_id", "line_no"], [F.col("file_id")], 1, out="_copy").drop("_copy")


def mapping_preview(
    contacts: DataFrame, template: Sequence[str], max_sellers: int = 5, seed: int | None = None,
    vendor_label: str = DEFAULT_VENDOR_LABEL,
    n_lines: int = PREVIEW_CONTACT_LINES, n_addresses: int = PREVIEW_ADDRESSES,
) -> DataFrame:
    """Dry run of the contacts-only build on each company's first
    ``n_lines`` contact lines and their first ``n_addresses`` addresses.

    Nothing is written; the ZIP stays in the full address."""
    seed = draw_seed() if seed is None else seed
    head = first_lines(contacts, n_lines)
    addr = T.clean("associated_property_address_full")
    firsts = head.where(addr != "").groupBy("company_id", addr.alias("_a")).agg(
        F.min(F.struct("file_id", "line_no")).alias("_first")
    )
    keep = top_rows(firsts, ["company_id"], [F.col("_first")], n_addresses, out="_k").select("company_id", "_a")
    kept = head.join(keep, (head["company_id"] == keep["company_id"]) & (addr == keep["_a"]), "left_semi")
    staged = staging.build_staging_contacts_only(kept, template, max_sellers, vendor_label)
    cleaned = with_import_ids(staged, seed)
    return cleaned.select(
        *[F.col(c) if c == "company_id" else sanitize_for_import(c).alias(c) for c in cleaned.columns]
    )


def _source_rule(name: str) -> tuple[str, str]:
    """How a template column is filled: (source, rule) for companies with property rows."""
    if name == "External Id":
        return "computed", "new random numeric id, distinct within the company"
    if name in ADDRESS_PART_COLUMNS:
        return "desired_outcome", "from the address group's first property row"
    if name in DEFAULT_COLUMNS:
        return "constant/default", "property row value, else the default"
    if name == "Tags":
        return "computed", "extra_sellers: names of sellers beyond the slots"
    if name in SELLER_NAME_SLOTS or (name.startswith("Seller") and ("Email" in name or "Phone" in name)):
        return "contacts", "ranked contacts at the address, else the property's own sellers"
    return "blank", "left empty"


def mapping_manifest(import_table: DataFrame, props: DataFrame, template: Sequence[str]) -> DataFrame:
    """Per company and template column: where its values come from, the
    rule, and the first non-blank value among the first 500 rows."""
    has_props = props.select("company_id").distinct().withColumn("_props", F.lit(True))
    # Full Address first; the other columns break ties so the sample is the
    # same on every run (ids last: they differ between runs).
    others = [T.snake_name(n) for n in template if T.snake_name(n) not in ("full_address", "external_id")]
    order = [F.col("full_address").asc(), *[F.col(c).asc() for c in others], F.col("external_id").asc()]
    head = top_rows(import_table, ["company_id"], order, MANIFEST_SAMPLE_ROWS, out="_r")
    cells = F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(T.snake_name(n)).alias("value"))
        for i, n in enumerate(template)
    ])
    long = head.select("company_id", "_r", F.inline(cells))
    text = T.clean(F.regexp_replace("value", "[\r\n]", " "))
    examples = long.where(text != "").groupBy("company_id", "position").agg(
        F.min_by(text, F.col("_r")).alias("example")
    )
    specs = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(n).alias("template_column"),
                 F.lit(_source_rule(n)[0]).alias("source"), F.lit(_source_rule(n)[1]).alias("rule"))
        for i, n in enumerate(template)
    ])
    companies = import_table.select("company_id").distinct().join(has_props, "company_id", "left")
    grid = companies.select("company_id", "_props", F.inline(specs))
    source = F.when(
        F.col("template_column").isin(*ADDRESS_PART_COLUMNS) & ~F.coalesce(F.col("_props"), F.lit(False)),
        F.lit("contacts-derived"),
    ).otherwise(F.col("source"))
    ex = F.coalesce(F.col("example"), F.lit(""))
    ex = F.when(F.length(ex) > MANIFEST_EXAMPLE_WIDTH, F.concat(F.substring(ex, 1, MANIFEST_EXAMPLE_WIDTH - 1), F.lit("\u2026"))).otherwise(ex)
    return grid.join(examples, ["company_id", "position"], "left").select(
        "company_id", F.col("position").cast("int"), "template_column", source.alias("source"), "rule", ex.alias("example")
    )


def stage_counts(props: DataFrame, contacts: DataFrame, staged: DataFrame, template: Sequence[str]) -> DataFrame:
    """Rows and columns at each stage of each company's build."""
    width = len(template)
    prop_rows = lines(props).groupBy("company_id").agg(F.count(F.lit(1)).alias("rows"))
    contact_rows = lines(contacts).groupBy("company_id").agg(F.count(F.lit(1)).alias("rows"))
    _, contacts_only = split_by_property_rows(props, contacts)
    derived = properties_from_contacts(contacts_only).groupBy("company_id").agg(F.count(F.lit(1)).alias("rows"))
    built = staged.groupBy("company_id").agg(F.count(F.lit(1)).alias("rows"))
    companies = built.select("company_id")

    def stage(df: DataFrame, name: str, cols: int, fill_zero: bool) -> DataFrame:
        how = "left" if fill_zero else "inner"
        return companies.join(df, "company_id", how).select(
            "company_id", F.lit(name).alias("stage"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.lit(cols).cast("int").alias("cols"),
        )

    template_stage = companies.select("company_id", F.lit("load_template").alias("stage"),
                                      F.lit(0).cast("bigint").alias("rows"), F.lit(width).cast("int").alias("cols"))
    return (
        stage(prop_rows, "load_desired", PROPERTY_BUSINESS_COLUMNS, False)
        .unionByName(stage(contact_rows, "load_contacts", CONTACT_BUSINESS_COLUMNS, True))
        .unionByName(stage(derived, "derive_properties_from_contacts", DERIVED_PROPERTY_COLUMNS, False))
        .unionByName(template_stage)
        .unionByName(stage(built, "build_staging", width, False))
    )


def number_workbook_rows(import_table: DataFrame, rows_per_workbook: int = WORKBOOK_DATA_ROWS) -> DataFrame:
    """The rows with their position ``_n`` in Full Address order and the number
    ``seq`` of their workbook within the company."""
    numbered = number_rows(import_table, ["company_id"], [F.col("full_address").asc()], out="_n")
    return numbered.withColumn("seq", (F.floor((F.col("_n") - 1) / rows_per_workbook) + 1).cast("int"))


def _manifest(workbook_rows: DataFrame) -> DataFrame:
    return workbook_rows.groupBy("company_id", "seq").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("full_address").alias("first_address"),
        F.max("full_address").alias("last_address"),
    )


def workbook_manifest(import_table: DataFrame, rows_per_workbook: int = WORKBOOK_DATA_ROWS) -> DataFrame:
    """Per company the workbooks its import table needs: consecutive runs of
    at most ``rows_per_workbook`` rows in Full Address order."""
    return _manifest(number_workbook_rows(import_table.select("company_id", "full_address"), rows_per_workbook))


@dataclass
class RunOutputs:
    """Every output of one batch run, as DataFrames over all companies."""

    staged: DataFrame
    import_table: DataFrame
    seller_summary: DataFrame
    address_collisions: DataFrame
    phone_reuse: DataFrame
    email_reuse: DataFrame
    client_rollup: DataFrame
    mapping_manifest: DataFrame
    quality_gate: DataFrame
    stage_counts: DataFrame


def build_run(
    props: DataFrame, contacts: DataFrame, template: Sequence[str], max_sellers: int = 5,
    seed: int | None = None, vendor_label: str = DEFAULT_VENDOR_LABEL,
) -> RunOutputs:
    """All outputs of a batch run.  The matched addresses are stored with their
    new ids; import table, seller summary and gate all come from them.  The first
    two are stored as well: sorting them for their files reads them twice."""
    seed = draw_seed() if seed is None else seed
    matched = stored(with_import_ids(match_all(props, contacts, max_sellers, vendor_label), seed), "matched")
    staged = staging.fill_template(matched, template, max_sellers, vendor_label)
    import_table = stored(cleanup_for_import(staged), "import-table")
    summary = stored(quality.seller_summary(matched, contacts, F.col("external_id").alias("External Id")), "seller-summary")
    return RunOutputs(
        staged=staged,
        import_table=import_table,
        seller_summary=summary,
        address_collisions=reports.address_collisions(contacts),
        phone_reuse=reports.phone_reuse(contacts),
        email_reuse=reports.email_reuse(contacts),
        client_rollup=reports.client_rollup(props, contacts),
        mapping_manifest=mapping_manifest(import_table, props, template),
        quality_gate=quality.quality_gate(matched),
        stage_counts=stage_counts(props, contacts, staged, template),
    )


def _csv(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").partitionBy("company_id")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_import_csv(import_table: DataFrame, template: Sequence[str], path: str) -> None:
    """The import table as CSV per company, ascending by full address,
    template headers in template order."""
    ordered = reports.report_order(import_table, "import_table")
    _csv(ordered.select("company_id", *[F.col(T.snake_name(n)).alias(n) for n in template]), path)


def read_import_csv(spark: SparkSession, template: Sequence[str], path: str) -> DataFrame:
    """The import tables that ``write_import_csv`` wrote, under their column names."""
    schema = ", ".join(f"`{n}` string" for n in [*template, "company_id"])
    rows = spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)
    return rows.select("company_id", *[F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(T.snake_name(n)) for n in template])


_STEP = ("struct<name: string, status: string, started_at: string, ended_at: string, duration_ms: bigint, "
         "metrics: map<string,string>, error: string>")


def run_record(
    outputs: RunOutputs, run_id: str, created_at: str, paths: dict[str, str], written: Sequence[tuple],
    tenants: DataFrame | None = None,
) -> DataFrame:
    """One run record per company, in the form that ``read_run_json`` reads.

    ``written`` holds one step per output: name, status, start, end,
    milliseconds, metrics and error.  The build's row counts follow as steps of
    their own.  A failed step fails the run of every company."""
    failed = [f"step_failed:{step[0]}" for step in written if step[1] != "ok"]
    fields = ("name", "status", "started_at", "ended_at", "duration_ms", "metrics", "error")
    steps = json.dumps([dict(zip(fields, step)) for step in written])
    rows = outputs.staged.select("company_id").distinct().withColumn("written", F.from_json(F.lit(steps), f"array<{_STEP}>"))
    if failed:
        rows = rows.select("*", F.lit("FAIL").alias("status"), F.array(*map(F.lit, failed)).alias("reasons"))
    else:
        counted = F.struct(
            F.col("stage").alias("name"), F.lit("ok").alias("status"), F.lit(None).cast("string").alias("started_at"),
            F.lit(None).cast("string").alias("ended_at"), F.lit(None).cast("bigint").alias("duration_ms"),
            F.create_map(F.lit("rows"), F.col("rows").cast("string"), F.lit("cols"), F.col("cols").cast("string")).alias("metrics"),
            F.lit(None).cast("string").alias("error"))
        stages = outputs.stage_counts.groupBy("company_id").agg(F.collect_list(counted).alias("counted"))
        gate = outputs.quality_gate.select("company_id", "status", "reasons")
        rows = rows.join(stages, "company_id", "left").join(gate, "company_id", "left").withColumn(
            "written", F.concat(F.coalesce("counted", F.array().cast(f"array<{_STEP}>")), "written"))
    names = F.lit("").alias("name")
    if tenants is not None:
        known = tenants.groupBy("company_id").agg(F.max("name").alias("name"))
        rows, names = rows.join(known, "company_id", "left"), F.coalesce("name", F.lit(""))
    files = [x for name, path in paths.items() for x in (F.lit(name), F.lit(path))]
    return rows.select(
        "company_id", F.lit(run_id).alias("run_id"), F.lit(created_at).alias("created_at"),
        F.create_map(F.lit("company_id"), F.col("company_id"), F.lit("company_name"), names).alias("inputs"),
        F.create_map(*files).alias("outputs"),
        F.struct(F.coalesce("status", F.lit("OK")).alias("overall_status"),
                 F.coalesce("reasons", F.array().cast("array<string>")).alias("overall_reasons")).alias("summary"),
        F.col("written").alias("steps"),
    )


def write_json(df: DataFrame, path: str) -> None:
    """JSON lines per company; only the companies present are replaced."""
    (df.write.mode("overwrite").partitionBy("company_id")
     .option("partitionOverwriteMode", "dynamic").json(path))


def write_sellers(outputs: RunOutputs, template: Sequence[str], out_dir: str) -> None:
    """The import tables of a run and, beside them, who sells at each address."""
    base = out_dir.rstrip("/")
    write_import_csv(outputs.import_table, template, f"{base}/import_csv")
    _csv(reports.report_order(outputs.seller_summary, "seller_summary"), f"{base}/seller_summary")


def write_run(
    outputs: RunOutputs, template: Sequence[str], out_dir: str, run_id: str, tenants: DataFrame | None = None
) -> dict[str, str]:
    """Write a run's outputs under ``out_dir``, each partitioned by company,
    and a run record per company; ``tenants`` (company_id, name) names them.

    Dynamic partition overwrite replaces exactly the companies of this run,
    so a re-run replaces its outputs and never appends.  When an output can't
    be written, the record says so and the error is raised.  Returns the paths."""
    base = out_dir.rstrip("/")
    writers = {"import_csv": lambda path: write_import_csv(outputs.import_table, template, path)}
    for name in ("seller_summary", "address_collisions", "phone_reuse", "email_reuse"):
        writers[name] = lambda path, name=name: _csv(reports.report_order(getattr(outputs, name), name), path)
    writers["client_rollup"] = lambda path: _csv(outputs.client_rollup, path)
    writers["mapping_manifest"] = lambda path: write_json(outputs.mapping_manifest, path)
    paths = {name: f"{base}/{name}" for name in writers}

    created, steps, error = _now(), [], None
    for name, write in writers.items():
        started, clock = _now(), time.monotonic()
        try:
            write(paths[name])
        except Exception as e:  # recorded, then raised below
            error = e
        took = int(1000 * (time.monotonic() - clock))
        steps.append((f"write_{name}", "fail" if error else "ok", started, _now(), took, {}, str(error)[:1000] if error else None))
        if error:
            break
    records = f"{base}/runs/run={run_id}"
    write_json(run_record(outputs, run_id, created, paths, steps, tenants), records)
    if error:
        raise error
    return paths | {"run_record": records}


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_tenant_files(import_table: DataFrame, template: Sequence[str], out_dir: str,
                       rows_per_workbook: int = WORKBOOK_DATA_ROWS) -> DataFrame:
    """Write each company's import table as CSV (``<out_dir>/csv``,
    partitioned by company, only the companies present are replaced) and as
    workbooks of at most ``rows_per_workbook`` rows in Full Address order
    (``<out_dir>/workbooks``); returns the workbook manifest."""
    from leadsmith.sources.xlsx import write_workbooks

    base = out_dir.rstrip("/")
    write_import_csv(import_table, template, f"{base}/csv")
    chunked = number_workbook_rows(import_table, rows_per_workbook)
    write_workbooks(
        chunked, ["company_id", "seq"], "_n", [T.snake_name(n) for n in template], f"{base}/workbooks", header=template
    ).write.mode("overwrite").parquet(f"{base}/written")
    return _manifest(chunked)
