"""Ready-to-run jobs: each takes a SparkSession and a data folder holding the
lead tables as Parquet (``<folder>/<table>.parquet``) and returns the result
DataFrame.  Jobs that write files take the folder for them, by default a fresh
one under the shared ``spark.checkpoint.dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leadsmith.operators import contacts as contact_ops
from leadsmith.operators import calls, catalog, clusters, ids, linkage, people, properties, reports, suggestions
from leadsmith.operators import skiptrace as skip_ops
from leadsmith.plans import batch, catalogue, changes, quality, staging
from leadsmith.plans import skiptrace as skip_plan
from leadsmith.plans import tenant_imports as tenant_import_plan
from leadsmith.plans import uploads as upload_plan
from leadsmith.sources import files, stored_uploads, templates, uploads
from leadsmith.sources.tables import read_table
from leadsmith.sources.templates import load_template
from leadsmith.storage import shared_path, stored

DEFAULT_TEMPLATE = "minimal"
SKIPTRACE_TEMPLATE = "skiptrace_import"
MAX_SELLERS = 5


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _template(spark: SparkSession, folder: str, template_id: str = DEFAULT_TEMPLATE) -> list[str]:
    return load_template(_t(spark, folder, "template_headers"), template_id)


def normalize_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return contact_ops.normalize_contacts(_t(spark, folder, "lead_contacts"))


def contact_points_long(spark: SparkSession, folder: str) -> DataFrame:
    return contact_ops.contact_points_long(_t(spark, folder, "lead_contacts"))


def rank_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return contact_ops.rank_contacts(_t(spark, folder, "lead_contacts"))


def parse_property_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return properties.parse_property_addresses(_t(spark, folder, "property_leads"))


def property_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return properties.property_sellers(_t(spark, folder, "property_leads"))


def properties_from_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return properties.properties_from_contacts(_t(spark, folder, "lead_contacts"))


def import_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    return properties.import_cleanup(_t(spark, folder, "property_leads"))


def address_variants(spark: SparkSession, folder: str) -> DataFrame:
    return properties.address_variants(_t(spark, folder, "property_leads"))


def build_staging(spark: SparkSession, folder: str) -> DataFrame:
    return staging.build_staging(
        _t(spark, folder, "property_leads"), _t(spark, folder, "lead_contacts"),
        _template(spark, folder), MAX_SELLERS,
    )


def build_staging_contacts_only(spark: SparkSession, folder: str) -> DataFrame:
    return staging.build_staging_contacts_only(
        _t(spark, folder, "lead_contacts"), _template(spark, folder), MAX_SELLERS
    )


def _matched(spark: SparkSession, folder: str) -> DataFrame:
    return staging.matched_properties(_t(spark, folder, "property_leads"), _t(spark, folder, "lead_contacts"), MAX_SELLERS)


def match_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.match_contacts(_matched(spark, folder))


def skiptrace_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.skiptrace_backfill(_matched(spark, folder), _t(spark, folder, "skiptrace_rows"), MAX_SELLERS)


def call_list(spark: SparkSession, folder: str) -> DataFrame:
    return calls.call_list(_t(spark, folder, "lead_contacts"), _t(spark, folder, "skiptrace_rows"))


def _staging(spark: SparkSession, folder: str) -> DataFrame:
    return build_staging(spark, folder)


def shape_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shape_summary({t: _t(spark, folder, t) for t in reports.EXPORT_TABLES})


def null_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.null_report({t: _t(spark, folder, t) for t in reports.EXPORT_TABLES})


def owner_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.owner_counts(_t(spark, folder, "property_leads"))


def duplicate_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_stats(_t(spark, folder, "property_leads"))


def address_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.address_collisions(_t(spark, folder, "lead_contacts"))


def cleanup_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cleanup_summary(_t(spark, folder, "property_leads"), _t(spark, folder, "lead_contacts"))


def phone_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return reports.phone_reuse(_t(spark, folder, "lead_contacts"))


def email_reuse(spark: SparkSession, folder: str) -> DataFrame:
    return reports.email_reuse(_t(spark, folder, "lead_contacts"))


def client_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.client_rollup(_t(spark, folder, "property_leads"), _t(spark, folder, "lead_contacts"))


def top_offenders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_offenders(_t(spark, folder, "lead_contacts"))


def phone_reuse_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.phone_reuse_approx(_t(spark, folder, "lead_contacts"))


def distinct_addresses_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_addresses_approx(_t(spark, folder, "lead_contacts"), _t(spark, folder, "property_leads"))


def seller_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.seller_summary(_matched(spark, folder), _t(spark, folder, "lead_contacts"))


def seller_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.seller_coverage(_staging(spark, folder))


def match_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.match_rate(_matched(spark, folder))


def matched_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.matched_addresses(_matched(spark, folder))


def unmatched_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return linkage.unmatched_addresses(_matched(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_gate(_matched(spark, folder))


def debug_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return quality.debug_metrics(
        _t(spark, folder, "property_leads"), _t(spark, folder, "lead_contacts"), _matched(spark, folder)
    )


# Skip-trace conversion.  Jobs use a fixed seed so repeated runs give the
# same ids; ``as_of`` defaults to today.
ID_SEED = 20250101


def _skiptrace(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "skiptrace_rows")


def skiptrace_contact_points(spark: SparkSession, folder: str) -> DataFrame:
    return skip_ops.skiptrace_contact_points(_skiptrace(spark, folder))


def skiptrace_first_persons(spark: SparkSession, folder: str) -> DataFrame:
    return skip_ops.skiptrace_first_persons(_skiptrace(spark, folder))


def skiptrace_input_stats(spark: SparkSession, folder: str) -> DataFrame:
    return skip_ops.skiptrace_input_stats(_skiptrace(spark, folder))


def phone_flag_stats(spark: SparkSession, folder: str) -> DataFrame:
    return skip_ops.phone_flag_stats(_skiptrace(spark, folder))


def phone_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return skip_ops.phone_type_counts(_skiptrace(spark, folder))


def unmapped_columns(spark: SparkSession, folder: str) -> DataFrame:
    return skip_ops.unmapped_columns(_skiptrace(spark, folder))


def _converted(spark: SparkSession, folder: str) -> DataFrame:
    return skip_plan.convert_skiptrace(_skiptrace(spark, folder), seed=ID_SEED)


def convert_skiptrace(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The converted rows; the full import table is written to ``output``."""
    converted = stored(_converted(spark, folder), "converted")
    table = skip_plan.to_template(converted, _template(spark, folder, SKIPTRACE_TEMPLATE))
    table.write.mode("overwrite").parquet(output or shared_path(spark, "skiptrace-import"))
    return converted


def seller_rows(spark: SparkSession, folder: str) -> DataFrame:
    return skip_plan.seller_rows(_converted(spark, folder))


def contact_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return skip_plan.contact_coverage(_converted(spark, folder))


def missing_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return skip_plan.missing_sellers(_converted(spark, folder))


def run_skiptrace(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The conversion report of every file; import tables, seller rows and the
    report are written under ``output``."""
    report = skip_plan.write_skiptrace(
        _skiptrace(spark, folder), _template(spark, folder, SKIPTRACE_TEMPLATE),
        output or shared_path(spark, "skiptrace"), seed=ID_SEED)
    return report.drop("status")


def assign_external_ids(spark: SparkSession, folder: str) -> DataFrame:
    staged = _staging(spark, folder).select("company_id", "full_address")
    return ids.assign_external_ids(staged, ["full_address"], digits=10, seed=ID_SEED).select(
        "company_id", "full_address", "external_id"
    )


# Run catalogue.
def _run_fields(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.run_fields(_t(spark, folder, "run_records"))


def read_run_records(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.read_run_records(_t(spark, folder, "run_records"))


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.run_status(_t(spark, folder, "run_records"))


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.upsert_runs(_run_fields(spark, folder))


def upsert_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The runs table, written as a new snapshot."""
    return stored(_runs(spark, folder), "runs")


def upsert_companies(spark: SparkSession, folder: str) -> DataFrame:
    """The companies table, written as a new snapshot."""
    return stored(catalog.upsert_companies(_run_fields(spark, folder)), "companies")


def upsert_artifacts(spark: SparkSession, folder: str) -> DataFrame:
    """The artifacts table, written as a new snapshot."""
    return stored(catalog.upsert_artifacts(_run_fields(spark, folder), _t(spark, folder, "file_listing")), "artifacts")


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.recent_runs(_runs(spark, folder))


def run_status_trend(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.run_status_trend(_runs(spark, folder))


def step_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.step_duration_percentiles(_run_fields(spark, folder))


def ingest_run_catalogue(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The runs table of a new catalogue under ``output``, with its companies
    and artifacts tables beside it."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return catalogue.ingest_batch(
        spark, _t(spark, folder, "run_records"), _t(spark, folder, "file_listing"),
        output or shared_path(spark, "catalogue"), 0, now)["runs"]


# Uploads, file listing and templates.
def read_contacts_csv(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.read_contacts_csv(_t(spark, folder, "export_lines"))


def read_embedded_csv(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.read_embedded_csv(_t(spark, folder, "export_lines"))


def validate_uploads(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """The verdict on every upload; ragged records are written to ``quarantine``."""
    lines = _t(spark, folder, "export_lines")
    uploads.quarantine_ragged(lines, quarantine or shared_path(spark, "quarantine"))
    return uploads.validate_uploads(lines)


def preview_file(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.preview_file(_t(spark, folder, "export_lines"))


def classify_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.classify_files(_t(spark, folder, "file_listing"))


def source_label(spark: SparkSession, folder: str) -> DataFrame:
    return files.source_labels(_t(spark, folder, "file_listing"))


def template_columns(spark: SparkSession, folder: str) -> DataFrame:
    return templates.template_columns(_t(spark, folder, "template_headers"))


# Batch runs.
def _props_contacts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "property_leads"), _t(spark, folder, "lead_contacts")


def _import_table(spark: SparkSession, folder: str) -> DataFrame:
    props, contacts = _props_contacts(spark, folder)
    return batch.run_build(props, contacts, _template(spark, folder), MAX_SELLERS, seed=ID_SEED)


def run_build(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build every company, write its import table, reports and run record
    under ``output``, and return the import tables as read back."""
    props, contacts = _props_contacts(spark, folder)
    template = _template(spark, folder)
    run = batch.build_run(props, contacts, template, MAX_SELLERS, seed=ID_SEED)
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d_%H-%M-%S")
    paths = batch.write_run(run, template, output or shared_path(spark, "run"), run_id, _t(spark, folder, "tenants"))
    return batch.read_import_csv(spark, template, paths["import_csv"])


def run_seller_summary(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The sellers of every import row with the row's id; written under
    ``output`` beside the import tables of the same run."""
    props, contacts = _props_contacts(spark, folder)
    template = _template(spark, folder)
    run = batch.build_run(props, contacts, template, MAX_SELLERS, seed=ID_SEED)
    batch.write_sellers(run, template, output or shared_path(spark, "seller-summary"))
    summary = run.seller_summary.withColumnRenamed("External Id", "external_id")
    return summary.select("company_id", "full_address", "external_id", *[c for c in summary.columns if c.startswith(("seller_", "contacts_", "likely_"))])


def import_changes(spark: SparkSession, folder: str, since: str = "2026-07-01 00:00:00+00:00", output: str | None = None) -> DataFrame:
    """Import rows that are new, changed or removed since the files listed
    before ``since``; also written per company under ``output``."""
    props, contacts = _props_contacts(spark, folder)
    found = changes.import_changes(props, contacts, _t(spark, folder, "file_listing"), _template(spark, folder), since, MAX_SELLERS)
    found = stored(found, "changes")
    batch.write_json(found, output or shared_path(spark, "import-changes"))
    names = ("external_id", "status", "campaign", "phase", "seller", "seller2", "seller3", "tags")
    return found.select("company_id", "full_address", "change", "changed_columns", *names)


def mapping_preview(spark: SparkSession, folder: str) -> DataFrame:
    return batch.mapping_preview(_t(spark, folder, "lead_contacts"), _template(spark, folder), MAX_SELLERS, seed=ID_SEED)


def mapping_manifest(spark: SparkSession, folder: str) -> DataFrame:
    props, _ = _props_contacts(spark, folder)
    return batch.mapping_manifest(_import_table(spark, folder), props, _template(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    props, contacts = _props_contacts(spark, folder)
    template = _template(spark, folder)
    return batch.stage_counts(props, contacts, batch.build_all(props, contacts, template, MAX_SELLERS), template)


def export_tenant_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The manifest of the workbooks written, with CSV files, under ``output``."""
    table = stored(_import_table(spark, folder), "import-table")
    return batch.write_tenant_files(table, _template(spark, folder), output or shared_path(spark, "exports"))


def build_tenant_imports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Import rows in each company's own template, also written as CSV and workbooks under ``output``."""
    props, contacts = _props_contacts(spark, folder)
    return tenant_import_plan.build_tenant_imports(
        props, contacts, _t(spark, folder, "template_headers"), output or shared_path(spark, "tenant-imports"), MAX_SELLERS, seed=ID_SEED)


def address_clusters_summary(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.cluster_sizes(shared_contact_clusters(spark, folder))


def resolve_people(spark: SparkSession, folder: str) -> DataFrame:
    return people.resolve_people(*(_t(spark, folder, t) for t in ("lead_contacts", "property_leads", "skiptrace_rows")))


def suggest_address_matches(spark: SparkSession, folder: str) -> DataFrame:
    return suggestions.suggest_address_matches(_matched(spark, folder), _t(spark, folder, "lead_contacts"))


def shared_contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.shared_contact_clusters(_t(spark, folder, "lead_contacts"))


def tenant_overview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tenant_overview(
        _t(spark, folder, "tenants"), _t(spark, folder, "lead_contacts"), _t(spark, folder, "property_leads"),
        _t(spark, folder, "skiptrace_rows"), _runs(spark, folder),
    )


# Stored uploads, whatever their headers.


def _stored_uploads(spark: SparkSession, folder: str, *roles: str) -> stored_uploads.StoredUploads:
    return stored_uploads.read_stored_uploads(_t(spark, folder, "uploads"), _t(spark, folder, "upload_lines"), roles or None)


def upload_report(spark: SparkSession, folder: str) -> DataFrame:
    return stored_uploads.upload_report(_stored_uploads(spark, folder))


def build_from_uploads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Import tables built from stored contact and property uploads, written under ``output``."""
    return upload_plan.build_from_uploads(
        _stored_uploads(spark, folder), _template(spark, folder), output or shared_path(spark, "uploads-build"), MAX_SELLERS)


def convert_skiptrace_uploads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Import rows of stored skip-trace uploads, written per file under ``output``."""
    return upload_plan.convert_uploads(
        _stored_uploads(spark, folder, "skiptrace"), _template(spark, folder, SKIPTRACE_TEMPLATE), output or shared_path(spark, "uploads-skiptrace"), seed=ID_SEED)
