"""Upload streams: parts of a file over several runs, and archiving."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadsmith.plans.staging import build_staging_contacts_only
from leadsmith.storage import shared_path
from leadsmith.streaming.jobs import PER_FILE, process_and_archive, process_new_files, stream_skiptrace_convert

SCHEMA = "file_id long, line_no long, company_id string, associated_property_address_full string, first_name string"
TEMPLATE = ["Full Address", "Seller", "Tags"]


def test_processed_uploads_leave_the_landing_folder(spark):
    """Made-up contact lines; the first upload arrives in two parts."""
    line = lambda file_id, n: (file_id, n, "c", f"{n} Oak St, Town", f"Ann{n}")
    arrivals = [[line(1, 2), line(2, 2)], [line(1, 3), line(3, 2)], []]
    base = shared_path(spark, "arrivals")
    for rows in arrivals:
        if rows:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        process_and_archive(spark, f"{base}/landing", f"{base}/out", f"{base}/checkpoint", TEMPLATE, SCHEMA, f"{base}/archive")
        assert spark.read.schema(SCHEMA).parquet(f"{base}/landing").count() == 0
    every = spark.createDataFrame([r for rows in arrivals for r in rows], SCHEMA)
    archived = spark.read.option("recursiveFileLookup", "true").schema(SCHEMA).parquet(f"{base}/archive")
    assert sorted(archived.collect()) == sorted(every.collect())
    built = spark.read.parquet(f"{base}/out").select("file_id", "full_address", "seller")
    expected = build_staging_contacts_only(every, TEMPLATE, scope=PER_FILE).select(built.columns)
    assert sorted(built.collect()) == sorted(expected.collect())


def test_lines_of_many_uploads_are_kept_in_few_files(spark):
    """Made-up contact lines: forty uploads, of which three get more lines in later runs."""
    line = lambda file_id, n: (file_id, n, "c", f"{n} Elm St, Town", f"Bo{n}")
    arrivals = [[line(f, n) for f in range(40) for n in (2, 3)], [line(7, 4), line(8, 4)], [line(7, 5), line(9, 4), line(50, 2)]]
    base = shared_path(spark, "many-arrivals")
    for rows in arrivals:
        spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(f"{base}/landing")
        process_new_files(spark, f"{base}/landing", f"{base}/out", f"{base}/checkpoint", TEMPLATE, SCHEMA).awaitTermination()
    kept = spark.read.parquet(f"{base}/out-lines/lines")
    assert kept.select(F.input_file_name()).distinct().count() < 20
    last = kept.where("batch = 2").select("file_id", "line_no").collect()
    assert sorted(map(tuple, last)) == [(7, 2), (7, 3), (7, 4), (7, 5), (9, 2), (9, 3), (9, 4), (50, 2)]
    built = spark.read.parquet(f"{base}/out").select("file_id", "full_address", "seller")
    every = spark.createDataFrame([r for rows in arrivals for r in rows], SCHEMA)
    expected = build_staging_contacts_only(every, TEMPLATE, scope=PER_FILE).select(built.columns)
    assert sorted(built.collect()) == sorted(expected.collect())


def test_converted_uploads_are_written_as_one_file_each(spark):
    """Made-up skip-trace lines: twelve uploads that arrive together."""
    schema = "file_id long, line_no long, company_id string, input_address string, first_name string, phone string"
    rows = [(f, n, f"c{f % 3}", f"{n} Elm St", f"Bo{n}", f"555{f:03}{n:04}") for f in range(12) for n in range(2, 60)]
    base = shared_path(spark, "skiptrace-arrivals")
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{base}/landing")
    template = ["External Id", "Full Address", "Seller", "Seller Phone"]
    stream_skiptrace_convert(
        spark, f"{base}/landing", f"{base}/out", f"{base}/checkpoint", schema, template, "2027-01-01", 7).awaitTermination()
    for table, count in (("import", len(rows)), ("seller_rows", len(rows)), ("report", 12)):
        written = spark.read.parquet(f"{base}/out/{table}")
        assert written.count() == count
        assert written.select("file_id", F.input_file_name()).distinct().count() == 12
    tasks = F.regexp_extract(F.input_file_name(), r"part-([0-9]+)", 1)
    assert written.select(tasks).distinct().count() > 1
