"""Data-quality reports over the raw exports: shapes, nulls, duplicates,
per-address collisions and phones or e-mails reused across addresses.

Every report is an aggregation.  Hot values (a large apartment complex, a
placeholder phone) are handled by aggregating on the finer key first, so
map-side partial aggregation folds them before any shuffle, and samples are
taken with a window-group limit rather than by collecting whole groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T
from leadsmith.operators.contacts import EMAIL_COLUMNS, PHONE_COLUMNS, contact_points_long
from leadsmith.operators.sequence import top_rows
from leadsmith.sources.tables import lines

SAMPLE_SIZE = 10
VALUE_KEY = ["company_id", "kind", "value"]

# Skip-trace, contact and property exports keyed by the table name reports use.
EXPORT_TABLES = ("lead_contacts", "property_leads", "skiptrace_rows")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1)).cast("bigint")


def shape_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per export table and company: rows as read, distinct lines, column count."""
    out = None
    for name, df in tables.items():
        per_line = df.groupBy("company_id", "file_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
        part = per_line.groupBy("company_id").agg(
            F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_lines")
        ).select(
            F.lit(name).alias("table_name"), "company_id", "rows", "distinct_lines",
            F.lit(len(df.columns)).cast("bigint").alias("columns"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def null_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per export table and column: nulls, blank-but-not-null values and rows.

    One aggregation pass per table computes every column's counts; the
    single result row is then unpivoted."""
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in df.columns:
            aggs.append(_count_if(F.col(c).isNull()).alias(f"n__{c}"))
            aggs.append(_count_if(F.col(c).isNotNull() & (T.clean(c) == "")).alias(f"b__{c}"))
        wide = df.agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("null_count"),
                     F.col(f"b__{c}").alias("blank_count"))
            for c in df.columns
        ])
        part = wide.select(F.lit(name).alias("table_name"), F.inline(entries), F.col("__rows").cast("bigint").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def owner_counts(props: DataFrame) -> DataFrame:
    """Property lines per company and raw full address (as written), with a
    flag on the addresses that list the most rows in their company."""
    per = (
        lines(props).where(F.col("full_address").isNotNull())
        .groupBy("company_id", "full_address").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    # One row per company; the join is planned by size (broadcast when small).
    top = per.groupBy("company_id").agg(F.max("rows").alias("_max"))
    return per.join(top, "company_id").select(
        "company_id", "full_address", "rows", (F.col("rows") == F.col("_max")).alias("is_max")
    )


def property_address_stats(props: DataFrame) -> DataFrame:
    """Per company: property lines, distinct non-null raw addresses and the
    two duplicate counts (rows minus distinct; lines repeating an earlier
    value with null counted as a value)."""
    per = lines(props).groupBy("company_id", "full_address").agg(F.count(F.lit(1)).alias("n"))
    stats = per.groupBy("company_id").agg(
        F.sum("n").cast("bigint").alias("property_rows"),
        F.count("full_address").cast("bigint").alias("unique_addresses"),
        F.count(F.lit(1)).cast("bigint").alias("_values"),
    )
    return stats.select(
        "company_id", "property_rows", "unique_addresses",
        (F.col("property_rows") - F.col("unique_addresses")).alias("duplicate_rows_eliminated"),
        (F.col("property_rows") - F.col("_values")).alias("duplicated_rows"),
    )


def address_collisions(contacts: DataFrame) -> DataFrame:
    """Per contact address key: contacts, names, owners, and the phones and
    e-mails that occur more than once there (even inside one line)."""
    return _collisions_by_key(contacts).where(F.col("addr_key") != "")


def _collisions_by_key(contacts: DataFrame) -> DataFrame:
    """``address_collisions`` with one more row per company for the lines
    whose address key is blank (summaries count those lines too).

    One pass: every distinct line emits one 'line' row (its lower-cased
    name and owner flag) and one row per non-blank phone or e-mail cell;
    a first aggregation on (key, tag, value) counts them, a second one per
    key turns those counts into the report.  The first aggregation splits
    a busy address by value, and both aggregate map-side first."""
    df = lines(contacts)
    name = F.lower(T.joined_name("first_name", "last_name"))
    cells = [F.struct(F.lit("line").alias("tag"), name.alias("value"),
                      T.is_likely_owner("contact_flags").alias("owner"))]
    cells += [F.struct(F.lit("phone").alias("tag"), T.normalize_phone(c).alias("value"), F.lit(False).alias("owner"))
              for c in PHONE_COLUMNS]
    cells += [F.struct(F.lit("email").alias("tag"), T.normalize_email(c).alias("value"), F.lit(False).alias("owner"))
              for c in EMAIL_COLUMNS]
    rows = df.select(
        "company_id", T.address_key("associated_property_address_full").alias("addr_key"), F.array(*cells).alias("cells")
    ).select("company_id", "addr_key", F.inline("cells")).where((F.col("tag") == "line") | (F.col("value") != ""))
    per_value = rows.groupBy("company_id", "addr_key", "tag", "value").agg(
        F.count(F.lit(1)).alias("n"), _count_if(F.col("owner")).alias("owners")
    )
    line = F.col("tag") == "line"
    aggs = [
        F.sum(F.when(line, F.col("n"))).cast("bigint").alias("contacts_rows"),
        _count_if(line & (F.col("value") != "")).alias("_names"),
        F.sum(F.when(line, F.col("owners"))).cast("bigint").alias("likely_owner_contacts"),
    ]
    for kind in ("phone", "email"):
        mine = F.col("tag") == kind
        aggs += [
            _count_if(mine).alias(f"unique_{kind}s"),
            _count_if(mine & (F.col("n") >= 2)).alias(f"duplicate_{kind}s_count"),
            F.array_join(F.array_sort(F.collect_list(F.when(mine & (F.col("n") >= 2), F.col("value")))), "|").alias(
                f"duplicate_{kind}s"
            ),
        ]
    per_key = per_value.groupBy("company_id", "addr_key").agg(*aggs)
    return per_key.select(
        "company_id", "addr_key", "contacts_rows",
        F.when(F.col("_names") > 0, F.col("_names")).otherwise(F.col("contacts_rows")).alias("unique_contact_names_est"),
        "likely_owner_contacts",
        "unique_phones", "duplicate_phones_count", "duplicate_phones",
        "unique_emails", "duplicate_emails_count", "duplicate_emails",
    )


def _value_pairs(contacts: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """How often (``n``) each phone or e-mail occurs with each address (``what``
    'a') and each name ('n'), blank ones included."""
    items = F.array(*[F.struct(F.lit(what).alias("what"), F.col(c).alias("item")) for what, c in (("a", "addr_key"), ("n", "name"))])
    return contact_points_long(contacts, kinds).select(*VALUE_KEY, F.inline(items)).groupBy(*VALUE_KEY, "what", "item").agg(
        F.count(F.lit(1)).alias("n"))


def _reuse_counts(pairs: DataFrame) -> DataFrame:
    """The values at two or more distinct non-blank addresses, with their counts."""
    address = F.col("what") == "a"
    return pairs.groupBy(*VALUE_KEY).agg(
        _count_if(address & (F.col("item") != "")).alias("address_count"),
        F.sum(F.when(address, F.col("n"))).cast("bigint").alias("occurrences"),
        _count_if(~address & (F.col("item") != "")).alias("unique_names"),
    ).where(F.col("address_count") >= 2)


def reuse_by_kind(
    contacts: DataFrame, kinds: Sequence[str] = ("phone", "email"), sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Phones and e-mails (``kind``) seen at two or more distinct non-blank
    contact addresses of a company.

    occurrences counts every occurrence, blank-address rows included.  The
    contact lines are read and shuffled once, as counted (value, address) and
    (value, name) pairs.  The counts and the samples (smallest ``sample_size``
    of each, from a window-group limit) both start from those pairs, so a
    placeholder value seen at millions of addresses never lands whole in one
    task.
    """
    pairs = _value_pairs(contacts, kinds)
    address = F.col("what") == "a"
    # Blank items are dropped last and the counts carried along: with the same
    # filters and columns on both sides, Spark shuffles the pairs only once.
    smallest = top_rows(pairs, [*VALUE_KEY, "what"], [F.col("item").asc()], sample_size + 1, out="_r")

    def sample(of: Column) -> Column:
        found = F.transform(F.array_sort(F.collect_list(F.when(of, F.struct("item", "n")))), lambda x: x["item"])
        return F.array_join(F.slice(F.array_remove(found, ""), 1, sample_size), "|")

    samples = smallest.groupBy(*VALUE_KEY).agg(sample(address).alias("addresses_sample"), sample(~address).alias("names_sample"))
    return _reuse_counts(pairs).join(samples, VALUE_KEY)


def contact_reuse(contacts: DataFrame, kind: str, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Phones (``kind`` 'phone') or e-mails ('email') seen at two or more
    distinct non-blank contact addresses of a company."""
    return reuse_by_kind(contacts, [kind], sample_size).select(
        "company_id", F.col("value").alias(kind), "address_count", "occurrences", "unique_names",
        "addresses_sample", "names_sample",
    )


def phone_reuse(contacts: DataFrame) -> DataFrame:
    return contact_reuse(contacts, "phone")


def email_reuse(contacts: DataFrame) -> DataFrame:
    return contact_reuse(contacts, "email")


def _collision_totals(by_key: DataFrame) -> DataFrame:
    """Per company, from one pass over ``_collisions_by_key``: contact lines
    (blank addresses included), distinct address keys, addresses with phone
    and e-mail collisions, likely owners, addresses with several contacts."""
    keyed = F.col("addr_key") != ""
    return by_key.groupBy("company_id").agg(
        F.sum("contacts_rows").cast("bigint").alias("contacts_rows"),
        _count_if(keyed).alias("contacts_unique_addresses"),
        _count_if(keyed & (F.col("duplicate_phones_count") > 0)).alias("addresses_with_phone_collisions"),
        _count_if(keyed & (F.col("duplicate_emails_count") > 0)).alias("addresses_with_email_collisions"),
        F.sum(F.when(keyed, F.col("likely_owner_contacts"))).cast("bigint").alias("total_likely_owners"),
        _count_if(keyed & (F.col("contacts_rows") > 1)).alias("addresses_multi_contact"),
    )


SUMMARY_COLUMNS = (
    "desired_outcome_rows", "desired_outcome_unique_addresses",
    "desired_outcome_duplicate_rows_eliminated", "contacts_rows", "contacts_unique_addresses",
    "addresses_with_phone_collisions", "addresses_with_email_collisions",
)


def _summary(props: DataFrame, contacts: DataFrame, totals: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    p = property_address_stats(props).select(
        "company_id",
        F.col("property_rows").alias("desired_outcome_rows"),
        F.col("unique_addresses").alias("desired_outcome_unique_addresses"),
        F.col("duplicate_rows_eliminated").alias("desired_outcome_duplicate_rows_eliminated"),
    )
    out = p.join(totals, "company_id", "full")
    return out.select(
        "company_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (*SUMMARY_COLUMNS, *extra)]
    )


def cleanup_summary(props: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per company: property rows and addresses, contact rows and keys, and
    addresses with phone or e-mail collisions (0 where a table is empty)."""
    return _summary(props, contacts, _collision_totals(_collisions_by_key(contacts)))


def client_rollup(props: DataFrame, contacts: DataFrame) -> DataFrame:
    """One row of headline data-quality counts per company."""
    totals = _collision_totals(_collisions_by_key(contacts))
    keyed = contact_points_long(contacts).where(F.col("addr_key") != "")
    reused = keyed.groupBy("company_id", "kind", "value").agg(
        F.min("addr_key").alias("low"), F.max("addr_key").alias("high")
    ).where("low < high").groupBy("company_id").agg(
        _count_if(F.col("kind") == "phone").alias("reused_phones"),
        _count_if(F.col("kind") == "email").alias("reused_emails"),
    )
    return _summary(props, contacts, totals.join(reused, "company_id", "left"),
                    ("total_likely_owners", "addresses_multi_contact", "reused_phones", "reused_emails"))


def top_offenders(contacts: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """Per company the ``k`` worst addresses, phones and e-mails of the
    collision and reuse reports, with their two leading counts."""
    coll = address_collisions(contacts).select(
        "company_id", F.lit("address").alias("report"), F.col("addr_key").alias("item"),
        F.col("contacts_rows").alias("score1"), F.col("duplicate_phones_count").alias("score2"),
        F.col("duplicate_emails_count").alias("score3"),
    )
    reused = _reuse_counts(_value_pairs(contacts, ("phone", "email"))).select(
        "company_id", F.col("kind").alias("report"), F.col("value").alias("item"),
        F.col("address_count").alias("score1"), F.col("occurrences").alias("score2"),
        F.lit(0).cast("bigint").alias("score3"),
    )
    allr = coll.unionByName(reused)
    order = [F.col("score1").desc(), F.col("score2").desc(), F.col("score3").desc(), F.col("item").asc()]
    top = top_rows(allr, ["company_id", "report"], order, k, out="rank")
    return top.select("company_id", "report", F.col("rank").cast("int"), "item", "score1", "score2")


def phone_reuse_approx(contacts: DataFrame, lg_k: int = 14) -> DataFrame:
    """``phone_reuse`` rows with the address count estimated by a mergeable
    HLL sketch instead of exact distinct counting.  Small counts are exact
    (the sketch keeps exact coupons until it fills)."""
    points = contact_points_long(contacts).where(F.col("kind") == "phone")
    est = points.groupBy("company_id", "value").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("addr_key") != "", F.col("addr_key")), lg_k)).alias("address_count_est"),
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
    )
    return est.where(F.col("address_count_est") >= 2).select(
        "company_id", F.col("value").alias("phone"), F.col("address_count_est").cast("bigint"), "occurrences"
    )


def distinct_addresses_approx(contacts: DataFrame, props: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per company: estimated distinct contact keys, property keys, phones
    and e-mails, from HLL sketches (mergeable across days or partitions)."""
    def est(c: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("bigint")

    ckey = T.address_key("associated_property_address_full")
    c = contacts.groupBy("company_id").agg(est(F.when(ckey != "", ckey)).alias("contact_keys"))
    pkey = T.address_key("full_address")
    p = props.groupBy("company_id").agg(est(F.when(pkey != "", pkey)).alias("property_keys"))
    pts = contact_points_long(contacts)
    v = pts.groupBy("company_id").agg(
        est(F.when(F.col("kind") == "phone", F.col("value"))).alias("phones"),
        est(F.when(F.col("kind") == "email", F.col("value"))).alias("emails"),
    )
    out = c.join(p, "company_id", "full").join(v, "company_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("company_id", *[F.coalesce(x, zero).alias(x) for x in ("contact_keys", "property_keys", "phones", "emails")])


# Sink order of each report: leading counts descending, then the key, so
# ties are broken the same way on every run.
REPORT_ORDER = {
    "address_collisions": (("contacts_rows", False), ("duplicate_phones_count", False),
                           ("duplicate_emails_count", False), ("addr_key", True)),
    "phone_reuse": (("address_count", False), ("occurrences", False), ("phone", True)),
    "email_reuse": (("address_count", False), ("occurrences", False), ("email", True)),
    "seller_summary": (("seller_count_selected", False), ("contacts_rows_for_address", False), ("full_address", True)),
    "import_table": (("full_address", True),),
}


def report_order(df: DataFrame, report: str, within: str | None = "company_id") -> DataFrame:
    """``df`` sorted for writing: by ``within`` (the company) and the report's
    order.  A range-partitioned sort, so the sorted output is written by many
    tasks in order."""
    order = [F.col(c).asc() if up else F.col(c).desc() for c, up in REPORT_ORDER[report]]
    if within:
        order = [F.col(within).asc(), *order]
    return df.orderBy(*order)


def _line_counts(df: DataFrame, name: str) -> DataFrame:
    per_line = df.groupBy("company_id", "file_id", "line_no").agg(F.count(F.lit(1)).alias("_c"))
    return per_line.groupBy("company_id").agg(F.count(F.lit(1)).cast("bigint").alias(name))


def tenant_overview(
    tenants: DataFrame, contacts: DataFrame, props: DataFrame, skiptrace: DataFrame, runs: DataFrame
) -> DataFrame:
    """One row per client company: its cleaned name and creation time, the
    distinct lines of each export it uploaded, its catalogued runs and the
    latest run (largest run id) with its status.

    Every count is a per-company aggregation (map-side first), joined to the
    tenant list; companies without data get zeros."""
    base = tenants.select("company_id", T.clean("name").alias("name"), "created_at").distinct()
    last = runs.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.max_by(F.struct("id", "overall_status"), F.col("id")).alias("_last"),
    )
    out = (
        base.join(_line_counts(contacts, "contact_lines"), "company_id", "left")
        .join(_line_counts(props, "property_lines"), "company_id", "left")
        .join(_line_counts(skiptrace, "skiptrace_lines"), "company_id", "left")
        .join(last, "company_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "company_id", "name", "created_at",
        *[F.coalesce(c, zero).alias(c) for c in ("contact_lines", "property_lines", "skiptrace_lines", "runs")],
        F.col("_last.id").alias("last_run_id"),
        F.col("_last.overall_status").alias("last_run_status"),
    )
