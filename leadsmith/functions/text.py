"""Column expressions for cleaning contact and address text.

Every function takes and returns a ``Column`` (a column name is accepted
wherever a column is), so the work stays inside Spark's generated code: no
Python runs per row.  Null input gives ``""`` (or an empty array) unless a
docstring says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as whitespace: ASCII controls
# \t \n \v \f \r, the separators U+001C..U+001F, space, NEL, no-break space,
# and the Unicode space separators.  Written with escapes both Java and RE2
# regular expressions understand, so the same class serves Spark and DuckDB.
WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_WHITESPACE = rf"\A{WHITESPACE}+|{WHITESPACE}+\z"
# The same characters as one string, for trimming without a regular expression.
WHITESPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# ZIP at the end of an address: five digits, optional ZIP+4, no left boundary.
TRAILING_ZIP = r"([0-9]{5})(-[0-9]{4})?\z"

# Flag text that marks a probable owner ("Unlikely Owner" contains it too).
LIKELY_OWNER = "likely owner"


def col(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Null gives ''; otherwise the text without leading/trailing whitespace.

    Unlike ``trim`` (spaces only) this removes every Unicode whitespace
    character at the edges: tabs, CR, LF, U+00A0 and the like.  ``btrim``
    with a character set scans the edges only, far cheaper than a regex.
    """
    return F.btrim(F.coalesce(col(c).cast("string"), F.lit("")), F.lit(WHITESPACE_CHARS))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, also when ``body`` uses it
    several times or for every element of an array."""
    return F.get(F.transform(F.array(value), body), 0)


def blank_to_null(c: Column | str) -> Column:
    """clean(c), with '' turned into null (handy before coalesce/concat_ws)."""
    return F.nullif(clean(c), F.lit(""))


def first_non_blank(*cols: Column | str) -> Column:
    """The first argument that is non-blank after clean(), else ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols], F.lit(""))


def address_key(c: Column | str) -> Column:
    """Join key of an address: lower-case, each run of non [a-z0-9] one space, trimmed.

    No abbreviation expansion and no fuzzy matching: '12 Oak St., Fairview'
    and '12 oak st fairview' share a key, '12 Oak Street' does not.
    """
    return F.trim(F.regexp_replace(F.lower(clean(c)), "[^a-z0-9]+", " "))


def extract_zip(c: Column | str) -> Column:
    """Five-digit ZIP at the end of the cleaned text (ZIP+4 allowed), else ''."""
    return F.regexp_extract(clean(c), TRAILING_ZIP, 1)


def _tokens(c: Column) -> Column:
    return F.filter(F.split(c, f"{WHITESPACE}+"), lambda t: t != "")


def parse_address(c: Column | str) -> Column:
    """Split a one-line US address into struct(street, city, state, zip).

    With at least three non-blank comma parts: street, city and the first
    token of the third part.  Otherwise street and city are blank and state
    is the second-last whitespace token when there are at least three.
    zip is ``extract_zip``.  Case and punctuation are kept.
    """
    a = clean(c)
    parts = F.filter(F.transform(F.split(a, ","), clean), lambda p: p != "")
    tokens = _tokens(a)
    comma_form = F.size(parts) >= 3
    third = _tokens(F.coalesce(F.get(parts, 2), F.lit("")))
    street = F.when(comma_form, F.get(parts, 0)).otherwise(F.lit(""))
    city = F.when(comma_form, F.get(parts, 1)).otherwise(F.lit(""))
    state = F.when(comma_form, F.coalesce(F.get(third, 0), F.lit(""))).otherwise(
        F.when(F.size(tokens) >= 3, F.try_element_at(tokens, F.lit(-2))).otherwise(F.lit(""))
    )
    return F.struct(
        street.alias("street"),
        city.alias("city"),
        state.alias("state"),
        F.regexp_extract(a, TRAILING_ZIP, 1).alias("zip"),
    )


def normalize_phone(c: Column | str) -> Column:
    """Digits of one phone cell: drop a final '.0' of an all-digit number,
    keep ASCII digits, drop the leading 1 of an 11-digit number.  No validity
    check, so placeholders such as '0000000000' survive."""
    s = clean(c)
    s = F.when(s.endswith(".0"), F.regexp_replace(s, r"^([0-9]+)\.0$", "$1")).otherwise(s)
    digits = F.regexp_replace(s, "[^0-9]", "")
    return F.when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
    ).otherwise(digits)


def normalize_email(c: Column | str) -> Column:
    """clean(), lower-cased."""
    return F.lower(clean(c))


def is_likely_owner(c: Column | str) -> Column:
    """True when the flag text contains 'likely owner' in any case."""
    return F.lower(clean(c)).contains(LIKELY_OWNER)


def distinct_ignore_case(arr: Column) -> Column:
    """Ordered distinct of a string array ignoring case; blanks dropped,
    the first spelling of each value kept."""
    first = lambda kept: let(F.transform(kept, F.lower), lambda lowered: F.filter(
        kept, lambda x, i: F.array_position(lowered, F.get(lowered, i)) == i + 1))
    return let(F.filter(arr, lambda x: x != ""), first)


def unique_non_blank(*cols: Column | str) -> Column:
    """clean() of each column, blanks dropped, distinct ignoring case, in order."""
    return distinct_ignore_case(F.array(*[clean(c) for c in cols]))


def unique_phones(*cols: Column | str) -> Column:
    """normalize_phone() of each column, blanks dropped, distinct, in order."""
    return F.array_distinct(F.array_remove(F.array(*[normalize_phone(c) for c in cols]), ""))


def joined_name(first: Column | str, last: Column | str) -> Column:
    """Non-blank clean(first) and clean(last) joined by one space ('' if both blank)."""
    return F.concat_ws(" ", blank_to_null(first), blank_to_null(last))


def contact_name(first: Column | str, last: Column | str, contact_id: Column | str) -> Column:
    """'first last', else the contact id, else 'Unknown'."""
    return F.coalesce(
        F.nullif(joined_name(first, last), F.lit("")), blank_to_null(contact_id), F.lit("Unknown")
    )


# Decimal text; a cast alone also takes forms like 12d or 0x1p3.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _decimal(s: Column) -> Column:
    return F.when(s.rlike(DECIMAL), s)


def contact_sort_id(c: Column | str) -> Column:
    """Contact id read as a number and truncated toward zero; junk or blank gives 0."""
    exact = _decimal(clean(c)).try_cast("decimal(38,10)")
    return F.coalesce(exact.try_cast("bigint"), F.lit(0).cast("bigint"))


def clean_cell(c: Column | str) -> Column:
    """clean(), then drop a final '.0' when the text has only digits, dots and hyphens.

    Repairs numbers that a spreadsheet turned into floats ('64127.0') while
    leaving version-like text ('v1.0') alone.
    """
    s = clean(c)
    return F.when(s.endswith(".0") & s.rlike(r"^[0-9.\-]*\.0$"), F.regexp_replace(s, r"\.0$", "")).otherwise(s)


def digits_only(c: Column | str) -> Column:
    """ASCII digits of the text; a country code is kept."""
    return F.regexp_replace(F.coalesce(col(c).cast("string"), F.lit("")), "[^0-9]", "")


def split_multi(c: Column | str, sep: str = ";") -> Column:
    """Split a delimited list, clean each entry, drop blanks."""
    import re as _re

    return F.filter(
        F.transform(F.split(F.coalesce(col(c), F.lit("")), _re.escape(sep)), clean),
        lambda x: x != "",
    )


def strip_zip_loose(c: Column | str) -> Column:
    """Remove a final ZIP (no space needed before it), then clean.  A comma
    before the ZIP stays."""
    return clean(F.regexp_replace(F.coalesce(col(c), F.lit("")), rf"{WHITESPACE}*[0-9]{{5}}(-[0-9]{{4}})?{WHITESPACE}*\z", ""))


def strip_zip_from_address(c: Column | str) -> Column:
    """Remove a final ' 12345' or ' 12345-6789' (whitespace required before it),
    then any trailing commas and spaces."""
    s = F.regexp_replace(F.coalesce(col(c), F.lit("")), rf"{WHITESPACE}+[0-9]{{5}}(-[0-9]{{4}})?{WHITESPACE}*\z", "")
    return F.regexp_replace(s, r"[, ]+\z", "")


def composite_address_key(*cols: Column | str) -> Column:
    """Key of a skip-trace address: non-blank clean_cell() of the parts joined
    by spaces, whitespace runs collapsed, lower-cased; punctuation kept."""
    joined = F.concat_ws(" ", *[F.nullif(clean_cell(c), F.lit("")) for c in cols])
    # Most addresses have only single spaces; finding that out takes far less time than replacing them.
    return F.lower(F.when(joined.rlike("  |[^ -~]"), F.regexp_replace(joined, f"{WHITESPACE}+", " ")).otherwise(joined))


def person_name(first: Column | str, last: Column | str, full: Column | str) -> Column:
    """'first last' of clean_cell() values trimmed, else clean_cell(full), else ''."""
    pair = clean(F.concat_ws(" ", clean_cell(first), clean_cell(last)))
    return F.when(pair != "", pair).otherwise(clean_cell(full))


def merge_phones(primary: Column | str, extra: Column | str, limit: int = 5) -> Column:
    """Primary phone first (as its digits, even when that is ''), then the digits
    of each ';' entry of the extra list that are non-empty and new; first ``limit``."""
    p = clean_cell(primary)
    head = F.when(p != "", F.array(digits_only(p))).otherwise(F.array().cast("array<string>"))
    extras = F.array_remove(F.split(F.regexp_replace(F.coalesce(col(extra), F.lit("")), "[^0-9;]+", ""), ";"), "")
    # array_distinct keeps the first occurrence, so the primary stays in front.
    return F.slice(F.array_distinct(F.concat(head, extras)), 1, limit)


def merge_emails(primary: Column | str, extra: Column | str, limit: int = 5) -> Column:
    """Primary e-mail if non-blank, then new non-blank ';' entries of the extra
    list (case-sensitive distinct); first ``limit``."""
    p = clean_cell(primary)
    head = F.when(p != "", F.array(p)).otherwise(F.array().cast("array<string>"))
    return F.slice(F.array_distinct(F.concat(head, split_multi(extra))), 1, limit)


def truthy_flag(c: Column | str) -> Column:
    """True when the value reads as the number 1 or as the text 'true' in any case."""
    s = clean(c)
    return F.coalesce(_decimal(s).try_cast("double") == 1.0, F.lit(False)) | (F.lower(s) == "true")


def source_label(file_name: Column | str, suffix: str = "", max_tokens: int = 6) -> Column:
    """Short lineage label of an uploaded file name.

    Lower-cased stem split at runs outside [a-z0-9]; trailing all-digit
    tokens dropped; first ``max_tokens`` kept; joined by '-'; 'export' if
    nothing is left; ``suffix`` appended.
    """
    name = F.coalesce(col(file_name), F.lit(""))
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    tokens = F.filter(F.split(F.lower(stem), "[^a-z0-9]+"), lambda t: t != "")
    # Index of the last token that is not all digits (0 when there is none).
    keep = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(tokens), F.lit(1))),
        F.lit(0),
        lambda acc, i: F.when(
            ~F.coalesce(F.get(tokens, i - 1), F.lit("")).rlike("^[0-9]*$"), i
        ).otherwise(acc),
    )
    kept = F.slice(tokens, 1, F.least(keep, F.lit(max_tokens)))
    label = F.when(F.size(kept) > 0, F.array_join(kept, "-")).otherwise(F.lit("export"))
    return F.concat(label, F.lit(suffix))


# A zone designator after the time of day: Z or a numeric offset.
TIME_ZONE_SUFFIX = r"(?i):[0-9]{2}(\.[0-9]*)?(z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_timestamp(c: Column | str, as_of: Column) -> Column:
    """ISO-8601 text as a timestamp; 'Z', '+00:00' or no zone all mean UTC,
    whatever the session time zone is.  Blank or unreadable text gives ``as_of``."""
    # A time of day alone would be read as today's.
    s = F.when(clean(c).rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), clean(c))
    parsed = F.try_to_timestamp(s)
    # Text without a zone is read in the session zone; shift it so that its
    # wall-clock time is taken as UTC.
    local_as_utc = F.from_utc_timestamp(parsed, F.current_timezone())
    return F.coalesce(F.when(s.rlike(TIME_ZONE_SUFFIX), parsed).otherwise(local_as_utc), as_of)


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    return F.to_date(F.to_utc_timestamp(col(c), F.current_timezone()))


def relative_path(c: Column | str, root: str) -> Column:
    """The path relative to ``root`` when it lies under it, else unchanged."""
    prefix = root.rstrip("/") + "/"
    p = col(c)
    return F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30)).otherwise(p)


def snake_name(name: str) -> str:
    """Output column name of a template header: 'Seller2 Phone5' -> 'seller2_phone5'."""
    import re as _re

    return _re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")
