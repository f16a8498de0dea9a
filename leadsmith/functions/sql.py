"""DuckDB SQL text for the cleaning rules, used to state queries' results as
reference SQL over the raw tables (registered as views under their names).

Each helper returns an SQL expression string over the given argument
expression; they mirror ``leadsmith.functions.text`` rule by rule but are
written for DuckDB's list functions and RE2 regular expressions.
"""

from __future__ import annotations

from leadsmith.functions.text import WHITESPACE, WHITESPACE_CHARS

WS = WHITESPACE


def clean(x: str) -> str:
    return f"trim(coalesce(CAST({x} AS VARCHAR), ''), '{WHITESPACE_CHARS}')"


def nonblank(x: str) -> str:
    """clean(x), null when blank."""
    return f"nullif({clean(x)}, '')"


def addr_key(x: str) -> str:
    return f"trim(regexp_replace(lower({clean(x)}), '[^a-z0-9]+', ' ', 'g'))"


def zip5(x: str) -> str:
    return f"regexp_extract({clean(x)}, '([0-9]{{5}})(-[0-9]{{4}})?\\z', 1)"


def phone(x: str) -> str:
    d = f"regexp_replace(regexp_replace({clean(x)}, '^([0-9]+)\\.0$', '\\1'), '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) = 11 AND starts_with({d}, '1') THEN substr({d}, 2) ELSE {d} END)"


def email(x: str) -> str:
    return f"lower({clean(x)})"


def ordered_distinct(lst: str, ignore_case: bool = False) -> str:
    """Distinct elements of a list in first-seen order."""
    if ignore_case:
        return (
            f"list_filter({lst}, lambda x, i: list_position(list_transform({lst}, lambda y: lower(y)), lower(x)) = i)"
        )
    return f"list_filter({lst}, lambda x, i: list_position({lst}, x) = i)"


def emails3(a: str, b: str, c: str) -> str:
    lst = f"list_filter([{clean(a)}, {clean(b)}, {clean(c)}], lambda x: x <> '')"
    return ordered_distinct(lst, ignore_case=True)


def phones3(a: str, b: str, c: str) -> str:
    lst = f"list_filter([{phone(a)}, {phone(b)}, {phone(c)}], lambda x: x <> '')"
    return ordered_distinct(lst)


def contact_name(first: str, last: str, cid: str) -> str:
    return f"coalesce(nullif(concat_ws(' ', {nonblank(first)}, {nonblank(last)}), ''), {nonblank(cid)}, 'Unknown')"


def sort_id(x: str) -> str:
    return f"coalesce(CAST(trunc(TRY_CAST({nonblank(x)} AS DOUBLE)) AS BIGINT), 0)"


def likely_owner(x: str) -> str:
    return f"contains(lower({clean(x)}), 'likely owner')"


def clean_cell(x: str) -> str:
    c = clean(x)
    return f"(CASE WHEN regexp_matches({c}, '^[0-9.\\-]*\\.0$') THEN regexp_replace({c}, '\\.0$', '') ELSE {c} END)"


def digits(x: str) -> str:
    return f"regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g')"


def split_multi(x: str) -> str:
    return f"list_filter(list_transform(string_split(coalesce({x}, ''), ';'), lambda s: {clean('s')}), lambda s: s <> '')"


def truthy(x: str) -> str:
    c = clean(x)
    return f"(coalesce(TRY_CAST({c} AS DOUBLE) = 1, false) OR lower({c}) = 'true')"


def pct(part: str, whole: str) -> str:
    """100 * part / whole, half up to 2 decimals, 0.0 for an empty whole."""
    return f"(CASE WHEN {whole} > 0 THEN ((20000 * ({part}) + ({whole})) // (2 * ({whole}))) / 100.0 ELSE 0.0 END)"
