"""Shaping tables for import: template conformance, phone columns, and
template-aware table functions."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import text as T


def conform_to_template(df: DataFrame, template: Sequence[str], drop_extra: bool = True) -> DataFrame:
    """Columns in template order; missing template columns added as '';
    columns outside the template dropped, or kept after it when
    ``drop_extra`` is False.  Names are matched exactly."""
    have = set(df.columns)
    cols = [(F.col(f"`{n}`") if n in have else F.lit("")).alias(n) for n in template]
    if not drop_extra:
        cols += [F.col(f"`{c}`") for c in df.columns if c not in set(template)]
    return df.select(*cols)


def normalize_phone_columns(df: DataFrame) -> DataFrame:
    """Every column whose name contains 'Phone' (case-sensitive) normalized
    to its digits (see ``normalize_phone``)."""
    return df.withColumns({c: T.normalize_phone(F.col(f"`{c}`")) for c in df.columns if "Phone" in c})


def template_generator(
    name: str,
    template_default: Sequence[str] | None = None,
    description: str = "",
    template_kw: str = "template_columns",
    drop_extra_columns: bool = True,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Decorator for table functions that produce an import table.

    The wrapped function receives the template's column list as
    ``template_kw`` (the given one, else ``template_default``) and its
    result is conformed to that template.  Use with ``df.transform``::

        @template_generator("owner_first", ["Full Address", "Seller"])
        def owner_first(df, template_columns): ...

        out = contacts.transform(owner_first)
    """

    def wrap(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(fn)
        def run(df: DataFrame, *args, **kwargs) -> DataFrame:
            template = kwargs.pop(template_kw, None) or template_default
            if template is None:
                raise ValueError(f"{name}: no template columns given")
            result = fn(df, *args, **{template_kw: list(template)}, **kwargs)
            return conform_to_template(result, template, drop_extra=drop_extra_columns)

        run.generator_name = name
        run.description = description
        return run

    return wrap
