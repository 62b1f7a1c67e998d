"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down where Spark can push them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fishwork.config import WorkPlan


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# Predicates
# --------------------------------------------------------------------------

def in_years(col: Column | str, years: Iterable[int], kind: str = "date") -> Column:
    """Keep rows whose date (or timestamp) falls in one of ``years``.

    ``year(c) IN (...)`` alone does not reach the Parquet scan, so a half-open
    range over the whole span is added in front of it; the range is what the
    scan filters on, the ``isin`` keeps gaps in the year list exact.
    """
    years = sorted(set(int(y) for y in years))
    c = _col(col)
    lo = F.lit(_dt.date(years[0], 1, 1))
    hi = F.lit(_dt.date(years[-1] + 1, 1, 1))
    if kind == "timestamp":
        lo, hi = lo.cast("timestamp_ntz"), hi.cast("timestamp_ntz")
    cond = (c >= lo) & (c < hi)
    if years != list(range(years[0], years[-1] + 1)):
        cond = cond & F.year(c).isin(years)
    return cond


def starts_with(col: Column | str, prefix: str) -> Column:
    """Case-sensitive prefix test; written with ``startswith`` so it pushes down."""
    return _col(col).startswith(prefix)


def is_measured(col: Column | str) -> Column:
    """A measure counts when it is present and not zero; unknown counts as false."""
    c = _col(col)
    return F.coalesce(c != 0, F.lit(False))


def is_one_of(col: Column | str, values: Iterable) -> Column:
    """Membership test where a null value is simply "not a member"."""
    return F.coalesce(_col(col).isin(list(values)), F.lit(False))


# --------------------------------------------------------------------------
# Scalars
# --------------------------------------------------------------------------

def round_half_away(col: Column | str) -> Column:
    """Round to the nearest integer, halves away from zero, as an int."""
    return F.round(_col(col), 0).cast("int")


def template_species(rfmo: Column | str, species: Column | str, plan: WorkPlan) -> Column:
    """Rename an RFMO species name to the stock template's name (exact match)."""
    r, s = _col(rfmo), _col(species)
    expr = None
    for alias_rfmo, source, target in plan.species_aliases:
        cond = s == F.lit(source)
        if alias_rfmo is not None:
            cond = cond & (r == F.lit(alias_rfmo))
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return s if expr is None else expr.otherwise(s)


def alias_comment(rfmo: Column | str, template_name: Column | str, plan: WorkPlan) -> Column:
    """Work-plan comment naming the database spelling of a renamed species, else ""."""
    r, s = _col(rfmo), _col(template_name)
    expr = None
    for alias_rfmo, source, target in plan.species_aliases:
        cond = s == F.lit(target)
        if alias_rfmo is not None:
            cond = cond & (r == F.lit(alias_rfmo))
        text = F.lit(f'Identified by "{source}" in our national database')
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return F.lit("") if expr is None else F.coalesce(expr, F.lit(""))


def ocean_rfmo(ocean: Column | str, plan: WorkPlan) -> Column:
    """RFMO of an ocean code; anything unmapped, null included, is the error label."""
    o = _col(ocean)
    expr = None
    for code, rfmo in plan.ocean_rfmo:
        expr = F.when(o == code, F.lit(rfmo)) if expr is None else expr.when(o == code, F.lit(rfmo))
    return expr.otherwise(F.lit(plan.error_label))


def trip_rfmo(ocean: Column | str, harbour: Column | str, plan: WorkPlan) -> Column:
    """RFMO of a landing trip: its harbour's ocean, else the harbour's own name."""
    o, h = _col(ocean), _col(harbour)
    expr = None
    for code, rfmo in plan.ocean_rfmo:
        expr = F.when(o == code, F.lit(rfmo)) if expr is None else expr.when(o == code, F.lit(rfmo))
    for name, rfmo in plan.harbour_rfmo:
        expr = expr.when(o.isNull() & (h == F.lit(name)), F.lit(rfmo))
    return expr.otherwise(F.lit(plan.error_label))


def vessel_length_class(length: Column | str, plan: WorkPlan) -> Column:
    """Fleet-register length class; null lengths land in the top class."""
    c = _col(length)
    expr = None
    for bound, label in plan.length_classes:
        cond = c < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(plan.top_length_class))


def vessel_type_label(code: Column | str, plan: WorkPlan) -> Column:
    """Table 2.5 label of a simple vessel type code, else the error label."""
    c = _col(code)
    expr = None
    for k, label in plan.vessel_type_labels:
        expr = F.when(c == k, F.lit(label)) if expr is None else expr.when(c == k, F.lit(label))
    return expr.otherwise(F.lit(plan.error_label))


def landings_text(col: Column | str, missing: str = "None") -> Column:
    """Tonnes truncated toward zero, as integer text; null (or a value that is not finite) shows as ``missing``."""
    return F.coalesce(_col(col).try_cast("long").cast("string"), F.lit(missing))


def number_text(col: Column | str, missing: str | None = None) -> Column:
    """A double as text with at most 15 significant digits, correctly rounded, without padding zeros.

    Between 1e-4 and 1e15 in magnitude the digits come from ``format_number``
    with a pattern of as many fraction digits as 15 significant digits need;
    it rounds the exact binary value, half to even.  (``format_string`` with
    ``%.15g`` rounds the shortest decimal form instead and is one off in the
    last digit for a few values in a hundred.)  Smaller and larger numbers are
    written in scientific notation, trimmed the same way.
    """
    c = _col(col)
    magnitude = F.floor(F.log10(F.abs(c)))
    decimals = F.greatest(F.lit(14) - magnitude, F.lit(0)).cast("int")
    pattern = F.when(decimals > 0, F.concat(F.lit("0."), F.repeat(F.lit("#"), decimals))).otherwise(F.lit("0"))
    plain = F.call_function("format_number", c, pattern)
    scientific = F.format_string("%.15g", c)
    scientific = F.regexp_replace(scientific, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    scientific = F.regexp_replace(scientific, r"\.(e|$)", "$1")
    # Values that round to 1e15 or more are written in scientific notation, as %g does.
    in_range = (F.abs(c) >= F.lit(1e-4)) & (F.abs(c) < F.lit(999999999999999.5))
    text = F.when(c == 0, F.lit("0")).when(in_range, plain).otherwise(scientific)
    text = F.when(F.isnan(c), F.lit("NaN")).when(c.isNotNull(), text)
    return text if missing is None else F.coalesce(text, F.lit(missing))


def parse_number(col: Column | str) -> Column:
    """Text of a decimal number to double; anything else becomes null.

    White space around the number is allowed, no-break spaces included, and
    so is an exponent.  Words such as Infinity and NaN are no numbers.
    """
    number = F.regexp_extract(_col(col), r"(?U)^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$", 1)
    return number.try_cast("double")


def join_text(*cols: Column | str, sep: str = "_", missing: str = "NA") -> Column:
    """Concatenate with a separator; a null part prints as ``missing``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit(missing)) for c in cols])


# --------------------------------------------------------------------------
# Aggregates
# --------------------------------------------------------------------------

def strict_sum(
    value: Column | str, where: Column | None = None, empty: Column | None = None, strict: bool = True
) -> Column:
    """Sum that is null as soon as one summed value is null.

    ``where`` restricts the rows summed; ``empty`` is the result when no row
    qualifies (null by default, as Spark's ``sum``).  With ``strict=False``
    missing values are simply left out, as in Spark's ``sum``.
    """
    v = _col(value)
    if not strict:
        return F.sum(v if where is None else F.when(where, v))
    if where is not None:
        n_rows = F.count_if(where)
        n_values = F.count(F.when(where, v))
        total = F.sum(F.when(where, v))
    else:
        n_rows = F.count(F.lit(1))
        n_values = F.count(v)
        total = F.sum(v)
    result = F.when(n_values == n_rows, total)
    if empty is not None:
        result = F.when(n_rows == 0, empty).otherwise(result)
    return result


def null_count(value: Column | str, where: Column | None = None) -> Column:
    """How many of the summed values are null; the re-aggregatable half of ``strict_sum``."""
    v = _col(value)
    cond = v.isNull() if where is None else (where & v.isNull())
    return F.count_if(cond)


def finish_strict(total: Column | str, nulls: Column | str, strict: bool = True) -> Column:
    """Combine a partial sum and its null count into a strict sum (or the plain sum, if not ``strict``)."""
    if not strict:
        return _col(total)
    return F.when(_col(nulls) == 0, _col(total))
