"""Column expressions for calculated report fields, all native Spark functions (whole-stage codegen).

Domain errors give null rather than failing the task (Spark's ANSI mode would raise on a bad
cast or a division by zero, so the ``try_`` functions are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by CLEAN: the control characters U+0000 to U+001F.
CONTROL_CHARS = r"[\x{0000}-\x{001F}]"


def clean_text(c: Column) -> Column:
    """CLEAN: drop U+0000..U+001F."""
    return F.regexp_replace(c, CONTROL_CHARS, "")


def trim_spaces(c: Column) -> Column:
    """TRIM: strip ASCII spaces at both ends and collapse inner runs of them to one (other blanks stay)."""
    return F.regexp_replace(F.regexp_replace(c, "^ +| +$", ""), " {2,}", " ")


def decode_labels(code: Column, labels: dict | list) -> Column:
    """Code -> label; a list is indexed from 1 (CHOOSE); null or unknown codes give null."""
    mapping = {i + 1: v for i, v in enumerate(labels)} if isinstance(labels, list) else dict(labels)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end`` (dates or timestamps)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def is_month_end(d: Column) -> Column:
    return F.to_date(d) == F.last_day(d)


def days_in_year(d: Column, basis: str = "actual") -> Column:
    """Days in the year of ``d`` under a day-count basis: 360, 365 or actual (365/366)."""
    if basis == "360":
        return F.lit(360)
    if basis == "365":
        return F.lit(365)
    y = F.year(d)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return F.when(leap, 366).otherwise(365)


def percent_text(x: Column, decimals: int = 0) -> Column:
    """Percentage display of a fraction: 0.256 -> '26%'."""
    return F.concat(F.format_number(x * 100, decimals), F.lit("%"))


def measures(x: Column) -> dict[str, Column]:
    """ABS, SIGN, INT (floor), TRUNC, SQRT and EXP; SQRT of a negative and EXP overflow give null."""
    return {
        "abs": F.abs(x),
        "sign": F.signum(x),
        "int": F.floor(x),
        "trunc": F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)),
        "sqrt": F.when(x >= 0, F.sqrt(x)),
        "exp": F.when(x <= 709, F.exp(x)),
    }


def poisson(x: Column, mean: Column, cumulative: bool) -> Column:
    """Poisson probability of ``x`` events (floored); null for negative x or mean.

    Terms are e^(i ln m - m - ln i!), with ln i! carried along the sequence 0..k, so no
    factorial overflows; the cumulative form sums the terms.
    """
    k = F.floor(x).cast("int")
    log_mean = F.log(mean.cast("double"))
    start = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("lf"))

    def step(acc: Column, i: Column) -> Column:
        lf = acc["lf"] + F.when(i > 0, F.log(i.cast("double"))).otherwise(F.lit(0.0))
        term = F.exp(i * log_mean - mean - lf)
        return F.struct((acc["s"] + term if cumulative else term).alias("s"), lf.alias("lf"))

    value = F.aggregate(F.sequence(F.lit(0), F.greatest(k, F.lit(0))), start, step, lambda acc: acc["s"])
    at_zero = F.when(k == 0, F.lit(1.0)).otherwise(F.lit(1.0 if cumulative else 0.0))
    return F.when((x >= 0) & (mean > 0), value).when((x >= 0) & (mean == 0), at_zero)


def exponential(x: Column, rate: Column, cumulative: bool) -> Column:
    """Exponential density or distribution; null for negative x or non-positive rate."""
    value = 1 - F.exp(-rate * x) if cumulative else rate * F.exp(-rate * x)
    return F.when((x >= 0) & (rate > 0), value)


def weibull(x: Column, shape: Column, scale: Column, cumulative: bool) -> Column:
    """Weibull density or distribution; null for negative x or non-positive parameters."""
    z = F.pow(x / scale, shape)
    value = 1 - F.exp(-z) if cumulative else shape / F.pow(scale, shape) * F.pow(x, shape - 1) * F.exp(-z)
    return F.when((x >= 0) & (shape > 0) & (scale > 0), value)


def mask_array(values: Column, mask: Column, if_empty: Column | None = None) -> Column:
    """FILTER: elements whose mask is true, in order; ``if_empty`` (else null) when none remain."""
    kept = F.transform(F.filter(F.arrays_zip(values.alias("v"), mask.alias("m")),
                                lambda p: F.coalesce(p["m"], F.lit(False))), lambda p: p["v"])
    return F.when(F.size(kept) > 0, kept).otherwise(if_empty if if_empty is not None else F.lit(None))
