"""Date expressions: month keys, landing days and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_number(c: Column | str) -> Column:
    """Calendar months as consecutive integers, so that spans of months are differences."""
    d = F.col(c) if isinstance(c, str) else c
    return F.year(d) * 12 + F.month(d) - 1


def month_of_number(n: Column) -> Column:
    """First day of the month with that ``month_number``."""
    return F.make_date(F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1))


def landing_day(arquivo: Column | str = "arquivo") -> Column:
    """The landing day encoded as ``_yyyyMMdd_`` in a landing file name."""
    c = F.col(arquivo) if isinstance(arquivo, str) else arquivo
    # Read by a cast, several times faster than by a date pattern; it also knows a year 0, which dates lack.
    dashed = F.regexp_replace(F.regexp_extract(c, r"_([0-9]{8})_", 1), "^(?!0000)(.{4})(.{2})(.{2})$", "$1-$2-$3")
    return dashed.try_cast("date")


def calendar_attributes(dt: Column | str = "dt") -> dict[str, Column]:
    """The ten attribute columns of a day dimension row, by name."""
    d = F.col(dt) if isinstance(dt, str) else dt
    return {
        "ano": F.year(d).cast("int"),
        "mes_num": F.month(d).cast("int"),
        "dia": F.dayofmonth(d).cast("int"),
        "trimestre": F.quarter(d).cast("int"),
        "semana_ano": F.weekofyear(d).cast("int"),
        "eh_fim_de_semana": F.weekday(d) >= 5,
        "primeiro_dia_mes": F.trunc(d, "month"),
        "ultimo_dia_mes": F.last_day(d),
        "ano_mes": F.date_format(d, "yyyy-MM"),
        "mes_abrev": F.date_format(d, "MMM"),
    }
