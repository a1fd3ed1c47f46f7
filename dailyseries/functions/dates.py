"""Parsing of the feeds' localised day formats.

The case feed writes days as ``17/jan/2021`` with Portuguese month
abbreviations; the dose feed writes ``1/17/2021`` (month first) or spells the
day out as ``17 de janeiro de 2021``. Each parser returns NULL for text that
does not name a real calendar date with a four-digit year, so bad rows can be
kept for audit instead of failing the job.

Parsing costs one pattern test per format; the parts are then cut out with
``substring_index`` and assembled into ISO text, whose cast to a date rejects
impossible days and costs far less than building a timestamp from numbers. The expressions stay small so whole-stage code generation
keeps them in one compact, JIT-compiled method.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dailyseries.functions.counts import strip_ws

# Portuguese month abbreviations, January to December, as the case feed writes them.
SHORT_MONTHS = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]

# Portuguese month names, January to December, as the dose feed spells them.
LONG_MONTHS = ["janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto",
               "setembro", "outubro", "novembro", "dezembro"]

SHORT_PATTERN = r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}$"
LONG_PATTERN = r"^[0-9]{1,2} de \S+ de [0-9]{4}$"
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _part(text: Column, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) field of ``text`` split on ``sep``, without a regex."""
    return F.substring_index(F.substring_index(text, sep, index + 1), sep, -1)


def month_number(token: Column, names: list[str]) -> Column:
    """1 to 12 for a month name in any letter case, else NULL."""
    return F.nullif(F.array_position(F.array(*[F.lit(n) for n in names]), F.lower(token)),
                    F.lit(0)).cast("int")


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL when the parts do not name a real day of years 1 to 9999; the year is text of four digits."""
    text = F.concat(F.nullif(year, F.lit("0000")), F.lit("-"), month.cast("string"), F.lit("-"), day.cast("string"))
    return text.try_cast("date")


def parse_case_day(col: Column | str) -> Column:
    """The day of a case line: ``d/mmm/yyyy``, surrounding white space ignored."""
    text = strip_ws(col)
    month = month_number(_part(text, "/", 1), SHORT_MONTHS)
    return F.when(text.rlike(SHORT_PATTERN),
                  safe_date(_part(text, "/", 2), month, _part(text, "/", 0)))


def parse_dose_day(col: Column | str) -> Column:
    """The day of a dose line: ``M/d/yyyy`` or ``d de <mês> de yyyy``."""
    text = strip_ws(col)
    y, m, d = [_part(text, "/", i) for i in (2, 0, 1)]
    long_month = month_number(_part(text, " de ", 1), LONG_MONTHS)
    return (F.when(text.rlike(MONTH_FIRST_PATTERN), safe_date(y, m, d))
             .when(text.rlike(LONG_PATTERN),
                   safe_date(_part(text, " de ", 2), long_month, _part(text, " de ", 0))))


def _canonical(day: Column, month: Column, year: Column) -> Column:
    return F.concat(F.lpad(day.cast("string"), 2, "0"), F.lit("/"), F.lpad(month.cast("string"), 2, "0"),
                    F.lit("/"), year)


def normalize_short_months(col: Column | str) -> Column:
    """``5/fev/2021`` becomes ``05/02/2021``; other text becomes NULL."""
    text = _col(col)
    month = month_number(_part(text, "/", 1), SHORT_MONTHS)
    return F.when(text.rlike(SHORT_PATTERN), _canonical(_part(text, "/", 0), month, _part(text, "/", 2)))


def normalize_long_dates(col: Column | str) -> Column:
    """``5 de março de 2021`` becomes ``05/03/2021``; other text becomes NULL."""
    text = _col(col)
    month = month_number(_part(text, " de ", 1), LONG_MONTHS)
    return F.when(text.rlike(LONG_PATTERN), _canonical(_part(text, " de ", 0), month, _part(text, " de ", 2)))


def reorder_month_first(col: Column | str) -> Column:
    """``3/5/2021`` (month first) becomes ``05/03/2021``; other text becomes NULL."""
    text = _col(col)
    return F.when(text.rlike(MONTH_FIRST_PATTERN), _canonical(_part(text, "/", 1), _part(text, "/", 0),
                                                              _part(text, "/", 2)))


def to_day(col: Column | str) -> Column:
    """A date from ``dd/MM/yyyy`` text; impossible dates and year 0 give NULL."""
    return F.try_to_date(_col(col), "dd/MM/yyyy")


def period_key(col: Column | str, grain: str) -> Column:
    """``yyyy-MM`` for grain ``month``, ``yyyy`` for ``year`` and ``yyyy-MM-dd`` for ``day``."""
    formats = {"month": "yyyy-MM", "year": "yyyy", "day": "yyyy-MM-dd"}
    return F.date_format(_col(col), formats[grain])
