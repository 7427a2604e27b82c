"""Column expressions shared by the curated and metric layers.

Everything here returns a Spark ``Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory name ends in "_<digits>": the digits are the file's year.  The
# pattern looks only at the directory that directly holds the file, so an
# ancestor such as "reload_3/" never leaks into the year.
YEAR_IN_DIR_PATTERN = r"_(\d+)/[^/]*$"
DATASET_DIR_PATTERN = r"([^/]*)/[^/]*$"

# Spanish month names, January to December, as the trending-topics table shows them.
SPANISH_MONTHS = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_from_path(path: str | Column) -> Column:
    """Year named by the directory holding a file, as text; '' when it names none."""
    return F.regexp_extract(_col(path), YEAR_IN_DIR_PATTERN, 1)


def dataset_from_path(path: str | Column) -> Column:
    """Name of the directory that directly holds a file (``posts_2020`` and the like)."""
    return F.regexp_extract(_col(path), DATASET_DIR_PATTERN, 1)


def source_file() -> Column:
    """Path of the file a row was read from; deterministic, unlike input_file_name()."""
    return F.col("_metadata.file_path")


def digits_to_long(c: str | Column) -> Column:
    """Bytes or text read as UTF-8, every non-digit removed, read as a whole number.

    Empty results and values beyond the 64-bit range give NULL, so '-5' is 5,
    '1.5k' is 15 and 'n/a' is NULL.
    """
    digits = F.regexp_replace(_col(c).cast("string"), r"[^0-9]", "")
    return digits.try_cast("bigint")


def tag_tokens(tags: str | Column, min_length: int = 2, delimiter: str = "<",
               closer: str = ">") -> Column:
    """Split a tag string like '<a><b>' into tokens.

    Splits at every ``delimiter``, deletes every ``closer``, strips leading and
    trailing U+0020 spaces and keeps tokens of at least ``min_length``
    characters.  Repeats are kept; a string without the delimiter is one token.
    NULL tags give NULL, which ``explode`` turns into no rows.
    """
    parts = F.split(_col(tags), delimiter)
    cleaned = F.transform(parts, lambda p: F.trim(F.replace(p, F.lit(closer), F.lit(""))))
    return F.filter(cleaned, lambda p: F.length(p) >= min_length)


def distinct_tag_tokens(tags: str | Column) -> Column:
    """Tag tokens of one question with repeats removed."""
    return F.array_distinct(tag_tokens(tags))


def month_name_es(month: str | Column) -> Column:
    """Spanish month name for 1-12, NULL otherwise."""
    names = F.array(*[F.lit(n) for n in SPANISH_MONTHS])
    m = _col(month)
    return F.when((m >= 1) & (m <= 12), F.element_at(names, m.cast("int")))


# --- UTC calendar fields -------------------------------------------------
# Spark's hour(), month() and friends follow the session time zone.  The
# helpers below go through epoch seconds, so results are UTC whatever the
# session says.

def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day, 0-23, in UTC."""
    return (F.pmod(F.unix_seconds(_col(ts)), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_year(ts: str | Column) -> Column:
    """Calendar year in UTC."""
    return F.year(utc_date(ts))


def utc_month(ts: str | Column) -> Column:
    """Month number, 1-12, in UTC."""
    return F.month(utc_date(ts))


def utc_year_month(ts: str | Column) -> Column:
    """'yyyy-MM' of a timestamp in UTC."""
    d = utc_date(ts)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def iso_weekday(ts: str | Column) -> Column:
    """Weekday in UTC: 1 Monday to 7 Sunday."""
    return F.weekday(utc_date(ts)) + F.lit(1)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Signed hours from ``earlier`` to ``later`` as a double."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros.cast("double") / F.lit(3_600_000_000.0)
