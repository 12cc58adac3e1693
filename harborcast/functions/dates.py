"""Date and quarter parsing for the mixed formats found in source files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harborcast.functions.text import strip_ws


def parse_date_text(c: Column | str) -> Column:
    """Calendar date from text in one of the accepted layouts, else null.

    Accepted: ``YYYY-MM-DD``; ``YYYY/MM/DD`` followed by anything (a clock
    suffix is ignored); ``YYYY-MM-DDThh:mm:ssZ``; ``MM/DD/YYYY``;
    ``DD Mon YYYY`` with an English month abbreviation.  Impossible dates
    such as 2021-02-30 give null.

    All-number layouts are put in the order of a plain cast: daily tables parse
    a date in every row, and patterns cost far more.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = strip_ws(col)
    year_first = F.translate(F.substring(s, 1, 10), "/", "-")
    year_last = F.concat_ws("-", F.substring(s, 7, 4), F.substring(s, 1, 2), F.substring(s, 4, 2))
    return (
        F.when(s.rlike(r"^\d{4}(/\d{2}/\d{2}|-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z)?$)"), year_first.try_cast("date"))
        .when(s.rlike(r"^\d{2}/\d{2}/\d{4}$"), year_last.try_cast("date"))
        .when(
            s.rlike(r"^\d{1,2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{4}$"),
            F.try_to_date(F.lpad(s, 11, "0"), "dd MMM yyyy"),
        )
    )


def quarter_period(c: Column | str) -> Column:
    """Struct(year, quarter, quarter_date) from a quarter label.

    ``Qn YYYY`` and ``YYYY Qn`` (n in 1-4) give that quarter; a bare ``YYYY``
    gives quarter 4 ending 31 December; anything else gives null fields.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = strip_ws(col.cast("string"))
    q_first = s.rlike(r"^Q[1-4] \d{4}$")
    y_first = s.rlike(r"^\d{4} Q[1-4]$")
    bare = s.rlike(r"^\d{4}$")
    year = (
        F.when(q_first, F.regexp_extract(s, r"^Q[1-4] (\d{4})$", 1))
        .when(y_first, F.regexp_extract(s, r"^(\d{4}) Q[1-4]$", 1))
        .when(bare, s)
    ).cast("int")
    quarter = (
        F.when(q_first, F.regexp_extract(s, r"^Q([1-4])", 1))
        .when(y_first, F.regexp_extract(s, r"Q([1-4])$", 1))
        .when(bare, F.lit("4"))
    ).cast("int")
    qdate = F.when(year.isNotNull(), F.last_day(F.make_date(year, quarter * 3, F.lit(1))))
    return F.struct(year.alias("year"), quarter.alias("quarter"), qdate.alias("quarter_date"))
