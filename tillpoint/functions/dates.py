"""Parsing of the till's mixed date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms the tills write, each with the pattern that reads it.
DATE_FORMS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$", "M/d/yyyy H:mm"),
]


def parse_transaction_date(text: Column, forms=DATE_FORMS) -> Column:
    """The calendar date of ``text`` when it is in one of ``forms``, else NULL.

    Each form is recognised by its shape first, so a string is only read
    with the pattern it is written in; impossible dates and times
    (month 13, February 30, hour 25) come out NULL.
    """
    candidates = [
        F.when(text.rlike(shape), F.to_date(F.try_to_timestamp(text, F.lit(pattern))))
        for shape, pattern in forms
    ]
    return F.coalesce(*candidates)
