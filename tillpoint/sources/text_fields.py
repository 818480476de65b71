"""Typing the 19 raw fields when they arrive as text, with a reason for each failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpoint.functions.text import DECIMAL_SHAPE, INTEGER_SHAPE, blank_to_null, parse_boolean_text
from tillpoint.schema import RAW_SCHEMA


def type_text_fields(df: DataFrame, require_id: bool) -> DataFrame:
    """Replace the 19 text columns of ``df`` by typed ones and add ``_problems``.

    Text columns keep their bytes, except that an empty string is NULL.
    Number and boolean columns lose surrounding spaces and must parse;
    ``_problems`` lists the columns whose non-empty text did not (and
    ``TransactionID`` when ``require_id`` and it is missing).

    The work is staged in three projections (trim, parse, check) so each
    field's text is trimmed and parsed once per row.
    """
    numeric = [f for f in RAW_SCHEMA.fields if not isinstance(f.dataType, T.StringType)]
    text = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    trimmed = df.withColumns(
        {**{f"_t_{f.name}": blank_to_null(F.col(f.name)) for f in numeric},
         **{name: F.when(F.col(name) != "", F.col(name)) for name in text}}
    )
    parsed = trimmed.withColumns({f.name: _parse_trimmed(F.col(f"_t_{f.name}"), f.dataType) for f in numeric})
    problems = []
    for f in numeric:
        failed = F.col(f"_t_{f.name}").isNotNull() & F.col(f.name).isNull()
        if require_id and f.name == "TransactionID":
            failed = F.col(f.name).isNull()
        problems.append(F.when(failed, F.lit(f.name)))
    checked = parsed.withColumn("_problems", F.array_compact(F.array(*problems)))
    return checked.drop(*[f"_t_{f.name}" for f in numeric])


def _parse_trimmed(value: Column, dtype: T.DataType) -> Column:
    """Parse text that is already trimmed (and NULL when it was empty)."""
    if isinstance(dtype, T.LongType):
        return F.when(value.rlike(INTEGER_SHAPE), value.try_cast("bigint"))
    if isinstance(dtype, T.IntegerType):
        return F.when(value.rlike(INTEGER_SHAPE), value.try_cast("int"))
    if isinstance(dtype, T.DecimalType):
        return F.when(value.rlike(DECIMAL_SHAPE), value.try_cast(dtype.simpleString()))
    if isinstance(dtype, T.DoubleType):
        return F.when(value.rlike(DECIMAL_SHAPE), value.try_cast("double"))
    if isinstance(dtype, T.BooleanType):
        return parse_boolean_text(value)
    raise TypeError(dtype)


def split_on_problems(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows without and with ``_problems``, from one parse of each line.

    Catalyst would push a filter on ``_problems`` below the projections
    that compute it, re-running every field's parse inside the filter.
    Passing the rows through a one-row ``inline`` generator keeps the
    filter above the parse, so each line is parsed once.
    """
    parsed = df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
    empty = F.size("_problems") == 0
    return parsed.filter(empty), parsed.filter(~empty)


def problem_reason(problems: Column) -> Column:
    return F.concat(F.lit("unparsable: "), F.array_join(problems, ", "))
