"""Store deliveries: raw CSV text lines whose headers drift.

Input is a table of raw lines, ``(source_file, line_no, line, file_time)``,
where line 1 of each file is its header.  Store systems add columns
(``store_code``, ``coupon_code``), reorder them or drop the last one, so
fields are bound to the declared columns **by header name**, and whatever does
not fit is kept in ``_rescued_data`` instead of being lost or mis-assigned.

Parsing stays in built-in expressions: a comma splits fields only outside
double quotes, surrounding quotes are removed and doubled quotes unescaped.
Each data line is joined to its file's header; the header side has one row per
file, so adaptive execution broadcasts it when the measured size is small and
otherwise splits a skewed (very large) file over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import FIELDS, RESCUED

# Path fragment -> bronze entity of a store delivery file.
STORE_ENTITIES = {"/orders/": "orders", "/order_items/": "order_items"}
REPORT_ENTITY = {"orders": "orders", "order_items": "order_lines"}

# A comma followed by an even number of quotes up to the end of the line is
# outside any quoted field.
_FIELD_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (files written with CRLF line ends)."""
    return F.regexp_replace(line, "\r$", "")


def _unquote(field: Column) -> Column:
    return F.when(
        field.rlike('(?s)^".*"$'),
        F.regexp_replace(F.regexp_extract(field, '(?s)^"(.*)"$', 1), '""', '"'),
    ).otherwise(field)


def split_raw(line: Column) -> Column:
    """Split one CSV line at commas outside double quotes; quotes are kept."""
    return F.split(line, _FIELD_SEPARATOR, -1)


def split_fields(line: Column) -> Column:
    """Split one CSV line into its unquoted fields (commas inside quotes stay)."""
    return F.transform(split_raw(line), _unquote)


def entity_of(path: Column) -> Column:
    """Bronze entity of a store delivery file, from its path."""
    expr = F.lit(None).cast(T.StringType())
    for fragment, entity in reversed(list(STORE_ENTITIES.items())):
        expr = F.when(path.contains(fragment), F.lit(entity)).otherwise(expr)
    return expr


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select(
        "source_file", split_fields(strip_cr(F.col("line"))).alias("_header")
    )


def bind_fields(
    raw_fields: Column, header: Column, line: Column, declared: tuple, keep_quoted_empty: bool = False
) -> list[Column]:
    """Declared columns bound by header name, plus the rescue payload.

    ``raw_fields`` are the line's fields as split, quotes still on.  A
    declared column takes the field under the header column of the same name;
    it is NULL when the header lacks it or the field is missing or empty.
    With ``keep_quoted_empty`` a quoted empty field (``""``) stays an empty
    string and only an unquoted empty field is NULL.  ``_rescued_data`` is
    NULL exactly when the line has as many fields as the header and every
    field under an undeclared header column is empty; otherwise it is JSON
    holding the undeclared non-empty fields and, for short or over-long lines,
    the raw line.
    """
    fields = F.transform(raw_fields, _unquote)
    bound = []
    for name in declared:
        pos = F.array_position(header, name).cast(T.IntegerType())
        value = F.when(pos > 0, F.try_element_at(fields, pos))
        if keep_quoted_empty:
            raw = F.when(pos > 0, F.try_element_at(raw_fields, pos))
            bound.append(F.when(raw != "", value).alias(name))
        else:
            bound.append(F.when(value != "", value).alias(name))
    known = F.array(*[F.lit(n) for n in declared])
    cells = F.transform(
        fields,
        lambda v, i: F.struct(
            F.coalesce(
                F.try_element_at(header, (i + 1).cast(T.IntegerType())),
                F.concat(F.lit("_c"), (i + 1).cast(T.StringType())),
            ).alias("column"),
            v.alias("value"),
            F.try_element_at(header, (i + 1).cast(T.IntegerType())).isNull().alias("_beyond"),
        ),
    )
    extras = F.filter(
        cells,
        lambda e: (e["_beyond"] | ~F.array_contains(known, e["column"]))
        & e["value"].isNotNull()
        & (e["value"] != ""),
    )
    extras = F.transform(extras, lambda e: F.struct(e["column"].alias("column"), e["value"].alias("value")))
    mismatch = F.size(fields) != F.size(header)
    rescued = F.when(
        mismatch | (F.size(extras) > 0),
        F.to_json(F.struct(extras.alias("fields"), F.when(mismatch, line).alias("line"))),
    )
    return bound + [rescued.alias(RESCUED)]


def bind_records(lines: DataFrame, entity: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Bronze-shaped records of one entity from raw store delivery lines.

    Output: the declared fields as text, ``_rescued_data``, ``source_file``
    and ``file_time``.  Empty lines give no row; every other data line gives
    one row, short and over-long lines included.  ``extra`` names columns that
    are declared besides the usual ones.
    """
    mine = lines.where(entity_of(F.col("source_file")) == entity)
    data = mine.where(F.col("line_no") > 1).select(
        "source_file", "file_time", strip_cr(F.col("line")).alias("_line")
    ).where(F.col("_line") != "")
    joined = data.join(_headers(mine), "source_file")
    return joined.select(
        *bind_fields(split_raw(F.col("_line")), F.col("_header"), F.col("_line"), (*FIELDS[entity], *extra)),
        "source_file",
        "file_time",
    )


def header_drift(lines: DataFrame) -> DataFrame:
    """Per store delivery file: header differences and how many rows need rescue."""
    files = lines.where(F.col("line_no") == 1).select(
        "source_file",
        entity_of(F.col("source_file")).alias("_entity"),
        F.split(strip_cr(F.col("line")), ",", -1).alias("header_columns"),
    )
    parts = []
    for entity in STORE_ENTITIES.values():
        declared = FIELDS[entity]
        known = F.array(*[F.lit(n) for n in declared])
        header = F.col("header_columns")
        present = F.filter(known, lambda c: F.array_contains(header, c))
        positions = F.transform(present, lambda c: F.array_position(header, c))
        info = files.where(F.col("_entity") == entity).select(
            "source_file",
            F.lit(REPORT_ENTITY[entity]).alias("entity"),
            "header_columns",
            F.filter(known, lambda c: ~F.array_contains(header, c)).alias("missing_columns"),
            F.filter(header, lambda c: ~F.array_contains(known, c)).alias("extra_columns"),
            (positions != F.array_sort(positions)).alias("reordered"),
        )
        stats = bind_records(lines, entity).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count_if(F.col(RESCUED).isNotNull()).alias("rescued_rows"),
        )
        parts.append(
            info.join(stats, "source_file", "left").select(
                "source_file",
                "entity",
                "header_columns",
                "missing_columns",
                "extra_columns",
                "reordered",
                F.coalesce(F.col("data_lines"), F.lit(0)).cast(T.LongType()).alias("data_lines"),
                F.coalesce(F.col("rescued_rows"), F.lit(0)).cast(T.LongType()).alias("rescued_rows"),
            )
        )
    return parts[0].unionByName(parts[1])
