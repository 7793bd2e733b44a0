"""Parse raw extract files, stored one row per physical line, into typed rows.

Files are comma-separated with no quoting (quote characters are data), a
header on line 1, ``\\N`` or an empty field for NULL, and possibly CR LF line
ends.  Each field is checked against a pattern before it is cast, so a line
either parses completely or is rejected with one reason:

* ``field_count`` -- wrong number of fields (a blank line has one field, a NULL line none);
* ``missing_required`` -- a required key field is NULL;
* ``bad_value`` -- some field does not fit its type.

Everything is built from Spark SQL string functions, so parsing runs in
generated code and scales with the number of lines.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+\z"


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str  # Spark SQL type name; "string" fields are kept as text, unchecked
    pattern: str | None = INT_PATTERN
    required: bool = False


@dataclass(frozen=True)
class FileKind:
    """A family of extract files: name pattern, fields and optional day tag."""

    name: str
    file_pattern: str  # regex on file_name; group 1, if any, is the extract day
    fields: list[Field] = field(default_factory=list)
    tags_day: bool = False


def _text(name: str) -> Field:
    return Field(name, "string", None)


REVENUE_FILES = FileKind(
    "revenues",
    r"^revenues_",
    [
        Field("region_code", "int"),
        Field("product_code", "int"),
        Field("year", "int"),
        Field("month", "int"),
        Field("revenue_m", "decimal(18,6)", r"^-?[0-9]+(\.[0-9]{1,6})?\z"),
        Field("quantity", "decimal(10,0)", r"^-?[0-9]{1,10}\z"),
    ],
)

PRICE_FILES = FileKind(
    "productmaster",
    r"^productmaster_",
    [
        Field("product_code", "int"),
        _text("product_name"),
        Field("unit_price", "decimal(12,2)", r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"),
        _text("valid_from"),
        _text("valid_to"),
    ],
)

HEADER_FILES = FileKind(
    "hd",
    r"^hd([0-9]+)_",
    [
        Field("order_no", "bigint", required=True),
        _text("order_date"),
        Field("order_type", "int"),
        Field("customer_id", "bigint"),
        Field("shipping_type", "int"),
        _text("created_on"),
        _text("updated_on"),
    ],
    tags_day=True,
)

ITEM_FILES = FileKind(
    "id",
    r"^id([0-9]+)_",
    [
        Field("order_no", "bigint", required=True),
        Field("item_no", "int", required=True),
        Field("product_id", "int"),
        Field("quantity", "int"),
        Field("price", "int"),
        _text("created_on"),
        _text("updated_on"),
    ],
    tags_day=True,
)

FILE_KINDS = [REVENUE_FILES, PRICE_FILES, HEADER_FILES, ITEM_FILES]


def _strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _null_field(raw: Column) -> Column:
    """Empty text and exactly ``\\N`` mean NULL."""
    return F.when((raw == "") | (raw == "\\N"), F.lit(None).cast("string")).otherwise(raw)


def _split_fields(lines: DataFrame, width: int) -> DataFrame:
    """Add ``_n`` (field count) and ``_raw0..`` (field text, NULL markers applied)."""
    split = lines.select("*", F.split(_strip_cr(F.col("line")), ",", -1).alias("_parts"))
    return split.select(
        *lines.columns, F.coalesce(F.size("_parts"), F.lit(0)).alias("_n"),
        *[_null_field(F.get("_parts", i)).alias(f"_raw{i}") for i in range(width)],
    )


def _typed(kind: FileKind, prefix: str = "") -> list[Column]:
    out = []
    for i, fld in enumerate(kind.fields):
        raw = F.col(f"_raw{i}")
        typed = raw if fld.pattern is None else F.when(raw.rlike(fld.pattern), raw.try_cast(fld.dtype))
        out.append(typed.cast(fld.dtype).alias(prefix + fld.name))
    return out


def _reason(kind: FileKind, prefix: str = "") -> Column:
    """First failing rule of a line already split and typed (NULL when it parses)."""
    missing = [F.col(f"_raw{i}").isNull() for i, fld in enumerate(kind.fields) if fld.required]
    bad = [F.col(f"_raw{i}").isNotNull() & F.col(prefix + fld.name).isNull()
           for i, fld in enumerate(kind.fields) if fld.pattern is not None]
    reason = F.when(F.col("_n") != len(kind.fields), "field_count")
    if missing:
        reason = reason.when(_any(missing), "missing_required")
    if bad:
        reason = reason.when(_any(bad), "bad_value")
    return reason


def parse_lines(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Parse the data lines of one file kind; ``reason`` is NULL for accepted lines.

    Columns: file_name, line_no, [snapshot_day], typed fields, line, reason.
    Splitting, NULL markers, typing and validation are separate projections,
    so each field's text is computed once per line.
    """
    data = lines.where(F.col("file_name").rlike(kind.file_pattern) & (F.col("line_no") != 1))
    typed = _split_fields(data.select("file_name", "line_no", "line"), len(kind.fields))
    typed = typed.select("*", *_typed(kind))
    tags = []
    if kind.tags_day:
        tags.append(F.regexp_extract("file_name", kind.file_pattern, 1).try_cast("int").alias("snapshot_day"))
    return typed.select(
        "file_name", "line_no", *tags, *[f.name for f in kind.fields], "line", _reason(kind).alias("reason")
    )


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def parsed_once(parsed: DataFrame) -> DataFrame:
    """The parsed rows, with their columns computed once before any filter on them.

    A filter on ``reason`` would otherwise be pushed below the projections and
    inline every field expression into the filter, splitting each line again
    per field reference (about 3.5x the work).  Filters are not pushed below a
    generator's output, so each row passes through a one-element ``inline``.
    """
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def accepted_rows(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Typed rows of the lines that parse, with file_name and line_no."""
    parsed = parsed_once(parse_lines(lines, kind))
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")
