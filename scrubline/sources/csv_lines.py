"""Parsing CSV files held as a table of lines (file_name, line_no, line).

Incoming files are landed line by line, so parsing is a column expression over
that table: a regular expression splits each line into RFC 4180 fields, all
inside the JVM. Each file's line 1 is its header. Trailing carriage returns
are dropped and blank lines skipped; a leading byte-order mark on the header
is ignored.

Two readers are offered:

* :func:`text_records`: every field as text, mapped to the header's names;
* :func:`typed_records`: the declared purchase schema by position, every
  line either loaded or sent to quarantine with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubline.functions import parse
from scrubline.functions.columns import ColumnOrName, col

# The header of an incoming purchase file, in order.
PURCHASE_HEADER = ("Customer_ID", "Customer_Name", "Age", "Gender", "Purchase_Amount", "Purchase_Date")

# One field: a quoted field (quotes doubled inside) that ends at a comma or the
# end of the line, or else all text up to the next comma. Every field starts at
# the line start or right after a comma, so the fields joined by commas give
# back the line.
# Possessive repeats keep no places to return to, so a field may be of any length.
_FIELD = r'(?<=^|,)(?:"(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
# A whole quoted field.
_QUOTED = r'^"(?:[^"]++|"")*+"\z'


def split_fields(line: ColumnOrName) -> Column:
    """The line's fields as written (quotes still on)."""
    return F.regexp_extract_all(col(line), F.lit(_FIELD), 0)


def unquote(field: Column) -> Column:
    """Remove the quotes of a quoted field and undouble inner quotes; other fields stay."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(_QUOTED), inner).otherwise(field)


def parse_fields(line: ColumnOrName) -> Column:
    """The line's field values as an array of text."""
    return F.transform(split_fields(line), unquote)


def normalized_lines(lines: DataFrame) -> DataFrame:
    """Lines without trailing carriage return, the header's byte-order mark removed.

    Adds ``text`` next to file_name and line_no.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return lines.select("file_name", "line_no", text.alias("text"))


def _data_lines(lines: DataFrame) -> DataFrame:
    norm = normalized_lines(lines)
    return norm.where((F.col("line_no") > 1) & (F.col("text") != ""))


def text_records(lines: DataFrame, columns: Sequence[str] = PURCHASE_HEADER) -> DataFrame:
    """One row per data line: file_name, line_no and the named fields as text.

    Fields are found by their name in the file's own header; an empty field
    is '', a field missing at the end of the line is null, extra fields are
    dropped. Nothing is trimmed or converted. A file with data but no header
    line fails the read, since its fields have no names.
    """
    norm = normalized_lines(lines)
    headers = norm.where(F.col("line_no") == 1).select("file_name", parse_fields("text").alias("_header"))
    records = _data_lines(lines).select("file_name", "line_no", parse_fields("text").alias("_fields"))
    missing = F.raise_error(F.concat(F.lit("no header line in "), F.coalesce("file_name", F.lit("a file without a name"))))
    joined = records.join(headers, "file_name", "left")
    joined = joined.withColumn("_header", F.coalesce("_header", missing.cast("array<string>")))
    return joined.select(
        "file_name",
        "line_no",
        *[F.get(F.col("_fields"), F.array_position("_header", F.lit(c)).cast("int") - 1).alias(c) for c in columns],
    )


# Declared purchase schema and the check of each field, in the order checks are made.
TYPED_SCHEMA = (
    "file_name string, line_no int, customer_id bigint, customer_name string, age int, "
    "gender string, purchase_amount decimal(12,2), purchase_date date"
)
TYPED_COLUMNS = tuple(c.split()[0] for c in TYPED_SCHEMA.split(", "))


@dataclass
class TypedLoad:
    """Result of parsing lines into the typed schema."""

    parsed: DataFrame
    """Every data line: typed fields, the line text and ``reason`` (null when valid)."""

    @property
    def valid(self) -> DataFrame:
        """Typed rows of the valid lines."""
        return self.parsed.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)

    @property
    def invalid(self) -> DataFrame:
        """(file_name, line_no, line, reason) of every other data line."""
        return self.parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def _typed_fields(fields: Column) -> dict[str, Column]:
    raw = [F.get(fields, i) for i in range(len(PURCHASE_HEADER))]
    numeric = [F.trim(f) for f in raw]
    return {
        "customer_id": parse.parse_integer(numeric[0], "bigint"),
        "customer_name": parse.blank_to_null(raw[1]),
        "age": parse.parse_integer(parse.blank_to_null(numeric[2]), "int"),
        "gender": parse.blank_to_null(raw[3]),
        "purchase_amount": parse.parse_amount(parse.blank_to_null(numeric[4])),
        "purchase_date": parse.parse_iso_date(parse.blank_to_null(numeric[5])),
        "_raw_age": parse.blank_to_null(numeric[2]),
        "_raw_amount": parse.blank_to_null(numeric[4]),
        "_raw_date": parse.blank_to_null(numeric[5]),
    }


def _reason() -> Column:
    n = F.size("_fields")
    return (
        F.when(n != len(PURCHASE_HEADER), F.format_string("expected 6 fields, found %d", n))
        .when(F.col("customer_id").isNull(), F.lit("Customer_ID is not an integer"))
        .when(F.col("_raw_age").isNotNull() & F.col("age").isNull(), F.lit("Age is not an integer"))
        .when(
            F.col("_raw_amount").isNotNull() & F.col("purchase_amount").isNull(),
            F.lit("Purchase_Amount is not an amount"),
        )
        .when(F.col("_raw_date").isNotNull() & F.col("purchase_date").isNull(), F.lit("Purchase_Date is not a date"))
    )


def typed_records(lines: DataFrame) -> TypedLoad:
    """Parse data lines by position into the purchase schema and split valid from invalid.

    Valid: exactly six fields; Customer_ID an integer that fits bigint; Age
    empty or an integer; Purchase_Amount empty or digits with an optional '-',
    at most ten integer digits and two decimals; Purchase_Date empty or a real
    yyyy-MM-dd date. Spaces around numeric and date fields are ignored; name
    and gender stay verbatim; empty fields give null.
    """
    data = _data_lines(lines)
    parsed = data.select(
        "file_name", "line_no", F.col("text").alias("line"), parse_fields("text").alias("_fields")
    )
    parsed = parsed.withColumns(_typed_fields(F.col("_fields"))).withColumn("reason", _reason())
    return TypedLoad(parsed.select(*TYPED_COLUMNS, "line", "reason"))


def load_counts(load: TypedLoad) -> DataFrame:
    """Loaded and quarantined line counts per file, in one aggregation."""
    return load.parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("n_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
    )


class CsvLoadError(ValueError):
    """Raised by a strict load when a line does not fit the declared schema."""


def first_invalid(load: TypedLoad):
    """The first invalid line in (file_name, line_no) order, or None; one aggregate pass."""
    return load.invalid.agg(F.min(F.struct("file_name", "line_no", "reason")).alias("f")).first()["f"]


def first_invalid_per_file(load: TypedLoad) -> DataFrame:
    """(file_name, line_no, reason) of the first invalid line of every file that has one."""
    first = load.invalid.groupBy("file_name").agg(F.min(F.struct("line_no", "reason")).alias("f"))
    return first.select("file_name", "f.*")


def strict_rows(load: TypedLoad) -> DataFrame:
    """Typed rows of a load that must be all valid: any invalid line fails the job.

    The check runs inside the job that consumes the rows, so a failure aborts
    that job before its output is committed.
    """
    bad = F.raise_error(F.format_string("invalid value in %s line %d: %s", "file_name", "line_no", "reason"))
    return load.parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(bad.cast("boolean"))).select(
        *TYPED_COLUMNS
    )
