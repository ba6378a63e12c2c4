"""Read and parse call-log files from the sales desks: unquoted CSV, often with malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerlake.operators.numbering import add_row_number
from brokerlake.sources.file_order import number_in_file_order
from brokerlake.sources.scratch import materialize

FIELDS = ("broker", "date", "stock", "value", "iid", "month")
HEADER = ",".join(FIELDS)


def read_call_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the files in `input_dir` into the `call_file_lines` schema, numbering lines in path order.

    `file_name` holds the full path, because desks reuse the same file name every day.
    """
    text_df = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    # Spark returns the path as a URI. Escape literal plus signs, which `url_decode` would turn into spaces.
    path = F.regexp_replace("file_path", "^file:/+", "/")
    file_name = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    lines_df = materialize(
        number_in_file_order([text_df], "line_no", per_file=True).select(
            file_name.alias("file_name"),
            F.col("line_no").cast("int"),
            F.col("value").alias("line_text"),
        )
    )
    return add_row_number(
        lines_df,
        "line_id",
        ["line_no"],
        [F.col("file_name"), F.shiftright("line_no", 20)],
    )


def strip_carriage_return() -> Column:
    """Return `line_text` without its trailing carriage return, as some desks use CRLF line endings."""
    return F.regexp_replace("line_text", r"\r\z", "")


def parse_call_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into six typed columns, or set `error` to its first validation failure.

    Blank lines and headers are skipped at any position. The files have no quoting, so every comma is a delimiter.
    """
    text = strip_carriage_return()
    split_df = lines_df.filter(~text.isin("", HEADER)).withColumn(
        "_fields", F.split(text, ",")
    )
    raw_fields = {
        name: F.nullif(F.get("_fields", index), F.lit(""))
        for index, name in enumerate(FIELDS)
    }
    typed_df = split_df.withColumns(
        {
            **raw_fields,
            "date": _parse_day_first_date(raw_fields["date"]),
            "iid": _digits_or_null(raw_fields["iid"], 18).cast("bigint"),
            "month": _digits_or_null(raw_fields["month"], 2).cast("int"),
        }
    )
    error = F.when(F.size("_fields") != len(FIELDS), "field_count")
    for name in ("date", "iid", "month"):
        error = error.when(raw_fields[name].isNotNull() & F.isnull(name), name)
    validated_df = typed_df.withColumn("error", error).drop("_fields")
    return validated_df.withColumns(
        {name: F.when(F.isnull("error"), F.col(name)) for name in FIELDS}
    )


def _digits_or_null(text: Column, max_digits: int) -> Column:
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text)


def _parse_day_first_date(text: Column) -> Column:
    """Parse a strict dd/MM/yyyy date, returning null if it is invalid. Year 0 is rejected."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"), iso_date.try_cast("date")
    )
