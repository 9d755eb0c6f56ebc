"""Parse raw CSV order files that arrive as one row per physical line.

Each file's first line is its header; files may list the columns in any
order and may start with a byte-order mark. Data lines are split into
fields with one native regular expression (commas outside double quotes),
quoted fields lose their enclosing quotes and doubled quotes, and fields are
placed by header name. Lines whose field count differs from the header's are
quarantined with their file, number and text. The header table (one row per
file) is broadcast when its size is checked, else joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import retail as R
from bazaar.functions.text import null_if_missing
from bazaar.operators.joins import small_side
from bazaar.operators.ranking import with_position
from bazaar.sources.tables import order_csv_lines

BYTE_ORDER_MARK = "\ufeff"
# One field after a leading comma: runs of plain characters, quoted
# segments, or an unterminated quote running to the end of the line.
# Possessive repeats never step back, so a field may have any length.
FIELD = r',((?:[^,"]++|"[^"]*+"|"[^"]*+$)*+)'


def split_fields(line: Column) -> Column:
    """Fields of a CSV line, quotes removed, as an array of strings."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)

    def unquote(f: Column) -> Column:
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return F.when(f.rlike(r'(?s)^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def headers(lines: DataFrame) -> DataFrame:
    """(source_file, header): each file's column names, byte-order mark removed."""
    first = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")
    return first.select("source_file", split_fields(text).alias("header")).dropDuplicates(["source_file"])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their fields, header and a status: parsed, quarantined or empty."""
    data = lines.where(F.col("line_no") > 1)
    joined = data.join(small_side(headers(lines)), "source_file", "left")
    fields = split_fields(F.col("line"))
    status = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("header").isNotNull() & (F.size(fields) == F.size("header")), F.lit("parsed"))
        .otherwise(F.lit("quarantined"))
    )
    return joined.select("source_file", "line_no", "line", "header", fields.alias("fields"), status.alias("status"))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """One row per parsed data line with the 19 raw columns placed by header name."""
    parsed = classify_lines(lines).where(F.col("status") == "parsed")
    cols = []
    for c in R.RAW_COLUMNS:
        pos = F.array_position(F.col("header"), F.lit(c))
        cols.append(null_if_missing(F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))).alias(c))
    return parsed.select("source_file", F.col("line_no").cast("bigint").alias("line_no"), *cols)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).where(F.col("status") == "quarantined").select(
        "source_file", "line_no", "line", F.size("fields").alias("fields"), F.size("header").alias("header_fields")
    )


def load_report(lines: DataFrame) -> DataFrame:
    """Per file: total, empty, parsed and quarantined lines; standard column order."""
    classified = classify_lines(lines)
    counts = classified.groupBy("source_file").agg(
        F.count_if(F.col("status") == "empty").cast("bigint").alias("empty_lines"),
        F.count_if(F.col("status") == "parsed").cast("bigint").alias("parsed_rows"),
        F.count_if(F.col("status") == "quarantined").cast("bigint").alias("quarantined_lines"),
    )
    totals = lines.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("total_lines"))
    standard = F.array(*[F.lit(c) for c in R.RAW_COLUMNS])
    order = headers(lines).select("source_file", (F.col("header") == standard).alias("standard_order"))
    out = totals.join(counts, "source_file", "left").join(order, "source_file", "left")
    return out.select(
        "source_file",
        "total_lines",
        F.coalesce("empty_lines", F.lit(0)).cast("bigint").alias("empty_lines"),
        F.coalesce("parsed_rows", F.lit(0)).cast("bigint").alias("parsed_rows"),
        F.coalesce("quarantined_lines", F.lit(0)).cast("bigint").alias("quarantined_lines"),
        F.coalesce("standard_order", F.lit(False)).alias("standard_order"),
    )


def ingest_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_order_lines(order_csv_lines(spark, data_dir))


def csv_file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_report(order_csv_lines(spark, data_dir))


def as_raw_orders(parsed: DataFrame) -> DataFrame:
    """Parsed CSV records in the form of the raw order table.

    ``_seq`` follows file name and line number, so the first record of an
    order is the one that stands first in the files. ``ingested_at`` is the
    time of this load and ``batch_id`` its arrival slot (yyyymmddNN).
    """
    now = F.current_timestamp()
    slot = F.concat(F.date_format(now, "yyyyMMdd"), F.lpad(F.floor(F.hour(now) / 6).cast("string"), 2, "0"))
    placed = with_position(parsed, [F.col("source_file"), F.col("line_no")], name="_seq")
    return placed.select("_seq", *R.RAW_COLUMNS, "source_file", slot.cast("bigint").alias("batch_id"), now.alias("ingested_at"))


def write_ingest_outputs(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write parsed rows as a raw order table, the quarantine and the per-file report.

    The order table is ``order_rows.parquet`` in ``out_dir``; with the
    vocabulary tables beside it, the cleaning jobs read that folder.
    """
    from bazaar.sources import sinks

    lines = order_csv_lines(spark, data_dir)
    paths = {"order_rows": f"{out_dir}/order_rows.parquet", "quarantine": f"{out_dir}/quarantine", "load_report": f"{out_dir}/load_report"}
    sinks.write_table(as_raw_orders(parse_order_lines(lines)), paths["order_rows"])
    sinks.write_table(quarantined_lines(lines), paths["quarantine"])
    sinks.write_sorted_csv(load_report(lines), paths["load_report"], ["source_file"])
    return paths


# SQL twins (DuckDB, over views named like the tables) ---------------------


_FIELD_RE2 = FIELD.replace("++", "+").replace("*+", "*")


def _fields_sql(line: str) -> str:
    split = f"regexp_extract_all(',' || {line}, '{_FIELD_RE2}', 1)"
    unquote = "CASE WHEN regexp_full_match(f, '(?s)\".*\"') THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END"
    return f"list_transform({split}, lambda f: {unquote})"


def _classified_sql() -> str:
    return f"""
h AS (SELECT source_file, min({_fields_sql("regexp_replace(line, '^" + BYTE_ORDER_MARK + "', '')")}) AS header
      FROM order_csv_lines WHERE line_no = 1 GROUP BY source_file),
d AS (SELECT l.source_file, l.line_no, l.line, h.header, {_fields_sql('l.line')} AS fields
      FROM order_csv_lines l LEFT JOIN h ON l.source_file = h.source_file WHERE l.line_no > 1),
cl AS (SELECT *, CASE WHEN line = '' THEN 'empty' WHEN header IS NOT NULL AND len(fields) = len(header) THEN 'parsed'
       ELSE 'quarantined' END AS status FROM d)"""


def _placed(c: str) -> str:
    pos = f"coalesce(list_position(header, '{c}'), 0)"
    from bazaar.functions import sql as S

    return S.null_if_missing(f"(CASE WHEN {pos} > 0 THEN fields[{pos}] END)")


INGEST_ORDER_CSV_SQL = (
    "WITH " + _classified_sql() + "\nSELECT source_file, CAST(line_no AS BIGINT) AS line_no, "
    + ", ".join(f"{_placed(c)} AS {c}" for c in R.RAW_COLUMNS)
    + " FROM cl WHERE status = 'parsed'"
)

CSV_FILE_LOAD_REPORT_SQL = (
    "WITH "
    + _classified_sql()
    + """,
c AS (SELECT source_file, count(*) FILTER (WHERE status = 'empty') AS e, count(*) FILTER (WHERE status = 'parsed') AS p,
      count(*) FILTER (WHERE status = 'quarantined') AS q FROM cl GROUP BY source_file),
t AS (SELECT source_file, count(*) AS total_lines FROM order_csv_lines GROUP BY source_file)
SELECT t.source_file, CAST(t.total_lines AS BIGINT) AS total_lines, CAST(coalesce(c.e, 0) AS BIGINT) AS empty_lines,
  CAST(coalesce(c.p, 0) AS BIGINT) AS parsed_rows, CAST(coalesce(c.q, 0) AS BIGINT) AS quarantined_lines,
  coalesce(h.header = ["""
    + ", ".join(f"'{c}'" for c in R.RAW_COLUMNS)
    + """], false) AS standard_order
FROM t LEFT JOIN c ON t.source_file = c.source_file LEFT JOIN h ON t.source_file = h.source_file"""
)
