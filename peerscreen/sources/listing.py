"""Listing files: raw lines to canonical listing rows.

A listing file arrives as a table of its lines (``file_name``, ``line_no``,
``line``).  Each file may open with a preamble of any length; its header is
the first line starting with ``Company name``.  Later non-empty lines are CSV
records.  Column positions come from each file's own header, so files with
different column orders, extra columns or a missing industry column mix
freely.  ``ListingColumns`` says what the columns are called, and
``read_listing_files`` reads the lines from a folder of plain text files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerscreen.functions.cleaning import is_blank, normalize_ticker, strip_white_space
from peerscreen.session import materialize


@dataclass(frozen=True)
class ListingColumns:
    """What the files call their columns.  A file's header is its first line that starts with ``name``."""

    name: str = "Company name"
    code: str = "Listing code"
    industry: str = "Industry group"


DEFAULT_COLUMNS = ListingColumns()

# Industry given to every row of a file that has no industry column.
MISSING_INDUSTRY = "Unknown"

# One CSV field and its delimiter: a quoted field (a doubled quote stands for
# one quote) or unquoted text, followed by a comma or the end of the line.
# Every match but the last consumes its comma, so fields keep their positions.
# Quantifiers are possessive, so fields of any length are read without recursion.
CSV_TOKEN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)(?:,|$)'
_QUOTED_FIELD = r'^"([^"]*+(?:""[^"]*+)*+)",?$'

# The same field pattern for DuckDB, whose regular expressions never backtrack.
_SQL_CSV_TOKEN = r'(?:"(?:[^"]|"")*"|[^,]*)(?:,|$)'

LISTING_COLUMNS = ("file_name", "line_no", "ticker", "company_name", "listing_code", "industry")

# White space as Unicode defines it, plus the four separator controls
# U+001C-U+001F, written as a class that DuckDB's regular expressions read.
_SQL_WHITE_SPACE = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Listing records in SQL over the listing_lines table: each file's first
# header line and its CSV field names, and every later non-empty line split
# into CSV fields.  Shared by the SQL below.
_LISTING_RECORDS_SQL = """
WITH headers AS (
    SELECT file_name,
           header_line_no,
           list_transform(regexp_extract_all(header, '{token}', 0), lambda t: {value}) AS names
    FROM (
        SELECT file_name, min(line_no) AS header_line_no, arg_min(line, line_no) AS header
        FROM listing_lines
        WHERE starts_with(line, 'Company name')
        GROUP BY file_name
    )
),
split AS (
    SELECT l.file_name,
           l.line_no,
           list_transform(regexp_extract_all(l.line, '{token}', 0), lambda t: {value}) AS cells,
           h.names
    FROM listing_lines l
    JOIN headers h ON l.file_name = h.file_name AND l.line_no > h.header_line_no
    WHERE l.line <> ''
),
records AS (
    SELECT file_name,
           line_no,
           cells[list_position(names, 'Company name')] AS company_name,
           cells[list_position(names, 'Listing code')] AS listing_code,
           cells[list_position(names, 'Industry group')] AS industry,
           list_position(names, 'Listing code') IS NOT NULL AS has_code,
           list_position(names, 'Industry group') IS NOT NULL AS has_industry
    FROM split
)
""".format(
    token=_SQL_CSV_TOKEN,
    value=(
        """nullif(CASE WHEN starts_with(t, '"') """
        """THEN replace(regexp_extract(t, '^"((?:[^"]|"")*)",?$', 1), '""', '"') """
        """ELSE regexp_replace(t, ',$', '') END, '')"""
    ),
)

# The conforming step over a CTE named by {source}, continuing the WITH above.
_CONFORMED_SQL = """,
coded AS (
    SELECT *, regexp_replace(listing_code, '^{ws}+|{ws}+$', '', 'g') AS code
    FROM {source}
)
SELECT file_name,
       line_no,
       CASE WHEN contains(code, '.') THEN code ELSE code || '.AX' END AS ticker,
       company_name,
       listing_code,
       CASE WHEN has_industry THEN industry ELSE 'Unknown' END AS industry
FROM coded
WHERE code IS NOT NULL AND code <> ''
""".replace("{ws}", _SQL_WHITE_SPACE)

# Raw listing rows in SQL, for cross-checking in another engine.
SCAN_LISTING_CSV_SQL = _LISTING_RECORDS_SQL + """
SELECT file_name, line_no, company_name, listing_code, industry FROM records
"""

# Canonical listing rows in SQL, for cross-checking in another engine.
CONFORM_LISTING_SQL = _LISTING_RECORDS_SQL + _CONFORMED_SQL.replace("{source}", "records")


def capped_listing_sql(k: int) -> str:
    """SQL of the canonical rows among the first ``k`` records in file order."""
    first = f""",
first_records AS (
    SELECT * FROM records ORDER BY file_name, line_no LIMIT {int(k)}
)"""
    return _LISTING_RECORDS_SQL + first + _CONFORMED_SQL.replace("{source}", "first_records")


# Per-file validation in SQL, for cross-checking in another engine.
LISTING_FILE_CHECK_SQL = _LISTING_RECORDS_SQL + """,
counts AS (
    SELECT file_name,
           count(*) AS records,
           count(*) FILTER (WHERE regexp_replace(listing_code, '^{ws}+|{ws}+$', '', 'g') <> '') AS usable
    FROM records
    GROUP BY file_name
),
checked AS (
    SELECT f.file_name,
           h.header_line_no,
           coalesce(list_contains(h.names, 'Listing code'), false) AS has_code,
           coalesce(list_contains(h.names, 'Industry group'), false) AS has_industry,
           coalesce(c.records, 0) AS records,
           coalesce(c.usable, 0) AS usable
    FROM (SELECT DISTINCT file_name FROM listing_lines) f
    LEFT JOIN headers h ON f.file_name = h.file_name
    LEFT JOIN counts c ON f.file_name = c.file_name
)
SELECT *, CASE WHEN has_code THEN 'ok' ELSE 'error' END AS status
FROM checked
""".replace("{ws}", _SQL_WHITE_SPACE)

# Tickers on two or more canonical rows in SQL, for cross-checking in another engine.
REPEATED_LISTING_TICKERS_SQL = """
WITH listing AS ({listing})
SELECT ticker,
       count(*) AS rows,
       count(DISTINCT industry) AS industries,
       count(DISTINCT file_name) AS files
FROM listing
GROUP BY ticker
HAVING count(*) >= 2
""".replace("{listing}", CONFORM_LISTING_SQL)


def read_listing_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """The lines of the text files in ``folder`` whose names match ``pattern``: file_name, line_no, line.

    Large files are read in parts by several tasks; counting the lines of each
    part gives the others their numbers.  Lines may end as on any system, and a
    byte order mark is dropped.  Files without any text have no rows.
    """
    # A name arrives percent-encoded, but for its plus signs.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("pathGlobFilter", pattern).text(folder).select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("part"), F.col("value").alias("line")
    )
    # Stored, so that every later read sees the same places within a part.
    lines = materialize(lines.withColumn("place", F.monotonically_increasing_id()), "listing-lines")
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name", "part").agg(F.count("*").alias("held"))
    parts = parts.select("file_name", "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("file_name", "part").orderBy("place"))
    return lines.withColumn("inside", inside).join(parts, ["file_name", "part"]).select(
        "file_name", (F.col("before") + F.col("inside")).alias("line_no"), F.regexp_replace("line", "^\ufeff", "").alias("line")
    )


def csv_tokens(line: Column) -> Column:
    """The raw CSV fields of a line, each with its trailing comma, in order."""
    return F.regexp_extract_all(line, F.lit(CSV_TOKEN), 0)


def csv_value(token: Column) -> Column:
    """The value of one raw field: quotes removed and undoubled; empty gives null.

    Text with stray or unclosed quotes is kept as it is.
    """
    quoted = F.regexp_replace(F.regexp_extract(token, _QUOTED_FIELD, 1), '""', '"')
    value = F.when(token.rlike(_QUOTED_FIELD), quoted).otherwise(F.regexp_replace(token, ",$", ""))
    return F.nullif(value, F.lit(""))


def csv_fields(line: Column) -> Column:
    """All field values of a CSV line as one array (empty fields are null)."""
    return F.transform(csv_tokens(line), csv_value)


def file_headers(lines: DataFrame, columns: ListingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """One row per file: its header line and the positions of the known columns.

    Positions are 1-based and 0 when the column is absent; ``header_line_no``
    is null for a file without a header.
    """
    header = F.min(
        F.when(F.col("line").startswith(columns.name), F.struct("line_no", "line"))
    ).alias("h")
    per_file = lines.groupBy("file_name").agg(header)
    names = csv_fields(F.col("h.line"))
    return per_file.select(
        "file_name",
        F.col("h.line_no").alias("header_line_no"),
        F.coalesce(F.array_position(names, columns.name), F.lit(0)).alias("name_pos"),
        F.coalesce(F.array_position(names, columns.code), F.lit(0)).alias("code_pos"),
        F.coalesce(F.array_position(names, columns.industry), F.lit(0)).alias("industry_pos"),
    )


def _field(fields: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def parsed_records(lines: DataFrame, require_header: bool = True, columns: ListingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Records of every file with the known columns picked out by header position.

    With ``require_header`` a file without a header line fails the job;
    without it, such files simply give no records.  Output carries
    ``has_code`` and ``has_industry`` for the conforming step.
    """
    joined = lines.join(file_headers(lines, columns), "file_name", "left")
    is_record = (F.col("line_no") > F.col("header_line_no")) & (F.col("line") != "")
    if require_header:
        # One condition, so that files without any text are checked as well.
        missing = F.raise_error(F.concat(F.lit("listing file has no header line: "), F.col("file_name")))
        is_record = F.when(F.col("header_line_no").isNull(), missing).otherwise(is_record)
    records = joined.where(is_record).withColumn("fields", csv_fields(F.col("line")))
    return records.select(
        "file_name",
        "line_no",
        _field(F.col("fields"), F.col("name_pos")).alias("company_name"),
        _field(F.col("fields"), F.col("code_pos")).alias("listing_code"),
        _field(F.col("fields"), F.col("industry_pos")).alias("industry"),
        (F.col("code_pos") > 0).alias("has_code"),
        (F.col("industry_pos") > 0).alias("has_industry"),
    )


def scan_listing_csv(lines: DataFrame, columns: ListingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Raw listing rows of every file: one per non-empty line after the header."""
    return parsed_records(lines, columns=columns).select(
        "file_name", "line_no", "company_name", "listing_code", "industry"
    )


def conform(records: DataFrame, require_code: bool = True) -> DataFrame:
    """Canonical listing rows from parsed records.

    A file without a code column fails the job, or gives no rows without ``require_code``.  Rows without a usable code
    are dropped; a file without an industry column gets ``Unknown``; the
    ticker is derived from the code.
    """
    code = F.when(
        ~F.col("has_code"),
        F.raise_error(F.concat(F.lit("listing file has no column of listing codes, such as 'Listing code': "), F.col("file_name"))),
    ).otherwise(F.col("listing_code"))
    checked = records.withColumn("listing_code", code) if require_code else records
    return checked.where(~is_blank(F.col("listing_code"))).select(
        "file_name",
        "line_no",
        normalize_ticker(F.col("listing_code")).alias("ticker"),
        "company_name",
        "listing_code",
        F.when(F.col("has_industry"), F.col("industry"))
        .otherwise(F.lit(MISSING_INDUSTRY))
        .alias("industry"),
    )


def conform_listing(lines: DataFrame, columns: ListingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The canonical listing of all files (see ``conform``)."""
    return conform(parsed_records(lines, columns=columns))


def cap_universe(lines: DataFrame, k: int, columns: ListingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Canonical rows among the first ``k`` records in file order.

    Code-less and footer records count toward ``k``.  The cap is a top-k on
    (file_name, line_no), so Spark plans it as a bounded sort per task.
    """
    first = parsed_records(lines, columns=columns).orderBy("file_name", "line_no").limit(k)
    return conform(first)


def listing_file_check(lines: DataFrame, columns: ListingColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per-file validation before a run: header, required columns and usable records."""
    headers = file_headers(lines, columns)
    records = parsed_records(lines, require_header=False, columns=columns)
    counts = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.length(strip_white_space(F.col("listing_code"))) > 0).alias("usable"),
    )
    has_header = F.col("header_line_no").isNotNull()
    has_code = has_header & (F.col("code_pos") > 0)
    return headers.join(counts, "file_name", "left").select(
        "file_name",
        "header_line_no",
        has_code.alias("has_code"),
        (has_header & (F.col("industry_pos") > 0)).alias("has_industry"),
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.col("usable"), F.lit(0)).cast("long").alias("usable"),
        F.when(has_code, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
    )


def repeated_listing_tickers(listing: DataFrame) -> DataFrame:
    """Tickers carried by two or more canonical listing rows."""
    return (
        listing.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("industry").alias("industries"),
            F.count_distinct("file_name").alias("files"),
        )
        .where(F.col("rows") >= 2)
    )
