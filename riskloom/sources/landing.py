"""Landed CSV exports, stored as one row per physical line.

A file's text is its lines in ``line_no`` order. Files whose names end in
``.csv`` (case-sensitive) are exports: line 1 is the header, fields are
comma-separated, and a double-quoted field may hold commas, doubled quotes and
line breaks, so one record can span several lines.

A quote opens a field only at the field's start; elsewhere it is text. Records
are assembled with a distributed scan: each line says whether it ends inside a
quoted field, once for either way it may begin. These answers are chained within
fixed-size chunks of a file and then across chunks, so a large file is spread
over many tasks. Fields are split by a JVM-side regular expression; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskloom.operators.joins import materialize
from riskloom.operators.ranking import global_row_number

CSV_SUFFIX = ".csv"
# Lines per chunk of the scan; bounds the rows one window task sorts.
CHUNK_LINES = 65536
NULL_TOKENS = ("NA",)
# One field after its comma: a quoted run (quotes doubled inside) or any text up to the next comma.
# Possessive groups keep long fields from exhausting the stack.
# Text behind the closing quote belongs to the field.
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+")?+[^,]*+)'
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'
# One field that ends on its line. What is left of a line without these is an open quoted field.
CLOSED_FIELD_PATTERN = r',(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'

# Columns of a user export, in header order, with the types they are read as.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("Email", T.StringType()),
        T.StructField("PHONE_NO", T.StringType()),
        T.StructField("account_number", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("annual_income", T.DoubleType()),
        T.StructField("is_fraud_risk", T.BooleanType()),
        T.StructField("notes", T.StringType()),
    ]
)


class NoCsvFileError(FileNotFoundError):
    """Raised when ingestion finds no landed file ending in .csv."""


def lines_from_files(spark, folder: str, glob: str = "*") -> DataFrame:
    """Landed files of ``folder`` as (file_name, line_no, line), UTF-8 decoded.

    Each file is read whole by one task, as any CSV with quoted line breaks
    must be; line endings (LF or CRLF) are removed and a final line break adds
    no empty line. Names starting with "_" or "." are skipped, as Spark does.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    text = F.decode(F.col("content"), "UTF-8")
    text = F.regexp_replace(text, "\r?\n$", "")
    return files.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.posexplode(F.split(text, "\r?\n", -1)).alias("_pos", "line"),
    ).select("file_name", (F.col("_pos") + 1).cast("long").alias("line_no"), "line")


def csv_lines(lines: DataFrame, suffix: str = CSV_SUFFIX) -> DataFrame:
    """Lines of the files whose name ends in ``suffix`` exactly (case-sensitive, untrimmed)."""
    return lines.where(F.col("file_name").endswith(suffix))


def discover_files(lines: DataFrame, suffix: str = CSV_SUFFIX) -> DataFrame:
    """One row per export file: file_rank in code-point order of the name,
    is_first for rank 1, and line_count (blank lines included)."""
    per_file = csv_lines(lines, suffix).groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    ranked = global_row_number(per_file, [F.col("file_name")], name="_rank")
    return ranked.select(
        "file_name", F.col("_rank").cast("int").alias("file_rank"), (F.col("_rank") == 1).alias("is_first"), "line_count"
    )


def require_files(files: DataFrame) -> None:
    """Fail clearly when no export file qualifies."""
    if files.limit(1).count() == 0:
        raise NoCsvFileError("no landed file name ends in .csv; nothing to ingest")


def _ends_open(line: F.Column, begins_open: bool) -> F.Column:
    """1 if a quoted field is open at the end of the line, else 0."""
    fields = F.concat(F.lit(',"' if begins_open else ","), line)
    left = F.regexp_replace(fields, CLOSED_FIELD_PATTERN, "")
    return F.when(line.contains('"'), (left != "").cast("int")).otherwise(int(begins_open))


def _state(settled: F.Column, flips: F.Column, start: F.Column) -> F.Column:
    """Whether a field is open after ``flips`` changes since ``start``, or since the last settled state."""
    return (F.coalesce(settled["state"], start) + flips) % 2


def assemble_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Group physical lines into records: (file_name, line_no, text, is_header).

    ``line_no`` is the record's first line and ``text`` its lines joined by a
    line break. Blank lines outside quoted fields are skipped.

    All lines are sorted once, within chunks, to find whether each begins inside
    a quoted field; the result is materialised. Only the lines of records that span
    several lines, which are rare, go through the second scan and the grouping.
    """
    scored = lines.select(
        "file_name",
        "line_no",
        "line",
        _ends_open(F.col("line"), False).alias("_ends_open"),
        _ends_open(F.col("line"), True).alias("_stays_open"),
        F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("_chunk"),
    )
    running = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # A line keeps the state, flips it, or settles it whatever it was before. A settled
    # state is noted less the flips so far, so that all later flips can be added to it.
    flips = (F.col("_ends_open") > F.col("_stays_open")).cast("int")
    scored = scored.withColumn("_flip", flips).withColumn("_flips", F.sum("_flip").over(running))
    settled = F.struct("line_no", ((F.col("_ends_open") + F.col("_flips")) % 2).alias("state"))
    scored = scored.withColumn("_settled", F.when(F.col("_ends_open") == F.col("_stays_open"), settled))
    scored = scored.withColumn("_settled_before", F.max("_settled").over(before))

    # State carried in from earlier chunks: one row per chunk of a file, far
    # fewer rows than lines; adaptive execution broadcasts it once measured small.
    chunks = scored.groupBy("file_name", "_chunk").agg(F.sum("_flip").alias("_flip"), F.max("_settled").alias("_last"))
    chunks = chunks.withColumn("_flips", F.coalesce(F.sum("_flip").over(earlier), F.lit(0)))
    chunk_settled = F.struct("_chunk", ((F.col("_last.state") + F.col("_flips")) % 2).alias("state"))
    chunks = chunks.withColumn("_settled", F.max(F.when(F.col("_last").isNotNull(), chunk_settled)).over(earlier))
    chunks = chunks.withColumn("_carried", _state(F.col("_settled"), F.col("_flips"), F.lit(0)))
    scored = scored.join(chunks.select("file_name", "_chunk", "_carried"), ["file_name", "_chunk"])
    opened = _state(F.col("_settled_before"), F.col("_flips") - F.col("_flip"), F.col("_carried")) == 1
    scored = (
        scored.select("file_name", "line_no", "line", "_ends_open", "_chunk", opened.alias("_open"))
        .withColumn("_starts", ~F.col("_open") & (F.col("line") != F.lit("")))
        .where(F.col("_starts") | F.col("_open"))
    )
    scored = materialize(scored)

    single = scored.where(F.col("_starts") & (F.col("_ends_open") == 0)).select("file_name", "line_no", F.col("line").alias("text"))

    # Lines of multi-line records: starts that leave a quote open, and the lines
    # inside the open quote. Each belongs to the nearest such start above it.
    multi_lines = scored.where(F.col("_open") | (F.col("_starts") & (F.col("_ends_open") == 1)))
    start_no = F.when(F.col("_starts"), F.col("line_no"))
    multi_lines = multi_lines.withColumn("_start_here", F.max(start_no).over(running))
    chunk_starts = multi_lines.groupBy("file_name", "_chunk").agg(F.max(start_no).alias("_last_start"))
    chunk_starts = chunk_starts.withColumn("_carry_start", F.max("_last_start").over(earlier))
    multi = (
        multi_lines.join(chunk_starts.select("file_name", "_chunk", "_carry_start"), ["file_name", "_chunk"])
        .withColumn("_record", F.coalesce(F.col("_start_here"), F.col("_carry_start")))
        .where(F.col("_record").isNotNull())
        .groupBy("file_name", "_record")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
        .select(
            "file_name",
            F.col("_record").alias("line_no"),
            F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"),
        )
    )
    records = single.unionByName(multi)
    return records.withColumn("is_header", F.col("line_no") == 1)


def split_fields(text: F.Column) -> F.Column:
    """Raw field tokens of a record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def _typed(value: F.Column, data_type: T.DataType) -> F.Column:
    if isinstance(data_type, T.BooleanType):
        lowered = F.lower(value)
        return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    if isinstance(data_type, T.StringType):
        return value
    return value.try_cast(data_type)


def with_headers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, body): column names per file as ``_header``, and all other records with their
    raw ``_fields`` and their file's ``_header``."""
    tokens = materialize(records.withColumn("_fields", split_fields(F.col("text"))))
    headers = tokens.where("is_header").select("file_name", F.transform("_fields", unquote_expr).alias("_header"))
    # One row per file; adaptive execution broadcasts it when measured small.
    return headers, tokens.where(~F.col("is_header")).join(headers, "file_name")


def split_by_field_count(body: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, rejects): records with as many fields as their header, and a report of the others."""
    field_count, expected = F.size("_fields"), F.size("_header")
    rejects = body.where(field_count != expected).select(
        "file_name", "line_no", field_count.alias("field_count"), expected.alias("expected_count"), F.col("text").alias("raw_text")
    )
    return body.where(field_count == expected), rejects


def parse_records(records: DataFrame, schema: T.StructType | None = EXPORT_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Parse assembled records against their file's header.

    Returns (rows, rejects). ``rows`` carry file_name, line_no and one column
    per schema field, found by name in the file's header and typed as
    declared. ``rejects`` are records whose field count differs from the
    header's: file_name, line_no, field_count, expected_count, raw_text.
    Without a schema, every header column of the first file is read as text.
    """
    headers, body = with_headers(records)
    if schema is None:
        first = headers.orderBy("file_name").select("_header").first()
        names = list(first["_header"]) if first else []
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    good, rejects = split_by_field_count(body)
    columns = []
    for field in schema.fields:
        position = F.array_position("_header", field.name)
        token = F.when(position > 0, F.element_at("_fields", position.cast("int")))
        columns.append(_typed(unquote_column(token), field.dataType).alias(field.name))
    rows = good.select("file_name", "line_no", *columns)
    return rows, rejects


def _is_quoted(token: F.Column) -> F.Column:
    return token.startswith('"') & token.rlike(QUOTED_PATTERN)


def unquote_expr(token: F.Column) -> F.Column:
    """Text of a raw token: outer quotes removed, doubled quotes undone, text behind the quotes kept."""
    inner = F.regexp_replace(F.regexp_extract(token, QUOTED_PATTERN, 1), '""', '"')
    return F.when(_is_quoted(token), F.concat(inner, F.regexp_extract(token, QUOTED_PATTERN, 2))).otherwise(token)


def unquote_column(token: F.Column, null_tokens=NULL_TOKENS) -> F.Column:
    """Field value of a raw token; an unquoted empty field or a null token (``NA``) is null."""
    value = unquote_expr(token)
    missing = (token == F.lit("")) | value.isin(*null_tokens)
    return F.when(missing, F.lit(None).cast("string")).otherwise(value)


def read_exports(lines: DataFrame, schema: T.StructType | None = EXPORT_SCHEMA, suffix: str = CSV_SUFFIX) -> tuple[DataFrame, DataFrame]:
    """Parse every export file among the landed lines: (rows, rejects)."""
    return parse_records(assemble_records(csv_lines(lines, suffix)), schema)


def value_of(named: str, name: str) -> F.Column:
    """Value of column ``name`` in an array of (column_name, value), null if it isn't there."""
    return F.get(F.filter(named, lambda c: c["column_name"] == name), F.lit(0))["value"]


def read_drifted_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse exports whose headers differ: (headers, rows, rejects).

    Columns are matched by lower-cased name, wherever they stand. ``rows`` has the
    columns of a user export under their lower-cased names, null where a file lacks
    one, and ``extras``: the file's other columns as (column_name, value), by name.
    ``headers`` has each file's column names in lower case.
    """
    headers, body = with_headers(assemble_records(csv_lines(lines)))
    lowered = F.transform("_header", F.lower)
    good, rejects = split_by_field_count(body)
    known = {field.name.lower(): field.dataType for field in EXPORT_SCHEMA.fields}
    named = F.zip_with(lowered, "_fields", lambda n, token: F.struct(n.alias("column_name"), unquote_column(token).alias("value")))
    good = good.select("file_name", "line_no", F.array_sort(named).alias("_named"))
    columns = []
    for name, data_type in known.items():
        columns.append(_typed(value_of("_named", name), data_type).alias(name))
    extras = F.filter("_named", lambda c: ~c["column_name"].isin(*known))
    rows = good.select("file_name", "line_no", *columns, extras.alias("extras"))
    return headers.select("file_name", lowered.alias("columns")), rows, rejects


def records_of_users(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, last_line, user_id) of all landed records whose user id is a number.

    Files end in ``.csv`` in any case. The id stands where the file's header, in any
    case, has ``user_id``. Records with the wrong field count take part.
    """
    exports = lines.where(F.lower("file_name").endswith(CSV_SUFFIX))
    _, body = with_headers(assemble_records(exports))
    place = F.array_position(F.transform("_header", F.lower), "user_id").cast("int")
    token = F.when(place > 0, F.get("_fields", place - 1))
    value = unquote_column(token)
    number = F.when(value.rlike(r"\A[0-9]+\z"), F.regexp_replace(value, "^0+(?=[0-9])", "").try_cast("bigint"))
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    rows = body.select("file_name", "line_no", (F.col("line_no") + breaks).alias("last_line"), number.alias("user_id"))
    return rows.where(F.col("user_id").isNotNull())
