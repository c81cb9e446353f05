"""Landed CSV files held whole in a table column (``landed_files.body``).

Parsing stays inside Spark's JVM expressions: a file is split into records
and fields by two regular expressions, entirely within the task that holds
the row, so no file is ever gathered on the driver and no Python runs per
row.  The expressions follow RFC 4180 as the landed files use it:

* fields are separated by commas; a field that starts with a double quote is
  quoted, may contain commas and line breaks, and writes a quote as ``""``;
* records end with LF or CRLF outside quotes, a lone CR is data; a leading
  byte-order mark is not part of the first name; a blank line is a record of one
  empty field, but a final line break adds none;
* an empty field (quoted or not) is NULL.

All patterns use possessive quantifiers, so matching is linear in the body
length with no backtracking stack.  A body whose records do not tile it
exactly (an unclosed quote, text after a closing quote) is rejected as
malformed, as is a body that is empty or only white space, or one whose
records do not all have the header's width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from longstat.functions.joins import broadcast_checked

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
# One record and its line terminator (or the end of the body).
RECORD_PATTERN = rf'{_FIELD}(?:,{_FIELD})*+(?:\r\n|\n|\z)'
# One field, matched after a leading comma so every match consumes input.
FIELD_PATTERN = rf',({_QUOTED}|[^,]*+)'

# Column names of an API (codes-only) file as they appear in its header.
API_HEADER = ["DATAFLOW", "LAST UPDATE", "freq", "wst_oper", "waste", "unit", "geo", "TIME_PERIOD",
              "OBS_VALUE", "OBS_FLAG", "CONF_STATUS"]
# Bronze column for each header name of an API file.
API_COLUMN_FOR = {"LAST UPDATE": "LAST_UPDATE"}

# The fixed positional schema of a labelled export (21 columns; 19 without waste).
LABELLED_COLUMNS = [
    "STRUCTURE", "STRUCTURE_ID", "STRUCTURE_NAME", "freq", "time_frequency", "wst_oper",
    "waste_management_operations", "waste", "waste_label", "unit", "unit_of_measure", "geo",
    "geo_label", "TIME_PERIOD", "time_label", "OBS_VALUE", "observation_value_label", "OBS_FLAG",
    "obs_flag_label", "CONF_STATUS", "conf_status_label",
]
LABELLED_NARROW = [c for c in LABELLED_COLUMNS if c not in ("waste", "waste_label")]


def _unquote(f: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes."""
    inner = f.substr(F.lit(2), F.length(f) - 2)
    return F.when(f.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(f)


def split_fields(record: Column) -> Column:
    """The record's fields as text, quotes removed (empty fields stay '').

    A record without any quote is split on commas directly; only quoted
    records take the regular-expression path.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.when(record.contains('"'), F.transform(raw, _unquote)).otherwise(
        F.split(record, ",", -1))


def record_width(record: Column) -> Column:
    """How many fields ``split_fields`` finds; a record without quotes is not split for it."""
    commas = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(","), F.lit("")))
    return F.when(record.contains('"'), F.size(split_fields(record))).otherwise(commas + 1)


def _without_line_break(piece: Column) -> Column:
    line_break = F.when(piece.endswith("\r\n"), 2).when(piece.endswith("\n"), 1).otherwise(0)
    return piece.substr(F.lit(1), F.length(piece) - line_break)


def _nullify(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def split_bodies(landed: DataFrame) -> DataFrame:
    """One row per record of every landed file: ``file_id, pos, record, size, width``, and on its first ``file``.

    ``pos`` 0 is the header, ``record`` the raw text (``split_fields`` splits it),
    ``size`` its length with the line break and ``width`` its number of fields.
    ``file`` holds what is known of the file as a whole.  Records leave the parse as
    rows, so no task holds the records of more than one file.
    """
    meta = ["path", "dataflow", "landed_at", "file_format"]
    text = F.regexp_replace(F.coalesce("body", F.lit("")), "^\ufeff", "")
    texts = landed.select("file_id", *meta, text.alias("__text"))
    of_file = F.struct(*meta, F.length("__text").alias("length"), F.col("__text").rlike(r"^\s*\z").alias("blank"))
    # the outer form, since for the plain one the optimiser parses each body once more to see whether it has records
    pieces = (texts.select("file_id", of_file.alias("__file"), "__text")
              .select("file_id", "__file", F.posexplode_outer(F.regexp_extract_all("__text", F.lit(RECORD_PATTERN), F.lit(0)))
                      .alias("pos", "__piece"))
              .filter((F.col("pos") == 0) | (F.col("__piece") != "")))  # the end of the text matches once more
    records = pieces.select("file_id", "__file", "pos", F.length("__piece").alias("size"),
                            _without_line_break(F.col("__piece")).alias("record"))
    return records.select("file_id", "pos", "record", "size", record_width(F.col("record")).alias("width"),
                          F.when(F.col("pos") == 0, F.col("__file")).alias("file"))


WIDTH_REASON = "record width differs from header"


def parsed_files(records: DataFrame) -> DataFrame:
    """The files of ``split_bodies``: ``file_id, path, dataflow, landed_at, file_format, status, header, n_rows``.

    ``status`` is NULL for a readable file, else the reason it is rejected; ``n_rows``
    counts the records after the header.
    """
    totals = records.groupBy("file_id").agg(
        F.sum("size").alias("covered"), F.count(F.lit(1)).alias("n"),
        F.min("width").alias("narrowest"), F.max("width").alias("widest"))
    status = (F.when(F.col("file.blank"), F.lit("empty body"))
               .when(F.col("covered") != F.col("file.length"), F.lit("malformed quoting"))
               .when(F.col("narrowest") != F.col("widest"), F.lit(WIDTH_REASON)))
    headers = records.filter(F.col("pos") == 0).select("file_id", "file", split_fields(F.col("record")).alias("header"))
    return headers.join(totals, "file_id").select(
        "file_id", "file.path", "file.dataflow", "file.landed_at", "file.file_format", status.alias("status"),
        "header", (F.col("n") - 1).alias("n_rows"))


def width_failures(records: DataFrame) -> DataFrame:
    """Ids of files with a record whose width differs from the file's header."""
    return records.filter(F.size(split_fields(F.col("record"))) != F.col("width")).select("file_id").distinct()


def final_status(files: DataFrame, failures: DataFrame) -> DataFrame:
    """Files with the record-width rule added to their status (a bad record rejects the file)."""
    bad = failures.select("file_id", F.lit(True).alias("__bad"))
    return (files.join(bad, "file_id", "left")
            .withColumn("status", F.coalesce(F.col("status"),
                                             F.when(F.col("__bad"), F.lit(WIDTH_REASON))))
            .drop("__bad"))


def api_rows(files: DataFrame, records: DataFrame, *kept: str) -> DataFrame:
    """Bronze API rows of readable files, fields mapped to columns by header name.

    Column positions are looked up once per file (a small table, broadcast
    to the records), then each record picks its fields by position.  Columns of
    ``files`` named in ``kept`` are added to its rows.
    """
    positions = files.filter(F.col("status").isNull()).select("file_id", "path", "landed_at", *kept, *[
        F.array_position(F.col("header"), name).cast("int").alias(f"__p{i}")
        for i, name in enumerate(API_HEADER)])
    rows = records.join(broadcast_checked(positions), "file_id")
    cols = [_nullify(F.when(F.col(f"__p{i}") > 0,
                            F.element_at("fields", F.greatest(F.col(f"__p{i}"), F.lit(1)))))
            .alias(API_COLUMN_FOR.get(name, name)) for i, name in enumerate(API_HEADER)]
    return rows.select(*cols, F.col("path").alias("_source_uri"), F.col("landed_at").alias("_loaded_at"), *kept)


def labelled_status(parsed: DataFrame) -> DataFrame:
    """Readable labelled files must have a 19- or 21-field header."""
    width = F.size("header")
    return parsed.withColumn("status", F.coalesce(
        F.col("status"), F.when(~width.isin(19, 21), F.lit("header width is not 19 or 21"))))


def labelled_rows(files: DataFrame, records: DataFrame) -> DataFrame:
    """Bronze export rows by position: 21 fields, or 19 without waste and its label."""
    ok = (labelled_status(files).filter(F.col("status").isNull())
          .select("file_id", "path", "landed_at", (F.size("header") == 21).alias("__wide")))
    rows = records.join(broadcast_checked(ok), "file_id")
    cols = []
    for name in LABELLED_COLUMNS:
        at_wide = F.element_at("fields", LABELLED_COLUMNS.index(name) + 1)
        if name in LABELLED_NARROW:
            value = F.when(F.col("__wide"), at_wide).otherwise(
                F.element_at("fields", LABELLED_NARROW.index(name) + 1))
        else:
            value = F.when(F.col("__wide"), at_wide)
        cols.append(_nullify(value).alias(name))
    return rows.select(*cols, F.col("path").alias("_source_uri"), F.col("landed_at").alias("_loaded_at"))


def rejected(parsed: DataFrame) -> DataFrame:
    """Quarantine list: files that cannot be read, with path and reason."""
    return (parsed.filter(F.col("status").isNotNull())
            .select("file_id", "path", "dataflow", "landed_at", F.col("status").alias("reason")))


def expected_header(header: Column) -> Column:
    """The expected API column list: with ``waste`` when the header names it."""
    with_waste = F.array(*[F.lit(c) for c in API_HEADER])
    without = F.array(*[F.lit(c) for c in API_HEADER if c != "waste"])
    return F.when(F.array_contains(header, "waste"), with_waste).otherwise(without)


def header_drift(parsed: DataFrame) -> DataFrame:
    """Per API file: header against the expected list, data rows and emptiness."""
    empty = F.coalesce(F.col("status") == F.lit("empty body"), F.lit(False))
    header = F.when(empty, F.array().cast("array<string>")).otherwise(F.col("header"))
    expected = expected_header(header)
    return parsed.select(
        "file_id", "path", "dataflow",
        header.alias("header"),
        (~empty & (header == expected)).alias("header_matches"),
        F.filter(expected, lambda c: ~F.array_contains(header, c)).alias("missing_columns"),
        F.filter(header, lambda c: ~F.array_contains(expected, c)).alias("extra_columns"),
        F.when(empty, F.lit(0)).otherwise(F.col("n_rows")).cast("bigint").alias("n_data_rows"),
        empty.alias("is_empty"))


def duplicate_landings(landed: DataFrame) -> DataFrame:
    """Byte-identical non-empty bodies landed under two or more ids.

    Files are first grouped by (SHA-256, byte length), which moves only
    fixed-size digests; only the candidate files are then regrouped on their
    exact body, so bodies shuffle only when they really repeat.
    """
    files = landed.filter(F.length("body") > 0).select(
        "file_id", "path", "landed_at", "body",
        F.sha2(F.col("body"), 256).alias("__h"), F.octet_length("body").alias("__len"))
    repeated = (files.groupBy("__h", "__len").agg(F.count(F.lit(1)).alias("__n"))
                .filter(F.col("__n") >= 2).select("__h", "__len"))
    candidates = files.join(broadcast_checked(repeated), ["__h", "__len"], "left_semi")
    return (candidates.groupBy("body").agg(
        F.first("__len").cast("bigint").alias("size_bytes"),
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.array_sort(F.collect_list("file_id")).alias("file_ids"),
        F.array_sort(F.collect_list("path")).alias("paths"),
        F.min("landed_at").alias("first_landed_at"))
        .filter(F.col("n_files") >= 2).drop("body"))
