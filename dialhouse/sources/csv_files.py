"""Read and write CSV feed files.

Files are UTF-8 with LF or CRLF line endings. The first line is a header and is ignored: columns are
mapped by position. An unquoted empty field is null and a quoted one is an empty string. Embedded quotes
are escaped by doubling, quoted fields may contain line breaks, and whitespace is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from dialhouse.operators.frames import union_all
from dialhouse.operators.lookup import lookup_join
from dialhouse.operators.ordered import with_running_totals
from dialhouse.schema import Table
from dialhouse.sources.csv_records import parse_text
from dialhouse.sources.csv_values import has_valid_quoting_sql
from dialhouse.sources.files import Folder
from dialhouse.sources.scratch import materialize

# Alternative file names that upstream systems use for a feed.
_FILE_ALIASES = {"usage_events": ("usage",)}

_CSV_WRITE_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "header": True,
    "maxRecordsPerFile": 2_000_000,
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_SPLIT_KEY = ["file", "piece"]
_LINE_KEY = ["file", "line_no"]
_STRIP_TRAILING_CR_SQL = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"


class MissingFeedError(FileNotFoundError):
    """Raised when a feed's file is missing from the feed directory."""


class MalformedFeedError(ValueError):
    """Raised when a feed can't be read without data loss or corruption. The message gives the location."""


def locate_feed(spark: SparkSession, feed_dir: str, feed: Table) -> str:
    """Return the path of `<feed>.csv`, or one of its aliases, in a feed directory."""
    folder = Folder(spark, feed_dir)
    for name in (feed.name, *_FILE_ALIASES.get(feed.name, ())):
        if folder.has(f"{name}.csv"):
            return folder.child(f"{name}.csv")
    raise MissingFeedError(
        f"Feed {feed.name} is missing: no {feed.name}.csv in {feed_dir}"
    )


def read_feed(spark: SparkSession, path: str, feed: Table) -> DataFrame:
    """Stage a file, or all files under a directory, using the feed's schema.

    A malformed or blank record, or a value invalid for its type, raises `MalformedFeedError` with its
    file and line number. Strings that exceed their maximum length are kept.

    The files are scanned once, in splits, and each line is parsed without a shuffle and materialized to
    shared storage. Only lines that aren't valid records on their own are shuffled, to be validated and
    assembled into multiline records.
    """
    if hidden_files := Folder(spark, path).names("[_.]*.csv"):
        raise MalformedFeedError(
            f"Spark would skip {path}/{hidden_files[0]} because of its name"
        )
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS piece",
        "monotonically_increasing_id() AS line_id",
    )
    parsed_df = _parse_lines(lines_df, feed).withColumn(
        "line", expr("IF(reason IS NULL, NULL, line)")
    )
    parsed_df = materialize(parsed_df, f"staged-{feed.name}")
    splits_df = parsed_df.groupBy(_SPLIT_KEY).agg(
        expr("min(line_id) AS first_id"),
        expr("count(reason) AS irregular"),
        expr(
            "min(line_id) <=> min(IF(reason IS NULL, line_id, NULL)) AS starts_regular"
        ),
    )
    unparsed_line_count, has_record_like_header = splits_df.selectExpr(
        "sum(irregular) - count_if(piece = 0 AND NOT starts_regular)",
        "any(piece = 0 AND starts_regular)",
    ).first()
    valid_df, excluded_id_dfs, multiline_dfs = (
        parsed_df.filter("reason IS NULL"),
        [],
        [],
    )
    if has_record_like_header:
        excluded_id_dfs.append(
            splits_df.filter("piece = 0").selectExpr("first_id AS line_id")
        )
    if unparsed_line_count:
        numbered_df = _number_lines(parsed_df.drop(*feed.columns))
        fragments_df, incomplete_records_df = _check_multiline_records(
            numbered_df, feed
        )
        if not incomplete_records_df.isEmpty():
            record_like_df = _find_record_like_lines(numbered_df, incomplete_records_df)
            excluded_id_dfs.append(record_like_df.select("line_id"))
            fragments_df = union_all(
                [fragments_df, _reread_lines(record_like_df, lines_df)]
            )
        multiline_dfs.append(_assemble_multiline_records(fragments_df, feed))
    if excluded_id_dfs:
        excluded_df = materialize(union_all(excluded_id_dfs), "no-records")
        valid_df = lookup_join(
            valid_df, excluded_df, "line_id", "left_anti", keys_from=excluded_df
        )
    return union_all(df.select(feed.columns) for df in [valid_df, *multiline_dfs])


def write_feed(rows: DataFrame, path: str, feed: Table) -> None:
    """Write rows as CSV files to a directory, replacing any files this run previously exported there.

    The new files are fully staged before the old ones are deleted, so a failed export, or one that reads
    from the same directory, is safe. Any other content, including an earlier run's export, raises
    `FileExistsError`: this run must not delete those files, and appending would duplicate rows.
    """
    folder = Folder(rows.sparkSession, path)
    existing_files = folder.names("[^_.]*")
    if unowned_files := [name for name in existing_files if not folder.is_own(name)]:
        raise FileExistsError(
            f"{folder.child(unowned_files[0])} isn't from this run; export to an empty folder"
        )
    staging_dir = folder.new_name("_draft-")
    try:
        rows.select(feed.columns).write.options(**_CSV_WRITE_OPTIONS).csv(
            folder.child(staging_dir)
        )
        for name in existing_files:
            folder.remove_own(name)
        for name in folder.names(f"{staging_dir}/part-*"):
            folder.rename_own(f"{staging_dir}/{name}", name)
    finally:
        folder.remove_own(staging_dir)


def _parse_lines(lines_df: DataFrame, feed: Table) -> DataFrame:
    records_df = lines_df.withColumn("raw_text", expr(_STRIP_TRAILING_CR_SQL))
    return parse_text(records_df, feed, lines_df.columns, check_lengths=False)


def _number_lines(materialized_df: DataFrame) -> DataFrame:
    """Add each line's `line_no` within its file and drop the header lines."""
    splits_df = materialized_df.groupBy(_SPLIT_KEY).agg(
        expr("min(line_id) AS first_id"), expr("count(*) AS lines")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("file").orderBy("piece"))
    offsets_df = splits_df.select(
        *_SPLIT_KEY, (cumulative_lines - expr("lines + first_id - 1")).alias("shift")
    )
    joined_df = lookup_join(
        materialized_df,
        materialize(offsets_df, "pieces"),
        _SPLIT_KEY,
        keys_from=splits_df,
    )
    return joined_df.selectExpr(
        *materialized_df.columns, "line_id + shift AS line_no"
    ).filter("line_no > 1")


def _check_multiline_records(
    numbered_df: DataFrame, feed: Table
) -> tuple[DataFrame, DataFrame]:
    """Validate the lines that failed to parse as fragments of multiline records.

    Returns the fragments with their `record` number, and the records that also span other lines.

    A multiline record runs from one line with an unpaired quote to the next. Validation only needs to
    know whether each line starts and ends inside quotes, so a stray quote fails before any lines are
    concatenated.
    """
    quote_parity_sql = (
        """(octet_length(line) - octet_length(replace(line, '"', ''))) & 1"""
    )
    unparsed_df = numbered_df.filter("reason IS NOT NULL").withColumn(
        "unpaired", expr(quote_parity_sql)
    )
    fragments_df = with_running_totals(
        unparsed_df, ["file"], col("piece"), ["line_no"], {"quotes": "unpaired"}
    )
    fragments_df = materialize(
        fragments_df.withColumn("record", expr("(quotes + 1) div 2")), "irregular-lines"
    )
    starts_in_quotes = "(quotes - unpaired) & 1 = 1"
    ends_in_quotes = "quotes & 1 = 1"
    balanced_line_sql = f"""IF({starts_in_quotes}, '"', '') || IF({ends_in_quotes}, line || '"', {_STRIP_TRAILING_CR_SQL})"""
    delimiter_count_sql = (
        """sum(length(regexp_replace(closed, '"[^"]*+"|[^",]++', '')))"""
    )
    reason_sql = f"""CASE WHEN sum(unpaired) < 2 OR NOT every({has_valid_quoting_sql("closed")}) THEN 'bad_quoting'
                       WHEN {delimiter_count_sql} <> {len(feed.fields) - 1} THEN 'field_count' END"""
    records_df = (
        fragments_df.filter(f"{starts_in_quotes} OR {ends_in_quotes}")
        .withColumn("closed", expr(balanced_line_sql))
        .groupBy("file", "record")
        .agg(
            expr("min(line_no) AS line_no"),
            expr("max(line_no) AS last_line"),
            expr("count(*) AS lines"),
            expr(f"{reason_sql} AS reason"),
        )
    )
    _raise_on_invalid_records(
        union_all(
            [
                records_df,
                fragments_df.filter(f"NOT ({starts_in_quotes} OR {ends_in_quotes})"),
            ]
        ),
        feed,
    )
    return fragments_df, records_df.filter("lines <= last_line - line_no")


def _find_record_like_lines(
    numbered_df: DataFrame, incomplete_records_df: DataFrame
) -> DataFrame:
    """Return the lines inside quoted fields that parsed as complete records, so their raw text was dropped."""
    spanned_lines_df = incomplete_records_df.selectExpr(
        "file", "record", "explode(sequence(line_no, last_line)) AS line_no"
    )
    record_like_df = lookup_join(
        numbered_df.filter("reason IS NULL"),
        materialize(spanned_lines_df, "spans"),
        _LINE_KEY,
    )
    return materialize(record_like_df.drop("line"), "lookalikes")


def _reread_lines(target_lines_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add the raw text of the target lines by rereading their source files.

    Spark sizes file splits by the cores available at scan time, so a second scan assigns different line
    IDs if an executor was added or removed. The lines of the affected files are therefore renumbered.
    """
    file_lines_df = lookup_join(
        lines_df, target_lines_df.select("file").distinct(), "file", "left_semi"
    )
    line_text_df = _number_lines(materialize(file_lines_df, "lines")).select(
        *_LINE_KEY, "line"
    )
    return lookup_join(
        line_text_df, target_lines_df, _LINE_KEY, keys_from=target_lines_df
    )


def _assemble_multiline_records(fragments_df: DataFrame, feed: Table) -> DataFrame:
    record_text = expr(
        r"array_join(sort_array(collect_list((line_no, line))).line, '\n') AS line"
    )
    records_df = fragments_df.groupBy("file", "record").agg(
        expr("min(line_no) AS line_no"), record_text
    )
    parsed_df = materialize(_parse_lines(records_df, feed).drop("line"), "long-records")
    _raise_on_invalid_records(parsed_df, feed)
    return parsed_df


def _raise_on_invalid_records(records_df: DataFrame, feed: Table) -> None:
    errors_df = records_df.filter("reason IS NOT NULL").select(
        "file", "line_no", "reason", "column_name"
    )
    if error := errors_df.orderBy("file", "line_no").first():
        qualified_name = (
            f"{feed.name}.{error.column_name}" if error.column_name else feed.name
        )
        raise MalformedFeedError(
            f"{qualified_name}: {error.reason} in line {error.line_no} of {error.file}"
        )
