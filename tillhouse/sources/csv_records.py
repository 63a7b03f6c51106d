"""Split CSV files into records in parallel, with support for multiline records.

A line with an unclosed quoted field starts a multiline record if the next line with an odd number
of quotes closes the field within ``MAX_RECORD_LINES`` lines. Any other line is a single record, so
an unmatched quote corrupts only its own record.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.values import floor_div, null_as_false
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import numbered, running_totals, with_previous
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

MAX_RECORD_LINES = 10_000

# Files up to this size are read whole to avoid a shuffle. Both read paths yield the same records.
WHOLE_FILE_BYTES = 8 * 1024**2

_INSIDE_QUOTES = r'(?:[^"\n]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|[^",\n]*+)'
_MULTILINE_START = rf'(?:{_FIELD},)*+"{_INSIDE_QUOTES}'
_MULTILINE_END = rf'{_INSIDE_QUOTES}"(?:,{_FIELD})*+\r?'
_EVEN_QUOTES = r'[^"\n]*+(?:"[^"\n]*+"[^"\n]*+)*+'


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``file``, ``record_text`` and ``position``, ascending from 0 per file."""
    read_fn = (
        _read_from_whole_files if _all_files_small(spark, path) else _read_from_lines
    )
    return read_fn(spark, path).withColumn(
        "record_text", F.rtrim("record_text", F.lit("\r"))
    )


def _all_files_small(spark: SparkSession, path: str) -> bool:
    if files.total_size(spark, path) <= WHOLE_FILE_BYTES:
        return True
    max_file_size = (
        spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    )
    return (max_file_size or 0) <= WHOLE_FILE_BYTES


def _read_from_whole_files(spark: SparkSession, path: str) -> DataFrame:
    multiline_pattern = rf"{_MULTILINE_START}\n(?:{_EVEN_QUOTES}\n){{0,{MAX_RECORD_LINES - 2}}}+{_MULTILINE_END}"
    record_pattern = rf"(?:\A\uFEFF)?({multiline_pattern}|[^\n]*+)(?:\n|\z)"
    records = F.regexp_extract_all("value", F.lit(record_pattern))
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.posexplode_outer(records).alias("position", "record_text"),
    )


def _read_from_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = _read_numbered_lines(spark, path)
    span_lines_df = materialize(
        _find_multiline_spans(lines_df).select(
            "file", "first", F.explode(F.sequence("first", "last")).alias("line")
        )
    )
    single_line_df = skew_join(
        lines_df, span_lines_df, ["file", "line"], "left_anti"
    ).select("file", "line", "value")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "value")))["value"]
    multiline_groups = skew_join(lines_df, span_lines_df, ["file", "line"]).groupBy(
        "file", "first"
    )
    records_df = single_line_df.union(
        multiline_groups.agg(F.array_join(sorted_lines, "\n"))
    )
    return records_df.toDF("file", "position", "record_text")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``value`` with its ``file`` and ``line``, materializing to keep splits stable."""
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            "value",
        )
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        F.max("id").alias("last"), F.count("*").alias("n")
    )
    cumulative_lines = F.sum("n").over(Window.partitionBy("file").orderBy("split"))
    offsets_df = splits_df.select(
        "file", "split", (cumulative_lines - 1 - F.col("last")).alias("shift")
    )
    joined_df = skew_join(lines_df, materialize(offsets_df), ["file", "split"], "left")
    return joined_df.select(
        "file", (F.col("id") + F.col("shift")).alias("line"), "value"
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the ``file`` and the ``first`` and ``last`` line numbers of each multiline record."""
    odd_quotes_df = lines_df.filter(~_line_matches(_EVEN_QUOTES)).select(
        "file",
        "line",
        _line_matches(_MULTILINE_START).alias("opens"),
        _line_matches(_MULTILINE_END).alias("closes"),
    )
    line = F.col("line")
    start_line = F.col("previous.line")
    pairs_df = with_previous(
        materialize(odd_quotes_df),
        ["file"],
        ["line", "opens"],
        floor_div(line, 1 << 20),
    )
    is_candidate = null_as_false(
        F.col("previous.opens")
        & F.col("closes")
        & (line - start_line < MAX_RECORD_LINES)
    )
    # A line can match both start and end patterns. In a chain, every second line ends a record.
    chains_df = running_totals(
        pairs_df, ["file"], ["line"], {"chain": (~is_candidate).cast("int")}
    )
    end_lines_df = numbered(chains_df, ["line"], "link", ["file", "chain"]).filter(
        F.col("link") % 2 == 0
    )
    return end_lines_df.select("file", start_line.alias("first"), line.alias("last"))


def _line_matches(pattern: str) -> Column:
    return F.col("value").rlike(rf"\A{pattern}\z")
