"""Read large CSV files in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot tell whether it is inside a quoted field, so Spark reads
multiline CSV with one task per file. However, embedded quotes are doubled, so only a line with an
odd number of quotes toggles the quote state. A line starts inside quotes if and only if an odd
number of toggles precedes it.

An initial scan counts the toggles in each split and validates the quoting. A prefix sum of the
counts gives each split's initial state. Single-line records stay in their partition; only the lines
of multiline records are shuffled for reassembly. The implementation uses only built-in expressions
over Spark's text reader, so it works on any file system and needs nothing but the input files.

Quote parity is unreliable when an unquoted field ends in a quote, as in ``pizza 12"``, because that
line could also close an open field. The initial scan detects this and falls back to tracking the
state line by line with a window over each split. This adds one shuffle of the lines, but the files
are still read in parallel.
"""

from __future__ import annotations

import csv
import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import attrgetter

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.csv_fields import unquoted
from tillwatch.functions.reshape import with_columns_evaluated_once
from tillwatch.sources import files
from tillwatch.sources.errors import InputError
from tillwatch.sources.workspace import create_small_dataframe

log = logging.getLogger(__name__)

# Bounds for the default split size, which divides the input evenly across cores.
MIN_SPLIT_BYTES = 1 << 19
MAX_SPLIT_BYTES = 1 << 27

_SEPARATOR_OPTIONS = ("sep", "delimiter")
_LISTING_OPTIONS = (
    "pathGlobFilter",
    "recursiveFileLookup",
    "modifiedAfter",
    "modifiedBefore",
)

# Quote state at the end of a line. _BROKEN means a field continues after its closing quote.
_OUTSIDE, _INSIDE, _BROKEN = range(3)

# monotonically_increasing_id() starts each partition at a multiple of this value.
_IDS_PER_TASK = 1 << 33
_MAX_HEADER_LENGTH = 1 << 16

_END_STATE_COLUMNS = ("from_outside", "from_inside")


class SplitScan:
    """Splittable reader for CSV files with headers. Quoting is validated on construction.

    Unterminated quoted fields and mismatched headers raise an error naming the table and file.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table: str,
        options: Mapping[str, str],
        split_bytes: int | None = None,
    ) -> None:
        self.spark = spark
        self.table = table
        self.separator = _get_separator(options)
        if split_bytes is None:
            bytes_per_core = (
                files.total_bytes(spark, location)
                // spark.sparkContext.defaultParallelism
                + 1
            )
            split_bytes = min(max(bytes_per_core, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
        listing_options = {
            name: options[name] for name in _LISTING_OPTIONS if name in options
        }
        reader = session_with_split_size(spark, split_bytes).read.options(
            **listing_options
        )
        self._text = reader.text(location, lineSep="\n")

        self._between = rf"\x{{{ord(self.separator):x}}}"
        self._open_field = r'"[^"]*+(?:""[^"]*+)*+'
        self._field = rf'(?:{self._open_field}"|(?!")[^{self._between}]*+)'

        splits_by_file = self._survey(is_traced=False)
        self.is_traced = not self._place(splits_by_file)
        if self.is_traced:
            log.info(
                "%s has plain fields that end in quotes, so its lines are shuffled",
                table,
            )
            self._place(self._survey(is_traced=True))

        self.names: list[str] = []
        header_checks = [
            self._add_header(file, splits[0].header)
            for file, splits in splits_by_file.items()
        ]
        self.is_regular = bool(header_checks) and all(header_checks)

    @staticmethod
    def understands(options: Mapping[str, str]) -> bool:
        """Return whether the options set only file listing and a single-character separator."""
        all_supported = options.keys() <= {*_SEPARATOR_OPTIONS, *_LISTING_OPTIONS}
        return all_supported and len(_get_separator(options)) == 1

    def rows(self) -> DataFrame:
        """Parse the records into string columns, with nulls for empty and missing fields.

        Requires ``is_regular``. A record with too many fields fails the job that reads it,
        regardless of which columns are selected.
        """
        record = F.col("record")
        separator = F.lit(self.separator)
        field_pattern = F.lit(f"({self._field}){self._between}")
        raw_fields = F.regexp_extract_all(F.concat(record, separator), field_pattern, 1)
        fields = F.when(
            record.contains('"'), F.transform(raw_fields, unquoted)
        ).otherwise(F.split(record, _to_split_pattern(self.separator)))
        error_expr = raise_malformed_record(
            self.table, len(self.names), F.col("file"), record
        )
        field_count_check = F.when(F.size("fields") <= len(self.names), True).otherwise(
            error_expr
        )
        valid_df = with_columns_evaluated_once(
            self._records(), {"fields": fields}
        ).filter(field_count_check)
        values = {name: F.get("fields", index) for index, name in enumerate(self.names)}
        columns = (
            F.when(value != "", value).alias(name) for name, value in values.items()
        )
        return valid_df.select(*columns, "folders.*")

    def _records(self) -> DataFrame:
        """Return each ``record`` without its line ending, skipping headers and blank lines."""
        records_df = self._joined_lines() if self._turns else self._single_lines()
        line = F.col("line")
        record = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        return records_df.withColumn("record", record).filter(F.trim("record") != "")

    def _single_lines(self) -> DataFrame:
        """Return non-header lines. With no state toggles, quotes do not need to be recounted."""
        lines_df = (
            self._lines().filter("NOT is_header").select("file", "folders", "line")
        )
        # Union onto an empty DataFrame to bind the result to the caller's session, not the reader's.
        empty_df = create_small_dataframe(self.spark, [], "file string")
        return empty_df.unionByName(lines_df, allowMissingColumns=True)

    def _joined_lines(self) -> DataFrame:
        """Return non-header lines, reassembling each multiline record into a single ``line``."""
        ddl = "task int, start long, turns_before long, file string"
        split_starts_df = F.broadcast(
            create_small_dataframe(self.spark, self._starts, ddl)
        )
        files_changed_error = F.raise_error(
            F.lit(f"the files of {self.table} changed while they were read")
        )
        prior_toggles = F.coalesce("turns_before", files_changed_error)
        lines_df = split_starts_df.join(
            _with_turn_count(self._lines()).drop("file"), ["task", "start"], "right"
        )
        if self.is_traced:
            state = _line_start_state(prior_toggles)
            is_toggle = _line_end_state(state) != state
            lines_df = _with_quote_state_history(self._with_ends(lines_df)).withColumns(
                {
                    "turns": is_toggle.cast("int"),
                    "turn": _over_preceding_lines(F.count_if(is_toggle)),
                }
            )
        lines_df = lines_df.withColumn("turn", prior_toggles + F.col("turn")).filter(
            "NOT is_header"
        )

        is_single_line = (F.col("turn") % 2 == _OUTSIDE) & (F.col("turns") == 0)
        single_line_df = lines_df.filter(is_single_line).select(
            "file", "folders", "line"
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct("start", "id", "line")))[
            "line"
        ]
        lines_by_record = lines_df.filter(~is_single_line).groupBy(
            "file", "folders", F.shiftright("turn", 1)
        )
        multiline_df = lines_by_record.agg(
            F.array_join(sorted_lines, "\n").alias("line")
        )
        return single_line_df.union(multiline_df.select(single_line_df.columns))

    def _lines(self) -> DataFrame:
        """Return each ``line`` with its source position and a state toggle flag, ``turns``."""
        line = F.col("value")
        metadata = F.col("_metadata")
        quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
        # A quote in the middle of an unquoted field (e.g. an inch mark) cannot open or close a field.
        has_literal_quote = (self._end(line, _OUTSIDE) == _OUTSIDE) & (
            self._end(line, _INSIDE) == _BROKEN
        )
        lines_df = self._text.select(
            line.alias("line"),
            (line.contains('"') & (quote_count % 2 == 1) & ~has_literal_quote)
            .cast("int")
            .alias("turns"),
            metadata["file_path"].alias("file"),
            metadata["file_block_start"].alias("start"),
            F.struct(*self._text.columns[1:]).alias("folders"),
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("id"),
        )
        is_first = F.col("id") % _IDS_PER_TASK == 0
        is_header = is_first & (F.col("start") == 0)
        return lines_df.withColumns({"is_first": is_first, "is_header": is_header})

    def _end(self, line: Column, start_state: int) -> Column:
        """Return the quote state at the end of a line that begins in ``start_state``."""
        text = F.concat(F.lit('"'), line) if start_state == _INSIDE else line
        prefix_pattern = rf"\A(?:{self._field}{self._between})*+"
        return (
            F.when(text.rlike(rf"{prefix_pattern}{self._field}\r?\z"), _OUTSIDE)
            .when(text.rlike(rf"{prefix_pattern}{self._open_field}\z"), _INSIDE)
            .otherwise(_BROKEN)
        )

    def _with_ends(self, lines_df: DataFrame) -> DataFrame:
        """Add :data:`_END_STATE_COLUMNS`: each line's end state for both possible start states."""
        line = F.col("line")
        end_states = {
            name: F.when(line.contains('"'), self._end(line, state)).otherwise(state)
            for state, name in enumerate(_END_STATE_COLUMNS)
        }
        return with_columns_evaluated_once(lines_df, end_states)

    def _survey(self, is_traced: bool) -> dict[str, list[Row]]:
        """Collect each split's toggle count and first mismatch for both initial states, by file.

        A mismatch is a line that is malformed or whose end state disagrees with the toggle count.
        The ``fault`` field holds that line's actual end state.
        """
        line = F.col("line")
        lines_df = _with_turn_count(self._lines()).filter(
            line.contains('"') | F.col("is_first")
        )
        lines_df = self._with_ends(lines_df)

        def summarize_split(initial_state: int) -> Column:
            state = (F.col("turn") + initial_state) % 2
            toggles = F.col("turns")
            if is_traced:
                state = _line_start_state(F.lit(initial_state))
                toggles = (_line_end_state(state) != state).cast("int")
            end_state = _line_end_state(state)
            mismatch_state = F.min_by(
                end_state, F.when(end_state != (state + toggles) % 2, F.col("id"))
            )
            return F.struct(
                F.sum(toggles).alias("turns"), mismatch_state.alias("fault")
            )

        header = F.when(F.col("is_header"), F.substring(line, 1, _MAX_HEADER_LENGTH))
        lines_by_split = (
            _with_quote_state_history(lines_df) if is_traced else lines_df
        ).groupBy("file", "start", "task")
        summary_df = lines_by_split.agg(
            F.get(F.collect_list(header), 0).alias("header"),
            F.array(summarize_split(_OUTSIDE), summarize_split(_INSIDE)).alias(
                "outcomes"
            ),
        )
        splits_by_file = groupby(sorted(summary_df.collect()), attrgetter("file"))
        return {file: list(splits) for file, splits in splits_by_file}

    def _place(self, splits_by_file: Mapping[str, Sequence[Row]]) -> bool:
        """Store the toggle count before each split and return whether record boundaries resolve."""
        self._starts: list[tuple] = []
        self._turns = 0
        for file, splits in splits_by_file.items():
            for split in splits:
                self._starts.append((split.task, split.start, self._turns, file))
                toggles, mismatch_state = split.outcomes[self._turns % 2]
                self._turns += toggles
                if mismatch_state is not None:
                    break
            if mismatch_state in (_OUTSIDE, _INSIDE):
                return False
            if mismatch_state == _BROKEN or self._turns % 2 == _INSIDE:
                raise InputError(
                    f"{self.table} has a quoted field that is never closed in {file}"
                )
        return True

    def _add_header(self, file: str, header: str) -> bool:
        """Set or validate the column names. Return False if the line is not a complete header."""
        header = header.removesuffix("\r")
        if not header.strip() or "\r" in header or len(header) >= _MAX_HEADER_LENGTH:
            return False
        if header.count('"') % 2:
            return False
        names = _column_names(next(csv.reader([header], delimiter=self.separator)))
        self.names = self.names or names
        if [name.lower() for name in names] != [name.lower() for name in self.names]:
            raise InputError(
                f"{self.table} has another header in {file} than in its other files"
            )
        return True


def _with_turn_count(lines_df: DataFrame) -> DataFrame:
    """Add ``turn``, the number of quote state toggles before each line within its split."""
    # Compute a running count without the shuffle a window needs: temporarily duplicate toggling
    # lines and assign new row IDs. The new ID minus the original is the number of prior toggles.
    duplicate_flags = F.when(F.col("turns") == 1, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return (
        lines_df.withColumn("is_double", F.explode(duplicate_flags))
        .withColumn("turn", F.monotonically_increasing_id() - F.col("id"))
        .filter("NOT is_double")
    )


def _with_quote_state_history(lines_df: DataFrame) -> DataFrame:
    """Add the per-split aggregates over preceding lines that :func:`_line_start_state` needs.

    A line preserves, flips or resets the quote state. A reset gives the same end state for every
    valid start state, so only the last reset and the number of flips since then matter.
    """
    from_outside, from_inside = map(F.col, _END_STATE_COLUMNS)
    preserves_state = (from_outside == _OUTSIDE) & (from_inside == _INSIDE)
    flips_state = (from_outside == _INSIDE) & (from_inside == _OUTSIDE)
    reset_offset = F.when(
        ~preserves_state & ~flips_state, F.least(*_END_STATE_COLUMNS) + F.col("swaps")
    )
    flip_counts_df = lines_df.withColumn(
        "swaps", _over_preceding_lines(F.count_if(flips_state))
    )
    return flip_counts_df.withColumn(
        "settled", _over_preceding_lines(F.last(reset_offset, ignorenulls=True))
    )


def _line_start_state(initial_state: Column) -> Column:
    """Return the quote state at the start of a line, given its split's initial state."""
    return (F.coalesce("settled", initial_state) + F.col("swaps")) % 2


def _line_end_state(start_state: Column) -> Column:
    return F.when(
        start_state == _OUTSIDE, F.col(_END_STATE_COLUMNS[_OUTSIDE])
    ).otherwise(F.col(_END_STATE_COLUMNS[_INSIDE]))


def _over_preceding_lines(aggregate: Column) -> Column:
    split_window = Window.partitionBy("task", "start").orderBy("id")
    return aggregate.over(split_window.rowsBetween(Window.unboundedPreceding, -1))


def raise_malformed_record(
    table: str, num_columns: int, file: Column, record: Column
) -> Column:
    """Build an expression that raises an error for a record with the wrong number of fields."""
    message_prefix = F.lit(
        f"{table} has a record whose fields do not match its {num_columns} columns in "
    )
    return F.raise_error(
        F.concat(message_prefix, file, F.lit(": "), F.substring(record, 1, 200))
    )


def _get_separator(options: Mapping[str, str]) -> str:
    return next((options[name] for name in _SEPARATOR_OPTIONS if name in options), ",")


def _to_split_pattern(separator: str) -> str:
    """Escape the separator for Java's ``String.split`` fast path, which skips regex compilation."""
    return separator if separator.isalnum() else f"\\{separator}"


def _column_names(fields: Sequence[str]) -> list[str]:
    """Name columns as Spark's CSV reader does, appending the index to empty and duplicate names."""
    name_counts = Counter(field.lower() for field in fields)
    return [
        (
            field
            if field and name_counts[field.lower()] == 1
            else f"{field or '_c'}{index}"
        )
        for index, field in enumerate(fields)
    ]


def session_with_split_size(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Return a copy of the session that splits files every ``split_bytes``, one split per task.

    Splits follow the config of the session that opened the files, wherever the DataFrame is used.
    By default the boundaries vary with the executor count, but here they must match across scans.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A builder can leave static configs on a running session; these are startup-only.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session
