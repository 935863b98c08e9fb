"""Split CSV files into complete records, in parallel across Spark input splits.

Quoted fields can contain line breaks, so a task that starts mid-file does not know whether it is
inside quotes. Instead, each line's final quote state is computed for both possible initial states.
Composing these transitions, first within each split and then across a file's splits, resolves the
state of every line so multiline records can be reassembled. ``from_csv`` handles field parsing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    expr,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    when,
)

from marketloom.functions.columns import alias_columns
from marketloom.sources.scratch import materialize, materialize_and_observe

DIALECT = {"quote": '"', "escape": '"', "encoding": "UTF-8"}


class Dialect:
    """Field and record boundary rules derived from Spark CSV reader options."""

    def __init__(self, options: Mapping[str, object] | None = None):
        merged_options = {**DIALECT, **(options or {})}
        self.options = {
            name.lower(): str(value) for name, value in merged_options.items()
        }
        self.line_end = self.options.pop("linesep", "\n")
        self.separator = self.options.get("sep", self.options.get("delimiter", ","))
        self.separator = self.separator.replace("\\t", "\t")
        self.quote = self.options["quote"] or "\0"

        sep = _escape_regex(self.separator)
        quote = _escape_regex(self.quote)
        escape = _escape_regex(self.options["escape"] or self.quote)
        escape_sequence = "" if escape == quote else f"|{escape}[{quote}{escape}]?+"
        padding = (
            f"(?:(?!{sep})[ \\t])*+" if self.is_on("ignoreleadingwhitespace") else ""
        )
        # Use possessive quantifiers to match fields of any length without backtracking.
        quoted_prefix = f"{padding}{quote}(?:[^{quote}{escape}]++|{quote}{quote}{escape_sequence})*+"
        field = f"(?:{quoted_prefix}{quote}|(?!{padding}{quote}))(?:(?!{sep}).)*+{sep}"
        self._separated_field = f"(?s)\\G{field}"
        self._left_open = f"(?s)^(?:{field})*+{quoted_prefix}\\z"

    def is_on(self, option: str) -> bool:
        """Check whether a boolean option is enabled. The option name must be lowercase."""
        return self.options.get(option, "").lower() == "true"

    def n_fields(self, record: Column) -> Column:
        """Count the fields in a record."""
        return regexp_count(record, lit(self._separated_field)) + 1

    def is_left_open(self, text: Column) -> Column:
        """Check whether ``text``, parsed from the start of a record, has an unclosed quote."""
        return (
            text.contains(self.quote)
            & ~self.is_comment(text)
            & text.rlike(self._left_open)
        )

    def is_comment(self, text: Column) -> Column:
        """Check whether a record starts with the comment character, if one is configured."""
        comment_char = self.options.get("comment")
        return text.startswith(comment_char) if comment_char else lit(False)


def read_records(
    spark: SparkSession, path: str, dialect: Dialect, *, by_line: bool = False
) -> DataFrame:
    """Read records under ``path`` as ``csv_text``, with ``split, line`` as their order in ``file``.

    Records can end with any mix of LF and CRLF; both are preserved inside quotes. Empty lines and
    comments are skipped. With ``by_line``, each line is treated as a record and nothing is
    materialized to scratch, so ``line`` values are only consistent within a single query.
    """
    text = col("value")
    lines = spark.read.text(path, lineSep=dialect.line_end).select(
        *alias_columns(
            file=col("_metadata.file_path"),
            split=col("_metadata.file_block_start"),
            line=monotonically_increasing_id(),
            csv_text=text,
            from_outside=dialect.is_left_open(text),
        )
    )
    has_multiline = False
    if not by_line:
        lines, has_multiline = materialize_and_observe(lines, bool_or("from_outside"))
    records = (
        _merge_multiline_records(lines, dialect)
        if has_multiline
        else lines.drop("from_outside")
    )
    text = col("csv_text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records.withColumn("csv_text", stripped_text).filter(
        (text != "") & ~dialect.is_comment(text)
    )


def _merge_multiline_records(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Reassemble records whose quoted fields span multiple lines.

    ``from_outside`` and ``from_inside`` indicate whether a line ends inside quotes when it starts
    outside or inside quotes, respectively.
    """
    text = col("csv_text")
    # Prepend a quote and a letter to simulate starting the line inside a quoted field.
    from_inside = dialect.is_left_open(concat(lit(f"{dialect.quote}x"), text))
    lines = lines.withColumn("from_inside", from_inside)
    split_window = Window.partitionBy("file", "split").orderBy("line")

    # Only lines that can change the quote state are needed to compute a split's net transition.
    transitions_df = lines.filter(col("from_outside") | ~col("from_inside"))
    cumulative_df = transitions_df.select(
        "file",
        "split",
        "line",
        *alias_columns(**_cumulative_quote_state(split_window, 0)),
    )
    split_transitions_df = cumulative_df.groupBy("file", "split").agg(
        *(
            max_by(state_col, "line").alias(state_col)
            for state_col in ("from_outside", "from_inside")
        )
    )
    state_before_split = _cumulative_quote_state(
        Window.partitionBy("file").orderBy("split"), -1
    )
    initial_states_df = (
        lines.select("file", "split")
        .distinct()
        .join(split_transitions_df, ["file", "split"], "left")
        .select(
            "file", "split", state_before_split["from_outside"].alias("entered_inside")
        )
    )

    def resolve_state(
        starts_in_quotes: Column, end_states: Mapping[str, Column]
    ) -> Column:
        return when(starts_in_quotes, end_states["from_inside"]).otherwise(
            end_states["from_outside"]
        )

    boundaries_df = (
        lines.join(initial_states_df, ["file", "split"])
        .withColumn(
            "opens",
            ~resolve_state(
                col("entered_inside"), _cumulative_quote_state(split_window, -1)
            ),
        )
        .withColumn("closes", ~expr("if(opens, from_outside, from_inside)"))
    )
    parts_df = materialize(
        _concatenate_record_parts(boundaries_df, ["file", "split"], dialect.line_end)
    )
    # Incomplete records remain only at split boundaries, so there are at most two parts per split.
    is_complete = col("opens") & col("closes")
    cross_split_df = _concatenate_record_parts(
        parts_df.filter(~is_complete), ["file"], dialect.line_end
    )
    return (
        parts_df.filter(is_complete)
        .unionByName(materialize(cross_split_df))
        .drop("opens", "closes")
    )


def _cumulative_quote_state(window: WindowSpec, end_offset: int) -> dict[str, Column]:
    """Compute the quote state through ``end_offset`` from the current row, for each initial state.

    A row with the same result for both initial states resets the state; others keep or toggle it.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_count = count_if(from_outside & ~from_inside)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    reset_state = when(
        from_outside == from_inside,
        from_outside.cast("int") + toggle_count.over(running_window),
    )
    offset_window = window.rowsBetween(Window.unboundedPreceding, end_offset)
    last_reset = last(reset_state, ignorenulls=True).over(offset_window)
    return {
        state_col: (
            coalesce(last_reset, lit(initial_state)) + toggle_count.over(offset_window)
        )
        % 2
        == 1
        for initial_state, state_col in enumerate(("from_outside", "from_inside"))
    }


def _concatenate_record_parts(
    parts_df: DataFrame, partition_cols: list[str], line_sep: str
) -> DataFrame:
    """Concatenate each part that starts a record (``opens``) with its continuation parts."""
    window = Window.partitionBy(*partition_cols).orderBy("split", "line")
    record_parts = collect_list(struct("split", "line", "opens", "closes", "csv_text"))
    first_part = element_at("members", 1)
    last_part = element_at("members", -1)
    return (
        parts_df.withColumn("record", count_if("opens").over(window))
        .groupBy(*partition_cols, "record")
        .agg(sort_array(record_parts).alias("members"))
        .select(
            "file",
            *(first_part[name].alias(name) for name in ("split", "line", "opens")),
            last_part["closes"].alias("closes"),
            array_join("members.csv_text", line_sep).alias("csv_text"),
        )
    )


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):X}}}" for character in text)
