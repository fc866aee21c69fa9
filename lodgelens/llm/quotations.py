"""Reconstruct conversation threads from quoted replies and strip the quoted text.

A line's quote level is its number of leading ``>`` characters, and consecutive lines with the same
level form a passage. Each line and sentence of a passage is hashed ignoring case, whitespace and
punctuation, so partial and re-wrapped quotes still match. Joining the quoted hashes to the unquoted
ones finds the message in which each first appeared.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. Messages are numbered by turn, with
nulls last and a hash as the tie-breaker. Identical rows are deduplicated, null text is treated as
empty, and all messages with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.bloom import BlockedBloomFilter
from lodgelens.llm.expressions import let, trim_whitespace
from lodgelens.llm.storage import store, stored_result
from lodgelens.llm.trees import preorder
from lodgelens.operators.joins import salted_join, repartition_if_small
from lodgelens.operators.ranking import running_total

MESSAGES_PER_PART = 1000

_QUOTE_PREFIX = r"^[ \t>]*"
_QUOTE = r"(?dm)^[ \t]*>.*\n?|^.*wrote:\s*\n(?=[ \t]*>)"
"""Matches a quoted line, or the attribution line ("... wrote:") that precedes a quote."""

_MESSAGE_KEY = ["conv", "digest"]
_THREAD_COLUMNS = [
    "position",
    "number",
    "turn",
    "role",
    "text",
    "reply_to",
    "depth",
    "n_quotes",
]


def quote_links(messages: DataFrame) -> DataFrame:
    """Link each quoted passage to its source message.

    Returns one row per quoted passage with its ``conv_id``, message ``number``, ``passage`` and
    ``level``. ``source`` is the number of the earlier message in which the largest part of the
    passage first appeared, or null if nothing matches. Ties go to the later message. ``n_matched``
    is the weight of that match in characters.
    """
    keyed = _add_message_keys(messages)
    links = _match_quote_sources(keyed, _number_messages(keyed))
    return links.select(
        "conv.conv_id", "number", "passage", "level", "source", "n_matched"
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Return one row per message, with quotes stripped from ``text`` and its thread ``position``.

    A message's parent is the source of its least nested matched quote, preferring the strongest
    match. If no quote matches, the parent is the previous message. ``reply_to`` is the parent's
    ``number``. Thread order is a preorder traversal of the reply tree, oldest reply first.
    ``depth`` is the number of ancestors, and ``n_quotes`` is the number of quoted passages.
    """
    keyed = _add_message_keys(messages)
    return _merge_message_rows(
        _union_texts_and_positions(keyed, _thread_positions(keyed))
    ).select("conv.conv_id", *_THREAD_COLUMNS)


def conversations(
    messages: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Aggregate each conversation into a ``messages`` array in thread order and a ``transcript``.

    To bound the row size, long conversations are split across multiple rows, indexed by a
    zero-based ``part``.
    """

    def format_message(message: Column) -> Column:
        return F.concat(
            F.coalesce(message["role"], F.lit("unknown")), F.lit(": "), message["text"]
        )

    def aggregate_parts(partial_rows: DataFrame) -> DataFrame:
        part = F.floor((F.col("position") - 1) / messages_per_part)
        transcript = F.array_join(F.transform("messages", format_message), "\n\n")
        return (
            _merge_message_rows(partial_rows)
            .groupBy("conv", part.alias("part"))
            .agg(
                F.sort_array(F.collect_list(F.struct(*_THREAD_COLUMNS))).alias(
                    "messages"
                )
            )
            .select("conv.conv_id", "part", "messages", transcript.alias("transcript"))
        )

    keyed = _add_message_keys(messages)
    positions = _thread_positions(keyed)
    multipart_filter = BlockedBloomFilter(
        positions.filter(F.col("position") == messages_per_part + 1), "conv"
    )
    long_convs, short_convs = map(
        _union_texts_and_positions,
        multipart_filter.split(keyed, "conv"),
        multipart_filter.split(positions, "conv"),
    )
    # A single-part conversation fits in one task, so both aggregations can share one shuffle.
    return aggregate_parts(long_convs).union(
        aggregate_parts(short_convs.repartition("conv"))
    )


def _add_message_keys(messages: DataFrame) -> DataFrame:
    """Add the message key columns, wrapping ``conv_id`` in a struct to make joins null-safe."""
    selected = messages.selectExpr(
        "conv_id", "turn", "role", "coalesce(text, '') AS text"
    )
    digest = F.xxhash64("turn", F.isnull("role"), "role", "text")
    return selected.withColumns({"conv": F.struct("conv_id"), "digest": digest}).drop(
        "conv_id"
    )


def _number_messages(keyed: DataFrame) -> DataFrame:
    keys = keyed.select(*_MESSAGE_KEY, "turn").distinct()
    order = [F.asc_nulls_last("turn"), "digest"]
    return store(running_total(keys, ["conv"], order, "number").drop("turn"))


@stored_result
def _thread_positions(keyed: DataFrame) -> DataFrame:
    """Compute each message's parent, and its position and depth in the thread."""
    numbered = _number_messages(keyed)
    priority = F.when(
        F.col("source").isNotNull(), F.struct(-F.col("level"), "n_matched", "source")
    )
    quote_summary = (
        _match_quote_sources(keyed, numbered)
        .groupBy("conv", "number")
        .agg(F.max(priority)["source"].alias("source"), F.count("*").alias("n_quotes"))
    )
    previous = F.nullifzero(F.col("number") - 1)
    replies = store(
        numbered.join(quote_summary, ["conv", "number"], "left").select(
            *_MESSAGE_KEY,
            "number",
            F.coalesce("source", previous).alias("reply_to"),
            F.zeroifnull("n_quotes").alias("n_quotes"),
        )
    )
    order = preorder(
        replies.selectExpr("conv AS tree", "number AS node", "reply_to AS parent")
    )
    return replies.join(
        order.toDF("conv", "number", "position", "depth"), ["conv", "number"]
    )


def _union_texts_and_positions(keyed: DataFrame, places: DataFrame) -> DataFrame:
    """Union the quote-stripped message rows with their thread position rows."""
    unquoted = keyed.withColumn(
        "text", trim_whitespace(F.regexp_replace("text", _QUOTE, ""))
    )
    return unquoted.unionByName(places, allowMissingColumns=True)


def _merge_message_rows(partial_rows: DataFrame) -> DataFrame:
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name) for name in _THREAD_COLUMNS
    )
    return partial_rows.groupBy(*_MESSAGE_KEY).agg(*agg_exprs)


def _match_quote_sources(keyed: DataFrame, numbered: DataFrame) -> DataFrame:
    units = store(
        repartition_if_small(keyed.select(*_MESSAGE_KEY, "text"))
        .select(*_MESSAGE_KEY, _passages(F.col("text")).alias("passages"))
        .join(numbered, _MESSAGE_KEY)
        .dropDuplicates(_MESSAGE_KEY)
        .select("conv", "number", F.posexplode("passages").alias("passage", "content"))
        .select(
            "conv",
            "number",
            "passage",
            "content.level",
            F.inline_outer("content.units"),
        )
    )
    quoted = units.filter("level > 0")
    unquoted = units.filter("level = 0 AND unit IS NOT NULL")
    candidates, _ = BlockedBloomFilter(quoted, "unit").split(unquoted, "unit")
    sources = candidates.groupBy("conv", "unit").agg(F.min("number").alias("source"))
    is_earlier = F.col("source") < F.col("number")
    return (
        salted_join(quoted, sources, ["conv", "unit"], "left", condition=is_earlier)
        .groupBy("conv", "number", "passage", "level", "source")
        .agg(F.sum(F.nvl2("source", "length", F.lit(0))).alias("n_matched"))
        .groupBy("conv", "number", "passage", "level")
        .agg(F.max(F.struct("n_matched", "source")).alias("best"))
        .select("conv", "number", "passage", "level", "best.*")
    )


def _passages(text: Column) -> Column:
    """Split text into runs of lines with the same quote ``level``, each with its hashed ``units``."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        return F.struct(level.alias("level"), line.alias("line"))

    def group_lines(lines: Column) -> Column:
        def build_passage(start: Column, end: Column) -> Column:
            units = _hash_text_units(F.slice(lines, start + 1, end - start)["line"])
            return F.struct(lines[start]["level"].alias("level"), units.alias("units"))

        def split_at(starts: Column) -> Column:
            ends = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(lines))
            return F.zip_with(starts, ends, build_passage)

        def is_passage_start(index: Column) -> Column:
            return ~F.get(lines, index - 1)["level"].eqNullSafe(lines[index]["level"])

        return let(
            F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_passage_start),
            split_at,
        )

    return let(F.transform(F.split(text, "\n"), parse_line), group_lines)


def _hash_text_units(lines: Column) -> Column:
    """Return the hash and ``length`` of each distinct normalised line and sentence."""
    sentences = F.split(F.array_join(lines, " "), r"[.!?]\s")
    normalised = F.transform(
        F.concat(lines, sentences),
        lambda unit: F.regexp_replace(F.lower(unit), r"[^\pL\pN]+", ""),
    )
    return F.transform(
        F.array_distinct(F.array_remove(normalised, "")),
        lambda unit: F.struct(
            F.xxhash64(unit).alias("unit"), F.length(unit).alias("length")
        ),
    )
