r"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into a block::

    <|turn|>user<|text|>Hello<|more|>Are you there?<|end|><|turn|>assistant<|text|>Yes<|end|>

Roles and texts cannot inject control tokens from this template or the common instruction templates: a backslash is
inserted into each such token and before each backslash. Removing one backslash from every ``\x`` restores the original.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import with_group_position
from ledgerline.session import broadcast_if_small, stored

OPEN = "<|turn|>"
TEXT = "<|text|>"
MORE = "<|more|>"
CLOSE = "<|end|>"
# Matches a backslash, or the first character of <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] or [/INST].
CONTROL_TOKEN_START_PATTERN = r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])"

MAX_JOINED_BYTES = 1 << 25
BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL_TOKEN_START_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame, target_role: str = "assistant", turns_per_part: int = 1024
) -> DataFrame:
    """Render ``conv_id``, ``turn``, ``role`` and ``text`` rows as ``formatted`` text with ``loss_spans``.

    The spans are end-exclusive code point ranges in ``formatted`` that cover the texts of ``target_role``, excluding
    control tokens. A conversation of up to ``turns_per_part`` turns produces one row with ``is_whole`` set. A longer
    one is range-sorted and split into rows of that many turns, numbered by ``part``, to distribute it across tasks.
    If a block continues into the next part, that part's ``resumed_role`` is set. Concatenating the parts gives the
    same text regardless of part size or turn numbering.

    Null roles and texts are treated as empty, and texts are never truncated or split. Rows with duplicate turn numbers
    are all kept and ordered by role and text; null turn numbers sort last. Null is a valid conversation id, extra
    columns are ignored, and empty input produces no rows.
    """
    role, text = (
        F.coalesce(F.make_valid_utf8(name), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    messages = turns.select(
        "conv_id",
        F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text).alias(
            "said"
        ),
    )
    turn_counts = messages.groupBy(F.col("conv_id").alias("chosen_id")).count()
    short_convs, long_convs = _split_by_chosen_ids(
        messages, turn_counts.filter(F.col("count") > turns_per_part)
    )
    defaults = {
        "part": F.lit(0).cast("long"),
        "is_whole": F.lit(True),
        "resumes": F.lit(False),
        "runs_on": F.lit(False),
    }
    parts = (
        short_convs.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("said")).alias("turns"))
        .withColumns(defaults)
    )
    if long_convs is not None:
        parts = parts.unionByName(_chunk_conversations(long_convs, turns_per_part))
    return _render_parts(parts, target_role)


def parse_turns(formatted: Column, resumed_role: Column | None = None) -> Column:
    """Parse each turn's original ``role`` and ``text``. Only parts that start mid-block need ``resumed_role``."""
    if resumed_role is not None:
        with_header = F.concat(
            F.lit(OPEN),
            escape(resumed_role),
            F.lit(TEXT),
            F.substr(formatted, F.lit(len(MORE) + 1)),
        )
        formatted = F.coalesce(with_header, formatted)

    def parse_block(fields: Column) -> Column:
        return F.transform(
            _split_on_literal(fields[1], MORE),
            lambda text: F.struct(
                unescape(fields[0]).alias("role"), unescape(text).alias("text")
            ),
        )

    blocks = F.array_remove(
        _split_on_literal(F.replace(formatted, F.lit(CLOSE), F.lit("")), OPEN), ""
    )
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda block: _split_on_literal(block, TEXT)),
            parse_block,
        )
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape and concatenate the text covered by the loss spans."""
    span_texts = F.transform(
        loss_spans,
        lambda span: F.substring(formatted, span.start + 1, span.end - span.start),
    )
    return F.array_join(F.transform(span_texts, unescape), "")


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Parse the formatted parts and return sizes and SHA-256 digests of each conversation's turns and loss text.

    Each turn is hashed as role, newline, text, newline. Hashing is sequential, so unlike formatting, this audit
    processes each conversation in a single task. Conversations up to :data:`MAX_JOINED_BYTES` are concatenated first.
    Spark has no incremental hash, so larger ones are streamed through ``hashlib`` one part at a time.
    """
    parsed = _parse_formatted_parts(parts.filter("is_whole")).drop("part")
    chunked = _parse_formatted_parts(parts.filter("NOT is_whole"))
    oversized = None
    if not chunked.isEmpty():
        chunked = stored(chunked, "read-parts")
        sizes = chunked.groupBy(F.col("conv_id").alias("chosen_id")).agg(
            F.sum(F.octet_length("lines")).alias("bytes")
        )
        within_limit, oversized = _split_by_chosen_ids(
            chunked, sizes.filter(F.col("bytes") > MAX_JOINED_BYTES)
        )
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", "lines", "loss")))
        text_aggs = (
            F.array_join(sorted_parts[name], "").alias(name)
            for name in ("lines", "loss")
        )
        parsed = parsed.unionByName(
            within_limit.groupBy("conv_id").agg(
                *_sum_columns("n_turns", "formatted_chars"), *text_aggs
            )
        )
    digests = parsed.select(
        "conv_id",
        F.col("n_turns").cast("long"),
        F.sha2("lines", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
    return (
        digests
        if oversized is None
        else digests.unionByName(_compute_incremental_digests(oversized))
    )


def _split_by_chosen_ids(
    rows: DataFrame, chosen_ids: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (unmatched, matched) by ``chosen_id``. The matched side is None if there are no ids."""
    ids = stored(chosen_ids.select("chosen_id"), "chosen-conversations")
    if ids.isEmpty():
        return rows, None
    ids = broadcast_if_small(ids)
    join_condition = F.col("conv_id").eqNullSafe(F.col("chosen_id"))
    return rows.join(ids, join_condition, "left_anti"), rows.join(
        ids, join_condition, "left_semi"
    )


def _chunk_conversations(long: DataFrame, size: int) -> DataFrame:
    """Split conversations into parts of up to ``size`` sorted ``turns``.

    ``resumes`` and ``runs_on`` flag a block that continues from the previous part or into the next one. To compute
    them, each boundary turn is also replicated to the adjacent part, which uses only its role.
    """
    # A materialised row id breaks ties, so duplicates can span range partitions and task retries sort them identically.
    with_row_id = stored(
        long.withColumn("row", F.monotonically_increasing_id()), "long-conversations"
    )
    ranked = with_group_position(with_row_id, ["conv_id"], ["said", "row"], "place")
    prev_part, own_part, next_part = (
        F.expr(f"(place + {offset} - 1) div {size}") for offset in (-1, 0, 1)
    )
    exploded = ranked.withColumns(
        {
            "own": own_part,
            "part": F.explode(
                F.array_distinct(F.array(prev_part, own_part, next_part))
            ),
        }
    )
    parts = exploded.groupBy("conv_id", "part").agg(
        F.expr("sort_array(collect_list(if(own = part, said, NULL))) AS turns"),
        F.expr("collect_list(if(own < part, said.role, NULL)) AS before"),
        F.expr("collect_list(if(own > part, said.role, NULL)) AS after"),
    )
    return parts.filter(F.size("turns") > 0).select(
        "conv_id",
        "part",
        "turns",
        F.lit(False).alias("is_whole"),
        F.array_contains("before", F.element_at("turns", 1)["role"]).alias("resumes"),
        F.array_contains("after", F.element_at("turns", -1)["role"]).alias("runs_on"),
    )


def _render_parts(parts: DataFrame, target_role: str) -> DataFrame:
    def add_header(block: Column, index: Column) -> Column:
        header = F.when((index == 0) & F.col("resumes"), MORE).otherwise(
            F.concat(F.lit(OPEN), block.role, F.lit(TEXT))
        )
        return block.withField("head", header)

    merged = parts.withColumn(
        "blocks", F.transform(_merge_neighbours(F.col("turns")), add_header)
    )
    rendered = F.transform(
        "blocks", lambda block: F.concat(block["head"], F.array_join(block.texts, MORE))
    )
    return merged.select(
        "conv_id",
        "part",
        "is_whole",
        F.when(F.col("resumes"), F.col("turns")[0]["role"]).alias("resumed_role"),
        F.concat(
            F.array_join(rendered, CLOSE), F.when(F.col("runs_on"), "").otherwise(CLOSE)
        ).alias("formatted"),
        _compute_loss_spans(F.col("blocks"), target_role).alias("loss_spans"),
    )


def _compute_incremental_digests(parsed: DataFrame) -> DataFrame:
    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch[row : row + 1] for batch in batches for row in range(len(batch)))
        for _, conv_parts in groupby(parts, lambda part: part["conv_id"][0].as_py()):
            turns_hasher = hashlib.sha256()
            loss_hasher = hashlib.sha256()
            for part in conv_parts:
                turns_hasher.update(part["lines"][0].as_buffer())
                loss_hasher.update(part["loss"][0].as_buffer())
            digests = {
                "turns_sha256": [turns_hasher.hexdigest()],
                "loss_sha256": [loss_hasher.hexdigest()],
            }
            yield pa.record_batch({"digested_id": part["conv_id"]} | digests)

    schema = f"digested_id {parsed.schema['conv_id'].dataType.simpleString()}, turns_sha256 string, loss_sha256 string"
    sorted_parts = parsed.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    digests = stored(
        sorted_parts.mapInArrow(digest_partition, schema), "running-digests"
    )
    with_loss_chars = parsed.withColumn("loss_chars", F.length("loss"))
    sizes = with_loss_chars.groupBy("conv_id").agg(
        *_sum_columns("n_turns", "loss_chars", "formatted_chars")
    )
    return sizes.join(digests, F.col("conv_id").eqNullSafe(F.col("digested_id"))).drop(
        "digested_id"
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parts.withColumn(
        "turns", parse_turns(F.col("formatted"), F.col("resumed_role"))
    ).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.length("formatted").alias("formatted_chars"),
        F.array_join(lines, "").alias("lines"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )


def _merge_neighbours(turns: Column) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last = F.try_element_at(blocks, F.lit(-1))
        merged = F.struct(
            turn.role.alias("role"),
            F.array_append(last.texts, turn.text).alias("texts"),
        )
        new_block = F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts"))
        prefix = F.slice(blocks, 1, F.size(blocks) - 1)
        return F.when(last.role == turn.role, F.array_append(prefix, merged)).otherwise(
            F.array_append(blocks, new_block)
        )

    escaped = F.transform(
        turns,
        lambda turn: F.struct(
            *(escape(turn[name]).alias(name) for name in ("role", "text"))
        ),
    )
    return F.aggregate(escaped, F.array().cast(BLOCKS_SCHEMA), append_turn)


def _compute_loss_spans(blocks: Column, target_role: str) -> Column:
    """Fold over the blocks and their texts, tracking the character offset and collecting ``target_role`` spans."""

    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(
            position.cast("long").alias("position"),
            spans.cast(SPANS_SCHEMA).alias("spans"),
        )

    def fold_block(state: Column, block: Column) -> Column:
        def fold_text(acc: Column, text: Column) -> Column:
            end = acc.position + F.length(text)
            updated_spans = F.array_append(
                acc.spans, F.struct(acc.position.alias("start"), end.alias("end"))
            )
            is_target = block.role == escape(F.lit(target_role))
            return make_state(
                end + len(MORE), F.when(is_target, updated_spans).otherwise(acc.spans)
            )

        initial = make_state(state.position + F.length(block["head"]), state.spans)
        return F.aggregate(
            block.texts,
            initial,
            fold_text,
            lambda acc: make_state(acc.position - len(MORE) + len(CLOSE), acc.spans),
        )

    return F.aggregate(
        blocks, make_state(F.lit(0), F.array()), fold_block, lambda acc: acc.spans
    )


def _split_on_literal(text: Column, delimiter: str) -> Column:
    return F.split(text, rf"\Q{delimiter}\E")
