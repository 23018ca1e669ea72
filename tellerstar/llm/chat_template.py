"""Format chat turns as training text with a loss mask, and parse them back, using only Spark SQL.

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[/INST][ANSWER]Hi</s>[ROLE]tool[SAYS]42[/ROLE]

Text is escaped by doubling backslashes and inserting a backslash after the first character of each control
string, as in ``<\\/s>``. This prevents text from injecting turns and makes the round trip lossless.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    min_by,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tellerstar.llm.chat_layouts import ASSISTANT, SYSTEM, USER
from tellerstar.llm.expressions import let, exclusive_prefix_sums

BEGIN = "<s>"
ROLE_MARKERS = {
    SYSTEM: ("[SYSTEM]", "[/SYSTEM]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between ROLE and SAYS.
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
CONTROL_STRINGS = (
    BEGIN,
    ROLE,
    SAYS,
    END_ROLE,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ESCAPE_PATTERN = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in CONTROL_STRINGS
        ),
    ]
)


def format_chats(chats: DataFrame) -> DataFrame:
    """Replace ``turns`` with ``formatted`` and ``loss_mask``, overwriting any existing columns with those names.

    The mask holds the ``(start, length)`` span of each escaped assistant text in ``formatted``, in zero-based
    UTF-8 bytes. Null roles and texts are treated as empty. An empty ``turns`` array produces only the ``BEGIN``
    marker, and a null array produces nulls.
    """
    pieces = transform("turns", _format_turn)
    formatted = concat(lit(BEGIN), array_join(pieces, ""))
    return chats.withColumns(
        {"formatted": formatted, "loss_mask": let(pieces, _answer_spans)}
    ).drop("turns")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns."""

    def parse_turn(marker: Column, text_before: Column, text_after: Column) -> Column:
        role_cases = [
            when(marker == opening, role) for role, (opening, _) in ROLE_MARKERS.items()
        ]
        role = coalesce(*role_cases, when(marker == SAYS, unescape_text(text_before)))
        return struct(role.alias("role"), unescape_text(text_after).alias("text"))

    def parse_segments(segments: Column) -> Column:
        markers = regexp_extract_all(formatted, lit(_CONTROL_PATTERN), 0)
        return transform(
            markers, lambda marker, i: parse_turn(marker, segments[i], segments[i + 1])
        )

    return F.filter(
        let(split(formatted, _CONTROL_PATTERN), parse_segments),
        lambda turn: turn["role"].isNotNull(),
    )


def extract_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text of all loss mask spans, concatenated without a separator."""

    def extract_spans(raw_bytes: Column) -> Column:
        return transform(
            loss_mask,
            lambda span: substr(raw_bytes, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return unescape_text(array_join(let(formatted.cast("binary"), extract_spans), ""))


def compute_chat_digests(chats: DataFrame) -> DataFrame:
    """Replace ``formatted`` and ``loss_mask`` with counts and SHA-256 digests of their content, to verify the output."""
    formatted = col("formatted")
    other_cols = [
        c for c in chats.columns if c not in ("conv_id", "formatted", "loss_mask")
    ]

    def summarise_turns(turns: Column) -> Column:
        digest = sha2(_lines(turns), 256)
        return struct(
            size(turns).cast("long").alias("n_turns"), digest.alias("turns_sha256")
        )

    def summarise_loss_text(text: Column) -> Column:
        return struct(
            F.length(text).cast("long").alias("loss_chars"),
            sha2(text, 256).alias("loss_sha256"),
        )

    summaries = chats.select(
        "conv_id",
        let(parse_turns(formatted), summarise_turns).alias("turns"),
        let(extract_loss_text(formatted, col("loss_mask")), summarise_loss_text).alias(
            "loss"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
        struct(*other_cols).alias("others"),
    )
    return summaries.select(
        "conv_id", "turns.*", "loss.*", "formatted_chars", "others.*"
    )


def compute_digests_from_runs(runs: DataFrame) -> DataFrame:
    """Like :func:`compute_chat_digests`, per ``conv_id``, for conversations split into runs ordered by ``run``.

    Each run is parsed independently, and other columns are taken from the first run. A null run fails the job.
    Only the two texts being hashed are concatenated, which is required because Spark SQL has no incremental SHA-256.
    """
    other_cols = [
        c for c in runs.columns if c not in ("conv_id", "run", "formatted", "loss_mask")
    ]
    null_run_error = raise_error(
        format_string("a run of conversation %s could not be read", "conv_id")
    )
    formatted = col("formatted")

    def summarise_run(turns: Column) -> Column:
        return struct(
            "run",
            size(turns).alias("n_turns"),
            _lines(turns).alias("lines"),
            extract_loss_text(formatted, col("loss_mask")).alias("loss"),
            (F.length(coalesce(formatted, null_run_error)) - len(BEGIN)).alias("chars"),
        )

    summaries = runs.select(
        "conv_id",
        let(parse_turns(formatted), summarise_run).alias("piece"),
        struct(*other_cols).alias("others"),
    )
    conversations = summaries.groupBy("conv_id").agg(
        sort_array(collect_list("piece")).alias("pieces"),
        F.sum("piece.n_turns").alias("n_turns"),
        (len(BEGIN) + F.sum("piece.chars")).alias("formatted_chars"),
        min_by("others", "piece.run").alias("others"),
    )
    loss_text = array_join("pieces.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("pieces.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "others.*",
    )


def escape_text(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), _ESCAPE_PATTERN, r"$0\\")


def unescape_text(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def _lines(turns: Column) -> Column:
    lines = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return array_join(lines, "")


def _format_turn(turn: Column) -> Column:
    def add_role_markers(text: Column) -> Column:
        role_cases = [
            when(turn["role"] == role, concat(lit(opening), text, lit(closing)))
            for role, (opening, closing) in ROLE_MARKERS.items()
        ]
        return coalesce(
            *role_cases,
            concat(
                lit(ROLE), escape_text(turn["role"]), lit(SAYS), text, lit(END_ROLE)
            ),
        )

    return let(escape_text(turn["text"]), add_role_markers)


def _answer_spans(pieces: Column) -> Column:
    opening, closing = ROLE_MARKERS[ASSISTANT]

    def build_span(piece: Column, offset: Column) -> Column:
        start = (len(BEGIN) + offset + len(opening)).cast("int")
        length = octet_length(piece) - len(opening) - len(closing)
        return when(
            piece.startswith(opening),
            struct(start.alias("start"), length.alias("length")),
        )

    byte_lengths = transform(pieces, lambda piece: octet_length(piece))
    return array_compact(
        zip_with(pieces, exclusive_prefix_sums(byte_lengths), build_span)
    )
