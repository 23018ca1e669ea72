"""Normalise chat records from different JSON layouts into a list of turns, using only Spark SQL.

A record's schema fingerprint is the hash of its sorted field paths, such as ``messages[].role``. Each distinct
fingerprint is matched once against the declared layouts, and each record is then parsed with the matching
layout. Layouts are declarative, so adding one requires no new parsing code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    isnull,
    lit,
    map_entries,
    nullif,
    octet_length,
    schema_of_variant,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tellerstar.llm.expressions import let
from tellerstar.operators.joins import lookup_join
from tellerstar.operators.sizing import materialise

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TURNS_SCHEMA = "array<struct<role string, text string>>"
# Objects and arrays nested deeper than this do not affect the fingerprint.
MAX_DEPTH = 8
# A run spans at most 2**RUN_BITS turn numbers, and all its turns start within RUN_BYTES.
RUN_BITS = 8
RUN_BYTES = 1 << 20
# Approximate layout overhead per turn, so that empty turns also count towards a run's size.
_TURN_BYTES = 64


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn read from ``path``. The field ``more``, if non-empty, is appended after a blank line."""

    role: str
    path: str
    more: str | None = None
    optional: bool = False

    @property
    def required(self) -> list[str]:
        return [] if self.optional else [self.path]

    def read(self, value: Column) -> Column:
        extra_text = (
            [nullif(_extract_text(value, self.more), lit(""))] if self.more else []
        )
        turns = array(
            _build_turn(
                lit(self.role),
                concat_ws("\n\n", _extract_text(value, self.path), *extra_text),
            )
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Message:
    """A turn whose role is read from ``role_path``. ``roles`` maps layout-specific role names to canonical ones."""

    role_path: str
    path: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> list[str]:
        return [self.role_path, self.path]

    def read(self, value: Column) -> Column:
        def normalise_role(role: Column) -> Column:
            return coalesce(
                *(
                    when(role == alias, canonical)
                    for alias, canonical in self.roles.items()
                ),
                role,
            )

        return array(
            _build_turn(
                let(_extract_text(value, self.role_path), normalise_role),
                _extract_text(value, self.path),
            )
        )


@dataclass(frozen=True)
class ForEach:
    """A sequence of turns read by applying ``parts`` to each element of the array at ``path``."""

    path: str
    parts: Sequence[Turn | Message | ForEach]

    @property
    def required(self) -> list[str]:
        return [
            f"{self.path}[].{subpath}"
            for part in self.parts
            for subpath in part.required
        ]

    def read(self, value: Column) -> Column:
        elements = try_variant_get(value, f"$.{self.path}", "array<variant>")
        return flatten(
            transform(
                elements,
                lambda element: concat(*(part.read(element) for part in self.parts)),
            )
        )


@dataclass(frozen=True)
class Layout:
    """Parsing rules for records that contain every path required by ``parts``."""

    name: str
    parts: Sequence[Turn | Message | ForEach]

    @property
    def required(self) -> list[str]:
        return [path for part in self.parts for path in part.required]

    def read(self, value: Column) -> Column:
        return concat(*(part.read(value) for part in self.parts))


_SYSTEM_TURN = Turn(SYSTEM, "system", optional=True)
_SPEAKER_ROLES = {"human": USER, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}

# If a record matches several layouts, the first takes precedence.
LAYOUTS = (
    Layout(
        "messages", [_SYSTEM_TURN, ForEach("messages", [Message("role", "content")])]
    ),
    Layout(
        "speakers",
        [
            _SYSTEM_TURN,
            ForEach("conversations", [Message("from", "value", _SPEAKER_ROLES)]),
        ],
    ),
    Layout(
        "parts",
        [
            ForEach(
                "request.contents", [Message("author.role", "parts", _SPEAKER_ROLES)]
            )
        ],
    ),
    Layout(
        "exchanges",
        [
            _SYSTEM_TURN,
            ForEach("history", [Turn(USER, "question"), Turn(ASSISTANT, "answer")]),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn(USER, "instruction", more="input"),
            Turn(ASSISTANT, "output"),
        ],
    ),
    Layout(
        "instruction_context",
        [
            _SYSTEM_TURN,
            Turn(USER, "instruction", more="context"),
            Turn(ASSISTANT, "response"),
        ],
    ),
    Layout(
        "prompt", [_SYSTEM_TURN, Turn(USER, "prompt"), Turn(ASSISTANT, "completion")]
    ),
)


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``(conv_id, record)`` row, where ``record`` is JSON, into ``(conv_id, fingerprint, layout, turns)``.

    Fields that no layout references are ignored. Null roles and texts become empty strings, and text given as an
    array of parts is the concatenation of their ``text`` fields. Records that are null, are invalid JSON or match
    no layout are returned with null ``layout`` and ``turns``. The same applies to records that exceed the variant
    size limit, which should be split into runs of turns instead. Null and duplicate ids pass through, as do the
    ``keep`` columns; other columns are ignored. The records are scanned twice, and shuffled only if there are too
    many distinct schemas to broadcast.
    """
    layout_lookup = materialise(
        profile_schemas(records, layouts).select("fingerprint", "layout")
    )
    matched = lookup_join(
        _add_schema_fingerprint(records, keep), layout_lookup, "fingerprint", "left"
    )
    layout_cases = [
        when(col("layout") == layout.name, layout.read(col("value")))
        for layout in layouts
    ]
    turns = coalesce(*layout_cases, lit(None).cast(TURNS_SCHEMA))
    return matched.select(
        "conv_id", *keep, "fingerprint", "layout", turns.alias("turns")
    )


def profile_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``(fingerprint, paths, n_records, layout)`` per distinct schema. ``layout`` is null if none matches."""
    schema_counts = (
        _add_schema_fingerprint(records)
        .groupBy("fingerprint", "paths")
        .agg(count("*").alias("n_records"))
    )
    layout_cases = [
        when(size(array_except(lit(layout.required), "paths")) == 0, layout.name)
        for layout in layouts
    ]
    return schema_counts.withColumn(
        "layout", coalesce(*layout_cases, lit(None).cast("string"))
    )


def extract_field_paths(value: Column) -> Column:
    """Return the sorted, distinct field paths of a variant. ``[]`` denotes any array element."""
    nodes_type = "array<struct<path string, value variant>>"

    def get_children(node: Column) -> Column:
        fields = map_entries(
            try_variant_get(node["value"], "$", "map<string, variant>")
        )
        elements = try_variant_get(node["value"], "$", "array<variant>")
        field_nodes = transform(
            fields,
            lambda entry: struct(
                concat_ws(".", node["path"], entry["key"]), entry["value"]
            ),
        )
        element_nodes = transform(
            elements,
            lambda element: struct(concat_ws("", node["path"], lit("[]")), element),
        )
        return coalesce(
            field_nodes.cast(nodes_type),
            element_nodes.cast(nodes_type),
            array().cast(nodes_type),
        )

    def visit_next_level(state: Column, _: Column) -> Column:
        def update_state(level: Column) -> Column:
            return struct(
                level.alias("level"),
                array_union(state["paths"], level["path"]).alias("paths"),
            )

        return let(flatten(transform(state["level"], get_children)), update_state)

    root = array(struct(lit(None), value))
    initial_state = struct(root, array()).cast(
        f"struct<level {nodes_type}, paths array<string>>"
    )
    return sort_array(
        aggregate(array_repeat(lit(0), MAX_DEPTH), initial_state, visit_next_level)[
            "paths"
        ]
    )


def collect_turns(rows: DataFrame) -> DataFrame:
    """Aggregate per-turn ``(conv_id, turn, role, text)`` rows into ``(conv_id, turns)``.

    No rows are dropped. Turns are sorted by ``turn`` (nulls last), then by role and text (nulls become empty strings).
    Each conversation must fit in a single column value; :func:`collect_turn_runs` has no such limit.
    """
    return _select_messages(rows).groupBy("conv_id").agg(_collect_sorted_turns())


def collect_turn_runs(rows: DataFrame) -> DataFrame:
    """Like :func:`collect_turns`, but return size-bounded runs ``(conv_id, run, turns)`` with ``run`` as the sort key.

    Bucketing by turn number distributes a long conversation across tasks, and each bucket is then split by size.
    Individual turns are never split.
    """
    bucketed = _select_messages(rows).withColumn(
        "range", coalesce(shiftright("turn", RUN_BITS), lit(2**63 - 1))
    )
    preceding_window = (
        Window.partitionBy("conv_id", "range")
        .orderBy("turn", "said")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    turn_bytes = octet_length("said.role") + octet_length("said.text") + _TURN_BYTES
    chunked = bucketed.withColumn(
        "part",
        floor(coalesce(F.sum(turn_bytes).over(preceding_window), lit(0)) / RUN_BYTES),
    )
    runs = chunked.groupBy("conv_id", "range", "part").agg(_collect_sorted_turns())
    return runs.select("conv_id", struct("range", "part").alias("run"), "turns")


def _select_messages(rows: DataFrame) -> DataFrame:
    message = _build_turn(coalesce("role", lit("")), coalesce("text", lit("")))
    return rows.select("conv_id", "turn", message.alias("said"))


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct(isnull("turn"), "turn", "said")))[
        "said"
    ].alias("turns")


def _add_schema_fingerprint(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    parsed = records.select("conv_id", *keep, try_parse_json("record").alias("value"))
    with_paths = parsed.withColumn("paths", extract_field_paths(col("value")))
    return with_paths.withColumn("fingerprint", xxhash64("paths"))


def _extract_text(value: Column, path: str) -> Column:
    parts = try_variant_get(value, f"$.{path}", "array<variant>")
    joined = array_join(transform(parts, lambda part: _extract_part_text(part)), "")
    return coalesce(joined, try_variant_get(value, f"$.{path}", "string"), lit(""))


def _extract_part_text(part: Column) -> Column:
    is_string = schema_of_variant(part) == "STRING"
    return when(is_string, part.cast("string")).otherwise(
        try_variant_get(part, "$.text", "string")
    )


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
