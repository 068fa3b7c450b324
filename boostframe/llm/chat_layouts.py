"""Normalize chat records with different layouts to a common turn schema, using only built-in functions.

A record's schema fingerprint is the hash of its nested field paths. Each distinct fingerprint is matched against the
declared layouts once, and every record is then parsed with the layout matched to its fingerprint.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    flatten,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, VariantType

from boostframe.functions.columns import all_of, named
from boostframe.plans.joins import ROW_OVERHEAD_BYTES, lookup_join
from boostframe.plans.lineage import stage


@dataclass(frozen=True)
class FieldTurnSpec:
    """A fixed-role turn that joins the non-empty values at `paths` with blank lines; omitted if all are null."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        values = array_compact(
            array(*(_get_variant_field(record, path) for path in self.paths))
        )
        turn = _turn_struct(
            lit(self.role), array_join(array_remove(values, ""), "\n\n")
        )
        return when(size(values) > 0, array(turn))


@dataclass(frozen=True)
class MessageTurnSpec:
    """Turns with a role field, read from the array at `path`, or from the record itself if `path` is None."""

    path: str | None
    role_path: str
    text_path: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _get_variant_field(message, self.role_path)
            mapped_roles = (
                when(role == old, new) for old, new in self.role_names.items()
            )
            return _turn_struct(
                coalesce(*mapped_roles, role),
                _get_variant_field(message, self.text_path),
            )

        return transform(
            (
                _get_variant_field(record, self.path, "array<variant>")
                if self.path
                else array(record)
            ),
            parse_message,
        )


@dataclass(frozen=True)
class ChatLayout:
    """Parsing rules for records that have all `required` paths. In a path, `[]` denotes array elements."""

    name: str
    required: tuple[str, ...]
    sources: tuple[FieldTurnSpec | MessageTurnSpec, ...]


_SYSTEM_TURN = FieldTurnSpec("system", ("system",))


def _single_turn_layout(
    user_paths: tuple[str, ...], assistant_paths: tuple[str, ...]
) -> ChatLayout:
    """Build a prompt/response layout that uses the first of `user_paths` as its name and only required field."""
    return ChatLayout(
        user_paths[0],
        user_paths[:1],
        (
            _SYSTEM_TURN,
            FieldTurnSpec("user", user_paths),
            FieldTurnSpec("assistant", assistant_paths),
        ),
    )


# Common layouts in public chat and instruction datasets. The first one that matches a fingerprint is used.
LAYOUTS = (
    ChatLayout(
        "messages",
        ("messages[].role", "messages[].content"),
        (_SYSTEM_TURN, MessageTurnSpec("messages", "role", "content")),
    ),
    ChatLayout(
        "speakers",
        ("conversations[].from", "conversations[].value"),
        (
            _SYSTEM_TURN,
            MessageTurnSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    _single_turn_layout(("instruction", "input", "context"), ("output", "response")),
    _single_turn_layout(("prompt",), ("completion", "response")),
    _single_turn_layout(("question",), ("answer", "response")),
    ChatLayout(
        "authored",
        ("author.role", "content.text"),
        (MessageTurnSpec(None, "author.role", "content.text"),),
    ),
    ChatLayout("turn", ("role", "text"), (MessageTurnSpec(None, "role", "text"),)),
)


def record_shapes(
    records: DataFrame,
    record_col: str = "record",
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Return each distinct schema fingerprint with its paths, record count and layout (null if none matches)."""
    layout_matches = (
        when(
            all_of(array_contains("paths", path) for path in layout.required),
            layout.name,
        )
        for layout in layouts
    )
    return (
        _with_schema_fingerprint(
            records.select(_as_variant(records, record_col)), layouts
        )
        .groupBy("fingerprint", "paths")
        .agg(count("*").alias("n_records"))
        .withColumn("layout", coalesce(*layout_matches))
    )


def normalize_turns(
    records: DataFrame,
    id_col: str = "conv_id",
    record_col: str = "record",
    position_col: str | None = None,
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Return conv_id, position, layout and turns, an array of (role, text), for every record, without a shuffle.

    A record is a JSON string, struct or variant holding either a whole conversation or the part at `position_col`.
    Fields outside the layout are ignored, and a message's null role or text becomes an empty string. Null, malformed
    and unmatched records are kept with a null layout and no turns; use `record_shapes` to find the missing fields.
    """
    layout_lookup = stage(
        record_shapes(records, record_col, layouts).select("fingerprint", "layout"),
        "record-shapes",
    )
    lookup_bytes = layout_lookup.count() * (
        ROW_OVERHEAD_BYTES + max(len(layout.name.encode()) for layout in layouts)
    )
    position = named(position_col) if position_col else lit(0)
    record = _as_variant(records, record_col)
    parsed = records.select(
        named(id_col).alias("conv_id"), position.alias("position"), record
    )

    def extract_turns(layout: ChatLayout) -> Column:
        turn_arrays = array_compact(
            array(*(source.turns(col("record")) for source in layout.sources))
        )
        return when(col("layout") == layout.name, flatten(turn_arrays))

    matched = lookup_join(
        _with_schema_fingerprint(parsed, layouts).drop("paths"),
        layout_lookup,
        ["fingerprint"],
        lookup_bytes,
    )
    return matched.select(
        "conv_id",
        "position",
        "layout",
        coalesce(*map(extract_turns, layouts), array()).alias("turns"),
    )


def _as_variant(records: DataFrame, record_col: str) -> Column:
    data_type = records.select(named(record_col)).schema[0].dataType
    convert = try_parse_json if isinstance(data_type, StringType) else to_variant_object
    return (
        named(record_col)
        if isinstance(data_type, VariantType)
        else convert(named(record_col))
    ).alias("record")


def _with_schema_fingerprint(
    records: DataFrame, layouts: Sequence[ChatLayout]
) -> DataFrame:
    depth = 1 + max(path.count(".") for layout in layouts for path in layout.required)
    paths = sort_array(array_distinct(_field_paths(col("record"), lit(""), depth)))
    return records.withColumn("paths", paths).withColumn(
        "fingerprint", xxhash64("paths")
    )


def _field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Return an object's field paths up to `depth` levels deep, or an empty array for non-object values."""

    def expand_entry(entry: Column) -> Column:
        path = concat(prefix, entry.key)
        if depth == 1:
            return array(path)
        elements = coalesce(
            try_variant_get(entry.value, "$", "array<variant>"), array()
        )
        element_paths = transform(
            elements, lambda x: _field_paths(x, concat(path, lit("[].")), depth - 1)
        )
        object_paths = _field_paths(entry.value, concat(path, lit(".")), depth - 1)
        return concat(array(path), object_paths, flatten(element_paths))

    fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    return coalesce(flatten(transform(fields, expand_entry)), array())


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
