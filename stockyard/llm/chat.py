"""Chat formatting for conversations whose turns are lists of typed content parts.

A turn is rendered as ``<turn>role<body>content</turn>`` plus a newline. A visitor flattens the
content: text is copied with ``&`` and ``<`` escaped, which prevents marker injection and is
lossless, while an image, audio clip or document becomes a numbered placeholder such as
``<image:2>``. The placeholder's entry in ``attachments`` records what it refers to and how many
tokens it will expand to.

Only built-in functions are used. A single shuffle groups turns by conversation; only very long
conversations are range-sorted first, so they can be split into segments.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from stockyard.llm.columns import (
    array_sum,
    extract_spans,
    let,
    coalesce_empty,
    make_struct,
    prefix_sums,
)
from stockyard.llm.crowds import find_hot_keys, with_hot_key_index

# Content part schema. ``type`` is text, image, audio or document; unused fields are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_SEGMENT_COLUMNS = ("conv_id", "segment", "divided")
_TURN = "<turn>"
_BODY = "<body>"
_END = "</turn>\n"
_ESCAPES = {"&": "&amp;", "<": "&lt;"}


def content_part(part_type: str, **values: Column) -> Column:
    values["type"] = lit(part_type)
    return make_struct(
        **{n: values.get(n, lit(None)).cast(t) for n, t in PART_FIELDS.items()}
    )


def as_text_parts(turns: DataFrame) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to turns with a single text part."""
    parts = array(content_part("text", text=col("text")))
    return turns.select("conv_id", "turn", "role", parts.alias("parts"))


class PartVisitor(ABC):
    """Builds a CASE expression that dispatches on the content part type.

    A null type is treated as text, and an unknown type as a document.
    """

    def visit(self, part: Column) -> Column:
        part_type = coalesce(part.type, lit("text"))
        return (
            when(part_type == "text", self.text(part))
            .when(part_type == "image", self.image(part))
            .when(part_type == "audio", self.audio(part))
            .otherwise(self.document(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Converts a content part to a ``(kind, text, uri, tokens)`` struct.

    A missing or non-positive attachment size defaults to one patch, second or page.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        return _make_item("text", text=escape(coalesce_empty(part.text)))

    def image(self, part: Column) -> Column:
        patches = _attachment_units(part.width / self.patch_pixels) * _attachment_units(
            part.height / self.patch_pixels
        )
        return _make_item("image", uri=part.uri, tokens=patches)

    def audio(self, part: Column) -> Column:
        return _make_item(
            "audio",
            uri=part.uri,
            tokens=_attachment_units(part.seconds) * self.tokens_per_second,
        )

    def document(self, part: Column) -> Column:
        return _make_item(
            "document",
            uri=part.uri,
            tokens=_attachment_units(part.pages) * self.tokens_per_page,
        )


def escape(text: Column) -> Column:
    for char, escaped in _ESCAPES.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for char, escaped in reversed(_ESCAPES.items()):
        text = replace(text, lit(escaped), lit(char))
    return text


def format_conversations(
    turns: DataFrame,
    *,
    flattener: PartVisitor = PartFlattener(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows into one row per ``conv_id`` and ``segment``.

    ``formatted`` is the rendered text. ``loss_spans`` holds the ``(start, end)`` offsets of text
    parts from ``loss_roles``. ``attachments`` lists ``(placeholder, kind, uri, tokens, start, end)``
    in order, and ``attachment_tokens`` is their total token count.

    A segment has at most ``turns_per_segment`` rows, regardless of turn numbers. A conversation
    within the limit is segment 0. A longer one is flagged ``divided`` and split across tasks; its
    segments concatenate to the full conversation, and each numbers its placeholders from 1.

    Turns are ordered by number (nulls last), then role and content. Duplicate rows are kept as
    separate turns. A null role, text, part or parts array is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Texts are never truncated. Empty input returns no rows.
    """
    turn = make_struct(
        unnumbered=isnull("turn"),
        number=col("turn"),
        role=coalesce_empty("role"),
        parts=coalesce("parts", array()),
    )
    keyed = turns.select(struct("conv_id").alias("key"), turn.alias("turn"))
    segments = (
        with_hot_key_index(
            keyed, find_hot_keys(keyed, "key", turns_per_segment), ["turn"], "place"
        )
        .withColumn("segment", expr(f"nvl(place, 0) div {turns_per_segment:d}"))
        .withColumns({"conv_id": col("key.conv_id"), "divided": isnotnull("place")})
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    items = flatten(transform("turns", lambda t: _turn_items(t, flattener, loss_roles)))
    segment_items = segments.select(
        *_SEGMENT_COLUMNS, let(items, _assign_placeholders_and_spans).alias("items")
    )

    attachments = F.filter("items", lambda item: item.kind != "text")
    loss_items = F.filter("items", lambda item: item.loss)
    return segment_items.select(
        *_SEGMENT_COLUMNS,
        array_join("items.text", "").alias("formatted"),
        transform(loss_items, lambda i: make_struct(start=i.start, end=i.end)).alias(
            "loss_spans"
        ),
        transform(attachments, _attachment_struct).alias("attachments"),
        array_sum(col("items.tokens")).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of ``(role, text)`` turns, leaving placeholders intact."""
    pattern = f"(?s){_TURN}([^<]*){_BODY}(.*?){_END}"
    roles, bodies = (
        regexp_extract_all(formatted, lit(pattern), group) for group in (1, 2)
    )
    return zip_with(
        roles, bodies, lambda r, b: make_struct(role=unescape(r), text=unescape(b))
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the text of all loss spans, without a separator, and unescape it."""
    return unescape(array_join(extract_spans(formatted, loss_spans), ""))


def _attachment_units(size: Column) -> Column:
    return when((size > 0) & (size < 2**31), ceil(size)).otherwise(1)


def _make_item(
    kind: str,
    *,
    text: Column | None = None,
    uri: Column | None = None,
    tokens: Column | int = 0,
) -> Column:
    return make_struct(
        kind=lit(kind),
        text=lit(text).cast("string"),
        uri=lit(uri).cast("string"),
        tokens=lit(tokens).cast("long"),
    )


def _turn_items(
    turn: Column, flattener: PartVisitor, loss_roles: Sequence[str]
) -> Column:
    def make_marker(*texts: Column) -> Column:
        return array(
            make_struct(item=_make_item("text", text=concat(*texts)), learnt=lit(False))
        )

    is_loss_role = turn.role.isin(*loss_roles)
    content = transform(
        turn.parts,
        lambda part: make_struct(item=flattener.visit(part), learnt=is_loss_role),
    )
    header = make_marker(lit(_TURN), escape(turn.role), lit(_BODY))
    return concat(header, content, make_marker(lit(_END)))


def _assign_placeholders_and_spans(entries: Column) -> Column:
    """Assign numbered placeholders to attachments and compute each item's span."""

    def assign_placeholder(entry: Column, number: Column) -> Column:
        item = entry.item
        return make_struct(
            kind=item.kind,
            text=coalesce(item.text, format_string("<%s:%d>", item.kind, number)),
            uri=item.uri,
            tokens=item.tokens,
            loss=entry.learnt & (item.kind == "text"),
        )

    def with_span(item: Column, end: Column) -> Column:
        return item.withField("start", end - length(item.text)).withField("end", end)

    def assign_spans(items: Column) -> Column:
        lengths = transform(items, lambda item: length(item.text))
        return zip_with(items, prefix_sums(lengths), with_span)

    is_attachment = transform(
        entries, lambda entry: (entry.item.kind != "text").cast("int")
    )
    return let(
        zip_with(entries, prefix_sums(is_attachment), assign_placeholder), assign_spans
    )


def _attachment_struct(item: Column) -> Column:
    fields = {name: item[name] for name in ("kind", "uri", "tokens", "start", "end")}
    return make_struct(placeholder=item.text, **fields)
