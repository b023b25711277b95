"""Format multimodal conversations for training, using only DataFrame operations.

A turn has a role and a list of parts: text, image, audio or document. Visitors define the output
for each part type: text is escaped, and an attachment produces a placeholder, a reference, and the
number of tokens the model will expand it to. Positions are zero-based code point offsets.
"""

import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

ATTACHMENT_TYPES = ("image", "audio", "document")
PART_TYPES = ("text", *ATTACHMENT_TYPES)
PART_SCHEMA = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "milliseconds": "int",
    "pages": "int",
}
ESCAPE = "&#"
PAGE_CHARS = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, role, ``role_end``, content and ``turn_end``.

    These markers, the placeholders and the ``reserved`` strings are control strings. Inside a role
    or text, the first character of a control string is escaped as a character reference, such as
    ``&#60;``, so content cannot inject a turn. All other text is unchanged.
    """

    turn_start: str = "<s>[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    placeholder: str = "<|{}|>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "<<SYS>>", "<</SYS>>")
    patch_pixels: int = 28
    audio_frame_milliseconds: int = 40
    tokens_per_page: int = 256

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^\w\s&#;][^&]+", control) for control in self.controls
        ):
            raise ValueError(
                "a control string must start with a sign such as '<' and have no '&'"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        placeholders = map(self.placeholder.format, ATTACHMENT_TYPES)
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            *placeholders,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        """A control string that is cut off by the end counts too: the next part could finish it."""
        text = coalesce(text, lit(""))
        for first_char, suffixes in self._rests_by_lead().items():
            partial_patterns = [
                _escape_regex(suffix[:size]) + r"\z"
                for suffix in suffixes
                for size in range(len(suffix))
            ]
            lookahead = "|".join(
                dict.fromkeys([*map(_escape_regex, suffixes), *partial_patterns])
            )
            text = regexp_replace(
                text,
                f"{_escape_regex(first_char)}(?={lookahead})",
                _char_reference(first_char),
            )
        return text

    def unescape(self, text: Column) -> Column:
        for first_char in reversed(self._rests_by_lead()):
            text = replace(text, lit(_char_reference(first_char)), lit(first_char))
        return text

    def _rests_by_lead(self) -> dict[str, list[str]]:
        suffixes: dict[str, list[str]] = {}
        for control in (ESCAPE, *self.controls):
            suffixes.setdefault(control[0], []).append(control[1:])
        return suffixes


class PartVisitor(ABC):
    """Builds an expression that dispatches on part type. Unknown types are treated as text."""

    def __init__(self, template: ChatTemplate):
        self.template = template

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


class RenderVisitor(PartVisitor):
    """Renders a part as escaped text or an attachment placeholder."""

    def text(self, part: Column) -> Column:
        return self.template.escape(part["text"])

    def image(self, part: Column) -> Column:
        return lit(self.template.placeholder.format("image"))

    def audio(self, part: Column) -> Column:
        return lit(self.template.placeholder.format("audio"))

    def document(self, part: Column) -> Column:
        return lit(self.template.placeholder.format("document"))


class TokenCountVisitor(PartVisitor):
    """Counts the tokens that a part's placeholder expands to; null for text.

    A missing or non-positive size counts as one patch, frame or page.
    """

    def text(self, part: Column) -> Column:
        return lit(None)

    def image(self, part: Column) -> Column:
        patch_size = self.template.patch_pixels
        return self._units(part["width"], patch_size) * self._units(
            part["height"], patch_size
        )

    def audio(self, part: Column) -> Column:
        return self._units(part["milliseconds"], self.template.audio_frame_milliseconds)

    def document(self, part: Column) -> Column:
        return self._units(part["pages"], 1) * self.template.tokens_per_page

    @staticmethod
    def _units(size: Column, unit_size: int) -> Column:
        return greatest(lit(1), ceil(size / unit_size))


def content_part(part_type: str, **fields: Column | str | int) -> Column:
    """Build a content part struct, for example ``content_part("text", text=F.col("text"))``."""
    if part_type not in PART_TYPES or not fields.keys() <= PART_SCHEMA.keys():
        raise ValueError(
            f"a part has a type among {PART_TYPES} and fields among {[*PART_SCHEMA]}"
        )
    values = fields | {"type": part_type}
    return struct(
        *(
            lit(values.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_SCHEMA.items()
        )
    )


def to_text_turns(df: DataFrame) -> DataFrame:
    """Convert rows of conv_id, turn, role and text into turns with a single text part."""
    parts = array(content_part("text", text=col("text")))
    return df.select("conv_id", "turn", "role", parts.alias("parts"))


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    segment_turns: int | None = None,
) -> DataFrame:
    """Apply the chat template to rows of conv_id, turn, role and parts, ignoring other columns.

    Returns conv_id, segment, text, loss_spans (start and length of the text parts of
    ``trained_role``), attachments (start, type, uri and tokens of each placeholder) and
    attachment_tokens. By default, each output row holds a whole conversation. Set ``segment_turns``
    to split large conversations: each range of that many turn numbers becomes a separate row,
    processed independently. Concatenating the segments in order gives the full conversation text.

    Every row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by
    role, then content. A null role, text or parts list is treated as empty. Rows with a null
    conv_id form one conversation. Empty input returns no rows.
    """
    segment = (
        floor(col("turn") / segment_turns) if segment_turns else lit(0).cast("long")
    )
    fragments = turns.select(
        struct("conv_id", segment.alias("segment")).alias("chat"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        _turn_fragments(template, trained_role).alias("fragments"),
    )
    turn_window = Window.partitionBy("chat").orderBy(
        asc_nulls_last("turn"), "role", "fragments"
    )
    cumulative_window = Window.partitionBy("chat").orderBy("turn", "pos")
    length = F.length("fragment.text").cast("long")
    with_offsets = (
        fragments.withColumn("turn", row_number().over(turn_window))
        .select("chat", "turn", posexplode("fragments").alias("pos", "fragment"))
        .filter(length > 0)
        .withColumns(
            {"length": length, "start": F.sum(length).over(cumulative_window) - length}
        )
        .select("chat", "start", "length", "fragment.*")
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct("start", *fields))))

    aggregates = {
        "text": array_join(collect_sorted(lit(True), "text")["text"], ""),
        "loss_spans": collect_sorted(col("trained"), "length"),
        "attachments": collect_sorted(isnotnull("tokens"), "type", "uri", "tokens"),
        "attachment_tokens": coalesce(F.sum("tokens"), lit(0)),
    }
    chats = with_offsets.groupBy("chat").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return chats.select("chat.*", *aggregates)


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into (role, text) structs, leaving attachments as placeholders."""

    def parse_turn(turn: Column) -> Column:
        body = substr(turn, lit(len(template.turn_start) + 1))
        role, content = (
            substring_index(body, template.role_end, count) for count in (1, -1)
        )
        return struct(
            template.unescape(role).alias("role"),
            template.unescape(content).alias("text"),
        )

    return transform(
        array_remove(split(text, _escape_regex(template.turn_end)), ""), parse_turn
    )


def extract_span_text(
    text: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract, concatenate and unescape the text covered by the spans.

    Seeking to a code point requires scanning from the start of the string. Splitting the text into
    fixed-size chunks once keeps the cost linear regardless of the number of spans.
    """

    def extract_span(chunks: Column, span: Column) -> Column:
        start, length = span["start"], span["length"]
        first, last = (
            floor(pos / PAGE_CHARS).cast("int") for pos in (start, start + length - 1)
        )
        chunk_text = array_join(
            transform(sequence(first, last), lambda i: get(chunks, i)), ""
        )
        return substr(
            chunk_text, (start % PAGE_CHARS + 1).cast("int"), length.cast("int")
        )

    chunked = array(regexp_extract_all(text, lit(f"(?s).{{1,{PAGE_CHARS}}}"), 0))
    span_texts = transform(
        chunked,
        lambda chunks: transform(spans, lambda span: extract_span(chunks, span)),
    )
    return template.unescape(array_join(flatten(span_texts), ""))


def audit_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Compute counts and checksums from formatted chats for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` are the length and hash of the text selected by the loss mask.
    """
    parsed = chats.select(
        "conv_id",
        parse_turns(col("text"), template).alias("turns"),
        extract_span_text(col("text"), col("loss_spans"), template).alias("trained"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _turn_fragments(template: ChatTemplate, trained_role: str) -> Column:
    """Build a turn's array of fragments: header, content parts and end marker."""

    def build_fragment(text: Column, part: Column, is_trained_role: Column) -> Column:
        token_count = TokenCountVisitor(template).visit(part)
        return struct(
            text.alias("text"),
            (is_trained_role & token_count.isNull()).alias("trained"),
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            token_count.alias("tokens"),
        )

    def build_marker(*texts: Column) -> Column:
        return array(build_fragment(concat(*texts), content_part("text"), lit(False)))

    role = col("role")
    renderer = RenderVisitor(template)
    content = transform(
        "parts", lambda p: build_fragment(renderer.visit(p), p, role == trained_role)
    )
    return concat(
        build_marker(
            lit(template.turn_start), template.escape(role), lit(template.role_end)
        ),
        coalesce(content, array()),
        build_marker(lit(template.turn_end)),
    )


def _escape_regex(text: str) -> str:
    """Escape ``text`` for literal matching in a Java regular expression."""
    return "".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text)


def _char_reference(character: str) -> str:
    return f"{ESCAPE}{ord(character)};"
