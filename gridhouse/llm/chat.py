"""Format conversations of typed content parts as training text, using only Spark built-ins."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridhouse.llm.corpus import text_or_empty

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

# Opening and closing turn markers for each role.
TURN_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}

PLACEHOLDERS = {
    kind: f"<|{kind}|>" for kind in ("image", "audio", "document", "unknown")
}


@dataclass(frozen=True)
class ChatTemplate:
    """Defines turn markers. Roles without dedicated markers use generic ones plus the role name."""

    markers: Mapping[str, tuple[str, str]] = field(default_factory=TURN_MARKERS.copy)
    before_role: str = "<|role|>"
    after_role: str = "<|content|>"
    after_content: str = "<|end|>"

    def escape(self, text: Column) -> Column:
        """Escape each special token's first character as a character reference, e.g. ``&#60;``.

        A partial token at the end of the text is also escaped, as the next part could complete it.
        """
        for char, reference in self._references().items():
            suffixes = [token[1:] for token in self._reserved() if token[0] == char]
            partials = {
                suffix[:length] for suffix in suffixes for length in range(len(suffix))
            }
            pattern = rf"{re.escape(char)}(?={_build_alternation(suffixes)}|{_build_alternation(partials)}\z)"
            text = F.regexp_replace(text, pattern, reference)
        return text

    def unescape(self, text: Column) -> Column:
        """Restore the characters replaced by ``escape``."""
        for char, reference in reversed(self._references().items()):
            text = F.replace(text, F.lit(reference), F.lit(char))
        return text

    def opening(self, role: Column) -> Column:
        """Return the opening turn marker for a role."""
        fallback = F.concat(
            F.lit(self.before_role), self.escape(role), F.lit(self.after_role)
        )
        return _look_up(
            role, {name: pair[0] for name, pair in self.markers.items()}, fallback
        )

    def closing(self, role: Column) -> Column:
        """Return the closing turn marker for a role."""
        closing_markers = {name: pair[1] for name, pair in self.markers.items()}
        return _look_up(role, closing_markers, F.lit(self.after_content))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of structs with ``role`` and ``text`` fields."""
        role_by_marker = {opening: name for name, (opening, _) in self.markers.items()}
        closing_markers = [
            self.after_content,
            *(closing for _, closing in self.markers.values()),
        ]
        fallback_pattern = (
            f"{re.escape(self.before_role)}(.*?){re.escape(self.after_role)}"
        )
        turn_pattern = f"(?s)({_build_alternation(role_by_marker)}|{fallback_pattern})(.*?){_build_alternation(closing_markers)}"
        groups = [
            F.regexp_extract_all(formatted, F.lit(turn_pattern), group_index).alias(
                name
            )
            for group_index, name in enumerate(("opening", "spelled", "content"), 1)
        ]
        return F.transform(
            F.arrays_zip(*groups),
            lambda match: F.struct(
                _look_up(
                    match.opening, role_by_marker, self.unescape(match.spelled)
                ).alias("role"),
                self.unescape(match.content).alias("text"),
            ),
        )

    def _controls(self) -> list[str]:
        role_markers = [marker for pair in self.markers.values() for marker in pair]
        return [
            *role_markers,
            self.before_role,
            self.after_role,
            self.after_content,
            *PLACEHOLDERS.values(),
        ]

    def _references(self) -> dict[str, str]:
        first_chars = ["&", *(token[0] for token in self._controls())]
        return {char: f"&#{ord(char)};" for char in first_chars}

    def _reserved(self) -> list[str]:
        return [*self._controls(), *self._references().values()]


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as text and computes its token count.

    Override a ``visit_`` method for models that count tokens differently. Text token counts are
    estimated from byte length. An attachment of unknown size counts as one placeholder token.
    """

    template: ChatTemplate = field(default_factory=ChatTemplate)
    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return ``text``, ``tokens``, ``kind`` and ``uri``. A null part type defaults to text."""
        kind = F.coalesce(part.type, F.lit("text"))
        rendered = (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.placeholder("unknown", F.lit(1)))
        )
        return rendered.withField("kind", kind).withField("uri", part.uri)

    def visit_text(self, part: Column) -> Column:
        """Escape a text part and estimate its token count from its byte length."""
        text = text_or_empty(part.text)
        token_count = F.ceil(F.octet_length(text) / self.bytes_per_token)
        return F.struct(
            self.template.escape(text).alias("text"), token_count.alias("tokens")
        )

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting one token per square patch."""
        patch_cols, patch_rows = (
            F.ceil(side / self.patch_pixels) for side in (part.width, part.height)
        )
        return self.placeholder("image", patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder with a token count based on duration."""
        return self.placeholder("audio", F.ceil(part.seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder with a token count based on page count."""
        return self.placeholder(
            "document", part.pages.cast("long") * self.tokens_per_page
        )

    def placeholder(self, kind: str, token_count: Column) -> Column:
        """Build a placeholder struct. Counts outside the positive 32-bit range default to 1."""
        valid_count = F.greatest(token_count.try_cast("int"), F.lit(1)).cast("long")
        return F.struct(
            F.lit(PLACEHOLDERS[kind]).alias("text"), valid_count.alias("tokens")
        )


def build_content_part(kind: str, **values: Column) -> Column:
    """Build a content part struct of the given type. Omitted ``PART_FIELDS`` are null."""
    provided = {"type": F.lit(kind), **values}
    fields = PART_FIELDS.items()
    return F.struct(
        *(
            provided.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in fields
        )
    )


def format_chats(
    messages_df: DataFrame,
    visitor: PartVisitor | None = None,
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``. Other columns are ignored.

    Returns one row per ``conv_id`` and ``segment`` (a range of turn numbers), so a very long
    conversation is not aggregated in a single task. Concatenating its segments in order gives
    the full text. Each row has ``formatted``, ``n_tokens`` (one token per marker), ``loss_spans``
    covering the text of ``trained_role`` without markers or placeholders, and ordered
    ``attachments``, each with its placeholder's span, ``turn``, ``kind``, ``uri`` and ``tokens``.
    Spans are 0-based, end-exclusive code point offsets.

    A null role, text or parts array is treated as empty. Null IDs form one conversation, and null
    turns come last, in a null segment. Rows with duplicate turn numbers are all kept, ordered by
    role and content. Empty input returns no rows.
    """
    visitor = visitor or PartVisitor()
    role = text_or_empty("role")
    turns_df = messages_df.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_segment).alias("segment"),
        "turn",
        role.alias("role"),
        F.transform(
            F.coalesce("parts", F.array()), lambda part: visitor.visit(part)
        ).alias("body"),
    )
    segment_window = Window.partitionBy("conv_id", "segment")
    opening = visitor.template.opening(role)
    closing = visitor.template.closing(role)
    pieces_df = (
        turns_df.withColumn(
            "turn_no",
            F.row_number().over(
                segment_window.orderBy(F.asc_nulls_last("turn"), "role", "body")
            ),
        )
        .withColumn(
            "body", F.concat(_marker_pieces(opening), "body", _marker_pieces(closing))
        )
        .select("*", F.posexplode("body").alias("piece_no", "piece"))
        .select("conv_id", "segment", "turn", "role", "turn_no", "piece_no", "piece.*")
        .withColumn(
            "end",
            F.sum(F.length("text")).over(segment_window.orderBy("turn_no", "piece_no")),
        )
        .withColumn("start", F.col("end") - F.length("text"))
        .filter("start < end")
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("start", "end", *fields)))
        )

    kind = F.col("kind")
    return pieces_df.groupBy("conv_id", "segment").agg(
        F.array_join(collect_sorted(F.lit(True), "text").text, "").alias("formatted"),
        F.sum("tokens").alias("n_tokens"),
        collect_sorted((kind == "text") & (F.col("role") == trained_role)).alias(
            "loss_spans"
        ),
        collect_sorted(kind != "text", "turn", "kind", "uri", "tokens").alias(
            "attachments"
        ),
    )


def extract_loss_text(template: ChatTemplate) -> Column:
    """Return the concatenated, unescaped text covered by a formatted row's loss mask."""
    formatted = F.col("formatted")
    texts = F.transform(
        "loss_spans",
        lambda span: template.unescape(
            formatted.substr(span.start + 1, span.end - span.start)
        ),
    )
    return F.array_join(texts, "")


def _marker_pieces(marker: Column) -> Column:
    """Wrap a marker in a single-element array of structs with a null ``kind``."""
    null_str = F.lit(None).cast("string")
    fields = {
        "text": marker,
        "tokens": F.lit(1).cast("long"),
        "kind": null_str,
        "uri": null_str,
    }
    return F.array(F.struct(*(value.alias(name) for name, value in fields.items())))


def _look_up(key: Column, mapping: Mapping[str, str], default: Column) -> Column:
    return F.coalesce(
        *(F.when(key == name, value) for name, value in mapping.items()), default
    )


def _build_alternation(strings: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, sorted(strings)))})"
