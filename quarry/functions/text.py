"""Column expressions for cutting text into words, tokens and lines.

All are built from JVM functions (``regexp_extract_all``, ``split``, higher-order
``filter``/``transform``), so tokenising never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The classifier's stop words: 28 entries, alphabetical.  'form' is in the list
# and 'from' is not; the list is kept as the classifier has always used it.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "form", "have", "if", "in",
    "is", "it", "my", "not", "of", "on", "or", "that", "the", "they", "this", "to", "was", "with",
)

# A word piece: a maximal run of ASCII letters, ASCII digits and underscore.
# Accented and other non-ASCII letters separate pieces.
WORD_PIECE_PATTERN = r"[A-Za-z0-9_]+"
# Whitespace that separates words in the inverted index (space, \t, \n, \r, \f, \v).
WHITESPACE_PATTERN = r"[ \t\n\r\f\x0B]+"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text: str | Column) -> Column:
    """Lower-cased word pieces of a text, in order (``array<string>``)."""
    pieces = F.regexp_extract_all(_c(text), F.lit(WORD_PIECE_PATTERN), 0)
    return F.transform(pieces, F.lower)


def drop_digit_pieces(pieces: Column) -> Column:
    """Pieces without any ASCII digit ('b2b' and '3rd' are dropped whole)."""
    return F.filter(pieces, lambda p: ~p.rlike("[0-9]"))


def corpus_tokens(text: str | Column) -> Column:
    """Word pieces without digit-bearing ones; stop words and short pieces kept."""
    return drop_digit_pieces(split_words(text))


def filter_tokens(pieces: Column, stop_words=STOP_WORDS, min_length: int = 2) -> Column:
    """Drop pieces with a digit, stop words and pieces shorter than ``min_length``.

    Order and repeats are kept (``array_except`` would remove repeats).
    """
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(
        pieces,
        lambda p: ~p.rlike("[0-9]") & ~F.array_contains(stops, p) & (F.length(p) >= min_length),
    )


def whitespace_words(text: str | Column) -> Column:
    """Maximal runs of non-whitespace characters, exactly as written."""
    return F.filter(F.split(_c(text), WHITESPACE_PATTERN, -1), lambda w: w != "")


def text_lines(text: str | Column) -> Column:
    """Lines of a text: split at newlines; a trailing newline adds no empty
    line and an empty text has no lines."""
    t = _c(text)
    trimmed = F.when(t.endswith("\n"), F.substr(t, F.lit(1), F.length(t) - 1)).otherwise(t)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "\n", -1))


def path_component(path: str | Column, index: int) -> Column:
    """Component ``index`` of a '/'-separated path (negative counts from the end)."""
    return F.element_at(F.split(_c(path), "/", -1), index)


def label_from_path(path: str | Column) -> Column:
    """The name of a file's parent directory."""
    return path_component(path, -2)


def decoded_parent(path: str | Column) -> Column:
    """The parent directory name of a percent-encoded file path (as whole-file
    reads return them), decoded; a literal '+' stays '+'."""
    raw = path_component(path, -2)
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
