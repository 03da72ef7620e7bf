"""Word and pattern matching in text. Word characters are letters, digits and underscores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_CHAR = r"[\p{L}\p{N}_]"
_NON_WORD_CHAR = r"[^\p{L}\p{N}_]"
_WORD_BOUNDARY = (
    rf"(?:(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?={_WORD_CHAR}))"
)


def contains_word(text: Column, term: Column) -> Column:
    """True if `text` contains the literal `term` with a word boundary at both ends."""
    escaped = F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    pattern = F.concat(
        F.lit(rf"{_WORD_BOUNDARY}\Q"), escaped, F.lit(rf"\E{_WORD_BOUNDARY}")
    )
    return text.contains(term) & F.regexp_like(text, pattern)


def inner_tokens(text: Column) -> Column:
    """Tokenize `text` into words and separators, omitting leading and trailing separators."""
    return F.regexp_extract_all(
        text,
        F.lit(rf"{_WORD_CHAR}++|(?<={_WORD_CHAR}){_NON_WORD_CHAR}++(?={_WORD_CHAR})"),
        0,
    )


def leading_tokens(term: Column, count: int) -> Column:
    """Return the prefix of `term` spanning its first `count` tokens (words and separators)."""
    return F.regexp_extract(
        term, rf"^(?:{_WORD_CHAR}++|{_NON_WORD_CHAR}++){{0,{count}}}", 0
    )


def split_characters(text: Column) -> Column:
    """Split `text` into code points. An empty string yields an empty array."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def is_regex(pattern: Column) -> Column:
    """True if `pattern` compiles with the Java regex engine that Spark uses."""
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return compiled.isNotNull()
