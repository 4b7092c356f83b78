"""Rewrite standard JSON to fit the size limits of Spark's parser.

The parser rejects an entire document if it contains a number of over 1,000 digits, a key of over
50,000 characters or over 1,000 levels of nesting, even in an unused field. These rewrites remove
all three without changing whether a document is well-formed. They run only on long documents that
the parser has rejected.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    flatten,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from chaintally.functions.strict_json import MAX_NUMBER_LENGTH, is_json_object

_MAX_NESTING_DEPTH = 100

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_VALID_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_VALUE_OR_SHORT_KEY_PATTERN = rf'"(?:[^"\\]|\\.){{0,5000}}+"|{_STRING_PATTERN}(?!\s*+:)'
# Each pattern resumes at the end of its previous match, so it never starts inside a string.
_LONG_DIGITS_PATTERN = (
    rf'(?s)\G((?:{_STRING_PATTERN}|[^"\d]++|\d{{1,300}}+(?!\d))*+\d{{300}})\d++'
)
_LONG_KEY_PATTERN = (
    rf'(?s)\G((?:[^"]++|{_VALUE_OR_SHORT_KEY_PATTERN})*+){_VALID_STRING_PATTERN}'
)
_BRACKET_SEGMENT_PATTERN = (
    r'(?s)(?:[\[\]{}]|\A)(?:"(?:[^"\\]++|\\.?)*+"?|[^"\[\]{}]++)*+'
)
_LAST_BRACE_PATTERN = r"\}[ \t\r\n]*+\z"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def _make_fragment(depth: Column, position: Column, text: Column) -> Column:
    return struct(depth.alias("level"), position.alias("place"), text.alias("text"))


def _split_by_depth(pieces: Column) -> Column:
    """Tag fragments with their nesting depth. A value nested too deeply leaves a 0 in its parent.

    A bracket's depth is derived from its index among all brackets and its index among brackets of
    the same type (opening or closing).
    """

    def filter_by_bracket(brackets: str) -> Column:
        return F.filter(
            pieces, lambda fragment: substring(fragment["text"], 1, 1).isin(*brackets)
        )

    def tag_opening(fragment: Column, index: Column) -> Column:
        return _make_fragment(
            2 * index + 2 - fragment["place"], fragment["place"], fragment["text"]
        )

    def tag_closing(fragment: Column, index: Column) -> Column:
        position = fragment["place"]
        text = fragment["text"]
        depth = position - 2 * index - 1
        terminator = _make_fragment(
            depth, position, concat(substring(text, 1, 1), lit(","))
        )
        placeholder = _make_fragment(
            depth - 1, position, concat(lit(" 0 "), substr(text, lit(2)))
        )
        unsplit = array(_make_fragment(depth, position, text))
        return when(
            depth > _MAX_NESTING_DEPTH, array(terminator, placeholder)
        ).otherwise(unsplit)

    closing_fragments = flatten(transform(filter_by_bracket("]}"), tag_closing))
    return concat(
        F.slice(pieces, 1, 1),
        transform(filter_by_bracket("[{"), tag_opening),
        closing_fragments,
    )


def _flatten_deep_values(text: Column) -> Column:
    """Move each deeply nested value, without its nested containers, to an extra array field."""

    def reassemble(fragments: Column) -> Column:
        deep = sort_array(
            F.filter(fragments, lambda x: x["level"] > _MAX_NESTING_DEPTH)
        )
        shallow = F.filter(fragments, lambda x: x["level"] <= _MAX_NESTING_DEPTH)
        zero_depth = transform(
            shallow, lambda x: _make_fragment(lit(0), x["place"], x["text"])
        )
        outer_json = array_join(sort_array(zero_depth)["text"], "")
        prefix = regexp_replace(outer_json, _LAST_BRACE_PATTERN, ',"_":[')
        flattened = concat(prefix, array_join(deep["text"], ""), lit("0]}"))
        return when(
            (size(deep) > 0) & outer_json.rlike(_LAST_BRACE_PATTERN), flattened
        ).otherwise(text)

    pieces = regexp_extract_all(
        concat(lit(" "), text), lit(_BRACKET_SEGMENT_PATTERN), 0
    )
    indexed = transform(
        pieces, lambda piece, position: _make_fragment(lit(0), position, piece)
    )
    return _let(_let(indexed, _split_by_depth), reassemble)


def rewrite_for_parser_limits(text: Column) -> Column:
    """Rewrite JSON text where needed so that parsing fails only on syntax, not on size limits."""
    shortened = regexp_replace(
        regexp_replace(text, _LONG_DIGITS_PATTERN, "$1"), _LONG_KEY_PATTERN, '$1"_"'
    )
    needs_rewrite = (octet_length(text) > MAX_NUMBER_LENGTH) & ~is_json_object(text)
    return when(needs_rewrite, _let(shortened, _flatten_deep_values)).otherwise(text)
