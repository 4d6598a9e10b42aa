"""Word, symbol and repetition counts for text, computed in SQL expressions without a shuffle."""

from collections.abc import Callable
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from meterhouse.llm.frames import let

_SYMBOLS = r"#*$%&|<>"
_WINDOW_WORDS = 3
_POSITION_BITS = 30


def text_counts(rows: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the following counts, which are all 0 for null text.

    - ``n_words``: runs of characters other than ASCII whitespace
    - ``word_chars``: code points in those words
    - ``n_symbols``, ``n_capitals``, ``n_digits``: characters in ``#*$%&|<>``, A-Z and 0-9
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line
    - ``n_repeat_words``: words inside any three-word window that occurs at least twice
    """
    other_columns = [name for name in rows.columns if name != "text"]
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")

    def count_characters(characters: str) -> Column:
        return length(_keep_characters(col("marks"), characters))

    rows = _with_columns_no_inline(
        rows,
        marks=_keep_characters(text, _SYMBOLS + ascii_uppercase + digits),
        pieces=split(regexp_replace(text, r"[\x09-\x0D]", " "), " "),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    )
    rows = _with_columns_no_inline(
        rows, words=array_remove("pieces", ""), n_spaces=size("pieces") - 1
    )
    rows = _with_columns_no_inline(rows, windows=sort_array(_hash_windows(words)))
    counts = {
        "n_words": size(words),
        "word_chars": length(text) - col("n_spaces"),
        "n_symbols": count_characters(_SYMBOLS),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words, col("windows")),
        "n_lines": size(lines),
        "n_capitals": count_characters(ascii_uppercase),
        "n_digits": count_characters(digits),
    }
    rows = _with_columns_no_inline(
        rows, **{name: count.cast("long") for name, count in counts.items()}
    )
    return rows.select(*other_columns, *counts)


def _keep_characters(text: Column, characters: str) -> Column:
    """Keep only ``characters``. Explicitly listed characters match in one lookup, unlike ranges."""
    return regexp_replace(text, f"[^{characters}]++", "")


def _with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that the optimizer cannot inline their expressions."""
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def _hash_windows(words: Column) -> Column:
    """Encode each window as a long: its hash in the high bits and its position in the low bits."""

    def encode_window(last_word: Column, position: Column) -> Column:
        window_hash = xxhash64(
            get(words, position), get(words, position + 1), last_word
        )
        return shiftleft(window_hash, _POSITION_BITS).bitwiseOR(position)

    return transform(F.slice(words, _WINDOW_WORDS, size(words)), encode_window)


def _count_words_in_repeated_windows(words: Column, sorted_windows: Column) -> Column:
    """Count words in repeated windows, verifying hash matches by text to rule out collisions."""

    def decode_window(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        window = array_join(F.slice(words, position + 1, _WINDOW_WORDS), " ")
        return struct(window.alias("window"), position.alias("position"))

    def count_covered_words(positions: Column) -> Column:
        word_counts = transform(
            positions,
            lambda position, i: least(
                get(positions, i + 1) - position, lit(_WINDOW_WORDS)
            ),
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    candidates = _filter_adjacent_matches(
        sorted_windows,
        lambda a, b: shiftrightunsigned(a.bitwiseXOR(b), _POSITION_BITS) == 0,
    )
    repeated = let(
        sort_array(transform(candidates, decode_window)),
        lambda ordered: _filter_adjacent_matches(
            ordered, lambda a, b: a["window"] == b["window"]
        ),
    )
    return let(sort_array(repeated["position"]), count_covered_words)


def _filter_adjacent_matches(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    return F.filter(
        values,
        lambda x, i: is_match(x, get(values, i - 1)) | is_match(x, get(values, i + 1)),
    )
