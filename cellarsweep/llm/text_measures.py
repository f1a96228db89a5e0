"""Counts that describe a text's form, as built-in expressions that need no shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarsweep.functions.columns import let
from cellarsweep.llm.columns import WORD_PATTERN

# A power of two, since window hashes are built by doubling.
WINDOW_WORDS = 8


def _count_characters(text: Column, character_class: str) -> Column:
    runs = F.regexp_extract_all(text, F.lit(f"{character_class}+"), 0)
    return F.length(F.array_join(runs, ""))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_consecutive_duplicates(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, place: word == F.get(words, place - 1)))


def _double_window_hashes(hashes: Column, span: int) -> Column:
    """From hashes of the runs of ``span`` words, those of the runs of twice as many."""

    def join_halves(runs: Column) -> Column:
        count = F.size(runs) - span
        halves = F.slice(runs, 1, count), F.slice(runs, span + 1, count)
        return F.zip_with(*halves, lambda first, second: F.xxhash64(first, second))

    return let(hashes, join_halves)


def _window_hashes(words: Column) -> Column:
    hashes, span = words, 1
    while span < WINDOW_WORDS:
        hashes = _double_window_hashes(hashes, span)
        span = 2 * span
    return hashes


def _repeated_window_starts(words: Column, hashes: Column) -> Column:
    """Where the windows start whose very words occur again, in ascending order."""

    def window(window_hash: Column, start: Column) -> Column:
        content = F.concat_ws(
            " ", *(words[start + step] for step in range(WINDOW_WORDS))
        )
        return F.struct(
            window_hash.alias("hash"), content.alias("content"), start.alias("start")
        )

    def with_equal_neighbour(windows: Column) -> Column:
        def repeats(own: Column, place: Column) -> Column:
            before, after = (
                F.get(windows, place + step)["content"] for step in (-1, 1)
            )
            return (own["content"] == before) | (own["content"] == after)

        return F.sort_array(F.filter(windows, repeats)["start"])

    return let(F.sort_array(F.transform(hashes, window)), with_equal_neighbour)


def _count_covered_words(starts: Column) -> Column:
    def until_next(start: Column, place: Column) -> Column:
        return F.least(F.get(starts, place + 1) - start, F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, until_next), F.lit(0), lambda total, new: total + new
    )


def _count_repeated_window_words(words: Column) -> Column:
    # Distinct hashes prove that no window repeats, so most texts never build their windows.
    def count(hashes: Column) -> Column:
        return F.when(
            _count_duplicates(hashes) > 0,
            let(_repeated_window_starts(words, hashes), _count_covered_words),
        )

    counted = F.when(F.size(words) > WINDOW_WORDS, let(_window_hashes(words), count))
    return F.coalesce(counted, F.lit(0))


def compute_text_measures(text: Column) -> Column:
    """Select this to get eight counts of a whole ``text``, which must not be null.

    ``n_words`` and ``word_chars`` are its words and their code points. ``n_symbols`` counts the
    characters ``#*$%&|<>`` and ``n_capitals`` the upper-case letters. ``n_lines`` counts the lines
    with a word, and ``n_dup_lines`` those of them that equal an earlier line. ``n_repeat_words``
    counts the words inside any window of eight words that occurs twice or more, and ``n_stutters``
    those that equal the word before them.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def measure(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts["words"]),
            "word_chars": F.length(F.array_join(parts["words"], "")),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_lines": F.size(parts["lines"]),
            "n_dup_lines": _count_duplicates(parts["lines"]),
            "n_repeat_words": _count_repeated_window_words(parts["words"]),
            "n_stutters": _count_consecutive_duplicates(parts["words"]),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    parts = F.struct(words.alias("words"), lines.alias("lines"))
    # As a generator this runs once per row, however often later steps mention its columns.
    return F.inline(F.transform(F.array(parts), measure))
