"""Spelling variants: words one edit apart, found by one-edit neighbourhoods over a reduced alphabet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

#: Longest runs of the letters of Western European languages.
LETTER_RUN = "[A-Za-zÀ-ÿ]+"
#: Letters share this many symbols. Fewer symbols make smaller neighbourhoods, but more different words look alike.
SYMBOLS = 6
MIN_LENGTH, MIN_COUNT = 6, 5
#: A variant's usual form is at least so many times as frequent.
DOMINANCE = 5


def letter_runs(documents: DataFrame, text_column: str = "text", min_length: int = 1) -> DataFrame:
    """One row for each run of at least ``min_length`` letters in the texts, as ``word`` with A-Z in lower case.

    The other columns but the text stay (one called ``word`` is replaced); NULL and empty texts give no rows.
    """
    lowered = F.translate(text_column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pattern = LETTER_RUN[:-1] + f"{{{min_length},}}"
    kept = [F.col(c) for c in documents.columns if c not in (text_column, "word")]
    return documents.select(*kept, F.explode(F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0))).alias("word"))


def reduced(word: Column | str, symbols: int = SYMBOLS) -> Column:
    """The word with every letter replaced by one of a few symbols, chosen by its code point."""
    column = F.col(word) if isinstance(word, str) else word
    places = F.sequence(F.lit(1), F.length(column))
    letters = F.transform(places, lambda i: F.chr(F.ascii(F.substr(column, i, F.lit(1))) % symbols + ord("a")))
    return F.when(F.length(column) > 0, F.array_join(letters, "")).otherwise("")


def neighbourhood(word: Column, symbols: int = SYMBOLS) -> Column:
    """The word itself and every string one deleted, replaced or inserted symbol away, each once."""
    size = F.length(word)
    places = F.sequence(F.lit(0), size)  # number of symbols left of the edit

    def edited(symbol: str, removed: int) -> Column:
        inside = F.filter(places, lambda i: i <= size - removed)
        return F.transform(inside, lambda i: F.concat(F.substr(word, F.lit(1), i), F.lit(symbol), F.substr(word, i + removed + 1)))

    letters = [chr(ord("a") + s) for s in range(symbols)]
    return F.array_distinct(F.concat(F.array(word), edited("", 1), *(edited(s, r) for s in letters for r in (0, 1))))


def near_words(vocabulary: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All ordered pairs (word, near) of a table of distinct words that are exactly one edit apart, with ``near_n``.

    ``vocabulary`` has word and n. Two words one edit apart have reduced forms at most one edit apart, so the
    neighbourhood of each distinct reduced form is joined with the reduced vocabulary, and the words behind each match
    are compared letter by letter. Every pair is met once in each direction.
    """
    words = stored(vocabulary.select("word", "n", reduced("word", symbols).alias("form")), "reduced-words")
    forms = words.select("form").distinct()
    around = forms.select("form", F.explode(neighbourhood(F.col("form"), symbols)).alias("near_form"))
    met = around.join(forms.withColumnRenamed("form", "near_form"), "near_form")
    others = words.select(F.col("form").alias("near_form"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = met.join(words.select("form", "word"), "form").join(others, "near_form")
    return pairs.filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for a table (word, form): the end of each chain of forms.

    Every step leads to a word several times as frequent, so chains are short and cannot close. Each round doubles
    the steps taken and is written before the next.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(steps.join(onward, "root", "left"), "word-roots")
        steps = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.filter(F.col("further").isNotNull()).isEmpty():
            return steps


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE, symbols: int = SYMBOLS) -> DataFrame:
    """Group the spellings of a table with one row for each occurrence of a ``word``.

    Words shorter than ``min_length`` code points or rarer than ``min_count`` are left out, NULLs too. Returns for each
    distinct word its ``form`` (the most frequent word one edit away, the first in code-point order among equals, if at
    least ``dominance`` times as frequent as the word, else NULL), its ``root`` (the last word on the chain of forms, the
    word itself without one), its count ``n``, the number of near words ``n_near``, and the form's count ``form_n``.
    Repeated rows are occurrences and count; an empty table gives an empty result; other columns are ignored.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, so that chains of forms end")
    counted = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.filter(F.col("n") >= min_count), "vocabulary")
    near = near_words(vocabulary, symbols).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    joined = vocabulary.join(near, "word", "left")
    dominant = -F.col("best.order") >= F.col("n") * dominance
    found = stored(joined.select(
        "word", F.when(dominant, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, -F.col("best.order")).alias("form_n")), "spelling")
    roots = _roots(found.filter(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
