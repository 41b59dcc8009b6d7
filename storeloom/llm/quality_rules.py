"""Rule-based quality filter: clean each line, then judge what is left of the document."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
HAS_WORD = r"[^\x20\x09-\x0D]"
#: Words in a window whose repetition counts.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30  # hundredths of the words
MOST_LOST = 50  # hundredths of the characters in words

#: A line of text ends like a sentence, with closing quotes or brackets at most after it.
SENTENCE_END = r"""[.!?:;,…。！？]["'’”»)\]*_]*[\x20\x09-\x0D]*$"""
#: A sentence that ends inside a line, and the words from which such a line needs no end of its own.
SENTENCE_INSIDE = r"[.!?…。！？][\x20\x09]"
LONG_LINE = 12
#: Marks that separate the entries of menus and link lists.
SEPARATORS = r"[\x20\x09][|»›•·>][\x20\x09]"
#: Two or more marks in a row, as in decorated or broken text; ellipses and dashes are not meant.
MARK_RUNS = r"[!-,/:-@\[-`{-~]{2,}"
#: Phrases of page furniture; a line that holds one and has few other words goes.
BOILERPLATE = (
    r"(?i)\b(cookie policy|accept (all )?cookies|privacy policy|terms of (use|service)|all rights reserved|"
    r"click here|read more|sign (in|up)|log in|subscribe|enable javascript|skip to content|share this)\b"
)
BOILERPLATE_WORDS = 12


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside a window of eight that occurs twice or more, its first occurrence included."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(at: Column) -> Column:
            same = lambda i, j: F.get(at, i)["h"] == F.get(at, j)["h"]
            twice = lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))
            return F.sort_array(F.transform(F.filter(at, twice), lambda x: x["i"]))

        none = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        add = lambda a, i: F.struct(
            (a["total"] + i + WINDOW - F.greatest(a["end"], i)).alias("total"), (i + WINDOW).alias("end")
        )
        return F.aggregate(_given(placed, starts), none, add, lambda a: a["total"])

    def of(words: Column) -> Column:
        each = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
        some = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
        return F.when(F.size(words) > WINDOW, _given(each, some)).otherwise(0)

    return _given(words, of)


def _word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, WHITE, ""))


def keep_line(line: Column) -> Column:
    """Whether a line reads like text: it ends like a sentence and is no menu, decoration or page furniture."""
    words = F.size(F.split(F.trim(line), WHITE))
    prose = line.rlike(SENTENCE_END) | ((words >= LONG_LINE) & line.rlike(SENTENCE_INSIDE))
    menu = F.regexp_count(line, F.lit(SEPARATORS)) * 4 >= words
    marked = F.regexp_count(line, F.lit(MARK_RUNS)) * 4 >= words
    furniture = (words <= BOILERPLATE_WORDS) & line.rlike(BOILERPLATE)
    return prose & ~menu & ~marked & ~furniture


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measure and clean each row of ``docs`` (doc_id, text, ...).

    Returns one row per row of ``docs``:

    * ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line of the text
    * ``n_repeat_words``: words in windows of eight words that occur twice or more
    * ``base_failed``: under 20 words, or over 30 hundredths of them in such windows
    * ``clean_text``: the lines that pass :func:`keep_line`
    * ``kept``: not ``base_failed``, and half of the characters in words at least are
      in the lines that passed

    A null or blank text has no words and is not kept. Repeated rows are judged alike.
    Columns other than doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, WHITE))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(HAS_WORD))
    measured = docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _word_chars(F.col("text")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", keep_line), "\n").alias("clean_text"),
    )
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    judged = measured.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)
    enough = 100 * _word_chars(F.col("clean_text")) >= (100 - MOST_LOST) * F.col("word_chars")
    return judged.withColumn("kept", ~F.col("base_failed") & enough)
