"""Quality rules that clean a document line by line before they judge it as a whole.

Every line is tested for noisy punctuation, navigation and boilerplate. Lines that fail are
removed, and a document that loses too much of its text is rejected. All work is done by
SQL functions inside each row, so there is no shuffle and a long text costs its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.shared import named, one_space, without, words

SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as a repeat when found again in the same text; hashed as 1 + 1 + 2 + 4.
WINDOW = 8
#: Words of a line that are searched together for repeats; the longer a text, the fewer of its words are new.
LINE_WINDOW = 256
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A document is rejected if less than this share of its word characters is left.
MIN_KEPT_SHARE = 0.5

#: Phrases that mark a short line as boilerplate, in lower case.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "click here", "cookie policy", "enable javascript",
    "log in to", "lorem ipsum", "privacy policy", "read more", "sign up for", "subscribe to our",
    "terms of service", "terms of use",
)

def _count(line: Column, characters: str) -> Column:
    return F.length(line) - F.length(without(line, characters))


def _few_words(line: Column) -> Column:
    """Whether at most a third of the words are distinct in most windows of LINE_WINDOW words.

    The windows cover the whole line; the last one reaches back to be as long as the others.
    """
    few = "3 * size(array_distinct({0})) <= size({0})"
    window = f"slice(w, least(i * {LINE_WINDOW}, size(w) - {LINE_WINDOW}) + 1, {LINE_WINDOW})"
    windows = f"transform(sequence(0, (size(w) - 1) div {LINE_WINDOW}), i -> {window})"
    most = f"transform(array({windows}), s -> 2 * size(filter(s, v -> {few.format('v')})) > size(s))[0]"
    return F.call_function("transform", F.array(F.split(line, " ")), F.expr(
        f"w -> case when size(w) <= {LINE_WINDOW} then {few.format('w')} else {most} end"))[0]


def _failed(line: Column) -> Column:
    """Whether a line fails the punctuation, the navigation or the boilerplate rule."""
    size = F.length(line)
    # Decoration instead of sentences: many symbols or exclamation marks. One or two are a heading, a list
    # item or an exclamation, however short the line is.
    many = lambda n: (n >= 3) & (10 * n > size)
    punctuation = named(_count(line, "#*$%&<>"), many) | named(_count(line, "!"), many)
    # Menus and tables: short entries between bars, or the same few words again and again.
    navigation = (25 * _count(line, "|") > size) | ((size >= 40) & _few_words(line))
    # A sentence may begin like a link, but then it goes on.
    phrase = 3 * F.length(F.regexp_extract(F.lower(line), "|".join(BOILERPLATE), 0)) > size
    return punctuation | navigation | ((size <= 120) & phrase)


def clean_text(text: Column) -> Column:
    """The text without the lines that fail a rule; lines without a word stay. Null gives ''."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.array_join(F.filter(lines, lambda line: ~_failed(line) | ~line.rlike("[^ \\t-\\r]")), "\n")


def repeated_words(word_list: Column) -> Column:
    """Words covered by WINDOW-word windows that occur twice or more, the first one included."""
    # transform() over a one-element array names a value, so that it is computed once. A window's
    # hash is the exclusive or of its words' hashes, each shifted by its place in the window.
    pair = "transform(sequence(0, size({0}) - {1} - 1), i -> shiftleft({0}[i], {1}) ^ {0}[i + {1}])"
    starts = f"transform(array({pair.format('g', 1)}), a -> transform(array({pair.format('a', 2)}), b -> {pair.format('b', 4)})[0])[0]"
    covered = f"""
        transform(array(array_sort(transform(h, (x, i) -> struct(x as x, i as i)))), s ->
          transform(array(array_sort(transform(
              filter(s, (e, j) -> e.x = get(s, j - 1).x or e.x = get(s, j + 1).x), e -> e.i))), p ->
            aggregate(transform(p, (a, k) -> least({WINDOW}, coalesce(get(p, k + 1) - a, {WINDOW}))),
                      0L, (total, n) -> total + n))[0])[0]"""
    repeats = f"""transform(array(transform(w, x -> xxhash64(x))), g -> transform(array({starts}), h ->
        case when size(array_distinct(h)) = size(h) then 0L else {covered} end)[0])[0]"""
    counted = F.call_function("transform", F.array(word_list), F.expr(
        f"w -> case when size(w) > {WINDOW} then {repeats} else 0L end"))
    return counted[0]


def _solid(text: Column) -> Column:
    """Number of code points inside words."""
    return F.length(without(one_space(text), " ")).cast("bigint")


def measure_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its measures, its cleaned text and the verdict.

    Returns the id, n_words, word_chars (code points inside words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words, base_failed (under MIN_WORDS
    words, or over MAX_REPEAT_PERCENT of them repeated), clean_text, and kept: not base_failed,
    and at least MIN_KEPT_SHARE of the word characters are in lines that pass. A null text counts
    as empty and fails; repeated rows and ids are judged row by row; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = (
        documents.select(F.col(id_col).alias("_id"), text.alias("_text"), words(text).alias("_words"))
        .select(
            "_id", F.size("_words").cast("bigint").alias("n_words"), _solid(F.col("_text")).alias("word_chars"),
            _count(F.col("_text"), SYMBOLS).cast("bigint").alias("n_symbols"),
            named(F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
                  lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            repeated_words(F.col("_words")).alias("n_repeat_words"), clean_text(F.col("_text")).alias("clean_text")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    enough = _solid(F.col("clean_text")) >= MIN_KEPT_SHARE * F.col("word_chars")
    return measured.select(
        F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & enough).alias("kept"), "clean_text")


def keep_clean_documents(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass, with their failed lines removed; columns stay as they are.

    n_chars, where there is such a column, is set to the length of the cleaned text.
    """
    judged = measure_documents(documents.withColumn("_row", F.struct(*documents.columns)), "_row", text_col)
    changed = {text_col: F.col("clean_text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.length("clean_text").cast(documents.schema["n_chars"].dataType)
    return judged.filter("kept").select(
        *[changed.get(c, F.col("_row").getField(c)).alias(c) for c in documents.columns])
