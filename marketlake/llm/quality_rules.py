"""Rules that tell clean prose from junk, by counts and by distribution.

All rules look at whole texts and use Spark's built-in functions only, row by
row, so judging a corpus is one scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.text import word_array

#: Shares of words that are these, in running text of each language.
COMMON_WORDS = {
    "en": {"the": 0.060, "of": 0.034, "and": 0.028, "to": 0.026, "a": 0.022, "in": 0.020,
           "is": 0.011, "that": 0.010, "it": 0.009, "for": 0.009, "was": 0.008, "with": 0.007},
    "de": {"der": 0.034, "die": 0.033, "und": 0.027, "in": 0.018, "den": 0.013, "von": 0.010,
           "zu": 0.010, "das": 0.010, "mit": 0.009, "ist": 0.009, "des": 0.008, "auf": 0.008},
    "fr": {"de": 0.050, "la": 0.030, "le": 0.026, "et": 0.022, "les": 0.020, "des": 0.017,
           "en": 0.014, "un": 0.012, "du": 0.011, "une": 0.010, "que": 0.010, "est": 0.009},
    "es": {"de": 0.058, "la": 0.037, "que": 0.030, "el": 0.027, "en": 0.026, "y": 0.025,
           "a": 0.018, "los": 0.015, "se": 0.012, "del": 0.011, "las": 0.010, "un": 0.010},
    "it": {"di": 0.035, "e": 0.028, "che": 0.021, "la": 0.021, "il": 0.019, "in": 0.014,
           "a": 0.014, "per": 0.013, "un": 0.012, "non": 0.010, "è": 0.010, "una": 0.009},
    "pt": {"de": 0.048, "a": 0.034, "o": 0.030, "que": 0.028, "e": 0.028, "do": 0.018,
           "da": 0.017, "em": 0.012, "um": 0.011, "os": 0.010, "para": 0.010, "não": 0.009},
    "nl": {"de": 0.050, "van": 0.028, "het": 0.025, "een": 0.023, "en": 0.022, "in": 0.019,
           "is": 0.012, "dat": 0.011, "op": 0.010, "te": 0.010, "met": 0.008, "voor": 0.008},
    "pl": {"w": 0.030, "i": 0.024, "na": 0.017, "z": 0.015, "się": 0.015, "nie": 0.014,
           "do": 0.012, "to": 0.011, "że": 0.010, "jest": 0.009, "o": 0.007, "a": 0.007},
    "ru": {"и": 0.034, "в": 0.030, "не": 0.016, "на": 0.015, "что": 0.011, "с": 0.010,
           "он": 0.008, "как": 0.008, "по": 0.008, "это": 0.007, "к": 0.006, "из": 0.006},
}
#: Shares of characters: lower-case and caseless letters, upper-case letters,
#: digits, white space, sentence marks, and everything else.
CHARACTERS = (0.790, 0.030, 0.010, 0.145, 0.024, 0.001)

#: Fewest words of a text that any verdict but "too short" needs.
LEAST_WORDS = 50
#: Words of a run that counts as repeated when the text has it again.
REPEAT_WINDOW = 3
#: Largest distances of clean text. A text of n words may be ``1 / sqrt(n)``
#: farther off, as the shares of a short text scatter that much by chance.
CHARACTER_DISTANCE = 0.12
WORD_DISTANCE = 0.20

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def run_hashes(words: Column, window: int) -> Column:
    """A hash of each run of ``window`` words, in order."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, window)]))
    return F.slice(hashes, F.lit(1), F.greatest(F.lit(0), F.size(words) - (window - 1)))


def repeated_places(runs: Column) -> Column:
    """The places of the runs that occur twice or more, in order.

    Most texts repeat no run, which counting the distinct ones tells; only the
    others have their runs sorted, so that equal ones lie together.
    """
    def repeats(placed: Column) -> Column:
        equal = lambda run, i: F.coalesce(F.get(placed, i)["run"] == run["run"], F.lit(False))
        return F.transform(F.filter(placed, lambda run, i: equal(run, i - 1) | equal(run, i + 1)), lambda run: run["i"])

    placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
    found = F.flatten(F.transform(F.array(placed), repeats))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(found)).otherwise(
        F.array().cast("array<int>"))


def covered_words(places: Column, window: int) -> Column:
    """How many words lie in runs of ``window`` words at these places."""
    return F.aggregate(F.transform(places, lambda at, i: F.least(
        F.coalesce(F.get(places, i + 1) - at, F.lit(window)), F.lit(window))),
        F.lit(0).cast("long"), lambda total, words: total + words)


def distance(counts: Column, total: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of counts from reference shares: 0 if equal, 1 if disjoint."""
    def term(count, q):
        p = count / total
        middle = (p + q) / 2
        return F.when(count > 0, p * F.log2(p / middle)).otherwise(0.0) + q * F.log2(q / middle)

    summed = F.aggregate(F.zip_with(counts, reference, term), F.lit(0.0), lambda total, x: total + x)
    return F.sqrt(F.greatest(F.lit(0.0), summed / 2))


def _array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _by_language(value) -> Column:
    chosen = F
    for name, listed in COMMON_WORDS.items():
        chosen = chosen.when(F.col("language") == name, value(listed))
    return chosen


def judge_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds counts, distances and a verdict to every row of ``docs``.

    Counts: ``n_words``; ``word_chars`` (characters in words); ``n_symbols``
    (characters of ``[#*$%&|<>]``); ``n_dup_lines`` (lines with a word that equal
    an earlier line); ``n_repeat_words`` (words in runs of three words that the
    text has twice or more). ``base_failed``: fewer than 50 words, or more than
    half of them repeated.

    ``character_distance`` and ``word_distance`` are Jensen-Shannon distances of
    the text's character classes and common words from running text, the latter
    in the language of ``COMMON_WORDS`` whose common words it has most of.
    ``kept`` is true if the base rules hold and neither distance is too large.

    A missing text counts as empty: counts 0, distances NULL, not kept. The new
    columns replace columns of the same names.
    """
    added = [*COUNTS, "base_failed", "character_distance", "word_distance", "kept"]
    own = [F.col(f"`{c}`") for c in docs.columns if c not in added or c == text]
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    # One select for each step, so that what a step finds is not worked out again.
    known = {w for listed in COMMON_WORDS.values() for w in listed}
    cased = sorted(known | {w.capitalize() for w in known})
    rows = docs.select(F.struct(*own).alias("row"), content.alias("text"), word_array(content).alias("words"))
    rows = rows.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        run_hashes(F.col("words"), REPEAT_WINDOW).alias("runs"),
        F.transform(F.filter("words", lambda w: w.isin(cased)), F.lower).alias("common"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length("text").alias("chars"), F.regexp_replace("text", r"[\p{Ll}\p{Lo}\p{M}]+", "").alias("rest"))
    count = lambda kind: F.length(F.regexp_replace("rest", f"[^{kind}]+", "")).cast("long")
    rows = rows.select(
        "*", repeated_places(F.col("runs")).alias("places"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        count("#*$%&|<>").alias("n_symbols"), (F.col("chars") - F.length("rest")).alias("lower"),
        count(r"\p{Lu}\p{Lt}").alias("upper"), count(r"\p{N}").alias("digits"),
        count(r"\s").alias("space"), count(r".,;:!?'\"()\-").alias("marks"),
        F.array_max(F.array(*[
            F.struct(F.size(F.filter("common", lambda w: w.isin(list(listed)))).alias("found"), F.lit(name).alias("name"))
            for name, listed in COMMON_WORDS.items()]))["name"].alias("language"))

    kinds = [F.col(c) for c in ("lower", "upper", "digits", "space", "marks")]
    rows = rows.select(
        "*", F.array(*kinds, F.col("chars") - sum(kinds[1:], kinds[0])).alias("characters"),
        F.transform(_by_language(_array), lambda word: F.size(F.filter("common", lambda w: w == word))).alias("listed"),
        _by_language(lambda listed: _array([*listed.values(), 1 - sum(listed.values())])).alias("shares"))
    unlisted = F.col("n_words") - F.aggregate("listed", F.lit(0), lambda total, x: total + x)
    rows = rows.select("*", F.concat(F.col("listed").cast("array<bigint>"), F.array(unlisted)).alias("word_counts"))
    rows = rows.withColumn("n_repeat_words", covered_words(F.col("places"), REPEAT_WINDOW))
    rows = rows.select(
        "row", *COUNTS,
        ((F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
        F.when(F.col("chars") > 0, distance(F.col("characters"), F.col("chars"), _array(CHARACTERS))).alias("character_distance"),
        F.when(F.col("n_words") > 0, distance(F.col("word_counts"), F.col("n_words"), F.col("shares"))).alias("word_distance"))
    chance = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    kept = (~F.col("base_failed") & (F.col("character_distance") <= CHARACTER_DISTANCE + chance)
            & (F.col("word_distance") <= WORD_DISTANCE + chance))
    # Generated columns stay as they are: a filter on them would otherwise be moved
    # below the steps above, with all of their work written out once for each use.
    verdict = F.struct(*added[:-1], F.coalesce(kept, F.lit(False)).alias("kept"))
    return rows.select("row", F.inline(F.array(verdict))).select("row.*", *added)
