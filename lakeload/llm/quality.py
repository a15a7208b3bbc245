"""Line-first cleaning, with built-in expressions only and without a shuffle.

Every line is held against punctuation, navigation and boilerplate rules and is removed if it breaks one. A
document is then rejected if that took too much of it, or if as a whole it is too short or too repetitive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.corpus import (
    WORD_PATTERN,
    let,
    total,
    text_or_empty,
    with_struct_fields,
    replace_text,
    extract_words,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 5

# Notices that pages carry whatever they are about.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "spdx-license-identifier",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "©",
)

# Labels of links and buttons, when they are all that a line holds.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "share",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "contact us",
    "back to top",
    "skip to content",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_MENU_SEPARATOR_PATTERN = r"[|»›•·]|\x20[>/]\x20"
_NOISE_PATTERN = r"[#*$%&<>{}~^]+|[!?]{2,}"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|\z)|[。！？।؟]"""


@dataclass(frozen=True)
class QualityRules:
    """The limits of the rules; a share is a number between 0 and 1."""

    max_separators_per_word: float = 0.15
    max_noise_per_word: float = 0.25
    max_boilerplate_chars: int = 300
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_lost_share: float = 0.4
    min_words: int = 10
    max_repeat_percent: int = 20


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text of each document, the verdict and the figures behind it.

    * Of the text as given: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a word that
      equal an earlier one), `n_repeat_words` (words in a five-word window that occurs twice) and
      `base_failed` (too few words, or too many of them repeated).
    * Of the line rules: `n_navigation_lines`, `n_boilerplate_lines` and `n_punctuation_lines`, a line
      counting for the first rule that it breaks; `clean_text`; and `lost_share`, the share of the lines'
      characters that went.
    * `kept`: the base did not fail and at most `max_lost_share` was lost. A value exactly at a limit passes.

    A null text is empty, has zeros throughout and is rejected. Each row is judged alone and whole, so
    repeated rows get equal verdicts and no other column matters. An empty corpus gives no rows, and
    columns with these names are replaced.
    """
    return with_struct_fields(docs, _assess_text(text_or_empty(), rules))


def keep_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The documents that `assess_quality` keeps, with their own columns and without their failing lines."""
    kept_text = let(
        _assess_text(text_or_empty(), rules),
        lambda verdict: F.when(verdict["kept"], verdict["clean_text"]),
    )
    kept = with_struct_fields(docs, F.struct(kept_text.alias("text"))).filter(
        F.col("text").isNotNull()
    )
    return replace_text(kept, F.col("text"), docs.columns)


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """The first of `LINE_RULES` that a line breaks, or null. A blank line breaks none.

    * navigation: it is a row of items between separators such as `|`, or just the label of a link.
    * boilerplate: it is short and holds a standard notice.
    * punctuation: no sentence ends in it, or it is littered with symbols and runs like `!!`.
    """

    def first_broken(words: Column) -> Column:
        def denser_than(pattern: str, per_word: float) -> Column:
            return F.regexp_count(line, F.lit(pattern)) > F.greatest(
                per_word * words, F.lit(1)
            )

        def holds_notice(lowered: Column) -> Column:
            return F.exists(
                F.lit(list(rules.boilerplate_phrases)).cast("array<string>"),
                lowered.contains,
            )

        label = "|".join(rf"\Q{label}\E" for label in rules.navigation_labels) or "(?!)"
        is_menu = denser_than(_MENU_SEPARATOR_PATTERN, rules.max_separators_per_word)
        is_short = F.length(line) <= rules.max_boilerplate_chars
        return (
            F.when(
                is_menu | line.rlike(rf"(?iu)\A\s*+(?:{label})[\s.…»>]*+\z"),
                "navigation",
            )
            .when(is_short & let(F.lower(line), holds_notice), "boilerplate")
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN)
                | denser_than(_NOISE_PATTERN, rules.max_noise_per_word),
                "punctuation",
            )
        )

    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" ")))
    return F.when(line.rlike(WORD_PATTERN), let(spaces + 1, first_broken))


def count_repeated_words(words: Column) -> Column:
    """How many words lie in a window of `REPEAT_WINDOW` words that occurs more than once."""

    def covered(starts: Column) -> Column:
        reach = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return total(reach)

    def twice(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
            )

        return let(F.sort_array(F.filter(ordered, has_twin)["start"]), covered)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def count(windows: Column) -> Column:
        ordered = F.sort_array(
            F.arrays_zip(windows.alias("window"), starts.alias("start"))
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), let(ordered, twice)
        )

    # Inside a loop `slice` copies the whole array every time, so the words are picked one by one.
    windows = F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + i] for i in range(REPEAT_WINDOW))
        ),
    )
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, let(windows, count)),
        F.lit(0).cast("long"),
    )


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def verdict(parts: Column) -> Column:
        base, cleaning = parts["base"], parts["cleaning"]
        too_repetitive = (
            100 * base["n_repeat_words"] > rules.max_repeat_percent * base["n_words"]
        )
        failed = (base["n_words"] < rules.min_words) | too_repetitive
        base_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        cleaning_names = (
            *(f"n_{rule}_lines" for rule in LINE_RULES),
            "lost_share",
            "clean_text",
        )
        return F.struct(
            *(base[name].alias(name) for name in base_names),
            failed.alias("base_failed"),
            (~failed & (cleaning["lost_share"] <= rules.max_lost_share)).alias("kept"),
            *(cleaning[name].alias(name) for name in cleaning_names),
        )

    def both(lines: Column) -> Column:
        base = let(extract_words(text), lambda words: _base_metrics(text, words, lines))
        judged = F.transform(
            lines,
            lambda line: F.struct(
                line.alias("line"), first_failed_rule(line, rules).alias("rule")
            ),
        )
        return F.struct(
            base.alias("base"), let(judged, _summarize_cleaning).alias("cleaning")
        )

    return let(let(F.split(text, "\n"), both), verdict)


def _base_metrics(text: Column, words: Column, lines: Column) -> Column:
    worded = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        let(worded, lambda each: F.size(each) - F.size(F.array_distinct(each)))
        .cast("long")
        .alias("n_dup_lines"),
        count_repeated_words(words).alias("n_repeat_words"),
    )


def _summarize_cleaning(judged: Column) -> Column:
    def characters(lines: Column) -> Column:
        return F.length(F.concat_ws("", lines["line"]))

    def breaking(rule: str) -> Column:
        return (
            F.size(F.filter(judged, lambda line: line["rule"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    removed = F.filter(judged, lambda line: line["rule"].isNotNull())
    return F.struct(
        *map(breaking, LINE_RULES),
        F.coalesce(
            F.try_divide(characters(removed), characters(judged)), F.lit(0.0)
        ).alias("lost_share"),
        F.concat_ws(
            "\n", F.filter(judged, lambda line: line["rule"].isNull())["line"]
        ).alias("clean_text"),
    )
