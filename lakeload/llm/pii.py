"""Personal data in texts, found with built-in expressions only and without a shuffle.

A recognizer's pattern proposes spans, its validator (a checksum where the kind has one) confirms them, and
the words next to a span raise or lower its score. The patterns neither backtrack nor recurse over long runs
of digits or letters, so the time is linear in the length of a text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.corpus import (
    let,
    total,
    text_or_empty,
    with_struct_fields,
    replace_text,
)
from lakeload.llm.spans import mask_spans, find_matches, with_context

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check digit of payment cards: every second digit from the right is doubled and cross-summed."""

    def weighted(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return total(F.transform(F.split(F.reverse(digits), ""), weighted)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The check digits of an IBAN: with its first four characters moved last and A as 10, it leaves 1."""

    def append(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            F.when(code <= ord("9"), remainder * 10 + code - ord("0")).otherwise(
                remainder * 100 + code - ord("A") + 10
            )
            % 97
        )

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), append) == 1


def _validate_with_length(
    compact: Column, shortest: int, longest: int, check: Callable[[Column], Column]
) -> Column:
    return let(
        compact,
        lambda value: F.when(
            F.length(value).between(shortest, longest), check(value)
        ).otherwise(False),
    )


def _is_card(value: Column) -> Column:
    return _validate_with_length(extract_digits(value), 16, 19, passes_luhn)


def _is_short_card(value: Column) -> Column:
    return _validate_with_length(extract_digits(value), 13, 15, passes_luhn)


def _is_iban(value: Column) -> Column:
    return _validate_with_length(F.replace(value, F.lit(" ")), 15, 34, passes_mod_97)


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(extract_digits(value)).between(8, 15)


def _is_routing_number(value: Column) -> Column:
    """The check of a US bank routing number, whose digits are weighted 3, 7, 1 in turn."""
    weights = F.array(F.lit(3), F.lit(7), F.lit(1))
    return (
        total(
            F.transform(
                F.split(value, ""), lambda digit, i: digit.cast("int") * weights[i % 3]
            )
        )
        % 10
        == 0
    )


def _is_ssn(value: Column) -> Column:
    """No US social security number has an area of 000, 666 or 900 and above, or a part of zeros."""
    return ~value.rlike(r"\A(?:000|666|9)|-00-|-0000\z")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    `score` is that of a confirmed span on its own. `supported_by` and `doubted_by` are lower-case words
    that make the kind more or less likely. Only texts that match `hint`, which every match of `pattern`
    must contain, are searched.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    confirms: Callable[[Column], Column] | None = None
    supported_by: tuple[str, ...] = ()
    doubted_by: tuple[str, ...] = ()


_DIGIT_PATTERN = "[0-9]"
_DIGIT_GROUPS_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"

# Words that tend to stand next to each kind of value.
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_WORDS = ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta")
_OTHER_NUMBER_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "version")

# Kinds whose form is evidence enough: even a doubted span reaches `MIN_SCORE`.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        score=0.8,
        supported_by=("email", "mail", "contact", "reply", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=_DIGIT_PATTERN,
        score=0.7,
        confirms=_is_ip,
        supported_by=("ip", "address", "host", "server", "client", "login"),
        doubted_by=("version", "release", "build", "section"),
    ),
    Recognizer(
        "card",
        _DIGIT_GROUPS_PATTERN,
        _DIGIT_PATTERN,
        0.7,
        _is_card,
        _CARD_WORDS,
        _OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _DIGIT_PATTERN,
        0.7,
        _is_phone,
        _PHONE_WORDS,
        _OTHER_NUMBER_WORDS,
    ),
)

# Further kinds. Except for the IBAN they look like many other numbers, and need a supporting word.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}"
        r"(?:\x20?[0-9][A-Z0-9]{0,2}|[A-Z]{1,3})?(?![A-Za-z0-9])",
        hint=_DIGIT_PATTERN,
        score=0.8,
        confirms=_is_iban,
        supported_by=_BANK_WORDS,
    ),
    Recognizer(
        "short_card",
        _DIGIT_GROUPS_PATTERN,
        _DIGIT_PATTERN,
        0.3,
        _is_short_card,
        _CARD_WORDS,
        _OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint=_DIGIT_PATTERN,
        score=0.3,
        confirms=_is_ssn,
        supported_by=("ssn", "social security", "taxpayer"),
        doubted_by=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        _DIGIT_PATTERN,
        0.2,
        _is_routing_number,
        ("routing", "aba"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+-])(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        hint=_DIGIT_PATTERN,
        score=0.3,
        supported_by=_PHONE_WORDS,
        doubted_by=_OTHER_NUMBER_WORDS,
    ),
)

RECOGNIZERS = CORE_RECOGNIZERS + EXTRA_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `personal_data`: the spans (`kind`, `start`, `end`, `score`) that score at least `min_score`.

    They are ordered by recognizer, then by start. Spans of one kind never overlap; those of different
    kinds may, and all stay. A null or empty text has none, and each row is judged alone, so repeated rows
    get equal spans and no other column matters. An empty corpus gives no rows, and an existing
    `personal_data` column is replaced.
    """
    return with_struct_fields(
        docs,
        F.struct(
            personal_data(text_or_empty(), recognizers, min_score).alias(
                "personal_data"
            )
        ),
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """The same rows and columns, with each span replaced by a mask such as `[EMAIL]`. Null stays null."""
    spans = personal_data(text_or_empty(), recognizers, min_score)
    return replace_text(docs, mask_spans(F.col("text"), spans), docs.columns)


def personal_data(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """The spans of `find_personal_data` as an expression."""
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))

    def all_kinds(hinted: Column) -> Column:
        searched = (
            F.when(hinted[hints.index(each.hint)], text).otherwise("")
            for each in recognizers
        )
        return F.concat(*map(_scored_spans, searched, recognizers))

    spans = let(F.array(*map(text.rlike, hints)), all_kinds)
    return F.filter(spans, lambda span: span["score"] >= min_score)


def _scored_spans(text: Column, recognizer: Recognizer) -> Column:
    proposed = find_matches(text, recognizer.pattern)
    if recognizer.confirms:
        proposed = F.filter(proposed, lambda match: recognizer.confirms(match["value"]))

    def score(context: Column) -> Column:
        support = CONTEXT_BONUS * _contains_any_word(
            context, recognizer.supported_by
        ).cast("int")
        doubt = CONTEXT_PENALTY * _contains_any_word(
            context, recognizer.doubted_by
        ).cast("int")
        return F.round(F.least(recognizer.score + support - doubt, F.lit(1.0)), 6)

    def scored(match: Column) -> Column:
        context = F.lower(F.concat_ws(" ", match["before"], match["after"]))
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            let(context, score).alias("score"),
        )

    return F.transform(with_context(text, proposed, CONTEXT_CHARS), scored)


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    if not words:
        return F.lit(False)
    any_word = "|".join(rf"\Q{word}\E" for word in words)
    return context.rlike(rf"(?<!\p{{L}})(?:{any_word})(?!\p{{L}})")
