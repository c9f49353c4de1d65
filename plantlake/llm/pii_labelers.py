"""PII kind definitions and the labeling functions that vote on each candidate span."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantlake.llm.spans import let

AGAINST, ABSTAIN, FOR = range(3)

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles
    Claire Daniel David Elena Elizabeth Emily Emma Francisco François Hans Helen Isabel Isabelle
    Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus
    Laura Linda Lucía Luis Manuel Maria María Marie Mary Matthew Michael Michel Miguel Monika
    Nathalie Nicolas Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
# Words indicating that a capitalised word pair names an object, place or organisation.
IMPERSONAL_WORDS = """
    Airport Avenue Bank Bay Bridge Church City College Company County Day Foundation General
    Hospital Hotel Inc Institute Island Lake Library License Ltd Museum National Park Prize Public
    River Road School Square States Station Street The University Version
"""
# Honorifics and salutations that precede a name but are excluded from its span.
TITLES = (
    "Doña Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra Dear"
)
# Words indicating that the following number or code is a non-personal identifier.
IDENTIFIER_CUES = """
    article build chapter checksum commit digest doi hash invoice isbn issn md5 model order part
    release revision section serial sha sha1 sha256 sku version
"""
# Units indicating that the preceding number is a quantity.
UNITS = "bytes eur gb hz kb kg km mb mm ms px usd"


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.ascii(F.substring(digits, -position, 1)) - ord("0")
            doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
            return acc + F.when(position % 2 == 0, doubled).otherwise(digit)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(extract_digits(value), passes_luhn)


def _is_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}+$")


@dataclass(frozen=True)
class Kind:
    """Candidate pattern and labeler configuration for one kind of PII.

    A match of a ``base`` kind is PII if and only if it is well-formed, regardless of other votes.
    All other kinds are decided by the classifier.
    """

    name: str
    pattern: str
    # Name of the ``prefilter_flags`` field that must be true for the pattern to run on a text.
    needs: str
    cues: str
    well_formed: Callable[[Column], Column] | None = None
    known: str | None = None
    impersonal: str | None = None
    shortest: int = 1
    base: bool = False


def prefilter_flags(text: Column) -> Column:
    """Compute cheap flags, shared across PII kinds, to skip most patterns on most texts."""
    return F.struct(
        text.contains("@").alias("at_sign"),
        (text.contains("[at]") | text.contains("(at)")).alias("spelled_at"),
        text.rlike("[0-9]").alias("digit"),
        text.isNotNull().alias("text"),
    )


_TITLE = regex_alternation(TITLES)
_GIVEN = regex_alternation(GIVEN_NAMES)
_LOCAL_PART_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL_PROVIDER_PATTERN = (
    r"(?i)\b(?:gmail|gmx|hotmail|icloud|mail[0-9]*|outlook|proton|protonmail|yahoo)\b"
)
_ROLE_ACCOUNT_PATTERN = (
    r"(?i)^(?:abuse|admin|contact|info|no-?reply|postmaster|sales|support|webmaster)\b"
)
_MAIL_CUES = "contact correo courriel email mail reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on long
# runs of letters or digits. They do not change what matches.
PII_KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHARS})){_LOCAL_PART_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at_sign",
        cues=_MAIL_CUES,
        well_formed=F.isnotnull,
        known=_EMAIL_PROVIDER_PATTERN,
        impersonal=_ROLE_ACCOUNT_PATTERN,
        base=True,
    ),
    Kind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs="digit",
        cues="address client host ip login server",
        well_formed=_is_ip,
        impersonal=r"^(?:0|127|255)\.",
        base=True,
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="digit",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        well_formed=_is_card,
        known="^(?:4|5[1-5]|3[47]|6011|65)",
        shortest=12,
        base=True,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="digit",
        cues=_PHONE_CUES,
        well_formed=lambda value: F.length(extract_digits(value)).between(9, 15),
        known=r"^\+(?:1|3[1-49]|4[1349]|5[25]|61|8[16]|91)",
        base=True,
    ),
    Kind(
        "spelled_email",
        rf"(?<!{_LOCAL_PART_CHARS}){_LOCAL_PART_CHARS}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
        needs="spelled_at",
        cues=_MAIL_CUES,
        well_formed=lambda value: value.rlike("[A-Za-z]{2}$"),
        known=_EMAIL_PROVIDER_PATTERN,
        impersonal=_ROLE_ACCOUNT_PATTERN,
    ),
    Kind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        needs="digit",
        cues=_PHONE_CUES,
        known=r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-",
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)\b",
    ),
    Kind(
        "national_id",
        r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        needs="digit",
        cues="security social ssn taxpayer",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        needs="text",
        cues="apikey bearer key passwd password secret token",
        known="^(?:AKIA|AIza|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)",
        impersonal="^[A-Z]?[a-z_-]+$",
    ),
    Kind(
        "name",
        # Match two capitalised words, excluding titles. A middle given name is allowed only if
        # the first word is also a given name; otherwise the match starts at the middle word.
        rf"[A-ZÀ-Þ](?<!\p{{L}}.)[a-zß-ÿ]++(?= [A-ZÀ-Þ])(?<!\b{_TITLE})(?! {_TITLE}\b)"
        rf"(?:(?! {_GIVEN} [A-ZÀ-Þ])|(?<=\b{_GIVEN}) {_GIVEN}) [A-ZÀ-Þ][a-zß-ÿ]++",
        needs="text",
        cues=f"{TITLES} name named signed",
        known=f"^{_GIVEN} ",
        impersonal=rf"\b{regex_alternation(IMPERSONAL_WORDS)}\b",
    ),
)


def _matches_pattern(text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern) if pattern else F.lit(False)


def _vote(is_negative: Column, is_positive: Column | bool = False) -> Column:
    return F.when(is_negative, AGAINST).when(F.lit(is_positive), FOR).otherwise(ABSTAIN)


def by_form(kind: Kind, match: Column) -> Column:
    """Regex labeler: validate the checksum, ranges or format; abstain if the kind has no check."""
    return (
        _vote(~kind.well_formed(match.value), True)
        if kind.well_formed
        else F.lit(ABSTAIN)
    )


def by_filler(_: Kind, match: Column) -> Column:
    """Regex labeler: vote against placeholder values with sequential digits or repetition."""
    return _vote(
        match.value.rlike(r"(?i)(\w)\1{6}|1234567|123-45-6789|^(\S++)(?: \2)++$")
    )


def by_gazetteer(kind: Kind, match: Column) -> Column:
    """Gazetteer labeler: vote for known names, providers and prefixes, against known non-PII."""
    return _vote(
        _matches_pattern(match.value, kind.impersonal),
        _matches_pattern(match.value, kind.known),
    )


def by_cue(kind: Kind, match: Column) -> Column:
    """Context labeler: vote on the preceding cue, skipping words like "is", "at" or "number"."""

    def is_preceded_by(cues: str) -> Column:
        connectors = r"(?:\W+(?:at|is|me|no|number|to|us))*"
        return match.before.rlike(
            rf"(?iU)(?<!\p{{L}}){regex_alternation(cues)}{connectors}\W*$"
        )

    return _vote(is_preceded_by(IDENTIFIER_CUES), is_preceded_by(kind.cues))


def by_surroundings(_: Kind, match: Column) -> Column:
    """Context labeler: vote against matches inside a longer word or path, or followed by a unit."""
    has_suffix = match.after.rlike(
        rf"(?i)^(?:[\p{{L}}\p{{N}}_]| {regex_alternation(UNITS)}\b)"
    )
    return _vote(has_suffix | match.before.rlike(r"[\p{L}\p{N}_/]\z"))


LABELERS = (by_form, by_filler, by_gazetteer, by_cue, by_surroundings)
