"""PII entity types and the labeling functions that vote on whether a match is PII.

Labeling functions are SQL expressions over a match's ``value`` and the text ``before`` and
``after`` it on the same line. The patterns use possessive quantifiers and only start at token
boundaries. They match the same text as their backtracking equivalents, but in linear time and
without recursion, regardless of text length.
"""

from __future__ import annotations

from typing import NamedTuple

from whytable.functions.sql_text import text
from whytable.llm.spans import let

# Gazetteers.
GIVEN_NAMES = (
    "Ahmed Alice Ali Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David "
    "Elena Elizabeth Emily Emma Fatima Francisco George Hans Isabel Ivan James Jane Jean Jennifer "
    "Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Luis Manuel Maria María Marie "
    "Mary Michael Mohammed Nicolas Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah "
    "Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki"
)
STREET_TYPES = (
    "Street St Road Rd Avenue Ave Lane Drive Boulevard Court Square Terrace Way"
)
MAIL_PROVIDERS = "gmail googlemail gmx hotmail icloud outlook proton yahoo"
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ glpat- sk_live_ xoxb- xoxp-"
ORGANISATION_WORDS = (
    "Airport Bank College Company Foundation General Hospital Inc Institute License Ltd Museum "
    "National Public School University Version"
)

# Words that commonly precede a person's name.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Sr Sra Dear Hello Hi Ask Call Contact Signed"

# Context words that suggest a match is not PII.
NON_PII_CUES = (
    "build chapter commit invoice isbn licensed order page release sku version"
)
UNITS = "bytes eur kb kg km mb ms usd"


class PiiKind(NamedTuple):
    """The detection pattern and supporting signals for one PII entity type.

    ``valid`` is a SQL predicate that is true for a well-formed value, false for a malformed one,
    and null if undetermined. ``gazetteer`` is a regex of known values, and ``cues`` lists context
    words that precede a value. A valid match of a ``base`` kind is always PII, regardless of the
    labeling function votes.
    """

    name: str
    pattern: str
    cues: str
    valid: str = "boolean(null)"
    gazetteer: str | None = None
    base: bool = False


def _alternation_regex(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _whole_word_regex(words: str) -> str:
    return rf"(?<!\p{{L}}){_alternation_regex(words)}(?!\p{{L}})"


def _rlike(column: str, pattern: str | None) -> str:
    return f"{column} RLIKE {text(pattern)}" if pattern else "false"


_DIGITS_EXPR = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERM = let(
    "if(k % 2 = 0, 2 * d % 10 + d div 5, d)", d="int(substring(digits, -k, 1))"
)
_LUHN_CHECK = f"aggregate(sequence(1, length(digits)), 0L, (total, k) -> total + {_LUHN_TERM}) % 10 = 0"
_MOD_97_CHECK = (
    "aggregate(split(replace(substring(value, 5) || substring(value, 1, 4), ' '), ''), 0, "
    "(rest, c) -> (rest * if(c < 'A', 10, 100) + int(conv(c, 36, 10))) % 97) = 1"
)
_EMAIL_CUES = "contact correo courriel e-mail email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUES,
        valid="true",
        gazetteer=_whole_word_regex(MAIL_PROVIDERS),
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "address client host ip login",
        valid="forall(split(value, '[.]'), part -> (try_cast(part AS int) <= 255) IS TRUE)",
        base=True,
    ),
    PiiKind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        "amex card carte karte mastercard tarjeta visa",
        valid=let(
            f"length(digits) >= 13 AND length(digits) <= 19 AND {_LUHN_CHECK}",
            digits=_DIGITS_EXPR,
        ),
        gazetteer="^(?:4|5[1-5]|3[47]|6011)[0-9 -]{12,22}$",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        valid=let("n >= 9 AND n <= 15", n=f"length({_DIGITS_EXPR})"),
        gazetteer=r"^\+(?:1|33|34|44|49)[ (]",
        base=True,
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        _EMAIL_CUES,
        valid="true",
        gazetteer=_whole_word_regex(MAIL_PROVIDERS),
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(-])(?<![0-9)][ .])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])"
        r"[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])",
        _PHONE_CUES,
        valid=f"nullif({_rlike('value', '^[(]?[2-9][0-9]{2}[-.) ]+[0-9]{3}[.-][0-9]{4}$')}, false)",
    ),
    PiiKind(
        "national_id",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "id security ssn taxpayer",
        valid=_rlike("value", "^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "account compte cuenta iban konto",
        valid=_MOD_97_CHECK,
        gazetteer=f"^{_alternation_regex(IBAN_COUNTRIES)}",
    ),
    PiiKind(
        "birth_date",
        r"(?=[0-9])\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        "birth birthday born dob geboren nacida nacido naissance",
    ),
    PiiKind(
        "address",
        r"(?=[0-9])\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        "address adresse dirección lives resides",
        gazetteer=_whole_word_regex(STREET_TYPES),
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_alternation_regex(TITLES)} )"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}",
        f"{TITLES} name named",
        gazetteer=_whole_word_regex(GIVEN_NAMES),
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?:[A-Z0-9]{20}(?![\w-])|(?=[\w-]{16})(?=[\w-]*[0-9])(?=[\w-]*[A-Za-z])[\w-]++"
        r"|(?<=(?i:password)[:=] ?)[^\s\"']{6,}+)",
        "api_key apikey bearer key passwd password secret token",
        gazetteer=f"^{_alternation_regex(KEY_PREFIXES)}",
    ),
)

# Cheap prefilter: a line that fails it cannot match any PII pattern.
LINE_PREFILTER = " OR ".join(
    _rlike("line", pattern)
    for pattern in (r"[0-9@=:\[(]", r"\p{Lu}(?:\p{Ll}++ \p{Lu}|[A-Z]{19})")
)


def build_vote_exprs(kind: PiiKind) -> dict[str, str]:
    """Return SQL for each labeling function's vote: 1 for PII, -1 for non-PII, 0 to abstain."""
    cue_regex, non_pii_regex = (
        f"(?iu){_whole_word_regex(cues)}.{{0,16}}$"
        for cues in (kind.cues, NON_PII_CUES)
    )
    has_non_pii_context = f"{_rlike('before', non_pii_regex)} OR {_rlike('after', '(?i)^ ?' + _whole_word_regex(UNITS))}"
    is_placeholder = _rlike("value", r"(\w)\1{5}|^(\S++) \2(?!\S)")
    return {
        "format": f"CASE {kind.valid} WHEN true THEN 1 WHEN false THEN -1 ELSE 0 END",
        "placeholder": f"-int({is_placeholder})",
        "gazetteer": f"int({_rlike('value', kind.gazetteer)})",
        "public_words": f"-int({_rlike('value', _whole_word_regex(ORGANISATION_WORDS))})",
        "cue": f"int({_rlike('before', cue_regex)})",
        "counter_cue": f"-int({has_non_pii_context})",
    }


LABELERS = tuple(build_vote_exprs(PII_KINDS[0]))

# Span classifier features in addition to the votes. No labeling function uses these.
FEATURE_EXPRS = {
    "has_digit": _rlike("value", "[0-9]"),
    "has_lower_case": _rlike("value", r"\p{Ll}"),
    "is_long": "length(value) >= 16",
    "is_assigned": _rlike("before", "[:=] ?[\"']?$"),
}
