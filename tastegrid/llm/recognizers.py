"""Regex patterns and validators for each kind of personally identifiable information (PII).

The patterns use Java regex syntax. Their quantifiers are possessive, and patterns that begin with a
repeated character class cannot start inside a run of it. Matching therefore takes linear time and
constant stack space, even on a megabyte of letters or digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastegrid.llm.checksums import passes_luhn, passes_mod97, passes_routing_check


@dataclass(frozen=True)
class PiiRecognizer:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: finds non-overlapping candidate spans, leftmost first. Must not match empty text.
        score: the confidence in a validated span before context adjustments, from 0 to 100.
        confirm: validates the matched text. A rejected match is not retried.
        supporting, opposing: context words that raise or lower the score when near the span.
        cue: a cheap prefilter regex that must match every text that ``pattern`` matches.
            Texts that fail the prefilter are skipped.
    """

    kind: str
    pattern: str
    score: int
    confirm: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()
    cue: str = ""


def _has_digits(text: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", "")).between(
        min_digits, max_digits
    )


def _is_ipv4(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda octet: octet.try_cast("int") <= 255)


_DIGIT = "[0-9]"
_PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "fax", "call")
_CATALOGUE_WORDS = ("order", "invoice", "tracking", "serial", "isbn", "sku")

EMAIL = PiiRecognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    score=90,
    supporting=("email", "mail", "contact", "reply"),
    cue="@",
)
IP = PiiRecognizer(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    score=70,
    confirm=_is_ipv4,
    supporting=("ip", "address", "host", "server", "client", "login"),
    opposing=("version", "release", "build", "section"),
    cue=_DIGIT,
)
CARD = PiiRecognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    score=75,
    confirm=lambda text: _has_digits(text, 13, 19) & passes_luhn(text),
    supporting=(
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "cvv",
        "expires",
    ),
    opposing=_CATALOGUE_WORDS,
    cue=_DIGIT,
)
PHONE = PiiRecognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    score=70,
    confirm=lambda text: _has_digits(text, 9, 15),
    supporting=_PHONE_WORDS,
    opposing=_CATALOGUE_WORDS,
    cue=_DIGIT,
)
IBAN = PiiRecognizer(
    "iban",
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    score=85,
    confirm=lambda text: (F.length(F.replace(text, F.lit(" "))) >= 15)
    & passes_mod97(text),
    supporting=("iban", "account", "bank", "transfer"),
    cue=_DIGIT,
)
ROUTING_NUMBER = PiiRecognizer(
    "routing",
    r"[0-9](?<![A-Za-z0-9].)[0-9]{8}\b",
    score=30,
    confirm=passes_routing_check,
    supporting=("routing", "aba", "transit"),
    opposing=_CATALOGUE_WORDS,
    cue=_DIGIT,
)
SOCIAL_SECURITY = PiiRecognizer(
    "ssn",
    r"[0-9](?<![A-Za-z0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])",
    score=50,
    confirm=lambda text: ~text.rlike("^(?:000|666|9)|-00-|-0000$"),
    supporting=("ssn", "social security", "taxpayer"),
    opposing=_CATALOGUE_WORDS,
    cue=_DIGIT,
)
NATIONAL_PHONE = PiiRecognizer(
    "telephone",
    r"(?=[(0-9])(?<![A-Za-z0-9+])(?<![0-9][ .-])"
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}\b",
    score=35,
    supporting=_PHONE_WORDS,
    opposing=_CATALOGUE_WORDS,
    cue=_DIGIT,
)
ACCESS_KEY = PiiRecognizer(
    "key",
    r"(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b",
    score=85,
    supporting=("key", "token", "credentials"),
    cue="AKIA|ghp_",
)
CREDENTIAL = PiiRecognizer(
    "credential",
    r"""(?<=[=:] ?["']?)[A-Za-z0-9+_-]{8,}+""",
    score=25,
    confirm=lambda text: text.rlike(_DIGIT) & text.rlike("[A-Za-z]"),
    supporting=("password", "passwd", "pwd", "secret", "token", "api_key", "apikey"),
    cue="[=:]",
)

# Validated spans from these recognizers meet the default threshold regardless of context.
BASE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    IBAN,
    ROUTING_NUMBER,
    SOCIAL_SECURITY,
    NATIONAL_PHONE,
    ACCESS_KEY,
    CREDENTIAL,
)
