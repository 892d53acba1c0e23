"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

The regexes do not backtrack or restart inside a run, so they take linear time and constant stack on any input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.text import matches
from txnrisk.llm.matching import SPAN_FIELDS, let, find_matches


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_card_number(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        return F.length(digits).between(14, 19) & (
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_digits(value), is_valid_card_number)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


# Maps each identifier kind to its regex and a validator for the matches.
FORMATS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

SECRET = "secret"
# The published formats of AWS, GitHub and Slack access keys.
_ACCESS_KEY = (
    r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|xox[abprs]-[0-9A-Za-z-]{10,}"
)


def identifier_kind(value: Column) -> Column:
    """Return the identifier kind whose format matches the entire value, or null if none does."""
    kinds = [
        F.when(matches(value, pattern) & is_valid(value), kind)
        for kind, (pattern, is_valid) in FORMATS.items()
    ]
    return F.coalesce(*kinds, F.when(matches(value, _ACCESS_KEY), SECRET))


def find_format_spans(text: Column) -> Column:
    """Return the span and ``kind`` of every valid match.

    Spans of different kinds may overlap. A match that fails validation is not retried.
    """

    def find_spans_of_kind(
        kind: str, pattern: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        valid_matches = F.filter(
            find_matches(text, pattern), lambda match: is_valid(match["value"])
        )
        return F.transform(
            valid_matches,
            lambda match: F.struct(
                *[match[name].alias(name) for name in SPAN_FIELDS],
                F.lit(kind).alias("kind"),
            ),
        )

    return F.concat(
        *[find_spans_of_kind(kind, *rule) for kind, rule in FORMATS.items()]
    )
