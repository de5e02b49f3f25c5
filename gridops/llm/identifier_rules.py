"""Regex-based rules for personally identifiable information (PII) that can be detected by format alone."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridops.functions.common import let, make_struct
from gridops.llm.spans import regex_matches


@dataclass(frozen=True)
class Rule:
    """A rule that classifies matches of `pattern` as `kind` if they pass the `valid` check.

    Adjacent numbers merge into one match that fails validation, so `part` is an optional fallback pattern
    for finding valid substrings within such a match.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    part: str | None = None


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


# The lookbehinds and possessive quantifiers do not change what matches. They stop Java's regex engine from taking
# quadratic time, or using one stack frame per character, on long runs of letters or digits.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: let(_extract_digits(value), _passes_luhn),
        part=r"(?<![0-9-])(?:[0-9]{14,19}|[0-9]{4}(?:-[0-9]{4}){3})(?![0-9-])",
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        part=r"\+(?:[0-9][\x20().-]{0,2}){9,14}?[0-9](?=\.?\x20)",
    ),
)


def make_span(kind: Column, start: Column, end: Column, detector: str) -> Column:
    """Build a PII span struct. Spans sort by start, then by the order of their kind in `RULES`, with other kinds last."""
    priority = F.nullifzero(
        F.array_position(F.lit([rule.kind for rule in RULES]), kind)
    )
    return make_struct(
        start=start,
        place=F.coalesce(priority, F.lit(len(RULES) + 1)),
        end=end,
        kind=kind,
        by=F.lit(detector),
    )


def rule_spans(text: Column, include_submatches: bool) -> Column:
    """Return spans for each rule's leftmost non-overlapping matches that pass validation.

    If `include_submatches` is set, also return valid `part` matches found inside the invalid ones.
    """

    def find_spans(rule: Rule) -> Column:
        def match_to_spans(match: Column) -> Column:
            def submatch_to_span(submatch: Column) -> Column:
                return make_span(
                    kind, start + submatch["start"], start + submatch["end"], "part"
                )

            kind, start = F.lit(rule.kind), match["start"]
            full_match = F.when(
                rule.valid(match["value"]),
                F.array(make_span(kind, start, match["end"], "rule")),
            )
            if rule.part is None or not include_submatches:
                return full_match.otherwise(F.array())
            submatches = F.filter(
                regex_matches(match["value"], rule.part),
                lambda submatch: rule.valid(submatch["value"]),
            )
            return full_match.otherwise(F.transform(submatches, submatch_to_span))

        return F.flatten(F.transform(regex_matches(text, rule.pattern), match_to_spans))

    return F.when(text.rlike("[0-9@]"), F.concat(*map(find_spans, RULES))).otherwise(
        F.array()
    )


def rule_kind(value: Column) -> Column:
    """Return the kind of the first rule that fully matches and validates `value`, or null if none does."""
    return F.coalesce(
        *(
            F.when(value.rlike(rf"^{rule.pattern}\z") & rule.valid(value), rule.kind)
            for rule in RULES
        )
    )
