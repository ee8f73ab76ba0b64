"""Exclusion rules that filter test, template and admin cases out of the reports.

Rules are configuration, compiled into a few array literals in a single column expression. The expression tree
does not grow with the number of rules, requires no join and also works on streaming DataFrames.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from casewatch.functions.text import LOOSE, TextMode
from casewatch.operators.ranges import constant_array

CASE_FIELDS = ("sagsnummer", "titel", "sagsbehandler_brugernavn")
MATCH_KINDS = ("contains", "prefix", "equals")

_RULE_SCHEMA = StructType().add("rule_id", LongType()).add("text", StringType())


@dataclass(frozen=True)
class ExclusionRule:
    """Excludes case rows whose field matches the literal text or, following `NOT LIKE` semantics, is null.

    A rule with an unknown field or match kind matches no rows.
    """

    rule_id: int
    case_field: str
    match_kind: str
    match_text: str


def is_excluded(rules: Sequence[ExclusionRule], mode: TextMode = LOOSE) -> Column:
    """Check whether any rule matches the row. Never evaluates to null."""

    def any_rule_matches(field: str, field_rules: Sequence[ExclusionRule]) -> Column:
        def matches(value: Column) -> Column:
            return F.greatest(
                F.lit(False),
                *[
                    F.exists(*matcher)
                    for matcher in _build_matchers(value, field_rules, mode)
                ]
            )

        return F.exists(_normalize_once(field, mode), matches)

    excluded = F.lit(False)
    for field, field_rules in _group_by_field(rules).items():
        excluded = (
            excluded | F.col(field).isNull() | any_rule_matches(field, field_rules)
        )
    return excluded


def matching_rules(rules: Sequence[ExclusionRule], mode: TextMode = LOOSE) -> Column:
    """Return the IDs of the rules whose text matches the row."""

    def match_field(field: str, field_rules: Sequence[ExclusionRule]) -> Column:
        def get_matching_ids(value: Column) -> Column:
            return F.concat(
                *[
                    F.filter(*matcher)
                    for matcher in _build_matchers(value, field_rules, mode)
                ]
            )["rule_id"]

        return F.transform(_normalize_once(field, mode), get_matching_ids)[0]

    return F.concat(
        rule_ids([]), *[match_field(*group) for group in _group_by_field(rules).items()]
    )


def null_matching_rules(rules: Sequence[ExclusionRule]) -> Column:
    """Return the IDs of the rules that match the row because their field is null."""
    empty_ids = rule_ids([])
    ids_by_field = [
        F.when(F.isnull(field), rule_ids(field_rules)).otherwise(empty_ids)
        for field, field_rules in _group_by_field(rules).items()
    ]
    return F.concat(empty_ids, *ids_by_field)


def first_matching_rule(
    rules: Sequence[ExclusionRule], mode: TextMode = LOOSE
) -> Column:
    """Return the lowest matching rule ID, or null if no rule matches the row."""
    return F.array_min(
        F.concat(matching_rules(rules, mode), null_matching_rules(rules))
    )


def rule_ids(rules: Sequence[ExclusionRule]) -> Column:
    return constant_array([rule.rule_id for rule in rules], LongType())


def _group_by_field(rules: Sequence[ExclusionRule]) -> dict[str, list[ExclusionRule]]:
    supported_rules = [rule for rule in rules if rule.match_kind in MATCH_KINDS]
    rules_by_field = {
        field: [rule for rule in supported_rules if rule.case_field == field]
        for field in CASE_FIELDS
    }
    return {
        field: field_rules
        for field, field_rules in rules_by_field.items()
        if field_rules
    }


def _normalize_once(field: str, mode: TextMode) -> Column:
    """Wrap the normalized value in a single-element array so it is lowercased once rather than once per rule."""
    return F.array(mode.fold(F.col(field)))


def _build_matchers(
    value: Column, rules: Sequence[ExclusionRule], mode: TextMode
) -> Iterator[tuple[Column, Callable[[Column], Column]]]:
    """Yield a (rule array, predicate) pair per match kind. The predicate checks a rule against the normalized value."""
    predicates = {
        "contains": lambda rule: value.contains(rule["text"]),
        "prefix": lambda rule: value.startswith(rule["text"]),
        "equals": lambda rule: mode.unpad(value) == mode.unpad(rule["text"]),
    }
    for kind, predicate in predicates.items():
        rule_structs = [
            {
                "rule_id": rule.rule_id,
                "text": (
                    rule.match_text.lower() if mode.ignore_case else rule.match_text
                ),
            }
            for rule in rules
            if rule.match_kind == kind
        ]
        if rule_structs:
            yield constant_array(rule_structs, _RULE_SCHEMA), predicate
