"""Column-level validation rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from holdfast.functions.numeric import matching_names
from holdfast.functions.sql import quoted


@dataclass(frozen=True)
class ValidationRule:
    """A SQL predicate on one column, with ``{}`` as the placeholder for the value."""

    column: str
    predicate: str
    severity: str = "error"

    def holds(self, value: str | None = None) -> str:
        """Render the predicate for ``value``, which defaults to the rule's column. Nulls propagate."""
        return "(" + self.predicate.replace("{}", value or quoted(self.column)) + ")"


def failed_columns(rules: Sequence[ValidationRule], struct: str | None = None) -> str:
    """Build a SQL array naming the columns, or fields of ``struct``, that are null or violate a rule."""
    prefix = f"{struct}." if struct else ""
    checks: dict[str, list[str]] = {}
    for rule in rules:
        checks.setdefault(rule.column, []).append(
            rule.holds(prefix + quoted(rule.column))
        )
    return matching_names(
        {
            column: f"({' AND '.join(exprs)}) IS NOT TRUE"
            for column, exprs in checks.items()
        }
    )
