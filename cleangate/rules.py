"""Declarative normalization rules and the token policy.

A rule set maps column names to a rule kind (``text``, ``integer`` or
``categorical``) with an accent-folding flag and, for categorical rules, an
allowed domain.  Rule sets and token lists are small configuration tables;
they are read once on the driver and compiled into one ``select`` over the
data, so the data itself never leaves the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleangate.functions.normalize import (
    normalize_categorical,
    normalize_positive_int,
    normalize_text,
)
from cleangate.functions.text import (
    ACUTE_VOWELS,
    ASCII_WHITESPACE_RUN,
    DEFAULT_SENTINEL,
    PLAIN_VOWELS,
)

TEXT = "text"
INTEGER = "integer"
CATEGORICAL = "categorical"

# A column with rules of several kinds takes the first kind in this order.
KIND_PRECEDENCE = (TEXT, INTEGER, CATEGORICAL)

# The shipped employee table: nine string columns in file order.
EMPLOYEE_COLUMNS = (
    "Education",
    "JoiningYear",
    "City",
    "PaymentTier",
    "Age",
    "Gender",
    "EverBenched",
    "ExperienceInCurrentDomain",
    "LeaveOrNot",
)
EMPLOYEE_TEXT_COLUMNS = ("Education", "City", "EverBenched")
EMPLOYEE_INTEGER_COLUMNS = ("JoiningYear", "PaymentTier", "Age", "ExperienceInCurrentDomain")
EMPLOYEE_CATEGORICAL_COLUMNS = ("Gender", "LeaveOrNot")


@dataclass(frozen=True)
class Policy:
    """Sentinel and token lists shared by the normalizers and the gate."""

    invalid_tokens: tuple[str, ...] = ()
    null_like_tokens: tuple[str, ...] = ()
    sentinel: str = DEFAULT_SENTINEL

    @staticmethod
    def from_table(token_lists: DataFrame) -> "Policy":
        """Build the policy from a ``(list_name, token)`` table.

        ``invalid`` tokens are flagged while normalizing, ``null_like``
        tokens are counted by the gate and a single ``sentinel`` token, when
        present, replaces the default sentinel.
        """
        rows = token_lists.select("list_name", "token").collect()
        lists: dict[str, list[str]] = {}
        for r in rows:
            if r["list_name"] is None or r["token"] is None:
                continue
            lists.setdefault(r["list_name"], []).append(r["token"])
        sentinels = sorted(set(lists.get("sentinel", [])))
        if len(sentinels) > 1:
            raise ValueError(f"several sentinel tokens configured: {sentinels}")
        return Policy(
            invalid_tokens=tuple(sorted(set(lists.get("invalid", [])))),
            null_like_tokens=tuple(sorted(set(lists.get("null_like", [])))),
            sentinel=sentinels[0] if sentinels else DEFAULT_SENTINEL,
        )


@dataclass(frozen=True)
class Rule:
    """How one column is normalized."""

    column: str
    kind: str
    fold_accents: bool = False
    allowed_values: tuple[str, ...] | None = None

    def sql(self, policy: Policy) -> str:
        """The normalized value of this column as one Spark SQL expression.

        Same semantics as the ``cleangate.functions`` normalizers; as text
        the whole rule is built in a single call, which keeps planning
        cheap for tables with hundreds or thousands of columns.
        """
        raw = f"CAST({quote(self.column)} AS STRING)"
        sentinel = sql_string(policy.sentinel)
        tokens = ", ".join(sql_string(t) for t in ("", *policy.invalid_tokens))
        if self.kind == INTEGER:
            digits = f"regexp_replace({raw}, '[^0-9]', '')"
            unusable = f"{digits} IS NULL OR {digits} = ''"
            # Values without digits are unusable anyway, so only tokens with digits are looked for.
            if with_digits := [sql_string(t) for t in policy.invalid_tokens if re.search("[0-9]", t)]:
                unusable += f" OR trim({raw}) IN ({', '.join(with_digits)})"
            usable = f"CASE WHEN {unusable} THEN NULL ELSE {digits} END"
            return f"coalesce(CAST(try_cast({usable} AS INT) AS STRING), {sentinel})"
        v = f"regexp_replace(trim({raw}), {sql_string(ASCII_WHITESPACE_RUN)}, ' ')"
        if self.fold_accents:
            v = f"translate({v}, {sql_string(ACUTE_VOWELS)}, {sql_string(PLAIN_VOWELS)})"
        if self.kind == TEXT:
            return f"CASE WHEN {v} IS NULL OR {v} IN ({tokens}) THEN {sentinel} ELSE {v} END"
        if self.kind == CATEGORICAL:
            banned = {"", *policy.invalid_tokens}
            usable = [a for a in (self.allowed_values or ()) if a is not None and a not in banned]
            if not usable:
                return sentinel
            allowed = ", ".join(sql_string(a) for a in usable)
            return f"CASE WHEN {v} IN ({allowed}) THEN {v} ELSE {sentinel} END"
        raise ValueError(f"unknown rule kind {self.kind!r} for column {self.column!r}")

    def expression(self, policy: Policy, source: Column | None = None) -> Column:
        """The normalized value of this column, aliased to the column name.

        With ``source`` the rule is applied to that column instead (for
        example to a long table of cell values).
        """
        if source is None:
            return F.expr(self.sql(policy)).alias(self.column)
        c = source
        if self.kind == TEXT:
            e = normalize_text(c, policy.invalid_tokens, policy.sentinel, self.fold_accents)
        elif self.kind == INTEGER:
            e = normalize_positive_int(c, policy.invalid_tokens, policy.sentinel)
        elif self.kind == CATEGORICAL:
            e = normalize_categorical(
                c, self.allowed_values or (), policy.invalid_tokens, policy.sentinel,
                self.fold_accents,
            )
        else:
            raise ValueError(f"unknown rule kind {self.kind!r} for column {self.column!r}")
        return e.alias(self.column)


@dataclass(frozen=True)
class RuleSet:
    """Rules by column name; names match exactly and case-sensitively."""

    name: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    def by_column(self) -> dict[str, Rule]:
        """The rule that applies to each ruled column, honoring kind precedence."""
        chosen: dict[str, Rule] = {}
        for kind in KIND_PRECEDENCE:
            for r in self.rules:
                if r.kind == kind:
                    chosen.setdefault(r.column, r)
        return chosen

    def rule_for(self, column: str) -> Rule | None:
        return self.by_column().get(column)

    def applied_to(self, columns: list[str]) -> list[Rule]:
        """Rules for the given columns in their order; unruled columns drop out."""
        chosen = self.by_column()
        return [chosen[c] for c in columns if c in chosen]

    @staticmethod
    def from_table(column_rules: DataFrame, rule_set: str) -> "RuleSet":
        """Read one rule set from a ``column_rules`` table.

        Repeated rows are copies and are read once.
        """
        rows = (
            column_rules.where(F.col("rule_set") == rule_set)
            .select("column_name", "rule_kind", "fold_accents", "allowed_values")
            .dropDuplicates(["column_name", "rule_kind"])
            .collect()
        )
        rules = []
        for r in sorted(rows, key=lambda r: (r["column_name"], r["rule_kind"])):
            allowed = r["allowed_values"]
            rules.append(
                Rule(
                    column=r["column_name"],
                    kind=r["rule_kind"],
                    fold_accents=bool(r["fold_accents"]),
                    allowed_values=None if allowed is None else tuple(allowed),
                )
            )
        return RuleSet(rule_set, tuple(rules))

    @staticmethod
    def employee_default() -> "RuleSet":
        """The shipped employee rules: folded text, integers and two domains."""
        rules = [Rule(c, TEXT, True) for c in EMPLOYEE_TEXT_COLUMNS]
        rules += [Rule(c, INTEGER) for c in EMPLOYEE_INTEGER_COLUMNS]
        rules += [
            Rule("Gender", CATEGORICAL, False, ("Female", "Male")),
            Rule("LeaveOrNot", CATEGORICAL, False, ("1", "0")),
        ]
        return RuleSet("employee_v1", tuple(rules))


def quote(name: str) -> str:
    """Quote a column name so dots, spaces and backticks resolve literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """``value`` as a Spark SQL string, whether or not the parser reads backslashes as escapes."""
    if "\\" in value or "'" in value:
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"'{value}'"
