"""A lexer for source code and configuration assignments that appear anywhere in a text.

It supports ``name = value`` and ``name: value`` with their common variants (quoted or subscripted names, type
annotations, ``:=``, ``=>``, ``+=``), XML elements, ``setName("value")``, ``call("name", "value")`` and entries
written as a ``name`` or ``key`` followed by a ``value``. A value is a concatenation of literals and references.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from purser.llm.constants import EMPTY_SUMMARY, StringSummary

_NAME = r"[A-Za-z_][\w.-]*+"
_HEAD = re.compile(
    rf"""
      <(?P<element>{_NAME})>(?=[^<>]++</)
    | \([ \t]*+["'](?P<argument>{_NAME})["'][ \t]*+,
    | (?<![\w.-])(?P<name>{_NAME})
      (?: \((?=["'](?!{_NAME}["'][ \t]*+,))
        | ["']?\]?[ \t]*+ (?P<operator> :[ \t]*+&?\w++[ \t]++=(?!=) | := | => | \+= | =(?!=) | :(?=[ \t"']) ) )
    | --(?P<option>{_NAME})=
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    [ \t]*+ (?:\(\s*+)? (?:&(?P<anchor>\w++)[ \t]++)?
    (?: (?P<flags>[bfru]{0,2})
        (?: "{3}(?P<long_double>(?s:.*?))"{3} | '{3}(?P<long_single>(?s:.*?))'{3}
          | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' | `(?P<template>[^`\n]*+)` )
      | (?P<bare>(?:\$\{[\w.]++\}|%\(\w++\)s|[^\s"'`,;&=<>()\[\]{}])++=*+)(?![(\[]) )
    """,
    re.VERBOSE | re.ASCII,
)
_CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.(?=\s))\s*+|(?<=["'])[ \t]++(?=["'])"""
)
# Supported string interpolation syntaxes: ${a}, $a, %(a)s, {{ a }} and {a}.
_VARIABLE = re.compile(
    r"\$\{([\w.]++)\}|\$([A-Za-z_]\w*+)|%\((\w++)\)s|\{\{ *+([\w.]++) *+\}\}|\{([\w.]++)\}",
    re.A,
)


@dataclass
class Assignment:
    """A parsed assignment: its name, literal spans, references to earlier assignments and constant-folded value."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    uses: list[int] = field(default_factory=list)
    value: StringSummary = EMPTY_SUMMARY
    is_quoted: bool = False


class _Scope:
    """A symbol table of the assignments parsed so far in one text, tracking the latest for each variable."""

    def __init__(self, text: str):
        self.text = text
        self.assignments: list[Assignment] = []
        self.latest: dict[str, int] = {}

    def find(self, name: str) -> int | None:
        return self.latest.get(name, self.latest.get(name.rpartition(".")[2]))

    def entry_name(self, entry: Assignment) -> str:
        """Return the literal entry name, or only a prefix if it is built from variables, as it could exhaust memory."""
        return (
            entry.value.head
            if entry.uses
            else "".join(self.text[start:end] for start, end in entry.literals)
        )

    def add_literal(self, target: Assignment, start: int, end: int) -> None:
        if start < end:
            target.literals.append((start, end))
            target.value += StringSummary.of(self.text[start:end])

    def add_reference(self, target: Assignment, ref_index: int) -> None:
        target.uses.append(ref_index)
        target.value += self.assignments[ref_index].value
        target.is_quoted |= self.assignments[ref_index].is_quoted

    def add_term(self, target: Assignment, term: re.Match) -> None:
        """Append a term to the target: either a known variable or a literal with known variables interpolated."""
        start, end = term.span(term.lastgroup)
        if (
            term["bare"]
            and (ref_index := self.find(term["bare"].lstrip("*"))) is not None
        ):
            return self.add_reference(target, ref_index)
        target.is_quoted |= not term["bare"]
        for variable in _VARIABLE.finditer(self.text, start, end):
            ref_index = self.find(variable[variable.lastindex])
            # Treat a dollar sign or brace within a literal as plain text unless it references a known variable.
            if ref_index is not None or variable.span() == (start, end):
                self.add_literal(target, start, variable.start())
                start = variable.end()
            if ref_index is not None:
                self.add_reference(target, ref_index)
        self.add_literal(target, start, end)

    def read(self, lhs: re.Match) -> None:
        """Parse the value following a left-hand side match and bind it to the matched name."""
        variable = lhs["name"] or lhs["element"] or lhs["argument"] or lhs["option"]
        target = Assignment(variable)
        aliases = [variable, variable.rpartition(".")[2]]
        if (
            variable.lower() == "value"
            and self.assignments
            and self.assignments[-1].name.lower() in ("name", "key")
        ):
            target.name = self.entry_name(self.assignments[-1])
        if lhs["operator"] == "+=" and (ref_index := self.find(variable)) is not None:
            self.add_reference(target, ref_index)
        prev_match = lhs
        while prev_match and (term := _TERM.match(self.text, prev_match.end())):
            self.add_term(target, term)
            aliases += filter(None, [term["anchor"]])
            prev_match = _CONCAT_OPERATOR.match(self.text, term.end())
        self.latest.update(dict.fromkeys(aliases, len(self.assignments)))
        self.assignments.append(target)


def lex_assignments(text: str) -> list[Assignment]:
    """Return the assignments in source order, resolving each reference to the variable's latest prior assignment."""
    scope = _Scope(text)
    if any(delimiter in text for delimiter in "=:(<"):
        for lhs in _HEAD.finditer(text):
            scope.read(lhs)
    return scope.assignments
