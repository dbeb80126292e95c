"""A sandboxed template language for chat formats, compiled to Python closures.

A template is text with ``{{ expression }}``, ``{% for x in xs %}``, ``{% if %}``/``{% elif %}``/``{% else %}``
and ``{% generation %}``, each block closed by ``end`` and its name. ``generation`` marks what a model is
trained to write. Expressions know literals, names, ``a.b`` and ``a['b']`` (keys of mappings, never
Python attributes), comparisons, ``and``/``or``/``not``, ``+``, ``x if c else y`` and ``value | filter``.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt,
            ast.GtE: operator.ge, ast.In: lambda a, b: a in b, ast.NotIn: lambda a, b: a not in b}
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Break every ``<|`` that could open a control string. :func:`unescape` undoes it exactly."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower, "length": len,
    "line": lambda text: text.replace("\\", "\\\\").replace("\n", "\\n"),  # keeps a value on one line
}
Scope = Mapping[str, Any]
Chunks = Iterator[tuple[str, bool]]


class TemplateError(ValueError):
    """The template uses something the language doesn't have."""


class Constant:
    """An expression whose value is known when the template is compiled."""

    def __init__(self, value: Any):
        self.value = value

    def __call__(self, scope: Scope) -> Any:
        return self.value


def _fold(make: Callable, *parts: Callable) -> Callable:
    """An expression of others; computed now if they are all constant."""
    run = lambda scope: make(*(p(scope) for p in parts))
    return Constant(run({})) if all(isinstance(p, Constant) for p in parts) else run


def _expression(node: ast.expr) -> Callable[[Scope], Any]:
    match node:
        case ast.Constant(value):
            return Constant(value)
        case ast.Name(name):
            return lambda scope: scope[name]
        case ast.Attribute(value, key):
            return _fold(operator.getitem, _mapping(value), Constant(key))
        case ast.Subscript(value, key):
            return _fold(operator.getitem, _mapping(value), _expression(key))
        case ast.BinOp(value, ast.BitOr(), ast.Name(name)) if name in FILTERS:
            return _fold(FILTERS[name], _expression(value))
        case ast.BinOp(left, ast.Add(), right):
            return _fold(operator.add, _expression(left), _expression(right))
        case ast.UnaryOp(ast.Not(), value):
            return _fold(operator.not_, _expression(value))
        case ast.Compare(left, [how], [right]) if type(how) in _COMPARE:
            return _fold(_COMPARE[type(how)], _expression(left), _expression(right))
        case ast.BoolOp(how, values):
            parts = [_expression(v) for v in values]
            wanted = isinstance(how, ast.Or)
            run = lambda scope: next((v for p in parts[:-1] if bool(v := p(scope)) == wanted), None) if any(
                bool(p(scope)) == wanted for p in parts[:-1]) else parts[-1](scope)
            return Constant(run({})) if all(isinstance(p, Constant) for p in parts) else run
        case ast.IfExp(test, body, other):
            condition, yes, no = map(_expression, (test, body, other))
            if isinstance(condition, Constant):
                return yes if condition.value else no
            return lambda scope: yes(scope) if condition(scope) else no(scope)
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _mapping(node: ast.expr) -> Callable:
    value = _expression(node)

    def checked(scope: Scope) -> Mapping:
        if not isinstance(found := value(scope), Mapping):
            raise TemplateError(f"{ast.unparse(node)} has no keys")
        return found
    return checked


def _parse(text: str) -> Callable[[Scope], Any]:
    try:
        return _expression(ast.parse(text.strip(), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"can't read the expression {text.strip()!r}") from error


def _sequence(blocks: list) -> Callable[[Scope, bool], Chunks]:
    """Run blocks in order; neighbouring constant texts are joined beforehand."""
    joined: list = []
    for block in blocks:
        if isinstance(block, str) and joined and isinstance(joined[-1], str):
            joined[-1] += block
        elif block != "":
            joined.append(block)

    def run(scope: Scope, learned: bool) -> Chunks:
        for block in joined:
            if isinstance(block, str):
                yield block, learned
            else:
                yield from block(scope, learned)
    run.constant = "".join(joined) if all(isinstance(b, str) for b in joined) else None
    return run


class _Compiler:
    def __init__(self, source: str):
        self.parts = []
        at = 0
        for tag in _TAG.finditer(source):
            self.parts += [("text", source[at:tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
            at = tag.end()
        self.parts.append(("text", source[at:]))

    def blocks(self, *ends: str) -> tuple[Callable, str]:
        """Compile up to one of the closing tags; returns it too."""
        found: list = []
        while self.parts:
            kind, text = self.parts.pop(0)
            if kind == "text":
                found.append(text)
            elif kind == "value":
                value = _parse(text)
                found.append(str(value.value) if isinstance(value, Constant) else self._output(value))
            elif text.split(" ")[0] in ends:
                return _sequence(found), text
            else:
                found.append(self._block(text))
        if ends:
            raise TemplateError(f"missing {' or '.join(ends)}")
        return _sequence(found), ""

    @staticmethod
    def _output(value: Callable) -> Callable:
        def run(scope: Scope, learned: bool) -> Chunks:
            yield str(value(scope)), learned
        return run

    def _block(self, tag: str):
        word, _, rest = tag.partition(" ")
        if word == "generation":
            body, _ = self.blocks("endgeneration")
            return lambda scope, learned: body(scope, True)
        if word == "for" and (loop := re.fullmatch(r"(\w+) in (.+)", rest, re.S)):
            body, _ = self.blocks("endfor")
            name, values = loop[1], _parse(loop[2])
            return lambda scope, learned: (chunk for value in values(scope) for chunk in body({**scope, name: value}, learned))
        if word == "if":
            condition = _parse(rest)
            yes, end = self.blocks("elif", "else", "endif")
            if end.startswith("elif"):
                no = _sequence([self._block(end[2:])])
            else:
                no = self.blocks("endif")[0] if end == "else" else _sequence([])
            if isinstance(condition, Constant):
                kept = yes if condition.value else no
                return kept if kept.constant is None else kept.constant
            return lambda scope, learned: (yes if condition(scope) else no)(scope, learned)
        raise TemplateError(f"unknown tag {tag!r}")


def compile_template(source: str) -> Callable[..., Chunks]:
    """Compile a template to a function of its variables. It yields the output in chunks, each with
    whether it lies in a ``generation`` block, and reads what it loops over as it goes."""
    run, _ = _Compiler(source).blocks()
    return lambda **variables: run(variables, False)
