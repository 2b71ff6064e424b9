"""Parser and abstract syntax tree (AST) for the chat template language.

    {{ expression }}                     outputs a value
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% for name in items %} {% endfor %} exposes loop.index0, loop.first and loop.last
    {% set name = expression %}          stays in scope until the end of the enclosing block
    {% generation %} {% endgeneration %} marks the text a model is trained to generate
    {# comment #}

A `-` just inside a delimiter strips the whitespace on that side. Expressions are a small subset of
Python: literals, lists, names, `a.key`, `a[i]`, slices, `+`, `-`, `%`, comparisons, `and`, `or`, `not`,
`a if b else c`, and calls to `FUNCTIONS`. Anything else is rejected at parse time. `a.key` is only a
key lookup, so templates cannot access attributes, methods, modules or files.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

MAX_VALUE_LENGTH = 1 << 26


class TemplateError(ValueError):
    """Raised when a template is malformed, uses a forbidden operation, or rejects a conversation."""


class Node:
    """Base class for AST nodes."""


@dataclass(frozen=True)
class Constant(Node):
    value: Any


@dataclass(frozen=True)
class Variable(Node):
    name: str


@dataclass(frozen=True)
class Call(Node):
    function: Callable
    arguments: tuple[Node, ...]


@dataclass(frozen=True)
class Conditional(Node):
    """A conditional expression or an `if` statement."""

    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class Write(Node):
    value: Node


@dataclass(frozen=True)
class StatementList(Node):
    steps: tuple[Node, ...]


@dataclass(frozen=True)
class Loop(Node):
    name: str
    items: Node
    body: Node


@dataclass(frozen=True)
class Let(Node):
    name: str
    value: Node
    body: Node


@dataclass(frozen=True)
class Generation(Node):
    body: Node


def _raise_template_error(reason: str) -> None:
    raise TemplateError(reason)


def _add(left: Any, right: Any) -> Any:
    if isinstance(left, (str, list)) and len(left) + len(right) > MAX_VALUE_LENGTH:
        raise TemplateError("a value grew too long")
    return left + right


def _remainder(left: int, right: int) -> int:
    return operator.index(left) % operator.index(right)


def _list(*items: Any) -> list:
    return list(items)


FUNCTIONS = {
    "length": len,
    "lower": str.lower,
    "upper": str.upper,
    "trim": str.strip,
    "fail": _raise_template_error,
}
_LITERALS = {"true": True, "false": False, "none": None}
_OPERATORS = {
    ast.Add: _add,
    ast.Sub: operator.sub,
    ast.Mod: _remainder,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}

_CODE = r"""(?:"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'|[^"'])*?"""
_TAG = re.compile(rf"(\{{\{{{_CODE}\}}\}}|\{{%{_CODE}%\}}|\{{#.*?#\}})", re.DOTALL)
_BINDINGS = {"for": r"(\w+)\s+in\b(.*)", "set": r"(\w+)\s*=(.*)"}
_TEXT = "plain text"
_OUTPUT = "an output"
_END = "the end of the template"


def parse(source: str) -> Node:
    """Parse a template into an AST."""
    return _parse_block(_tokenize(source), (_END,))[0]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, content) tokens. A statement's kind is its leading keyword."""
    parts = ["", *_TAG.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if unclosed := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"unclosed tag: {unclosed[0]}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield _TEXT, text.rstrip() if tag[2:3] == "-" else text
        code = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield _OUTPUT, code
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", code, re.DOTALL).groups()
    yield _END, ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], terminators: tuple[str, ...]
) -> tuple[Node, str, str]:
    """Parse up to one of `terminators` and return the block with the terminator's kind and content."""
    statements = []
    for kind, content in tokens:
        if kind in terminators:
            break
        if kind == _TEXT:
            statements.append(Write(Constant(content)))
        elif kind == _OUTPUT:
            statements.append(Write(_parse_expression(content)))
        elif kind == "if":
            statements.append(_parse_if(tokens, content))
        elif kind == "for":
            statements.append(
                Loop(
                    *_parse_binding(kind, content), _parse_block(tokens, ("endfor",))[0]
                )
            )
        elif kind == "generation":
            statements.append(Generation(_parse_block(tokens, ("endgeneration",))[0]))
        elif kind == "set":
            name, value = _parse_binding(kind, content)
            body, kind, content = _parse_block(tokens, terminators)
            statements.append(Let(name, value, body))
            break
        else:
            raise TemplateError(
                f"found {kind or 'an empty tag'} where {' or '.join(terminators)} was due"
            )
    return StatementList(tuple(statements)), kind, content


def _parse_if(tokens: Iterator[tuple[str, str]], condition: str) -> Node:
    then_branch, kind, content = _parse_block(tokens, ("elif", "else", "endif"))
    if kind == "elif":
        else_branch = _parse_if(tokens, content)
    else:
        else_branch = (
            _parse_block(tokens, ("endif",))[0] if kind == "else" else StatementList(())
        )
    return Conditional(_parse_expression(condition), then_branch, else_branch)


def _parse_binding(kind: str, content: str) -> tuple[str, Node]:
    binding = re.fullmatch(_BINDINGS[kind], content, re.DOTALL)
    if not binding:
        raise TemplateError(f"malformed statement: {kind} {content}")
    return binding[1], _parse_expression(binding[2])


def _parse_expression(code: str) -> Node:
    try:
        return _convert_ast(ast.parse(f"({code})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"malformed expression: {code}") from error


def _convert_ast(node: ast.expr | None) -> Node:
    """Convert an allowed Python expression to a template node. The Python AST is never executed."""
    match node:
        case None:
            return Constant(None)
        case ast.Constant(value=str() | int() | None):
            return Constant(node.value)
        case ast.Name(id=name):
            return Constant(_LITERALS[name]) if name in _LITERALS else Variable(name)
        case ast.Attribute(value=container, attr=key) if not key.startswith("_"):
            return Call(operator.getitem, (_convert_ast(container), Constant(key)))
        case ast.Subscript(value=container, slice=key):
            return _convert_call(operator.getitem, container, key)
        case ast.Slice(lower=start, upper=stop, step=None):
            return _convert_call(slice, start, stop)
        case ast.List(elts=items):
            return _convert_call(_list, *items)
        case ast.UnaryOp(op=op, operand=operand) if type(op) in _OPERATORS:
            return _convert_call(_OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return _convert_call(_OPERATORS[type(op)], left, right)
        case ast.BoolOp(op=op, values=[first, *others]):
            test = _convert_ast(first)
            rest = _convert_ast(ast.BoolOp(op, others) if others[1:] else others[0])
            return (
                Conditional(test, rest, test)
                if isinstance(op, ast.And)
                else Conditional(test, test, rest)
            )
        case ast.IfExp(test=test, body=then_branch, orelse=else_branch):
            return Conditional(
                _convert_ast(test), _convert_ast(then_branch), _convert_ast(else_branch)
            )
        case ast.Call(func=ast.Name(id=name), args=[argument], keywords=[]) if (
            name in FUNCTIONS
        ):
            return _convert_call(FUNCTIONS[name], argument)
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _convert_call(function: Callable, *arguments: ast.expr | None) -> Node:
    return Call(function, tuple(map(_convert_ast, arguments)))
