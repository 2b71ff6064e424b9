"""Compile a template: fold what is constant, then turn the rest of the tree into closures."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from clickloom.llm.chat.syntax import (
    Call,
    Conditional,
    Constant,
    Generation,
    Let,
    Loop,
    Node,
    StatementList,
    TemplateError,
    Variable,
    Write,
    parse,
)

_EVALUATION_ERRORS = (ArithmeticError, LookupError, TypeError)
Scope = dict[str, Any]


@dataclass
class _Output:
    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Closure = Callable[[Scope, _Output], Any]


def compile_template(
    source: str, constants: Mapping[str, Any], variables: Collection[str]
) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """A function from the `variables` to the text and its generation spans, in code points.

    A name that is neither a constant nor a variable is an error now, rather than in some task.
    """
    run = _compile_node(fold_constants(parse(source), constants), frozenset(variables))

    def render(scope: Scope) -> tuple[str, list[tuple[int, int]]]:
        output = _Output()
        try:
            run(scope, output)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(f"the template failed: {error!r}") from error
        return "".join(output.parts), output.spans

    return render


def fold_constants(node: Node, known: Mapping[str, Any]) -> Node:
    """Put in the known values, work out what they decide, and join neighbouring fixed texts."""
    match node:
        case Variable(name) if name in known:
            return Constant(known[name])
        case Call(function, arguments):
            return _fold_call(
                function,
                tuple(fold_constants(argument, known) for argument in arguments),
            )
        case Conditional(test, then, otherwise):
            test = fold_constants(test, known)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, known)
            return Conditional(
                test, fold_constants(then, known), fold_constants(otherwise, known)
            )
        case Let(name, value, body):
            value = fold_constants(value, known)
            if isinstance(value, Constant):
                return fold_constants(body, {**known, name: value.value})
            return Let(name, value, fold_constants(body, _without_names(known, name)))
        case Loop(name, items, body):
            return Loop(
                name,
                fold_constants(items, known),
                fold_constants(body, _without_names(known, name, "loop")),
            )
        case Write(value):
            return Write(fold_constants(value, known))
        case Generation(body):
            return Generation(fold_constants(body, known))
        case StatementList(steps):
            return _merge_adjacent_text([fold_constants(step, known) for step in steps])
    return node


def _without_names(known: Mapping[str, Any], *names: str) -> dict[str, Any]:
    return {name: value for name, value in known.items() if name not in names}


def _fold_call(function: Callable, arguments: tuple[Node, ...]) -> Node:
    """The call's value if it is fixed. A call that fails is left in place, as it may never be reached."""
    if not all(isinstance(argument, Constant) for argument in arguments):
        return Call(function, arguments)
    try:
        return Constant(function(*(argument.value for argument in arguments)))
    except (*_EVALUATION_ERRORS, TemplateError):
        return Call(function, arguments)


def _merge_adjacent_text(steps: list[Node]) -> Node:
    joined: list[Node] = []
    for step in (
        each
        for step in steps
        for each in (step.steps if isinstance(step, StatementList) else [step])
    ):
        match joined[-1:], step:
            case _, Write(Constant("")):
                continue
            case [Write(Constant(str() | int() as first))], Write(
                Constant(str() | int() as second)
            ):
                joined[-1] = Write(Constant(f"{first}{second}"))
            case _:
                joined.append(step)
    return joined[0] if len(joined) == 1 else StatementList(tuple(joined))


def _compile_node(node: Node, names: frozenset[str]) -> Closure:
    match node:
        case Constant(value):
            return lambda scope, output: value
        case Variable(name) if name in names:
            return lambda scope, output: scope[name]
        case Call(function, arguments):
            parts = [_compile_node(argument, names) for argument in arguments]
            return lambda scope, output: function(
                *[part(scope, output) for part in parts]
            )
        case StatementList(steps):
            parts = [_compile_node(step, names) for step in steps]
            return lambda scope, output: [part(scope, output) for part in parts]
        case Conditional(test, then, otherwise):
            holds, first, second = (
                _compile_node(part, names) for part in (test, then, otherwise)
            )
            return lambda scope, output: (first if holds(scope, output) else second)(
                scope, output
            )
        case Let(name, value, body):
            bound = _compile_node(value, names)
            rest = _compile_node(body, names | {name})
            return lambda scope, output: rest(
                {**scope, name: bound(scope, output)}, output
            )
        case Loop(name, items, body):
            return _compile_loop(
                name,
                _compile_node(items, names),
                _compile_node(body, names | {name, "loop"}),
            )
        case Write(value):
            return _compile_write(_compile_node(value, names))
        case Generation(body):
            return _compile_generation(_compile_node(body, names))
    raise TemplateError(f"unknown name: {node.name}")


def _compile_loop(name: str, items_of: Closure, body: Closure) -> Closure:
    def loop(scope: Scope, output: _Output) -> None:
        items = items_of(scope, output)
        for index, item in enumerate(items):
            place = {
                "index0": index,
                "first": index == 0,
                "last": index == len(items) - 1,
            }
            body({**scope, "loop": place, name: item}, output)

    return loop


def _compile_write(value_of: Closure) -> Closure:
    def write(scope: Scope, output: _Output) -> None:
        value = value_of(scope, output)
        if not isinstance(value, (str, int)):
            raise TemplateError(
                f"only text and numbers can be written, not {type(value).__name__}"
            )
        output.parts.append(str(value))
        output.length += len(output.parts[-1])

    return write


def _compile_generation(body: Closure) -> Closure:
    def generation(scope: Scope, output: _Output) -> None:
        start, earlier = output.length, len(output.spans)
        body(scope, output)
        output.spans[earlier:] = [(start, output.length)]

    return generation
