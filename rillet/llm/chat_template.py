"""A small template language for chat data, compiled to Python closures.

    {% for turn in messages %}{{ turn.role | line }}: {{ turn.text | escape }}
    {% endfor %}

* ``{{ expression }}`` writes a value, ``{% if %} {% elif %} {% else %} {% endif %}`` chooses, ``{% for x
  in values %} {% endfor %}`` repeats (with ``loop.index``, ``loop.first`` and ``loop.last``), ``{% set x =
  expression %}`` names a value, and ``{# ... #}`` is a comment.  A ``-`` inside a tag drops the white space
  on that side.
* ``{% generation %} ... {% endgeneration %}`` marks text that a model is trained to write.
* Expressions are literals, names, fields (``a.b`` or ``a["b"]``), comparisons, ``and``, ``or``, ``not``,
  ``x if y else z``, ``+`` for numbers, ``~`` to join texts, and filters such as ``text | trim``.  A missing
  name or field is null, which writes nothing.

A template is parsed to a syntax tree, parts that do not depend on the data are worked out once, and what is
left becomes one generator function per node.  Templates can only read the values handed to them: fields
are looked up in dictionaries, never on Python objects, and nothing can be called but the filters.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import Any

_TAG = re.compile(r"\{%(-?)(.*?)(-?)%\}|\{\{(-?)(.*?)(-?)\}\}|\{#(-?)(.*?)(-?)#\}", re.DOTALL)
_KINDS = {3: "tag", 6: "value", 9: "comment"}  # by the last group of the alternative that matched
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


class TemplateError(ValueError):
    """The template is not well formed."""


def escape(text: str) -> str:
    """Break up control strings such as ``<|im_end|>``: a backslash goes before the ``|`` of every ``<|``
    and of every ``<`` and ``|`` with only backslashes between them, so ``unescape`` restores any text."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def escape_line(text: str) -> str:
    """Like ``escape``, for text that must stay on one line."""
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_line(text: str) -> str:
    """The text that ``escape_line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


def _text(value: Any) -> str:
    return "" if value is None else str(value)


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": lambda value: escape(_text(value)),
    "line": lambda value: escape_line(_text(value)),
    "trim": lambda value: _text(value).strip(),
    "upper": lambda value: _text(value).upper(),
    "lower": lambda value: _text(value).lower(),
    "length": lambda value: len(value or ""),
}
_COMPARISONS = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge,
    ast.In: lambda a, b: a in (b or ()), ast.NotIn: lambda a, b: a not in (b or ()),
}
_LITERALS = {"true": True, "false": False, "none": None}


def _field(value: Any, key: Any) -> Any:
    return value.get(key) if isinstance(value, dict) else None


def _add(a: Any, b: Any) -> Any:
    if isinstance(a, int | float) and isinstance(b, int | float):
        return a + b
    raise TemplateError("+ adds numbers; join texts with ~")


# Expressions


@dataclass
class Constant:
    value: Any


@dataclass
class Name:
    name: str


@dataclass
class Apply:
    """``function`` of the values of ``arguments``, which depends on nothing else."""

    function: Callable[..., Any]
    arguments: list


@dataclass
class Choice:
    """``then`` where ``test`` holds, else ``other``; null stands for the test's own value."""

    test: Any
    then: Any
    other: Any


def _apply(function: Callable[..., Any], *arguments: Any) -> Any:
    if all(isinstance(a, Constant) for a in arguments):
        return Constant(function(*[a.value for a in arguments]))
    return Apply(function, list(arguments))


def _choice(test: Any, then: Any, other: Any) -> Any:
    if isinstance(test, Constant):
        chosen = then if test.value else other
        return test if chosen is None else chosen
    return Choice(test, then, other)


def _tree(node: ast.AST) -> Any:
    """Our tree of a parsed expression, with its constant parts worked out."""
    match node:
        case ast.Constant(value=value) if value is None or isinstance(value, str | int | float):
            return Constant(value)
        case ast.Name(id=name):
            return Constant(_LITERALS[name]) if name in _LITERALS else Name(name)
        case ast.Attribute(value=value, attr=key):
            return _apply(_field, _tree(value), Constant(key))
        case ast.Subscript(value=value, slice=key):
            return _apply(_field, _tree(value), _tree(key))
        case ast.Compare(left=left, ops=[comparison], comparators=[right]) if type(comparison) in _COMPARISONS:
            return _apply(_COMPARISONS[type(comparison)], _tree(left), _tree(right))
        case ast.UnaryOp(op=ast.Not(), operand=value):
            return _apply(operator.not_, _tree(value))
        case ast.UnaryOp(op=ast.USub(), operand=ast.Constant(value=int() | float() as value)):
            return Constant(-value)
        case ast.BoolOp(op=joined, values=[*values]):
            tree = _tree(values[-1])
            for value in reversed(values[:-1]):
                tree = _choice(_tree(value), *((tree, None) if isinstance(joined, ast.And) else (None, tree)))
            return tree
        case ast.IfExp(test=test, body=then, orelse=other):
            return _choice(_tree(test), _tree(then), _tree(other))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _apply(FILTERS[name], _tree(left))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _apply(_add, _tree(left), _tree(right))
        case ast.BinOp(left=left, op=ast.MatMult(), right=right):  # a ~ outside quotes
            return _apply(lambda a, b: _text(a) + _text(b), _tree(left), _tree(right))
    raise TemplateError(f"not allowed in an expression: {ast.unparse(node)}")


def _expression(source: str) -> Any:
    # Python has no ~ between two values, so it is read as another operator of the same kind.
    parts = re.split(r"""("(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*')""", source.strip())
    parts[::2] = [part.replace("~", "@") for part in parts[::2]]
    try:
        return _tree(ast.parse("".join(parts), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source.strip()}") from error


def _value(node: Any) -> Callable[[dict], Any]:
    """A function from the names in scope to the expression's value."""
    match node:
        case Constant(value=value):
            return lambda scope: value
        case Name(name=name):
            return lambda scope: scope.get(name)
        case Apply(function=function, arguments=[first]):
            inner = _value(first)
            return lambda scope: function(inner(scope))
        case Apply(function=function, arguments=[first, second]):
            left, right = _value(first), _value(second)
            return lambda scope: function(left(scope), right(scope))
        case Choice(test=test, then=then, other=other):
            check, yes, no = _value(test), then and _value(then), other and _value(other)

            def choose(scope: dict) -> Any:
                value = check(scope)
                chosen = yes if value else no
                return chosen(scope) if chosen else value

            return choose
    raise TypeError(node)


# Blocks


@dataclass
class Output:
    value: Any


@dataclass
class Assign:
    name: str
    value: Any


@dataclass
class If:
    test: Any
    then: list = field(default_factory=list)
    other: list = field(default_factory=list)


@dataclass
class For:
    name: str
    values: Any
    body: list = field(default_factory=list)


@dataclass
class Generation:
    body: list = field(default_factory=list)


#: What a template yields beside text: where generated text starts and ends, and where a repetition of an
#: outermost loop ended.
START, END, REPEATED = object(), object(), object()


def _pieces(source: str) -> Iterator[tuple[str, str]]:
    """("text", ...), ("tag", ...), ("value", ...) and ("comment", ...) in order."""
    at, strip = 0, False
    for tag in _TAG.finditer(source):
        before, content, after = tag.groups()[tag.lastindex - 3 : tag.lastindex]
        text = source[at : tag.start()]
        text = text.lstrip() if strip else text
        yield "text", text.rstrip() if before else text
        yield _KINDS[tag.lastindex], content.strip()
        at, strip = tag.end(), bool(after)
    yield "text", source[at:].lstrip() if strip else source[at:]


def parse(source: str) -> list:
    """The syntax tree of a template."""
    root: list = []
    open_blocks: list[tuple[str, list]] = [("", root)]  # the word that closes each block, and where its nodes go
    for kind, content in _pieces(source):
        nodes = open_blocks[-1][1]
        word, _, rest = content.partition(" ")
        if kind == "text":
            nodes.append(Output(Constant(content)))
        elif kind == "comment":
            continue
        elif kind == "value":
            nodes.append(Output(_expression(content)))
        elif word == "if":
            nodes.append(If(_expression(rest)))
            open_blocks.append(("endif", nodes[-1].then))
        elif word in ("elif", "else") and open_blocks[-1][0] == "endif":
            open_blocks.pop()
            choice = open_blocks[-1][1][-1]
            while choice.other:
                choice = choice.other[0]
            if word == "elif":
                choice.other.append(If(_expression(rest)))
                open_blocks.append(("endif", choice.other[0].then))
            else:
                open_blocks.append(("endif ", choice.other))
        elif word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.DOTALL)):
            nodes.append(For(loop[1], _expression(loop[2])))
            open_blocks.append(("endfor", nodes[-1].body))
        elif word == "set" and (named := re.fullmatch(r"(\w+)\s*=(.+)", rest, re.DOTALL)):
            nodes.append(Assign(named[1], _expression(named[2])))
        elif word == "generation" and not any(close == "endgeneration" for close, _ in open_blocks):
            nodes.append(Generation())
            open_blocks.append(("endgeneration", nodes[-1].body))
        elif word == open_blocks[-1][0].strip() and not rest:
            open_blocks.pop()
        else:
            raise TemplateError(f"misplaced or unknown tag: {content}")
    if len(open_blocks) > 1:
        raise TemplateError(f"missing {open_blocks[-1][0].strip()}")
    return root


def fold(nodes: Iterable) -> list:
    """The same template with constant choices decided and neighbouring constant texts joined."""
    folded: list = []
    for node in nodes:
        match node:
            case If(test=Constant(value=value)):
                added = fold(node.then if value else node.other)
            case If():
                added = [If(node.test, fold(node.then), fold(node.other))]
            case For():
                added = [For(node.name, node.values, fold(node.body))]
            case Generation():
                added = [Generation(fold(node.body))]
            case Output(value=Constant(value=value)):
                added = [Output(Constant(_text(value)))] if _text(value) else []
            case _:
                added = [node]
        for new in added:
            last = folded[-1] if folded else None
            if isinstance(new, Output) and isinstance(last, Output) and isinstance(new.value, Constant) and isinstance(last.value, Constant):
                folded[-1] = Output(Constant(last.value.value + new.value.value))
            else:
                folded.append(new)
    return folded


Renderer = Callable[[dict], Iterator]


def _loop(values: Callable[[dict], Any], name: str, body: Renderer, nested: bool) -> Renderer:
    def render(scope: dict) -> Iterator:
        # Values are read one ahead, so a conversation of any length can be handed over as an iterator.
        rest, missing = iter(values(scope) or ()), object()
        value, index = next(rest, missing), 0
        while value is not missing:
            after = next(rest, missing)
            index += 1
            yield from body({**scope, name: value, "loop": {"index": index, "first": index == 1, "last": after is missing}})
            if not nested:
                yield REPEATED
            value = after

    return render


def _node(node: Any, nested: bool) -> Renderer:
    match node:
        case Output(value=value):
            text = _value(value)

            def render(scope: dict) -> Iterator:
                yield _text(text(scope))

        case Assign(name=name, value=value):
            assigned = _value(value)

            def render(scope: dict) -> Iterator:
                scope[name] = assigned(scope)
                return iter(())

        case If():
            test, then, other = _value(node.test), _sequence(node.then, nested), _sequence(node.other, nested)

            def render(scope: dict) -> Iterator:
                return then(scope) if test(scope) else other(scope)

        case For():
            return _loop(_value(node.values), node.name, _sequence(node.body, True), nested)
        case Generation():
            body = _sequence(node.body, nested)

            def render(scope: dict) -> Iterator:
                yield START
                yield from body(scope)
                yield END

    return render


def _sequence(nodes: list, nested: bool) -> Renderer:
    renderers = [_node(node, nested) for node in nodes]

    def render(scope: dict) -> Iterator:
        for each in renderers:
            yield from each(scope)

    return render


def compile_template(source: str) -> Renderer:
    """A function from the template's values to its texts in order, with START, END and REPEATED between them."""
    return _sequence(fold(parse(source)), nested=False)
