"""A compiler for chat templates.

The language supports ``{{ expression }}``, ``{# comments #}``, and the statements ``if``, ``elif``,
``else``, ``set`` and ``generation``, which marks the text a model is trained to generate. A ``-``
inside a delimiter strips whitespace on that side. A template must have exactly one top-level
``{% for message in messages %}`` loop, so any slice of turns can be rendered independently.

Expressions support literals, ``+``, ``-``, ``%``, comparisons, ``in``, ``and``, ``or``, ``not``,
``a if test else b``, and the functions ``trim``, ``upper``, ``lower`` and ``length``. They can
reference template constants and variables and, inside the loop, ``message.role``, ``message.text``,
``loop.index0``, ``loop.first``, ``loop.last`` and ``loop.length``. Anything else is rejected at
compile time, and nothing is ever passed to ``eval`` or ``getattr``. Expressions are limited to
`MAX_TERMS` terms with variables inlined, which prevents exponential string growth.

The source is parsed into a syntax tree, constant-folded, and compiled into nested closures.
Conversation text is escaped on output.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

MAX_TERMS = 1000


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


class Markup(str):
    """Trusted template text that is rendered without escaping."""


class Escaper:
    """Reversibly escapes control strings by inserting a backslash after their first character.

    A partial match at the end of a value is also escaped, since the next value could complete it.
    """

    def __init__(self, controls: Sequence[str]):
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise TemplateError(
                "A control string has two or more characters and no backslash"
            )

        def build_pattern(control: str) -> str:
            partial_patterns = (
                rf"{re.escape(control[1:stop])}\Z" for stop in range(1, len(control))
            )
            return f"{re.escape(control[0])}(?={'|'.join([re.escape(control[1:]), *partial_patterns])})"

        self._unsafe = re.compile("|".join([r"\\", *map(build_pattern, controls)]))

    def escape(self, value: Any) -> str:
        return (
            value
            if isinstance(value, Markup)
            else self._unsafe.sub(r"\g<0>\\", str(value))
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.?)", r"\1", text, flags=re.DOTALL)


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Variable:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Conditional:
    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Write:
    value: "Node"


@dataclass(frozen=True)
class Assign:
    name: str
    value: "Node"


@dataclass(frozen=True)
class Generation:
    body: "Node"


@dataclass(frozen=True)
class Block:
    steps: tuple["Node", ...] = ()


Node = Constant | Variable | Call | Conditional | Write | Assign | Generation | Block


def _preserve_markup(transform: Callable[[str], str]) -> Callable[[Any], str]:
    return lambda text: (
        Markup(transform(text)) if isinstance(text, Markup) else transform(str(text))
    )


_LOOP = "for message in messages"
_TURN_VARIABLES = (
    "message.role message.text loop.index0 loop.first loop.last loop.length".split()
)
_TAG = re.compile(
    r"\{\{(?P<write>.*?)\}\}|\{%(?P<statement>.*?)%\}|\{#(?P<note>.*?)#\}", re.DOTALL
)
_FUNCTIONS = {
    "trim": _preserve_markup(str.strip),
    "upper": _preserve_markup(str.upper),
    "lower": _preserve_markup(str.lower),
    "length": len,
}
_OPERATORS = {
    ast.Sub: operator.sub,
    ast.Mod: lambda a, b: operator.index(a) % b,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}


def _literal(value: Any) -> Constant:
    return Constant(Markup(value) if isinstance(value, str) else value)


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """Tokenize the source into ``(kind, content)`` pairs. A statement's kind is its keyword."""
    position, strip_leading = 0, False
    for tag in [*_TAG.finditer(source), None]:
        tag_body = tag[tag.lastgroup] if tag else ""
        text = source[position : tag.start() if tag else None]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if strip_leading else text
        yield "<text>", text.rstrip() if tag_body.startswith("-") else text
        if not tag:
            return
        position = tag.end()
        strip_leading = tag_body.endswith("-")
        tag_body = tag_body.removeprefix("-").removesuffix("-").strip()
        if tag.lastgroup == "write":
            yield "<write>", tag_body
        elif tag.lastgroup == "statement":
            yield re.match(r"(\w*)\s*(.*)", tag_body, re.DOTALL).groups()


class _Parser:
    def __init__(self, source: str, constants: Mapping[str, Any], escaper: Escaper):
        def add(a: Any, b: Any) -> Any:
            if isinstance(a, Markup) or isinstance(b, Markup):
                return Markup(escaper.escape(a) + escaper.escape(b))
            return a + b

        self._tokens = _tokens(source)
        self._constants = constants
        self._operators = {ast.Add: add, **_OPERATORS}
        self._terms_of: dict[str, int] = {}

    def template(self) -> tuple[Node, Node, Node]:
        """Parse the template into its prologue, loop body and epilogue."""
        scope = set()
        prologue, _, loop_header = self._block(scope, "for")
        if f"for {loop_header}".split() != _LOOP.split():
            raise TemplateError(f"The only loop is '{_LOOP}'")
        loop_body = self._block({*scope, *_TURN_VARIABLES}, "endfor")[0]
        return prologue, loop_body, self._block(scope, "<end>")[0]

    def _block(self, scope: set[str], *terminators: str) -> tuple[Block, str, str]:
        steps = []
        while True:
            kind, content = next(self._tokens, ("<end>", ""))
            if kind in terminators:
                return Block(tuple(steps)), kind, content
            steps.append(self._statement(kind, content, scope, terminators))

    def _statement(
        self, kind: str, content: str, scope: set[str], terminators: Sequence[str]
    ) -> Node:
        match kind:
            case "<text>":
                return Write(_literal(content))
            case "<write>":
                return Write(self._expression(content, scope))
            case "generation":
                return Generation(self._block(scope, "endgeneration")[0])
            case "if":
                return self._choice(content, scope)
            case "set" if assignment := re.fullmatch(
                r"(\w+)\s*=(.*)", content, re.DOTALL
            ):
                if assignment[1] in self._constants:
                    raise TemplateError(f"{assignment[1]} is a constant")
                value = self._expression(assignment[2], scope)
                scope.add(assignment[1])
                self._terms_of[assignment[1]] = max(
                    self._terms(value), self._terms_of.get(assignment[1], 0)
                )
                return Assign(assignment[1], value)
        raise TemplateError(
            f"Expected {' or '.join(terminators)}, but found {kind} {content}".strip()
        )

    def _choice(self, condition: str, scope: set[str]) -> Node:
        """Parse an if/elif/else chain. Variables first defined in a branch are local to it."""
        test = self._expression(condition, scope)
        then, terminator, content = self._block({*scope}, "elif", "else", "endif")
        if terminator == "elif":
            return Conditional(test, then, self._choice(content, scope))
        return Conditional(
            test,
            then,
            self._block({*scope}, "endif")[0] if terminator == "else" else Block(),
        )

    def _terms(self, expression: Node) -> int:
        """Count an expression's terms with variables inlined, raising if over `MAX_TERMS`."""
        num_terms, stack = 0, [expression]
        while stack:
            node = stack.pop()
            num_terms += (
                self._terms_of.get(node.name, 1) if isinstance(node, Variable) else 1
            )
            if num_terms > MAX_TERMS:
                raise TemplateError(f"An expression grows past {MAX_TERMS} terms")
            match node:
                case Call(_, arguments):
                    stack += arguments
                case Conditional(test, then, otherwise):
                    stack += [test, then, otherwise]
        return num_terms

    def _expression(self, source: str, scope: set[str]) -> Node:
        def convert(node: ast.expr) -> Node:
            match node:
                case ast.Constant(str() | int() as value):
                    return _literal(value)
                case ast.Name(name) if name in self._constants:
                    return _literal(self._constants[name])
                case ast.Name() | ast.Attribute() if ast.unparse(node) in scope:
                    return Variable(ast.unparse(node))
                case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if (
                    type(op) in self._operators
                ):
                    return Call(self._operators[type(op)], (convert(a), convert(b)))
                case ast.UnaryOp(ast.Not(), value):
                    return Call(operator.not_, (convert(value),))
                case ast.BoolOp(ast.And(), values):
                    return reduce(
                        lambda acc, x: Conditional(x, acc, x),
                        map(convert, values[::-1]),
                    )
                case ast.BoolOp(ast.Or(), values):
                    return reduce(
                        lambda acc, x: Conditional(x, x, acc),
                        map(convert, values[::-1]),
                    )
                case ast.IfExp(test, then, otherwise):
                    return Conditional(convert(test), convert(then), convert(otherwise))
                case ast.List(items) | ast.Tuple(items):
                    return Call(lambda *values: values, tuple(map(convert, items)))
                case ast.Call(ast.Name(name), [value], []) if name in _FUNCTIONS:
                    return Call(_FUNCTIONS[name], (convert(value),))
            raise TemplateError(f"A template cannot use {ast.unparse(node)}")

        try:
            expression = convert(ast.parse(f"({source})", mode="eval").body)
        except (SyntaxError, RecursionError) as error:
            raise TemplateError(f"Malformed expression: {source}") from error
        self._terms(expression)
        return expression


def _fold_block(steps: Sequence[Node]) -> Block:
    merged_steps = []
    for folded in map(fold, steps):
        for step in folded.steps if isinstance(folded, Block) else [folded]:
            match merged_steps[-1:], step:
                case _, Write(Constant("")):
                    continue
                case [Write(Constant(previous))], Write(Constant(current)):
                    merged_steps[-1] = Write(_literal(f"{previous}{current}"))
                case _:
                    merged_steps.append(step)
    return Block(tuple(merged_steps))


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches, and merge adjacent literal text."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*(argument.value for argument in arguments)))
            return Call(function, arguments)
        case Conditional(test, then, otherwise):
            if isinstance(test := fold(test), Constant):
                return fold(then if test.value else otherwise)
            return Conditional(test, fold(then), fold(otherwise))
        case Write(value):
            return Write(fold(value))
        case Assign(name, value):
            return Assign(name, fold(value))
        case Generation(body):
            return Generation(fold(body))
        case Block(steps):
            return _fold_block(steps)
    return node


@dataclass
class _Rendering:
    variables: dict[str, Any] = field(default_factory=dict)
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def mark(self, body: Callable[["_Rendering"], Any]) -> None:
        """Record the output of ``body`` as one generation span, replacing any nested spans."""
        start = self.length
        num_prior_spans = len(self.spans)
        body(self)
        self.spans[num_prior_spans:] = [(start, self.length)]


def _compile_node(
    node: Node, escape: Callable[[Any], str]
) -> Callable[[_Rendering], Any]:
    def compile_children(*nodes: Node) -> list[Callable[[_Rendering], Any]]:
        return [_compile_node(child, escape) for child in nodes]

    match node:
        case Constant(value):
            return lambda state: value
        case Variable(name):
            return lambda state: state.variables[name]
        case Call(function, arguments):
            arguments = compile_children(*arguments)
            return lambda state: function(*[argument(state) for argument in arguments])
        case Conditional(test, then, otherwise):
            test, then, otherwise = compile_children(test, then, otherwise)
            return lambda state: then(state) if test(state) else otherwise(state)
        case Write(value):
            (value,) = compile_children(value)
            return lambda state: state.write(escape(value(state)))
        case Assign(name, value):
            (value,) = compile_children(value)
            return lambda state: state.variables.update({name: value(state)})
        case Generation(body):
            (body,) = compile_children(body)
            return lambda state: state.mark(body)
        case Block(steps):
            steps = compile_children(*steps)
            return lambda state: [step(state) for step in steps]


class CompiledTemplate:
    """A compiled template that inlines ``constants`` and escapes ``controls`` in all input data."""

    def __init__(
        self, source: str, constants: Mapping[str, Any], controls: Sequence[str]
    ):
        escaper = Escaper(controls)
        try:
            self.trees = tuple(
                map(fold, _Parser(source, constants, escaper).template())
            )
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"A constant expression fails: {error}") from error
        self._opening, self._turn, self._closing = (
            _compile_node(t, escaper.escape) for t in self.trees
        )

    def render(
        self, turns: Sequence[tuple[str, str]], first: int = 0, total: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` pairs and return the output text and its generation spans.

        ``turns`` may be a slice starting at index ``first`` of a conversation with ``total`` turns.
        Concatenating the rendered slices in order gives the text of the full conversation.
        """
        total = first + len(turns) if total is None else total
        state = _Rendering()
        self._opening(state)
        outer_variables = state.variables
        if first > 0:
            state = _Rendering()
        for index, (role, text) in enumerate(turns, first):
            values = (role, text, index, index == 0, index == total - 1, total)
            state.variables = outer_variables | dict(zip(_TURN_VARIABLES, values))
            self._turn(state)
        if first + len(turns) == total:
            state.variables = outer_variables
            self._closing(state)
        return "".join(state.pieces), state.spans
