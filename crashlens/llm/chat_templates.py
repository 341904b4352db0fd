"""Format conversations with compiled templates.

A template is text with ``{{ expression }}`` and ``{% statement %}`` parts. It
is parsed into a syntax tree, constant parts are folded, and each node becomes a
Python closure. There is no ``eval``: expressions reach only the names given to
the template and a fixed set of filters, and have no calls or attributes other
than dictionary keys, so templates from untrusted sources are safe to run.

Statements are ``for x in list``, ``if``, ``elif``, ``else``, ``set x = value``
and ``generation``, whose text a model learns to write. Rendering returns the
text and the spans of its generation parts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

PARTS = re.compile(r"\{%-?\s*(?P<statement>.*?)\s*-?%\}|\{\{-?\s*(?P<value>.*?)\s*-?\}\}", re.DOTALL)
TOKENS = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|<=|>=|[-+%<>()\[\].|~]))""")
ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
CONSTANTS = {"true": True, "false": False, "none": None}
COMPARE = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b, ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b}
ADD = {"+": lambda a, b: a + b, "-": lambda a, b: a - b, "~": lambda a, b: shown(a) + shown(b), "%": lambda a, b: a % b}

Node = tuple
Closure = Callable[[dict, "Output"], Any]


def shown(value: Any) -> str:
    return "" if value is None else str(value)


class TemplateError(ValueError):
    """A template that doesn't parse."""


class Output:
    """Text written so far, and the spans that are to be learned."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class Expression:
    """Recursive descent over one expression: or, and, not, comparison, sums, filters, keys, values."""

    def __init__(self, source: str):
        self.source, self.tokens, at = source, [], 0
        while source[at:].strip():
            found = TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.at = 0

    def peek(self) -> str | None:
        return self.tokens[self.at][1] if self.at < len(self.tokens) and self.tokens[self.at][0] != "text" else None

    def accept(self, *wanted: str) -> str | None:
        if (token := self.peek()) in wanted:
            self.at += 1
            return token
        return None

    def expect(self, wanted: str) -> None:
        if not self.accept(wanted):
            raise TemplateError(f"{wanted!r} is missing in {self.source!r}")

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"can't read the end of {self.source!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.accept("or"):
            node = ("or", node, self.both())
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.accept("and"):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> Node:
        return ("not", self.negated()) if self.accept("not") else self.compared()

    def compared(self) -> Node:
        node = self.summed()
        while sign := self.accept(*COMPARE):
            node = ("apply", COMPARE[sign], node, self.summed())
        return node

    def summed(self) -> Node:
        node = self.filtered()
        while sign := self.accept(*ADD):
            node = ("apply", ADD[sign], node, self.filtered())
        return node

    def filtered(self) -> Node:
        node = self.keyed()
        while self.accept("|"):
            node = ("filter", self.name(), node)
        return node

    def keyed(self) -> Node:
        node = self.value()
        while True:
            if self.accept("."):
                node = ("key", node, ("constant", self.name()))
            elif self.accept("["):
                node = ("key", node, self.either())
                self.expect("]")
            else:
                return node

    def name(self) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError(f"a name is missing in {self.source!r}")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def value(self) -> Node:
        if self.accept("("):
            node = self.either()
            self.expect(")")
            return node
        if self.at >= len(self.tokens):
            raise TemplateError(f"a value is missing in {self.source!r}")
        kind, token = self.tokens[self.at]
        self.at += 1
        if kind == "text":
            return "constant", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.DOTALL)
        if kind == "number":
            return "constant", int(token)
        if kind == "name":
            return ("constant", CONSTANTS[token]) if token in CONSTANTS else ("name", token)
        raise TemplateError(f"{token!r} isn't a value in {self.source!r}")


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    parts, at = [], 0
    for found in PARTS.finditer(template):
        parts.append(("text", template[at : found.start()]))
        parts.append(("value", found["value"]) if found["value"] is not None else ("statement", found["statement"]))
        at = found.end()
    parts.append(("text", template[at:]))
    place = 0

    def block(*ends: str) -> tuple[Node, str]:
        """Nodes up to one of the closing statements, and that statement."""
        nonlocal place
        nodes = []
        while place < len(parts):
            kind, source = parts[place]
            place += 1
            if kind == "text":
                nodes.append(("write", ("constant", source)))
            elif kind == "value":
                nodes.append(("write", Expression(source).whole()))
            elif (word := source.split(" ", 1)[0]) in ends:
                return ("block", nodes), source
            elif word == "for" and (loop := re.fullmatch(r"for (\w+) in (.+)", source, re.DOTALL)):
                nodes.append(("for", loop[1], Expression(loop[2]).whole(), block("endfor")[0]))
            elif word == "if":
                nodes.append(branches(source[3:]))
            elif word == "set" and (given := re.fullmatch(r"set (\w+) = (.+)", source, re.DOTALL)):
                nodes.append(("set", given[1], Expression(given[2]).whole()))
            elif word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            else:
                raise TemplateError(f"unknown statement {source!r}")
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return ("block", nodes), ""

    def branches(condition: str) -> Node:
        then, end = block("elif", "else", "endif")
        if end.startswith("elif "):
            other = branches(end[5:])
        else:
            other = block("endif")[0] if end == "else" else ("block", [])
        return "if", Expression(condition).whole(), then, other

    return block()[0]


def fold(node: Any, filters: dict[str, Callable]) -> Any:
    """The same tree with constant parts worked out and neighbouring constant texts joined."""
    if isinstance(node, list):
        return [fold(x, filters) for x in node]
    if not isinstance(node, tuple) or node[0] == "constant":
        return node
    node = tuple(fold(x, filters) for x in node)
    is_constant = lambda x: isinstance(x, tuple) and x[0] == "constant"
    match node[0]:
        case "apply" if is_constant(node[2]) and is_constant(node[3]):
            return "constant", node[1](node[2][1], node[3][1])
        case "filter" if is_constant(node[2]) and node[1] in filters:
            return "constant", filters[node[1]](node[2][1])
        case "not" if is_constant(node[1]):
            return "constant", not node[1][1]
        case "if" if is_constant(node[1]):
            return node[2] if node[1][1] else node[3]
        case "block":
            nodes: list[Node] = []
            for inner in node[1]:
                for x in inner[1] if inner[0] == "block" else [inner]:
                    if x[0] == "write" and is_constant(x[1]):
                        if nodes and nodes[-1][0] == "write" and is_constant(nodes[-1][1]):
                            nodes[-1] = ("write", ("constant", nodes[-1][1][1] + shown(x[1][1])))
                            continue
                        x = ("write", ("constant", shown(x[1][1])))
                        if not x[1][1]:
                            continue
                    nodes.append(x)
            return "block", nodes
    return node


def generate(node: Node, filters: dict[str, Callable]) -> Closure:
    """A closure that evaluates a node over the names in scope."""
    make = lambda x: generate(x, filters)
    match node:
        case ("constant", value):
            return lambda names, out: value
        case ("name", name):
            return lambda names, out: names.get(name)
        case ("key", of, key):
            of, key = make(of), make(key)

            def look(names, out):
                holder, wanted = of(names, out), key(names, out)
                if isinstance(holder, dict):
                    return holder.get(wanted)
                return holder[wanted] if isinstance(holder, (list, tuple, str)) and isinstance(wanted, int) and -len(holder) <= wanted < len(holder) else None

            return look
        case ("apply", function, left, right):
            left, right = make(left), make(right)
            return lambda names, out: function(left(names, out), right(names, out))
        case ("filter", name, of):
            if name not in filters:
                raise TemplateError(f"unknown filter {name!r}")
            function, of = filters[name], make(of)
            return lambda names, out: function(of(names, out))
        case ("and", left, right):
            left, right = make(left), make(right)
            return lambda names, out: left(names, out) and right(names, out)
        case ("or", left, right):
            left, right = make(left), make(right)
            return lambda names, out: left(names, out) or right(names, out)
        case ("not", of):
            of = make(of)
            return lambda names, out: not of(names, out)
        case ("write", of):
            of = make(of)
            return lambda names, out: out.write(shown(of(names, out)))
        case ("set", name, of):
            of = make(of)
            return lambda names, out: names.__setitem__(name, of(names, out))
        case ("if", condition, then, other):
            condition, then, other = make(condition), make(then), make(other)
            return lambda names, out: then(names, out) if condition(names, out) else other(names, out)
        case ("block", nodes):
            steps = [make(x) for x in nodes]

            def run(names, out):
                for step in steps:
                    step(names, out)

            return run
        case ("for", name, over, body):
            over, body = make(over), make(body)

            def loop(names, out):
                items = list(over(names, out) or ())
                for index, item in enumerate(items):
                    names[name], names["loop"] = item, {"index": index + 1, "first": index == 0, "last": index == len(items) - 1}
                    body(names, out)

            return loop
        case ("generation", body):
            body = make(body)

            def learned(names, out):
                start = out.length
                body(names, out)
                out.spans.append((start, out.length))

            return learned
    raise TemplateError(f"unknown node {node[0]!r}")


FILTERS: dict[str, Callable] = {"trim": lambda x: shown(x).strip(), "upper": lambda x: shown(x).upper(), "lower": lambda x: shown(x).lower(), "length": len}


def compile_template(template: str, filters: dict[str, Callable] | None = None) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that returns the text and its generation spans."""
    filters = FILTERS | (filters or {})
    run = generate(fold(parse(template), filters), filters)

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        run(dict(names), out)
        return "".join(out.parts), out.spans

    return render
