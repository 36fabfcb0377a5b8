"""Conversations formatted by compiled templates, with the assistant's text marked for training.

The template language has text, ``{{ expression }}``, ``{% for x in list %}``,
``{% if %}``, ``{% elif %}``, ``{% else %}`` and ``{% generation %}``, whose
output is what a model learns to write. Expressions have strings, numbers,
names, fields (``turn.role``), ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``,
brackets and filters. A template reaches nothing but its variables' fields and
the filters it is given. It is parsed into a syntax tree, constant parts are
computed once, and the rest becomes Python closures that yield text.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Begin and end of a turn, and of its role.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
TURNS = ("{% for turn in messages %}<s>[INST]{{ turn.role | escape }}[/INST]"
         "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
         "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}")

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
SYMBOL = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)"""
                    r"|(?P<sign>==|!=|[+|().]))")
ESCAPES = {"n": "\n", "t": "\t"}
Piece = tuple[str, bool]


class Escape:
    """Breaks control strings inside texts by a backslash after their first character, reversibly.

    Where the text has backslashes at that place already, it gets one more, so that removing one restores it.
    """

    def __init__(self, controls: tuple[str, ...] = CONTROLS):
        tails = "|".join(f"{re.escape(c[0])}(?=B{re.escape(c[1:])})" for c in controls)
        self.plain = re.compile(tails.replace("B", r"\\*"))
        self.broken = re.compile(f"({tails.replace('B', chr(92) * 2 + '+')}){chr(92) * 2}")

    def __call__(self, text: str) -> str:
        return self.plain.sub(lambda m: m[0] + "\\", text)

    def undo(self, text: str) -> str:
        return self.broken.sub(r"\1", text)


class Expressions:
    """Parses one expression into nested tuples, computing constant parts."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.filters, self.symbols, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            m = SYMBOL.match(source, at)
            if not m:
                raise ValueError(f"cannot read {source[at:]!r} in a template")
            self.symbols.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()

    def take(self, *values: str) -> str | None:
        """The next symbol if it is one of ``values``."""
        if self.symbols and self.symbols[0][0] != "text" and self.symbols[0][1] in values:
            return self.symbols.pop(0)[1]
        return None

    def parse(self) -> tuple:
        tree = self.choice()
        if self.symbols:
            raise ValueError(f"unexpected {self.symbols[0][1]!r} in a template")
        return tree

    def choice(self) -> tuple:
        left = self.every()
        while self.take("or"):
            left = fold("or", left, self.every())
        return left

    def every(self) -> tuple:
        left = self.negation()
        while self.take("and"):
            left = fold("and", left, self.negation())
        return left

    def negation(self) -> tuple:
        return fold("not", self.negation()) if self.take("not") else self.comparison()

    def comparison(self) -> tuple:
        left = self.total()
        while sign := self.take("==", "!="):
            left = fold(sign, left, self.total())
        return left

    def total(self) -> tuple:
        left = self.filtered()
        while self.take("+"):
            left = fold("+", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        value = self.value()
        while self.take("|"):
            name = self.name()
            if name not in self.filters:
                raise ValueError(f"unknown filter {name!r}")
            value = fold(self.filters[name], value)
        return value

    def value(self) -> tuple:
        if self.take("("):
            inner = self.choice()
            if not self.take(")"):
                raise ValueError("a bracket in a template is not closed")
            return inner
        kind, symbol = self.symbols.pop(0) if self.symbols else (None, None)
        if kind == "text":
            return "const", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), symbol[1:-1], flags=re.DOTALL)
        if kind == "number":
            return "const", int(symbol)
        if kind != "name":
            raise ValueError("a value is missing in a template")
        path = [symbol]
        while self.take("."):
            path.append(self.name())
        return "field", path

    def name(self) -> str:
        kind, symbol = self.symbols.pop(0) if self.symbols else (None, None)
        if kind != "name":
            raise ValueError("a name is missing in a template")
        return symbol


OPERATIONS = {"or": lambda a, b: a or b, "and": lambda a, b: a and b, "not": lambda a: not a, "==": lambda a, b: a == b,
              "!=": lambda a, b: a != b, "+": lambda a, b: a + b}


def fold(operation, *parts: tuple) -> tuple:
    """The node of an operation, or its value if all parts are constant."""
    function = OPERATIONS.get(operation, operation) if isinstance(operation, str) else operation
    if all(p[0] == "const" for p in parts):
        return "const", function(*(p[1] for p in parts))
    return "apply", function, parts


def value_of(tree: tuple) -> Callable[[dict], object]:
    """The closure that computes an expression from the variables."""
    if tree[0] == "const":
        return lambda env, value=tree[1]: value
    if tree[0] == "field":
        first, *rest = tree[1]

        def field(env: dict):
            value = env[first]
            for name in rest:
                value = value[name]
            return value
        return field
    function, parts = tree[1], [value_of(p) for p in tree[2]]
    if len(parts) == 1:
        return lambda env, only=parts[0]: function(only(env))
    return lambda env, a=parts[0], b=parts[1]: function(a(env), b(env))


def parse(template: str, filters: dict[str, Callable]) -> list[tuple]:
    """The syntax tree of a template: a list of nodes."""
    at, tokens = 0, []
    for m in TAG.finditer(template):
        tokens += [("text", template[at:m.start()]), ("output", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    tokens.append(("text", template[at:]))
    expression = lambda source: Expressions(source, filters).parse()

    def block(ends: tuple[str, ...]) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []

        def text(value: str) -> None:
            if value and nodes and nodes[-1][0] == "text":
                nodes[-1] = "text", nodes[-1][1] + value
            elif value:
                nodes.append(("text", value))

        while tokens:
            kind, source = tokens.pop(0)
            word, _, rest = source.partition(" ")
            if kind == "text":
                text(source)
            elif kind == "output":
                tree = expression(source)
                text(str(tree[1])) if tree[0] == "const" else nodes.append(("output", tree))
            elif word in ends:
                return nodes, source
            elif word == "generation":
                nodes.append(("generation", block(("endgeneration",))[0]))
            elif word == "for" and (m := re.fullmatch(r"(\w+) in (.+)", rest)):
                nodes.append(("for", m[1], expression(m[2]), block(("endfor",))[0]))
            elif word == "if":
                branches, closing = [], f"if {rest}"
                while closing.startswith(("if", "elif")):
                    test = expression(closing.partition(" ")[2])
                    body, closing = block(("elif", "else", "endif"))
                    branches.append((test, body))
                if closing == "else":
                    branches.append((("const", True), block(("endif",))[0]))
                branches = [b for b in branches if b[0][0] != "const" or b[0][1]]
                if branches and branches[0][0][0] == "const":
                    for node in branches[0][1]:
                        text(node[1]) if node[0] == "text" else nodes.append(node)
                elif branches:
                    nodes.append(("if", branches))
            else:
                raise ValueError(f"unexpected tag {source!r} in a template")
        if ends:
            raise ValueError(f"{ends[-1]!r} is missing in a template")
        return nodes, ""

    return block(())[0]


def renderer(nodes: list[tuple], learned: bool = False) -> Callable[[dict], Iterator[Piece]]:
    """The closure that yields (text, whether a model learns to write it)."""
    steps: list[Callable[[dict], Iterator[Piece]]] = []
    for node in nodes:
        if node[0] == "text":
            steps.append(lambda env, piece=(node[1], learned): (piece,))
        elif node[0] == "output":
            steps.append(lambda env, value=value_of(node[1]): ((str(value(env)), learned),))
        elif node[0] == "generation":
            steps.append(renderer(node[1], True))
        elif node[0] == "for":
            def loop(env: dict, name=node[1], items=value_of(node[2]), body=renderer(node[3], learned)) -> Iterator[Piece]:
                for item in items(env):
                    yield from body({**env, name: item})
            steps.append(loop)
        else:
            def choose(env: dict, branches=tuple((value_of(t), renderer(b, learned)) for t, b in node[1])) -> Iterator[Piece]:
                for test, body in branches:
                    if test(env):
                        yield from body(env)
                        return
            steps.append(choose)

    def render(env: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(env)
    return render


def compile_template(template: str = TURNS, controls: tuple[str, ...] = CONTROLS) -> Callable[[dict], Iterator[Piece]]:
    """Compile a template; its filters are ``escape``, ``trim``, ``lower`` and ``upper``."""
    filters = {"escape": Escape(controls), "trim": str.strip, "lower": str.lower, "upper": str.upper}
    return renderer(parse(template, filters))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def format_conversations(turns: DataFrame, template: str = TURNS, part_chars: int = 1 << 20) -> DataFrame:
    """Format each conversation of ``turns (conv_id, turn, role, text)``, its rows in the order of ``turn``.

    Returns rows ``(conv_id, part, text, learned)``: the formatted text, long ones in several parts, and where in a
    part the text is that a model learns to write. Null roles and texts are empty, rows of equal turn stand in the
    order of role and text, and rows without conversation are left out. A conversation is rendered as a stream, so
    its length is not bounded by memory.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template)
        for conversation, rows in itertools.groupby(_rows(batches), key=lambda r: r[0]):
            messages = ({"role": role or "", "text": text or ""} for _, _, role, text in rows)
            part, texts, spans, size = 0, [], [], 0
            for text, learned in itertools.chain(write({"messages": messages}), [(None, False)]):
                if text is None or size > part_chars:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([conversation], pa.int64()), pa.array([part], pa.int64()), pa.array(["".join(texts)]),
                         pa.array([spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                        ["conv_id", "part", "text", "learned"])
                    part, texts, spans, size = part + 1, [], [], 0
                if text:
                    if learned:
                        spans.append({"start": size, "end": size + len(text)})
                    texts.append(text)
                    size += len(text)

    return (turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(render, "conv_id long, part long, text string, learned array<struct<start: long, end: long>>"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read turns and learned text back from :func:`format_conversations` with its own template.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``; the digests are of all
    roles and texts, each with a newline after it, and of the learned text alone, both as they were before escaping.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        undo, found = Escape().undo, []
        for conversation, parts in itertools.groupby(_rows(batches), key=lambda r: r[0]):
            turns, loss, rest, n, learned_chars, chars = hashlib.sha256(), hashlib.sha256(), "", 0, 0, 0
            for _, _, text, learned in parts:
                chars += len(text)
                for span in learned:
                    own = undo(text[span["start"]:span["end"]])
                    learned_chars += len(own)
                    loss.update(own.encode("utf-8", "surrogatepass"))
                *complete, rest = (rest + text).split("</s>")
                for turn in complete:
                    role, _, said = turn.removeprefix("<s>[INST]").partition("[/INST]")
                    turns.update(f"{undo(role)}\n{undo(said)}\n".encode("utf-8", "surrogatepass"))
                n += len(complete)
            found.append((conversation, n, turns.hexdigest(), learned_chars, loss.hexdigest(), chars))
            if len(found) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                              "formatted_chars long"))
