"""Chat templates: a small sandboxed language, compiled to Python closures.

    {% for m in messages %}<|im_start|>{{ m.role | escape }}<|im_sep|>...{% endfor %}

Statements are ``for NAME in messages``, ``if`` / ``elif`` / ``else`` and
``generation``, which marks what a model is to learn. Expressions know strings,
numbers, true and false, the loop's name with ``.role`` and ``.text``,
``loop.first``, ``loop.last``, ``loop.index``, ``==``, ``!=``, ``not``, ``and``,
``or``, ``+`` and filters. There are no calls, no attributes of Python objects
and no other names but the constants given to the compiler, so a template can
only rearrange its input. Anything else raises ``TemplateError`` on compiling.

A template is parsed into a syntax tree, constant parts are folded into text, and
every node left becomes a generator of pieces. Messages are read once and in
order, so a conversation needs no more memory than its longest turn.

``escape`` puts a backslash into every control string of a text, and one more into
those that have some already; ``unescape`` takes one out again. So control
strings in formatted text are always the template's own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from enum import Enum
from typing import Any, NamedTuple


class Mark(Enum):
    """Pieces that are no text: a span to learn starts or ends, or the text may be cut."""

    START = 1
    END = 2
    CUT = 3


class TemplateError(ValueError):
    """The template is not well formed or uses something that it may not."""


class Controls:
    """Strings that structure a formatted conversation, and how to keep them out of its texts."""

    def __init__(self, strings: Iterable[str]):
        self.strings = tuple(strings)
        firsts = "".join(sorted({s[0] for s in self.strings}))
        if "\\" in "".join(self.strings) or any(c in s[1:] for s in self.strings for c in firsts) or min(map(len, self.strings)) < 2:
            raise ValueError("control strings need two characters, no backslash, and none of their first characters further in")
        rest = lambda c: "|".join(re.escape(s[1:]) for s in self.strings if s[0] == c)
        self._plain = re.compile("|".join(rf"{re.escape(c)}(?=\\*(?:{rest(c)}))" for c in firsts))
        self._escaped = re.compile("|".join(rf"(?<={re.escape(c)})\\(?=\\*(?:{rest(c)}))" for c in firsts))

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text) if "\\" in text else text


class Text(NamedTuple):
    value: Any


class Field(NamedTuple):
    name: str
    field: str


class Apply(NamedTuple):
    function: str
    parts: tuple


class For(NamedTuple):
    name: str
    body: tuple


class If(NamedTuple):
    test: Any
    then: tuple
    otherwise: tuple


class Generation(NamedTuple):
    body: tuple


OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: f"{a}{b}",
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}
_BINDING = (("or",), ("and",), ("==", "!="), ("+",))
_TAG = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}", re.S)
_TOKEN = re.compile(r"""\s*(?:('[^']*'|"[^"]*"|\d+)|([A-Za-z_]\w*(?:\.\w+)?)|(==|!=|[+|()]))""")
_FIELDS = {"message": ("role", "text"), "loop": ("first", "last", "index")}


class _Expression:
    """One expression, parsed by precedence: the loosest operators first."""

    def __init__(self, source: str, names: dict[str, Any], filters: Iterable[str]):
        self.source, self.names, self.filters, self.at, self.tokens = source, names, filters, 0, []
        end = 0
        while source[end:].strip():
            m = _TOKEN.match(source, end)
            if not m:
                raise TemplateError(f"cannot read {source[end:]!r}")
            self.tokens.append(m)
            end = m.end()

    def next_is(self, *texts: str) -> str | None:
        found = self.tokens[self.at].group().strip() if self.at < len(self.tokens) else None
        if found not in texts:
            return None
        self.at += 1
        return found

    def parse(self):
        tree = self.level(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at].group().strip()!r} in {self.source!r}")
        return tree

    def level(self, n: int):
        if n == len(_BINDING):
            return self.value()
        left = self.level(n + 1)
        while found := self.next_is(*_BINDING[n]):
            left = Apply(found, (left, self.level(n + 1)))
        return left

    def value(self):
        if self.next_is("not"):
            return Apply("not", (self.level(2),))
        if self.next_is("("):
            tree = self.level(0)
            if not self.next_is(")"):
                raise TemplateError(f"unclosed bracket in {self.source!r}")
        elif self.at == len(self.tokens):
            raise TemplateError(f"{self.source!r} ends too early")
        else:
            literal, name, _ = self.tokens[self.at].groups()
            self.at += 1
            tree = Text(int(literal) if literal.isdigit() else literal[1:-1]) if literal else self.named(name)
        while self.next_is("|"):
            name = self.tokens[self.at].group(2) if self.at < len(self.tokens) else None
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            self.at += 1
            tree = Apply(name, (tree,))
        return tree

    def named(self, name: str | None):
        base, _, field = (name or "").partition(".")
        if base in self.names:
            kind = self.names[base]
            if isinstance(kind, Text) and not field:
                return kind
            if not isinstance(kind, Text) and field in _FIELDS[kind]:
                return Field(base, field)
        raise TemplateError(f"unknown name {name!r} in {self.source!r}")


def parse(source: str, constants: dict[str, Any], filters: Iterable[str]) -> tuple:
    """The syntax tree of a template, as a tuple of nodes."""
    names = {k: Text(v) for k, v in {"true": True, "false": False, **constants}.items()}
    pieces, end = [], 0
    for m in _TAG.finditer(source):
        pieces += [("text", source[end : m.start()]), ("output", m[2]) if m[1] is None else ("tag", m[1])]
        end = m.end()
    pieces.append(("text", source[end:]))
    rest, loops = iter(pieces), []

    def until(*ends: str) -> tuple[tuple, str]:
        body = []
        for kind, content in rest:
            word, _, more = content.partition(" ")
            if kind == "text":
                body.append(Text(content))
            elif kind == "output":
                body.append(_Expression(content, names, filters).parse())
            elif word in ends:
                return tuple(body), content
            elif word == "if":
                body.append(condition(more))
            elif word == "generation":
                if "generation" in names:
                    raise TemplateError("generation blocks cannot be nested")
                names["generation"] = Text("")
                body.append(Generation(until("endgeneration")[0]))
                del names["generation"]
            elif word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+messages", more)) and not loops and "generation" not in names:
                loops.append(m[1])
                names.update({m[1]: "message", "loop": "loop"})
                body.append(For(m[1], until("endfor")[0]))
                del names[m[1]], names["loop"]
            else:
                raise TemplateError(f"unexpected {content!r}; messages can be looped over once")
        if ends:
            raise TemplateError(f"missing {ends[-1]!r}")
        return tuple(body), ""

    def condition(test: str) -> If:
        tree = _Expression(test, names, filters).parse()
        then, end = until("elif", "else", "endif")
        if end.startswith("elif"):
            return If(tree, then, (condition(end[4:]),))
        return If(tree, then, until("endif")[0] if end == "else" else ())

    return until()[0]


def fold(node: Any, functions: dict[str, Callable]) -> Any:
    """The same tree with everything that is known before any message worked out; texts side by side become one."""
    if isinstance(node, Apply):
        parts = tuple(fold(p, functions) for p in node.parts)
        if all(isinstance(p, Text) for p in parts):
            return Text(functions[node.function](*(p.value for p in parts)))
        return Apply(node.function, parts)
    if isinstance(node, For):
        return For(node.name, fold(node.body, functions))
    if isinstance(node, Generation):
        return Generation(fold(node.body, functions))
    if isinstance(node, If):
        return If(fold(node.test, functions), fold(node.then, functions), fold(node.otherwise, functions))
    if isinstance(node, (Text, Field)):
        return node
    out: list = []
    for part in (fold(x, functions) for x in node):
        chosen = (part.then if part.test.value else part.otherwise) if isinstance(part, If) and isinstance(part.test, Text) else (part,)
        for x in chosen:
            if isinstance(x, Text) and out and isinstance(out[-1], Text):
                out[-1] = Text(f"{out[-1].value}{x.value}")
            elif x != Text(""):
                out.append(x)
    return tuple(out)


def _value(node: Any, functions: dict[str, Callable]) -> Callable[[dict], Any]:
    if isinstance(node, Text):
        return lambda scope: node.value
    if isinstance(node, Field):
        return lambda scope: scope[node.name][node.field]
    function, parts = functions[node.function], [_value(p, functions) for p in node.parts]
    return lambda scope: function(*(p(scope) for p in parts))


def _pieces(body: tuple, functions: dict[str, Callable]) -> Callable[[dict], Iterator]:
    """A generator function of the pieces that the nodes write."""
    writers = [_writer(x, functions) for x in body]

    def write(scope: dict) -> Iterator:
        for w in writers:
            yield from w(scope)

    return write


def _writer(node: Any, functions: dict[str, Callable]) -> Callable[[dict], Iterator]:
    if isinstance(node, If):
        test, then, otherwise = _value(node.test, functions), _pieces(node.then, functions), _pieces(node.otherwise, functions)
        return lambda scope: then(scope) if test(scope) else otherwise(scope)
    if isinstance(node, Generation):
        inner = _pieces(node.body, functions)

        def marked(scope: dict) -> Iterator:
            yield Mark.START
            yield from inner(scope)
            yield Mark.END

        return marked
    if isinstance(node, For):
        body = _pieces(node.body, functions)

        def loop(scope: dict) -> Iterator:
            rest = iter(scope["messages"])
            message, index = next(rest, None), 0
            while message is not None:
                after = next(rest, None)
                index += 1
                state = {"first": index == 1, "last": after is None, "index": index}
                yield from body({**scope, node.name: message, "loop": state})
                yield Mark.CUT
                message = after

        return loop
    value = _value(node, functions)
    return lambda scope: iter((str(value(scope)),))


class Part(NamedTuple):
    """A piece of a formatted conversation; ``generated`` holds the (start, end) of what is to be learned, in code points."""

    text: str
    generated: list[tuple[int, int]]


class Template:
    """A compiled template. ``constants`` are names that it may use, such as a system prompt."""

    def __init__(self, source: str, controls: Controls, constants: dict[str, Any] | None = None):
        self.controls = controls
        functions = {**OPERATORS, "escape": lambda x: controls.escape(str(x)), "trim": lambda x: str(x).strip()}
        self.tree = fold(parse(source, constants or {}, ("escape", "trim")), functions)
        self._write = _pieces(self.tree, functions)

    def parts(self, messages: Iterable[dict[str, str]], part_chars: int) -> Iterator[Part]:
        """The conversation in order, cut after the first message that fills a part; one part at least."""
        texts, spans, at, start, cut = [], [], 0, 0, False
        for piece in self._write({"messages": messages}):
            if piece is Mark.CUT:
                cut = at >= part_chars
                continue
            if cut:
                yield Part("".join(texts), spans)
                texts, spans, at, cut = [], [], 0, False
            if piece is Mark.START:
                start = at
            elif piece is Mark.END:
                spans.append((start, at))
            else:
                texts.append(piece)
                at += len(piece)
        yield Part("".join(texts), spans)
