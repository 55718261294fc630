"""Chat templates and formatted conversations, on made-up chat turns with odd rows."""

import random

import pytest

from candleflow.llm import chat
from candleflow.llm.chat import CONTROLS, MARKED_TURNS, formatted, marked_turns
from candleflow.llm.chat_template import Controls, Template, TemplateError, Text

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, generated string"


def written(source, messages=(), **constants):
    messages = [{"role": r, "text": t} for r, t in messages]
    return "".join(p.text for p in Template(source, CONTROLS, constants).parts(messages, 1000))


def test_statements_and_expressions():
    talk = [("system", " be kind "), ("user", "hi"), ("assistant", "yes?")]
    source = (
        "{% for m in messages %}{% if m.role == 'system' %}({{ m.text | trim }})"
        "{% elif loop.last and not loop.first %}{{ loop.index + '. ' + m.text }}{% else %}{{ m.text }}, {% endif %}{% endfor %}"
    )
    assert written(source, talk) == "(be kind)hi, 3. yes?"
    assert written("{{ 'a' != 'b' and 'x' or 'y' }}{{ ('a' == 'b') or 2 }}") == "x2"
    assert written("{% for m in messages %}x{% endfor %}") == ""


def test_constants_are_folded():
    source = "<{% if ask and not quiet %}{{ prompt | trim }}{% else %}{% for m in messages %}{{ m.text }}{% endfor %}{% endif %}>"
    tree = Template(source, CONTROLS, {"ask": True, "quiet": False, "prompt": " p "}).tree
    assert tree == (Text("<p>"),)


@pytest.mark.parametrize("source", [
    "{{ m.text }}", "{{ open('x') }}", "{% for m in messages %}{{ m.__class__ }}{% endfor %}", "{{ 'a'.upper }}", "{{ 'a' | eval }}",
    "{{ 'a' + }}", "{{ ('a' }}", "{{ 'a' 'b' }}", "{% if 'a' %}", "{% endfor %}", "{% import os %}", "{% for x in secrets %}{% endfor %}",
    "{% for m in messages %}{% endfor %}{% for m in messages %}{% endfor %}", "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
])
def test_a_template_can_only_use_its_input(source):
    with pytest.raises(TemplateError):
        Template(source, CONTROLS)


def test_escaping_is_reversible():
    rng = random.Random(3)
    bits = [*CONTROLS.strings, "<", "\\", "/s>", "[", "INST]", "|im_end|>", "x"]
    for _ in range(3000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(8)))
        safe = CONTROLS.escape(text)
        assert not any(c in safe for c in CONTROLS.strings) and CONTROLS.unescape(safe) == text
    with pytest.raises(ValueError):
        Controls(["<a<b>", "<b>"])


def rows(spark, conversations):
    found = [(c, i, r, t, "p", "g") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(found)
    return spark.createDataFrame(found, SCHEMA)


@pytest.mark.parametrize("part_chars", [1_000_000, 60])
def test_formatted_text_gives_the_conversation_back(spark, monkeypatch, part_chars):
    monkeypatch.setattr(chat, "PART_CHARS", part_chars)
    rng = random.Random(4)
    said = ["", None, "é\n", "ok", "</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "w " * 50_000]
    conversations = {c: [(rng.choice(["user", "assistant", None, "</s>"]), rng.choice(said)) for _ in range(rng.randrange(1, 9))] for c in range(40)}
    conversations[40] = [("assistant", "same")] * 300
    parts = {}
    for r in formatted(rows(spark, conversations)).collect():
        assert r.part == len(parts.setdefault(r.conv_id, []))
        parts[r.conv_id].append(r)
    assert parts.keys() == conversations.keys()
    assert (len(parts[40]) > 1) == (part_chars == 60)
    for c, turns in conversations.items():
        turns = [(r or "", t or "") for r, t in turns]
        assert [t for p in parts[c] for t in marked_turns(p.text)] == turns
        learned = [CONTROLS.unescape(p.text[s.start : s.end]) for p in parts[c] for s in p.generated]
        assert learned == [t for r, t in turns if r == "assistant"]


def test_order_of_odd_rows_and_other_templates(spark):
    found = spark.createDataFrame(
        [(1, 0, "b", "2", "", ""), (1, 0, "a", "3", "", ""), (1, None, "c", "1", "", ""), (None, 0, "x", "lost", "", "")], SCHEMA
    )
    source = "{% for m in messages %}{{ m.text }}{% if not loop.last %}{{ sep }}{% endif %}{% endfor %}"
    out = formatted(found, Template(source, CONTROLS, {"sep": "-"})).collect()
    assert [(r.conv_id, r.text) for r in out] == [(1, "1-3-2")]
    assert formatted(found.limit(0)).collect() == []
    assert MARKED_TURNS
