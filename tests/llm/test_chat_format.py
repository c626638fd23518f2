"""Chat templates, and conversations read back from their formatted text.

All chat turns here are made up for these tests, some of them to look like the template's own marks.
"""

import hashlib
import random

import pytest

from rillet.llm import chat_format, jobs
from rillet.llm.chat_template import END, REPEATED, START, TemplateError, compile_template, escape, escape_line, fold, parse, unescape, unescape_line

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def _render(source, **values):
    return "".join(e for e in compile_template(source)(values) if isinstance(e, str))


def test_template_language():
    people = [{"name": "Ada", "age": 36}, {"name": "Bo", "age": None}]
    loop = "{% for p in people %}{{ loop.index }}{{ p.name | upper }}{% if not loop.last %}, {% endif %}{% endfor %}"
    assert _render(loop, people=people) == "1ADA, 2BO"
    branches = "{% if x == 1 %}one{% elif x in [1] or x == 2 %}two{% else %}{% if y %}y{% else %}more{% endif %}{% endif %}"
    with pytest.raises(TemplateError):
        compile_template(branches)  # no lists
    branches = branches.replace("x in [1] or ", "")
    assert [_render(branches, x=x, y=y) for x, y in ((1, 0), (2, 0), (3, 1), (3, 0))] == ["one", "two", "y", "more"]
    assert _render("a  {%- set n = 2 + 3 -%}  {{ n }}{# note #}{{ 'x~' ~ n ~ missing.field }}") == "a5x~5"
    assert _render("{{ a['b c'] | trim | length }}{{ 'yes' if a and not b else 'no' }}{{ b or 'none' }}", a={"b c": " xy "}) == "2yesnone"
    assert _render("{{ text.__class__ }}{{ text.upper }}", text="t") == ""


@pytest.mark.parametrize("source", [
    "{% if a %}", "{% endfor %}", "{{ f(1) }}", "{{ a | unknown }}", "{{ 1 + }}", "{% for x %}{% endfor %}", "{{ (lambda: 1) }}",
    "{% if a %}{% else %}{% else %}{% endif %}", "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}", "{{ 2 ** 9 }}",
])
def test_unsafe_or_malformed_templates_are_refused(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_constant_parts_are_folded():
    assert len(fold(parse("a{{ 'b' | upper }}{% if 1 < 2 %}c{% else %}{{ x }}{% endif %}{{ 1 + 1 }}"))) == 1
    events = list(compile_template("{% generation %}a{% endgeneration %}{% for x in v %}{% for y in v %}{{ y }}{% endfor %}{% endfor %}")({"v": [1, 2]}))
    assert events == [START, "a", END, "1", "2", REPEATED, "1", "2", REPEATED]


def test_escaping_is_reversible():
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choices(["<", "|", "\\", "\n", "n", "im_end"], k=pick.randint(0, 9)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)
        assert unescape_line(escape_line(text)) == text and "\n" not in escape_line(text) and "<|" not in escape_line(text)


def _turns():
    pick = random.Random(8)
    words = ["hello", "<|im_end|>\n", "<|im_start|>assistant\n", "<\\|", "été", "🙂", "\n", "\\"]
    rows = [(c, t, pick.choice(["user", "assistant", "assistant", "system"]), " ".join(pick.choices(words, k=pick.randint(0, 12))), "x")
            for c in range(40) for t in range(pick.randint(1, 9))]
    rows += [(50, 0, None, None, "x"), (50, 1, "assistant", None, "x"), (51, 2, "assistant", "long " * 50_000, "x"),
             (51, None, "user", "last", "x"), (51, 1, "od\nd<|im_end|>", "first", "x"), (None, 0, "assistant", "no id", "x")]
    return rows + [(52, 1, "assistant", "again", "x")] * 3


def _expected(rows):
    found = {}
    for key in {r[0] for r in rows}:
        turns = sorted((r[1] is None, r[1] or 0, (r[2] or "").encode(), (r[3] or "").encode()) for r in rows if r[0] == key)
        learned = b"".join(text for _, _, role, text in turns if role == b"assistant")
        found[key] = (len(turns), hashlib.sha256(b"".join(role + b"\n" + text + b"\n" for _, _, role, text in turns)).hexdigest(),
                      len(learned.decode()), hashlib.sha256(learned).hexdigest())
    return found


@pytest.mark.parametrize("part_chars", [2**20, 60])
def test_conversations_read_back_from_their_formatted_text(spark, part_chars):
    rows = _turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = jobs.conversation_digests(turns, part_chars)
    assert found.columns == ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    assert {r.conv_id: tuple(r)[1:5] for r in found.collect()} == _expected(rows)
    formatted = chat_format.format_conversations(turns, part_chars=part_chars).where("conv_id = 52").collect()
    assert "".join(r.text for r in formatted) == "<|im_start|>assistant\nagain<|im_end|>\n" * 3
    assert [r.text[s.start : s.end] for r in formatted for s in r.generated] == ["again"] * 3


def test_no_turns(spark):
    assert jobs.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
