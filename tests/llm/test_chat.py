"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citymetrics.llm.chat import (
    INSTRUCTION_FORMAT,
    audit_conversations,
    format_conversations,
)
from citymetrics.llm.templates import (
    Block,
    CompiledTemplate,
    Constant,
    Escaper,
    TemplateError,
    Write,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
INJECTION_TEXTS = st.lists(
    st.sampled_from([*INSTRUCTION_FORMAT.controls, *"\\[< \n", "/s>"])
).map("".join)


def make_compiled_template(turn_template: str, opening: str = "") -> CompiledTemplate:
    source = opening + "{% for message in messages %}" + turn_template + "{% endfor %}"
    return CompiledTemplate(source, {"end": "<end>", "verbose": False}, ["<end>"])


def test_renders_role_markers_and_assistant_only_loss_spans():
    turns = [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")]
    text, spans = INSTRUCTION_FORMAT.compile(add_generation_prompt=True).render(turns)
    assert text == (
        "<s>[ROLE] system [/ROLE] Be brief.</s>[INST] Hi [/INST]"
        "[ROLE] assistant [/ROLE] Hello</s>[ROLE] assistant [/ROLE] "
    )
    assert [text[start:stop] for start, stop in spans] == ["Hello"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | INJECTION_TEXTS, INJECTION_TEXTS
        ),
        max_size=4,
    )
)
def test_text_and_role_cannot_inject_control_tokens(turns):
    text, spans = INSTRUCTION_FORMAT.compile().render(turns)
    assert list(INSTRUCTION_FORMAT.read_turns(text)) == turns
    assert text.count("[INST]") == sum(role == "user" for role, _ in turns)
    loss_texts = [Escaper.unescape(text[start:stop]) for start, stop in spans]
    assert loss_texts == [content for role, content in turns if role == "assistant"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["<", "<e", "end>", "nd", ">", "\\"])).map("".join)
    )
)
def test_adjacent_texts_cannot_form_control_token(texts):
    text, _ = make_compiled_template("{{ message.text }}").render(
        [("user", content) for content in texts]
    )
    assert "<end>" not in text
    assert Escaper.unescape(text) == "".join(texts)


def test_constant_folding_produces_single_literal():
    template = make_compiled_template(
        "a {#- note -#} {{ upper('b') + end }}{% if verbose %}{{ message.text }}"
        "{% elif 1 + 2 in [3] and not verbose %}{{ 7 % 4 }}{% endif %}"
    )
    assert template.trees[1] == Block((Write(Constant("aB<end>3")),))


def test_expressions_variables_and_escaping():
    template = make_compiled_template(
        "{% set said = lower(trim(message.text)) %}{{ loop.index0 + base }}/{{ loop.length }}:"
        "{{ said + end if loop.last else said or 'nothing' }};",
        opening="{% set base = 1 %}^",
    )
    turns = [("user", " "), ("user", " <END> ")]
    assert template.render(turns)[0] == "^1/2:nothing;2/2:<\\end><end>;"
    assert template.render(turns[1:], first=1, total=2)[0] == "2/2:<\\end><end>;"


@pytest.mark.parametrize(
    "turn",
    [
        "{{ message.text.__class__ }}",
        "{{ __import__('os') }}",
        "{{ message['text'] }}",
        "{{ 'x' * 1000000000 }}",
        "{{ '%999999999d' % 1 }}",
        "{{ (lambda: 1)() }}",
        "{{ unknown }}",
        "{{ 1 + }}",
        "{{ message.text",
        "{% if loop.first %}",
        "{% for message in messages %}{% endfor %}",
        "{% set end = 1 %}",
        "{% include 'file' %}",
        pytest.param(
            "{% set a = message.text %}" + "{% set a = a + a %}" * 60, id="doubling"
        ),
        pytest.param(
            "{{ " + "(" * 60 + "loop.last" + " or 0)" * 60 + " }}", id="nesting"
        ),
        pytest.param("{{ 1" + " + 1" * 2000 + " }}", id="depth"),
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates(turn):
    with pytest.raises(TemplateError):
        make_compiled_template(turn)


@pytest.mark.parametrize("turns_per_part", [1000, 7])
def test_edge_case_and_long_conversations_round_trip(
    spark, many_partitions, turns_per_part
):
    conversations = {
        1: [(n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        2: [
            (0, None, "a"),
            (1, "user", "b"),
            (1, "user", "c"),
            (None, "assistant", "d"),
        ],
        3: [(5, "assistant", "again")] * 60,
        None: [(n, ("user", "assistant")[n % 2], f"</s>{n}") for n in range(40)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = make_df(spark, rows, TURN_SCHEMA, "part", "total", "serial", "turns")
    formatted_df = format_conversations(turns_df, turns_per_part=turns_per_part)

    def build_expected_row(conv_id: int | None) -> tuple:
        turns = [(role or "", text or "") for _, role, text in conversations[conv_id]]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        rendered = INSTRUCTION_FORMAT.compile().render(turns)[0]
        return (
            conv_id,
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            len(rendered),
        )

    assert set(audit_conversations(formatted_df).collect()) == set(
        map(build_expected_row, conversations)
    )
    assert formatted_df.filter("conv_id = 3").count() == -(-60 // turns_per_part)


def test_empty_table(spark):
    assert (
        audit_conversations(
            format_conversations(make_df(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
