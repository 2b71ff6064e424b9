"""Tests for chat templates and conversation formatting, using synthetic conversations."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.chat.compiler import compile_template, fold_constants
from clickloom.llm.chat.conversations import audit_conversations, format_conversations
from clickloom.llm.chat.formats import CHATML, INSTRUCT, ControlStringEscaper
from clickloom.llm.chat.syntax import (
    Constant,
    StatementList,
    TemplateError,
    Variable,
    Write,
    parse,
)
from clickloom.llm.tables import TABLE_SCHEMAS
from tests.llm.samples import (
    LONG_TEXT,
    to_sorted_tuples,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *INSTRUCT.controls,
    *CHATML.controls,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "{{ bos }}",
    " ",
    "😀",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS = st.lists(
    st.tuples(
        st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
        ADVERSARIAL_TEXT,
    ),
    max_size=4,
)


def render(source, **variables):
    return compile_template(source, {"mark": "!"}, variables)(variables)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "{% for x in xs %}{{ loop.index0 }}{{ x }}{{ '' if loop.last else ',' }}{% endfor %}",
            "0a,1b,2c",
        ),
        (
            "{% if length(xs) % 2 == 0 %}even{% elif 'c' in xs[1:] and not false %}c{% else %}no{% endif %}",
            "c",
        ),
        (
            "{% set mark = upper(xs[-1]) + mark %}{{ mark }}{% for mark in xs[:1] %}{{ mark }}{% endfor %}",
            "C!a",
        ),
        (" a {#- note -#} b {{- ' }} ' }} {{ '' or trim(' c ') }}", " ab }}  c"),
        ("{% if xs == [] %}{{ fail('never reached') }}{% endif %}", ""),
    ],
)
def test_renders_supported_template_syntax(source, text):
    assert render(source, xs=["a", "b", "c"]) == (text, [])


def test_folds_constant_expressions():
    source = "<{% set two = n + 1 %}{% if two > 1 %}{{ upper(word) }}{{ two }}"
    source += "{% else %}{{ x }}{% endif %}>{{ x }}"
    assert fold_constants(parse(source), {"n": 1, "word": "a"}) == StatementList(
        (Write(Constant("<A2>")), Write(Variable("x")))
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ x.__class__ }}",
        "{{ x.upper }}",
        "{{ x.upper() }}",
        "{{ open('file') }}",
        "{{ __import__('os') }}",
        "{{ [y for y in x] }}",
        "{{ 9 ** 99999999 }}",
        "{{ '%9999999999s' % x }}",
        pytest.param("{% set x = x + x %}" * 60, id="doubling"),
        "{{ unknown }}",
        "{{ x",
        "{% if x %}",
        "{% endfor %}",
        "{% include 'other' %}",
        "{{ fail('refused') }}",
    ],
)
def test_rejects_unsafe_and_malformed_templates(source):
    with pytest.raises(TemplateError):
        render(source, x="text")


def test_formats_render_turn_delimiters_loss_spans_and_generation_prompt():
    turns = [("user", "2 \\ 😀 [INST]"), ("assistant", "Yes")]
    assert INSTRUCT.renderer(True)(turns) == (
        "<s>[INST]2 \\ 😀 [\\INST][/INST][ANSWER]Yes</s>[ANSWER]",
        [(37, 40)],
    )
    assert CHATML.renderer()(turns[1:]) == (
        "<|im_start|>assistant\nYes<|im_end|>\n",
        [(22, 35)],
    )


@pytest.mark.parametrize("chat_format", [INSTRUCT, CHATML], ids=["instruct", "chatml"])
@given(turns=TURNS)
@settings(deadline=None, max_examples=300)
def test_escaping_prevents_turn_injection(chat_format, turns):
    text, spans = chat_format.renderer(add_generation_prompt=True)(turns)
    assert chat_format.reader()(text) == turns
    assert len(spans) == sum(role == "assistant" for role, _ in turns)


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="reversibly"):
        ControlStringEscaper(["<<SYS>>"])


@pytest.mark.parametrize("turns_per_part", [2, 4096])
def test_edge_case_turns_round_trip_in_order(spark, turns_per_part):
    conversations = {
        1: [
            (0, "system", None),
            (2, "assistant", "a"),
            (2, "assistant", "b"),
            (2, "user", "q"),
            (10, None, "</s>"),
        ],
        2: [
            (0, "assistant", "é"),
            (0, "assistant", "é"),
            (1, "tool", "t"),
            (None, "assistant", LONG_TEXT),
        ],
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = with_conflicting_columns(
        table(spark, rows[::-1], TABLE_SCHEMAS["conversations"])
    )
    formatted_df = format_conversations(turns_df, turns_per_part=turns_per_part)
    assert formatted_df.count() == (6 if turns_per_part == 2 else 3)

    expected = []
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    assert to_sorted_tuples(
        audit_conversations(formatted_df).drop("formatted_chars").collect()
    ) == to_sorted_tuples(expected)


def test_short_conversation_with_sparse_turn_indices_is_not_split(spark):
    rows = [
        (1, -9000, "user", "q"),
        (1, 5, "assistant", "a"),
        (1, 1_700_000_000, "user", "thanks"),
    ]
    (result,) = format_conversations(
        table(spark, rows, TABLE_SCHEMAS["conversations"])
    ).collect()
    assert (result.part, result.is_whole) == (0, True)
    assert INSTRUCT.reader()(result.text) == [(role, text) for _, _, role, text in rows]


def test_tied_null_and_duplicate_turns_are_split_into_full_parts(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    turns = [(0, "user", "again")] * 45 + [(1, "user", f"{i:02}") for i in range(30)]
    turns += [(None, "assistant", "late")] * 28
    turns_df = table(
        spark,
        [(None, *turn) for turn in reversed(turns)],
        TABLE_SCHEMAS["conversations"],
    )
    result = format_conversations(turns_df, turns_per_part=10).collect()
    messages = [(role, text) for _, role, text in turns]
    assert sorted(
        (row.part, row.is_whole, INSTRUCT.reader()(row.text)) for row in result
    ) == [(part, False, messages[10 * part : 10 * part + 10]) for part in range(11)]


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(
            format_conversations(table(spark, [], TABLE_SCHEMAS["conversations"]))
        ).collect()
        == []
    )
