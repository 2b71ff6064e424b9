"""Chat formats, each defined by a template, its control strings and a pattern for parsing rendered text."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from clickloom.llm.chat.compiler import compile_template

Turn = tuple[str, str]


class ControlStringEscaper:
    r"""Reversibly escapes control strings, leaving all other text unchanged.

    A backslash is inserted after a control string's first character, so `</s>` becomes `<\/s>`. Text that
    already looks escaped gets an extra backslash. To keep this reversible, a control string must not contain
    a backslash, and the first character of any control string must not appear after its own first position.
    """

    def __init__(self, controls: Sequence[str]):
        reserved_chars = {control[:1] for control in controls} | {"\\"}
        for control in controls:
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved_chars & set(control[1:])
            ):
                raise ValueError(
                    f"the control string {control!r} cannot be escaped reversibly"
                )
        pattern = (
            "|".join(
                rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
                for token in controls
            )
            or "(?!)"
        )
        self._plain = re.compile(f"({pattern})")
        self._escaped = re.compile(rf"({pattern})\\")

    def escape(self, text: str) -> str:
        """Escape every control string in `text`."""
        return self._plain.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape` and return the original text."""
        return self._escaped.sub(r"\1", text)


@dataclass(frozen=True)
class ChatFormat:
    """Defines how conversations are rendered and parsed.

    The template receives `messages`, each with an escaped `role` and `content`, plus `add_generation_prompt`
    and the entries of `constants` as compile-time constants. `turn_pattern` matches one rendered turn. It
    captures the text in the `content` group, and the role in either a `role` group or a group named after it.
    """

    template: str
    controls: Sequence[str]
    turn_pattern: str
    constants: Mapping[str, Any] = field(default_factory=dict)

    def renderer(
        self, add_generation_prompt: bool = False
    ) -> Callable[[Sequence[Turn]], tuple[str, list[tuple[int, int]]]]:
        """Compile a function that renders (role, text) turns and returns the text and its loss spans."""
        constants = {**self.constants, "add_generation_prompt": add_generation_prompt}
        render = compile_template(self.template, constants, ["messages"])
        escape = ControlStringEscaper(self.controls).escape
        return lambda turns: render(
            {
                "messages": [
                    {"role": escape(role), "content": escape(text)}
                    for role, text in turns
                ]
            }
        )

    def reader(self) -> Callable[[str], list[Turn]]:
        """Return a function that parses formatted text back into (role, text) turns."""
        pattern = re.compile(self.turn_pattern, re.DOTALL)
        unescape = ControlStringEscaper(self.controls).unescape

        def parse_turn(match: re.Match) -> Turn:
            groups = {
                name: text
                for name, text in match.groupdict().items()
                if text is not None
            }
            content = unescape(groups.pop("content"))
            return (
                unescape(groups["role"]) if "role" in groups else next(iter(groups))
            ), content

        return lambda text: [parse_turn(match) for match in pattern.finditer(text)]


# [INST]-style format. The loss covers only the content of assistant messages.
INSTRUCT = ChatFormat(
    template="""
        {{- bos }}
        {%- for message in messages %}
            {%- if message.role == "user" %}[INST]{{ message.content }}[/INST]
            {%- elif message.role == "system" %}[SYS]{{ message.content }}[/SYS]
            {%- elif message.role == "assistant" %}[ANSWER]
                {%- generation %}{{ message.content }}{% endgeneration %}{{ eos }}
            {%- else %}[ROLE]{{ message.role }}[/ROLE]{{ message.content }}{{ eos }}
            {%- endif %}
        {%- endfor %}
        {%- if add_generation_prompt %}[ANSWER]{% endif %}""",
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[SYS]",
        "[/SYS]",
        "[ANSWER]",
        "[ROLE]",
        "[/ROLE]",
    ),
    turn_pattern=(
        r"\[(?:(?P<user>INST)|(?P<system>SYS)|(?P<assistant>ANSWER)|ROLE\](?P<role>.*?)\[/ROLE)\]"
        r"(?P<content>.*?)(?:\[/INST\]|\[/SYS\]|</s>)"
    ),
    constants={"bos": "<s>", "eos": "</s>"},
)

# ChatML format. The loss also covers the assistant's end-of-turn token, so the model learns to stop.
CHATML = ChatFormat(
    template="""
        {%- for message in messages %}<|im_start|>{{ message.role + "\\n" }}
            {%- if "\\n" in message.role %}{{ fail("a role cannot hold a line break") }}{% endif %}
            {%- set turn = message.content + "<|im_end|>" %}
            {%- if message.role == "assistant" %}{% generation %}{{ turn }}{% endgeneration %}
            {%- else %}{{ turn }}
            {%- endif %}{{ "\\n" }}
        {%- endfor %}
        {%- if add_generation_prompt %}<|im_start|>assistant{{ "\\n" }}{% endif %}""",
    controls=("<|im_start|>", "<|im_end|>"),
    turn_pattern=r"<\|im_start\|>(?P<role>[^\n]*)\n(?P<content>.*?)<\|im_end\|>",
)
