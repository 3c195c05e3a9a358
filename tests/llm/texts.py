"""Synthetic text for testing the corpus operators."""

from __future__ import annotations

import random

SYLLABLES = {
    "north": ["kva", "sjo", "rø", "fjel", "dag", "ån", "hus", "ty"],
    "south": ["la", "mi", "ño", "que", "za", "pe", "ción", "bu"],
    "east": ["да", "ни", "ко", "ст", "ве", "лю", "жа", "ро"],
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "a",
        "one two",
        "12 34 !!",
        "\x00",
        "a\x00b \x1c c\x85d\xa0e f",
    ),
    *(
        "ÉCOLE École école İstanbul STRASSE",
        "漢字かな交じり文",
        "😀 \U0010ffff � é",
        "́",
    ),
    *(
        "<s> <0x0A> </s>",
        "  padded   twice  ",
        "line\nline\n\n \nline\r\nline",
        "x" * 3000,
        "go " * 400,
        " " * 300,
    ),
]


def prose(draw: random.Random, words: int, language: str = "north") -> str:
    """Generate sentences of random words built from the syllables of a synthetic language."""
    tokens = [
        "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4)))
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def junk(draw: random.Random, words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy words, a navigation menu or one repeated word."""
    tokens = prose(draw, words).split()
    variants = [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(f"{word}$$$" for word in tokens),
        " | ".join(tokens),
        " ".join(tokens[:1] * words),
    ]
    return draw.choice(variants)


def make_long_text() -> str:
    """Generate text that spans multiple slices and has enough words to overflow a 16-bit counter."""
    return prose(random.Random(1), 140_000)
