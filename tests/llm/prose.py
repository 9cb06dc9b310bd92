"""Synthetic text generators for tests."""

import random

# Syllables of three synthetic languages.
SYLLABLES = {
    "north": "th er an sh ing ed wh st".split(),
    "south": "ción ña os que ll rr í do".split(),
    "east": "ка ро ми ст жу ль ны ов".split(),
}


def generate_words(
    rng: random.Random, num_words: int, language: str = "north"
) -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(generate_words(rng, num_words, language))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "south")
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
