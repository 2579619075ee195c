"""Dense statistics of whole texts that the quality and toxicity scorers share."""

from __future__ import annotations

from operator import eq

import numpy as np

_LOWER, _UPPER, _DIGIT = slice(97, 123), slice(65, 91), slice(48, 58)
_SPACES = (9, 10, 11, 12, 13, 32)


def character_rates(text: str) -> dict[str, float]:
    """Shares of the text's bytes by kind, from one histogram of its UTF-8 form."""
    raw = text.encode("utf-8", "replace")
    counts = np.zeros(256)
    for start in range(0, len(raw), 1 << 20):
        counts += np.bincount(np.frombuffer(raw, np.uint8, min(1 << 20, len(raw) - start), start), minlength=256)
    letters = counts[_LOWER].sum() + counts[_UPPER].sum()
    spaces, digits, wide = counts[list(_SPACES)].sum(), counts[_DIGIT].sum(), counts[128:].sum()
    marks = len(raw) - letters - spaces - digits - wide
    usual = counts[ord(".")] + counts[ord(",")]
    ink = max(1.0, len(raw) - spaces)
    return {
        "capitals": counts[_UPPER].sum() / max(1.0, letters),
        "digits": digits / ink,
        "usual_marks": usual / ink,
        "odd_marks": (marks - usual) / ink,
        "shouts": counts[ord("!")] / ink,
    }


def word_rates(words: list[str]) -> dict[str, float]:
    """Length, variety and repetition of the words of a text."""
    n = max(1, len(words))
    pairs = set(zip(words, words[1:]))
    return {
        "words": float(np.log1p(len(words))),
        "word_length": sum(map(len, words)) / n,
        "distinct_words": len(set(words)) / n,
        "repeated_pairs": 1 - (len(pairs) + 1) / n if len(words) > 1 else 0.0,
        "stutter": sum(map(eq, words, words[1:])) / n,
    }
