"""Restoring words that are disguised by look-alikes, gaps or repetition.

A disguised word is read as a noisy channel's output: every character may
stand for itself, for the letters it resembles, or for nothing (a separator
or a repeated letter). Viterbi decoding picks the letters that a character
language model finds likeliest.
"""

from __future__ import annotations

import re

import numpy as np

from metered.llm.text_arrays import LOWER, WHITESPACE

#: What a character may stand for, besides itself if it is a letter.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
ORDER = 3  # letters that a letter's probability depends on
LETTERS = 27  # a to z, and 0 for everything else

_letter = np.zeros(256, dtype=bool)
_letter[[*range(97, 123), *range(128, 256)]] = True
_look_alike = np.zeros(256, dtype=bool)
_look_alike[[ord(c) for c in LOOK_ALIKES]] = True
_separator = np.zeros(256, dtype=bool)
_separator[[ord(c) for c in ".*_-"]] = True


def letter_counts(data: np.ndarray) -> np.ndarray:
    """How often each run of ``ORDER`` + 1 letters occurs in UTF-8 bytes."""
    letters = LOWER[data].astype(np.int64) - 96
    letters[(letters < 1) | (letters > 26)] = 0
    padded = np.concatenate([np.zeros(ORDER, np.int64), letters, [0]])
    code = np.zeros(len(padded) - ORDER, dtype=np.int64)
    for k in range(ORDER + 1):
        code = code * LETTERS + padded[k:len(padded) - ORDER + k]
    return np.bincount(code, minlength=LETTERS ** (ORDER + 1))


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a letter after ``ORDER`` others, backing off to fewer."""
    counts = counts.reshape((LETTERS,) * (ORDER + 1)).astype(float)
    p = np.full(LETTERS, 1 / LETTERS)
    for order in range(ORDER + 1):
        seen = counts.sum(tuple(range(ORDER - order)))
        p = (seen + 3 * p) / (seen.sum(-1, keepdims=True) + 3)
    return np.log(p)


def decoded(word: str, model: np.ndarray) -> str:
    """The likeliest plain text behind a lower-cased, possibly disguised word.

    A space between spaced characters may be a gap or the end of a word.
    """
    paths: dict = {(0,) * ORDER: (0.0, None)}  # by last letters: score, and the text as nested pairs
    before, punctuation = "", len(word.rstrip("!."))
    for i, char in enumerate(word):
        repeated = char == before
        options = [(c, -0.1) for c in LOOK_ALIKES.get(char, "")]
        if char == " ":
            options.append((" ", -0.5))
        elif char.isalpha():
            options.append((char, 0.0))
        if not char.isalpha() or repeated:
            options.append(("", -0.5 if repeated or char not in LOOK_ALIKES or i >= punctuation else -4.0))
        if char.isalpha() or char in LOOK_ALIKES:
            before = char
        new: dict = {}
        for state, (score, text) in paths.items():
            for letter, cost in options:
                value, after = score + cost, state
                if letter:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    value += model[(*state, code)]
                    after = (*state[1:], code)
                if after not in new or value > new[after][0]:
                    new[after] = (value, (text, letter) if letter else text)
        paths = new
    _, text = max(((score + model[(*state, 0)], text) for state, (score, text) in paths.items()), key=lambda path: path[0])
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def disguised_words(data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Lower-cased words that may be disguised, and the row of each.

    These are words that mix letters with look-alikes, words with a separator
    before a letter or look-alike, words with a letter twice in a row, and
    three or more single characters in a row, which are returned as one,
    joined by spaces.
    """
    if not len(data):
        return [], np.zeros(0, np.int64)
    low = LOWER[data]
    inside = ~WHITESPACE[data]
    letter, alike = _letter[low], _look_alike[low]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = inside[rows]
    starts = np.flatnonzero(first)
    if not len(starts):
        return [], np.zeros(0, np.int64)
    row = np.searchsorted(offsets, starts, side="right") - 1
    stops = np.append(starts[1:], len(data))
    odd = np.zeros(len(data), dtype=bool)
    odd[:-1] = _separator[low[:-1]] & (letter | alike)[1:]
    odd[1:] |= letter[1:] & (low[1:] < 128) & (low[1:] == low[:-1])
    chosen = np.flatnonzero(np.logical_or.reduceat(odd & inside, starts)
                            | np.logical_or.reduceat(letter, starts) & np.logical_or.reduceat(alike, starts))
    text = lambda a, b: low[a:b].tobytes().decode("utf-8", "replace").split()
    words = [(text(starts[i], min(stops[i], offsets[row[i] + 1])) or [""])[0] for i in chosen.tolist()]

    single = np.append(~inside[1:], True)[starts] & (letter | alike | _separator[low])[starts]
    single = np.concatenate([[False], single, [False]])
    edges = np.flatnonzero(single[1:] != single[:-1])
    spaced, spaced_rows = [], []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        for r in np.unique(row[a:b]).tolist():
            among = starts[a:b][row[a:b] == r]
            if len(among) >= 3:
                spaced.append(" ".join(map(chr, low[among].tolist())))
                spaced_rows.append(r)
    return words + spaced, np.concatenate([row[chosen], np.array(spaced_rows, dtype=np.int64)])


def plain_words(word: str) -> list[str]:
    """The runs of letters in a decoded word."""
    return re.findall(r"[^\W\d_]+", word)
