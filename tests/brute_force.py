"""Brute-force reference implementations to test the optimized algorithms against."""

import random
from difflib import SequenceMatcher


def subsequence_similarity(left: str | None, right: str | None) -> int:
    if not left or not right:
        return 0
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_char == right_char
                else max(prev_row[j + 1], row[-1])
            )
    return round(100 * (2 * row[-1] / (len(left) + len(right))))


def block_similarity(left: str | None, right: str | None) -> int:
    if not left or not right:
        return 0
    return round(100 * SequenceMatcher(None, left, right, autojunk=False).ratio())


def add_typos(rng: random.Random, text: str, num_edits: int, alphabet: str) -> str:
    """Apply `num_edits` random character insertions and deletions to `text`."""
    chars = list(text)
    for _ in range(num_edits):
        if chars and rng.random() < 0.5:
            del chars[rng.randrange(len(chars))]
        else:
            chars.insert(rng.randint(0, len(chars)), rng.choice(alphabet))
    return "".join(chars)
