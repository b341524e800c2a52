"""Candidate spans for secret detection: definite matches from the base rules and possible ones from heuristics."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

from cabinmart.llm.batches import merge_spans
from cabinmart.llm.char_cnn import CHARS_AFTER, CHARS_BEFORE, Example

# Maps each kind to its regex and the minimum length of the `value` capture group.
BASE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}
_HEURISTIC_RULES = {
    "keyed": (
        r"""(?ai)(?:pwd|pass\w{0,8}|secret|credentials?|auth|key|token)["']? *[:=]>? *["']?(?P<value>[^\s"']+)""",
        6,
    ),
    "url": (r"://[^\s/:@]{1,64}:(?P<value>[^\s/@]{1,256})@", 4),
    # A long run of token characters containing a letter and either a digit or a lower-to-upper case change.
    "opaque": (
        r"(?a)(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*(?:\d|[a-z][A-Z]))(?=[\d_+/-]*[A-Za-z])"
        r"(?P<value>[\w+/-]+(?:\.[\w-]{8,})*={0,2})",
        16,
    ),
}

# Every text with a candidate matches this pattern. It is kept simple so an automaton can check it in one fast pass.
PREFILTER_PATTERN = r"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{32}"


class Candidate(NamedTuple):
    """A span in code points, end exclusive. The secret itself begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int

    def in_context(self, text: str) -> Example:
        before = text[max(0, self.value_start - CHARS_BEFORE) : self.value_start]
        return (
            before,
            text[self.value_start : self.end],
            text[self.end : self.end + CHARS_AFTER],
        )


def find_candidates(text: str) -> list[Candidate]:
    """Return the candidates in `text`, sorted by start offset and then rule order.

    A base-rule candidate spans its whole match. A heuristic candidate spans only the value, and is skipped if
    earlier rules already cover it.
    """
    candidates = [
        Candidate(kind, match.start(), match.end(), match.start("value"))
        for kind, rule in BASE_RULES.items()
        for match in _iter_matches(text, *rule)
    ]
    for kind, rule in _HEURISTIC_RULES.items():
        covered_spans = [
            (-1, -1),
            *merge_spans(
                (candidate.value_start, candidate.end) for candidate in candidates
            ),
        ]
        for start, end in (match.span("value") for match in _iter_matches(text, *rule)):
            if (
                end
                > covered_spans[bisect_right(covered_spans, (start, len(text))) - 1][1]
            ):
                candidates.append(Candidate(kind, start, end, start))
    return sorted(candidates, key=lambda candidate: candidate.start)


def _iter_matches(text: str, pattern: str, min_length: int) -> Iterator[re.Match]:
    return (
        match
        for match in re.finditer(pattern, text)
        if len(match["value"]) >= min_length
    )
