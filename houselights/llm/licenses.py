"""Exact-match license detection using templates compiled to token automata.

Changing one word can alter a license's meaning, so there is no fuzzy matching: a span matches only
if it has all of a template's mandatory words, in order, and differs only where the markup allows.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame

from houselights.llm.license_templates import TEMPLATES
from houselights.llm.texts import apply_text_udf

_MARKUP = re.compile(r"(\[\[|\]\]|\{\{[^{}]*\}\}|<<\w+:\d+-\d+>>)")
_STRAY_MARKUP = re.compile(r"\{\{|\}\}|<<|>>")

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower())

_START_STATE = 0
_ANY_WORD = None


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class Automaton:
    """A template compiled to a nondeterministic finite automaton (NFA) with one state per word.

    See :mod:`houselights.llm.license_templates` for the markup.
    """

    def __init__(self, template: str):
        self.mandatory: set[bytes] = set()
        self._steps: list[dict[bytes | None, list[int]]] = [{}]
        frontier, optional_stack = {_START_STATE}, []
        for part in _MARKUP.split(template):
            if part == "[[":
                optional_stack.append(frontier)
            elif part == "]]" and optional_stack:
                frontier = frontier | optional_stack.pop()
            elif part != "]]" and _MARKUP.fullmatch(part):
                frontier = self._add_replaceable(frontier, part)
            elif part == "]]" or _STRAY_MARKUP.search(part):
                raise ValueError(f"The template has broken markup at {part!r}.")
            else:
                frontier = self._add(frontier, _words(part.encode()))
                self.mandatory.update(() if optional_stack else _words(part.encode()))
        if optional_stack or not self.mandatory:
            raise ValueError(
                "A template must close its optional regions and have mandatory words."
            )
        self._accepting = frontier

    def _add(self, frontier: set[int], words: Iterable[bytes | None]) -> set[int]:
        for word in words:
            for state in frontier:
                self._steps[state].setdefault(word, []).append(len(self._steps))
            frontier = {len(self._steps)}
            self._steps.append({})
        return frontier

    def _add_replaceable(self, frontier: set[int], markup: str) -> set[int]:
        if markup.startswith("{{"):
            alternatives = markup.encode().split(b"|")
            return set().union(
                *(self._add(frontier, _words(alt)) for alt in alternatives)
            )
        min_words, max_words = map(int, markup.rstrip(">").partition(":")[2].split("-"))
        exit_states = frontier = self._add(frontier, [_ANY_WORD] * min_words)
        for _ in range(max_words - min_words):
            frontier = self._add(frontier, [_ANY_WORD])
            exit_states = exit_states | frontier
        return exit_states

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each matching span that is not contained in a longer one."""
        start_transitions = self._steps[_START_STATE]
        longest_ends = {}
        starts: dict[int, int] = {}
        for pos, word in enumerate(words):
            if (
                not starts
                and word not in start_transitions
                and _ANY_WORD not in start_transitions
            ):
                continue
            # Active states are ordered by start offset, so each keeps its earliest start.
            prev_starts, starts = {**starts, _START_STATE: pos}, {}
            for state, start in prev_starts.items():
                transitions = self._steps[state]
                for next_state in (
                    *transitions.get(word, ()),
                    *transitions.get(_ANY_WORD, ()),
                ):
                    starts.setdefault(next_state, start)
            longest_ends.update(
                (starts[state], pos + 1) for state in self._accepting & starts.keys()
            )
        max_end = 0
        for start, end in sorted(longest_ends.items()):
            if end > max_end:
                max_end = end
                yield start, end


def _scan(text: bytes, automata: Sequence[tuple[str, Automaton]]) -> tuple:
    words = _words(text)
    vocabulary = set(words)
    matches = {
        (start, end, label)
        for label, automaton in automata
        if automaton.mandatory <= vocabulary
        for start, end in automaton.matches(words)
    }
    covered = {pos for start, end, _ in matches for pos in range(start, end)}
    return len(words), len(covered) / max(len(words), 1), sorted(matches)


def scan_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``coverage`` and ``matches``, without a shuffle.

    `templates` are ``(label, markup)`` pairs. A word is a run of ASCII letters, digits and
    non-ASCII characters. Matches have a ``start`` and an ``end`` (0-based word offsets, end
    exclusive) and a ``label``; matches from different templates may overlap. ``coverage`` is the
    fraction of words inside a match, which is 1 for a text that contains only a license.

    Null and empty texts have no words, no matches and coverage 0. Runtime is linear in text
    length. Duplicate rows and null ids pass through, and other columns are ignored.
    """
    automata = [(label, Automaton(template)) for label, template in templates]
    match_type = "struct<start bigint, end bigint, label string>"
    schema = f"n_words bigint, coverage double, matches array<{match_type}>"
    scan = apply_text_udf(partial(_scan, automata=automata), schema, text_col)
    return (
        documents.select(id_col, scan).toDF("doc_id", "scan").select("doc_id", "scan.*")
    )
