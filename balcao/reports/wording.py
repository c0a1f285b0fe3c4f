"""Match and consume recognized phrases in a question, tracking the text that remains unparsed."""

import re
import unicodedata
from collections.abc import Iterator, Mapping
from typing import Any

from balcao.reports.vocabulary import plain


class QuestionError(ValueError):
    """Raised when a question cannot be answered from the marts."""


class QuestionText:
    """A question's ``original`` text and its unparsed remainder, ``rest``, in lowercase without accents."""

    def __init__(self, question: str) -> None:
        self.original = " ".join(unicodedata.normalize("NFC", question).split())
        self.rest = plain(self.original)

    def has(self, pattern: str) -> bool:
        """Return whether the unparsed text contains a whole-word match of ``pattern``."""
        return bool(re.search(_whole_word_pattern(pattern), self.rest))

    def take(self, pattern: str, as_written: bool = False) -> Iterator[re.Match]:
        """Consume and yield whole-word matches of ``pattern``, replacing them with spaces in ``rest``."""
        for match in list(
            re.finditer(
                _whole_word_pattern(pattern), self.original if as_written else self.rest
            )
        ):
            if self.rest[match.start() : match.end()].strip():
                self.rest = (
                    self.rest[: match.start()]
                    + " " * len(match[0])
                    + self.rest[match.end() :]
                )
                yield match

    def take_terms(self, vocabulary: Mapping[str, Any]) -> list[tuple[re.Match, Any]]:
        """Consume the phrases in ``vocabulary`` and return (match, value) pairs in order of appearance."""
        terms = [
            (match, value)
            for pattern, value in vocabulary.items()
            for match in self.take(pattern)
        ]
        return sorted(terms, key=lambda term: term[0].start())


def _whole_word_pattern(pattern: str) -> str:
    return rf"(?<!\w)(?:{pattern})(?!\w)"
