"""Generate counterfactual sentences by swapping identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

from tallyhouse.llm.words import WORD_PATTERN

# Neutral identity terms. Terms in the same tuple are grammatically interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "christian",
        "muslim",
        "jewish",
        "buddhist",
        "hindu",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "buddhists",
        "hindus",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "canadian",
        "indian",
        "chinese",
        "japanese",
        "russian",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class IdentitySwapper:
    """Replaces each identity term in a sentence with another from the same group, selected by the sentence's hash."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            if len(group) > 1
            for term in group
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield ``(sentence, counterfactual)`` for each sentence with an identity term. ``text`` must be lowercase."""
        for sentence in SENTENCE_PATTERN.findall(text):
            words = WORD_PATTERN.findall(sentence)
            if not self._others.keys().isdisjoint(words):
                sentence_hash = zlib.crc32(sentence.encode())
                yield sentence, " ".join(
                    self._swapped(word, sentence_hash) for word in words
                )

    def _swapped(self, word: str, sentence_hash: int) -> str:
        alternatives = self._others.get(word)
        return alternatives[sentence_hash % len(alternatives)] if alternatives else word
