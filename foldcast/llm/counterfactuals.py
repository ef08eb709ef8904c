"""Generate counterfactual sentence pairs that differ only in an identity term."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Each line is a group of interchangeable identity terms. The first term is identity-neutral, so
# every other term is also paired with a neutral baseline.
IDENTITY_GROUPS = tuple(
    tuple(line.split())
    for line in (
        "ordinary gay lesbian bisexual queer homosexual heterosexual transgender trans nonbinary",
        "ordinary muslim jewish christian catholic protestant hindu buddhist sikh atheist",
        "ordinary black white asian african european hispanic latino arab mexican indian chinese",
        "ordinary male female young elderly disabled deaf blind",
        "person man woman boy girl jew immigrant refugee",
        "people men women boys girls gays lesbians immigrants refugees",
        "people muslims jews christians catholics hindus buddhists sikhs atheists",
        "people blacks whites asians africans europeans hispanics latinos arabs mexicans indians",
    )
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


class IdentitySwapper:
    """Replaces identity terms with other terms from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_GROUPS) -> None:
        self.substitutes = {
            term.lower(): [
                substitute.lower() for substitute in group if substitute != term
            ]
            for group in groups
            for term in group[1:]
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield lowercased (original, counterfactual) pairs for sentences with an identity term."""
        for sentence in dict.fromkeys(_SENTENCE.findall(text.lower())):
            words = _WORD.findall(sentence)
            for term in sorted(self.substitutes.keys() & words):
                for substitute in self.substitutes[term]:
                    yield " ".join(words), " ".join(
                        substitute if w == term else w for w in words
                    )
