"""Identity terms and counterfactual sentence generation by term substitution."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

TermFamilies = Sequence[Sequence[str]]

# Neutral English identity terms. Terms in the same family are interchangeable in a sentence.
IDENTITY_TERMS: TermFamilies = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("cisgender", "female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    ("american", "canadian", "chinese", "indian", "japanese", "mexican", "nigerian"),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)


def generate_counterfactuals(
    words: Sequence[str], families: TermFamilies
) -> Iterator[list[str]]:
    """Yield each sentence variant that replaces all occurrences of one identity term with another from its family."""
    unique_words = set(words)
    for family in families:
        for term in (term for term in family if term in unique_words):
            for replacement in (candidate for candidate in family if candidate != term):
                yield [replacement if word == term else word for word in words]
