"""Synthetic training data for an unlabelled corpus, built by inserting fake PII into its texts.

Values use both the strict formats and looser ones that the patterns miss. Non-PII numbers and names
are also inserted, unlabelled, as negative examples for the tagger.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from kerbline.llm.pii.patterns import (
    CARD,
    EMAIL,
    IP,
    KINDS,
    PHONE,
    Span,
    luhn_sum,
    find_pattern_spans,
)

# Placeholders: W is a word, D a top-level domain, B a number up to 255, # a digit, % a hex digit.
_VALUE_TEMPLATES = {
    EMAIL: (
        "W@W.D",
        "W.W@W.D",
        "W.##@W#.W.D",
        "W_W##@W-W.D",
        "W [at] W [dot] D",
        "W (at) W (dot) D",
        "W {at} W {dot} D",
        "W.W(at)W.D",
        "W##[at]W[.]D",
        "W at W dot D",
    ),
    IP: (
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "%%%%:%%%:%%%%::%%:%%%%",
        "%%%%:" * 7 + "%%%%",
    ),
    CARD: (
        "#" * 16,
        "#### " * 3 + "####",
        "####-" * 3 + "####",
        "####." * 3 + "####",
        "#" * 15,
    ),
    PHONE: (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
        "0## #### ####",
        "(0##) #### ####",
        "0# ## ## ## ##",
        "0##/########",
        "00## ## ########",
    ),
    None: (
        "####-##-##",
        "##/##/####",
        "####-##-## ##:##",
        "##:##:##",
        "$#,###.##",
        "#,###,###,###",
        "v#.##.#",
        "#.#",
        "#.##########",
        "####",
        "####-####",
        "########",
        "## ### # ####",
        "ISBN 978-#-##-######-#",
        "10.####/#########",
        'W = "' + "%" * 32 + '"',
        "https://W.D/W/####",
        "W.W.D",
        "@W",
        "at W",
    ),
}
_DOMAINS = ("com", "org", "net", "de", "fr", "co.uk")
_CONTEXT_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{}",
    "{}.",
    "{},",
    "({})",
    "<{}>",
    "{}!!",
    "| {} |",
    "{}\n",
)

Example = tuple[str, list[Span]]


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` short texts with one or two synthetic values each, and their PII spans."""
    rng = Random(seed)
    word_lists = [
        text.split(" ") for text in texts if not find_pattern_spans(text)
    ] or [["text"]]
    vocabulary = re.findall("[a-z]{3,12}", " ".join(texts)) or ["name"]
    return [
        _generate_example(rng, rng.choice(word_lists), vocabulary) for _ in range(count)
    ]


def _generate_example(
    rng: Random, words: Sequence[str], vocabulary: Sequence[str]
) -> Example:
    def sample_context(max_words: int) -> str:
        start = rng.randrange(len(words))
        return "".join(
            f"{word} " for word in words[start : start + rng.randint(0, max_words)]
        )

    text, spans = sample_context(8), []
    for kind in rng.choices([*KINDS, None, None], k=rng.randint(1, 2)):
        value = _generate_value(rng, kind, vocabulary)
        prefix, suffix = rng.choice(_CONTEXT_TEMPLATES).split("{}")
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix} {sample_context(3)}"
    return (text + sample_context(16)).rstrip(), spans


def _generate_value(rng: Random, kind: str | None, vocabulary: Sequence[str]) -> str:
    placeholders = {
        "W": vocabulary,
        "D": _DOMAINS,
        "B": range(256),
        "#": string.digits,
        "%": string.hexdigits[:16],
    }
    template = rng.choice(_VALUE_TEMPLATES[kind])
    value = "".join(str(rng.choice(placeholders.get(char, char))) for char in template)
    if kind == CARD:
        value = value[:-1] + str(-luhn_sum(re.sub("[^0-9]", "", value[:-1]) + "0") % 10)
    return value.upper() if rng.random() < 0.05 else value
