"""Generate training data for the span model by inserting synthetic entities and hard negatives into unlabelled text.

Nothing here is real personal data: all values are randomly generated from the formats below.
"""

import re
from collections.abc import Iterable, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from hearthmart.llm.span_model import Span

# Placeholders: # is a digit, % a hex digit, ? a letter or digit, & an uppercase letter or digit, * an uppercase
# letter, ~ a lowercase word and ^ a capitalised word. Braces mark the entity span.
ENTITY_FORMATS: dict[str, tuple[str, ...]] = {
    "email": (
        "{~@~.com}",
        "{~.~@~.org}",
        "{~.##@~#.~.com}",
        "{~_~##@~.net}",
        "{~ [at] ~ [dot] com}",
        "{~(at)~.org}",
    ),
    "ip": (
        "{1##.1##.1##.1##}",
        "{##.1##.##.1##}",
        "{1##.##.#.##}",
        "{##.##.1##.#}",
        "{2%%a:%b%%:%%c%:d%%%:%e%%:%%f%:a%%%:%%%b}",
    ),
    "card": (
        "{################}",
        "{#### #### #### ####}",
        "{####-####-####-####}",
        "{#### ###### #####}",
    ),
    "phone": (
        "{+# (###) ###-####}",
        "{+## ## #### ####}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{###.###.####}",
        "phone: {##########}",
    ),
    "national_id": ("{###-##-####}", "SSN {###-##-####}", "SSN: {#########}"),
    "secret": (
        'token = "{' + "%" * 40 + '}"',
        'secret = "{#' + "?" * 31 + '}"',
        "api_key={#" + "?" * 27 + "}",
        "Bearer {#" + "?" * 35 + "}",
        "password: {^##??}",
        "password: {~}",
        'password = "{^^}"',
        "{AKIA" + "&" * 15 + "#}",
        "{AKIA" + "*" * 16 + "}",
    ),
    "name": (
        "Mr. {^ ^}",
        "Mrs. {^}",
        "Ms. {^ ^}",
        "Dr. {^ ^}",
        "Prof. {^}",
        "Dear {^ ^},",
        "my name is {^ ^}",
        "Name: {^ ^}",
        "signed by {^ ^}",
        "Regards, {^}",
    ),
    "address": (
        "{## ^ Street}",
        "{### ^ Avenue}",
        "{#### ^ ^ Road}",
        "{# ^ Lane}",
        "{### ^ Drive}",
        "{## ^ Court}",
    ),
}

# Hard negatives: numbers and codes that are not PII.
NON_ENTITY_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#.#",
    "Version #.#.",
    "version #.",
    "v#.##.#",
    "^-^ #.#.",
    "(c) 20## ^ ^",
    "20##-0#-1#",
    "##/##/19##",
    "19##-20##",
    "1#:##:##",
    "$#,###.##",
    "#,###,###",
    "## ^",
    "### ^ ^",
    "(###)",
    "# ## ### ##",
    "order ########",
    "ISBN 978-#-####-####-#",
    "commit " + "%" * 40,
    "sha256: " + "%" * 64,
    "~ = ###",
    '~ = "~#"',
    "~##",
    "X&#&",
    "@~",
    "Dear ~,",
    "name is ~",
    "## " + "*" * 20,
)

_ALPHABETS = {
    "#": digits,
    "%": digits + "abcdef",
    "?": ascii_letters + digits,
    "&": ascii_uppercase + digits,
    "*": ascii_uppercase,
}
# Punctuation that can directly follow an entity in natural text.
_ENDINGS = ("", "", "", "", ".", ",", ";", ")", "!!", "***", "%", "$", "#", "&")


def generate_examples(
    texts: Iterable[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate lines of words sampled from ``texts``, each with one labelled entity span and one hard negative."""
    rng = Random(seed)
    words = [
        word for text in texts for word in re.findall(r"(?<!\S)[^\s\d@]++(?!\S)", text)
    ] or [_fill_template("~", rng)]
    return [_generate_example(words, rng) for _ in range(count)]


def _generate_example(words: Sequence[str], rng: Random) -> tuple[str, list[Span]]:
    entity_type = rng.choice(list(ENTITY_FORMATS))
    prefix, entity, suffix = (
        _fill_template(part, rng)
        for part in re.split("[{}]", rng.choice(ENTITY_FORMATS[entity_type]))
    )
    left, right = (rng.choices(words, k=rng.randint(0, 3)) for _ in range(2))
    hard_negative = [
        rng.choice(words),
        _fill_template(rng.choice(NON_ENTITY_FORMATS), rng),
        rng.choice(words),
    ]
    left, right = (
        (hard_negative + left, right)
        if rng.random() < 0.5
        else (left, right + hard_negative)
    )
    left_context = " ".join([*left, prefix])
    text = left_context + entity + " ".join([suffix + rng.choice(_ENDINGS), *right])
    return text, [(entity_type, len(left_context), len(left_context) + len(entity))]


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "~^":
            word = "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
            return word if char == "~" else word.title()
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))
