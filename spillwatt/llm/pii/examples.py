"""Generate labelled training lines that mix synthetic PII and hard negatives with corpus words."""

import random
import re
import string
from collections.abc import Sequence

from spillwatt.llm import lexicon
from spillwatt.llm.pii.patterns import Span, extract_digits, luhn_sum

# Templates by entity kind; angle brackets mark the entity. A # is a digit, a ^ is an uppercase
# letter, and braces name one of the placeholders below.
_PHRASE_TEMPLATES = {
    "name": """
        <{Given} {Word}> | <{Given} {Word}> | <{Given} {Word}> | <{Given} {Given} {Word}> |
        {Title}. <{Word}> | {Title}. <{Given} {Word}> | Herr <{Word}> | Madame <{Word}> |
        my name is <{Word} {Word}> | name: <{Word} {Word}> | signed, <{Given} {Word}> |
        my name is <{WORD} {WORD}> | name: <{WORD} {WORD}> | <{Given} ^. {Word}> |
        signed, <{Given} ^. {Word}> | {Title}. <^'{Word}> | <{Given} ^'{Word}>""",
    "address": """
        <{n} {Word} {Street}> | <{n} {Word} {Word} {Street}> | <{n} {Word} {Street}, {Word}> |
        lives at <{n} {Word} {Street}, {Word}, ^^ #####> | <{Street} {Word} {n}, ##### {Word}>""",
    "birth_date": """
        born <{date}> | born on <{date}> | date of birth: <{date}> | DOB <{date}> |
        geboren <{date}>""",
    "national_id": """
        <###-##-####> | SSN: <###-##-####> | <###.###.###-##> | passport <^########> |
        DNI <########^>""",
    "bank_account": """
        <^^## #### #### #### #### ##> | IBAN <^^####################> |
        <^^## ^^^^ #### #### #### ##> | account <##########>""",
    "secret": """
        {key} = "<{hex}>" | {key} = "<{base62}>" | {key}: <{base62}> | {key}=<{hex}> |
        Bearer <{base62}> | "{key}": "<{hex}>" | password: <{word}##> | password: <{word}{word}>""",
    "other_email": """
        <{word}@{host}> | <{word}.{word}@{host}> | <{word}.##@{word}#.{host}> |
        <{word} [at] {word} [dot] {tld}> | <{word}(at){host}> | <{word}.{word} (at) {host}> |
        <{word} @ {host}>""",
    "other_ip": "<{byte}.{byte}.{byte}.{byte}> | <{ipv6}> | <{byte}[.]{byte}[.]{byte}[.]{byte}>",
    "other_card": """
        <################> | <################> | <#### #### #### ####> | <####-####-####-####> |
        <####.####.####.####> | <#### ###### #####> | {n} <################>""",
    "other_phone": """
        <+# (###) ###-####> | <+## ## #### ####> | <(###) ###-####> | <###-###-####> |
        <###.###.####> | call <###-####> | tel. <0### #######> | phone: <##########> |
        <0# ## ## ## ##>""",
}

# Templates that resemble PII but contain none.
_HARD_NEGATIVES = """
    ################ | ################ | ################ ################ | #### #### #### #### |
    {n} | {n} {n} {n} {n} | {n}.{n} | {n},### | {n}% | ${n}.## | {year} | {year}-{year} | ##:## |
    {date} | on {date} | published {date} | version #.#. | version #. | v#.##.# |
    ISBN #-###-#####-# | order ########## | no. ##### | pages {n}-{n} |
    {n} {word} | {n} {Word} | {word}## | ^^ ^^-^^ #.#. |
    {byte}.9##.{byte}.{byte} | commit {hex} | {hex} | id = "{n}" | {word} = "{hex}" | @{word} |
    {word} @ {n} | {Word} {Word} | {Word} {Word} | {Word} {Word} {Word} | {stutter} | {stutter} |
    the ^^^ {Word} {Word} {Word}, version #. | the {Word} {Word}, {Word} #.#. | {Word} {Street} |
    {Month} {Word} | Chapter {n} | #.#.# | ({year}) | {WORD} {WORD} | {word}: {word}"""

# Placeholders sampled from a fixed set of values. _ExampleGenerator computes the rest.
_PLACEHOLDER_VALUES = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "Given": [name.title() for name in sorted(lexicon.GIVEN_NAMES)],
    "Street": [word.title() for word in sorted(lexicon.STREET_WORDS)],
    "Month": [month.title() for month in sorted(lexicon.MONTHS)],
    "Title": ["Mr", "Mrs", "Ms", "Dr", "Prof", "Sr", "Sra"],
    "tld": ["com", "org", "net", "edu", "de", "fr", "es", "io"],
    "host": ["{word}.{tld}"],
    "key": ["token", "api_key", "secret", "password", "TOKEN", "access_key"],
    "n": ["#", "##", "1##", "2###"],
    "year": ["19##", "20##"],
    "date": [
        "{year}-0#-1#",
        "1#/0#/{year}",
        "2#.0#.{year}",
        "# {Month} {year}",
        "{Month} 1#, {year}",
    ],
}

# Default context words, in case the corpus provides none.
_STOP_WORDS = (
    "and at by for from in is it of on please see that the this to was we with".split()
)
_TRAILING_PUNCTUATION = [
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    ",",
    ",",
    ".",
    ".",
    "!!",
    "***",
    ";",
    " |",
]


class _ExampleGenerator:
    """Expands phrase templates and embeds the results in lines of random words."""

    def __init__(self, words: Sequence[str], seed: int):
        self._dice = random.Random(seed)
        gazetteer_words = lexicon.GIVEN_NAMES | lexicon.TITLES | lexicon.STREET_WORDS
        self._words = [
            word for word in [*words, *_STOP_WORDS] if word not in gazetteer_words
        ]

    def _filler(self, placeholder: str) -> str:
        rng = self._dice
        if placeholder in _PLACEHOLDER_VALUES:
            return self.fill(rng.choice(_PLACEHOLDER_VALUES[placeholder]))
        return {
            "word": lambda: rng.choice(self._words),
            "Word": lambda: rng.choice(self._words).title().ljust(2, "a"),
            "WORD": lambda: self._filler("Word").upper(),
            "stutter": lambda: " ".join([self._filler("Word")] * rng.randint(2, 8)),
            "byte": lambda: str(rng.randrange(256)),
            "hex": lambda: rng.randbytes(rng.choice([16, 20, 32])).hex(),
            "base62": lambda: self.fill(
                "".join(rng.sample(string.ascii_letters + "#" * 12, 24))
            ),
            "ipv6": lambda: rng.randbytes(16).hex(":", 2),
        }[placeholder]()

    def fill(self, template: str) -> str:
        """Replace each placeholder in the template with a random value."""
        return re.sub(
            r"[#^]|\{(\w+)\}",
            lambda match: self._filler(match[1] or match[0]),
            template,
        )

    def _phrase(self) -> tuple[str | None, str]:
        kind = self._dice.choice([*_PHRASE_TEMPLATES, *[None] * len(_PHRASE_TEMPLATES)])
        template = self._dice.choice(
            _PHRASE_TEMPLATES.get(kind, _HARD_NEGATIVES).split("|")
        ).strip()
        while True:
            digits = extract_digits((text := self.fill(template)).rpartition("<")[2])
            is_card = 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
            if is_card == (kind == "other_card"):
                return kind, text

    def line(self) -> tuple[str, list[Span]]:
        """Generate a line of two phrases mixed with a few words; return it with its PII spans."""
        rng, line, spans = self._dice, "", []
        parts = [self._phrase(), self._phrase()]
        parts += [(None, rng.choice(self._words)) for _ in range(rng.randint(2, 10))]
        for kind, part in rng.sample(parts, len(parts)):
            if kind:
                start, end = (len(line) + part.index(bracket) for bracket in "<>")
                spans.append(Span(kind, start, end - 1))
            elif part.isalpha() and line[-2:] in ("", ". "):
                part = part.title()
            line += re.sub("[<>]", "", part) + rng.choice(_TRAILING_PUNCTUATION) + " "
        return line, spans


def generate_labelled_lines(
    words: Sequence[str], num_lines: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``num_lines`` lines from lowercase ``words``, each with its ground-truth spans."""
    generator = _ExampleGenerator(words, seed)
    return [generator.line() for _ in range(num_lines)]
