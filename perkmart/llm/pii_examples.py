"""Generate tagger training data without manual labels by adding synthetic entities to real text.

Each entity appears once with an identifying context cue or format, and is also mentioned without
either. Hard negatives are mentioned just as often: similar words without a cue, common words after
a cue, and non-sensitive codes. Many templates use random words, so the tagger has to rely on the
entity's format alone.
"""

from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from perkmart.llm.pii_patterns import Span

# Titles, after which even a common word is labelled as a name. All templates are in English,
# French, German or Spanish.
TITLES = (
    "Mr. {}|Mrs. {}|Ms. {}|Mr {}|Mrs {}|Dr. {}|Prof. {}|Monsieur {}|Madame {}|Herr {}|Frau {}|"
    "Señor {}|Señora {}"
).split("|")
# Other templates that introduce an entity.
CUE_TEMPLATES = {
    "name": (
        "Dear {},|my name is {}|Name: {}|signed by {}|written by {}|please contact {}|Regards, {}|"
        "Sincerely, {}|the patient {}|je m'appelle {}|mein Name ist {}|me llamo {}"
    ).split("|"),
    "secret": (
        "API key: {}|the password is {}|Bearer {}|Passwort: {}|mot de passe: {}|contraseña: {}"
    ).split("|"),
    "account": (
        "account number {}|account no. {}|customer number {}|passport number {}|passport {}|"
        "SSN {}|SSN: {}|social security number {}|IBAN {}|IBAN: {}|tax ID {}|Kontonummer {}|"
        "numéro de compte {}|número de cuenta {}"
    ).split("|"),
}
# Identifier suffixes for secret and non-secret values.
PASSWORD_NAMES = "password passwd pwd".split()
KEY_NAMES = "token key secret".split()
NON_SECRET_NAMES = "id hash sha commit checksum version".split()
ASSIGNMENT_TEMPLATES = ('{} = "{{}}"', "{}: {{}}", "{}={{}}", "'{}': '{{}}'")
# Neutral templates that give no cue about the entity type.
MENTION_TEMPLATES = (
    "and {} was|with {} at|of {},|for {}.|is {} the|by {} in|see ({})|the {} on|from {} to|"
    'so, {} and|said "{}"|order number {}|part number {}|version: {}|id = "{}"'
).split("|")

_HEXADECIMAL = digits + "abcdef"
# (template, words to insert, entity kind or None for a negative example)
_SyntheticPhrase = tuple[str, list[str], str | None]


class _ExampleGenerator:
    def __init__(self, seed: int, ordinary_words: Sequence[str]):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.ordinary_words = ordinary_words

    def either(self, *choices):
        return self.pick(choices)

    def some(self, alphabet: str, min_len: int, max_len: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_len, max_len))
        )

    def rare(self, count: int = 1) -> list[str]:
        return [self.some(ascii_lowercase, 4, 9).title() for _ in range(count)]

    def ordinary(self, count: int = 1) -> list[str]:
        return [self.pick(self.ordinary_words).title() for _ in range(count)]

    def code(self, alphabet: str, min_len: int, max_len: int) -> list[str]:
        return [self.some(alphabet, min_len, max_len) + self.pick(digits)]

    def assignment(self, suffix: str) -> str:
        """Return an assignment template for a randomly styled identifier ending in ``suffix``."""
        parts = [*self.ordinary(self.either(0, 0, 1, 2)), suffix.title()]
        snake = "_".join(parts)
        camel = parts[0].lower() + "".join(parts[1:])
        return self.pick(ASSIGNMENT_TEMPLATES).format(
            self.either(snake.lower(), snake.upper(), camel)
        )

    def any_phrase(self) -> str:
        before, after = (word.lower() for word in self.ordinary(2))
        templates = (
            "{} {{}} {}",
            "{} {{}}, {}",
            "{}, {{}} {}",
            "{} {{}}.",
            "{}: {{}}\n",
            "{}: {{}} {}",
        )
        return self.pick(templates).format(before, after)

    def mention(self) -> str:
        sentence_start = self.ordinary()[0].lower() + self.either(". {}", ".\n{}")
        return self.either(
            self.pick(MENTION_TEMPLATES), self.any_phrase(), "{}", sentence_start
        )

    def names(self) -> Iterator[_SyntheticPhrase]:
        cue = self.pick(CUE_TEMPLATES["name"])
        name_parts = self.either(
            self.rare(), self.rare(2), self.ordinary(), self.rare() + self.ordinary()
        )
        yield self.either(
            (self.pick(TITLES), name_parts, "name"),
            (cue, self.rare(self.either(1, 2)), "name"),
            (self.any_phrase(), self.rare(self.either(2, 2, 3)), "name"),
        )
        yield self.mention(), self.rare(), None
        mixed_words = self.random.sample(
            self.ordinary(3) + self.rare(), self.either(2, 3, 4)
        )
        yield self.either(
            (cue, self.ordinary(self.either(1, 1, 2)), None),
            (self.mention(), mixed_words, None),
        )

    def secrets(self) -> Iterator[_SyntheticPhrase]:
        def make_ambiguous() -> list[str]:
            long_hash = self.code(_HEXADECIMAL, 20, 48)
            short_code = self.code(digits + ascii_letters, 6, 12)
            return self.either(
                [self.rare()[0].lower()],
                long_hash,
                short_code,
                self.code(_HEXADECIMAL, 6, 12),
            )

        random_token = self.code(digits + ascii_letters, 20, 48)
        neutral = self.assignment(*self.ordinary())
        word = [self.ordinary()[0].lower()]
        password_cue, key_cue = (
            self.assignment(self.pick(names)) for names in (PASSWORD_NAMES, KEY_NAMES)
        )
        cue = self.either(self.pick(CUE_TEMPLATES["secret"]), password_cue, key_cue)
        yield self.either(
            *[
                (
                    cue,
                    self.either(
                        make_ambiguous(),
                        make_ambiguous(),
                        make_ambiguous(),
                        random_token,
                    ),
                    "secret",
                )
            ]
            * 4,
            (password_cue, word, "secret"),
            (self.either(neutral, self.any_phrase()), random_token, "secret"),
        )
        yield self.either(
            *[(self.mention(), make_ambiguous(), None)] * 3, (key_cue, word, None)
        )
        yield self.either(
            neutral, self.assignment(self.pick(NON_SECRET_NAMES))
        ), make_ambiguous(), None

    def accounts(self) -> Iterator[_SyntheticPhrase]:
        def make_ambiguous() -> list[str]:
            hyphenated = "-".join(self.some(digits, 2, 4) for _ in range(3))
            alphanumeric = self.some(ascii_uppercase, 1, 2) + self.some(digits, 7, 12)
            return [self.either(self.some(digits, 4, 16), hyphenated, alphanumeric)]

        number_cue = f"{self.ordinary()[0].lower()} {self.either('number', 'no.', 'number:')} {{}}"
        iban = [self.some(ascii_uppercase, 2, 2) + self.some(digits, 18, 26)]
        cue = self.pick(CUE_TEMPLATES["account"])
        yield self.either(
            *[(cue, self.either(make_ambiguous(), make_ambiguous(), iban), "account")]
            * 3,
            (number_cue, [self.some(digits, 7, 12)], "account"),
            (self.any_phrase(), iban, "account"),
        )
        yield from ((self.mention(), make_ambiguous(), None) for _ in range(2))

    def noise(self) -> str:
        """Generate capitalised words that are not names: a headline, table row or repeated text."""
        words = self.random.sample(
            self.rare(9) + self.ordinary(3), self.random.randint(5, 10)
        )
        fragment = " ".join(words[: self.either(1, 2)]) + self.either(
            " ", " ", ". ", ".\n"
        )
        repeats = self.random.randint(3, self.either(20, 120))
        text = self.either(
            " ".join(words), " | ".join(words), (fragment * repeats).strip()
        )
        return text.upper() if self.random.random() < 0.2 else text

    def phrases(self) -> Iterator[tuple[str, str, str | None]]:
        yield "{}", self.noise(), None
        false_cue = self.pick(
            self.either(TITLES + CUE_TEMPLATES["name"], CUE_TEMPLATES["account"])
        )
        if self.random.random() < 0.5:
            yield false_cue, self.either(*self.rare(), *self.ordinary(2)).lower(), None
        for template, words, kind in (*self.names(), *self.secrets(), *self.accounts()):
            yield template, " ".join(words), kind
            for _ in range(self.either(0, 0, 0, 1, 1, 2, 3, 10)):
                variant = self.either(" ".join(words), self.pick(words))
                variant = variant.upper() if self.random.random() < 0.1 else variant
                variant = variant.lower() if self.random.random() < 0.15 else variant
                yield self.mention(), variant, kind


def generate_examples(
    base_texts: Sequence[str],
    count: int,
    seed: int = 0,
    ordinary_words: Sequence[str] = (),
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` (text, spans) pairs by inserting synthetic phrases into ``base_texts``."""
    generator = _ExampleGenerator(seed, ordinary_words or NON_SECRET_NAMES)
    examples = []
    for index in range(count):
        words = base_texts[index % len(base_texts)].split(" ") if base_texts else []
        # Insert before lowercase words so a capitalised sentence start can't extend an entity.
        candidates = [pos for pos, word in enumerate(words) if word[:1].islower()] + [
            len(words)
        ]
        phrases = list(generator.phrases())
        generator.random.shuffle(phrases)
        positions = sorted(generator.random.choices(candidates, k=len(phrases)))
        text, spans, cursor = "", [], 0
        for pos, (template, value, kind) in zip(positions, phrases):
            prefix, suffix = template.split("{}")
            text += " ".join([*words[cursor:pos], prefix])
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text, cursor = f"{text}{value}{suffix} ", pos
        examples.append((text + " ".join(words[cursor:]), spans))
    return examples
