"""Synthetic labeled findings to bootstrap secret scanning before any real findings have been reviewed.

Findings are generated from published credential formats and common false positives: digests, IDs, code, labels,
dates, addresses, placeholders and prose. All values are random; none is a real credential.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tarnworks.llm.columns import constant
from tarnworks.workspace import scratch_table

FINDINGS_SCHEMA = "array<struct<value string, before string, after string, path string, is_secret boolean>>"

# The text before and after a value.
ContextTemplate = tuple[str, str]
EMPTY_CONTEXT = ("", "")

HEX = digits + "abcdef"
ALPHANUMERIC = ascii_letters + digits
BASE64 = ALPHANUMERIC + "+/"
URL_SAFE = ALPHANUMERIC + "-_"

# Key names for passwords and other credentials, ambiguous names that may or may not hold a credential, and suffixes
# that mark any of these as non-secret.
PASSWORD_NAMES = "password password password passwd pwd passphrase db_password admin_password db_pass smtp_pass".split()
CREDENTIAL_NAMES = "api_key secret client_secret secret_key access_token auth_token private_key access_key".split()
AMBIGUOUS_NAMES = "token token key auth credentials pass sort_key cache_key bot_token next_token".split()
QUALIFIERS = "type name file path url label length field prefix id hint expiry".split()
QUALIFIED_NAMES = [
    f"{name}_{suffix}"
    for name in PASSWORD_NAMES + CREDENTIAL_NAMES + AMBIGUOUS_NAMES
    for suffix in QUALIFIERS
]
NON_SECRET_NAMES = "commit revision sha256 md5 checksum digest etag uuid request_id version public_key".split()
GENERIC_NAMES = "name title path url class module output note handler".split()

# Templates for a name (N) and its value (V): quoted or tagged, unquoted in config files, and unquoted in code.
QUOTED_TEMPLATES = (
    'N = "V"',
    "N = 'V';",
    'N="V"',
    'N: "V"',
    '"N": "V",',
    "'N' => 'V',",
    "<N>V</N>",
    "call(N='V')",
    '--N "V"',
)
CONFIG_TEMPLATES = ("N=V\n", "N: V\n", "export N=V\n", "--N V", "--N=V")
CODE_TEMPLATES = (
    "N = V\n",
    "N = V;",
    "N = V",
    "call(N=V,",
    "N=V,\n",
    "N: V,",
    "N: V",
    "if N == V",
    '"N": V,',
    "N => V",
)
EXPRESSION_TEMPLATES = "{a}.{b} {a}.{b}( {a}({b}) {a}[{b}] {a}() {a}().{b}({b})) {b}) {a}[ [{b} {{ {a}->{b} {a}<{b}>".split()

# Paths where secrets are usually real, paths where they are usually examples, and neutral paths.
CONFIG_FILES = (
    ".env",
    "config/production.yml",
    "deploy/values.yaml",
    "app/settings.py",
    "credentials.ini",
)
SAMPLE_FILES = (
    "tests/test_client.py",
    "docs/setup.md",
    "README.md",
    "spec/fixtures/reply.json",
    "yarn.lock",
)
OTHER_FILES = ("", "", "", "crawl", "src/client.py", "notes.txt")

# Words commonly used in identifiers and placeholders.
CODE_WORDS = """
    access account api application auth bearer cache change client config connection context credential current data
    database default environ environment error factory file get handler header here index insert instance internal key
    load local manager message name password path private provider public read redacted refresh replace request
    response secret server service session set settings string test token update user value with your
""".split()
# Literals and type names found in assignments, and common English words.
KEYWORDS = "None null nil true True False undefined str string String int bool bytes lambda new self await".split()
ENGLISH_WORDS = """
    a about after all also an and any are as at be before but by can do each enter for from has have if in invalid is it
    may more must never no not of on one only optional or required see should that the this to use was when will you
""".split()
BUILT_IN_WORDS = (*CODE_WORDS, *KEYWORDS, *ENGLISH_WORDS)
NUM_PSEUDOWORDS = 2000


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str] = (), count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings, one third of them secrets, using built-in words, pseudowords and ``words`` as context."""
    generator = _FindingGenerator(random.Random(seed), sorted(words) or ENGLISH_WORDS)
    findings = [generator.finding(is_secret=i % 3 == 0) for i in range(count)]
    return scratch_table(
        spark.range(1, numPartitions=1).select(
            inline(constant(findings, FINDINGS_SCHEMA))
        )
    )


class _FindingGenerator:
    """Generates findings by substituting a value for ``V`` in a template such as ``token = "V"``."""

    def __init__(self, rng: random.Random, known_words: Sequence[str]):
        self._rng, self._known_words = rng, known_words
        self._unknown_words = [
            _generate_pseudoword(rng) for _ in range(NUM_PSEUDOWORDS)
        ]

    def finding(self, is_secret: bool) -> dict:
        generators = (
            (self._credential, self._password)
            if is_secret
            else (self._bare_token, self._code, self._literal)
        )
        (prefix, suffix), value = self._rng.choice(generators)()
        before = f"{self._surroundings()} {prefix}"
        after = f"{suffix} {self._surroundings()}"
        if self._rng.random() < 0.05 and value == value.lower():
            before = before.upper()
            value = value.upper()
            after = after.upper()
        likely_paths = CONFIG_FILES if is_secret else SAMPLE_FILES
        path = self._rng.choice(
            self._pick(likely_paths, *[OTHER_FILES] * 4, CONFIG_FILES + SAMPLE_FILES)
        )
        return {
            "value": value,
            "before": before,
            "after": after,
            "path": path,
            "is_secret": is_secret,
        }

    def _credential(self) -> tuple[ContextTemplate, str]:
        templates = (
            *QUOTED_TEMPLATES,
            *CONFIG_TEMPLATES,
            "N = V\n",
            "https://host.test/?N=V&a=1",
        )
        key_context = self._frame(CREDENTIAL_NAMES + AMBIGUOUS_NAMES, templates)
        misleading_context = self._frame(
            self._pick(GENERIC_NAMES + NON_SECRET_NAMES, QUALIFIED_NAMES),
            QUOTED_TEMPLATES + CODE_TEMPLATES,
        )
        inline_context = (
            self._pick(
                "Authorization: Bearer ",
                "Authorization: Basic ",
                "the token is ",
                "my api key ",
            ),
            "",
        )
        short_token = self._random(self._pick(HEX, ALPHANUMERIC), 7, 18) + self._random(
            digits, 1, 1
        )
        return self._pick(
            (
                self._pick(
                    key_context, EMPTY_CONTEXT, EMPTY_CONTEXT, misleading_context
                ),
                self._formatted(),
            ),
            (
                self._pick(key_context, key_context, key_context, inline_context),
                self._opaque(),
            ),
            (
                self._pick(key_context, key_context, key_context, inline_context),
                self._opaque(),
            ),
            (
                self._frame(CREDENTIAL_NAMES, QUOTED_TEMPLATES + CONFIG_TEMPLATES),
                self._pick(short_token, self._chosen_password()),
            ),
        )

    def _password(self) -> tuple[ContextTemplate, str]:
        url_context = (
            f"{self._pick('postgres', 'https', 'amqp')}://{' '.join(self._words(0, 1))}:",
            "@db.test/main",
        )
        key_context = self._frame(
            PASSWORD_NAMES,
            (*QUOTED_TEMPLATES, *CONFIG_TEMPLATES, "N=V", "N=V;", "N: V", "N = V\n"),
        )
        passphrase = self._pick("", "", "-", " ").join(
            self._made_up_word() for _ in range(self._pick(1, 1, 2, 4))
        )
        return self._pick(
            *[
                (
                    self._pick(key_context, key_context, key_context, url_context),
                    self._chosen_password(),
                )
            ]
            * 3,
            (
                self._pick(
                    self._frame(PASSWORD_NAMES, QUOTED_TEMPLATES),
                    self._frame(PASSWORD_NAMES, CONFIG_TEMPLATES),
                    url_context,
                ),
                passphrase,
            ),
            (
                self._frame(PASSWORD_NAMES, QUOTED_TEMPLATES),
                self._chosen_password()
                + self._rng.choice(".,;( ")
                + passphrase.title(),
            ),
        )

    def _bare_token(self) -> tuple[ContextTemplate, str]:
        uuid = "-".join(
            self._random(HEX, length, length) for length in (8, 4, 4, 4, 12)
        )
        long_word = "".join(self._words(12, 12))[: self._rng.randint(20, 36)]
        generic_context = self._pick(
            EMPTY_CONTEXT,
            self._frame(GENERIC_NAMES, QUOTED_TEMPLATES + CONFIG_TEMPLATES),
        )
        separator_line = self._rng.choice("-_/") * self._rng.randint(20, 80)
        url_context = (
            self._pick("https://docs.site.", "https://site.test/watch?v=", "www.site."),
            "",
        )
        return self._pick(
            (
                self._frame(
                    NON_SECRET_NAMES, (*QUOTED_TEMPLATES, *CONFIG_TEMPLATES, "N V")
                ),
                self._opaque(),
            ),
            (
                generic_context,
                self._pick(
                    uuid,
                    self._random(digits, 20, 30),
                    self._random(HEX, 32, 64),
                    self._opaque(),
                ),
            ),
            (
                url_context,
                "/".join(
                    [
                        *self._words(0, 3),
                        self._pick(self._opaque(), uuid, self._random(digits, 5, 19)),
                    ]
                ),
            ),
            (
                generic_context,
                self._pick("/", "-", "_").join(
                    [*self._words(3, 7), self._random(digits, 0, 4)]
                ),
            ),
            (
                self._pick(EMPTY_CONTEXT, EMPTY_CONTEXT, ("the key ", "")),
                self._pick(long_word, long_word.title(), self._identifier(5)),
            ),
            (
                generic_context,
                self._pick(separator_line, "+-------" * 4, self._placeholder()),
            ),
        )

    def _code(self) -> tuple[ContextTemplate, str]:
        name = self._identifier(self._rng.randint(1, 3))
        other_name = self._identifier(self._rng.randint(1, 3))
        variable_name = (
            self._pick("", "", "", "_", "$")
            + name
            + self._pick("", "", "", "2", "64", "256")
        )
        class_name = (
            self._random(ascii_uppercase, 0, 4)
            + self._random(digits, 0, 2)
            + self._made_up_word().title()
        )
        expression = self._rng.choice(EXPRESSION_TEMPLATES).format(
            a=self._pick(variable_name, variable_name, class_name), b=other_name
        )
        number = self._pick(
            self._random(digits, 1, 3), "0x" + self._random(HEX + "ABCDEF", 2, 4)
        )
        names = PASSWORD_NAMES + CREDENTIAL_NAMES + AMBIGUOUS_NAMES * 2
        bare_word = self._pick(
            self._rng.choice(names),
            self._rng.choice(KEYWORDS),
            self._rng.choice(BUILT_IN_WORDS),
        )
        return self._pick(
            (
                self._frame(names, (*CODE_TEMPLATES, "N=V\n", "N: V\n")),
                self._pick(expression, bare_word),
            ),
            (
                self._frame(names, CODE_TEMPLATES),
                self._pick(name, number, *self._words(2, 2))
                + self._pick("", "", ":", ")"),
            ),
            (
                self._frame(AMBIGUOUS_NAMES, CODE_TEMPLATES + CONFIG_TEMPLATES),
                self._pick(variable_name, self._figures(), *self._words(1, 1)),
            ),
        )

    def _literal(self) -> tuple[ContextTemplate, str]:
        names = PASSWORD_NAMES + CREDENTIAL_NAMES + AMBIGUOUS_NAMES
        word = self._made_up_word()
        address = self._pick(
            f"/etc/{word}/tls.pem",
            f"https://{word}.test/v2",
            f"{word}@mail.test",
            f"~/.{word}/id",
        )
        label = " ".join(
            self._rng.sample(
                [*self._rng.choices(ENGLISH_WORDS, k=4), self._rng.choice(names)], 3
            )
        )
        label = self._pick(
            label.capitalize(),
            self._rng.choice(names).title(),
            self._rng.choice(names).upper(),
        )
        plain_text = self._pick(
            word,
            word + self._random(digits, 1, 2),
            self._identifier(3),
            " ".join(self._words(2, 6)),
        )
        url_context = f"https://{word}:", "@host.test/"
        return self._pick(
            (
                self._frame(names, QUOTED_TEMPLATES + CONFIG_TEMPLATES),
                self._pick(self._placeholder(), label, address),
            ),
            (
                self._pick(self._frame(names, QUOTED_TEMPLATES), url_context),
                self._pick(self._placeholder(), self._rng.choice(names)),
            ),
            (
                self._frame(AMBIGUOUS_NAMES, QUOTED_TEMPLATES),
                self._pick(*[plain_text] * 2, self._figures(), self._random(HEX, 1, 3)),
            ),
            (
                self._frame(QUALIFIED_NAMES, QUOTED_TEMPLATES + CONFIG_TEMPLATES),
                self._pick(plain_text, address, self._figures()),
            ),
        )

    def _surroundings(self) -> str:
        other_setting = f"{self._rng.choice(NON_SECRET_NAMES + GENERIC_NAMES + ['id', 'example'])}={self._made_up_word()}"
        return " ".join(
            self._words(-3, 6) + [other_setting] * (self._rng.random() < 0.15)
        )

    def _chosen_password(self) -> str:
        """Return a password that looks either human-chosen or machine-generated."""
        base_word = "".join(
            self._pick(str.lower, str.title)(word) for word in self._words(1, 3)
        )
        max_length = self._pick(20, 20, 160)
        random_password = self._random(ALPHANUMERIC, 1, 1) + self._random(
            ALPHANUMERIC + "!#$%&*+?^@;-_", 4, max_length
        )
        return self._pick(
            base_word
            + self._pick("", "", "-", "_", "#")
            + self._random(digits, 1, 4)
            + self._random("!?$*", -1, 1),
            base_word.translate(str.maketrans("aeios", "@3105"))
            + self._random(digits + "!", 1, 2),
            self._random(ALPHANUMERIC, 3, 9)
            + self._random(digits, 1, 1)
            + self._random(ALPHANUMERIC, 1, 9),
            random_password,
        )

    def _placeholder(self) -> str:
        name = self._identifier(self._rng.randint(1, 3))
        return self._pick(
            *(
                f"your-{name}-here",
                f"<{name}>",
                f"${{{name}}}",
                f"${name.upper()}",
                f"{{{{ {name} }}}}",
                f"{{{name}}}",
            ),
            self._pick("my", "my_", "the", "some", "test")
            + self._pick("password", "secret", "token", "key"),
            *("[REDACTED]", "changeme", "...", "%s", self._random("*", 3, 12)),
            self._pick("", "sk-", "ghp_") + self._random("x", 4, 40),
            f"AKIA{self._random(ascii_uppercase + digits, 9, 9)}EXAMPLE",
        )

    def _figures(self) -> str:
        pattern = self._pick(
            "20##-0#-1#",
            "20##-0#-1#T1#:3#:00Z",
            "+##-###-###-####",
            "#.##.#",
            "##.#.#.##",
            "####",
            "#",
        )
        return "".join(
            self._rng.choice(digits) if char == "#" else char for char in pattern
        )

    def _identifier(self, num_words: int) -> str:
        words = [
            self._pick(self._rng.choice(CODE_WORDS), self._made_up_word())
            for _ in range(num_words)
        ]
        return self._pick(
            "_".join(words),
            self._pick(".", "_").join(words),
            *self._spellings("_".join(words))[1:3],
        )

    def _formatted(self) -> str:
        key_lines = "\n".join(
            self._random(BASE64, 64, 64) for _ in range(self._rng.randint(1, 6))
        )
        return self._pick(
            "AKIA" + self._random(ascii_uppercase + "234567", 16, 16),
            "ASIA"
            + self._random(
                self._pick(ascii_uppercase, ascii_uppercase + digits), 16, 16
            ),
            "ghp_" + self._random(ALPHANUMERIC, 36, 36),
            "glpat-" + self._random(URL_SAFE, 20, 20),
            f"xoxb-{self._random(digits, 10, 13)}-{self._random(digits, 10, 13)}-{self._random(ALPHANUMERIC, 24, 24)}",
            "AIza" + self._random(URL_SAFE, 35, 35),
            self._pick("sk_live_", "sk-") + self._random(ALPHANUMERIC, 24, 48),
            f"eyJ{self._random(URL_SAFE, 20, 33)}.eyJ{self._random(URL_SAFE, 30, 90)}.{self._random(URL_SAFE, 43, 43)}",
            f"-----BEGIN PRIVATE KEY-----\n{key_lines}\n-----END PRIVATE KEY-----",
        )

    def _opaque(self) -> str:
        return self._random(
            self._pick(HEX, HEX, ALPHANUMERIC, BASE64, URL_SAFE), 20, 64
        )

    def _frame(self, names: Sequence[str], templates: Sequence[str]) -> ContextTemplate:
        name = self._rng.choice(names)
        name = self._pick(name, *self._spellings(name))
        prefix, suffix = (
            part.replace("N", name) for part in self._rng.choice(templates).split("V")
        )
        return prefix, suffix

    def _spellings(self, name: str) -> tuple[str, ...]:
        return (
            name,
            name.upper(),
            name[0] + name.title().replace("_", "")[1:],
            name.title().replace("_", "-"),
        )

    def _random(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._rng.choices(alphabet, k=self._rng.randint(min_length, max_length))
        )

    def _words(self, min_words: int, max_words: int) -> list[str]:
        """Sample a mix of known words and pseudowords. A negative ``min_words`` makes an empty result more likely."""
        sampled_words = self._rng.choices(
            self._pick(self._known_words, CODE_WORDS),
            k=self._rng.randint(min_words, max_words),
        )
        return [
            word if self._rng.random() < 0.4 else self._made_up_word()
            for word in sampled_words
        ]

    def _made_up_word(self) -> str:
        return self._rng.choice(self._unknown_words)

    def _pick(self, *choices):
        return self._rng.choice(choices)


def _generate_pseudoword(rng: random.Random) -> str:
    """Generate a pronounceable pseudoword to simulate a word from a language the dictionary doesn't cover."""
    syllable_patterns = rng.choices(
        ("cv", "cvc", "vc", "ccv", "cvcc"), k=rng.randint(1, 3)
    )
    return "".join(
        rng.choice("aeiou" if letter_type == "v" else "bcdfghklmnprstw")
        for letter_type in "".join(syllable_patterns)
    )
