"""Synthetic labelled findings for training until manually reviewed findings are available.

Every value comes from a seeded random generator and mimics a credential or a common false
positive. None is a real credential.
"""

import random
import string
import uuid
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidebook.llm.secret_features import (
    CREDENTIAL_WORDS,
    DICTIONARY,
    HARMLESS_PATH_WORDS,
    HARMLESS_WORDS,
    SENSITIVE_PATH_WORDS,
    TOKEN_PREFIXES,
    find_candidates,
)

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_ALPHABETS = (
    _HEX,
    _HEX.upper(),
    _BASE62,
    _BASE62 + "+/",
    string.ascii_uppercase + string.digits,
)
_ASSIGNMENT_TEMPLATES = (
    *('{0} = "{1}"', "{0}='{1}'", '"{0}": "{1}"', "{0}={1}", "{0}: {1}", "{0} {1}"),
    *("{0} is {1}", "<{0}>{1}</{0}>", "https://host/a?n=1&{0}={1}&page=2"),
)
_PLAIN_WORDS = [word for word in DICTIONARY if word not in CREDENTIAL_WORDS]


def generate_synthetic_findings(
    spark: SparkSession, n_snippets: int = 5000, seed: int = 0
) -> DataFrame:
    """Return the findings from ``n_snippets`` synthetic snippets, labelled with ``is_secret``."""
    generator = _SnippetGenerator(seed)
    rows = []
    for i in range(n_snippets):
        is_secret = i % 5 < 2
        snippet = generator.secret() if is_secret else generator.false_alarm()
        text = generator.choice(" \n").join(
            [generator.prose(), snippet, generator.prose()]
        )
        for _, finding in find_candidates(text, generator.path(is_secret)):
            rows.append(finding._asdict() | {"is_secret": is_secret})
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _SnippetGenerator(random.Random):
    def secret(self) -> str:
        """Generate a credential as it would appear in code, configuration or prose."""
        prefixed_token = self.choice(TOKEN_PREFIXES) + self._opaque()
        padded_token = self._opaque() + "=" * self.randint(0, 2)
        header = f"Authorization: {self.choice(['Basic', 'Bearer'])} {padded_token}"
        webhook = f"https://hooks.{self._word(2)}.com/{self._opaque()}"
        return self.choice(
            [
                *[self._setting(CREDENTIAL_WORDS, self._opaque())] * 4,
                *[self._setting(CREDENTIAL_WORDS, self._password())] * 2,
                self._setting(CREDENTIAL_WORDS + _PLAIN_WORDS, prefixed_token),
                prefixed_token,
                f"db://{self._word(2)}:{self._password()}@host",
                self.choice([header, header, webhook]),
                self._armoured("PRIVATE KEY"),
            ]
        )

    def false_alarm(self) -> str:
        """Generate a false positive, e.g. a hash, id, placeholder, URL or certificate."""
        identifier = str(uuid.UUID(int=self.getrandbits(128)))
        long_word = self._cased(self._word(self.randint(4, 14)))
        number = self._drawn(string.digits, self.randint(8, 24))
        email = f"{self._word(3)}.{self.randint(1, 99)}@example.com"
        harmless_value = self.choice([self._name(), long_word, number, email])
        return self.choice(
            [
                *[
                    self._setting(
                        HARMLESS_WORDS, self.choice([self._opaque(), identifier])
                    )
                ]
                * 2,
                *[self._setting(CREDENTIAL_WORDS, self._placeholder())] * 2,
                self._setting(_PLAIN_WORDS, harmless_value),
                self.choice(
                    [self._drawn(_HEX, self.choice([32, 40, 64])), identifier, number]
                ),
                self.choice([self._name(), f"db://user:{self._placeholder()}@host"]),
                self._cased(self._word(self.randint(9, 15))),
                self._setting(
                    CREDENTIAL_WORDS, self.choice([self._time(), *[self._spoken()] * 2])
                ),
                *[self._link()] * 2,
                self.choice([self._armoured("CERTIFICATE"), self._inline_image()]),
            ]
        )

    def prose(self) -> str:
        """Generate filler text of up to six short words."""
        return " ".join(
            self._word(self.randint(1, 3)) for _ in range(self.randint(0, 6))
        )

    def path(self, is_secret: bool) -> str:
        """Generate a path that is usually neutral and otherwise correlates with the label."""
        path_groups = [[""], _PLAIN_WORDS, SENSITIVE_PATH_WORDS, HARMLESS_PATH_WORDS]
        return self.choice(
            self.choices(path_groups, [4, 4, 2, 1] if is_secret else [4, 4, 1, 2])[0]
        )

    def _setting(self, names: list[str], value: str) -> str:
        name = self.choice(["", "", "api_", "db_", "x-"]) + self.choice(names)
        return self.choice(_ASSIGNMENT_TEMPLATES).format(self._cased(name), value)

    def _armoured(self, pem_label: str) -> str:
        lines = [self._drawn(_BASE62 + "+/", 64) for _ in range(self.randint(1, 8))]
        line_end = self.choice(["\n", "\n", "\n  ", "\\n", " "])
        return line_end.join(
            [f"-----BEGIN {pem_label}-----", *lines, f"-----END {pem_label}-----"]
        )

    def _inline_image(self) -> str:
        return f"data:image/png;base64,{self._drawn(_BASE62 + '+/', self.randint(40, 500))}"

    def _link(self) -> str:
        resource_id = self.choice(
            [self._opaque(), self._drawn(_BASE62 + "-_", self.randint(8, 48))]
        )
        path_template = self.choice(
            ["{}/{}", "{}/{}/view", "a?{}={}", "a?n=1&{}={}&page=2"]
        )
        return f"https://{self._word(2)}.com/{path_template.format(self._word(2), resource_id)}"

    def _time(self) -> str:
        timestamp = datetime.fromtimestamp(self.getrandbits(31), UTC)
        return timestamp.strftime(
            self.choice(["%Y-%m-%d", "%Y-%m-%dT%H:%M:%SZ", "%H:%M:%S"])
        )

    def _spoken(self) -> str:
        return self._cased(self._word(self.randint(3, 6))) + self.choice(
            ["", "", ".", "!", ")"]
        )

    def _opaque(self) -> str:
        length = self.choice([16, 20, 24, 32, 36, 40, 48, 64, 96])
        return self._drawn(self.choice(_ALPHABETS), length)

    def _password(self) -> str:
        suffix = self.choice(["", "!", "#"])
        word_password = f"{self._cased(self._word(3))}{self.randint(10, 9999)}{suffix}"
        return self.choice(
            [word_password, self._drawn(_BASE62 + "!#$%*", self.randint(10, 20))]
        )

    def _placeholder(self) -> str:
        filler = self.choice("x*0X") * self.randint(8, 40)
        sequential = self.choice([string.digits * 3, _HEX * 2, _BASE62])[
            : self.randint(8, 30)
        ]
        templated = self.choice(["<%s>", "${%s}", "[%s]", "%s()"]) % self._name(1)
        return self.choice(
            [self._name(), templated, templated, filler, sequential, "sk-" + filler]
        )

    def _name(self, min_words: int = 2) -> str:
        words = self.choices(DICTIONARY, k=self.randint(min_words, min_words + 3))
        return self._cased(" ".join(words)).replace(
            " ", self.choice(["", "_", "-", ".", "/"])
        )

    def _cased(self, text: str) -> str:
        return self.choice([text, text, text.upper(), text.title()])

    def _word(self, n_syllables: int) -> str:
        return "".join(
            self._drawn("bcdfghklmnprstvz", self.randint(1, 2)) + self.choice("aeiou")
            for _ in range(n_syllables)
        )

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
