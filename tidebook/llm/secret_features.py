"""Candidate matching and feature extraction for separating secrets from false positives."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

# Published prefixes of well-known access token formats.
TOKEN_PREFIXES = tuple(
    """AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ hvs. npm_ SG. sk- sk_live_ xoxb-
    xoxp- ya29.""".split()
)
_DOTTED_PREFIX = "|".join(
    re.escape(prefix) for prefix in TOKEN_PREFIXES if prefix.endswith(".")
)

_VALUE = r"[!#-&*+0-9<?-~][!#-&(-+\--:<-~]{7,}"
_URL_PASSWORD = r"://[A-Za-z0-9._%-]*:(?P<url_password>[!#-.0-?A-~]{4,})@"
_BARE_TOKEN = (
    rf"(?P<bare>(?:{_DOTTED_PREFIX})?[A-Za-z0-9+/_-]{{20,}}(?:\.[A-Za-z0-9_-]{{16,}})*)"
)

# PEM body lines may follow headers, and may be indented, escaped or joined by spaces.
_PEM_HEADERS = r"-----(?:\s|\\[nr])*(?:[A-Za-z-]+: [ -~]{1,80}\r?\n\s*)*"
_PEM_BODY = (
    r"[A-Za-z0-9+/]{16}(?:[A-Za-z0-9+/=\r]+|\n[ \t]*|\\[nr]| [A-Za-z0-9+/=]{20})*"
)

# Deliberately permissive, and valid in both RE2 and Python. Each group name is a candidate kind.
CANDIDATE = "|".join(
    [
        f"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?{_PEM_HEADERS}(?P<private_key>{_PEM_BODY})",
        f"-----BEGIN [A-Z ]{{1,30}}{_PEM_HEADERS}(?P<armoured>{_PEM_BODY})",
        _URL_PASSWORD,
        r"""[:=]>?[ \t]*["'](?P<quoted>[!#-&(-~]{8,})["']""",
        rf"[:=][ \t]*(?P<assigned>{_VALUE})",
        r">(?P<element>[!-;=?-~]{8,})</",
        f"(?i:password|passphrase|secret|token|basic|bearer)(?: is)? (?P<announced>{_VALUE})",
        _BARE_TOKEN,
    ]
)
_CANDIDATE = re.compile(CANDIDATE, re.ASCII)

# A URL or query string is not a candidate itself, but may contain several.
_URL_MARKER = re.compile(r"://|[?&][a-z_]{2,}=")
_URL_PART = re.compile(
    rf"{_URL_PASSWORD}|=(?P<assigned>[^&?:#=]{{8,}}=*)(?![^&#])|{_BARE_TOKEN}"
)
_WITHIN_URL = re.compile(r"[/?&]\S*\Z")
CONTEXT_CHARACTERS = 48

# Context keywords that indicate either a credential or a non-secret opaque value.
CREDENTIAL_WORDS = """
    apikey auth authorization bearer credential credentials hooks key pass passphrase passwd
    password pwd secret token webhook
""".split()
HARMLESS_WORDS = """
    base checksum commit digest etag fingerprint hash id integrity md public revision sha uuid
    version
""".split()

# Path keywords for files that tend to contain live credentials, or only samples and hashes.
SENSITIVE_PATH_WORDS = (
    "config credentials deploy env prod production secrets settings".split()
)
HARMLESS_PATH_WORDS = (
    "docs example examples fixtures lock readme sample test tests".split()
)

# Words that are common in identifiers and placeholders but rare in random strings.
DICTIONARY = """
    access account api application change client com config connection data default dummy enter
    environ error example factory fake file from get handler here html http index insert item
    key load local manager name none null object pass placeholder provider read redacted replace
    request response sample secret server service session settings string test the this todo
    token type user value with word your
""".split()
_DICTIONARY = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))

_CHAR_CLASSES = str.maketrans(
    string.ascii_lowercase
    + string.ascii_uppercase
    + string.digits
    + string.punctuation,
    "a" * 26 + "A" * 26 + "0" * 10 + "." * len(string.punctuation),
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Finding(NamedTuple):
    """A candidate secret with its surrounding context and the path or source of its document."""

    kind: str
    value: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Finding]]:
    """Yield ``(start offset, finding)`` for each non-overlapping candidate, in text order."""
    for match in _iter_matches(text):
        start, end = match.span(match.lastgroup)
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        yield start, Finding(match.lastgroup, text[start:end], before, after, path)


def _iter_matches(text: str) -> Iterator[re.Match]:
    for match in _CANDIDATE.finditer(text):
        start, end = match.span(match.lastgroup)
        if match.lastgroup != "url_password" and _URL_MARKER.search(text, start, end):
            yield from _URL_PART.finditer(text, start - 1, end)
        else:
            yield match


def features(finding: Finding) -> list[float]:
    """Compute length, entropy, character, dictionary, path, context and match-kind features."""
    value = finding.value
    length = max(len(finding.value), 1)
    char_classes = value.translate(_CHAR_CLASSES)
    path_words = _words(finding.path)
    words_before = _words(finding.before.rpartition("\n")[2])[::-1]
    words_after = _words(finding.after.partition("\n")[0])
    return [
        length,
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        *(char_classes.count(char_class) / length for char_class in "aA0."),
        not value.strip(string.hexdigits),
        value.startswith(TOKEN_PREFIXES),
        sum(prev != curr for prev, curr in pairwise(char_classes)) / length,
        sum(0 <= ord(curr) - ord(prev) <= 1 for prev, curr in pairwise(value)) / length,
        sum(map(len, _DICTIONARY.findall(value.lower()))) / length,
        *(
            _score_keyword_proximity(path_words, keywords) > 0
            for keywords in (SENSITIVE_PATH_WORDS, HARMLESS_PATH_WORDS)
        ),
        *(
            _score_keyword_proximity(words, CREDENTIAL_WORDS)
            for words in (words_before, words_after)
        ),
        *(
            _score_keyword_proximity(words, HARMLESS_WORDS)
            for words in (words_before, words_after)
        ),
        bool(_WITHIN_URL.search(finding.before)),
        finding.kind == "private_key",
        finding.kind == "armoured",
        _CANDIDATE.groupindex.get(finding.kind, 0),
    ]


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]


def _score_keyword_proximity(words: list[str], keywords: list[str]) -> float:
    """Return the reciprocal rank of the first keyword in ``words``, or 0 if there is none."""
    return next(
        (1 / rank for rank, word in enumerate(words, 1) if word in keywords), 0.0
    )
