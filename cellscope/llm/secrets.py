"""Finding credentials in texts by patterns and by compression novelty."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Credential patterns in order of report: kind, pattern, the group whose length counts, its least length.
PATTERNS = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("block", re.compile(
        r"(?s:-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:(?:(?!-----BEGIN ).)*?-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
        r"|(?:(?:\s|\\[nr]|[\"'+,])*[A-Za-z0-9+/=]{16,})+))"), 0, 0),
)
#: A string of 12 or more characters up to 24 characters after a word of credentials, on the same line or a later one.
SENSITIVE = re.compile(r"(?ai:passw|passphrase|secret|token|credential|api.?key|private.?key|auth|bearer)[\s\S]{0,24}?(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{12,})")
#: A line that holds nothing but one string, seen from the end of the string on the line before.
NEXT_LINE = re.compile(r"""[\x20\t"'+,;\\]*\r?\n[\x20\t"']*([A-Za-z0-9+/_=-]+)(?=[\x20\t"'+,;)\\]*(?:\r?\n|\Z))""")
#: Parts of the words above; a text without any of them in lower case needs no search for these patterns.
MARKS = ("passw", "passphrase", "secret", "token", "credential", "api", "key", "auth", "bearer")
#: Names that are common in code near credentials; a candidate made of them is no secret.
IDENTIFIERS = (
    "access_token refresh_token api_key apikey authorization authentication bearer password passwd passphrase username "
    "client_id client_secret private_key public_key secret_key credential credentials configuration environment variable "
    "production development staging localhost database connection_string timestamp signature certificate session cookie "
    "default example placeholder changeme required undefined function return string boolean integer object request response "
    "http https www com org net json yaml xml html admin user service account manager controller repository"
)
#: Common words of some languages and of code. Their letter pairs tell words from random letters.
WORDS = (
    "the of and to in is that for with this from are have not which their would there about other after first people through because "
    "between government development information management international community education university following including different "
    "important experience understand knowledge technology performance implementation specification distribution transaction permission "
    "exception validation subscription notification der die und den von das mit sich des auf eine werden nicht auch nach durch zwischen "
    "Geschwindigkeit Gesellschaft Entwicklung Verwaltung Berechtigung Versicherung que los las una por con para como pero entre desarrollo "
    "aproximadamente responsabilidad les est dans pour qui sur avec plus cette gouvernement handler factory builder filter buffer stream "
    "window thread schema column query cluster template wrapper callback listener adapter context iterator mapping dispatch override checkpoint"
)
#: Least bits a letter of a string without digits. Random letters of 16 or more have about 6.4 in one case and 7.5 in two, words about 4.4.
LETTER_BITS = 5.5
#: Alphabets of random strings, smallest first.
ALPHABETS = (
    string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_lowercase, string.ascii_uppercase, string.ascii_uppercase + "234567=",
    string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "+/_=-")
#: Characters before and after a candidate that prime the compressor.
SURROUNDING = 256
#: Least novelty of a candidate, as a share of that of a random string of its alphabet and length.
NOVELTY = 0.8


def novelty(candidate: str, surrounding: str, identifiers: str = IDENTIFIERS) -> float:
    """Compressed bytes that the candidate adds to its surroundings and the identifiers, per byte of its own."""
    prime = zstandard.ZstdCompressionDict((identifiers + " " + surrounding).encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=19, dict_data=prime, write_content_size=False, write_dict_id=False).compress
    own = candidate.encode()
    return (len(compress(own)) - len(compress(b""))) / max(1, len(own))


@lru_cache(maxsize=4096)
def _random_novelty(alphabet: str, length: int) -> float:
    """The novelty of a random string, 1 at most."""
    return min(1.0, novelty("".join(random.Random(length).choices(alphabet, k=length)), ""))


@lru_cache(maxsize=4)
def _letter_pairs(text: str) -> tuple[Counter[str], Counter[str]]:
    pairs = Counter(a + b for word in re.findall(r"[a-z]+", text.lower()) for a, b in zip(word, word[1:], strict=False))
    return pairs, Counter(a for pair in pairs.elements() for a in pair[0])


def letter_bits(candidate: str, identifiers: str = IDENTIFIERS) -> float:
    """Mean bits of a letter given the one before, by the letter pairs of common words and by changes of case."""
    pairs, firsts = _letter_pairs(identifiers + " " + WORDS)
    bits = []
    for word in re.findall(r"[A-Za-z]+", candidate):
        for i, (a, b) in enumerate(zip(word, word[1:], strict=False)):
            pair = (a + b).lower()
            bits.append(-math.log2((pairs[pair] + 0.15) / (firsts[pair[0]] + 0.15 * 26)))
            if i:  # a capital at the start is no change
                bits[-1] += 2.7 if a.isupper() != b.isupper() else 0.23
    return sum(bits) / len(bits) if len(bits) >= 8 else 0.0


def _is_novel(text: str, start: int, end: int, identifiers: str) -> bool:
    """Whether the string at start to end is about as hard to compress as random text."""
    candidate = text[start:end]
    if not any(map(str.isalpha, candidate)):
        return False
    if not any(map(str.isdigit, candidate)) and letter_bits(candidate, identifiers) < LETTER_BITS:
        return False
    around = text[max(0, start - SURROUNDING) : start] + " " + text[end : end + SURROUNDING]
    alphabet = next(a for a in ALPHABETS if a is ALPHABETS[-1] or set(candidate) <= set(a))
    length = len(candidate) if len(candidate) < 64 else min(len(candidate) // 32 * 32, 1 << 14)
    return novelty(candidate, around, identifiers) >= NOVELTY * _random_novelty(alphabet, length)


def find_secrets(text: str, identifiers: str = IDENTIFIERS) -> list[tuple[str, int, int]]:
    """Return the spans (kind, start, end) of a text's secrets by start, then kind, in code points."""
    spans = []
    lower = text.lower()
    marked = any(mark in lower for mark in MARKS)
    for rank, (kind, pattern, group, least) in enumerate(PATTERNS):
        if kind == "assign" and not (marked and ("=" in text or ":" in text)):
            continue
        spans += [(m.start(), rank, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    free = lambda start, end: not any(s < end and start < e for s, _, _, e in spans)
    for m in SENSITIVE.finditer(text) if marked else ():
        if free(*m.span(1)) and _is_novel(text, *m.span(1), identifiers):
            spans.append((m.start(1), len(PATTERNS), "novel", m.end(1)))
    for start, _, kind, end in [s for s in spans if text[s[3] - 1] != "-"]:
        while m := NEXT_LINE.match(text, end):  # a secret wrapped over lines
            width, (start, end) = end - start, m.span(1)
            last = end - start < 12 and width >= 32 and re.search("[0-9]|[a-z][A-Z]|=$", m[1])
            if not free(start, end) or not last and (end - start < 12 or not _is_novel(text, start, end, identifiers)):
                break
            spans.append((start, len(PATTERNS), "novel", end))
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def _scan(identifiers: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py() or "", identifiers)] for t in batch.column("text")]
            yield batch.set_column(batch.schema.get_field_index("secrets"), "secrets", pa.array(found, span))

    return scan


def scan_secrets(docs: DataFrame, identifiers: str = IDENTIFIERS) -> DataFrame:
    """Add the column secrets, an array of (kind, start, end), to docs (text, ...).

    Kinds are assign (a value given to a password, secret, token or key), access (a cloud access
    key), hex (24 or more hexadecimal digits), block (a private key between its BEGIN and END lines,
    or as far as it goes) and novel: a string with letters, close to a word of credentials or on the
    lines after a secret, that a compressor primed with the surrounding text and common identifiers
    shortens hardly more than random text. Without digits its letter pairs must be unlike those of
    words too. Spans of one kind do not overlap; those of the first four may overlap each other.
    NULL and empty texts have none. A column of docs named secrets is replaced.
    """
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    docs = docs.withColumn("secrets", empty)
    return docs.mapInArrow(_scan(identifiers), docs.schema)


def redact_secrets(docs: DataFrame, mark: str = "[redacted]") -> DataFrame:
    """Return docs with each secret in text replaced by the mark, and n_chars, if there, counted anew.

    Secrets that overlap are replaced by one mark. Texts without secrets stay as they are.
    """
    columns = docs.columns
    place = columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(place, batch.schema.field(place), pa.array([redacted(t.as_py(), mark) for t in batch.column(place)], batch.schema.field(place).type))

    out = docs.mapInArrow(redact, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else out


def redacted(text: str | None, mark: str = "[redacted]") -> str | None:
    """The text with the mark in place of each run of secrets."""
    if not text:
        return text
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]
