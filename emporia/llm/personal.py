"""Personal data in texts, found also behind disguises, with exact source positions.

Plain identifiers are found in the text as it stands.  A transducer then
rewrites disguised stretches (look-alike letters, spelled digits, "at" and "dot"
in words or brackets) and records for every output character where it came from;
identifiers in the rewritten text map back to spans of the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.storage import text_slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind's place in KINDS, end

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def digits(text: str) -> str:
    """The ASCII digits of a text."""
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Whether a card number's check digit is right."""
    values = [int(c) for c in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, each looked for around its at sign."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def plain_spans(text: str) -> list[Span]:
    """Identifiers as written: spans of code points, the end exclusive, by start and then kind."""
    found = [(start, 0, end) for start, end in emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text)
                  if len(m[0]) >= 12 and 12 <= len(n := digits(m[0])) <= 19 and luhn(n)]
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅαονρκιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijshdqwABEKMHOPCTYXIJSaovpkiABEZHIKMNOPTYX", strict=True))
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
           "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_number = "(?:" + "|".join(SPELLED) + ")"
#: Searched in lines whose longer runs of white space were cut to two characters, see ``squeezed``.
_space = r"\s{0,2}"
_at = rf"{_space}(?:\({_space}(?:at|@){_space}\)|\[{_space}(?:at|@){_space}\]|\{{{_space}(?:at|@){_space}\}}|<{_space}(?:at|@){_space}>){_space}"
_dot = rf"{_space}(?:\({_space}(?:dot|\.){_space}\)|\[{_space}(?:dot|\.){_space}\]|\{{{_space}(?:dot|\.){_space}\}}|<{_space}(?:dot|\.){_space}>){_space}"
_gap = r"[^\S\n]{1,2}"
#: "at" and "dot" as plain words, unless they speak of a dot ("at the dot", "a dot on the wall").
_at_word = rf"{_gap}at{_gap}(?!(?:the|an?|this|that|each|every|any|some|polka){_gap}dot\b)"
_dot_word = rf"{_gap}dot{_gap}(?!(?:and|or|on|of|the|an?|was|are|were|with|for|from|which|that|when|where)\b(?!-|\.|{_gap}dot\b))"
_any_at = rf"(?:@|{_at}|(?P<word>{_at_word}))"
_any_dot = rf"(?:\.(?!(?-i:[A-Z][a-z]))|{_dot}|{_dot_word})"
_local = r"[a-z0-9._%+-]"
_label = r"[a-z0-9-]++"
#: An address in three steps, so that each character is read a few times at most: its local part, in which every
#: dot may be disguised, the at sign, and the host.  What another "at" follows is a name and not a host.
LOCAL_PART = re.compile(rf"{_local}++(?:(?:{_dot}|{_dot_word}){_local}++)*+", re.IGNORECASE)
AT_SIGN = re.compile(_any_at, re.IGNORECASE)
HOST = re.compile(rf"(?!{_number}(?:{_any_dot}{_number}){{3}}\b)(?>{_label}(?:{_any_dot}{_label})+)(?<=[a-z]{{2}})(?!@|{_at}|{_at_word})", re.IGNORECASE)
#: Other disguises and what they stand for; the names say how to rewrite them.
DISGUISES = re.compile(
    rf"(?P<at>{_at})|(?P<dot>{_dot})"
    rf"|(?P<digits>(?:\bplus[ -])?\b{_number}(?:(?:[ -]|[ -]dot[ -]){_number}){{3,}}\b)", re.IGNORECASE)
SEPARATORS = re.compile(rf"(?P<at>{_at}|{_gap}at{_gap})|(?P<dot>{_dot}|{_gap}dot{_gap})", re.IGNORECASE)
LONG_SPACE = re.compile(r"[^\S\n]{3,}")
#: Words before "at" that lead to a place on the web ("visit us at example.com") rather than name a mailbox.
LEADING = frozenset(
    "i me you he him she her it we us they them this that these those here there is are was were be been and or now more "
    "look looks looked looking visit visited find found see seen read available online live located hosted website".split())
AT_HOST = re.compile(r"\sat\s+[a-z0-9-]+\.[a-z0-9]")
BRACKETS = re.compile(r"[(\[{<]\s*(?:at|@|dot|\.)\s*[)\]}>]", re.IGNORECASE)
NUMBERS = re.compile(rf"\b{_number}[ -]{_number}\b")
#: Characters that stand for ASCII ones: look-alikes, full-width forms and the decimal digits of all scripts.
PLAIN_FORMS = str.maketrans(
    {c: str(unicodedata.digit(c)) for c in map(chr, range(0x100, 0x20000)) if c.isdecimal()}
    | {chr(c): chr(c - 0xFEE0) for c in range(ord("！"), ord("～") + 1)} | LOOK_ALIKES)
ODD = frozenset(map(chr, PLAIN_FORMS))


def hints(text: str) -> bool:
    """Whether a disguise is possible; cheap, as nearly all texts have none."""
    low = text.lower()
    return ("dot" in low or " at " in low and AT_HOST.search(low) is not None
            or ("(" in low or "[" in low or "{" in low or "<" in low) and BRACKETS.search(low) is not None
            or sum(low.count(w) for w in SPELLED) >= 4 and NUMBERS.search(low) is not None
            or not text.isascii() and not ODD.isdisjoint(text))


def word_parts(text: str, start: int) -> Iterator[tuple[str, int, int]]:
    """Rewrite spelled digits, word by word, as (output, start, end)."""
    for word in re.finditer(r"[^\s-]+", text):
        low = word[0].lower()
        yield {"dot": ".", "plus": "+"}.get(low) or SPELLED[low], start + word.start(), start + word.end()


def address_parts(text: str, start: int) -> Iterator[tuple[str, int, int]]:
    """Rewrite the separators of an address, as (output, start, end)."""
    done = 0
    for m in SEPARATORS.finditer(text):
        yield from ((text[k], start + k, start + k + 1) for k in range(done, m.start()))
        yield "@" if m.lastgroup == "at" else ".", start + m.start(), start + m.end()
        done = m.end()
    yield from ((text[k], start + k, start + k + 1) for k in range(done, len(text)))


def squeezed(text: str) -> tuple[str, list[int] | range, list[int] | range]:
    """The text with longer runs of white space cut to two characters, and the source start and end of each character."""
    if not LONG_SPACE.search(text):
        return text, range(len(text)), range(1, len(text) + 1)
    out, first, done = [], [], 0
    for m in LONG_SPACE.finditer(text):
        out.append(text[done: m.start() + 2])
        first.extend(range(done, m.start() + 2))
        done = m.end()
    first.extend(range(done, len(text)))
    return "".join([*out, text[done:]]), first, [*first[1:], len(text)]


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Addresses in which at least the at sign or a dot may be disguised, leftmost first."""
    at = 0
    while local := LOCAL_PART.search(text, at):
        at = local.end()
        sign = AT_SIGN.match(text, at)
        host = HOST.match(text, sign.end()) if sign else None
        if host and not (sign["word"] and local[0].lower() in LEADING and not SEPARATORS.search(host[0])):
            at = host.end()
            yield local.start(), at


def other_parts(text: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Rewrite a stretch without addresses, as (output, start, end)."""
    for m in DISGUISES.finditer(text, start, end):
        yield from ((text[k], k, k + 1) for k in range(start, m.start()))
        if m["digits"]:
            yield from word_parts(m[0], m.start())
        else:
            yield "@" if m["at"] else ".", m.start(), m.end()
        start = m.end()
    yield from ((text[k], k, k + 1) for k in range(start, end))


def rewritten(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text without disguises, and the source start and end of each of its characters; None if it has none."""
    # Characters change one for one, so places stay and disguises of several sorts may be mixed.
    flat, first, last = squeezed(text if text.isascii() else text.translate(PLAIN_FORMS))
    parts: list[tuple[str, int, int]] = []
    done = 0
    for start, end in addresses(flat):
        parts.extend(other_parts(flat, done, start))
        parts.extend(address_parts(flat[start:end], start))
        done = end
    parts.extend(other_parts(flat, done, len(flat)))
    new = "".join(p[0] for p in parts)
    if new == flat and (text.isascii() or ODD.isdisjoint(text)):
        return None
    return new, [first[p[1]] for p in parts], [last[p[2] - 1] for p in parts]


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that show only after rewriting, as source spans.

    One that a ``known`` span of its kind covers wholly is left out; one that reaches further is kept beside it.
    """
    found = []
    if not hints(text):
        return found
    # Lines are independent: no identifier or disguise passes a line's end.
    start = 0
    for line in text.split("\n"):
        if hints(line):
            result = rewritten(line)
            if result:
                new, first, last = result
                found += [(start + first[a], kind, start + last[b - 1]) for a, kind, b in plain_spans(new)]
        start += len(line) + 1
    return [s for s in found if not any(s[1] == k[1] and k[0] <= s[0] and s[2] <= k[2] for k in known)]


def joined(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by start and then kind."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Counts and spans of personal data in every whole text; null counts as empty.

    ``plain`` lists identifiers as written, ``spans`` these and the disguised ones.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                base = plain_spans(text or "")
                rows.append((*(sum(s[1] == k for s in base) for k in range(4)), joined(base),
                             joined(base + disguised_spans(text or "", base))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.string()] * 2, strict=True))],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "plain", "spans"])

    slim = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, plain string, spans string")


def masked(text: str) -> str:
    """The text with every identifier replaced by its kind in brackets; of overlapping ones the longest run is one."""
    base = plain_spans(text)
    out, done = [], 0
    runs: list[list[int]] = []
    for start, kind, end in sorted(base + disguised_spans(text, base)):
        if runs and start < runs[-1][2]:
            runs[-1][2] = max(runs[-1][2], end)
        else:
            runs.append([start, kind, end])
    for start, kind, end in runs:
        out += [text[done:start], f"[{KINDS[kind]}]"]
        done = end
    return "".join([*out, text[done:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The same rows with personal data in ``text`` replaced by placeholders; null texts stay null."""
    at = documents.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            new = [None if t is None else masked(t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(new, batch.schema.field(at).type))

    return documents.mapInArrow(mask, documents.schema)


def run_find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("plain").cast("binary"), 256).alias("base_sha256"), "spans")
